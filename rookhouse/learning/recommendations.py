"""Opening recommendations based on the repertoires of similar players.

Players are clustered by label propagation on the bipartite player-opening graph, and openings are
ranked within each cluster (the ``school`` column). Every step is linear in the size of the repertoires:
there are no pairwise player comparisons, and no player is scored against the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.operators.extremes import top_rows
from rookhouse.operators.frames import project, summarize, union_by_name
from rookhouse.operators.joins import lookup
from rookhouse.operators.ordered import with_running_totals

# Clusters are labelled by opening, so the empty string is a safe label for the global scope.
_CLUSTER_AND_GLOBAL_SCOPES = "stack(2, school, false, '', true) AS (school, is_general)"
# Most openings have very few players, so ties on player count are hashed into buckets to limit skew.
_TIE_BUCKETS = 64


def build_repertoires(player_games: DataFrame) -> DataFrame:
    """Count ``games`` per player and opening."""
    return summarize(
        player_games.filter("eco != ''"), ["username", "eco"], games="count(*)"
    )


def fit_player_clusters(repertoires_df: DataFrame) -> DataFrame:
    """Assign each player to a cluster (``school``) and count their distinct openings (``breadth``).

    Each player's initial label is their most played opening. Each opening then takes the most common label
    among its players, and each player is relabelled by a vote of their openings. A vote is weighted by the
    share of the opening's players with that label, so universally played openings have little influence.
    """
    top_cluster_expr = "min_by(school, struct(-round(votes, 9), school))"
    initial_labels_df = summarize(
        repertoires_df, ["username"], school="min_by(eco, struct(-games, eco))"
    )
    opening_votes_df = summarize(
        lookup(repertoires_df, initial_labels_df, ["username"]),
        ["eco", "school"],
        votes="count(*)",
    )
    opening_labels_df = summarize(
        opening_votes_df,
        ["eco"],
        school=top_cluster_expr,
        loyalty="max(votes) / sum(votes)",
    )
    player_votes_df = summarize(
        lookup(repertoires_df, opening_labels_df, ["eco"]),
        ["username", "school"],
        votes="sum(loyalty)",
        openings="count(*)",
    )
    return summarize(
        player_votes_df, ["username"], school=top_cluster_expr, breadth="sum(openings)"
    )


def rank_openings(repertoires_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Rank openings by player count, within each cluster and globally. ``place`` is the 1-based rank."""
    scoped_openings_df = lookup(repertoires_df, clusters_df, ["username"]).selectExpr(
        "eco", _CLUSTER_AND_GLOBAL_SCOPES
    )
    sort_key = f"pmod(hash(eco), {_TIE_BUCKETS}) - count(*) * {_TIE_BUCKETS}"
    popularity_df = summarize(scoped_openings_df, ["school", "eco"], standing=sort_key)
    rankings_df = with_running_totals(
        popularity_df, ["school"], ["standing", "eco"], "standing", {"place": "1"}
    )
    return project(rankings_df, "school", "place", "eco")


def recommend_openings(
    repertoires_df: DataFrame,
    clusters_df: DataFrame,
    rankings_df: DataFrame,
    top_k: int,
) -> DataFrame:
    """Recommend each player's top unplayed openings from their cluster's ranking, then from the global ranking.

    For a player with n played openings, the ``top_k`` unplayed ones are always within the first
    n + ``top_k`` ranks, so limiting candidates to that range does not change the result.
    """
    player_scopes_df = clusters_df.selectExpr(
        "username", "breadth", _CLUSTER_AND_GLOBAL_SCOPES
    )
    candidate_ranks_df = project(
        player_scopes_df, "*", place=f"explode(sequence(1L, breadth + {top_k}))"
    )
    candidates_df = summarize(
        union_by_name(
            [
                lookup(candidate_ranks_df, rankings_df, ["school", "place"], "inner"),
                repertoires_df,
            ]
        ),
        ["username", "eco"],
        own_place="min(place) FILTER (WHERE NOT is_general)",
        any_place="min(place)",
        is_new="count(games) = 0",
    )
    recommendations_df = top_rows(
        candidates_df.filter("is_new"),
        ["username"],
        ["own_place NULLS LAST", "any_place"],
        top_k,
        "pick_rank",
    )
    return project(recommendations_df, "username", "pick_rank", "eco")
