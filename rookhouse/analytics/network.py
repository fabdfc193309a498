"""Analytics on the opponent graph, where accounts are nodes and games are edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rookhouse.analytics.results import get_matchups
from rookhouse.operators.frames import filter_valid, project, summarize
from rookhouse.operators.graphs import connected_components, page_rank, shortest_hops
from rookhouse.operators.joins import lookup
from rookhouse.session import stage_as_parquet

DAMPING = 0.85
PAGERANK_TOLERANCE = 0.001
# 2^14 registers: a sketch of at most 16 KB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def find_opponent_components(distinct_games: DataFrame) -> DataFrame:
    """Return each account's connected component, identified by its minimum account, and the component size."""
    edges = project(distinct_games, source="white_account", target="black_account")
    members = connected_components(edges).withColumnRenamed("node", "account")
    return lookup(
        members,
        summarize(members, ["component"], component_size="count(*)"),
        ["component"],
    )


def compute_opponent_distance(distinct_games: DataFrame) -> DataFrame:
    """Return each account's hop count and predecessor from the most active account, or nulls if unreachable."""
    matchups = project(
        get_matchups(distinct_games), source="account", target="opponent"
    )
    edges = stage_as_parquet(
        summarize(matchups, ["source", "target"], games="count(*)")
    )
    accounts = summarize(
        project(edges, "source AS node", "games"), ["node"], games="sum(games)"
    )
    source_node = summarize(
        accounts, [], node="min_by(node, struct(-games, node))"
    ).filter("node IS NOT NULL")
    distances = accounts.join(shortest_hops(edges, source_node), "node", "left")
    return project(distances, "node AS account", "hops", "via AS via_account")


def compute_win_pagerank(distinct_games: DataFrame) -> DataFrame:
    """Compute PageRank over decisive games, with edges directed from loser to winner."""
    edges = project(
        get_matchups(distinct_games).filter("score = 0"),
        source="account",
        target="opponent",
        weight="1",
    )
    return page_rank(edges, DAMPING, PAGERANK_TOLERANCE).toDF(
        "account", "wins", "losses", "rank_score"
    )


def build_opponent_sketches(player_games: DataFrame) -> DataFrame:
    """Return the game count and a fixed-size HyperLogLog sketch of opponents per time class and month."""
    valid_games = filter_valid(player_games, ["opponent", "time_class", "end_dt"])
    return summarize(
        project(
            valid_games,
            "time_class",
            "opponent",
            game_month="trunc(CAST(end_dt AS DATE), 'MONTH')",
        ),
        ["time_class", "game_month"],
        games="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(opponent), {_SKETCH_BITS})",
    )


def estimate_distinct_opponents(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct opponents per time class and month, per time class, and overall."""
    return sketches.rollup("time_class", "game_month").agg(
        expr("sum(games) AS games"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS opponents"),
    )
