"""Analytics on opening lines, frequent move sequences and repertoire similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.analytics.ratings import POINTS_PER_LOGIT
from rookhouse.models.games import distinct_games
from rookhouse.models.moves import ORDERED_ROUNDS
from rookhouse.operators.frames import filter_valid, project, summarize
from rookhouse.operators.frequent import frequent_items
from rookhouse.operators.joins import lookup
from rookhouse.operators.similarity import find_similar_sets
from rookhouse.session import pin


def build_opening_tree(games: DataFrame, max_depth: int = 10) -> DataFrame:
    """Return the game count, results and share of parent games for each line of up to ``max_depth`` half-moves."""
    plies = ", ".join(
        f"try_element_at(moves, '{ply // 2 + 1}').{('white', 'black')[ply % 2]}.move"
        for ply in range(max_depth)
    )
    valid_prefix_length = "array_position(transform(array_append(plies, NULL), move -> move IS NULL), true) - 1"
    valid_games = filter_valid(
        distinct_games(games, plies=f"array({plies})"), ["white_score", "plies[0]"]
    )
    # Depth 0 (the empty line) is the root node and the parent of all first moves.
    game_depths = project(
        valid_games,
        "*",
        depth=f"explode(sequence(0, CAST({valid_prefix_length} AS INT)))",
    )
    lines = pin(
        summarize(
            project(game_depths, "*", line="array_join(slice(plies, 1, depth), ' ')"),
            ["depth", "line"],
            games="count(*)",
            white_wins="count_if(white_score = 1)",
            draws="count_if(white_score = 0.5)",
            black_wins="count_if(white_score = 0)",
            parent_length="min(length(line) - length(get(plies, depth - 1)) - 1)",
        )
    )
    children = project(
        lines.filter("depth > 0"), "*", parent="left(line, parent_length)"
    )
    parents = project(lines, depth="depth + 1", parent="line", parent_games="games")
    with_parents = lookup(children, parents, ["depth", "parent"])
    return project(
        with_parents,
        "* EXCEPT (parent_length, parent, parent_games)",
        share="games / parent_games",
    )


def compute_opening_performance(player_games: DataFrame) -> DataFrame:
    """Compute actual and Elo-expected points and their difference (``surplus``) per player, colour and opening."""
    valid_games = filter_valid(
        player_games, ["score", "rating", "opponent_rating"], "eco != ''"
    )
    expected_score = (
        f"1 / (1 + exp((double(opponent_rating) - rating) / {POINTS_PER_LOGIT}D))"
    )
    totals = summarize(
        valid_games,
        ["username", "colour", "eco"],
        games="count(*)",
        points="sum(score)",
        expected_points=f"sum({expected_score})",
    )
    return project(totals, "*", surplus="points - expected_points")


def find_frequent_sequences(games: DataFrame, support: float = 1e-4) -> DataFrame:
    """Find sequences of three consecutive half-moves with a relative frequency of at least ``support``."""
    rounds = project(games, rounds=ORDERED_ROUNDS).selectExpr(
        "rounds", "posexplode_outer(rounds) AS (place, played)"
    )
    rounds_with_next = rounds.filter("get(rounds, place + 1).round - 1 = played.round")
    round_pairs = project(
        rounds_with_next, this="played.sides", next="rounds[place + 1].sides"
    )
    sequences = round_pairs.selectExpr(
        """stack(2, this.white.move || ' ' || this.black.move || ' ' || next.white.move,
                    this.black.move || ' ' || next.white.move || ' ' || next.black.move) AS sequence"""
    )
    frequent_sequences = frequent_items(sequences, "sequence", support)
    return project(
        frequent_sequences,
        "item AS move_sequence",
        "occurrences",
        "total AS total_occurrences",
    )


def find_similar_repertoires(
    player_games: DataFrame, threshold: float = 0.5, min_openings: int = 5
) -> DataFrame:
    """Find pairs of players whose sets of openings have a Jaccard similarity of at least ``threshold``."""
    repertoires = project(
        player_games.filter("eco != ''"), owner="username", item="eco"
    )
    pairs = find_similar_sets(repertoires, threshold, min_openings)
    return pairs.toDF("username_a", "username_b", "shared_openings", "similarity")
