"""Clock usage and think-time metrics for live games."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.functions.logic import conditional, safe_ratio
from rookhouse.functions.times import duration_to_seconds
from rookhouse.models.games import player_side_expr, with_player_side
from rookhouse.models.moves import (
    IS_TIMED,
    think_times_expr,
    build_forward_timeline,
    was_played,
)
from rookhouse.operators.extremes import top_rows
from rookhouse.operators.frames import filter_valid, project, summarize

_GAME_PHASE = "CASE WHEN round <= 10 THEN 'opening' WHEN round <= 30 THEN 'middle' ELSE 'late' END"
_PERCENTILES = (50, 90, 99)
# The relative rank error of percentile_approx is at most 1 / accuracy within each group.
_PERCENTILE_ACCURACY = 1000


def get_player_moves(games: DataFrame, **per_game: str) -> DataFrame:
    """Return the tracked player's moves in live games, with ``move``, ``think_seconds`` and ``seconds_left``."""
    rounds = project(
        build_forward_timeline(with_player_side(games), **per_game),
        "*",
        move=player_side_expr("move"),
        think_seconds=player_side_expr("move_duration_seconds"),
        seconds_left=player_side_expr("remaining_seconds"),
    )
    return rounds.filter(f"{IS_TIMED} AND {was_played('move')}")


def time_trouble(games: DataFrame) -> DataFrame:
    """Compute time-trouble (under 10% of base time left) frequency and scores per player and time class."""
    # Compute the threshold once per game and cast it to the clock type to avoid wide-decimal arithmetic per move.
    with_threshold = project(
        games,
        "*",
        trouble_seconds="try_cast(time_control_seconds * 0.1 AS DECIMAL(18,6))",
    )
    moves = filter_valid(
        get_player_moves(with_threshold),
        ["score", "seconds_left"],
        "time_control_seconds > 0",
    )
    per_game = summarize(
        moves,
        ["username", "time_class", "game_url", "score"],
        moves="count(*)",
        timed="count(think_seconds)",
        thought="sum(double(think_seconds))",
        in_trouble="any(trouble_seconds IS NULL OR seconds_left < trouble_seconds)",
    )
    return summarize(
        per_game,
        ["username", "time_class"],
        games="count(*)",
        trouble_games="count_if(in_trouble)",
        moves="sum(moves)",
        mean_think_seconds=safe_ratio("sum(thought)", "sum(timed)"),
        trouble_score="avg(score) FILTER (WHERE in_trouble)",
        calm_score="avg(score) FILTER (WHERE NOT in_trouble)",
    )


def longest_thinks(games: DataFrame, count: int = 5) -> DataFrame:
    """Return each player's top ``count`` moves by think time, with their game and round.

    Moves outside their own game's top ``count`` cannot qualify, so they are filtered out before the sort.
    """
    white, black = (
        f"get(sort_array({think_times_expr(side)}, false), {count - 1})"
        for side in ("white", "black")
    )
    moves = get_player_moves(
        games,
        think_to_match=duration_to_seconds(
            conditional("colour = 'white'", white, black)
        ),
    )
    candidates = moves.filter(
        "think_seconds > 0 AND (think_seconds < think_to_match) IS NOT TRUE"
    )
    top_moves = top_rows(
        candidates,
        ["username"],
        ["think_seconds DESC", "game_url", "round"],
        count,
        "think_rank",
    )
    return project(
        top_moves,
        "username",
        "think_rank",
        "game_url",
        "round",
        "move",
        "think_seconds",
    )


def estimate_think_time_quantiles(games: DataFrame) -> DataFrame:
    """Estimate percentiles of both sides' move durations per time control and game phase."""
    moves = (
        build_forward_timeline(games)
        .filter(IS_TIMED)
        .selectExpr(
            "time_control",
            f"{_GAME_PHASE} AS stage",
            "stack(2, white_move, white_move_duration_seconds, black_move, black_move_duration_seconds) AS (move, think)",
        )
    )
    probabilities = ", ".join(f"{percent / 100}D" for percent in _PERCENTILES)
    estimates = summarize(
        filter_valid(moves, ["think"], was_played("move")),
        ["time_control", "stage"],
        moves="count(*)",
        estimates=f"percentile_approx(think, array({probabilities}), {_PERCENTILE_ACCURACY})",
    )
    percentile_exprs = {
        f"p{percent}_seconds": f"estimates[{index}]"
        for index, percent in enumerate(_PERCENTILES)
    }
    return project(estimates, "time_control", "stage", "moves", **percentile_exprs)
