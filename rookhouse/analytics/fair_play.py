"""Heuristics for detecting bots and shared accounts. They flag accounts for review and are not proof of abuse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.analytics.clocks import get_player_moves
from rookhouse.analytics.online_time import compute_daily_online_time
from rookhouse.functions.logic import safe_ratio
from rookhouse.functions.times import HOUR
from rookhouse.models.games import IS_LIVE, with_player_side
from rookhouse.operators.frames import filter_valid, project, summarize, union_selected
from rookhouse.operators.intervals import count_overlaps
from rookhouse.operators.joins import lookup
from rookhouse.session import pin

REVIEW_SCORE_THRESHOLD = 3.0

# Sample size (games or days) at which a signal gets a weight of 0.5.
_HALF_WEIGHT_SAMPLE_SIZE = 5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def find_simultaneous_games(games: DataFrame) -> DataFrame:
    """Return live games that overlap other live games of the same player, with the overlap count."""
    overlap_counts = count_overlaps(games.filter(IS_LIVE), ["username"], "game_url")
    return overlap_counts.filter("overlapping > 0").withColumnRenamed(
        "overlapping", "overlapping_games"
    )


def _compute_signals(games: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """Compute each signal's ``value`` (higher is more suspicious) and sample size (``evidence``) per player."""
    player_keys = ["username"]
    player_games = with_player_side(games)
    think_time_stats = summarize(
        get_player_moves(games).filter("think_seconds > 0"),
        [*player_keys, "game_url"],
        # Weight each game by its degrees of freedom: n - 1 for n think times.
        weight="count(*) - 1",
        evenness="1 / (1 + stddev_pop(think_seconds) / avg(double(think_seconds)))",
    )
    rating_gains = summarize(
        filter_valid(player_games, ["rating", "end_dt"]),
        [*player_keys, "time_class"],
        games="count(*)",
        gain="max_by(double(rating), struct(end_dt, game_url)) - min_by(double(rating), struct(end_dt, game_url))",
    )
    return {
        "think_evenness": summarize(
            think_time_stats,
            player_keys,
            value=safe_ratio("sum(weight * evenness)", "sum(weight)"),
            evidence="count_if(weight > 0)",
        ),
        "mean_accuracy": summarize(
            player_games,
            player_keys,
            value="avg(double(accuracy))",
            evidence="count(accuracy)",
        ),
        # Normalize for random rating drift, which grows roughly with the square root of the game count.
        "rating_climb": summarize(
            rating_gains,
            player_keys,
            value="sum(gain) / sqrt(sum(games))",
            evidence="sum(games)",
        ),
        "daily_hours": summarize(
            compute_daily_online_time(sessions),
            player_keys,
            value=f"avg(double(online_seconds)) / {HOUR}",
            evidence="count(*)",
        ),
    }


def compute_fair_play_scores(games: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per player with four signals, ``review_score``, ``main_signal`` and ``needs_review``.

    Each signal gets a robust z-score relative to the median player, clipped below at zero and
    down-weighted for small samples. The review score is the L2 norm of these scores.
    """
    signals = _compute_signals(games, sessions)
    # Online time varies multiplicatively, so compare it on a log scale.
    level_expr = "IF(signal = 'daily_hours', ln(value), value)"
    signal_values = pin(
        project(
            union_selected(signals, ["username", "value", "evidence"], "signal"),
            "*",
            level=level_expr,
        )
    )
    signal_stats = summarize(
        signal_values,
        ["signal"],
        quartiles="percentile_approx(level, array(0.25D, 0.5D, 0.75D))",
        spread="stddev_pop(level)",
    )
    scale = f"coalesce(nullif(quartiles[2] - quartiles[0], 0) / {_NORMAL_IQR}, spread)"
    shrinkage_factor = f"evidence / (evidence + {_HALF_WEIGHT_SAMPLE_SIZE})"
    weighted_z_score = (
        f"greatest({safe_ratio('level - quartiles[1]', scale)}, 0) * {shrinkage_factor}"
    )
    scores = summarize(
        project(
            lookup(signal_values, signal_stats, ["signal"]),
            "*",
            excess=weighted_z_score,
        ),
        ["username"],
        **{name: f"max(value) FILTER (WHERE signal = '{name}')" for name in signals},
        review_score="sqrt(sum(excess * excess))",
        main_signal="max_by(signal, struct(excess, signal)) FILTER (WHERE excess > 0)",
    )
    return project(
        scores, "*", needs_review=f"review_score >= {REVIEW_SCORE_THRESHOLD}"
    )
