"""Player retention prediction: which players will play again soon."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from rookhouse.functions.times import (
    DAY,
    duration,
    seconds_between,
    timestamp_literal,
    utc_timestamp,
)
from rookhouse.learning.fitting import fit_and_save, with_probabilities
from rookhouse.models.profiles import parse_profiles
from rookhouse.operators.frames import filter_valid, project, summarize, union_by_name
from rookhouse.session import pin

HORIZON_DAYS = 14
_NUM_TRAINING_CUTOFFS = 3
_FEATURES = {
    "idle": "log1p(days_since_game)",
    "away": "log1p(least(days_since_game, days_since_online))",
    "volume": "log1p(past_games)",
    "recent_volume": "log1p(recent_games)",
    "tenure": "log1p(days_since_first_game)",
}


def _days_before_cutoff(timestamp: str) -> str:
    return f"double({seconds_between(timestamp, 'cutoff_dt')}) / {DAY}"


def compute_activity_at_cutoffs(
    raw_games: DataFrame, raw_player: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute each player's activity features and ``returned`` label at ``cutoff`` and several earlier cutoffs.

    ``back`` is the number of prediction horizons before ``cutoff``. Labels for rows with ``back > 0``
    are fully observed by ``cutoff``, so those rows can be used for training without leakage.
    """
    game_events_df = project(
        filter_valid(raw_games, ["end_time_utc"]),
        "username",
        at=utc_timestamp("end_time_utc"),
        is_game="true",
    )
    profiles_df = parse_profiles(raw_player, ["reported_online_dt"])
    poll_events_df = project(
        profiles_df,
        "username",
        "reported_online_dt",
        at=utc_timestamp("ingested_at_utc"),
        is_game="false",
    )
    events_by_cutoff_df = project(
        union_by_name([game_events_df, poll_events_df]),
        "*",
        back=f"explode(sequence(0, {_NUM_TRAINING_CUTOFFS}))",
    )
    events_with_age_df = project(
        events_by_cutoff_df,
        "*",
        cutoff_dt=f"{timestamp_literal(cutoff)} - {duration(HORIZON_DAYS * DAY)} * back",
        age=_days_before_cutoff("at"),
        online_age=_days_before_cutoff(
            "IF(reported_online_dt > at, at, reported_online_dt)"
        ),
    )
    past_game_filter = "FILTER (WHERE is_game AND age > 0)"
    return summarize(
        events_with_age_df,
        ["username", "back"],
        past_games=f"count(*) {past_game_filter}",
        recent_games=f"count_if(age <= {HORIZON_DAYS}) {past_game_filter}",
        days_since_game=f"min(age) {past_game_filter}",
        days_since_first_game=f"max(age) {past_game_filter}",
        days_since_online="min(online_age) FILTER (WHERE age > 0)",
        returned=f"any(is_game AND age <= 0 AND age > -{HORIZON_DAYS})",
    ).filter("past_games > 0")


def predict_returns(
    raw_games: DataFrame, raw_player: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Predict the probability that each player with a game before the cutoff plays again within the horizon."""
    dataset_df = pin(
        project(
            compute_activity_at_cutoffs(raw_games, raw_player, cutoff),
            "*",
            label="double(returned)",
        )
    )
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    classifier = fit_and_save(
        estimator, dataset_df.filter("back > 0"), _FEATURES, [0, 1], model_path
    )
    predictions_df = with_probabilities(
        classifier, dataset_df.filter("back = 0"), _FEATURES
    )
    return project(
        predictions_df, "username", "past_games", "returned", p_return="chances[1]"
    )
