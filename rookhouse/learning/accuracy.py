"""Accuracy prediction for the many games that the site has not reviewed."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from rookhouse.analytics.ratings import AVERAGE_RATING
from rookhouse.functions.times import timestamp_literal
from rookhouse.learning.fitting import REGULARIZATION, fit_and_save, with_features
from rookhouse.models.games import PLAYER_GAME_COLUMNS, with_player_side
from rookhouse.models.logs import TIME_CLASSES
from rookhouse.operators.frames import project
from rookhouse.session import pin

_TYPICAL_ROUNDS = 25
_FEATURES = {
    "level": f"double(rating) - {AVERAGE_RATING}",
    "opponent_level": f"double(opponent_rating) - {AVERAGE_RATING}",
    "result": "score - 0.5",
    "drawn": "score = 0.5",
    "length": f"round_count - {_TYPICAL_ROUNDS}",
    "log_length": f"ln(round_count / {_TYPICAL_ROUNDS})",
    **{name: f"time_class = '{name}'" for name in TIME_CLASSES},
}


def _clamp_accuracy(accuracy: str) -> str:
    return f"least(greatest(double({accuracy}), 0), 100)"


def predict_accuracy(games: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on reviewed games that ended before the cutoff and predict the player's accuracy in all other games."""
    dataset_df = pin(
        project(
            with_player_side(games),
            *PLAYER_GAME_COLUMNS,
            round_count="array_size(map_keys(moves))",
            label=_clamp_accuracy("accuracy"),
            is_example=f"coalesce(accuracy IS NOT NULL AND end_dt < {timestamp_literal(cutoff)}, false)",
        )
    )
    estimator = LinearRegression(solver="normal", regParam=REGULARIZATION)
    model = fit_and_save(
        estimator, dataset_df.filter("is_example"), _FEATURES, [60, 80], model_path
    )
    predictions_df = model.transform(
        with_features(dataset_df.filter("NOT is_example"), _FEATURES)
    )
    return project(
        predictions_df,
        "username",
        "game_url",
        "accuracy",
        predicted_accuracy=_clamp_accuracy("prediction"),
    )
