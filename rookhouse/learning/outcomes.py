"""Game outcome prediction from pre-game features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from rookhouse.analytics.ratings import AVERAGE_RATING
from rookhouse.functions.times import timestamp_literal
from rookhouse.learning.fitting import REGULARIZATION, fit_and_save, with_probabilities
from rookhouse.operators.frames import filter_valid, project, summarize
from rookhouse.operators.joins import asof_join_backward
from rookhouse.session import pin

_FEATURES = {
    "white_level": f"white_known - {AVERAGE_RATING}",
    "black_level": f"black_known - {AVERAGE_RATING}",
    "lead": "white_known - black_known",
    "mismatch": "abs(white_known - black_known)",
}
# Probability floor, so that no outcome is predicted to be impossible.
_MIN_PROBABILITY = 1e-4


def with_pregame_ratings(distinct_games: DataFrame) -> DataFrame:
    """Return finished games with each account's rating as of its latest strictly earlier game.

    A game's own ratings are recorded after it ends, so using them would leak the label.
    """
    finished_games_df = filter_valid(
        distinct_games, ["end_dt", "white_score", "white_account", "black_account"]
    )
    game_columns = ["game_url", "end_dt", "white_score"]
    sides_df = pin(
        finished_games_df.selectExpr(
            *game_columns,
            "stack(2, true, white_account, white_elo, false, black_account, black_elo) AS (is_white, account, elo)",
        )
    )
    ratings_df = project(
        filter_valid(sides_df, ["elo"]),
        "account",
        rated_dt="end_dt",
        known="double(elo)",
    )
    return summarize(
        asof_join_backward(
            sides_df, ratings_df, ["account"], "end_dt", "rated_dt", inclusive=False
        ),
        game_columns,
        white_known="max(known) FILTER (WHERE is_white)",
        black_known="max(known) FILTER (WHERE NOT is_white)",
    )


def predict_outcomes(
    distinct_games: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on games that ended before the cutoff and predict outcome probabilities for all later games."""
    dataset_df = pin(
        project(with_pregame_ratings(distinct_games), "*", label="2 - 2 * white_score")
    )
    is_before_cutoff = f"end_dt < {timestamp_literal(cutoff)}"
    estimator = LogisticRegression(
        family="multinomial", regParam=REGULARIZATION, tol=1e-4
    )
    classifier = fit_and_save(
        estimator, dataset_df.filter(is_before_cutoff), _FEATURES, [0, 1, 2], model_path
    )
    probability_exprs = {
        name: f"{_MIN_PROBABILITY}D + (1 - 3 * {_MIN_PROBABILITY}D) * chances[{label}]"
        for label, name in enumerate(["p_white", "p_draw", "p_black"])
    }
    return project(
        with_probabilities(
            classifier, dataset_df.filter(f"NOT {is_before_cutoff}"), _FEATURES
        ),
        "game_url",
        "white_score",
        **probability_exprs,
    )
