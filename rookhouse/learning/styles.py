"""Player clustering by playing style."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from rookhouse.functions.times import seconds_between
from rookhouse.learning.fitting import with_features
from rookhouse.models.games import IS_LIVE
from rookhouse.operators.frames import create_literal_df, project, summarize
from rookhouse.session import pin

MIN_GAMES = 5
_STYLE_FEATURES = {
    "log_base": "avg(ln(time_control_seconds))",
    "clock_use": f"avg(double({seconds_between('start_dt', 'end_dt')}) / time_control_seconds)",
    "mean_rounds": "avg(size(moves))",
}


def play_styles(games: DataFrame) -> DataFrame:
    """Compute time control, clock usage and game length features for players with enough valid live games."""
    valid_games_df = games.filter(
        f"{IS_LIVE} AND time_control_seconds > 0 AND start_dt < end_dt AND size(moves) > 0"
    )
    return (
        summarize(valid_games_df, ["username"], games="count(*)", **_STYLE_FEATURES)
        .filter(f"games >= {MIN_GAMES}")
        .drop("games")
    )


def cluster_styles(
    features_df: DataFrame, num_clusters: int, model_path: str
) -> DataFrame:
    """Fit k-means on the standardised features, save the pipeline model and add ``cluster_id``.

    Fewer distinct players than ``num_clusters`` yield fewer centroids. Empty input yields one at the origin.
    """
    features_df = pin(features_df)
    feature_exprs = {name: name for name in _STYLE_FEATURES}
    origin_df = create_literal_df(
        features_df.sparkSession, list(_STYLE_FEATURES), [[0] * len(_STYLE_FEATURES)]
    )
    train_df = with_features(
        origin_df if features_df.isEmpty() else features_df, feature_exprs
    )
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    # Use the row solver, because the default solver fails if it finds fewer than k centroids.
    kmeans_params = {
        "k": num_clusters,
        "seed": 1,
        "maxIter": 50,
        "tol": 0.01,
        "solver": "row",
    }
    kmeans = KMeans(featuresCol="scaled", predictionCol="cluster_id", **kmeans_params)
    Pipeline(stages=[scaler, kmeans]).fit(train_df).save(model_path)
    return project(
        PipelineModel.load(model_path).transform(
            with_features(features_df, feature_exprs)
        ),
        *features_df.columns,
        "cluster_id",
    )
