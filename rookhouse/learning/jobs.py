"""Entry points that train and apply models using the raw tables in ``data_dir``.

Models are saved to ``store_dir`` (a temporary directory by default). Training uses only data from
before ``cutoff``, so the returned rows form a holdout set.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rookhouse.functions.times import timestamp_literal
from rookhouse.learning import accuracy, outcomes, recommendations, returns, styles
from rookhouse.models.derived import read_distinct_games, read_games, read_player_games
from rookhouse.session import stage_as_parquet
from rookhouse.sources.files import Inputs
from rookhouse.sources.store import Store

CUTOFF = datetime(2024, 3, 1)


def outcome_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict win, draw and loss probabilities from pre-game features for each game from the cutoff onwards."""
    model_path = Store(spark, store_dir).new_artifact("outcome_model")
    return outcomes.predict_outcomes(
        read_distinct_games(Inputs(spark, data_dir)), cutoff, model_path
    )


def accuracy_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the player's accuracy for every game outside the training set."""
    model_path = Store(spark, store_dir).new_artifact("accuracy_model")
    return accuracy.predict_accuracy(
        read_games(Inputs(spark, data_dir), moves="all"), cutoff, model_path
    )


def return_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict each player's probability of playing in the two weeks after the cutoff, with the actual outcome."""
    inputs = Inputs(spark, data_dir)
    model_path = Store(spark, store_dir).new_artifact("return_model")
    return returns.predict_returns(
        inputs.table("raw_games"), inputs.documents("raw_player"), cutoff, model_path
    )


def play_style_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster players into playing styles by time control, clock usage and game length."""
    features_df = styles.play_styles(read_games(Inputs(spark, data_dir), moves="all"))
    return styles.cluster_styles(
        features_df, clusters, Store(spark, store_dir).new_artifact("play_styles")
    )


def opening_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    picks: int = 5,
) -> DataFrame:
    """Write each player's recommendations: the unplayed openings most popular among similar players."""
    store = Store(spark, store_dir)
    past_games_df = read_player_games(Inputs(spark, data_dir)).filter(
        f"end_dt < {timestamp_literal(cutoff)}"
    )
    repertoires_df = stage_as_parquet(recommendations.build_repertoires(past_games_df))
    clusters_df = store.model("opening_schools").replace(
        recommendations.fit_player_clusters(repertoires_df)
    )
    rankings_df = store.model("opening_charts").replace(
        recommendations.rank_openings(repertoires_df, clusters_df)
    )
    return store.model("opening_recommendations").replace(
        recommendations.recommend_openings(
            repertoires_df, clusters_df, rankings_df, picks
        )
    )
