"""Shared feature assembly, training and scoring helpers for the supervised models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rookhouse.operators.frames import create_literal_df, project, union_by_name

REGULARIZATION = 1e-3


def feature_array(features: Mapping[str, str]) -> str:
    """Assemble the features into an array of doubles. Nulls are imputed as 0, so features should be centred."""
    return f"array({', '.join(f'coalesce(CAST({feature} AS DOUBLE), 0D)' for feature in features.values())})"


def with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add the ``features`` vector column used by the estimators."""
    return df.withColumn("features", array_to_vector(expr(feature_array(features))))


def fit_and_save(
    estimator: Estimator,
    train_df: DataFrame,
    features: Mapping[str, str],
    prior_labels: Sequence[float],
    model_path: str,
) -> Model:
    """Fit the estimator on rows with a ``label`` column, save the model and return the reloaded copy.

    One synthetic row with all features missing is added per prior label. These rows have negligible weight
    against real data, and let a new installation train when some labels are absent or there is no data yet.
    """
    priors_df = project(
        create_literal_df(train_df.sparkSession, ["label"], zip(prior_labels)),
        label="double(label)",
    )
    model = estimator.fit(
        project(
            with_features(union_by_name([train_df, priors_df]), features),
            "label",
            "features",
        )
    )
    model.save(model_path)
    return type(model).load(model_path)


def with_probabilities(
    classifier: Model, df: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    """Add ``chances``, an array of predicted class probabilities indexed by label."""
    return classifier.transform(with_features(df, features)).withColumn(
        "chances", vector_to_array("probability")
    )
