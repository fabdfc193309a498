"""Iterative computations that materialize every iteration."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from rookhouse.functions.arrays import total
from rookhouse.operators.frames import alias_exprs, project, summarize
from rookhouse.session import stage_as_parquet

_HISTORY_SIZE = 8
_MAX_STEPS = 1000


def materialize_iteration(
    rows: DataFrame, path: str | None = None, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage one iteration as Parquet and return it with the named metrics observed during the write.

    This truncates the lineage and survives executor loss. A checkpoint would too, but it propagates
    a size estimate that compounds across iterations.
    """
    observation = Observation()
    staged_df = stage_as_parquet(
        rows.observe(observation, *map(expr, alias_exprs(metric_exprs))), path
    )
    return staged_df, observation.get


def _compute_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the combined residual given the residuals' Gram matrix."""
    scale = np.sqrt(np.diag(gram_matrix))
    regularized_matrix = gram_matrix / np.outer(scale, scale) + 1e-10 * np.eye(
        len(scale)
    )
    weights = np.linalg.solve(regularized_matrix, 1 / scale) / scale
    return weights / weights.sum()


def solve_fixed_point(
    nodes_df: DataFrame,
    key: str,
    send_messages: Callable[[DataFrame], DataFrame],
    update_expr: str,
    tolerance: float,
    weight_expr: str = "1",
) -> DataFrame:
    """Iterate until ``update_expr`` would change no node's ``value`` by more than ``tolerance``.

    ``send_messages`` maps the keys and values to messages (key, ``amount``), and ``update_expr`` computes
    a node's next value from its columns and the total ``received``. This iteration must converge.

    Each new estimate combines the latest updates so that their residuals cancel (Anderson acceleration),
    which takes several times fewer passes over the data. Only the residuals' inner products, with
    nodes weighted by ``weight_expr``, are collected to the driver.
    """
    static_cols = [column for column in nodes_df.columns if column != "value"]
    state_df = project(
        nodes_df, "*", _updates="CAST(array() AS ARRAY<DOUBLE>)", _residuals="_updates"
    )
    gram_matrix = np.zeros((0, 0))
    metric_exprs = {
        f"with_{lag}": f"sum({weight_expr} * _residuals[0] * get(_residuals, {lag}))"
        for lag in range(_HISTORY_SIZE)
    }

    for _ in range(_MAX_STEPS):
        totals_df = summarize(
            send_messages(project(state_df, key, "value")), [key], _total="sum(amount)"
        )
        updated_df = project(
            state_df.join(totals_df, key, "left"),
            *static_cols,
            "value",
            received="coalesce(_total, 0)",
            _updates=f"slice(array_prepend(_updates, {update_expr}), 1, {_HISTORY_SIZE})",
            _residuals=f"slice(array_prepend(_residuals, ({update_expr}) - value), 1, {_HISTORY_SIZE})",
        )
        updated_df, metrics = materialize_iteration(
            updated_df, largest="max(abs(_residuals[0]))", **metric_exprs
        )
        if (metrics["largest"] or 0) <= tolerance:
            return project(updated_df, *static_cols, "value")

        if len(gram_matrix) and metrics["with_0"] > 4 * gram_matrix[0, 0]:
            # The last accelerated step increased the residual, so the history is unreliable. Reset it.
            gram_matrix = np.zeros((0, 0))
        gram_matrix = np.pad(gram_matrix, (1, 0))[:_HISTORY_SIZE, :_HISTORY_SIZE]
        gram_matrix[0] = gram_matrix[:, 0] = [
            metrics[f"with_{lag}"] for lag in range(len(gram_matrix))
        ]
        weights_sql = ", ".join(
            f"{weight:.17e}" for weight in _compute_mixing_weights(gram_matrix)
        )
        weighted_updates = f"zip_with(_updates, array({weights_sql}), (updated, share) -> coalesce(updated * share, 0D))"
        state_df = project(
            updated_df,
            *static_cols,
            "_updates",
            "_residuals",
            value=total(weighted_updates, "0D"),
        )
    raise RuntimeError(f"No fixed point within {tolerance} after {_MAX_STEPS} steps.")
