"""Order-preserving partitioning of each key's rows into slices that can be sorted in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import TimestampType

from rookhouse.functions.times import HOUR, period_number
from rookhouse.operators.frames import (
    ROWS_BEFORE_CURRENT,
    alias_exprs,
    over,
    project,
    summarize,
)
from rookhouse.session import pin

SLICE_SECONDS = HOUR
"""Maximum time span of one key's history that a task has to sort; a year yields 8,760 slices."""

_SLICES_PER_E_FOLD = 64
_SMALL_SLICE_ROWS = 2000
_RANGES_PER_TASK = 4
# A top-k sketch of this size detects every slice holding more than 0.1% of the rows.
_TRACKED_SLICES = 4096


def time_slice(rows: DataFrame, column: str, seconds: int = SLICE_SECONDS) -> str:
    """Build a slice ID expression that is non-decreasing in the instant or timestamp in ``column``."""
    if isinstance(rows.schema[column].dataType, TimestampType):
        return f"(unix_seconds({column}) div {seconds})"
    return period_number(column, seconds)


def magnitude_slice(number: str) -> str:
    """Build a non-decreasing, log-scale slice ID expression for numbers of unknown range.

    Slices are about 1.6% wide, so fewer than 6,000 cover the full 64-bit range.
    """
    value = f"CAST({number} AS DOUBLE)"
    return (
        f"CAST(signum({value}) * log1p(abs({value})) * {_SLICES_PER_E_FOLD} AS BIGINT)"
    )


def _rebalance_if_skewed(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_by: str
) -> tuple[DataFrame, bool]:
    observation = Observation()
    max_size_expr = f"get(approx_top_k(xxhash64({', '.join(keys)}, _slice), 1, {_TRACKED_SLICES}), 0).count"
    metric_exprs = alias_exprs(
        {"largest": f"coalesce({max_size_expr}, 0)", "in_all": "count(*)"}
    )
    sliced = pin(
        project(rows, "*", _slice=slice_by).observe(
            observation, *map(expr, metric_exprs)
        )
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    metrics = observation.get
    if metrics["largest"] <= max(
        _SMALL_SLICE_ROWS, 2 * metrics["in_all"] / num_partitions
    ):
        return sliced, False
    repartitioned = sliced.drop("_slice").repartitionByRange(
        _RANGES_PER_TASK * num_partitions, *keys, *order_by
    )
    return pin(project(repartitioned, "*", _slice="spark_partition_id()")), True


def assign_balanced_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_by: str
) -> DataFrame:
    """Materialize the rows with a balanced ``_slice`` ID that is non-decreasing in ``order_by`` within each key.

    ``slice_by`` is tried first. If a slice exceeds twice the average partition size, such as when a third
    of the rows share one key and time, the rows are range-partitioned on the keys and full sort order.
    """
    return _rebalance_if_skewed(rows, keys, order_by, slice_by)[0]


class Histories:
    """Materialized ``rows`` for per-key window functions, range-partitioned into slices if any key is skewed.

    To compute a running aggregate, combine the aggregate :meth:`over` a slice with the offset from :meth:`carry`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys, self._order = keys, order_by
        self.rows, self._is_cut = _rebalance_if_skewed(rows, keys, order_by, "0")

    def over(self, frame: str = "") -> str:
        """Build the ordered window clause for a row's slice."""
        return over(
            [*self._keys, "_slice"] if self._is_cut else self._keys, self._order, frame
        )

    def carry(
        self, rows: DataFrame, name: str, aggregate: str, value: str
    ) -> DataFrame:
        """Add column ``name`` with the ``sum`` or ``max`` of ``value`` over the key's earlier slices (null if none)."""
        if not self._is_cut:
            return project(rows, "*", **{name: f"IF(false, {value}, NULL)"})
        slice_keys = [*self._keys, "_slice"]
        totals = summarize(rows, slice_keys, _total=f"{aggregate}({value})")
        offset_expr = (
            f"{aggregate}(_total) {over(self._keys, ['_slice'], ROWS_BEFORE_CURRENT)}"
        )
        offsets = project(
            totals, _piece=f"struct({', '.join(slice_keys)})", **{name: offset_expr}
        )
        return rows.join(offsets, struct(*slice_keys) == col("_piece")).drop("_piece")
