"""Running totals, ranks and exact quantiles that avoid sorting all of a key's rows in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rookhouse.operators.frames import ROWS_BEFORE_CURRENT, over, project, summarize
from rookhouse.operators.joins import lookup
from rookhouse.operators.slices import assign_balanced_slices, magnitude_slice


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """For each entry in ``sums``, add a per-key running total (including ties) and grand total ``<name>_in_all``.

    ``slice_by`` must be non-decreasing in ``order_by``, and keys and summed values must be non-null.
    Each slice is summed independently and then offset by the totals of the preceding slices.
    """
    sliced_df = assign_balanced_slices(df, keys, order_by, slice_by)
    slice_keys = [*keys, "_slice"]
    subtotals_df = summarize(
        sliced_df, slice_keys, **{name: f"sum({expr})" for name, expr in sums.items()}
    )
    offsets_df = project(
        subtotals_df,
        *slice_keys,
        **{
            f"_before_{name}": f"coalesce(sum({name}) {over(keys, ['_slice'], ROWS_BEFORE_CURRENT)}, 0)"
            for name in sums
        },
        **{f"{name}_in_all": f"sum({name}) {over(keys)}" for name in sums},
    )
    return project(
        sliced_df.join(offsets_df, slice_keys),
        *df.columns,
        *(f"{name}_in_all" for name in sums),
        **{
            name: f"_before_{name} + sum({expr}) {over(slice_keys, order_by)}"
            for name, expr in sums.items()
        },
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over the key's preceding rows. ``order_col`` must be numeric and unique per key."""
    sliced_df = assign_balanced_slices(
        df, keys, [order_col], magnitude_slice(order_col)
    )
    slice_keys = [*keys, "_slice"]
    slice_max_df = summarize(sliced_df, slice_keys, _peak=f"max({value_col})")
    preceding_max_df = project(
        slice_max_df,
        *slice_keys,
        _carried=f"max(_peak) {over(keys, ['_slice'], ROWS_BEFORE_CURRENT)}",
    )
    max_expr = f"greatest(_carried, max({value_col}) {over(slice_keys, [order_col], ROWS_BEFORE_CURRENT)})"
    return project(
        sliced_df.join(preceding_max_df, slice_keys),
        *df.columns,
        **{output_col: max_expr},
    )


def compute_cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``frequency``, ``at_or_below`` and ``population`` for each key and distinct numeric value.

    Multiple value columns are compared in the order given. Equal values are counted before any shuffle.
    """
    counts_df = summarize(df, [*keys, *value_cols], frequency="count(*)")
    totals_df = with_running_totals(
        counts_df,
        keys,
        value_cols,
        magnitude_slice(value_cols[0]),
        {"at_or_below": "frequency"},
    )
    return totals_df.withColumnRenamed("at_or_below_in_all", "population")


def exact_percentile(value_col: str, percent: int) -> str:
    """Build a nearest-rank percentile aggregate over the output of :func:`compute_cumulative_distribution`."""
    return (
        f"min({value_col}) FILTER (WHERE at_or_below * 100 >= population * {percent})"
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add ``rank_col`` (one plus the number of the key's rows with greater values) and ``<rank_col>_percentile``.

    The percentile is the fraction of the key's rows at or below the current row. Rows with a null key
    get nulls. The input is scanned twice, so ``pin`` it if it is expensive to compute.
    """
    ranks_df = project(
        compute_cumulative_distribution(df, keys, value_cols),
        *keys,
        *value_cols,
        **{
            rank_col: "population - at_or_below + 1",
            f"{rank_col}_percentile": "at_or_below / population",
        },
    )
    return lookup(df, ranks_df, [*keys, *value_cols])
