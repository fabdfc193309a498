"""Run-length encoding of each key's history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rookhouse.functions.logic import is_distinct_from
from rookhouse.operators.frames import ROWS_THROUGH_CURRENT, over, project, summarize
from rookhouse.operators.slices import assign_balanced_slices, time_slice


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    sums: Mapping[str, str] | None = None,
    lasts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run.

    ``order_by`` must start with a time column and be non-null and unique within a key. The result has
    the keys, the values, ``first_at``, ``last_at``, ``run_length``, the named ``sums`` over the
    run, the named ``lasts`` from its last row, and ``next_run``: a struct of the following run's
    ``first_at`` and values, null on the key's last run.

    Runs are detected within time slices. Only a slice's first and last runs can cross a slice boundary,
    so only those are merged in a per-key window partition; the rest stay partitioned by slice.
    """
    sums = {"run_length": "1", **(sums or {})}
    lasts = lasts or {}
    time_col = order_by[0]
    value_struct = f"struct({', '.join(value_cols)})"
    slice_keys = [*keys, "_slice"]

    slice_expr = time_slice(df, time_col)
    times_can_tie = len(order_by) > 1
    sliced_df = (
        assign_balanced_slices(df, keys, order_by, slice_expr)
        if times_can_tie
        else project(df, "*", _slice=slice_expr)
    )
    flagged_df = project(
        sliced_df,
        "*",
        _changed=is_distinct_from(
            value_struct, f"lag({value_struct}) {over(slice_keys, order_by)}"
        ),
        _place=f"row_number() {over(slice_keys, order_by)}",
    )
    fragments_df = summarize(
        project(
            flagged_df,
            "*",
            _fragment=f"sum(CAST(_changed AS INT)) {over(slice_keys, order_by, ROWS_THROUGH_CURRENT)}",
        ),
        [*slice_keys, "_fragment", *value_cols],
        first_at=f"min({time_col})",
        last_at=f"max({time_col})",
        **{name: f"sum({expr})" for name, expr in sums.items()},
        **{name: f"max_by({column}, _place)" for name, column in lasts.items()},
    )

    run_start_struct = f"struct(first_at, {', '.join(value_cols)})"
    merge_keys = [*keys, "_lane"]
    fragment_order = ["_slice", "_fragment"]
    with_next_df = project(
        fragments_df,
        "*",
        _next=f"lead({run_start_struct}) {over(slice_keys, ['_fragment'])}",
    )
    with_merge_key_df = project(
        with_next_df, "*", _lane="IF(_fragment = 1 OR _next IS NULL, NULL, _slice)"
    )
    flagged_fragments_df = project(
        with_merge_key_df,
        "*",
        _changed=f"_fragment > 1 OR {is_distinct_from(value_struct, f'lag({value_struct}) {over(merge_keys, fragment_order)}')}",
        next_run=f"coalesce(_next, lead({run_start_struct}) {over(merge_keys, fragment_order)})",
    )
    runs_df = summarize(
        project(
            flagged_fragments_df,
            "*",
            _run=f"sum(CAST(_changed AS INT)) {over(merge_keys, fragment_order, ROWS_THROUGH_CURRENT)}",
        ),
        [*merge_keys, "_run", *value_cols],
        first_at="min(first_at)",
        last_at="max(last_at)",
        **{name: f"sum({name})" for name in sums},
        **{name: f"max_by({name}, _slice)" for name in [*lasts, "next_run"]},
    )
    return runs_df.drop("_lane", "_run")
