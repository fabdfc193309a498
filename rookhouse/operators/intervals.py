"""Split and count half-open intervals (``start_dt`` inclusive, ``end_dt`` exclusive)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rookhouse.functions.times import MICROSECOND, period_number, period_start
from rookhouse.operators.frames import project, summarize
from rookhouse.operators.joins import lookup
from rookhouse.operators.ordered import with_running_totals
from rookhouse.operators.slices import time_slice
from rookhouse.session import pin


def period_bounds_exprs(period_seconds: int) -> tuple[str, str]:
    """Return SQL expressions for the numbers of the first and last periods that an interval overlaps."""
    return period_number("start_dt", period_seconds), period_number(
        f"(end_dt - {MICROSECOND})", period_seconds
    )


def split_intervals_by_period(
    intervals_df: DataFrame, period_seconds: int
) -> DataFrame:
    """Split each interval into one row per ``period`` it overlaps, with bounds clipped to that period."""
    first_period, last_period = period_bounds_exprs(period_seconds)
    periods_df = project(
        intervals_df.filter("start_dt < end_dt"),
        "*",
        period=f"explode(sequence({first_period}, {last_period}))",
    )
    return project(
        periods_df,
        "* EXCEPT (start_dt, end_dt)",
        start_dt=f"greatest(start_dt, {period_start('period', period_seconds)})",
        end_dt=f"least(end_dt, {period_start('period + 1', period_seconds)})",
    )


def count_overlaps(
    intervals_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """For each interval, count the others with the same key that are ``overlapping`` it and ``running_at_start``.

    An interval overlaps those that start before it ends, minus those that have ended by its start.
    Both are running counts over the endpoints (a sweep line), so the cost doesn't depend on the
    number of overlapping pairs.
    """
    interval_keys = [*keys, "start_dt", "end_dt"]
    valid_df = pin(
        project(
            intervals_df.filter("start_dt < end_dt"),
            *keys,
            id_col,
            "start_dt",
            "end_dt",
        )
    )
    deduplicated_df = summarize(valid_df, interval_keys, copies="count(*)")
    endpoints_df = deduplicated_df.selectExpr(
        "*", "stack(2, start_dt, 1, end_dt, 0) AS (at, is_start)"
    )
    sums = {"started": "copies * is_start", "ended": "copies * (1 - is_start)"}
    counts_df = summarize(
        with_running_totals(
            endpoints_df, keys, ["at", "is_start"], time_slice(endpoints_df, "at"), sums
        ),
        interval_keys,
        overlapping="sum(IF(is_start = 1, -ended, started)) - 1",
        running_at_start="sum(is_start * (started - ended)) - 1",
    )
    return lookup(valid_df, counts_df, interval_keys)
