"""Sessionize intervals (``start_dt``, ``end_dt``) by inactivity gap.

Both strategies first aggregate intervals that start together, then scan each key's history in order.
A skewed key is split into slices regardless of how its intervals are distributed in time, and only
one summary row per slice is combined across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rookhouse.functions.logic import is_distinct_from
from rookhouse.functions.times import (
    add_seconds,
    duration,
    period_number,
    seconds_between,
)
from rookhouse.operators.frames import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    project,
    summarize,
)
from rookhouse.operators.slices import Histories


def _session_start_flag_expr(previous_end: str, gap_seconds: str | float) -> str:
    """Build an expression that is 1 if ``previous_end`` is null or more than the gap before ``start_dt``, else 0."""
    is_within_gap = f"start_dt - {previous_end} <= {duration(gap_seconds)}"
    return f"CAST({is_distinct_from(is_within_gap, 'true')} AS INT)"


def _session_agg_exprs(sums: Sequence[str]) -> dict[str, str]:
    return {
        "start_dt": "min(start_dt)",
        "end_dt": "max(end_dt)",
        **{name: f"sum({name})" for name in sums},
    }


def _aggregate_sessions(
    histories: Histories,
    flagged_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per session, numbered by the running total of ``_opened``."""
    seeded_df = histories.carry(flagged_df, "_opened_before", "sum", "_opened")
    numbered_df = project(
        seeded_df,
        "*",
        session_no=f"coalesce(_opened_before, 0) + sum(_opened) {histories.over(ROWS_THROUGH_CURRENT)}",
    )
    return summarize(numbered_df, [*keys, "session_no"], **_session_agg_exprs(sums))


def chain_intervals(
    intervals_df: DataFrame, keys: Sequence[str], gap_seconds: float
) -> DataFrame:
    """Build sessions by measuring each gap from the end of the immediately preceding interval.

    Intervals are ordered by start, then end. ``session_no`` counts the session starts at or before an
    interval's start, so equal starts share a session. Since only the preceding interval is compared, a
    zero-length interval inside a long one can end a session early, and sessions can overlap.
    """
    # Among equal starts, an interval that ends more than the gap before it starts makes the next one a session start.
    tied_session_starts = f"sum({_session_start_flag_expr('end_dt', gap_seconds)}) - {_session_start_flag_expr('max(end_dt)', gap_seconds)}"
    starts_df = summarize(
        intervals_df,
        [*keys, "start_dt"],
        _inner=tied_session_starts,
        end_dt="max(end_dt)",
    )
    histories = Histories(starts_df, keys, ["start_dt"])
    seeded_df = histories.carry(
        histories.rows, "_last", "max", "struct(start_dt, end_dt)"
    )
    previous_end = f"coalesce(lag(end_dt) {histories.over()}, _last.end_dt)"
    return _aggregate_sessions(
        histories,
        project(
            seeded_df,
            "*",
            _opened=f"_inner + {_session_start_flag_expr(previous_end, gap_seconds)}",
        ),
        keys,
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    gap_seconds: float,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Build non-overlapping sessions by measuring each gap from the running maximum end time.

    Intervals that end before they start are dropped. ``session_no`` counts from 1 in time order,
    and the columns in ``sums`` are summed per session.
    """
    # Intervals that start in the same gap-sized time bucket always share a session, so pre-aggregate them.
    bucket_expr = period_number("start_dt", max(gap_seconds, 1e-6))
    bucketed_df = project(
        intervals_df.filter("end_dt >= start_dt"), "*", _cell=bucket_expr
    )
    return merge_fragments(
        summarize(bucketed_df, [*keys, "_cell"], **_session_agg_exprs(sums)),
        keys,
        gap_seconds,
        sums,
    )


def merge_fragments(
    fragments_df: DataFrame,
    keys: Sequence[str],
    gap_seconds: str | float,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge intervals with distinct start times into sessions (the second stage of :func:`merge_intervals`).

    ``gap_seconds`` may be the name of a key column.
    """
    histories = Histories(
        project(fragments_df, *keys, "start_dt", "end_dt", *sums), keys, ["start_dt"]
    )
    seeded_df = histories.carry(histories.rows, "_reached", "max", "end_dt")
    max_previous_end = (
        f"greatest(_reached, max(end_dt) {histories.over(ROWS_BEFORE_CURRENT)})"
    )
    return _aggregate_sessions(
        histories,
        project(
            seeded_df,
            "*",
            _opened=_session_start_flag_expr(max_previous_end, gap_seconds),
        ),
        keys,
        sums,
    )


def padded_bounds(pad_seconds: float) -> dict[str, str]:
    """Return expressions for a session's start, end and duration, padded by ``pad_seconds`` at both ends."""
    return {
        "session_start_dt": add_seconds("start_dt", -pad_seconds),
        "session_end_dt": add_seconds("end_dt", pad_seconds),
        "session_duration_seconds": seconds_between(
            "session_start_dt", "session_end_dt"
        ),
    }
