"""Joins that stay balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rookhouse.functions.text import identifier
from rookhouse.operators.frames import (
    ROWS_THROUGH_CURRENT,
    filter_valid,
    project,
    summarize,
    union_by_name,
)
from rookhouse.operators.slices import Histories

_NUM_SALT_BUCKETS = 1024
_BROADCAST_ROWS = 250_000


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow DataFrame with this many rows is small enough to broadcast."""
    return row_count <= _BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast threshold."""
    return broadcast(df) if is_broadcastable(row_count) else df


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df`` using null-safe equality on the join keys.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning, which rules out the usual join back to a per-key
    aggregate. Null-safe keys are hashed differently from grouping keys, so this join always has its
    own shuffles and can always be split. A small lookup table is still broadcast.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return rows.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def fan_out(df: DataFrame, members: DataFrame, member_key: str) -> DataFrame:
    """Cross join ``df`` with ``members``, for results that require one row per pair.

    Members are hashed into salt buckets and each row of ``df`` is replicated to every bucket, so the
    work is an evenly distributed equi-join and neither side has to fit in memory.
    """
    salted_df = project(
        members, "*", _lane=f"pmod(hash({member_key}), {_NUM_SALT_BUCKETS})"
    )
    return salted_df.join(
        project(df, "*", _lane=f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1}))"),
        "_lane",
    ).drop("_lane")


def asof_join_unique(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    inclusive: bool = True,
) -> DataFrame:
    """Perform :func:`asof_join_backward` for a left side that is unique by key and time.

    The two sides are unioned and sorted per key, so no candidate pairs are generated. A skewed key is
    split into slices, each seeded with the last right row before it.
    """
    if left_df.schema[left_time].dataType != right_df.schema[right_time].dataType:
        raise TypeError(f"{left_time} and {right_time} must have the same type.")
    right_cols = [
        right_time,
        *(column for column in right_df.columns if column not in (*keys, right_time)),
    ]
    valid_right_df = filter_valid(right_df, [*keys, right_time])
    deduplicated_right_df = summarize(
        valid_right_df,
        [*keys, right_time],
        _match=f"max(struct({', '.join(right_cols)}))",
    )
    right_events_df = project(
        deduplicated_right_df,
        *keys,
        "_match",
        _at=right_time,
        _turn="0" if inclusive else "2",
    )
    left_events_df = project(left_df, "*", _at=left_time, _turn="1")
    histories = Histories(
        union_by_name([left_events_df, right_events_df]), keys, ["_at", "_turn"]
    )
    seeded_df = histories.carry(histories.rows, "_seed", "max", "_match")
    matched_df = project(
        seeded_df,
        "*",
        _latest=f"coalesce(last(_match, true) {histories.over(ROWS_THROUGH_CURRENT)}, _seed)",
    )
    return project(
        matched_df.filter("_turn = 1"), *map(identifier, left_df.columns), "_latest.*"
    )


def asof_join_backward(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    inclusive: bool = True,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    If ``inclusive`` is false, the right row must be strictly earlier. Ties on time are broken by the
    remaining right columns in order, keeping the greatest. Left rows with no match or a null time
    get nulls. The left side is scanned twice, so ``pin`` it if it is expensive to compute.
    """
    join_keys = [*keys, left_time]
    matches_df = asof_join_unique(
        project(left_df, *join_keys).distinct(),
        right_df,
        keys,
        left_time,
        right_time,
        inclusive,
    )
    return lookup(left_df, matches_df, join_keys)
