"""Select and flag the first, last and top-ranked rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, get

from rookhouse.operators.frames import (
    filter_valid,
    over,
    project,
    repartition_for_compute,
    summarize,
    union_by_name,
)
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import is_broadcastable, lookup
from rookhouse.session import stage_as_parquet

_EXPLODE_CHUNK_SIZE = 1000
_MAX_BLOOM_FILTER_WORDS = 1 << 22


def top_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int, rank: str
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in the ``rank`` column.

    Spark applies the limit to each input partition before the shuffle, so even for a skewed key a
    task receives at most ``count`` rows from each partition.
    """
    return project(rows, "*", **{rank: f"row_number() {over(keys, order_by)}"}).filter(
        f"{rank} <= {count}"
    )


def get_first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_rows(rows, keys, order_by, 1, "_rank").drop("_rank")


def flag_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Keep all rows and flag the first per key in sort order. Only one is flagged, even among duplicates.

    Duplicates are collapsed into counts before any shuffle and expanded again at the end, with large
    groups spread across tasks. ``enrich`` may add columns to the deduplicated rows.
    """
    deduplicated_df, metrics = materialize_iteration(
        summarize(rows, rows.columns, _copies="count(*)"),
        most="coalesce(max(_copies), 0)",
    )
    latest_df = project(
        get_first_row_per_key(deduplicated_df, keys, [*order_by, *rows.columns]),
        *rows.columns,
        _won="true",
    )
    enriched_df = enrich(lookup(deduplicated_df, latest_df, rows.columns))
    chunks_df = project(
        enriched_df,
        "*",
        _first=f"explode(sequence(1L, _copies, {_EXPLODE_CHUNK_SIZE}))",
    )
    if metrics["most"] > _EXPLODE_CHUNK_SIZE:
        chunks_df = repartition_for_compute(chunks_df, [*keys, "_first"])
    expanded_df = project(
        chunks_df,
        "*",
        _copy=f"explode(sequence(_first, least(_first + {_EXPLODE_CHUNK_SIZE - 1}, _copies)))",
    )
    return project(
        expanded_df,
        "* EXCEPT (_copies, _won, _first, _copy)",
        **{flag: "_won IS NOT NULL AND _copy = 1"},
    )


def _build_bloom_filter(
    listed: DataFrame, columns: Sequence[str], row_count: int
) -> Column:
    """Build a Bloom filter predicate (at most 32 MB) matching all rows in ``listed``, with few false positives."""
    num_words = min(row_count, _MAX_BLOOM_FILTER_WORDS)
    hash_expr = f"xxhash64({', '.join(columns)})"
    word_index = f"CAST(pmod({hash_expr} >> 18, {num_words}) AS INT)"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST({hash_expr} >> {shift} & 63 AS INT))"
        for shift in (0, 6, 12)
    )
    zero_words_df = project(
        listed.sparkSession.range(num_words), word="CAST(id AS INT)", bits="0L"
    )
    words_df = summarize(
        union_by_name([project(listed, word=word_index, bits=bitmask), zero_words_df]),
        ["word"],
        bits="bit_or(bits)",
    )
    bit_array = stage_as_parquet(
        summarize(
            words_df, [], words="sort_array(collect_list(struct(word, bits))).bits"
        )
    ).scalar()
    return get(bit_array, expr(word_index)).bitwiseAND(expr(bitmask)) == expr(bitmask)


def flag_extremes(
    rows: DataFrame, keys: Sequence[str], time_col: str, first: str, last: str
) -> DataFrame:
    """Flag the rows at each key's earliest and latest time, including ties. A null time gives null flags.

    The input is not shuffled if the bounds are small enough to broadcast. Otherwise a Bloom filter
    selects the few candidate rows, and only those are shuffled for the join.
    """
    join_keys = [*keys, time_col]
    bounds_df = summarize(
        filter_valid(rows, [time_col]),
        keys,
        _least=f"min({time_col})",
        _greatest=f"max({time_col})",
    )
    extremes_df = project(
        bounds_df,
        "*",
        **{time_col: "explode(array_distinct(array(_least, _greatest)))"},
    )
    extremes_df, metrics = materialize_iteration(extremes_df, count="count(*)")
    if is_broadcastable(metrics["count"]):
        joined_df = lookup(rows, broadcast(extremes_df), join_keys)
    else:
        is_candidate = _build_bloom_filter(extremes_df, join_keys, metrics["count"])
        joined_df = union_by_name(
            [
                lookup(rows.filter(is_candidate), extremes_df, join_keys),
                rows.filter(~is_candidate),
            ]
        )
    flag_exprs = {
        first: f"IF({time_col} IS NULL, NULL, {time_col} <=> _least)",
        last: f"IF({time_col} IS NULL, NULL, {time_col} <=> _greatest)",
    }
    return project(joined_df, "* EXCEPT (_least, _greatest)", **flag_exprs)
