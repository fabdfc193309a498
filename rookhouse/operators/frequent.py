"""Find frequent items (heavy hitters) in high-cardinality data, in one pass with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rookhouse.operators.frames import filter_valid, project, summarize
from rookhouse.session import pin


def frequent_items(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return each string ``item`` that makes up at least a fraction ``support`` of the ``total`` non-null values.

    Each task keeps a Misra-Gries summary of 4 / support counters, and only the summaries are shuffled.
    ``occurrences`` undercounts by at most support * total / 4, so there are no false negatives and no
    item below three quarters of the threshold is reported.
    """
    num_counters = math.ceil(4 / support)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("item", pa.string()), ("occurrences", pa.int64())])

        def merge_and_prune(summaries: list[pa.Table]) -> pa.Table:
            merged = (
                pa.concat_tables(summaries)
                .group_by("item", use_threads=False)
                .aggregate([("occurrences", "sum")])
            )
            counts = merged["occurrences_sum"].to_numpy()
            cutoff = (
                np.partition(counts, -num_counters - 1)[-num_counters - 1]
                if len(counts) > num_counters
                else 0
            )
            return pa.table([merged["item"], counts - cutoff], schema).filter(
                counts > cutoff
            )

        summaries, buffered_count, row_count = [], 0, 0
        for batch in batches:
            summaries.append(pa.table(pc.value_counts(batch["item"]).flatten(), schema))
            buffered_count = buffered_count + len(summaries[-1])
            row_count = row_count + len(batch)
            if buffered_count > 4 * num_counters:
                summaries, buffered_count = [merge_and_prune(summaries)], num_counters
        if row_count:
            yield from merge_and_prune(summaries).to_batches()
            yield pa.record_batch([[None], [row_count]], schema=schema)

    items_df = project(filter_valid(df, [column]), item=column)
    summaries_df = items_df.mapInArrow(
        summarize_partition, "item STRING, occurrences BIGINT"
    )
    merged_df = pin(summarize(summaries_df, ["item"], occurrences="sum(occurrences)"))
    total = project(merged_df.filter("item IS NULL"), "occurrences").scalar()
    return merged_df.withColumn("total", total).filter(
        f"item IS NOT NULL AND occurrences * {num_counters} >= 3 * total"
    )
