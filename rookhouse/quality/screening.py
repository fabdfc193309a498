"""Hash-based detection of potential duplicate keys, shuffling only eight bytes per key."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rookhouse.operators.frames import project

_COUNTS_SCHEMA = "number BIGINT, seen BIGINT, bad BIGINT, filled BIGINT"
_ROWS_AT_ONCE = 1 << 20
_MIN_BUCKETS = 1024


def screen(evidence: DataFrame) -> DataFrame:
    """Count (``number``, ``bad``, ``key``) rows and find the duplicate key hashes for each ``number``.

    Output rows with a null ``hash`` sum, per number, to the counts of all rows (``seen``), invalid rows (``bad``)
    and non-null keys (``filled``). The other rows list the duplicate hashes. A key whose ``xxhash64`` isn't listed
    is guaranteed to be unique; the rest need an exact comparison to rule out hash collisions.

    Grouping by mostly unique keys doesn't reduce the data and spills all of it. Instead, each task sorts its
    hashes and packs them into one row per hash range, and the reducer holds one range in memory at a time.
    """
    num_buckets = max(
        _MIN_BUCKETS,
        4 * int(evidence.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    flush_threshold = _ROWS_AT_ONCE
    count_fields = [(name, pa.int64()) for name in ("number", "seen", "bad", "filled")]

    def pack_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [*count_fields, ("bucket", pa.int64()), ("hashes", pa.binary())]
        )
        lower_bounds = np.array(
            [bucket * 2**64 // num_buckets - 2**63 for bucket in range(num_buckets)]
        )
        is_first_bucket = np.arange(num_buckets) == 0

        def build_buckets(table: pa.Table) -> Iterator[pa.RecordBatch]:
            for number in pc.unique(table["number"]).to_pylist():
                group = table.filter(pc.equal(table["number"], number))
                hashes = np.sort(group["hash"].drop_null().to_numpy())
                totals = [
                    is_first_bucket * total
                    for total in (
                        len(group),
                        pc.sum(group["bad"]).as_py() or 0,
                        len(hashes),
                    )
                ]
                # Keep at most two copies of each hash, which is enough to detect a duplicate even for a hot key.
                hashes = np.concatenate(
                    [hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]]
                )
                offsets = 8 * np.append(
                    np.searchsorted(hashes, lower_bounds), len(hashes)
                ).astype(np.int32)
                packed = pa.Array.from_buffers(
                    pa.binary(),
                    num_buckets,
                    [None, pa.py_buffer(offsets), pa.py_buffer(hashes)],
                )
                columns = [
                    np.full(num_buckets, number),
                    *totals,
                    np.arange(num_buckets),
                    packed,
                ]
                yield pa.record_batch(columns, schema=schema).filter(
                    is_first_bucket | (np.diff(offsets) > 0)
                )

        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            if (num_rows := num_rows + len(batch)) >= flush_threshold:
                yield from build_buckets(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if buffer:
            yield from build_buckets(pa.Table.from_batches(buffer))

    def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*count_fields, ("hash", pa.int64())])
        rows = (row for batch in batches for row in batch.to_pylist())
        for (number, bucket), group in groupby(
            rows, lambda row: (row["number"], row["bucket"])
        ):
            bucket_rows = list(group)
            if bucket == 0:
                totals = {
                    name: sum(row[name] for row in bucket_rows)
                    for name, _ in count_fields[1:]
                }
                yield pa.RecordBatch.from_pylist([{"number": number, **totals}], schema)
            hashes = np.sort(
                np.frombuffer(b"".join(row["hashes"] for row in bucket_rows), np.int64)
            )
            if len(duplicates := np.unique(hashes[1:][hashes[1:] == hashes[:-1]])):
                nulls = pa.nulls(len(duplicates), pa.int64())
                yield pa.record_batch(
                    [np.full(len(duplicates), number), nulls, nulls, nulls, duplicates],
                    schema=schema,
                )

    hashed_df = project(
        evidence, "number", "bad", hash="IF(key IS NULL, NULL, xxhash64(key))"
    )
    shuffled_df = hashed_df.mapInArrow(
        pack_hashes, f"{_COUNTS_SCHEMA}, bucket BIGINT, hashes BINARY"
    ).repartition("number", "bucket")
    return shuffled_df.sortWithinPartitions("number", "bucket").mapInArrow(
        merge_buckets, f"{_COUNTS_SCHEMA}, hash BIGINT"
    )
