"""Write web pages to WARC archives and read archives in parallel by byte range.

A task starting mid-archive can't distinguish a record from a payload that looks like one, since an
archived page may itself contain an archive. Tasks therefore emit *candidates*, each with the offset where
the next record would start. The actual records are those reachable from offset 0, found by pointer
jumping within each range and then across ranges. No record content is shuffled.

Archives can be stored on any file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rookhouse.llm.arrays import rebatch_by_bytes
from rookhouse.llm.warc_records import ArchiveRange, Record, base32_sha1, format_record
from rookhouse.operators.frames import create_empty_df, project, summarize
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import broadcast_if_small, lookup
from rookhouse.session import stage_as_parquet
from rookhouse.sources.paths import Folder

RANGE_BYTES = 8 << 20

_CHUNK_BYTES = 4 << 20
# Standard WARC profile for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_FIELD_COLUMNS, pa.string())
    | {
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path, which is unescaped, to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{page_id} {digest}'.encode()).digest(), version=3)}>"


def _format_page_record(page: dict, date: str, gzip_level: int | None) -> bytes:
    payload = page["payload"]
    is_revisit = page["response_id"] not in (None, page["page_id"])
    digest = base32_sha1(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["response_id"], digest) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    return format_record(
        fields,
        _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload),
        gzip_level,
    )


def _with_response_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``response_id`` to pages with duplicate payloads. Only the digests of duplicates are joined."""
    rows = project(
        pages,
        page_id="CAST(page_id AS BIGINT)",
        url="CAST(url AS BINARY)",
        payload="CAST(coalesce(html, '') AS BINARY)",
    )
    hashed = project(rows, "*", content="unhex(sha2(payload, 256))")
    eligible = hashed.where(f"length(payload) >= {min_revisit_bytes}")
    groups = summarize(
        eligible, ["content"], response_id="max(page_id)", pages="count(*)"
    )
    duplicates, metrics = materialize_iteration(
        groups.where("pages > 1").drop("pages"), payloads="count(*)"
    )
    return hashed.join(
        broadcast_if_small(duplicates, metrics["payloads"]), "content", "left"
    ).drop("content")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
) -> DataFrame:
    """Write one archive per partition to a new folder and return each one's ``name`` and ``records`` count.

    Each row becomes a record with UTF-8 ``html`` as its payload (empty if null) and ``page_id`` in the
    ``Page-ID`` header. Payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the
    highest ID are written as responses, and the rest as revisit records without a payload. Null IDs rank
    lowest. A null or empty ``url`` becomes ``about:blank``, other columns are dropped, and empty partitions
    produce no archive. Set ``gzip_level`` to None to write uncompressed archives.

    Each archive is written to a temporary file and renamed after its partition on completion, so task
    retries are idempotent.
    """
    target = Folder(pages.sparkSession, folder)
    if target.last_name("*"):
        raise FileExistsError(f"{folder} is not empty.")
    location = target.qualified()
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    extension = "warc" if gzip_level is None else "warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = rebatch_by_bytes(batches, _CHUNK_BYTES, "payload")
        record_count = 0
        if (chunk := next(chunks, None)) is None:
            return
        fs, root = _resolve_path(location)
        name = f"part-{TaskContext.get().partitionId():05d}.{extension}"
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        fs.create_dir(root)
        with fs.open_output_stream(temp_path, compression=None) as archive:
            while chunk is not None:
                archive.write(
                    b"".join(
                        _format_page_record(page, date, gzip_level)
                        for page in chunk.to_pylist()
                    )
                )
                record_count, chunk = record_count + len(chunk), next(chunks, None)
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"name": [name], "records": [record_count]})

    return stage_as_parquet(
        _with_response_ids(pages, min_revisit_bytes).mapInArrow(
            write_partition, "name STRING, records BIGINT"
        )
    )


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, ArchiveRange]]:
    for batch in batches:
        for split in batch.to_pylist():
            fs, path = _resolve_path(split["path"])
            with fs.open_input_file(path) as file:
                yield split, ArchiveRange(file, split["start"], split["end"])


def _find_candidate_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's ``start`` offset and the ``exit`` offset where its chain leaves the range or breaks."""
    for split, archive in _open_ranges(batches):
        candidates = [
            (offset, record.end)
            for offset in archive.magic_offsets()
            if (record := archive.record_at(offset, False))
        ]
        if not candidates:
            continue
        starts, next_offsets = np.array(candidates, np.int64).T
        next_indices = np.minimum(
            np.searchsorted(starts, next_offsets), len(starts) - 1
        )
        tail_indices = np.where(
            starts[next_indices] == next_offsets, next_indices, np.arange(len(starts))
        )
        while ((jumped := tail_indices[tail_indices]) != tail_indices).any():
            tail_indices = jumped
        yield pa.record_batch(
            {
                "path": [split["path"]] * len(starts),
                "start": starts,
                "exit": next_offsets[tail_indices],
            }
        )


def _filter_reachable_candidates(candidates: DataFrame, max_ranges: int) -> DataFrame:
    """Return the candidates where the chain from offset 0 enters a range. Each iteration doubles the jump length."""
    join_keys = ["path", "start"]
    targets = project(candidates, "path", start="explode(array(0L, exit))").distinct()
    state = stage_as_parquet(
        project(
            candidates.join(targets, join_keys, "left_semi"),
            "*",
            jump="exit",
            reached="start = 0",
        )
    )
    for _ in range((max_ranges - 1).bit_length()):
        reached_targets = project(
            state.where("reached"), "path", start="jump", arrived="true"
        ).distinct()
        next_jumps = project(state, "path", "jump AS further", "start AS jump")
        joined = state.join(reached_targets, join_keys, "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        updates = {
            "jump": "coalesce(further, jump)",
            "reached": "reached OR arrived IS NOT NULL",
        }
        state = stage_as_parquet(project(joined, *join_keys, "exit", **updates))
    return state.where("reached").select(*join_keys, "exit")


def _record_to_row(path: str, offset: int, record: Record, with_payloads: bool) -> dict:
    payload = record.payload()
    fields = {
        column: record.fields.get(name) for column, name in _FIELD_COLUMNS.items()
    }
    payload_stats = {
        "payload_bytes": len(payload),
        "payload_digest": base32_sha1(payload),
    }
    return {
        "path": path,
        "offset": offset,
        **fields,
        **payload_stats,
        "payload": payload if with_payloads else None,
    }


def read_warc(
    spark: SparkSession,
    folder: str,
    with_payloads: bool = True,
    range_bytes: int = RANGE_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per record, or no rows if there are none.

    The columns are the record's ``path`` and ``offset``; ``record_type``, ``record_id``, ``refers_to_record``,
    ``target_uri``, ``date``, ``stated_digest`` and ``page_id`` (null if the header field is missing); and the
    stored ``payload`` (empty for revisits) with its ``payload_bytes`` and ``payload_digest``.
    If ``with_payloads`` is false, ``payload`` is null but its size and digest are still computed.

    A corrupt or truncated archive raises an error. With ``allow_damage``, it is read up to the first invalid record.
    """
    schema = from_arrow_schema(_RECORD_SCHEMA)
    select_exprs = [
        "try_cast(page_id AS BIGINT) AS page_id" if name == "page_id" else name
        for name in schema.names
    ]
    if Folder(spark, folder).last_name("*.{warc,warc.gz}") is None:
        return project(create_empty_df(spark, schema.toDDL()), *select_exprs)
    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).where("length > 0")
    file_sizes = project(
        listing, "path", "length", ranges=f"(length - 1) div {range_bytes} + 1"
    )
    archives, metrics = materialize_iteration(
        file_sizes, most="coalesce(max(ranges), 1)", size="coalesce(sum(length), 0)"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, metrics["size"] // (8 * RANGE_BYTES)
    )

    starts = project(
        archives, "*", start=f"explode(sequence(0L, length - 1, {range_bytes}))"
    )
    splits = project(
        starts, "path", "start", end=f"least(start + {range_bytes}, length)"
    )
    candidates = stage_as_parquet(
        splits.repartition(num_partitions).mapInArrow(
            _find_candidate_offsets, "path STRING, start BIGINT, exit BIGINT"
        )
    )
    entry_points = _filter_reachable_candidates(candidates, metrics["most"])
    if not allow_damage:
        chain_ends = archives.join(
            summarize(entry_points, ["path"], end="max(exit)"), "path", "left"
        )
        if corrupt := chain_ends.fillna({"end": 0}).where("end != length").take(1):
            raise ValueError(
                f"{corrupt[0].path} holds no whole record at offset {corrupt[0].end}."
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, archive in _open_ranges(batches):
            offset = split["start"]
            rows = []
            buffered_bytes = 0
            while offset < split["exit"]:
                record = archive.record_at(offset)
                rows.append(
                    _record_to_row(split["path"], offset, record, with_payloads)
                )
                offset = record.end
                buffered_bytes = buffered_bytes + len(record.block)
                if buffered_bytes >= _CHUNK_BYTES or offset == split["exit"]:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0

    verified_splits = project(
        entry_points, "*", end=f"least(exit, start + {range_bytes})"
    )
    return project(
        verified_splits.repartition(num_partitions).mapInArrow(read_partition, schema),
        *select_exprs,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Revisits take their payload size and digest from the referenced response, with its page ID as
    ``refers_to``. All three are null if that response is missing from ``records``.
    """
    payload_columns = ("payload_bytes", "payload_digest")
    records = stage_as_parquet(
        records.select(
            "page_id", *payload_columns, "record_type", "record_id", "refers_to_record"
        )
    )
    responses = summarize(
        project(
            records.where("record_type = 'response'"),
            "page_id",
            *payload_columns,
            refers_to_record="record_id",
        ),
        ["refers_to_record"],
        refers_to="max(page_id)",
        **{name: f"max({name})" for name in payload_columns},
    )
    is_revisit = "record_type <=> 'revisit'"
    columns = ["page_id", *payload_columns, "record_type"]
    revisits = lookup(
        records.where(is_revisit).drop(*payload_columns),
        responses,
        ["refers_to_record"],
    )
    non_revisits = project(
        records.where(f"NOT {is_revisit}"), *columns, refers_to="CAST(NULL AS BIGINT)"
    )
    return non_revisits.unionByName(revisits.select(*columns, "refers_to"))
