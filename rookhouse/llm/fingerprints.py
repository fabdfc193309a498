"""Paragraph-level document fingerprints based on invertible Bloom lookup tables (IBLTs).

Each paragraph digest is hashed to one cell in each of three rows. A cell stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting the tables of two versions cancels shared paragraphs.
The difference is decoded by peeling: recover the digest from a pure (single-entry) cell, remove it from
its other cells and repeat. If non-empty cells remain, decoding is retried with a larger table.
See Eppstein et al., "What's the Difference? Efficient Set Reconciliation without Prior Context".
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from rookhouse.functions.text import identifier
from rookhouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
    rebatch_by_bytes,
)
from rookhouse.operators.frames import project

_NUM_HASHES = 3
_BATCH_BYTES = 2 << 20
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checksums", "<u8")])
_COMPARISON_SCHEMA = "STRUCT<fingerprint STRING, likeness DOUBLE, removed ARRAY<BIGINT>, added ARRAY<BIGINT>, cells BIGINT>"


def hash_paragraphs(text: bytes) -> list[int]:
    """Return a 64-bit digest of each stripped, non-blank line. Repeated lines get distinct digests."""
    occurrences: dict[bytes, int] = {}
    digests = []
    for paragraph in filter(None, map(bytes.strip, text.splitlines())):
        occurrences[paragraph] = occurrence = occurrences.get(paragraph, -1) + 1
        digests.append(xxh3_64_intdigest(paragraph, occurrence))
    return digests


def _hash_paragraphs_batch(texts: pa.Array) -> pa.ListArray:
    return pa.array(
        map(hash_paragraphs, texts.cast(pa.binary()).to_pylist()), pa.list_(pa.uint64())
    )


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests)


def _update_tables(
    tables: np.ndarray,
    table_ids: np.ndarray,
    digests: np.ndarray,
    signs: np.ndarray | int,
) -> None:
    """Insert (sign 1) or delete (sign -1) each digest in its table, in place."""
    width = tables.shape[2]
    checksums = _compute_checksums(digests)
    for row in range(_NUM_HASHES):
        cell_indices = (
            table_ids,
            row,
            (
                mix64(digests + np.uint64(width * _NUM_HASHES + row)) % np.uint64(width)
            ).astype(np.intp),
        )
        np.add.at(tables["count"], cell_indices, signs)
        np.bitwise_xor.at(tables["digests"], cell_indices, digests)
        np.bitwise_xor.at(tables["checksums"], cell_indices, checksums)


def _build_tables(paragraphs: pa.ListArray, width: int) -> np.ndarray:
    tables = np.zeros((len(paragraphs), _NUM_HASHES, width), _CELL_DTYPE)
    _update_tables(
        tables,
        offsets_to_parent_indices(paragraphs.offsets.to_numpy()),
        paragraphs.flatten().to_numpy(),
        1,
    )
    return tables


def _subtract_tables(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left.copy()
    difference["count"] -= right["count"]
    difference["digests"] ^= right["digests"]
    difference["checksums"] ^= right["checksums"]
    return difference


def _decode_tables(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Peel the tables in place and return the table indices, digests and signs of the recovered entries."""
    decoded, row, rows_without_progress = [], 0, 0
    while rows_without_progress < _NUM_HASHES:
        table_ids, buckets = np.nonzero(np.abs(tables["count"][:, row]) == 1)
        cells = tables[table_ids, row, buckets]
        is_pure = cells["checksums"] == _compute_checksums(cells["digests"])
        table_ids = table_ids[is_pure]
        digests = cells["digests"][is_pure]
        signs = cells["count"][is_pure]
        _update_tables(tables, table_ids, digests, -signs)
        decoded.append((table_ids, digests, signs))
        row = (row + 1) % _NUM_HASHES
        rows_without_progress = 0 if len(table_ids) else rows_without_progress + 1
    return tuple(map(np.concatenate, zip(*decoded)))


def _to_base64(tables: np.ndarray) -> pa.StringArray:
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )


def _compare_fingerprints(
    base: pa.ListArray, base_tables: np.ndarray, other: pa.ListArray
) -> pa.StructArray:
    width = base_tables.shape[2]
    other_tables = _build_tables(other, width)
    pending = np.arange(len(base))
    difference = _subtract_tables(base_tables, other_tables)
    recovered = []
    cell_counts = np.zeros(len(base), np.int64)
    while len(pending):
        table_ids, digests, signs = _decode_tables(difference)
        decode_failed = (difference != np.zeros((), _CELL_DTYPE)).any(axis=(1, 2))
        fully_decoded = ~decode_failed[table_ids]
        recovered.append(
            (
                pending[table_ids[fully_decoded]],
                digests[fully_decoded].view(np.int64),
                signs[fully_decoded],
            )
        )
        cell_counts[pending] = _NUM_HASHES * width
        pending, width = pending[decode_failed], 2 * width
        difference = _subtract_tables(
            _build_tables(base.take(pending), width),
            _build_tables(other.take(pending), width),
        )

    table_ids, digests, signs = map(np.concatenate, zip(*recovered))
    order = np.lexsort((digests, table_ids))
    removed, added = (
        list_array(
            digests[indices],
            lengths_to_offsets(np.bincount(table_ids[indices], minlength=len(base))),
        )
        for indices in (order[signs[order] > 0], order[signs[order] < 0])
    )
    base_size = base_tables["count"][:, 0].sum(axis=1)
    intersection_size = base_size - removed.value_lengths().to_numpy()
    union_size = base_size + added.value_lengths().to_numpy()
    jaccard = np.divide(
        intersection_size, union_size, out=np.ones(len(base)), where=union_size > 0
    )
    return pa.StructArray.from_arrays(
        [_to_base64(other_tables), jaccard, removed, added, cell_counts],
        ["fingerprint", "likeness", "removed", "added", "cells"],
    )


def fingerprint_documents(
    documents: DataFrame, versions: Sequence[str] = (), width: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``n_paragraphs`` and ``fingerprint`` for each input row.

    The fingerprint is a base64-encoded IBLT of 3 * ``width`` cells. If ``versions`` names other text
    columns to compare with ``text``, the result also has a ``versions`` array with one entry per column:

    - the version's ``sha256`` and ``fingerprint``;
    - the digests of the paragraphs ``removed`` from ``text`` and ``added`` to it, in ascending order;
    - ``likeness``, the multiset Jaccard similarity of the two texts' paragraphs;
    - the number of ``cells`` used to decode the difference.

    Null texts are treated as empty, and two texts without paragraphs have similarity 1. Paragraph order
    is ignored. Duplicate rows and null ids are preserved; other columns are dropped.
    """
    if width < 1:
        raise ValueError("A table needs at least one cell per row.")
    text_exprs = [
        f"coalesce(CAST({identifier(column)} AS STRING), '')"
        for column in ("text", *versions)
    ]
    version_indices = range(1, len(text_exprs))
    metadata_columns = {
        "doc_id": "CAST(doc_id AS BIGINT)",
        "n_chars": f"CAST(length({text_exprs[0]}) AS BIGINT)",
    }
    metadata_columns |= {
        f"sha256_{i}": f"sha2({text_exprs[i]}, 256)" for i in version_indices
    }
    text_columns = {f"text_{i}": expr for i, expr in enumerate(text_exprs)}

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES, *text_columns):
            base, *others = (
                _hash_paragraphs_batch(batch[name]) for name in text_columns
            )
            tables = _build_tables(base, width)
            columns = {name: batch[name] for name in metadata_columns}
            columns |= {
                "n_paragraphs": base.value_lengths(),
                "fingerprint": _to_base64(tables),
            }
            columns |= {
                f"version_{i}": _compare_fingerprints(base, tables, other)
                for i, other in zip(version_indices, others)
            }
            yield pa.record_batch(columns)

    schema = [
        project(documents, **metadata_columns).schema.toDDL(),
        "n_paragraphs INT",
        "fingerprint STRING",
    ]
    schema += [f"version_{i} {_COMPARISON_SCHEMA}" for i in version_indices]
    fingerprints = project(documents, **metadata_columns, **text_columns).mapInArrow(
        fingerprint_batches, ", ".join(schema)
    )
    version_structs = ", ".join(
        f"struct(sha256_{i} AS sha256, version_{i}.*)" for i in version_indices
    )
    version_columns = {"versions": f"array({version_structs})"} if versions else {}
    return project(
        fingerprints,
        "doc_id",
        "n_chars",
        "n_paragraphs",
        "fingerprint",
        **version_columns,
    )
