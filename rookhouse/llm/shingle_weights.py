"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

Nearly all shingles occur once, so joining documents to frequencies would shuffle the corpus several
times for little gain. Instead, texts are processed in size-bounded batches, identified by the ``slab`` column:

1. Each batch emits a posting of about six bytes per distinct shingle to the bucket for its hash range.
   However frequent a shingle is, its bucket receives at most one posting for it per batch.
2. Each bucket sums the counts and returns frequencies only for shingles found in multiple documents.
3. Each batch builds its documents' vectors from the returned frequencies.

Shingles unique to one document contribute only to the union of two vectors, so they are merged into
a single feature with their total weight. This preserves every weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rookhouse.llm.arrays import (
    ROW_BYTES,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    rebatch_by_bytes,
    iter_sorted_groups,
)
from rookhouse.llm.selection import row_hash
from rookhouse.llm.words import shingle_hashes, word_hashes
from rookhouse.operators.frames import project

# A posting is a 48-bit shingle hash followed by its document's index in the batch or, if the
# shingle occurs more than once in the batch, by _COUNT_FLAG and its document count.
_TAIL_BITS = np.uint64(16)
_HASH_BITS = np.uint64(48)
_COUNT_FLAG = np.uint64(1 << 15)
_NUMBER_MASK = _COUNT_FLAG - np.uint64(1)

_BATCH_BYTES = int(_NUMBER_MASK) * ROW_BYTES
# A prime, so that batch ids are distributed evenly over any number of tasks.
_BATCHES_PER_PARTITION = 1_000_003
_HASH_CHUNK_BYTES = 128 << 10
_TEXT_BYTES_PER_BUCKET = 6 << 20

_MESSAGE_SCHEMA = (
    "slab BIGINT, bucket BIGINT, postings STRUCT<first BIGINT, width INT, gaps BINARY>, frequencies BINARY,"
    " documents ARRAY<STRUCT<doc_id BIGINT, row_hash BIGINT, shingles BIGINT, content BIGINT>>"
)
_DOCUMENTS_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("doc_id", "row_hash", "shingles", "content")]
    )
)


class SparseVectorBatch(NamedTuple):
    """Sparse vectors for one batch of documents. Each document's features are in ascending order."""

    nodes: np.ndarray
    """An id for each row, unique across the corpus."""
    doc_ids: pa.Array
    row_hashes: pa.Array
    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    least_frequency: np.ndarray
    """The document frequency of each document's rarest shingles."""
    commoner_share: np.ndarray
    """The fraction of each document's weight contributed by all but its rarest shingles."""
    rarity: np.ndarray
    """The mean IDF of each document's shingles."""


def _delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Encode sorted, non-empty lists as a first value plus deltas, using the byte width of the largest delta."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[offsets[:-1]] = 0
    width = max(1, math.ceil(int(deltas.max(initial=0)).bit_length() / 8))
    packed = (
        deltas.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :width]
        .ravel()
    )
    first_values = values[offsets[:-1]].view(np.int64)
    columns = [
        first_values,
        np.full(len(first_values), width, np.int32),
        binary_array(packed, offsets * width),
    ]
    return pa.StructArray.from_arrays(columns, ["first", "width", "gaps"])


def _delta_decode(encoded: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(encoded.field("gaps"))
    widths = encoded.field("width").to_numpy()
    lengths = np.diff(byte_offsets) // widths
    offsets = lengths_to_offsets(lengths)
    padded = np.zeros((offsets[-1], 8), np.uint8)
    padded[np.repeat(np.arange(8) < widths[:, None], lengths, axis=0)] = data
    sums = np.cumsum(padded.view("<u8").ravel())
    return (
        sums
        + np.repeat(
            encoded.field("first").to_numpy().view(np.uint64) - sums[offsets[:-1]],
            lengths,
        ),
        offsets,
    )


def _build_messages(
    batch_ids: np.ndarray,
    bucket_ids: np.ndarray,
    postings: pa.Array,
    **extra_columns: pa.Array,
) -> pa.RecordBatch:
    defaults = {
        "frequencies": pa.nulls(len(postings), pa.binary()),
        "documents": pa.nulls(len(postings), _DOCUMENTS_TYPE),
    }
    return pa.record_batch(
        {
            "slab": batch_ids,
            "bucket": bucket_ids,
            "postings": postings,
            **defaults,
            **extra_columns,
        }
    )


def _build_postings(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, pa.StructArray]:
    """Return sorted postings, one per shingle occurrence, and the batch's document metadata."""
    hashes, counts = [], []
    for chunk in rebatch_by_bytes([batch], _HASH_CHUNK_BYTES, "text"):
        shingles, offsets = shingle_hashes(
            *word_hashes(*flatten_bytes(pc.utf8_lower(chunk["text"]))), shingle_words
        )
        hashes.append(shingles)
        counts.append(np.diff(offsets))
    postings = np.concatenate(hashes)
    counts = np.concatenate(counts)
    content_hashes = (
        np.add.reduceat(postings, lengths_to_offsets(counts)[:-1]) >> _TAIL_BITS
    )
    columns = [
        batch["doc_id"],
        batch["row_hash"],
        counts,
        content_hashes.view(np.int64),
    ]
    postings &= ~(_COUNT_FLAG | _NUMBER_MASK)
    postings |= np.repeat(np.arange(len(batch), dtype=np.uint16), counts)
    postings.sort()
    return postings, pa.StructArray.from_arrays(
        columns, fields=list(_DOCUMENTS_TYPE.value_type)
    )


def _emit_postings(
    batch_id: int, batch: pa.RecordBatch, shingle_words: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one message per bucket, plus one routed back to the batch with its metadata and repeated shingles."""
    occurrences, metadata = _build_postings(batch, shingle_words)
    runs = run_offsets(occurrences >> _TAIL_BITS)
    is_repeated = np.diff(runs) > 1
    postings = occurrences[runs[:-1]]
    repeated = occurrences[np.repeat(is_repeated, np.diff(runs))]
    doc_freqs = np.diff(run_offsets(repeated[run_offsets(repeated)[:-1]] >> _TAIL_BITS))
    postings[is_repeated] = (
        postings[is_repeated] & ~_NUMBER_MASK
        | _COUNT_FLAG
        | doc_freqs.astype(np.uint64)
    )

    bucket_ids = (postings >> _TAIL_BITS).view(np.int64) // math.ceil(
        (1 << int(_HASH_BITS)) / num_buckets
    )
    offsets = run_offsets(bucket_ids)
    yield _build_messages(
        np.full(len(offsets) - 1, batch_id),
        bucket_ids[offsets[:-1]],
        _delta_encode(postings, offsets),
    )
    local_postings = _delta_encode(repeated, np.unique([0, len(repeated)]))
    metadata_list = pa.ListArray.from_arrays([0, len(metadata)], metadata)
    yield _build_messages(
        np.array([batch_id]),
        np.array([~batch_id]),
        local_postings or pa.nulls(1, local_postings.type),
        documents=metadata_list,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for messages in iter_sorted_groups(batches, "bucket"):
        if messages["documents"][0].is_valid:
            yield messages
            continue
        postings, offsets = _delta_decode(messages["postings"])
        order = np.argsort(postings, kind="stable")
        sorted_postings = postings[order]
        runs = run_offsets(sorted_postings >> _TAIL_BITS)
        totals = np.add.reduceat(
            np.where(sorted_postings & _COUNT_FLAG, sorted_postings & _NUMBER_MASK, 1),
            runs[:-1],
        )
        frequencies = np.empty(len(postings), "<i8")
        frequencies[order] = np.repeat(totals, np.diff(runs))

        is_shared = frequencies > 1
        message_indices = offsets_to_parent_indices(offsets)[is_shared]
        shared_offsets = run_offsets(message_indices)
        routing_keys = (
            messages[name].to_numpy()[message_indices[shared_offsets[:-1]]]
            for name in ("slab", "bucket")
        )
        packed_freqs = binary_array(frequencies[is_shared], shared_offsets)
        yield _build_messages(
            *routing_keys,
            _delta_encode(postings[is_shared], shared_offsets),
            frequencies=packed_freqs,
        ).cast(messages.schema)


def count_shingles(documents: DataFrame, shingle_words: int) -> tuple[DataFrame, int]:
    """Return per-batch metadata and frequencies for :func:`read_vectors` to read in a task, and the document count.

    Text is lowercased and split into words on ASCII whitespace. Shingles are identified by 48-bit hashes.
    """
    text_expr = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
    texts = project(
        documents,
        doc_id="CAST(doc_id AS BIGINT)",
        row_hash=row_hash("text"),
        text=text_expr,
    )
    document_count, total_bytes = project(
        documents, "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(4 * num_partitions, total_bytes // _TEXT_BYTES_PER_BUCKET)

    def emit_partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _BATCHES_PER_PARTITION
        for batch_id, batch in enumerate(
            rebatch_by_bytes(batches, _BATCH_BYTES, "text"), first_id
        ):
            yield from _emit_postings(batch_id, batch, shingle_words, num_buckets)

    def repartition_by_key(messages: DataFrame, key_col: str) -> DataFrame:
        """Partition by key modulo the partition count. Keys are few and similar in volume, so hashing would cause skew."""
        return messages.repartitionById(
            num_partitions, expr(f"CAST(pmod({key_col}, {num_partitions}) AS INT)")
        )

    # Sort so that a task retried after executor loss produces identical batches.
    postings = texts.sortWithinPartitions("doc_id", "row_hash").mapInArrow(
        emit_partition_postings, _MESSAGE_SCHEMA
    )
    frequencies = (
        repartition_by_key(postings, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_count_document_frequencies, _MESSAGE_SCHEMA)
    )
    return (
        repartition_by_key(frequencies, "slab").sortWithinPartitions("slab", "bucket"),
        document_count,
    )


def _get_shared_postings(
    local_postings: pa.StructArray, frequency_messages: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a posting and a document frequency for every occurrence of a shingle found in multiple documents."""
    postings, _ = _delta_decode(frequency_messages["postings"])
    frequencies = flatten_bytes(frequency_messages["frequencies"])[0].view("<i8")
    is_aggregated = (postings & _COUNT_FLAG) != 0
    aggregated_hashes = np.append(
        postings[is_aggregated] >> _TAIL_BITS, np.uint64(1) << _HASH_BITS
    )
    repeated, _ = _delta_decode(local_postings.drop_null())
    indices = np.searchsorted(aggregated_hashes, repeated >> _TAIL_BITS)
    is_shared = aggregated_hashes[indices] == repeated >> _TAIL_BITS
    return (
        np.concatenate([postings[~is_aggregated], repeated[is_shared]]),
        np.concatenate(
            [
                frequencies[~is_aggregated],
                frequencies[is_aggregated][indices[is_shared]],
            ]
        ),
    )


def read_vectors(
    batches: Iterator[pa.RecordBatch], document_count: int, idf_floor: float
) -> Iterator[SparseVectorBatch]:
    """Yield the TF-IDF vectors for each document batch in a partition of the :func:`count_shingles` output.

    A shingle in d of n documents has weight ``idf_floor + (1 - idf_floor) * log(n / d) / log(n)`` per occurrence.
    """
    for messages in iter_sorted_groups(batches, "slab"):
        doc_ids, row_hashes, shingle_counts, content_hashes = messages["documents"][
            0
        ].values.flatten()
        postings, frequencies = _get_shared_postings(
            messages["postings"][:1], messages[1:]
        )
        idf = 1 - (1 - idf_floor) * np.log(frequencies) / math.log(
            max(document_count, 2)
        )
        doc_indices = (postings & _NUMBER_MASK).view(np.int64)
        unshared_counts = shingle_counts.to_numpy() - np.bincount(
            doc_indices, minlength=len(doc_ids)
        )
        docs_with_unshared = np.flatnonzero(unshared_counts)

        features = np.concatenate(
            [
                postings >> _TAIL_BITS,
                content_hashes.to_numpy().view(np.uint64)[docs_with_unshared],
            ]
        )
        keys = (
            np.concatenate([doc_indices, docs_with_unshared]).view(np.uint64)
            << _HASH_BITS
            | features
        )
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        first_indices = order[runs[:-1]]
        weights = np.concatenate([idf, unshared_counts[docs_with_unshared]])[
            first_indices
        ] * np.diff(runs)
        offsets = run_offsets(keys[first_indices] >> _HASH_BITS)
        totals = np.add.reduceat(weights, offsets[:-1])
        doc_freqs = np.concatenate([frequencies, np.ones_like(docs_with_unshared)])[
            first_indices
        ]
        min_freqs = np.minimum.reduceat(doc_freqs, offsets[:-1])
        common_fraction = (
            np.add.reduceat(
                weights * (doc_freqs > min_freqs[offsets_to_parent_indices(offsets)]),
                offsets[:-1],
            )
            / totals
        )
        nodes = (messages["slab"][0].as_py() << int(_TAIL_BITS)) + np.arange(
            len(doc_ids)
        )
        mean_idf = totals / shingle_counts.to_numpy()
        yield SparseVectorBatch(
            nodes,
            doc_ids,
            row_hashes,
            features[first_indices],
            weights,
            offsets,
            min_freqs,
            common_fraction,
            mean_idf,
        )
