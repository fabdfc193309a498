"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Document text is never shuffled, and candidate pairs are never materialized as rows:

1. Compute band keys for each document's vector by consistent weighted sampling. Deduplicate identical vectors.
2. Merge overlapping LSH buckets into *candidate groups*, each keyed by its most typical member, the *anchor*.
   A vector is shuffled once per candidate group (usually just one), regardless of the number of bands.
3. Within a group, verify pairs that share a band and aren't yet connected by weighted Jaccard similarity.
4. Split oversized groups into blocks and replicate the anchor to each, which connects a cluster of any size
   in linear time. Members outside the group's largest component are then compared against every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from rookhouse.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges
from rookhouse.llm.components import (
    find_connected_components,
    with_component_representative,
)
from rookhouse.llm.selection import repeat_rows, row_hash
from rookhouse.llm.shingle_weights import (
    SparseVectorBatch,
    count_shingles,
    read_vectors,
)
from rookhouse.llm.tiles import assign_blocks, map_tiles, plan_blocks
from rookhouse.llm.weighted_minhash import WeightedMinHash, compute_num_bands
from rookhouse.operators.frames import project, summarize, union_by_name
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import broadcast_if_small, lookup
from rookhouse.session import stage_as_parquet

_EPSILON = 1e-12
_FEATURES_PER_SLOT = 512
_SKETCH_TYPE = pa.struct(
    {
        "bands": pa.list_(pa.int64()),
        "size": pa.int64(),
        "features": pa.binary(),
        "weights": pa.binary(),
    }
)
_PROFILE_SCHEMA = (
    "node BIGINT, doc_id BIGINT, row_hash BIGINT, rarity DOUBLE, isolated_at BIGINT, digest BINARY,"
    " bands ARRAY<BIGINT>, size BIGINT, features BINARY, weights BINARY"
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    """Weight of a shingle found in all documents, relative to 1 for a unique one. Near 0, the shared text
    of a large cluster of near duplicates would be downweighted until its members no longer matched."""
    band_rows: int = 5
    miss_probability: float = 1e-4
    """False negative probability for a pair exactly at the threshold. Determines the number of bands."""
    block_size: int = 1024
    """Average number of typical-length documents per block."""


def _build_profiles(
    vectors: SparseVectorBatch, sampler: WeightedMinHash, threshold: float
) -> pa.RecordBatch:
    """Compute a digest for every row, and a sketch once per distinct vector that could match another.

    Similarity is bounded by the fraction of a document's weight that it can share. If it can't reach the
    threshold without its rarest shingles, ``isolated_at`` is their document frequency: that many exact
    duplicates account for every occurrence, so no other document can match.
    """
    needs_rarest = vectors.commoner_share < threshold - _EPSILON
    isolated_at = np.where(
        needs_rarest, vectors.least_frequency, np.iinfo(np.int64).max
    )
    digests, sketches, seen = [], [], set()
    for start, end, is_isolated in zip(
        vectors.offsets, vectors.offsets[1:], isolated_at == 1
    ):
        features = vectors.features[start:end]
        weights = vectors.weights[start:end]
        serialized = features.tobytes(), weights.tobytes()
        digests.append(xxh3_128_digest(b"".join(serialized)))
        needs_sketch = not is_isolated and digests[-1] not in seen
        sketches.append(
            (sampler.band_keys(features, weights), end - start, *serialized)
            if needs_sketch
            else None
        )
        seen.add(digests[-1])
    columns = {
        "node": vectors.nodes,
        "doc_id": vectors.doc_ids,
        "row_hash": vectors.row_hashes,
    }
    columns |= {
        "rarity": vectors.rarity,
        "isolated_at": isolated_at,
        "digest": pa.array(digests, pa.binary()),
    }
    return pa.record_batch(
        columns
        | dict(zip(_SKETCH_TYPE.names, pa.array(sketches, _SKETCH_TYPE).flatten()))
    )


def _find_tile_edges(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return edges with the same connectivity as the tile's verified pairs, at most one per member."""
    data, byte_offsets = flatten_bytes(tile["features"])
    offsets = byte_offsets // 8
    weights = flatten_bytes(tile["weights"])[0].view(np.float64)
    _, columns, doc_freqs = np.unique(
        data.view(np.uint64), return_inverse=True, return_counts=True
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    totals = np.add.reduceat(weights, starts)
    max_overlaps = np.add.reduceat(weights * (doc_freqs[columns] > 1), starts)
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    initial_labels = tile["component"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]

    def meets_threshold(
        row: int, others: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return overlaps >= (threshold - _EPSILON) * (
            totals[row] + totals[others] - overlaps
        )

    labels = initial_labels.copy()
    dense = np.zeros(len(doc_freqs))
    candidates = np.flatnonzero(max_overlaps >= (threshold - _EPSILON) * totals)
    for i, row in enumerate(candidates[:-1]):
        others = candidates[i + 1 :]
        others = others[
            (labels[others] != labels[row])
            & (is_single_block | (blocks[others] != blocks[row]))
        ]
        others = others[
            meets_threshold(
                row, others, np.minimum(max_overlaps[others], max_overlaps[row])
            )
        ]
        others = others[(bands[others] == bands[row]).any(axis=1)]
        if not len(others):
            continue
        row_slice = slice(*offsets[row : row + 2])
        other_indices = concat_ranges(starts[others], lengths[others])
        dense[columns[row_slice]] = weights[row_slice]
        minima = np.minimum(dense[columns[other_indices]], weights[other_indices])
        dense[columns[row_slice]] = 0
        matched = others[
            meets_threshold(
                row,
                others,
                np.add.reduceat(minima, lengths_to_offsets(lengths[others])[:-1]),
            )
        ]
        if len(matched):
            labels[np.isin(labels, labels[matched])] = labels[row]
    return pa.record_batch(
        {
            "source": initial_labels[labels != initial_labels],
            "target": labels[labels != initial_labels],
        }
    )


def _find_verified_edges(
    assignments: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    members = assignments.select(
        "anchor", "node", "component", "block", "partners"
    ).join(sketches, "node")
    return map_tiles(
        members,
        ["anchor"],
        partial(_find_tile_edges, threshold=threshold),
        "source BIGINT, target BIGINT",
    )


def _assign_anchors(vectors: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``anchor`` of each of its candidate groups, with its size in block slots (``places``).

    A bucket's leader is its lowest-rarity member. Its anchor is the lowest-rarity leader of that leader's buckets.
    """
    entries = project(
        vectors, "node", "size", rank="struct(rarity, node)", bucket="explode(bands)"
    )
    buckets = summarize(
        entries, ["bucket"], leader="min(rank)", members="count(*)"
    ).filter("members > 1")
    collisions = lookup(entries, buckets, ["bucket"], "inner")
    node_leaders = stage_as_parquet(
        project(collisions, "node", "size", "leader").distinct()
    )
    anchors = summarize(
        node_leaders, ["node"], anchor="min(leader).node"
    ).withColumnRenamed("node", "led_by")
    anchored = lookup(
        project(node_leaders, "node", "size", led_by="leader.node"),
        anchors,
        ["led_by"],
        "inner",
    )
    return stage_as_parquet(
        project(
            anchored,
            "anchor",
            "node",
            places=f"greatest(1, size / {_FEATURES_PER_SLOT})",
        ).distinct()
    )


def _find_duplicate_components(
    members: DataFrame, sketches: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    group_sizes = summarize(
        members, ["anchor"], blocks=f"ceil(sum(places) / {config.block_size})"
    )
    oversized, metrics = materialize_iteration(
        group_sizes.filter("blocks > 1"), count="count(*)"
    )
    oversized = broadcast_if_small(oversized, metrics["count"])
    blocks_expr = "IF(node = anchor, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    assignments = project(
        members.join(oversized, "anchor", "left").fillna({"blocks": 1}),
        "*",
        block=f"explode({blocks_expr})",
    )
    assignments = project(
        assignments,
        "anchor",
        "node",
        "block",
        component="node",
        partners="array(block)",
    )
    labels = find_connected_components(
        _find_verified_edges(assignments, sketches, config.threshold)
    )
    if not metrics["count"]:
        return labels

    labelled = members.join(oversized, "anchor", "left_semi").join(
        labels, "node", "left"
    )
    labelled = stage_as_parquet(
        project(labelled, *members.columns, component="coalesce(component, node)")
    )
    assignments = assign_blocks(
        labelled,
        plan_blocks(labelled, ["anchor"], "places", config.block_size),
        ["anchor"],
    )
    remaining_edges = _find_verified_edges(assignments, sketches, config.threshold)
    return find_connected_components(
        union_by_name(
            [remaining_edges, project(labels, source="node", target="component")]
        )
    )


def _assign_clusters(documents: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    num_bands = compute_num_bands(
        config.threshold, config.band_rows, config.miss_probability
    )
    if (
        not 0 < config.idf_floor <= 1
        or config.shingle_words < 1
        or config.block_size < 1
    ):
        raise ValueError(
            "The IDF floor must lie in (0, 1], and shingles and blocks can't be empty."
        )
    shingle_counts, document_count = count_shingles(documents, config.shingle_words)

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = WeightedMinHash(num_bands, config.band_rows)
        for vectors in read_vectors(batches, document_count, config.idf_floor):
            yield _build_profiles(vectors, sampler, config.threshold)

    profiles = stage_as_parquet(
        shingle_counts.mapInArrow(profile_partition, _PROFILE_SCHEMA)
    )
    aggs = {name: f"first({name}, true)" for name in ("bands", "size", "rarity")}
    aggs["may_match"] = "count(*) < max(isolated_at)"
    unique_vectors = summarize(
        profiles, ["digest"], node="min(IF(size > 0, node, NULL))", **aggs
    ).filter("node IS NOT NULL")
    unique_vectors = stage_as_parquet(unique_vectors)
    sketches = profiles.filter("size > 0").select(
        "node", "bands", "features", "weights"
    )
    labels = _find_duplicate_components(
        _assign_anchors(unique_vectors.filter("may_match")), sketches, config
    )

    clusters = project(
        unique_vectors.join(labels, "node", "left"),
        "digest",
        component="coalesce(component, node)",
    )
    row_labels = lookup(
        profiles.select("node", "digest"), clusters, ["digest"], "inner"
    ).drop("digest")
    rows = with_component_representative(
        profiles.select("node", "doc_id", "row_hash"),
        stage_as_parquet(row_labels),
        "doc_id",
    )
    return project(
        rows, "doc_id", "row_hash", class_id="first_id", kept="node = first_node"
    )


def cluster_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` for each input row.

    Documents match if the weighted Jaccard similarity of their full texts meets the threshold, and clusters
    are the resulting connected components. Case and the amount of whitespace are ignored. A text shorter than
    a shingle matches only equal texts, and null and blank texts form one cluster. Exactly one row per
    cluster is kept, even among duplicate rows; null ids sort last. Other columns are dropped.
    """
    return _assign_clusters(documents, config).drop("row_hash")


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` keeps, preserving all columns regardless of name."""
    plan = project(
        _assign_clusters(documents, config),
        "doc_id",
        "row_hash",
        copies="IF(kept, 1, 0)",
    )
    return repeat_rows(documents, plan, row_hash("text"))
