"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors near the plane spill to both sides.
The planes are derived from a seed, so each task can route its vectors through all trees without a shuffle.
Vectors that share a leaf are compared exactly, and the resulting edges are grouped into connected components.

Pairs are never materialized as rows. Identical vectors are deduplicated first, oversized leaves are split
into tiles, and each pair is counted only in the first leaf its vectors share, so a tile emits one count and
one edge per member. Vectors within half the threshold angle of a centroid form a dense core in which all
pairs match, so they are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rookhouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    mix64,
    iter_sorted_groups,
)
from rookhouse.llm.components import (
    find_connected_components,
    compute_component_labels,
    with_component_representative,
)
from rookhouse.llm.tiles import assign_blocks, map_tiles, plan_blocks
from rookhouse.operators.extremes import get_first_row_per_key
from rookhouse.operators.frames import project, summarize, union_by_name
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import broadcast_if_small, lookup
from rookhouse.session import stage_as_parquet

_PATH_BITS = 48
_NUM_PROJECTIONS = 1024
_VALUES_PER_BATCH = 1 << 20
_VECTORS_PER_BATCH = 1024
_LEAVES_PER_BATCH = 1024
_LEAF_KEY_COLUMNS = ["cohort", "dimensions", "leaf"]
_EPSILON = 1e-9
_IS_VALID_EMBEDDING = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < DOUBLE('inf'))"
)


@dataclass(frozen=True)
class ForestConfig:
    """Similarity threshold and tree parameters for near-duplicate search."""

    threshold: float = 0.93
    leaf_size: int = 256
    """Target average number of vectors per leaf. Determines the tree depth."""
    spill: float = 0.12
    """Fraction of a node's vectors assigned to both children."""
    miss_probability: float = 1e-5
    """Allowed probability of missing a pair exactly at the threshold. Determines the number of trees."""
    block_size: int = 1024
    """Leaves with more vectors than this are compared in tiles of two blocks."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 <= self.spill <= 0.25
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Expected a threshold and a miss probability in (0, 1), and a spill of 0 to 0.25."
            )

    @property
    def margin(self) -> float:
        """Spill margin around zero, given that a unit vector's Gaussian projection is standard normal."""
        return NormalDist().inv_cdf((1 + self.spill) / 2)

    def trees(self, depth: int) -> int:
        """Return the number of trees of the given depth needed to stay within the miss probability."""
        normal = NormalDist()
        step = 0.005
        margin = self.margin
        noise_std = math.sqrt(1 - self.threshold**2)
        midpoints = np.arange(margin + step / 2, 6, step).tolist()
        split_prob = (
            2
            * step
            * sum(
                normal.pdf(x) * normal.cdf((-margin - self.threshold * x) / noise_std)
                for x in midpoints
            )
        )
        tree_miss_prob = 1 - (1 - split_prob) ** depth
        return (
            math.ceil(math.log(self.miss_probability) / math.log(tree_miss_prob))
            if tree_miss_prob > 0
            else 1
        )


class _RandomProjectionForest:
    """A forest for vectors of one dimensionality. Leaf ids pack the tree index, a sentinel 1 bit and the path bits."""

    def __init__(self, config: ForestConfig, dimensions: int, depth: int):
        self._directions = np.random.default_rng(config.seed).standard_normal(
            (_NUM_PROJECTIONS, dimensions)
        )
        self._depth = depth
        self._count = config.trees(depth)
        self._margin = config.margin

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and leaf ids, with one entry for each leaf a vector reaches."""
        row_indices, tree_ids = np.divmod(
            np.arange(len(vectors) * self._count), self._count
        )
        paths = np.ones_like(row_indices)
        batch_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
        for _ in range(self._depth):
            plane_indices = (
                mix64(tree_ids << _PATH_BITS | paths) % np.uint64(_NUM_PROJECTIONS)
            ).view(np.int64)
            slices = [
                slice(start, start + batch_size)
                for start in range(0, len(row_indices), batch_size)
            ]
            projections = np.concatenate(
                [
                    (vectors[row_indices[s]] * self._directions[plane_indices[s]]).sum(
                        axis=1
                    )
                    for s in slices
                ]
            )
            parents, branches = np.nonzero(
                np.stack(
                    [projections < self._margin, projections >= -self._margin], axis=1
                )
            )
            row_indices, tree_ids, paths = (
                row_indices[parents],
                tree_ids[parents],
                2 * paths[parents] + branches,
            )
        return row_indices, tree_ids << _PATH_BITS | paths


class _ForestCache(dict):
    """A per-task cache of recently built forests, keyed by (dimensions, depth)."""

    def __init__(self, config: ForestConfig):
        super().__init__()
        self._forest = config

    def __missing__(self, key: tuple[int, int]) -> _RandomProjectionForest:
        if (
            sum(dimensions for dimensions, _ in self) * _NUM_PROJECTIONS
            > 8 * _VALUES_PER_BATCH
        ):
            self.clear()
        return self.setdefault(key, _RandomProjectionForest(self._forest, *key))


def _to_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    vectors = (
        rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shares_earlier_leaf(
    forest: _RandomProjectionForest, vectors: np.ndarray, leaf: int
) -> np.ndarray:
    """Return a boolean matrix marking the vector pairs that share a leaf with an id lower than ``leaf``."""
    row_indices, leaves = forest.leaves(vectors)
    earlier_leaves, leaf_indices = np.unique(leaves[leaves < leaf], return_inverse=True)
    row_indices = row_indices[leaves < leaf]
    shares_leaf = np.zeros((len(vectors), len(vectors)), bool)
    for start in range(0, len(earlier_leaves), _LEAVES_PER_BATCH):
        membership = np.zeros(
            (len(vectors), min(_LEAVES_PER_BATCH, len(earlier_leaves) - start)),
            np.float32,
        )
        in_batch = (leaf_indices >= start) & (leaf_indices < start + _LEAVES_PER_BATCH)
        membership[row_indices[in_batch], leaf_indices[in_batch] - start] = 1
        shares_leaf |= membership @ membership.T > 0
    return shares_leaf


def _compare_tile(
    tile: pa.RecordBatch, planted: _ForestCache, threshold: float
) -> pa.RecordBatch | None:
    """Compare a tile's vectors and return a match count and a connected node for each vector with new matches.

    Pairs already counted in a dense core or an earlier leaf are excluded.
    """
    vectors = _to_unit_vectors(tile)
    blocks = tile["block"].to_numpy()
    core_ids = tile["component"].to_numpy()
    depth, leaf, low_block, high_block = (
        tile[name][0].as_py() for name in ("depth", "leaf", "low", "high")
    )
    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)
    is_match = (vectors[low_rows] @ vectors[high_rows].T >= threshold) & (
        core_ids[low_rows, None] != core_ids[high_rows]
    )
    left, right = np.nonzero(
        np.triu(is_match, 1) if low_block == high_block else is_match
    )
    if not len(left):
        return None
    left, right = low_rows[left], high_rows[right]

    has_match = np.bincount(np.concatenate([left, right]), minlength=len(tile)) > 0
    compact_indices = np.cumsum(has_match) - 1
    is_new = ~_shares_earlier_leaf(
        planted[vectors.shape[1], depth], vectors[has_match], leaf
    )[compact_indices[left], compact_indices[right]]
    left = left[is_new]
    right = right[is_new]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    targets = nodes[compute_component_labels(len(tile), left, right)]
    return pa.record_batch(
        {"source": nodes, "target": targets, "links": match_counts.astype(np.int64)}
    ).filter(match_counts > 0)


def _with_leaves(points: DataFrame, config: ForestConfig) -> DataFrame:
    """Add the cohort's tree ``depth`` and all assigned ``leaves`` to each point, and stage the result as Parquet."""
    depth_expr = f"CAST(greatest(0, ceil(log({2 / (1 + config.spill)}D, count(*) / {config.leaf_size}))) AS INT)"
    cohort_keys = ["cohort", "dimensions"]
    with_depth_df = lookup(
        points, summarize(points, cohort_keys, depth=depth_expr), cohort_keys, "inner"
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest_cache = _ForestCache(config)
        for batch in batches:
            sorted_batch = batch.sort_by(
                [("dimensions", "ascending"), ("depth", "ascending")]
            )
            for group in iter_sorted_groups([sorted_batch], "dimensions", "depth"):
                forest = forest_cache[
                    group["dimensions"][0].as_py(), group["depth"][0].as_py()
                ]
                for start in range(0, len(group), _VECTORS_PER_BATCH):
                    sub_batch = group[start : start + _VECTORS_PER_BATCH]
                    row_indices, leaves = forest.leaves(_to_unit_vectors(sub_batch))
                    yield sub_batch.append_column(
                        "leaves",
                        list_array(
                            leaves, lengths_to_offsets(np.bincount(row_indices))
                        ),
                    )

    return stage_as_parquet(
        with_depth_df.mapInArrow(
            assign_leaves,
            f"{with_depth_df.schema.toNullable().toDDL()}, leaves ARRAY<BIGINT>",
        )
    )


def _link_dense_cores(crowd: DataFrame, threshold: float) -> DataFrame:
    """Group vectors near the centroid of their largest leaf into dense cores, linking each to its core's minimum node."""

    def dot_expr(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, term) -> total + term)"

    vectors_df = project(
        get_first_row_per_key(crowd, ["node"], ["leaf_size DESC", "leaf"]),
        *_LEAF_KEY_COLUMNS,
        "node",
        "copies",
        scale="greatest(array_max(embedding), -array_min(embedding))",
        vector="transform(embedding, x -> double(x) / scale)",
    )
    vectors_df = stage_as_parquet(vectors_df)
    sums_df = summarize(
        vectors_df.selectExpr(*_LEAF_KEY_COLUMNS, "posexplode(vector)"),
        [*_LEAF_KEY_COLUMNS, "pos"],
        total="sum(col)",
    )
    centroids_df = summarize(
        sums_df,
        _LEAF_KEY_COLUMNS,
        centre="sort_array(collect_list(struct(pos, total))).total",
    )
    cosine_expr = f"try_divide({dot_expr('vector', 'centre')}, sqrt({dot_expr('vector', 'vector')} * {dot_expr('centre', 'centre')}))"
    is_core_member = f"{cosine_expr} >= {math.sqrt((1 + threshold) / 2) + _EPSILON}D"
    members_df = stage_as_parquet(
        lookup(vectors_df, centroids_df, _LEAF_KEY_COLUMNS, "inner")
        .filter(is_core_member)
        .select(*_LEAF_KEY_COLUMNS, "node", "copies")
    )
    cores_df = summarize(
        members_df, _LEAF_KEY_COLUMNS, target="min(node)", rows="sum(copies)"
    )
    return stage_as_parquet(
        project(
            lookup(members_df, cores_df, _LEAF_KEY_COLUMNS, "inner"),
            "node AS source",
            "target",
            links="rows - copies",
        )
    )


def _build_similarity_edges(points: DataFrame, config: ForestConfig) -> DataFrame:
    """Build (``source``, ``target``) edges. Summing ``links`` by source gives that node's direct match count."""
    with_leaves_df = _with_leaves(points, config)
    edge_dfs = []
    exploded_df = project(
        with_leaves_df, "* EXCEPT (leaves)", component="node", leaf="explode(leaves)"
    )
    leaf_sizes_df = summarize(exploded_df, _LEAF_KEY_COLUMNS, leaf_size="count(*)")
    oversized_df, metrics = materialize_iteration(
        leaf_sizes_df.filter(f"leaf_size > {config.block_size}"), count="count(*)"
    )
    if metrics["count"]:
        oversized_df = broadcast_if_small(oversized_df, metrics["count"])
        edge_dfs.append(
            _link_dense_cores(
                exploded_df.join(oversized_df, _LEAF_KEY_COLUMNS), config.threshold
            )
        )
        labelled_df = with_leaves_df.join(
            project(edge_dfs[0], "target", node="source"), "node", "left"
        )
        exploded_df = project(
            labelled_df,
            *points.columns,
            "depth",
            component="nvl(target, node)",
            leaf="explode(leaves)",
        )
        block_plans_df = plan_blocks(
            exploded_df.join(oversized_df, _LEAF_KEY_COLUMNS, "left_semi"),
            _LEAF_KEY_COLUMNS,
            "1",
            config.block_size,
        )
        blocks_df = assign_blocks(
            exploded_df,
            broadcast_if_small(block_plans_df, metrics["count"]),
            _LEAF_KEY_COLUMNS,
        )
    else:
        blocks_df = project(exploded_df, "*", block="0", partners="array(0)")

    compare = partial(
        _compare_tile, planted=_ForestCache(config), threshold=config.threshold
    )
    return union_by_name(
        [
            *edge_dfs,
            stage_as_parquet(
                map_tiles(
                    blocks_df,
                    _LEAF_KEY_COLUMNS,
                    compare,
                    "source LONG, target LONG, links LONG",
                )
            ),
        ]
    )


def find_embedding_components(
    embeddings: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Rows with the same ``label`` match if the cosine similarity of their ``embedding``, computed in double
    precision, is at least the threshold. ``n_links`` counts the other rows matched directly, ``component_id``
    is the smallest id in the connected component, and ``kept`` flags the row with that id.

    A row has no matches if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different lengths never match. Duplicate rows are preserved and match each
    other, ``kept`` is always false for a null id, and other columns are dropped.
    """
    digest_expr = "struct(xxhash64(label, embedding) AS first, xxhash64(1, label, embedding) AS second)"
    key_exprs = {
        "vec_id": "CAST(vec_id AS BIGINT)",
        "digest": f"IF({_IS_VALID_EMBEDDING}, {digest_expr}, NULL)",
    }
    keyed_df = project(embeddings, "label", "embedding", **key_exprs)
    valid_df = keyed_df.filter("digest IS NOT NULL")
    deduplicated_df = summarize(
        valid_df,
        ["digest", "label", "embedding"],
        vec_id="min(vec_id)",
        copies="count(*)",
    )
    metadata_exprs = {
        "node": "monotonically_increasing_id()",
        "cohort": "xxhash64(label)",
        "dimensions": "size(embedding)",
    }
    points_df = stage_as_parquet(
        project(deduplicated_df, "* EXCEPT (label)", **metadata_exprs)
    )

    edges_df = _build_similarity_edges(points_df.drop("digest", "vec_id"), config)
    match_counts_df = summarize(
        project(edges_df, "links", node="source"), ["node"], links="sum(links)"
    )
    labelled_df = with_component_representative(
        points_df.select("node", "digest", "vec_id", "copies"),
        find_connected_components(edges_df),
        "vec_id",
    )
    digest_results_df = project(
        labelled_df.join(match_counts_df, "node", "left"),
        "digest",
        "first_id",
        links="coalesce(links, 0) + copies - 1",
    )
    return project(
        lookup(keyed_df.select("vec_id", "digest"), digest_results_df, ["digest"]),
        "vec_id",
        n_links="coalesce(links, 0)",
        component_id="coalesce(first_id, vec_id)",
        kept="coalesce(vec_id = component_id, false)",
    )
