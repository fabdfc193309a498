"""Tests for the random projection forest, using brute-force pairwise comparison as the reference."""

from collections import Counter

import numpy as np
import pytest

from rookhouse.llm import embedding_duplicates
from rookhouse.llm.embedding_duplicates import ForestConfig, find_embedding_components
from tests.llm.builders import (
    compute_component_labels,
    record_tile_shuffle_counts,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    )


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(leaf_size=16, block_size=40)]
)
def test_link_counts_and_components_match_brute_force(spark, forest):
    rng = np.random.default_rng(7)
    centers = rng.standard_normal((300, 24))
    near_threshold = np.repeat(centers, 3, axis=0) + 0.27 * rng.standard_normal(
        (900, 24)
    )
    dense_cluster = centers[0] + rng.uniform(0, 0.3, (300, 1)) * rng.standard_normal(
        (300, 24)
    )
    vectors = np.vstack(
        [near_threshold, dense_cluster, np.repeat(dense_cluster[:2], 150, axis=0)]
    )
    rng.shuffle(vectors)
    labels = rng.integers(0, 2, len(vectors))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = compute_component_labels(
        len(unit_vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    expected = [
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert (
        sorted(
            map(
                tuple,
                find_embedding_components(
                    make_embeddings_df(spark, rows), forest
                ).collect(),
            )
        )
        == expected
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(15)
    shuffle_counts = record_tile_shuffle_counts(monkeypatch, embedding_duplicates)
    vectors = np.vstack(
        [1 + 0.03 * rng.standard_normal((5000, 24)), rng.standard_normal((20, 24))]
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    actual = find_embedding_components(
        make_embeddings_df(spark, rows), ForestConfig(block_size=50)
    ).collect()
    assert Counter((row.n_links, row.kept) for row in actual) == {
        (4999, True): 1,
        (4999, False): 4999,
        (0, True): 20,
    }
    assert sum(shuffle_counts) < 20 * len(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0], 2),
        (203, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    rows += [(3, [1.0], 1), (4, [1.0], 1)]
    linked = [(1, 3, 1, True)] * 2 + [
        (2, 3, 1, False),
        (None, 3, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert Counter(
        map(tuple, find_embedding_components(make_embeddings_df(spark, rows)).collect())
    ) == Counter(singletons + linked)


def test_tree_count_increases_with_depth():
    tree_counts = [ForestConfig().trees(depth) for depth in (0, 1, 5, 25)]
    assert tree_counts[0] == 1
    assert tree_counts == sorted(set(tree_counts))
