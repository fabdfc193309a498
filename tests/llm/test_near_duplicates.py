"""Tests for weighted MinHash deduplication, using brute-force pairwise comparison as the reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rookhouse.llm import components as components_module
from rookhouse.llm import near_duplicates
from rookhouse.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from rookhouse.llm.weighted_minhash import WeightedMinHash, compute_num_bands
from tests.llm.builders import (
    make_documents_df,
    replace_random_words,
    compute_component_labels,
    make_edge_case_rows,
    generate_words,
    record_tile_shuffle_counts,
)


def brute_force_clusters(texts, config):
    def count_shingles(text):
        words = (text or "").lower().encode().split()
        width = config.shingle_words
        return Counter(
            tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
        )

    shingle_counts = list(map(count_shingles, texts))
    doc_frequency = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        key: 1 - (1 - config.idf_floor) * math.log(n, len(texts))
        for key, n in doc_frequency.items()
    }

    def sum_weights(counts):
        return sum(idf[shingle] * tf for shingle, tf in counts.items())

    def is_similar(left, right):
        return not left.keys().isdisjoint(right) and sum_weights(
            left & right
        ) >= config.threshold * sum_weights(left | right)

    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(shingle_counts[a], shingle_counts[b])
    ]
    return compute_component_labels(len(texts), edges)


@pytest.fixture(scope="module")
def texts():
    """Corpus with variants above and below the threshold, a transitive chain with dissimilar ends, and shared boilerplate."""
    rng = random.Random(4)
    cluster_base = generate_words(rng, 120)
    boilerplate = generate_words(rng, 60)
    chain = [generate_words(rng, 150)]
    corpus = [
        replace_random_words(rng, cluster_base, rng.randrange(4)) for _ in range(90)
    ]
    outliers = [replace_random_words(rng, cluster_base, 3) for _ in range(6)]
    corpus += [*outliers, *(outlier + generate_words(rng, 2) for outlier in outliers)]
    for _ in range(25):
        original = generate_words(rng, rng.randrange(60, 300))
        corpus += [original, replace_random_words(rng, original, rng.randrange(6))]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 2))
    corpus += [*chain, *(boilerplate + generate_words(rng, 40) for _ in range(10))]
    corpus += rng.sample(corpus, 40)
    corpus += [
        ["ha"] * 100,
        ["ha"] * 90,
        ["ha"] * 20,
        long_doc := generate_words(rng, 30_000),
        long_doc[:-500],
        long_doc[:15_000],
    ]
    rng.shuffle(corpus)
    return [
        *map(" ".join, corpus),
        None,
        "",
        " \n",
        "Two  words",
        "two\twords",
        "two words more",
    ]


@pytest.mark.parametrize(
    "search",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(block_size=7),
        NearDuplicateConfig(0.7, 3, idf_floor=0.1),
    ],
)
def test_clusters_match_brute_force(spark, texts, search):
    expected = brute_force_clusters(texts, search)
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), search
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]
    assert 30 < len(set(expected)) < len(texts) - 60


def test_shuffle_volume_is_linear_for_skewed_cluster(spark, monkeypatch):
    rng = random.Random(16)
    shuffle_counts = record_tile_shuffle_counts(monkeypatch, near_duplicates)
    original = generate_words(rng, 200)
    corpus = [replace_random_words(rng, original, 1) for _ in range(1500)] + [
        generate_words(rng, 20) for _ in range(3000)
    ]
    documents_df = make_documents_df(spark, enumerate(map(" ".join, corpus)))
    actual = cluster_near_duplicates(
        documents_df, NearDuplicateConfig(block_size=30)
    ).collect()
    assert sorted(row.class_id for row in actual) == [0] * 1500 + list(
        range(1500, 4500)
    )
    assert sum(shuffle_counts) < 2 * 1500


def test_duplicate_groups_sharing_only_boilerplate_are_not_compared(spark, monkeypatch):
    rng = random.Random(18)
    shuffle_counts = record_tile_shuffle_counts(monkeypatch, near_duplicates)
    boilerplate = generate_words(rng, 100)
    pages = [" ".join(boilerplate + generate_words(rng, 20)) for _ in range(300)]
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(pages * 2))
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (doc_id, doc_id % 300) for doc_id in range(600)
    ]
    assert shuffle_counts == [0]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        *make_edge_case_rows(),
        *[(7, "a third of all rows")] * 2500,
        (None, "a third of all rows"),
        (8, "THIS"),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = {*make_edge_case_rows(), (7, "a third of all rows")} - {
        (1001, ""),
        (1002, " \t\r\n "),
    }
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


@pytest.mark.parametrize("scale", [1.0, 1.25, 2.0, 5.0])
def test_collision_rate_approximates_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(5)
    minhash = WeightedMinHash(4000, 1)
    features = np.arange(600, dtype=np.uint64)
    weights = rng.gamma(1, 1, 600)
    scaled_weights = weights * np.where(rng.random(600) < 0.5, scale, 1 / scale)
    collision_rate = np.mean(
        minhash.samples(features, weights) == minhash.samples(features, scaled_weights)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights, scaled_weights).sum()
        / np.maximum(weights, scaled_weights).sum(),
        abs=0.03,
    )


def test_num_bands_is_minimal_for_target_miss_probability():
    num_bands = compute_num_bands(0.8, 5, 1e-4)
    assert (1 - 0.8**5) ** num_bands <= 1e-4 < (1 - 0.8**5) ** (num_bands - 1)


def test_finds_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components_module, "_LINKS_PER_TASK", 20)
    edges = [(node, node + 1) for node in range(99) if node != 49]
    random.Random(6).shuffle(edges)
    labels_df = components_module.find_connected_components(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT")
    )
    assert dict(labels_df.collect()) == {node: node // 50 * 50 for node in range(100)}
