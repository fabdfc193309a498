"""Tests for the subword quality classifier on held-out rows and synthetic noisy text."""

import random
from collections import Counter

import numpy as np
import pytest

from rookhouse.llm import jobs
from rookhouse.llm.inputs import read_table
from rookhouse.llm.quality import (
    QualitySettings,
    fit_quality_model,
    drop_low_quality_documents,
    score_quality,
)
from rookhouse.llm.stages import IS_HELD_OUT
from tests.llm.builders import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_words,
)

FAST_SETTINGS = QualitySettings(bucket_bits=14, min_steps=1000)


def make_clean_text(draw):
    return " ".join(generate_words(draw, 40))


def make_noisy_text(draw):
    return "!! ".join(generate_words(draw, 40)).upper()


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(8)
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, (make_noisy_text, make_clean_text)[doc_id % 2](rng))
            for doc_id in range(60)
        ]
        + make_edge_case_rows(),
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] * 2 + [
        (None, 1),
        (1003, None),
        (-2, 0),
        (-2, 1),
        (5000, 1),
    ]
    return documents_df, spark.createDataFrame(labels, "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training, FAST_SETTINGS)


def test_classifies_held_out_documents_of_both_classes(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = jobs.quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    flipped_label_expr = f"IF({IS_HELD_OUT}, 1 - quality, quality) AS quality"
    read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").select("doc_id", "text").repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        sorted(jobs.quality_scores(spark, input_dir).collect())
        for input_dir in (data_dir, str(tmp_path))
    )
    assert before == after


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    result_df = score_quality(make_documents_df(spark, make_edge_case_rows()), model)
    actual = result_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    assert len({row.score for row in actual if row.doc_id in (1000, 1001)}) == 1
    assert "Exchange" not in get_physical_plan(result_df)


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    rng = random.Random(9)
    text_with_noisy_suffix = " ".join(
        [make_clean_text(rng)] * 300 + [make_noisy_text(rng)] * 3000
    )
    documents_df = make_documents_df(
        spark,
        [
            (1, make_clean_text(rng)),
            (2, make_noisy_text(rng)),
            (3, text_with_noisy_suffix),
        ],
    )
    assert (
        drop_low_quality_documents(documents_df, model).collect()
        == documents_df.filter("doc_id = 1").collect()
    )


def test_scores_default_to_one_half_without_labels(training):
    documents_df, labels_df = training
    scored_df = score_quality(
        documents_df, fit_quality_model(documents_df, labels_df.limit(0), FAST_SETTINGS)
    )
    assert {(row.score, row.predicted) for row in scored_df.collect()} == {(0.5, 1)}


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_example_bytes": 1}])
def test_training_sample_respects_size_limits(training, model, bound):
    limited_model = fit_quality_model(
        *training, QualitySettings(bucket_bits=14, min_steps=10, **bound)
    )
    assert (
        0
        < np.count_nonzero(limited_model.embeddings)
        < np.count_nonzero(model.embeddings) / 5
    )
