"""Corpus pipeline stages. Each takes a Spark session, the previous stage's output and the data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rookhouse.llm.bpe import BpeVocabulary, encode_documents
from rookhouse.llm.inputs import BPE_FILE, read_table, get_tokenizer_path
from rookhouse.llm.mixing import CorpusMixer, with_capped_targets, with_cyclic_weights
from rookhouse.llm.near_duplicates import drop_near_duplicates
from rookhouse.llm.quality import (
    QualityModel,
    fit_quality_model,
    drop_low_quality_documents,
)
from rookhouse.session import new_scratch_path, stage_as_parquet

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 <=> 0"
"""Predicate for the 20% of documents held out from training to measure accuracy."""

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
WORD_BUDGET = 1.5
MAX_COPIES = 2


def train_quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train a classifier on the documents using the labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    )


def filter_by_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as low quality. If there are no training labels, all documents are kept."""
    return drop_low_quality_documents(
        documents, train_quality_classifier(spark, documents, data_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id from each cluster of exact and near duplicates."""
    return drop_near_duplicates(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their id; texts with no words are dropped."""
    mixer = CorpusMixer(documents)
    weighted = with_cyclic_weights(mixer.group_sizes("source"), SOURCE_WEIGHTS)
    return mixer.documents(
        mixer.plan(
            {"source": with_capped_targets(weighted, WORD_BUDGET, MAX_COPIES)},
            MAX_COPIES,
        )
    )


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Encode every row, including copies, as ``doc_id``, ``n_tokens`` and packed ``ids``. Null text has no tokens."""
    return encode_documents(documents, BpeVocabulary.load(get_tokenizer_path(BPE_FILE)))


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[Stage],
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table. Each writes Parquet under its name for the next stage to read.

    ``work_dir`` must be new, and defaults to a subdirectory of the session's shared scratch directory.
    """
    work_dir = work_dir or new_scratch_path(spark)
    documents = read_table(spark, data_dir, "documents")
    for name, transform in stages:
        documents = stage_as_parquet(
            transform(spark, documents, data_dir), f"{work_dir}/{name}"
        )
    return documents
