"""Corpus preprocessing pipeline: quality filtering, near-deduplication, source mixing and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookhouse.llm import stages

STAGES: list[stages.Stage] = [
    ("quality_classifier", stages.filter_by_quality),
    ("minhash_near_dedup", stages.remove_near_duplicates),
    ("source_mixing", stages.mix_sources),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return one row of token ids per sampled document copy."""
    return stages.run_stages(spark, sf_dir, STAGES)
