"""Helpers for reading input tables and locating tokenizer files for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

RECOMMENDED_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
"""Keep Arrow batches small, since each is copied off-heap several times during transfer to Python."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``.

    Jobs call this first, so it also applies any recommended settings not already set on the session.
    """
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``. The file is only needed on the driver."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass a vocabulary's path."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
