"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 4

# Resolve duplicate keys in a JSON object to the last value, consistent with other JSON parsers.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

RECOMMENDED_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs run every five minutes; a larger cache avoids recompiling their generated code on each run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs produce the same results in any other session."""
    builder = SparkSession.builder.appName("rookhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session at job startup."""
    for setting, value in REQUIRED_SETTINGS.items():
        spark.conf.set(setting, value)
    return spark


@contextmanager
def use_smaller_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily split file scans into several tasks per core, unless the session already sets a minimum.

    Spark targets one task per core by default. Equal-sized splits of game data vary in processing cost, and a
    single extra task doubles a stage's runtime.
    """
    if is_unset := spark.conf.get(_SPLITS_SETTING, None) is None:
        spark.conf.set(
            _SPLITS_SETTING, _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SPLITS_SETTING)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rookhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/rookhouse-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize ``rows`` like :func:`pin`, but as Parquet files, which Spark does not clean up automatically.

    This enables column pruning and gives joins accurate size statistics: a staged table that turns out
    to be small is broadcast before the other side is shuffled.
    """
    location = location or new_scratch_path(rows.sparkSession)
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items, one thread each, so their Spark jobs overlap and keep cores busy."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run a few independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
