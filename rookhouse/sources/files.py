"""Batch and streaming readers that load input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rookhouse.operators.frames import create_empty_df
from rookhouse.session import apply_required_settings
from rookhouse.sources.paths import Folder
from rookhouse.sources.schemas import LOGS, RAW_TABLES, TABLES
from rookhouse.sources.store import Store, Table

_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "multiLine": "true",
        "escape": '"',
    },
}
_MIN_BYTES_PER_TASK = 128 * 1024


class Inputs:
    """Reader for a data directory where table ``x`` is the file or directory ``x.parquet`` (or orc, json, csv).

    The directory may also be a store, in which case its raw tables and roster are read. This lets every
    job run directly on the ingestion output.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_required_settings(spark)
        self.store = Store(spark, data_dir)
        self._folder = Folder(spark, data_dir)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return bool(self._format(name) or self._stored(name))

    def is_store(self) -> bool:
        """Return whether the raw tables are store tables written by ingestion rather than landing files."""
        return any(self._stored(f"raw_{name}") for name in RAW_TABLES)

    def table(self, name: str) -> DataFrame:
        """Read a full table from its landing files or from the store."""
        if file_format := self._format(name):
            path = self._folder / f"{name}.{file_format}"
            return self.spark.read.load(
                path, file_format, TABLES[name].schema, **_FORMAT_OPTIONS[file_format]
            )
        if stored_table := self._stored(name):
            return stored_table.read()
        raise FileNotFoundError(f"There is no table {name} in {self._folder.location}.")

    def table_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist yet, as on a new installation."""
        return self.table(name) if self.has(name) else empty_table(self.spark, name)

    def logs(self, names: Iterable[str] = LOGS) -> dict[str, DataFrame]:
        """Read the snapshot logs, keyed by name."""
        return {name: self.table(f"raw_{name}") for name in names}

    def documents(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed to parallelize JSON parsing."""
        return self._spread(self.table(name), name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's landing files as a stream that picks up new files as they arrive."""
        file_format = self._format(name)
        if file_format is None:
            raise FileNotFoundError(
                f"There are no landing files for {name} in {self._folder.location}."
            )
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        # Use a glob pattern so the path can match either a single file or a directory.
        path = self._folder / f"{{{name}.{file_format}}}"
        return self.spark.readStream.load(
            path,
            file_format,
            TABLES[name].schema,
            **_FORMAT_OPTIONS[file_format],
            **rate_limit,
        )

    def document_stream(
        self, name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a stream, repartitioning it if needed to parallelize JSON parsing."""
        return self._spread(self.stream(name, files_per_batch), name)

    def stamp(self, name: str) -> str:
        """Return a fingerprint for detecting changes to the table."""
        if file_format := self._format(name):
            return (
                f"{self._folder / name}:{self._folder.stamp(f'{name}.{file_format}')}"
            )
        stored_table = self._stored(name)
        return stored_table.stamp() if stored_table else "absent"

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a table that has too few file splits to use all cores. Large tables are never shuffled.

        Repetitive JSON compresses so well that a file small enough for a single task can take minutes to parse.
        """
        table_df = self.table(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_splits = table_df.rdd.getNumPartitions()
        if not 0 < num_splits < num_cores:
            return df
        num_tasks = min(
            num_cores,
            sum(map(self._folder.size_of, table_df.inputFiles()))
            // _MIN_BYTES_PER_TASK,
        )
        return (
            df.repartition(num_tasks, expr(TABLES[name].spread_by))
            if num_tasks > num_splits
            else df
        )

    def _format(self, name: str) -> str | None:
        return next(
            (fmt for fmt in _FORMAT_OPTIONS if self._folder.has(f"{name}.{fmt}")), None
        )

    def _stored(self, name: str) -> Table | None:
        table = (
            self.store.raw(name.removeprefix("raw_"))
            if name.startswith("raw_")
            else self.store.control(name)
        )
        return table if table.exists() else None


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return create_empty_df(spark, TABLES[name].schema)
