"""Versioned tables: Parquet directories plus a manifest that lists the active ones.

Overwriting a Parquet directory deletes it before the new rows exist, and appending exposes partial
batches. Instead, every write goes to a new directory and is committed by publishing the next numbered
manifest, so an interrupted job leaves the previous version intact. Files are never deleted. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from copy import copy
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from rookhouse.operators.frames import create_empty_df, project, summarize
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import broadcast_if_small, is_broadcastable, lookup
from rookhouse.session import new_scratch_path, run_concurrently
from rookhouse.sources.paths import Folder
from rookhouse.sources.schemas import TABLES

CommitMetadata = Mapping[str, Any]
_PartitionsByFolder = dict[str, list[int]]
"""Maps each data directory created by a write to its active partitions."""

_PARTITION_COUNT_RANGE = range(8, 1025)
_SMALL_PART_BYTES = 64 * 1024 * 1024
# Keep row groups small: files split only at row group boundaries, and even a megabyte of JSON is costly to process.
_ROW_GROUP_BYTES = 4 * 1024 * 1024
# Extract the suffix of a row's file path, then derive its partition path relative to the table root.
_FILE_EXPR = "substring_index(_metadata.file_path, '/rows-', -1)"
_PATH_EXPR = "concat('rows-', regexp_extract(_file, '(.*)/'))"


class ConstraintError(ValueError):
    """Raised when a write violates a table's schema, non-null or key constraints. The table is left unchanged."""


class TableOffset(NamedTuple):
    """A table's latest ``version`` and its ``generation``, the version that last overwrote it (0 if none)."""

    generation: int
    version: int


class _Version(NamedTuple):
    number: int = 0
    generation: int = 0
    schema: str | None = None
    partition: str | None = None
    """The partition expression. If unset, each directory is treated as a single partition numbered 0."""
    parts: _PartitionsByFolder = {}
    notes: dict = {}
    withdrawn: dict = {}
    """Tombstone ``folder``, ``schema`` and ``count``. A tombstone hides a key's rows older than version ``_before``."""

    def path(self, folder: str, partition: int) -> str:
        return f"{folder}/_partition={partition}" if self.partition else folder

    def paths(self) -> list[str]:
        return [
            self.path(folder, partition)
            for folder, partitions in self.parts.items()
            for partition in partitions
        ]

    def split(self, paths: set[str]) -> tuple[_Version, _Version]:
        """Split this version into one with the given partition paths and one with the rest."""
        parts_by_match: dict[bool, _PartitionsByFolder] = {True: {}, False: {}}
        for folder, partitions in self.parts.items():
            for partition in partitions:
                parts_by_match[self.path(folder, partition) in paths].setdefault(
                    folder, []
                ).append(partition)
        return self._replace(parts=parts_by_match[True]), self._replace(
            parts=parts_by_match[False]
        )

    def within(self, partitions: set[int]) -> _Version:
        return self.split(
            {
                self.path(folder, partition)
                for folder in self.parts
                for partition in partitions
            }
        )[0]


class Table:
    """A versioned table in the store, optionally hash-partitioned by the ``spread_by`` column.

    Every write accepts ``notes``, metadata that is committed atomically with its rows. Jobs use it to
    record what they have already applied, which makes them idempotent.

    Setting ``plain`` disables Parquet dictionary encoding, which saves little space for clocks,
    timestamps and IDs but accounts for nearly half of the write time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        required: Sequence[str] = (),
        key: Sequence[str] = (),
        spread_by: str | None = None,
        declared: str | None = None,
        plain: bool = False,
    ):
        self.key = key
        self._spark = spark
        self._folder = Folder(spark, location)
        self._required = required
        self._spread_by = spread_by
        self._declared = declared
        self._options = {
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.enable.dictionary": not plain,
        }
        self._known, self._is_frozen = _Version(), False

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata accumulated since the last overwrite."""
        return self._current().notes

    def position(self) -> TableOffset:
        """Return the table's current offset."""
        current = self._current()
        return TableOffset(current.generation, current.number)

    def stamp(self) -> str:
        """Return a fingerprint that changes with every commit."""
        current = self._current()
        return (
            f"{current.number}:{max(current.parts, default='')}"
            if current.number
            else "absent"
        )

    def frozen(self) -> Table:
        """Return a snapshot for reading the current version, unaffected by later writes."""
        snapshot = copy(self)
        snapshot._known, snapshot._is_frozen = self._current(), True
        return snapshot

    def versions(self) -> DataFrame:
        """Stream the commit log, one row per commit, so a job can track changes to the table."""
        self._folder.create("_versions")
        return self._spark.readStream.text(self._folder / "_versions/*.json")

    def read(self, since: int = 0) -> DataFrame:
        """Read a snapshot of the current rows, optionally only those written after version ``since``.

        A table that was never written is empty if it has a ``declared`` schema, and raises an error otherwise.
        """
        current = self._current()
        if not since:
            return self._scan(current).drop("_written")
        new_parts = {
            folder: parts
            for folder, parts in current.parts.items()
            if int(folder.split("-")[1]) > since
        }
        return (
            self._scan(current._replace(parts=new_parts))
            .filter(f"_written > {since}")
            .drop("_written")
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows, pruned to the partitions that the rows of ``df`` map to."""
        return self._scan(self._near(self._current(), df)).drop("_written")

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it doesn't exist yet."""
        return (
            self.read()
            if self.exists()
            else create_empty_df(self._spark, schema.toDDL())
        )

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Overwrite the table with ``df``, discarding its previous schema and commit metadata, and read it back."""
        number = self._current().number
        return self._publish(
            self._checked(self._added(_Version(number, number + 1), df)), notes
        )

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Atomically append ``df`` and return the updated table."""
        self._require_no_key()
        current = self._current()
        return self._publish(
            self._checked(self._added(current, df)), notes, current.parts
        )

    def upsert(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Upsert ``df``, replacing existing rows with the same key, and return the updated table."""
        if not self.key:
            raise ConstraintError("Only a table with a key can be upserted.")
        current = self._current()
        staged = self._added(current, df)
        pruned = current.within(set().union(*staged.parts.values()))
        keys_df = self._scan(staged).select(*self.key)
        staged, retained_parts = run_concurrently(
            self._spark,
            partial(self._checked, staged),
            partial(self._parts_without, current, pruned, keys_df),
        )
        return self._publish(staged, notes, retained_parts)

    def exchange(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Atomically delete the rows matching ``deletes_df`` on all of its columns and insert ``inserts_df``."""
        self._require_no_key()
        current = self._current()
        staged, retained_parts = run_concurrently(
            self._spark,
            lambda: self._checked(self._added(current, inserts_df)),
            lambda: self._parts_without(
                current, self._near(current, deletes_df), deletes_df
            ),
        )
        return self._publish(staged, notes, retained_parts)

    def supersede(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Apply a merge-on-read :meth:`exchange`, for tables too large to rewrite for a few changed rows.

        Deleted keys are recorded as tombstones, which every read uses to filter out their old rows. Data files are
        rewritten only when the tombstones become too large to broadcast, or by :meth:`compact`.
        """
        self._require_no_key()
        current = self._current()
        staged, after_deletes = run_concurrently(
            self._spark,
            lambda: self._checked(self._added(current, inserts_df)),
            lambda: self._withdrawing(current, deletes_df),
        )
        return self._publish(
            staged._replace(withdrawn=after_deletes.withdrawn),
            notes,
            after_deletes.parts,
        )

    def compact(self) -> DataFrame:
        """Purge tombstoned rows and merge the small files from frequent writes, preserving live rows and metadata."""
        if self._current().withdrawn:
            self._publish(self._cleared(self._current()), None)
        current = self._current()
        small_parts = {
            folder: partitions
            for folder, partitions in current.parts.items()
            if self._folder.size(current.path(folder, partitions[0]))
            < _SMALL_PART_BYTES
        }
        if len(small_parts) < 2:
            return self.read()
        merged_parts = self._write(
            current, self._scan(current._replace(parts=small_parts)), rebalance=True
        )
        large_parts = {
            folder: partitions
            for folder, partitions in current.parts.items()
            if folder not in small_parts
        }
        return self._publish(current._replace(parts=merged_parts), None, large_parts)

    def unused_folders(self) -> list[str]:
        """List the directories the current version doesn't reference, which can be deleted while no job is running."""
        current = self._current()
        stale_partitions = [
            current.path(folder, partition)
            for folder, partitions in current.parts.items()
            for partition in sorted(
                set(self._partitions_in(current, folder)) - set(partitions)
            )
        ]
        stale_folders = [
            folder
            for folder in self._folder.names("rows-*")
            if folder not in current.parts
        ]
        stale_tombstones = [
            folder
            for folder in self._folder.names("withdrawn-*")
            if folder != current.withdrawn.get("folder")
        ]
        return [
            self._folder / path
            for path in (*stale_folders, *stale_partitions, *stale_tombstones)
        ]

    def _current(self) -> _Version:
        """Find the latest version by exponential search, which takes few probes because numbering has no gaps."""
        if self._is_frozen:
            return self._known
        number, stride = self._known.number, 1
        while stride:
            version_exists = self._folder.has(f"_versions/{number + stride:08d}.json")
            number, stride = (
                (number + stride, 2 * stride)
                if version_exists
                else (number, stride // 2)
            )
        if number != self._known.number:
            self._known = _Version(
                **json.loads(self._folder.read_text(f"_versions/{number:08d}.json"))
            )
        return self._known

    def _scan(self, version: _Version) -> DataFrame:
        """Read a version's live rows, with the number of the version that wrote each one in ``_written``."""
        if not (version.schema or self._declared):
            raise FileNotFoundError(
                f"No table has been written at {self._folder.location}."
            )
        schema = f"{version.schema or self._declared}, _written BIGINT"
        paths = [self._folder / path for path in version.paths()]
        df = (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )
        if not version.withdrawn:
            return df
        tombstones_df = self._withdrawn_keys(version)
        key_conditions = [
            df[key].eqNullSafe(tombstones_df[key]) for key in tombstones_df.columns[:-1]
        ]
        return df.join(
            broadcast(tombstones_df),
            [*key_conditions, df["_written"] < tombstones_df["_before"]],
            "left_anti",
        )

    def _withdrawn_keys(self, version: _Version) -> DataFrame:
        return self._spark.read.schema(version.withdrawn["schema"]).parquet(
            self._folder / version.withdrawn["folder"]
        )

    def _withdrawing(self, version: _Version, deletes_df: DataFrame) -> _Version:
        """Return the version with rows matching ``deletes_df`` tombstoned, purging if too large to broadcast."""
        if not version.parts:
            return version
        keys = deletes_df.columns
        next_number = version.number + 1
        if version.withdrawn and self._withdrawn_keys(version).columns[:-1] != keys:
            version = self._cleared(version)
        existing_df = (
            self._scan(self._near(version, deletes_df)).select(*keys).distinct()
        )
        tombstones_df = project(
            lookup(existing_df, deletes_df, keys, "left_semi"),
            *keys,
            _before=f"{next_number}L",
        )
        if version.withdrawn:
            tombstones_df = summarize(
                tombstones_df.union(self._withdrawn_keys(version)),
                keys,
                _before="max(_before)",
            )
        folder = f"withdrawn-{next_number:08d}-{uuid.uuid4().hex[:12]}"
        tombstones_df, metrics = materialize_iteration(
            tombstones_df.hint("rebalance"), self._folder / folder, count="count(*)"
        )
        if not metrics["count"]:
            return version
        version = version._replace(
            withdrawn={
                "folder": folder,
                "schema": tombstones_df.schema.toDDL(),
                **metrics,
            }
        )
        return version if is_broadcastable(metrics["count"]) else self._cleared(version)

    def _cleared(self, version: _Version) -> _Version:
        """Return an equivalent version without tombstones, rewriting only the partitions that have deleted rows."""
        tombstones_df = self._withdrawn_keys(version)
        base = version._replace(withdrawn={})
        if not version.parts:
            return base
        keys = tombstones_df.columns[:-1]
        tombstones_df = broadcast_if_small(tombstones_df, version.withdrawn["count"])
        existing_df = project(self._scan(base), *keys, "_written", _file=_FILE_EXPR)
        deleted_df = lookup(existing_df, tombstones_df, keys, "inner").filter(
            "_written < _before"
        )
        affected, unaffected = base.split(
            {row[0] for row in project(deleted_df, _PATH_EXPR).distinct().collect()}
        )
        if not affected.parts:
            return base
        retained_df = lookup(self._scan(affected), tombstones_df, keys).filter(
            "_before IS NULL OR _written >= _before"
        )
        return base._replace(
            parts=unaffected.parts | self._write(version, retained_df.drop("_before"))
        )

    def _near(self, version: _Version, df: DataFrame) -> _Version:
        if not version.partition:
            return version
        return version.within(
            {row[0] for row in project(df, version.partition).distinct().collect()}
        )

    def _partitions_in(self, version: _Version, folder: str) -> list[int]:
        if not version.partition:
            return [0]
        return [
            int(name.partition("=")[2])
            for name in self._folder.names(f"{folder}/_partition=*")
        ]

    def _write(
        self, base: _Version, df: DataFrame, rebalance: bool = False
    ) -> _PartitionsByFolder:
        """Write ``df`` to a new directory, which is invisible to readers until committed."""
        folder = f"rows-{base.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        partition_by = {"_partition": base.partition} if base.partition else {}
        output_df = project(df, "*", **partition_by) if partition_by else df
        writer = (
            output_df.hint("rebalance", *partition_by) if rebalance else output_df
        ).write.options(**self._options)
        writer.parquet(self._folder / folder, None, list(partition_by))
        partitions = self._partitions_in(base, folder)
        return {folder: partitions} if partitions else {}

    def _added(self, base: _Version, df: DataFrame) -> _Version:
        """Stage ``df`` and return an uncommitted version containing only its rows."""
        is_first_write = base.schema is None
        if is_first_write:
            num_partitions = min(
                max(
                    self._spark.sparkContext.defaultParallelism,
                    _PARTITION_COUNT_RANGE[0],
                ),
                _PARTITION_COUNT_RANGE[-1],
            )
            partition_expr = (
                self._spread_by
                and f"pmod(xxhash64({self._spread_by}), {num_partitions})"
            )
            base = base._replace(
                schema=df.schema.toNullable().toDDL(), partition=partition_expr
            )
        elif dict(df.dtypes) != dict(create_empty_df(self._spark, base.schema).dtypes):
            raise ConstraintError(
                f"{self._folder.location} has the columns {base.schema}, not {df.dtypes}."
            )
        versioned_df = project(df, "*", _written=f"{base.number + 1}L")
        return base._replace(
            parts=self._write(
                base, versioned_df, rebalance=is_first_write and bool(base.partition)
            )
        )

    def _parts_without(
        self, version: _Version, pruned: _Version, deletes_df: DataFrame
    ) -> _PartitionsByFolder:
        """Delete the rows matching ``deletes_df`` using copy-on-write and return the resulting partitions.

        ``pruned`` must contain all matching rows. A single scan of the join keys finds the affected partitions,
        and only those are rewritten.
        """
        if not pruned.parts:
            return version.parts
        keys = deletes_df.columns
        existing_df = project(
            self._scan(pruned._replace(withdrawn={})), *keys, _file=_FILE_EXPR
        )
        matched_df, metrics = materialize_iteration(
            lookup(existing_df, deletes_df, keys, "left_semi"),
            paths=f"to_json(collect_set({_PATH_EXPR}))",
            rows="count(*)",
        )
        affected, unaffected = version.split(set(json.loads(metrics["paths"])))
        if not affected.parts:
            return version.parts
        retained_df = lookup(
            self._scan(affected),
            broadcast_if_small(matched_df, metrics["rows"]),
            keys,
            "left_anti",
        )
        return unaffected.parts | self._write(version, retained_df)

    def _publish(
        self,
        staged: _Version,
        notes: CommitMetadata | None,
        retained_parts: _PartitionsByFolder | None = None,
    ) -> DataFrame:
        parts = (retained_parts or {}) | staged.parts
        notes = {**staged.notes, **(notes or {})}
        version = staged._replace(number=staged.number + 1, parts=parts, notes=notes)
        self._folder.publish_text(
            f"_versions/{version.number:08d}.json", json.dumps(version._asdict())
        )
        return self._scan(version).drop("_written")

    def _require_no_key(self) -> None:
        if self.key:
            raise ConstraintError(
                "A table with a key is changed by upsert, which keeps the key unique."
            )

    def _checked(self, staged: _Version) -> _Version:
        if not (self._required or self.key):
            return staged
        staged_df = self._scan(staged)
        null_check = " OR ".join(
            f"{column} IS NULL" for column in (*self._required, *self.key)
        )
        if self.key:
            invalid_df = summarize(
                staged_df, self.key, broken=f"count(*) > 1 OR any({null_check})"
            ).filter("broken")
        else:
            invalid_df = staged_df.filter(null_check).select(*self._required)
        if example := invalid_df.take(1):
            constraints = f"required {list(self._required)}, unique {list(self.key)}"
            raise ConstraintError(
                f"Refused rows for {self._folder.location} ({constraints}), such as {example[0]}."
            )
        return staged


class Store:
    """The root directory for all job output. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark)).rstrip("/")

    def raw(self, name: str) -> Table:
        """Return a raw table with its constraints: games (partitioned by player) or one of the five logs."""
        spec = TABLES[f"raw_{name}"]
        partition_column = "username" if spec.key else None
        return Table(
            self.spark,
            f"{self.location}/raw/{name}",
            spec.required,
            spec.key,
            partition_column,
            spec.schema,
        )

    def model(
        self,
        name: str,
        key: Sequence[str] = (),
        spread_by: str | None = None,
        plain: bool = False,
    ) -> Table:
        """Return a model table derived from the raw tables. ``key`` is only required for upserts."""
        return Table(
            self.spark,
            f"{self.location}/models/{name}",
            key=key,
            spread_by=spread_by,
            plain=plain,
        )

    def report(self, name: str, declared: str | None = None) -> Table:
        """Return a table that stores audit results, summaries or recurring reports for inspection."""
        return Table(self.spark, f"{self.location}/reports/{name}", declared=declared)

    def control(self, name: str, declared: str | None = None) -> Table:
        """Return an ingestion control table, such as the roster."""
        return Table(self.spark, f"{self.location}/control/{name}", declared=declared)

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by their path relative to the store."""
        root = Folder(self.spark, self.location)
        paths = [
            f"{layer}/{name}"
            for layer in ("raw", "models", "reports", "control")
            for name in root.names(f"{layer}/*")
        ]
        return {
            path: table
            for path in paths
            if (table := Table(self.spark, root / path)).exists()
        }

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.location}/streams/{name}"

    def new_artifact(self, name: str, subdir: str = "fitted") -> str:
        """Return the next numbered path for a fitted estimator or an export, leaving earlier versions in place."""
        latest_version = Folder(self.spark, self.location).last_name(
            f"{subdir}/{name}/[0-9]*"
        )
        return f"{self.location}/{subdir}/{name}/{int(latest_version or 0) + 1:08d}"
