"""File system helpers that work on any storage Spark can access."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location outside this session."""
        return self._files.makeQualified(self._path_class(self.location)).toString()

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob pattern, sorted by path."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or None if nothing matches."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def stamp(self, name: str) -> str:
        """Return a fingerprint of size, file count and modification time for change detection."""
        path = self._path(name)
        summary = self._files.getContentSummary(path)
        modified_at = self._files.getFileStatus(path).getModificationTime()
        return f"{summary.getLength()}:{summary.getFileCount()}:{modified_at}"

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def create(self, name: str) -> None:
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._path(name))

    def size_of(self, file_uri: str) -> int:
        """Return the size in bytes of a file on this file system, given its URI from ``DataFrame.inputFiles``."""
        return self._files.getFileStatus(self._path_class(unquote(file_uri))).getLen()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer has published {self / name}.")

    def _path(self, name: str):
        return self._path_class(self / name)
