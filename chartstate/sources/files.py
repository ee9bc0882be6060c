"""Utilities for small files and directories on any file system available to the Spark session."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent writer commits first. The job can be retried."""


@dataclass(frozen=True)
class Location:
    """A path or URI accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise ConcurrentWriteError(f"{self.path} was created by another writer")


def stream_files(
    location: Location, file_format: str, schema: StructType | str, **options: Any
) -> DataFrame:
    """Read a directory as a file stream.

    By default Spark ignores files more than a week older than the newest one it has seen.
    ``maxFileAge`` is raised so that restored or late-arriving files are not silently skipped.
    """
    reader = location.spark.readStream.option("maxFileAge", "36500d")
    return reader.load(location.path, file_format, schema, **options)


class ManagedFolder:
    """A directory created by the current run. This library never deletes any other directory."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = parent / self.name

    @classmethod
    def claim(cls, parent: Location, name: str) -> ManagedFolder | None:
        """Return a handle for a new directory with this exact name, or ``None`` if it exists."""
        folder = cls(parent, name)
        folder.name, folder.location = name, parent / name
        return None if folder.location.exists() else folder

    def remove(self) -> None:
        fs, path = self.location._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits. It must already exist."""
        fs, path = self.location._resolve()
        fs.deleteOnExit(path)


class CommitLog:
    """A directory of JSON entries versioned from 1, where the highest version is current.

    The log is append-only and each entry is written atomically, so a job that fails at any point
    leaves either the previous entry or the new one as current.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its entry, or ``(0, {})`` if the log is empty."""
        version = self._highest()
        return version, json.loads(self._entry(version).read_text()) if version else {}

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Commit an entry at ``version``. Fails if another writer has already committed it."""
        self._entry(version).create_text(json.dumps(entry))

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

    def _highest(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""
        upper = 1
        while self._entry(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda v: not self._entry(v).exists()
        )
