"""A Parquet table with atomic commits.

Spark's ``overwrite`` mode deletes a table before it writes, so it can neither replace a table
that the job is reading nor recover from a failure. Here each write goes to a new directory under
``data``, then commits a small manifest listing the *parts* that make up the table: one directory
per write, or per partition of a write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from chartstate.sources.files import (
    ConcurrentWriteError,
    CommitLog,
    Location,
    ManagedFolder,
)

CommitMetadata = Mapping[str, Any]

_DATA_DIR = "data"
_MANIFESTS_DIR = "_manifests"
_WRITE_COLUMN = "written_by"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _build_manifest(
    schema: StructType, parts: list[str], metadata: CommitMetadata
) -> dict[str, Any]:
    return {
        "schema": schema.toNullable().jsonValue(),
        "parts": parts,
        "marks": metadata,
    }


class Table:
    """A Parquet table with one writer at a time and any number of readers.

    Every write returns its row count and can include commit metadata (exposed as ``marks``): small
    JSON values, such as a log position, committed atomically with the rows. A write whose metadata
    the table already has is skipped, which makes it idempotent.

    Superseded files are never deleted, since a reader may still be using them. A retention job can
    use ``parts`` to determine which files to keep.
    """

    def __init__(self, location: Location, partition_by: Sequence[str] = ()) -> None:
        self.location = location
        self.spark = location.spark
        self._partition_by = list(partition_by)
        self._data = location / _DATA_DIR
        self._manifests = CommitLog(location / _MANIFESTS_DIR)

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist."""
        return self._manifests.latest()[0]

    @property
    def marks(self) -> CommitMetadata:
        return self._manifests.latest()[1].get("marks", {})

    @property
    def parts(self) -> list[str]:
        """The directories under ``data`` that make up the current snapshot, oldest first."""
        return self._manifests.latest()[1].get("parts", [])

    def exists(self) -> bool:
        return self.version > 0

    def file_pattern(self) -> Location:
        """Return a glob that matches only the current parts."""
        return self._data / ("{" + (",".join(self.parts) or "no-parts-yet") + "}")

    def holds_plain_files(self) -> bool:
        """Return whether the location contains data that is not managed by a ``Table``."""
        names = self.location.names()
        has_unmanaged = any(
            name != _DATA_DIR and not name.startswith(("_", ".")) for name in names
        )
        return has_unmanaged and _MANIFESTS_DIR not in names

    def ensure(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._refuse_plain_files()
            self._manifests.add(1, _build_manifest(schema, [], {}))

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or the given parts. Later writes do not affect the result."""
        version, manifest = self._manifests.latest()
        if not version:
            raise FileNotFoundError(f"There is no table at {self.location.path}")
        schema = StructType.fromJson(manifest["schema"])
        selected_parts = manifest["parts"] if parts is None else parts
        paths = [(self._data / part).path for part in selected_parts]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        based_on: int | None = None,
    ) -> int:
        """Overwrite the table with ``df``.

        ``df`` may be derived from the table itself. In that case, pass the version that was read as
        ``based_on``, so that the write fails instead of overwriting a concurrent commit.
        """
        return self._write(df, metadata, lambda parts: [], based_on)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        metadata: CommitMetadata | None = None,
    ) -> int:
        """Overwrite the table with ``transform`` applied to its rows. Fails on a write conflict."""
        version = self.version
        return self.replace(transform(self.read()), metadata, based_on=version)

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Append ``df`` to the table. This is a no-op if there are no rows and no metadata."""
        return self._write(
            df, metadata, lambda parts: parts, even_if_empty=bool(metadata)
        )

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[object]
    ) -> int:
        """Overwrite the partitions that match the given date or numeric values with ``df``."""
        suffixes = tuple(
            f"/{self._partition_by[0]}={value}" for value in partition_values
        )
        return self._write(
            df, None, lambda parts: [p for p in parts if not p.endswith(suffixes)]
        )

    def _refuse_plain_files(self) -> None:
        """Raise if the location contains unmanaged files, which a new table would hide."""
        if self.holds_plain_files():
            raise FileExistsError(
                f"{self.location.path} holds other files; copy them to a table"
            )

    def _write(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None,
        retain_parts: Callable[[list[str]], Sequence[str]],
        based_on: int | None = None,
        even_if_empty: bool = True,
    ) -> int:
        self._refuse_plain_files()
        version, manifest = self._manifests.latest()
        if based_on not in (None, version):
            raise ConcurrentWriteError(
                f"{self.location.path} was changed by another writer"
            )
        old_metadata = manifest.get("marks", {})
        new_metadata = {**old_metadata, **(metadata or {})}
        if metadata and new_metadata == old_metadata:
            return 0

        row_count, new_parts = self._write_files(df, version + 1)
        if row_count or even_if_empty:
            parts = [*retain_parts(manifest.get("parts", [])), *new_parts]
            self._manifests.add(
                version + 1, _build_manifest(df.schema, parts, new_metadata)
            )
        return row_count

    def _write_files(self, df: DataFrame, version: int) -> tuple[int, list[str]]:
        """Write ``df`` to a new directory. Return the row count and the parts for the manifest."""
        folder = ManagedFolder(self._data, f"{_WRITE_COLUMN}={version:010d}")
        observation = Observation()
        row_count = 0
        try:
            observed_df = df.observe(observation, count("*").alias("rows"))
            observed_df.write.parquet(
                folder.location.path, partitionBy=self._partition_by
            )
            row_count = observation.get["rows"]
        finally:
            if not row_count:
                folder.remove()
        if not row_count:
            return 0, []
        if not self._partition_by:
            return row_count, [folder.name]
        return row_count, [
            f"{folder.name}/{name}" for name in folder.location.names() if "=" in name
        ]
