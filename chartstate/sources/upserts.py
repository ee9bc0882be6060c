"""Upsert targets backed by Parquet or a SQL database."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartstate.operators.state import merge_by_key, merge_in_order
from chartstate.sources.database import Database, DatabaseTable
from chartstate.sources.files import Location
from chartstate.sources.table import CommitMetadata, Table
from chartstate.spec import VIDEOS, TableSpec

Transform = Callable[[DataFrame], DataFrame]


def rewrite_rows_by_key(
    table: Table,
    keys_df: DataFrame,
    transform: Transform,
    metadata: CommitMetadata | None = None,
) -> None:
    """Replace the rows that match ``keys_df`` with the result of applying ``transform`` to them.

    All other rows are copied unchanged, so only the affected keys are recomputed.
    """

    def transform_matched_rows(df: DataFrame) -> DataFrame:
        matched_df, unmatched_df = (
            df.join(keys_df, keys_df.columns, how) for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(transform(matched_df)).select(*df.columns)

    table.rewrite(transform_matched_rows, metadata)


class Target(Protocol):
    """The target table interface used by refresh jobs."""

    @property
    def spec(self) -> TableSpec:
        """The table's columns and rules."""

    def ensure(self) -> None:
        """Create an empty table if it does not exist."""

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update ``spec.overwritten`` columns of existing keys. Idempotent."""

    def upsert_in_order(self, states_df: DataFrame) -> None:
        """Upsert one state per key, with its log positions, if it extends the stored range."""

    def read(self) -> DataFrame:
        """Read all rows in the table."""


class KeyedTable(Table):
    """A Parquet table with columns defined by a ``TableSpec`` and one row per key."""

    def __init__(self, location: Location, spec: TableSpec = VIDEOS) -> None:
        super().__init__(location)
        self.spec = spec

    def ensure(self, schema: StructType | None = None) -> None:
        super().ensure(schema or self.spec.schema)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` atomically. It must have one row per key."""
        self.rewrite(lambda target_df: merge_by_key(target_df, df, self.spec))

    def upsert_in_order(self, states_df: DataFrame) -> None:
        """Upsert ``states_df`` atomically, storing its log positions in two additional columns."""
        self.rewrite(lambda target_df: merge_in_order(target_df, states_df, self.spec))


def open_target(spark: SparkSession, uri: str, table_name: str = "videos") -> Target:
    """Open the Parquet table at a path, or ``table_name`` at a postgresql: or sqlite: URI."""
    scheme, _, path = uri.partition(":")
    if scheme in ("postgresql", "postgres"):
        return DatabaseTable(spark, Database.postgres(uri), table_name)
    if scheme == "sqlite":
        return DatabaseTable(spark, Database.sqlite(path), table_name)
    return KeyedTable(Location(spark, uri))
