"""A keyed SQL table written with upserts, which Spark's JDBC writer does not support."""

from __future__ import annotations

import logging
import sqlite3
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad, unix_micros
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from chartstate.operators.state import ORDER_COLUMNS
from chartstate.spec import VIDEOS, Field, TableSpec

logger = logging.getLogger(__name__)

_SQL_TYPES = {
    StringType(): "TEXT",
    LongType(): "BIGINT",
    TimestampNTZType(): "TIMESTAMP",
}

_POSTGRES_SAMPLE = "{table} TABLESAMPLE SYSTEM (0.1)"
_SQLITE_SAMPLE = (
    "{table} WHERE rowid IN (WITH RECURSIVE probes (n) AS"
    " (SELECT 1 UNION ALL SELECT n + 1 FROM probes WHERE n < 1000)"
    " SELECT n * (SELECT max(rowid) FROM {table}) / 1000 FROM probes)"
)


@dataclass(frozen=True)
class Database:
    """Connection settings for a database that supports ``INSERT ... ON CONFLICT``.

    Attributes:
        connect: DB-API connection factory. It is sent to the executors, so it must be picklable.
        placeholder: The driver's bind parameter placeholder.
        max_connections: Maximum number of concurrent connections per job.
        sample: ``FROM`` clause template for a small sample of ``{table}``, used to partition reads.
    """

    connect: Callable[[], Any]
    placeholder: str
    max_connections: int
    sample: str = "{table}"

    @classmethod
    def postgres(
        cls, dsn: str = "", max_connections: int = 32, **connect_kwargs: Any
    ) -> Database:
        """Configure a PostgreSQL database. Requires ``psycopg2`` on the driver and executors."""
        try:
            import psycopg2
        except ImportError as error:
            raise ImportError(
                "Loading into PostgreSQL needs the psycopg2 package"
            ) from error
        connect = partial(psycopg2.connect, dsn, **connect_kwargs)
        return cls(connect, "%s", max_connections, _POSTGRES_SAMPLE)

    @classmethod
    def sqlite(cls, path: str, max_connections: int = 4) -> Database:
        """Configure a SQLite file on a mount shared by all executors. Writes are serialized."""
        parsed_uri = urlsplit(path)
        if parsed_uri.scheme not in ("", "file"):
            raise ValueError(f"SQLite needs a mounted file system, not {path}")
        connect = partial(sqlite3.connect, parsed_uri.path, timeout=3600)
        return cls(connect, "?", max_connections, _SQLITE_SAMPLE)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _encode_sortable_position(position: Column) -> Column:
    """Encode a log position as fixed-width digits that preserve its order in any collation."""
    parts = (
        unix_micros(position["timestamp"]),
        position["partition"],
        position["offset"],
    )
    unsigned_parts = (part.cast("decimal(20)") - lit(-(2**63)) for part in parts)
    return concat(*(lpad(part.cast("string"), 20, "0") for part in unsigned_parts))


@dataclass(frozen=True)
class DatabaseTable:
    """A database table whose columns and primary key are defined by a ``TableSpec``.

    Executor-side closures capture only plain values, so executors do not need this package
    installed.
    """

    spark: SparkSession
    database: Database
    name: str
    spec: TableSpec = VIDEOS
    rows_per_statement: int = 1000

    def ensure(self) -> None:
        """Create the table if it does not exist."""
        column_defs = ", ".join(self._definition(field) for field in self.spec.fields)
        self._execute(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(self.name)} ({column_defs})"
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update the ``spec.overwritten`` columns of existing keys.

        ``df`` must have one row per key. Each partition is one transaction, rolled back on any
        error. Other partitions may already have committed, but the load is idempotent. Partitions
        hold disjoint keys, so they cannot deadlock, and are sorted for sequential index access.
        """
        updates = {
            name: f"excluded.{_quote_identifier(name)}"
            for name in self.spec.overwritten
        }
        self._write(df.select(*_cast_to_schema(self._wire_schema())), updates)

    def upsert_in_order(self, states_df: DataFrame) -> None:
        """Upsert one state per key without letting late or replayed states revert a row.

        Adds two text columns for the log positions of each row's first and last message. The
        database compares them within the upsert statement, with transactions as in ``upsert``. A
        row with null positions was written by other means and is treated as older than any state.
        """
        table = _quote_identifier(self.name)
        for name in sorted(set(ORDER_COLUMNS) - set(self._column_names())):
            self._execute(f"ALTER TABLE {table} ADD COLUMN {name} TEXT")

        first_col, last_col = ORDER_COLUMNS
        is_earlier = f"excluded.{first_col} < {table}.{first_col}"
        is_later = f"excluded.{last_col} > coalesce({table}.{last_col}, '')"
        conditions = dict.fromkeys([*self.spec.kept, first_col], is_earlier)
        conditions |= dict.fromkeys([*self.spec.overwritten, last_col], is_later)
        updates = {
            name: f"CASE WHEN {condition} THEN excluded.{_quote_identifier(name)} ELSE {table}.{_quote_identifier(name)} END"
            for name, condition in conditions.items()
        }
        positions = (
            _encode_sortable_position(col(name)).alias(name) for name in ORDER_COLUMNS
        )
        self._write(
            states_df.select(*_cast_to_schema(self._wire_schema()), *positions), updates
        )

    def _write(self, df: DataFrame, updates: dict[str, str]) -> None:
        """Insert rows, applying ``updates`` (column name to SQL expression) on key conflict."""
        connect = self.database.connect
        size = self.rows_per_statement
        insert = f"INSERT INTO {_quote_identifier(self.name)} ({_format_column_list(df.columns)}) VALUES"
        row_placeholders = (
            f"({', '.join([self.database.placeholder] * len(df.columns))})"
        )
        assignments = ", ".join(
            f"{_quote_identifier(name)} = {expr}" for name, expr in updates.items()
        )
        on_conflict = f"ON CONFLICT ({_quote_identifier(self.spec.key)}) DO UPDATE SET {assignments}"

        def build_params(chunk: pa.RecordBatch) -> list:
            # Converting to Python strings via NumPy is several times faster than to_pylist.
            columns = (
                (
                    c.to_pylist()
                    if c.type == pa.int64()
                    else c.to_numpy(zero_copy_only=False)
                )
                for c in chunk.columns
            )
            return list(chain.from_iterable(zip(*columns)))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                b.slice(start, size)
                for b in batches
                for start in range(0, len(b), size)
            )
            first_chunk = next(chunks, None)
            if first_chunk is None:
                return
            rows_written = 0
            with closing(connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                try:
                    for chunk in chain([first_chunk], chunks):
                        placeholders = ", ".join([row_placeholders] * len(chunk))
                        cursor.execute(
                            f"{insert} {placeholders} {on_conflict}",
                            build_params(chunk),
                        )
                        rows_written += len(chunk)
                    connection.commit()
                except BaseException:
                    connection.rollback()
                    raise
            yield pa.record_batch({"written": [rows_written]})

        partitioned_df = df.repartition(self.database.max_connections, self.spec.key)
        partitioned_df = partitioned_df.sortWithinPartitions(self.spec.key)
        counts_df = partitioned_df.mapInArrow(write_partition, "written bigint")
        rows_committed = sum(row["written"] for row in counts_df.collect())
        logger.info("Upserted %d rows into %s", rows_committed, self.name)

    def read(self) -> DataFrame:
        """Read the table in parallel, using keyset pagination over one key range per connection."""
        connect = self.database.connect
        placeholder = self.database.placeholder
        key = _quote_identifier(self.spec.key)
        key_index = self.spec.columns.index(self.spec.key)
        select = f"SELECT {_format_column_list(self.spec.columns)} FROM {_quote_identifier(self.name)}"
        pagination = f"ORDER BY {key} LIMIT {self.rows_per_statement}"
        wire_schema = self._wire_schema()
        arrow_schema = pa.schema(
            (field.name, pa.int64() if field.dataType == LongType() else pa.string())
            for field in wire_schema
        )
        key_ranges = self._key_ranges()

        def fetch_page(cursor: Any, lower: Any, upper: Any) -> list[tuple]:
            bounds = {
                op: bound
                for op, bound in ((">", lower), ("<=", upper))
                if bound is not None
            }
            predicate = " AND ".join(
                [f"{key} {op} {placeholder}" for op in bounds] or ["1 = 1"]
            )
            cursor.execute(
                f"{select} WHERE {predicate} {pagination}", list(bounds.values())
            )
            return cursor.fetchall()

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                for index in chain.from_iterable(
                    batch["id"].to_pylist() for batch in batches
                ):
                    lower, upper = key_ranges[index]
                    while rows := fetch_page(cursor, lower, upper):
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                        lower = rows[-1][key_index]

        range_ids_df = self.spark.range(
            0, len(key_ranges), numPartitions=len(key_ranges)
        )
        return range_ids_df.mapInArrow(read_ranges, wire_schema).select(
            *_cast_to_schema(self.spec.schema)
        )

    def _execute(self, statement: str) -> list[tuple]:
        with closing(self.database.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(statement)
            rows = cursor.fetchall() if cursor.description else []
            connection.commit()
        return rows

    def _column_names(self) -> list[str]:
        with closing(self.database.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(f"SELECT * FROM {_quote_identifier(self.name)} LIMIT 0")
            return [column[0] for column in cursor.description]

    def _key_ranges(self) -> list[tuple]:
        """Split a key sample evenly into up to ``max_connections`` ranges, with no outer bounds."""
        key = _quote_identifier(self.spec.key)
        bucket_expr = f"ntile({self.database.max_connections}) OVER (ORDER BY {key})"
        sample = self.database.sample.format(table=_quote_identifier(self.name))
        subquery = f"(SELECT {key}, {bucket_expr} AS part FROM {sample}) AS parts"
        max_keys = self._execute(
            f"SELECT max({key}) FROM {subquery} GROUP BY part ORDER BY part"
        )
        return list(pairwise([None, *(max_key for (max_key,) in max_keys[:-1]), None]))

    def _wire_schema(self) -> StructType:
        """Return the transfer schema. Timestamps are strings to avoid time zone conversion."""
        return StructType(
            [
                StructField(
                    field.name, LongType() if field.type == LongType() else StringType()
                )
                for field in self.spec.fields
            ]
        )

    def _definition(self, field: Field) -> str:
        sql_type = (
            f"VARCHAR({field.max_length})"
            if field.max_length
            else _SQL_TYPES[field.type]
        )
        constraint = " NOT NULL PRIMARY KEY" if field.name == self.spec.key else ""
        return f"{_quote_identifier(field.name)} {sql_type}{constraint}"


def _format_column_list(names: list[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _cast_to_schema(schema: StructType) -> list[Column]:
    return [col(field.name).cast(field.dataType) for field in schema]
