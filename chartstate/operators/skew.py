"""Salted lookup joins for large DataFrames with skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    xxhash64,
)

# Maximum size of a salt bucket, as a fraction of the average rows per shuffle partition.
TASK_SHARE = 0.5


def _find_hot_keys(key_counts: DataFrame, total: Column) -> DataFrame:
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = ceil(
        try_divide(col("count") * (num_partitions / TASK_SHARE), total)
    ).cast("int")
    return key_counts.select("_hot_key", num_salts.alias("_salts")).filter(
        col("_salts") > 1
    )


@dataclass(frozen=True)
class KeySalter:
    """Distributes each join key over a number of salts proportional to its row count.

    ``hot`` lists the keys that need more than one salt. Each exceeds ``TASK_SHARE`` of the average
    partition size, so there are at most two per shuffle partition and they can be broadcast.

    The salt is a hash of the row's content and its partition ID, which separates exact duplicates.
    A retried task reproduces both. The key columns must have the same types on both sides.
    """

    key: Sequence[str]
    hot: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> KeySalter:
        """Create a salter for ``rows``. Keys are counted lazily, in the query plan that uses it."""
        key_counts = rows.groupBy(xxhash64(*key).alias("_hot_key")).count()
        return cls(
            key, _find_hot_keys(key_counts, key_counts.select(F.sum("count")).scalar())
        )

    @classmethod
    def from_sizes(
        cls, key_counts: DataFrame, key: str, count_col: str, total: int
    ) -> KeySalter:
        """Create a salter for ``total`` rows from precomputed counts, one row per key."""
        hashed_counts = key_counts.select(
            xxhash64(key).alias("_hot_key"), col(count_col).alias("count")
        )
        return cls([key], _find_hot_keys(hashed_counts, lit(total)))

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        join_condition = xxhash64(*self.key) == col("_hot_key")
        joined_df = rows.join(broadcast(self.hot), join_condition, "left")
        num_salts = coalesce("_salts", lit(1))
        return joined_df.withColumn("_salt", salt_fn(num_salts)).drop(
            "_hot_key", "_salts"
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a ``_salt`` column to the large side of the join."""
        row_hash = F.hash(*rows.columns, spark_partition_id())
        return self._salted(rows, lambda num_salts: pmod(row_hash, num_salts))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once for every ``_salt`` value of its key."""
        return self._salted(
            lookup, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def join(
        self, salted_df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the result of ``spread`` to a lookup. Supports inner, left, semi and anti joins."""
        return salted_df.join(self.repeat(lookup), [*self.key, "_salt"], how).drop(
            "_salt"
        )

    def look_up(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Salt ``rows`` and join them to a lookup."""
        return self.join(self.spread(rows), lookup, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size that has few rows per key, salting hot keys.

    Key counts come from ``rows``. Pass ``keys_like`` to count them from a cheaper source instead.
    """
    return KeySalter.of(rows if keys_like is None else keys_like, key).look_up(
        rows, lookup, how
    )


@contextmanager
def repeated_lookup_join(
    rows: DataFrame, key: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to successive lookups, for iterative algorithms.

    The rows are counted, salted, shuffled and sorted once and then cached, so each join shuffles
    only its lookup. The cache keeps its lineage and is recomputed if an executor is lost.
    """
    salter = KeySalter.of(rows, key)
    salter.hot.persist()
    join_keys = [*key, "_salt"]
    cached_df = (
        salter.spread(rows)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        cached_df.count()
        yield lambda lookup: salter.join(cached_df.hint("merge"), lookup)
    finally:
        cached_df.unpersist()
        salter.hot.unpersist()
