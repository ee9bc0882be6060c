"""Skew-resistant window calculations over the ordered rows of each key.

A plain window sends a key's whole history to one task. Here the history is split into blocks
that are processed in parallel. Only the boundary rows of the blocks are shuffled to a common
partition, to propagate values from each block to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lag,
    lead,
    least,
    struct,
    unix_seconds,
    when,
)


@dataclass(frozen=True)
class SequenceSpec:
    """Defines how the rows of each key are ordered and split into blocks.

    Attributes:
        key: The columns that identify a sequence.
        order: The columns to sort it by, ascending.
        block: A non-null expression that is non-decreasing in sort order. A task processes one
            block of one key, or two rows from each of the key's blocks, so the number of blocks
            should roughly equal the number of rows per block for the largest key.
    """

    key: Sequence[str]
    order: Sequence[str]
    block: Column

    @classmethod
    def by_time(cls, key: Sequence[str], order_by: Sequence[str]) -> SequenceSpec:
        """Create a spec with one block per second. The first sort column must be a timestamp."""
        return cls(key, order_by, unix_seconds(order_by[0]))

    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_block").orderBy(*self.order)

    def across_edges(self) -> WindowSpec:
        """Return a window over each key's ``_edge`` rows. Other rows stay partitioned by block."""
        interior_block = when(~col("_edge"), col("_block"))
        return Window.partitionBy(*self.key, interior_block).orderBy(
            "_block", *self.order
        )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``, with a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        return cls(value, F.sum, lambda left, right: left + right)

    @classmethod
    def min(cls, value: Column) -> RunningAggregate:
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column) -> RunningAggregate:
        return cls(value, F.max, greatest)


def with_adjacent_rows(
    df: DataFrame, spec: SequenceSpec, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs containing ``columns`` from the adjacent rows.

    ``previous`` is null for a key's first row, and ``next`` is null for its last.
    """
    block_window = spec.within_block()
    edge_window = spec.across_edges()
    values = struct(*columns)
    previous_row = col("previous")
    next_row = col("next")
    return (
        df.withColumn("_block", spec.block)
        .withColumns(
            {
                "previous": lag(values).over(block_window),
                "next": lead(values).over(block_window),
            }
        )
        .withColumn("_edge", previous_row.isNull() | next_row.isNull())
        .withColumns(
            {
                "previous": coalesce(previous_row, lag(values).over(edge_window)),
                "next": coalesce(next_row, lead(values).over(edge_window)),
            }
        )
        .drop("_block", "_edge")
    )


def with_running_aggregates(
    df: DataFrame, spec: SequenceSpec, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add running aggregates over each row and all preceding rows of its key, ignoring nulls.

    Each block is first aggregated independently. The aggregate of all preceding blocks is then
    computed on the block's last row and propagated to its other rows.
    """
    block_window = spec.within_block()
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = spec.across_edges().rowsBetween(Window.unboundedPreceding, -1)
    full_block_window = Window.partitionBy(*spec.key, "_block")

    local_cols = {}
    carry_cols = {}
    propagated_cols = {}
    combined_cols = {}
    for name, agg in aggregates.items():
        carry_name = f"_carried_{name}"
        local, carry = col(name), col(carry_name)
        local_cols[name] = agg.aggregate(agg.value).over(running_window)
        carry_cols[carry_name] = agg.aggregate(when(col("_edge"), local)).over(
            preceding_window
        )
        propagated_cols[carry_name] = first(carry, ignorenulls=True).over(
            full_block_window
        )
        combined_cols[name] = coalesce(agg.combine(carry, local), carry, local)

    return (
        df.withColumn("_block", spec.block)
        .withColumns(
            {**local_cols, "_edge": lead("_block").over(block_window).isNull()}
        )
        .withColumns(carry_cols)
        .withColumns(propagated_cols)
        .withColumns(combined_cols)
        .drop("_block", "_edge", *carry_cols)
    )
