"""Partition ordered groups of rows into contiguous shards, minimising the largest shard's size.

A binary search finds the minimum capacity at which greedy packing needs no more than the requested
number of shards. It runs on a coarse histogram of the groups: the total size of each range of
consecutive groups. Spark refines the ranges that contain a shard boundary until they are single
groups, so the result is exact even though few groups are collected to the driver.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from chartstate.llm.columns import unique_column_name
from chartstate.sources.workspace import materialize, scratch_folder

# Each refinement yields about this many subranges, or two per split range if that is more.
OUTLINE_STEP = 20_000


class GroupRange(NamedTuple):
    """Consecutive groups: the starting row numbers of the first and last, and their total size."""

    first: int
    last: int
    size: int


def _long_array_literal(values: Sequence[int]) -> Column:
    # Passing thousands of values as a string takes one JVM call instead of several per value.
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _floor_index(ordered: Sequence[int], value: Column) -> Column:
    """Binary-search an ascending sequence for the index of the last element <= ``value``, or -1."""
    sorted_array = _long_array_literal(ordered)
    steps = lit([1 << bit for bit in reversed(range(len(ordered).bit_length() + 1))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(-1), advance)


def _get_literal_element(values: Sequence[int], index: Column) -> Column:
    return get(_long_array_literal(values), index)


def _split_ranges(groups: DataFrame, ranges: list[GroupRange]) -> list[GroupRange]:
    """Split ``ranges``, which must be sorted, into smaller subranges."""
    first_starts, last_starts, _ = zip(*ranges)
    num_splits = max(OUTLINE_STEP // len(ranges), 2)
    start, range_index = col("start"), col("run")
    first = _get_literal_element(first_starts, range_index)
    last = _get_literal_element(last_starts, range_index)
    subranges = (
        groups.withColumn("run", _floor_index(first_starts, start))
        .filter(start <= last)
        .groupBy("run", floor((start - first) * num_splits / (last - first + 1)))
        .agg(F.min(start), F.max(start), F.sum("size"))
    )
    return [GroupRange(*row[2:]) for row in subranges.collect()]


def _fill_shards(
    ranges: list[GroupRange], end_offsets: list[int], capacity: int, num_shards: int
) -> list[int]:
    """Pack shards greedily and return the index of the range at each shard boundary.

    The data fits if there are fewer than ``num_shards`` boundaries. A multi-group range is treated
    as splittable anywhere, so the result is exact only if every boundary range is a single group.
    """
    boundaries, offset = [], 0
    while len(boundaries) < num_shards and offset + capacity < end_offsets[-1]:
        index = bisect_right(end_offsets, offset + capacity)
        group_range = ranges[index]
        start_offset = end_offsets[index] - ranges[index].size
        if group_range.first < group_range.last:
            offset += capacity
        elif start_offset > offset:
            offset = start_offset
        elif end_offsets[index] < end_offsets[-1]:
            offset, index = end_offsets[index], index + 1
        else:
            break
        boundaries.append(index)
    return boundaries


def _find_shard_boundaries(groups: DataFrame, rows: int, num_shards: int) -> list[int]:
    """Return the starting row number of each shard after the first."""
    ranges = _split_ranges(groups, [GroupRange(0, rows, 0)])
    while ranges:
        ranges.sort()
        end_offsets = list(accumulate(r.size for r in ranges))
        capacity = bisect_left(
            range(end_offsets[-1]),
            True,
            key=lambda size: len(_fill_shards(ranges, end_offsets, size, num_shards))
            < num_shards,
        )
        # Fitting at this capacity but not at capacity - 1 proves optimality once both are exact.
        feasible, infeasible = (
            _fill_shards(ranges, end_offsets, max(capacity - delta, 0), num_shards)
            for delta in (0, 1)
        )
        coarse_ranges = {
            ranges[i] for i in feasible + infeasible if ranges[i].first < ranges[i].last
        }
        if not coarse_ranges:
            return [ranges[i].first for i in feasible]
        ranges = [r for r in ranges if r not in coarse_ranges] + _split_ranges(
            groups, sorted(coarse_ranges)
        )
    return []


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    group_col: str,
    size: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its gapless position in the shard), both zero-based.

    Rows with the same ``group_col`` value stay together. Groups are sorted by that value, nulls
    first, and rows within a group by ``order_by``; ties, such as duplicate rows, get adjacent
    slots. A null or negative ``size`` counts as 0.

    The largest shard is as small as any contiguous split allows. A group that exceeds the capacity
    gets its own shard so that it does not inflate the others. With few groups, trailing shards may
    be empty.

    Rows are numbered with a single range-partitioned sort, which spreads a skewed group across
    partitions by ``order_by``.
    """
    if num_shards < 1:
        raise ValueError("Expected at least one shard")
    position_col = unique_column_name(rows)
    partition_id = col(position_col)["task"]
    monotonic_id = col(position_col)["serial"]
    position = struct(
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("serial"),
    )
    ordered = materialize(
        rows.orderBy(group_col, *order_by).withColumn(position_col, position)
    )

    partition_stats = sorted(
        map(
            tuple,
            ordered.groupBy(partition_id)
            .agg(F.min(monotonic_id), F.count("*"))
            .collect(),
        )
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition, min_id, count in partition_stats:
        offsets[partition], total_rows = total_rows - min_id, total_rows + count
    row_number = monotonic_id + _get_literal_element(offsets, partition_id)

    with scratch_folder(rows.sparkSession) as scratch:
        sizes = ordered.select(
            group_col, row_number, greatest(col(size).cast("long"), lit(0))
        )
        groups = sizes.toDF("group", "row", "size").groupBy("group")
        groups = groups.agg(F.min("row").alias("start"), F.sum("size").alias("size"))
        shard_starts = [
            0,
            *_find_shard_boundaries(
                materialize(groups.drop("group"), scratch), total_rows, num_shards
            ),
        ]
    return (
        ordered.withColumn("shard", _floor_index(shard_starts, row_number))
        .withColumn(
            "slot", row_number - _get_literal_element(shard_starts, col("shard"))
        )
        .drop(position_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
