"""Track offsets in a partitioned log and filter messages by offset range.

Like any log consumer, these functions keep one or two offsets per partition in memory, so memory
use depends on the topic's partition count rather than its message count.

A filter with one predicate per partition would be slow to plan and run on a topic with many
partitions. Instead, each message is joined to its partition's offset bounds. Only a few coarse
predicates, one per *band* of adjacent partitions, are pushed down to the scan, which still allows
Parquet row group pruning.
"""

import math
from collections.abc import Collection, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

# The last offset read from each partition.
PartitionOffsets = Mapping[int, int]
# The first and last offset, both inclusive, of each partition.
OffsetRanges = Mapping[int, tuple[int, int]]

PUSHED_BANDS = 8
_LOWEST_OFFSET = -(2**63)
_HIGHEST_OFFSET = 2**63 - 1


def _join_offset_ranges(
    messages: DataFrame, ranges: OffsetRanges, how: str
) -> DataFrame:
    """Return messages inside (``semi``) or outside (``anti``) their partition's offset range."""
    columns = {
        "_partition": list(ranges),
        "_first": [first for first, _ in ranges.values()],
        "_last": [last for _, last in ranges.values()],
    }
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    bounds = broadcast(messages.sparkSession.createDataFrame(table).coalesce(1))
    in_range = col("offset").between(col("_first"), col("_last"))
    return messages.join(
        bounds, (col("partition") == col("_partition")) & in_range, how
    )


def _chunk_partitions(partitions: Collection[int]) -> list[list[int]]:
    sorted_ids = sorted(partitions)
    chunk_size = math.ceil(len(partitions) / PUSHED_BANDS) or 1
    return [
        sorted_ids[i : i + chunk_size] for i in range(0, len(sorted_ids), chunk_size)
    ]


def _in_any_range(band_bounds: list[tuple[int, int, int, int]]) -> Column:
    """Match messages within any (first partition, last partition, first offset, last offset)."""
    template = "(`partition` BETWEEN {} AND {} AND `offset` BETWEEN {}L AND {}L)"
    return expr(
        " OR ".join(template.format(*bounds) for bounds in band_bounds) or "false"
    )


def within_ranges(messages: DataFrame, ranges: OffsetRanges) -> DataFrame:
    """Return messages within their partition's offset range, skipping unlisted partitions."""
    first_offsets = {partition: first for partition, (first, _) in ranges.items()}
    last_offsets = {partition: last for partition, (_, last) in ranges.items()}
    pushdown_bounds = [
        (
            band[0],
            band[-1],
            min(map(first_offsets.get, band)),
            max(map(last_offsets.get, band)),
        )
        for band in _chunk_partitions(ranges)
    ]
    return _join_offset_ranges(
        messages.filter(_in_any_range(pushdown_bounds)), ranges, "semi"
    )


def _filter_after_offsets(
    messages: DataFrame, positions: PartitionOffsets
) -> DataFrame:
    """Return messages after the last consumed offsets. Unlisted partitions are read in full."""
    consumed_bounds = [
        (band[0], band[-1], 0, min(map(positions.get, band)))
        for band in _chunk_partitions(positions)
        if len(band) == band[-1] - band[0] + 1
    ]
    consumed_ranges = {
        partition: (_LOWEST_OFFSET, last) for partition, last in positions.items()
    }
    return _join_offset_ranges(
        messages.filter(~_in_any_range(consumed_bounds)), consumed_ranges, "anti"
    )


def _collect_offset_ranges(
    messages: DataFrame, first: Column, last: Column
) -> OffsetRanges:
    rows = messages.groupBy("partition").agg(first, last).collect()
    return {partition: (start, end) for partition, start, end in rows}


def get_offset_ranges(messages: DataFrame) -> OffsetRanges:
    """Return the minimum and maximum offset of each partition."""
    return _collect_offset_ranges(messages, F.min("offset"), F.max("offset"))


def filter_by_time_range(
    messages: DataFrame, start: datetime, until: datetime
) -> DataFrame:
    """Return messages between two timestamps, which are resolved to offsets as a broker would.

    Each bound resolves to the partition's lowest offset with a timestamp at or after it. Every
    message in the half-open offset range is included regardless of its own timestamp, so adjacent
    ranges never overlap.
    """
    end_offset = F.min(when(col("timestamp") >= until, col("offset")))
    last = coalesce(end_offset - 1, lit(_HIGHEST_OFFSET))
    ranges = _collect_offset_ranges(
        messages.filter(col("timestamp") >= start), F.min("offset"), last
    )
    return within_ranges(messages, ranges)


def get_unread_messages(
    messages: DataFrame, positions: PartitionOffsets
) -> tuple[DataFrame, PartitionOffsets]:
    """Return the messages after ``positions`` and the offsets to commit once they are processed.

    End offsets are fixed at call time, so messages that arrive mid-run are left for the next run.
    """
    ranges = get_offset_ranges(_filter_after_offsets(messages, positions))
    last_offsets = {partition: last for partition, (_, last) in ranges.items()}
    return within_ranges(messages, ranges), {**positions, **last_offsets}


def offsets_to_json(positions: PartitionOffsets) -> dict[str, dict[str, int]]:
    """Serialise offsets for a ledger entry or table metadata."""
    return {
        "positions": {str(partition): last for partition, last in positions.items()}
    }


def offsets_from_json(entry: Mapping[str, Mapping[str, int]]) -> PartitionOffsets:
    """Read offsets from a ledger entry or table metadata, defaulting to an empty mapping."""
    return {
        int(partition): last for partition, last in entry.get("positions", {}).items()
    }
