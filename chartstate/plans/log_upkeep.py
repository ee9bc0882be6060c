"""Log maintenance: archiving, compaction and seeding from a table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from chartstate.functions.clock import to_utc_date
from chartstate.operators.messages import (
    select_valid_records,
    check_messages,
    encode_rows,
    refused,
    triage_messages,
)
from chartstate.operators.offsets import (
    PartitionOffsets,
    offsets_from_json,
    offsets_to_json,
    get_unread_messages,
)
from chartstate.sources.files import Location
from chartstate.sources.log import LOG_SCHEMA, FileLog, Log
from chartstate.sources.table import Table
from chartstate.spec import LOG_ORDER, VIDEOS, TableSpec

logger = logging.getLogger(__name__)


class LogArchive:
    """An archive of parsed messages, partitioned by day and kept beyond the log's retention.

    Invalid messages are stored raw in the null ``day`` partition. This lets a single pass over
    the log, without a shuffle, commit valid and invalid messages together with the end offsets.
    """

    def __init__(self, location: Location, spec: TableSpec = VIDEOS) -> None:
        self._table = Table(location, partition_by=["day"])
        self._spec = spec

    @property
    def positions(self) -> PartitionOffsets:
        """The offset up to which each log partition has been archived."""
        return offsets_from_json(self._table.marks)

    def catch_up(self, messages: DataFrame) -> int:
        """Append unarchived messages to their day partitions and return the number appended.

        Archived files are never rewritten, so messages that have expired from the log are kept.
        """
        unread_df, end_offsets = get_unread_messages(messages, self.positions)
        day = when(col("valid"), to_utc_date("timestamp"))
        triaged_df = triage_messages(unread_df, self._spec).withColumn("day", day)
        archived_count = self._table.append(triaged_df, offsets_to_json(end_offsets))
        logger.info("Archived %d messages", archived_count)
        return archived_count

    def records(self) -> DataFrame:
        """Return the valid messages as typed records."""
        valid_df = select_valid_records(
            self._table.read().filter(col("day").isNotNull())
        )
        return valid_df.select(
            "partition", "offset", "day", "timestamp", *self._spec.columns
        )

    def refused(self) -> DataFrame:
        """Return the invalid messages with their raw bytes and violations."""
        return refused(self._table.read().filter(col("day").isNull()))


@dataclass(frozen=True)
class CompactionReport:
    kept: int
    dropped: int


def compact_log(
    messages: DataFrame, target: FileLog, spec: TableSpec = VIDEOS
) -> CompactionReport:
    """Write a log with only the first and last valid message of each key, unchanged.

    Those two determine every column of a key's row, so replaying the result gives the same table.
    """
    validated_df = check_messages(messages, spec.narrowed())
    message = struct(*LOG_SCHEMA.names)
    sort_key = struct(*LOG_ORDER)
    first_last_df = validated_df.groupBy(
        when(col("valid"), col(spec.key)).alias("valid_key")
    ).agg(
        min_by(message, sort_key).alias("first"),
        max_by(message, sort_key).alias("last"),
        count("*").alias("messages"),
    )
    metrics = Observation()
    kept_messages = F.slice(
        array("first", "last"), 1, when(col("messages") > 1, 2).otherwise(1)
    )
    kept_count = target.replace(
        first_last_df.observe(metrics, F.sum("messages").alias("read"))
        .filter(col("valid_key").isNotNull())
        .select(inline(kept_messages))
    )
    report = CompactionReport(
        kept_count, dropped=(metrics.get["read"] or 0) - kept_count
    )
    logger.info("%s", report)
    return report


def republish(df: DataFrame, log: Log, spec: TableSpec = VIDEOS) -> int:
    """Publish each row as a message that parses back to the same row, and return the count."""
    published_count = log.append(
        encode_rows(df, spec).withColumn("timestamp", current_timestamp())
    )
    logger.info("Republished %d rows", published_count)
    return published_count
