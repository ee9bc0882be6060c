"""Append-only message logs, backed by Kafka or by Parquet files with the same schema."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from chartstate.operators.offsets import PartitionOffsets, filter_by_time_range
from chartstate.sources.files import Location, stream_files
from chartstate.sources.table import CommitMetadata, Table, create_empty_df

DEFAULT_TOPIC = "chart_videos"
KAFKA_CONNECTOR = "kafka"
FILE_LOG_PARTITIONS = 12

LOG_SCHEMA = (
    StructType()
    .add("offset", LongType())
    .add("partition", IntegerType())
    .add("topic", StringType())
    .add("timestamp", TimestampType())
    .add("timestampType", IntegerType())
    .add("key", BinaryType())
    .add("value", BinaryType())
)

# Kafka's timestampType for a producer-assigned timestamp.
_CREATE_TIME = 0
# monotonically_increasing_id stores the per-task row index in its lower 33 bits.
_ROWS_PER_TASK = 2**33
# Offsets reserved per task. This allows 2**35 tasks over the lifetime of a file log.
_OFFSETS_PER_TASK = 2**28


class Log(Protocol):
    """The message log interface used by jobs."""

    def read(self, after: PartitionOffsets | None = None) -> DataFrame:
        """Read all retained messages. Implementations may skip offsets at or before ``after``."""

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the messages between the offsets that the two timestamps resolve to."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset. Create a new stream for each run."""

    def append(
        self, messages_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> int:
        """Publish each row's ``timestamp`` and ``value`` without a key, and return the count.

        Implementations that persist ``metadata`` use it to skip duplicate appends.
        """


class FileLog:
    """A message log backed by Parquet files.

    Reads both data written by ``append`` and plain Parquet files exported from a broker.
    """

    def __init__(
        self,
        location: Location,
        topic: str = DEFAULT_TOPIC,
        partitions: int = FILE_LOG_PARTITIONS,
    ) -> None:
        self._location = location
        self._table = Table(location)
        self._topic = topic
        self._partitions = partitions

    def read(self, after: PartitionOffsets | None = None) -> DataFrame:
        spark = self._location.spark
        if self._table.holds_plain_files():
            return spark.read.schema(LOG_SCHEMA).parquet(self._location.path)
        return (
            self._table.read()
            if self._table.exists()
            else create_empty_df(spark, LOG_SCHEMA)
        )

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        return filter_by_time_range(self.read(), start, end)

    def stream(self) -> DataFrame:
        """Stream only the appends committed so far, so that failed writes are never read."""
        source = (
            self._location
            if self._table.holds_plain_files()
            else self._table.file_pattern()
        )
        return stream_files(source, "parquet", LOG_SCHEMA, recursiveFileLookup=True)

    def append(
        self, messages_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> int:
        """Append messages atomically, without a shuffle.

        Each task assigns offsets from its own reserved range, and messages are hash-partitioned by
        timestamp. Messages with the same timestamp therefore keep their order from
        ``messages_df``.
        """
        row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        base_offset = (
            spark_partition_id().cast("long") * _OFFSETS_PER_TASK + self._next_offset()
        )
        overflow = raise_error(
            f"A task cannot publish more than {_OFFSETS_PER_TASK} messages"
        )
        offset = when(col("offset") < _OFFSETS_PER_TASK, base_offset + col("offset"))
        log_df = messages_df.withColumn("offset", row_index).withColumns(
            {
                "offset": offset.otherwise(overflow),
                "partition": pmod(F.hash("timestamp"), self._partitions),
                "topic": lit(self._topic),
                "timestampType": lit(_CREATE_TIME),
                "key": lit(None).cast("binary"),
            }
        )
        return self._table.append(log_df.select(*LOG_SCHEMA.names), metadata)

    def replace(self, messages_df: DataFrame) -> int:
        """Overwrite the log with these messages, preserving their partitions and offsets."""
        return self._table.replace(messages_df.select(*LOG_SCHEMA.names))

    def _next_offset(self) -> int:
        """Return an offset above all existing ones. Only the latest write needs to be scanned."""
        latest = self._table.parts[-1:]
        return (
            self._table.read(latest).agg(F.max("offset")).first()[0] + 1
            if latest
            else 0
        )


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a single Kafka topic. Requires Spark's Kafka connector.

    Attributes:
        partitions: The topic's partition count. Required to resume a batch read, because Spark
            only accepts explicit starting offsets if they cover every partition.
        options: Additional connector options, such as ``kafka.security.protocol`` or
            ``minPartitions``, which splits large partitions across several tasks.
    """

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, after: PartitionOffsets | None = None) -> dict[str, str]:
        starting_offsets = "earliest"
        if after:
            if not self.partitions or max(after) >= self.partitions:
                raise ValueError(
                    "To resume, give the number of partitions as ?partitions=N"
                )
            earliest = -2
            offsets = {
                p: after[p] + 1 if p in after else earliest
                for p in range(self.partitions)
            }
            starting_offsets = json.dumps({self.topic: offsets})
        return {
            **self._connection(),
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
        }

    def sink_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.topic}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read(self, after: PartitionOffsets | None = None) -> DataFrame:
        reader = self.spark.read.format(KAFKA_CONNECTOR).options(
            **self.source_options(after)
        )
        return reader.option("endingOffsets", "latest").load().select(*LOG_SCHEMA.names)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read between broker-resolved offsets. Partitions ending before ``start`` yield no rows."""
        reader = self.spark.read.format(KAFKA_CONNECTOR).options(
            **self._connection(),
            subscribe=self.topic,
            startingTimestamp=math.ceil(start.timestamp() * 1000),
            endingTimestamp=math.ceil(end.timestamp() * 1000),
            startingOffsetsByTimestampStrategy="latest",
        )
        return reader.load().select(*LOG_SCHEMA.names)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(KAFKA_CONNECTOR).options(
            **self.source_options()
        )
        return reader.load().select(*LOG_SCHEMA.names)

    def append(
        self, messages_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> int:
        """Publish messages with at-least-once delivery.

        Kafka assigns the timestamps, partitions and offsets. ``metadata`` is ignored.
        """
        observation = Observation()
        values_df = messages_df.select("value").observe(
            observation, count("*").alias("messages")
        )
        values_df.write.format(KAFKA_CONNECTOR).options(**self.sink_options()).save(
            mode="append"
        )
        return observation.get["messages"]


def open_log(spark: SparkSession, uri: str) -> Log:
    """Open the log at a path or at ``kafka://host:port/topic?partitions=N&option=value``."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FileLog(Location(spark, uri))
    options = dict(parse_qsl(parsed_uri.query))
    num_partitions = int(options.pop("partitions")) if "partitions" in options else None
    topic = parsed_uri.path.strip("/") or DEFAULT_TOPIC
    return KafkaLog(spark, parsed_uri.netloc, topic, num_partitions, options)
