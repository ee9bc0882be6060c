"""Incrementally maintained per-video tables: versions, sessions, new videos and milestones.

Each function processes the pending messages of a log stream and returns its updated table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    lit,
    pmod,
    shiftright,
    size,
)

from chartstate.functions.clock import MINUTE, seconds_between, add_seconds, time_bucket
from chartstate.operators.messages import parse_valid_messages
from chartstate.operators.skew import lookup_join
from chartstate.operators.state import first_by_key
from chartstate.sources.files import Location
from chartstate.sources.table import Table, create_empty_df
from chartstate.sources.upserts import rewrite_rows_by_key
from chartstate.spec import LOG_ORDER
from chartstate.streaming.runs import (
    IncrementalBatch,
    iter_pending_batches,
    write_available_now,
    state_on_disk,
)

SESSION_GAP = 45 * MINUTE
# 1, 2 and 5 times the powers of ten from 10,000 to 1,000,000,000.
MILESTONES = tuple(
    multiplier * 10**power for power in range(4, 10) for multiplier in (1, 2, 5)
)
VERSION_BUCKETS = 64

Transform = Callable[[DataFrame], DataFrame]


def record_versions(
    messages: DataFrame, output: Location, checkpoint: Location
) -> DataFrame:
    """Append one message per new ``(id, etag)`` pair and return the full output table.

    Streaming deduplication has no map-side aggregation, so rows are first deduplicated on a salted
    key to limit skew. The final step then receives at most one row per pair and salt. There is no
    watermark, since a version may reappear at any time.
    """
    salt = pmod(F.hash("partition", shiftright("offset", 12)), VERSION_BUCKETS)
    versions = (
        parse_valid_messages(messages, ["etag", "title", "viewCount"])
        .withColumn("lane", salt)
        .dropDuplicates(["id", "etag", "lane"])
        .dropDuplicates(["id", "etag"])
        .select("id", "etag", "partition", "offset", "title", "viewCount")
    )
    with state_on_disk(output.spark):
        write_available_now(versions, output, checkpoint)
    return output.spark.read.schema(versions.schema).parquet(output.path)


def _update_aggregate_state(
    state: Table, batch: IncrementalBatch, to_state: Transform, merge: Transform
) -> None:
    """Maintain ``state`` as ``merge(to_state(all rows so far))``, updating only the batch's videos.

    ``merge`` must process each ``id`` independently, and give the same result when part of its
    input has already been merged.
    """
    affected_ids = batch.rows.select("id").distinct()
    updates = to_state(batch.rows)
    rewrite_rows_by_key(
        state,
        affected_ids,
        lambda existing: merge(existing.unionByName(updates)),
        batch.marks,
    )


def _build_partial_sessions(messages: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate messages by video and time bucket; no gap within a bucket exceeds ``gap``."""
    grouped = messages.groupBy("id", time_bucket("timestamp", gap).alias("slot"))
    return grouped.agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        count("*").alias("messages"),
        F.min("viewCount").alias("min_views"),
        F.max("viewCount").alias("max_views"),
    ).drop("slot")


def _merge_sessions(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each video's partial sessions that overlap or are at most ``gap`` seconds apart."""
    by_start = Window.partitionBy("id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", col("session_start") > add_seconds(prev_max_end, gap)
        )
        .withColumn("session", count_if("opens").over(by_start))
        .groupBy("id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.min("min_views").alias("min_views"),
            F.max("max_views").alias("max_views"),
        )
        .drop("session")
    )


def track_sessions(
    messages: DataFrame, output: Location, checkpoint: Location, gap: int = SESSION_GAP
) -> DataFrame:
    """Maintain one row per video session: a run of messages at most ``gap`` seconds apart.

    Open sessions are included, and a late message can merge two sessions. The per-video window
    runs over existing sessions and one pre-aggregated row per time bucket, never raw messages.
    """
    parsed = parse_valid_messages(messages, ["viewCount"]).select(
        "id", "timestamp", "viewCount"
    )
    table = Table(output)
    table.ensure(
        _build_partial_sessions(
            create_empty_df(output.spark, parsed.schema), gap
        ).schema
    )
    for batch in iter_pending_batches(parsed, checkpoint):
        _update_aggregate_state(
            table,
            batch,
            lambda df: _build_partial_sessions(df, gap),
            lambda df: _merge_sessions(df, gap),
        )
    return table.read()


def _materialize_from_first_messages(
    stream: DataFrame,
    key_columns: Sequence[str],
    transform: Transform,
    output: Location,
    checkpoint: Location,
) -> DataFrame:
    """Maintain the table at ``output`` as ``transform(earliest message per key)``, and return it.

    The earliest messages are stored under the checkpoint. ``transform`` must process each ``id``
    independently, since it only receives the videos in the current batch.
    """
    first_messages = Table(checkpoint / "first-messages")
    table = Table(output)
    first_messages.ensure(stream.schema)
    if not table.exists():
        table.ensure(transform(first_messages.read()).schema)

    def apply_batch(batch: IncrementalBatch) -> None:
        _update_aggregate_state(
            first_messages,
            batch,
            lambda df: df,
            lambda df: first_by_key(df, key_columns, LOG_ORDER),
        )
        affected_ids = batch.rows.select("id").distinct()
        recomputed = transform(first_messages.read().join(affected_ids, "id", "semi"))
        rewrite_rows_by_key(table, affected_ids, lambda _: recomputed, batch.marks)

    for batch in iter_pending_batches(stream, checkpoint):
        apply_batch(batch)
    return table.read()


def announce_new_videos(
    messages: DataFrame, store: DataFrame, output: Location, checkpoint: Location
) -> DataFrame:
    """Maintain one row per video that is not in ``store``, taken from its earliest message."""
    detail_columns = ["title", "channelId", "viewCount"]
    known_channels = store.select("channelId", lit(True).alias("known")).distinct()

    def find_new_videos(first_messages: DataFrame) -> DataFrame:
        new_videos = first_messages.join(store, "id", "left_anti")
        return lookup_join(
            new_videos, known_channels, ["channelId"], "left", keys_like=first_messages
        ).select(
            "id",
            col("timestamp").alias("first_seen"),
            *detail_columns,
            col("known").isNotNull().alias("known_channel"),
        )

    parsed = parse_valid_messages(messages, detail_columns)
    return _materialize_from_first_messages(
        parsed, ["id"], find_new_videos, output, checkpoint
    )


def record_milestones(
    messages: DataFrame,
    output: Location,
    checkpoint: Location,
    milestones: Sequence[int] = MILESTONES,
) -> DataFrame:
    """Maintain one row per video and view milestone that it started below and later reached.

    The state is each video's earliest message per level (the range between two milestones). That
    is at most one row per milestone, and is sufficient even if a late message turns out to be the
    video's earliest.
    """
    thresholds = array(*(lit(milestone).cast("bigint") for milestone in milestones))
    views = col("viewCount")
    with_level = (
        parse_valid_messages(messages, ["viewCount"])
        .filter(views >= 0)
        .withColumn(
            "level", size(F.filter(thresholds, lambda milestone: milestone <= views))
        )
    )
    by_log_order = Window.partitionBy("id").orderBy(*LOG_ORDER)
    prev_max_views = F.max(views).over(
        by_log_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    history_columns = {
        "best": prev_max_views,
        "first_seen": first("timestamp").over(by_log_order),
    }
    crossed = F.filter(
        thresholds, lambda milestone: (col("best") < milestone) & (milestone <= views)
    )

    def find_crossed_milestones(first_messages: DataFrame) -> DataFrame:
        return first_messages.withColumns(history_columns).select(
            "id",
            explode(crossed).alias("milestone"),
            col("timestamp").alias("reached_at"),
            views,
            floor(seconds_between("first_seen", "timestamp")).alias(
                "seconds_since_first"
            ),
        )

    return _materialize_from_first_messages(
        with_level, ["id", "level"], find_crossed_milestones, output, checkpoint
    )
