"""Data completeness reports: failed polls, undelivered items and offset gaps in the log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from chartstate.functions.clock import (
    HALF_HOUR,
    add_seconds,
    time_bucket_start,
    time_bucket,
    to_utc_date,
)
from chartstate.operators.messages import parse_valid_messages
from chartstate.operators.pages import (
    PAGE_COLUMNS,
    PAGE_LIMIT,
    extract_chart_entries,
    classify_pages,
)
from chartstate.operators.sequences import (
    RunningAggregate,
    SequenceSpec,
    with_running_aggregates,
)
from chartstate.operators.skew import lookup_join
from chartstate.sources.workspace import materialize

OFFSETS_PER_BLOCK = 2**16

# Maps each poll outcome to the report column that counts it.
_OUTCOME_COLUMNS = {
    "transport_error": "transport_errors",
    "http_error": "http_errors",
    "bad_body": "bad_bodies",
    "empty": "empty_pages",
    "good": "good_pages",
}


def _summarize_polls(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page with its outcome and item count."""
    item_count = coalesce(array_size("items"), lit(0)).alias("items")
    return classify_pages(pages).select(*PAGE_COLUMNS, "outcome", item_count).distinct()


def poll_outcome_counts(pages: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Count poll outcomes, listed items and items within the page limit per region and day."""
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(column)
        for outcome, column in _OUTCOME_COLUMNS.items()
    ]
    return (
        _summarize_polls(pages)
        .groupBy("region", to_utc_date("fetched_at").alias("day"))
        .agg(
            count("*").alias("polls"),
            *outcome_counts,
            F.sum("items").alias("items_listed"),
            F.sum(least("items", lit(limit))).alias("items_within_limit"),
        )
    )


def page_limit_coverage(pages: DataFrame) -> DataFrame:
    """Count the entries and distinct videos that each page limit would include, per region.

    Returns one row for every position at which the region has an entry. A video is included once
    the limit reaches its best position. ``video_share`` is the fraction of the region's videos
    included.
    """
    position_counts = (
        extract_chart_entries(pages).groupBy("region", "id", "position").count()
    )
    # Window partitions stay small: they hold one row per position, and pages have few positions.
    is_best = col("position") == F.min("position").over(
        Window.partitionBy("region", "id")
    )
    per_position = (
        position_counts.withColumn("is_best", is_best)
        .groupBy("region", col("position").alias("page_limit"))
        .agg(F.sum("count").alias("entries"), count_if("is_best").alias("videos"))
    )
    window = Window.partitionBy("region")
    entries, videos = (
        F.sum(c).over(window.orderBy("page_limit")) for c in ("entries", "videos")
    )
    share = videos / F.sum("videos").over(window)
    return per_position.withColumns(
        {"entries": entries, "videos": videos, "video_share": share}
    )


def missed_poll_gaps(pages: DataFrame) -> DataFrame:
    """Find runs of half-hour buckets with no good page between each chart's first and last poll.

    Pages are first aggregated to one row per bucket, so each chart's window partition is bounded
    by the time range. A gap spans the buckets between one covered bucket and the next.
    """
    bucket = col("slot")
    is_covered = col("covered")
    buckets = (
        _summarize_polls(pages)
        .groupBy("chart_id", time_bucket("fetched_at").alias("slot"))
        .agg(
            bool_or(col("outcome") == "good").alias("covered"),
            count("*").alias("polls"),
        )
    )
    preceding_window = (
        Window.partitionBy("chart_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        buckets.withColumn(
            "last_covered", F.max(when(is_covered, bucket)).over(preceding_window)
        )
        .groupBy("chart_id", "last_covered")
        .agg(
            coalesce(col("last_covered") + 1, F.min(bucket)).alias("start"),
            F.max(when(is_covered, bucket).otherwise(bucket + 1)).alias("end"),
            F.sum(when(is_covered, 0).otherwise(col("polls"))).alias("failed_polls"),
        )
    )
    start, end = col("start"), col("end")
    return intervals.filter(start < end).select(
        "chart_id",
        time_bucket_start(start).alias("gap_start"),
        time_bucket_start(end).alias("gap_end"),
        (end - start).alias("slots"),
        "failed_polls",
    )


def match_deliveries(
    entries: DataFrame, messages: DataFrame, within: int = HALF_HOUR
) -> DataFrame:
    """Add ``delivered_at`` to each entry: the timestamp of the first matching message, or null.

    A message matches if it has the same ``id`` and ``etag`` and its ``timestamp`` is at most
    ``within`` seconds after ``fetched_at``. A regular join would pair every entry of a popular
    video with every message about it. This forward as-of join instead unions both inputs and takes
    a running minimum of the message timestamp in reverse time order.
    """
    deliveries = messages.select("id", "etag", "timestamp").distinct()
    events = entries.unionByName(deliveries, allowMissingColumns=True).withColumns(
        {
            "_countdown": -unix_micros(coalesce("timestamp", "fetched_at")),
            "_is_entry": col("timestamp").isNull(),
        }
    )
    second_bucket = floor(col("_countdown") / 1_000_000)
    reverse_spec = SequenceSpec(
        ["id", "etag"], ["_countdown", "_is_entry"], block=second_bucket
    )
    matched = with_running_aggregates(
        events, reverse_spec, {"_next_sent": RunningAggregate.min(col("timestamp"))}
    )
    is_on_time = col("_next_sent") <= add_seconds("fetched_at", within)
    delivered_at = when(is_on_time, col("_next_sent")).alias("delivered_at")
    return matched.filter("_is_entry").select(*entries.columns, delivered_at)


def undelivered_items(
    pages: DataFrame, messages: DataFrame, limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return the entries within the page limit that have no matching message within half an hour.

    Only the existence of a match matters, so the log is aggregated to two timestamps per version
    and half-hour bucket: the last message in that bucket and the first in the next.
    """
    bucket = time_bucket("timestamp")
    deliveries = (
        parse_valid_messages(messages, ["etag"])
        .withColumn("slot", explode(array(bucket, bucket - 1)))
        .groupBy(struct("id", "etag").alias("version"), "slot")
        .agg(
            F.max(when(col("slot") == bucket, col("timestamp"))).alias("last_in_slot"),
            F.min(when(col("slot") < bucket, col("timestamp"))).alias(
                "first_after_slot"
            ),
        )
    )
    expected = materialize(extract_chart_entries(pages, ["etag"], limit)).withColumns(
        {"version": struct("id", "etag"), "slot": time_bucket("fetched_at")}
    )
    same_bucket_match = col("last_in_slot") >= col("fetched_at")
    next_bucket_match = col("first_after_slot") <= add_seconds("fetched_at", HALF_HOUR)
    return (
        lookup_join(expected, deliveries, ["version", "slot"], "left")
        .filter(~coalesce(same_bucket_match | next_bucket_match, lit(False)))
        .select("page_id", "position", "region", "fetched_at", "id", "etag")
    )


def _audit_offset_blocks(messages: DataFrame) -> DataFrame:
    """Compute each message's offset delta and lateness, processing offset blocks in parallel.

    Each block needs only the maximum offset and timestamp of the preceding blocks in its partition.
    """
    offset, micros = col("offset"), col("micros")
    positions = messages.select(
        "partition",
        offset,
        (offset - pmod(offset, OFFSETS_PER_BLOCK)).alias("block"),
        unix_micros("timestamp").alias("micros"),
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks = preceding_frame.partitionBy("partition").orderBy("block")
    preceding_rows = preceding_frame.partitionBy("partition", "block").orderBy("offset")
    high_watermarks = positions.groupBy("partition", "block").agg(
        F.max(F.max(offset)).over(preceding_blocks).alias("offset_before"),
        F.max(F.max(micros)).over(preceding_blocks).alias("micros_before"),
    )
    return positions.join(high_watermarks, ["partition", "block"]).select(
        "partition",
        offset,
        (offset - greatest("offset_before", F.max(offset).over(preceding_rows))).alias(
            "step"
        ),
        (greatest("micros_before", F.max(micros).over(preceding_rows)) - micros).alias(
            "late_by"
        ),
    )


def partition_audit(messages: DataFrame) -> DataFrame:
    """Count offset gaps, late messages and duplicate messages per log partition."""
    audit = (
        _audit_offset_blocks(messages)
        .groupBy("partition")
        .agg(
            count("*").alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            (F.max("offset") - F.min("offset") - count("*") + 1).alias(
                "missing_offsets"
            ),
            count_if(col("step") > 1).alias("holes"),
            count_if(col("late_by") > 0).alias("late_messages"),
            greatest(F.max("late_by"), lit(0)).alias("max_late_micros"),
        )
    )
    # Group by a hash of the value to avoid shuffling the full payloads.
    duplicate_counts = (
        messages.filter(col("value").isNotNull())
        .groupBy("partition", "timestamp", unhex(sha2("value", 256)))
        .count()
        .groupBy("partition")
        .agg(F.sum(col("count") - 1).alias("resent"))
    )
    return audit.join(duplicate_counts, "partition", "left").fillna(0, ["resent"])
