"""Windowed tables over 30-minute slots. A run recomputes only the slots its new rows affect."""

from collections.abc import Callable, Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from chartstate.functions.clock import (
    HALF_HOUR,
    micros_between,
    time_bucket_start,
    time_bucket,
    to_utc_date,
)
from chartstate.operators.messages import check_messages, parse_valid_messages
from chartstate.operators.pages import PAGE_LIMIT, dedupe_entries, extract_valid_items
from chartstate.operators.ranking import top_n_per_group
from chartstate.reports.delivery import match_deliveries
from chartstate.sources.files import Location
from chartstate.sources.table import Table, create_empty_df
from chartstate.spec import LOG_ORDER, VIDEOS
from chartstate.streaming.runs import iter_pending_batches


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", to_utc_date(time_bucket_start(col("slot"))))


def _slots_to_dates(slots: Collection[int]) -> set[date]:
    return {
        datetime.fromtimestamp(slot * HALF_HOUR, timezone.utc).date() for slot in slots
    }


def _in_slots(slots: Collection[int]) -> Column:
    # A SQL string passes hundreds of slots to the JVM in one Py4J call instead of several per slot.
    return col("day").isin(_slots_to_dates(slots)) & expr(
        f"slot IN ({', '.join(map(str, slots))})"
    )


def _materialize_by_slot(
    stream: DataFrame,
    output: Location,
    checkpoint: Location,
    transform: Callable[[DataFrame], DataFrame],
    span: int,
) -> DataFrame:
    """Maintain the table at ``output`` as ``transform(all rows so far)``, and return it.

    Both input and output have a 30-minute bucket index in ``slot``. The results for a slot may
    depend on the rows of ``span`` consecutive slots, starting with that slot. The journal and table
    are partitioned by day, so unaffected partitions are neither read nor rewritten.
    """
    table = Table(output, partition_by=["day"])
    if not table.exists():
        table.ensure(
            _with_day(transform(create_empty_df(output.spark, stream.schema))).schema
        )
    for batch in iter_pending_batches(
        _with_day(stream), checkpoint, ["day"], keep_journal=True
    ):
        # Collects at most 48 slots for each day in the batch.
        batch_slots = [
            row["slot"] for row in batch.rows.select("slot").distinct().collect()
        ]
        stale_slots = {slot - offset for slot in batch_slots for offset in range(span)}
        input_slots = {slot + offset for slot in stale_slots for offset in range(span)}

        recomputed = _with_day(
            transform(batch.journal.filter(_in_slots(input_slots)))
        ).filter(_in_slots(stale_slots))
        unchanged = table.read().filter(
            col("day").isin(_slots_to_dates(stale_slots)) & ~_in_slots(stale_slots)
        )
        table.replace_partitions(
            unchanged.unionByName(recomputed), _slots_to_dates(stale_slots)
        )
    return table.read().drop("slot", "day")


def monitor_feed(
    messages: DataFrame, output: Location, checkpoint: Location
) -> DataFrame:
    """Maintain half-hourly counts of messages, invalid messages, distinct videos and bytes."""

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("slot").agg(
            time_bucket_start(col("slot")).alias("window_start"),
            count("*").alias("messages"),
            count_if(col("id").isNull()).alias("invalid"),
            count_distinct("id").alias("videos"),
            F.sum("bytes").alias("value_bytes"),
        )

    checked = check_messages(messages, VIDEOS.narrowed()).select(
        time_bucket("timestamp").alias("slot"),
        when(col("valid"), col("id")).alias("id"),
        coalesce(octet_length("value"), lit(0)).alias("bytes"),
    )
    return _materialize_by_slot(checked, output, checkpoint, aggregate_counts, span=1)


def rank_view_gains(
    messages: DataFrame,
    output: Location,
    checkpoint: Location,
    half_hours: int = 4,
    size: int = 10,
) -> DataFrame:
    """Maintain the top ``size`` videos by view gain in windows that slide every 30 minutes."""

    def compute_rankings(df: DataFrame) -> DataFrame:
        observation = struct(*LOG_ORDER, "viewCount")
        # Pre-aggregate so only each slot's first and last observations are exploded into windows.
        gains = (
            df.groupBy("id", "slot")
            .agg(F.min(observation).alias("first"), F.max(observation).alias("last"))
            .withColumn("slot", explode(sequence(col("slot") - half_hours + 1, "slot")))
            .groupBy("id", "slot")
            .agg(
                (F.max("last")["viewCount"] - F.min("first")["viewCount"]).alias(
                    "gain"
                ),
                F.max("last")["viewCount"].alias("end_views"),
            )
            .filter(col("gain") > 0)
        )
        window_start = time_bucket_start(col("slot")).alias("window_start")
        top_gains = top_n_per_group(gains, ["slot"], [desc("gain"), "id"], size)
        return top_gains.select(
            "slot", window_start, "place", "id", "gain", "end_views"
        )

    parsed = (
        parse_valid_messages(messages, ["viewCount"])
        .filter(col("viewCount") >= 0)
        .withColumn("slot", time_bucket("timestamp"))
    )
    return _materialize_by_slot(
        parsed, output, checkpoint, compute_rankings, span=half_hours
    )


def measure_delivery_lag(
    pages: DataFrame,
    messages: DataFrame,
    output: Location,
    checkpoint: Location,
    limit: int = PAGE_LIMIT,
) -> DataFrame:
    """Maintain the first delivery time and lag of entries that reached the log within 30 minutes.

    Either stream may run ahead of the other, and a late message can correct an earlier match.
    """

    def compute_lags(df: DataFrame) -> DataFrame:
        entries = dedupe_entries(
            df.filter(col("timestamp").isNull()).select(*items.columns)
        )
        matched = match_deliveries(entries, df.filter(col("timestamp").isNotNull()))
        return matched.filter(col("delivered_at").isNotNull()).select(
            *("slot", "page_id", "position", "region", "id", "delivered_at"),
            micros_between("fetched_at", "delivered_at").alias("lag_micros"),
        )

    items = extract_valid_items(pages, ["etag"], limit).withColumn(
        "slot", time_bucket("fetched_at")
    )
    deliveries = parse_valid_messages(messages, ["etag"]).select(
        "id", "etag", "timestamp", time_bucket("timestamp").alias("slot")
    )
    combined = items.unionByName(deliveries, allowMissingColumns=True)
    return _materialize_by_slot(combined, output, checkpoint, compute_lags, span=2)
