"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from chartstate.functions.clock import to_utc_date
from chartstate.operators.messages import parse_valid_messages
from chartstate.operators.sequences import (
    RunningAggregate,
    SequenceSpec,
    with_running_aggregates,
)
from chartstate.spec import COUNTERS

# 2^14 HyperLogLog buckets take 16 KB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
KLL_K = 2048
# Partial sketches are first merged within this many salt buckets, so no task merges them all.
MERGE_SALT_BUCKETS = 64

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _merge_salt() -> Column:
    return spark_partition_id() % MERGE_SALT_BUCKETS


def daily_video_sketches(records: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of observed video ids per ``day``."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), HLL_LG_CONFIG_K).alias("sketch")
    salted = records.filter(col("id").isNotNull()).withColumn("lane", _merge_salt())
    partial_sketches = salted.groupBy(
        to_utc_date("observed_at").alias("day"), "lane"
    ).agg(sketch)
    return partial_sketches.groupBy("day").agg(hll_union_agg("sketch").alias("sketch"))


def _union_sketches(earlier: Column, later: Column) -> Column:
    """Union two HyperLogLog sketches, skipping ``earlier`` if it is empty.

    Aggregating zero sketches yields an empty one with a different size, which must not be merged.
    """
    return when(hll_sketch_estimate(earlier) > 0, hll_union(earlier, later)).otherwise(
        later
    )


def distinct_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos per day, per trailing week and to date, using only daily sketches."""
    weekly_counts = (
        sketches.withColumn("later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "later").alias("day"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("videos_week"))
    )
    day_sequence = SequenceSpec([], ["day"], block=trunc("day", "month"))
    running_union = RunningAggregate(col("sketch"), hll_union_agg, _union_sketches)
    return (
        with_running_aggregates(sketches, day_sequence, {"to_date": running_union})
        .join(weekly_counts, "day")
        .select(
            "day",
            hll_sketch_estimate("sketch").alias("videos_day"),
            "videos_week",
            hll_sketch_estimate("to_date").alias("videos_to_date"),
        )
    )


def counter_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of non-negative values per day and counter, with their exact count ``n``."""
    values = (
        parse_valid_messages(messages, COUNTERS)
        .select(
            to_utc_date("timestamp").alias("day"),
            _merge_salt().alias("lane"),
            *COUNTERS,
        )
        .unpivot(["day", "lane"], None, "counter", "value")
        .filter(col("value") >= 0)
    )
    partial_sketches = values.groupBy("day", "counter", "lane").agg(
        kll_sketch_agg_bigint("value", KLL_K).alias("sketch")
    )
    merged_sketch = kll_merge_agg_bigint("sketch", KLL_K)
    return partial_sketches.groupBy("day", "counter").agg(
        kll_sketch_get_n_bigint(merged_sketch).alias("n"),
        *(
            kll_sketch_get_quantile_bigint(merged_sketch, lit(probability)).alias(name)
            for name, probability in QUANTILES.items()
        ),
    )


def frequent_channels(
    messages: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all channels with at least ``min_share`` of the messages (heavy hitters).

    No channel below ``min_share - tolerance`` is returned. A Misra-Gries sketch with m counters
    has an error of at most 3.5 / m of the total. The sketch is sized for an error of half the
    tolerance, and the threshold is the midpoint of the tolerance range.
    """
    threshold = min_share - tolerance / 2
    capacity = lit(math.ceil(7 / tolerance))
    k = lit(math.ceil(1 / (min_share - tolerance)))
    partial_sketches = (
        parse_valid_messages(messages, ["channelId"])
        .filter(col("channelId").isNotNull())
        .withColumn("lane", _merge_salt())
        .groupBy("lane")
        .agg(
            call_function("approx_top_k_accumulate", col("channelId"), capacity).alias(
                "part"
            ),
            count("*").alias("messages"),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("part"), capacity)
    top_k = call_function("approx_top_k_estimate", merged_sketch, k)
    # Combining sketches fails on zero rows; grouping by a constant yields no group for an empty log.
    totals = partial_sketches.groupBy(lit("log")).agg(
        top_k.alias("top"), F.sum("messages").alias("total")
    )
    return totals.select(inline("top").alias("channelId", "messages"), "total").filter(
        col("messages") >= threshold * col("total")
    )
