"""Reports that compare charts across regions. Region codes are upper-cased throughout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    first,
    floor,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    upper,
    when,
)

from chartstate.functions.clock import (
    hours_between,
    seconds_between,
    to_utc_date,
    utc_ntz_to_timestamp,
)
from chartstate.operators.pages import PAGE_ORDER, dedupe_entries, extract_valid_items
from chartstate.operators.pairs import compute_pairwise_overlaps
from chartstate.operators.ranking import exact_quantiles
from chartstate.sources.workspace import materialize


def _regional_items(pages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    return extract_valid_items(pages, columns).withColumn("region", upper("region"))


def region_overlap(pages: DataFrame) -> DataFrame:
    """Compute the number of shared charted videos and the Jaccard index per day and region pair.

    Videos are pre-aggregated by the set of regions they charted in, so pairs are generated from
    a few distinct sets rather than from every video.
    """
    region_sets = (
        _regional_items(pages)
        .groupBy(to_utc_date("fetched_at").alias("day"), "id")
        .agg(sort_array(collect_set("region")).alias("members"))
        .groupBy("day", "members")
        .agg(count("*").alias("weight"))
    )
    union_size = col("sets_a") + col("sets_b") - col("together")
    return compute_pairwise_overlaps(materialize(region_sets), ["day"]).select(
        "day",
        col("a").alias("region_a"),
        col("b").alias("region_b"),
        col("sets_a").alias("videos_a"),
        col("sets_b").alias("videos_b"),
        col("together").alias("shared"),
        (col("together") / union_size).alias("jaccard"),
    )


def region_spread(pages: DataFrame) -> DataFrame:
    """Rank each video's regions by first chart appearance, with the delay since the first region."""
    video_regions = (
        _regional_items(pages)
        .groupBy("id", "region")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.min("position").alias("best_position"),
            count_distinct("chart_id").alias("charts"),
        )
    )
    video_window = Window.partitionBy("id").orderBy("first_seen", "region")
    delay = seconds_between(first("first_seen").over(video_window), "first_seen")
    return video_regions.withColumns(
        {
            "arrival": row_number().over(video_window),
            "origin": first("region").over(video_window),
            "delay_seconds": floor(delay),
        }
    )


def time_to_chart(pages: DataFrame) -> DataFrame:
    """Summarise the hours from publication to first chart appearance per region.

    The delay is unknown if the first entry's publish time is null or later than its fetch time.
    """
    hours = hours_between(utc_ntz_to_timestamp(col("publishedAt")), "fetched_at")
    first_delay = min_by(hours, struct(*PAGE_ORDER, "position"))
    delays = materialize(
        _regional_items(pages, ["publishedAt"])
        .groupBy("region", "id")
        .agg(when(first_delay >= 0, first_delay).alias("hours"))
        .drop("id")
    )
    counts = delays.groupBy("region").agg(
        count("*").alias("videos"),
        count_if(col("hours").isNull()).alias("unknown"),
        count_if(col("hours") <= 24).alias("within_day"),
    )
    quantiles = exact_quantiles(
        delays, ["region"], "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return counts.join(quantiles, "region", "left")


def category_shares(pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each category's share of chart entries per region and day, per region and overall."""
    per_video = (
        dedupe_entries(_regional_items(pages, ["categoryId"]))
        .groupBy("region", to_utc_date("fetched_at").alias("day"), "categoryId", "id")
        .agg(count("*").alias("entries"), count_if(col("position") == 1).alias("top"))
    )
    enriched = per_video.join(
        categories, col("categoryId") == col("category_id"), "left"
    )
    totals = (
        enriched.withColumn("category", coalesce("category_name", lit("unknown")))
        .groupingSets(
            [("category", "region", "day"), ("category", "region"), ("category",)],
            "region",
            "day",
            "category",
        )
        .agg(
            F.sum("entries").alias("entries"),
            count_distinct("id").alias("videos"),
            F.sum("top").alias("top_entries"),
        )
    )
    level = when(col("region").isNull(), "all").when(col("day").isNull(), "region")
    share = col("entries") / F.sum("entries").over(Window.partitionBy("region", "day"))
    return totals.select(
        level.otherwise("region_day").alias("level"), "*", share.alias("entry_share")
    )
