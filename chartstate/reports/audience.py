"""Engagement and publish time reports for the stored videos."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_distinct,
    hour,
    length,
    lit,
    weekday,
)

from chartstate.functions.conversions import null_if_negative
from chartstate.operators.ranking import exact_quantiles, compute_value_ranks
from chartstate.operators.skew import lookup_join

_REACTIONS = ("like", "comment")


def engagement_ranks(videos: DataFrame) -> DataFrame:
    """Compute each viewed video's like and comment rates and their percentiles by size class.

    The size class is the number of digits in the view count. A hidden counter gives a null rate.
    """
    rates = videos.filter(col("viewCount") > 0).select(
        "id",
        length(col("viewCount").cast("string")).alias("size_class"),
        *(
            (null_if_negative(col(f"{reaction}Count")) / col("viewCount")).alias(
                f"{reaction}_rate"
            )
            for reaction in _REACTIONS
        ),
    )
    unpivoted = rates.drop("id").unpivot("size_class", None, "measure", "rate")
    ranks = compute_value_ranks(unpivoted, ["measure", "size_class"], "rate")

    ranked = rates
    for reaction in _REACTIONS:
        join_keys = ["size_class", f"{reaction}_rate"]
        percentiles = (
            ranks.filter(col("measure") == f"{reaction}_rate")
            .select("size_class", "rate", col("up_to") / col("total"))
            .toDF(*join_keys, f"{reaction}_percentile")
        )
        ranked = lookup_join(ranked, percentiles, join_keys, "left", keys_like=rates)
    return ranked.select(
        *rates.columns, *(f"{reaction}_percentile" for reaction in _REACTIONS)
    )


def publish_time_profile(
    videos: DataFrame, timezone: str = "Europe/Paris"
) -> DataFrame:
    """Aggregate videos, channels and median views by local publish weekday (Monday=1) and hour."""
    local_time = convert_timezone(lit("UTC"), lit(timezone), "publishedAt")
    published = videos.filter(col("publishedAt").isNotNull()).select(
        (weekday(local_time) + 1).alias("weekday"),
        hour(local_time).alias("hour"),
        "channelId",
        null_if_negative(col("viewCount")).alias("views"),
    )
    group_keys = ["weekday", "hour"]
    counts = published.groupBy(*group_keys).agg(
        count("*").alias("videos"), count_distinct("channelId").alias("channels")
    )
    medians = exact_quantiles(published, group_keys, "views", {"median_views": 0.5})
    total = published.select(count("*")).scalar()
    return counts.join(medians, group_keys, "left").withColumn(
        "video_share", col("videos") / total
    )
