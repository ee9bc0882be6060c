"""Reports on the hashtags and tags of charted videos."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    struct,
    unix_date,
)

from chartstate.functions.clock import to_utc_date
from chartstate.functions.text import hashtags, normalise_tags
from chartstate.operators.messages import get_latest_messages
from chartstate.operators.pairs import count_co_occurrences
from chartstate.operators.ranking import top_n_per_group
from chartstate.operators.skew import lookup_join
from chartstate.operators.state import dedupe_by_key
from chartstate.sources.workspace import materialize
from chartstate.spec import RECORD_ORDER


def rising_hashtags(records: DataFrame, size: int = 20) -> DataFrame:
    """Return the top ``size`` hashtags per day by day-over-day increase in video count.

    Only each video's latest record of the day is counted. Hashtags are extracted before
    deduplication to avoid shuffling titles and descriptions.
    """
    tagged = records.filter(col("id").isNotNull()).select(
        "id",
        to_utc_date("observed_at").alias("day"),
        *RECORD_ORDER,
        hashtags("title", "description").alias("hashtags"),
    )
    counts = (
        dedupe_by_key(tagged, ["id", "day"], RECORD_ORDER)
        .select("day", explode("hashtags").alias("hashtag"))
        .groupBy("day", "hashtag")
        .agg(count("*").alias("videos"))
    )
    prev_day_window = (
        Window.partitionBy("hashtag").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    rising = (
        counts.withColumn(
            "videos_before", coalesce(F.sum("videos").over(prev_day_window), lit(0))
        )
        .withColumn("rise", col("videos") - col("videos_before"))
        .filter(col("rise") > 0)
    )
    order = [desc("rise"), desc("videos"), "hashtag"]
    return top_n_per_group(rising, ["day"], order, size).select(
        "day", "place", "hashtag", "videos", "videos_before", "rise"
    )


def tag_pairs(messages: DataFrame, min_videos: int = 2) -> DataFrame:
    """Find tag pairs that currently co-occur on at least ``min_videos`` videos, with their lift.

    Tags on fewer videos cannot be in such a pair, so they are pruned before pair generation.
    Each remaining tag is stored with its count, which avoids two joins on the pairs.
    """
    latest = get_latest_messages(messages, ["tags"])
    video_tags = materialize(
        latest.select("id", posexplode(normalise_tags(col("tags"))).alias("at", "tag"))
    )
    frequent_tags = video_tags.groupBy("tag").count().filter(col("count") >= min_videos)
    # Each collected list comes from a single message, so its size is bounded.
    tag_lists = (
        lookup_join(video_tags, frequent_tags, ["tag"])
        .groupBy("id")
        .agg(
            collect_list(struct("tag", "count")).alias("members"),
            lit(1).alias("weight"),
        )
    )
    tagged_video_count = video_tags.select(count_if(col("at") == 0)).scalar()
    expected_count = col("a.count").cast("double") * col("b.count") / tagged_video_count
    return (
        count_co_occurrences(tag_lists)
        .filter(col("together") >= min_videos)
        .select(
            col("a.tag").alias("tag_a"),
            col("b.tag").alias("tag_b"),
            col("together").alias("videos"),
            col("a.count").alias("videos_a"),
            col("b.count").alias("videos_b"),
            (col("together") / expected_count).alias("lift"),
        )
    )
