"""Channel reports: name history, totals and link graph analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from chartstate.functions.text import CHANNEL_URL, linked_channels
from chartstate.operators.graphs import connected_components, page_rank
from chartstate.operators.messages import parse_valid_messages
from chartstate.operators.ranking import compute_value_ranks
from chartstate.operators.skew import lookup_join
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize, scratch_folder
from chartstate.spec import COUNTERS, LOG_ORDER


def channel_table(messages: DataFrame) -> DataFrame:
    """Return each channel's first and current name. The video table never updates the name."""
    order = struct(*LOG_ORDER)
    channel_videos = (
        parse_valid_messages(messages, ["channelId", "channelTitle"])
        .filter(col("channelId").isNotNull())
        .groupBy("channelId", "channelTitle", "id")
        .agg(F.min(order).alias("first"), F.max(order).alias("last"))
    )
    has_title = col("channelTitle").isNotNull()
    return channel_videos.groupBy("channelId").agg(
        min_by("channelTitle", when(has_title, col("first"))).alias("first_name"),
        max_by("channelTitle", when(has_title, col("last"))).alias("current_name"),
        count_distinct("channelTitle").alias("names"),
        count_distinct("id").alias("videos"),
        F.min("first.timestamp").alias("first_seen"),
        F.max("last.timestamp").alias("last_seen"),
    )


def leaderboard(videos: DataFrame) -> DataFrame:
    """Rank channels by views, with totals and most viewed video. Hidden counters count as 0."""
    views, likes, comments = (greatest(col(name), lit(0)) for name in COUNTERS)
    top_video = F.min(struct(-views, "id", "channelTitle"))
    channels = materialize(
        videos.filter(col("channelId").isNotNull())
        .groupBy("channelId")
        .agg(
            top_video["channelTitle"].alias("channelTitle"),
            count("*").alias("videos"),
            F.sum(views).alias("views"),
            F.sum(likes).alias("likes"),
            F.sum(comments).alias("comments"),
            top_video["id"].alias("top_video"),
        )
    )
    ranks = compute_value_ranks(
        channels.withColumn("board", lit("all")), ["board"], "views"
    ).select("views", (col("total") - col("up_to") + 1).alias("view_rank"))
    total_views = channels.select(
        F.sum(col("views").cast("decimal(28)")).cast("double")
    ).scalar()
    share = try_divide(col("views"), total_views).alias("view_share")
    return lookup_join(channels, ranks, ["views"]).select(
        *channels.columns, "view_rank", share
    )


def _build_link_graph(
    videos: DataFrame, channel_url: str, scratch: Location
) -> tuple[DataFrame, DataFrame]:
    """Return channel nodes with video counts and their distinct edges, excluding self-loops."""
    with_channel = videos.filter(col("channelId").isNotNull())
    channels = with_channel.groupBy(col("channelId").alias("node")).agg(
        count("*").alias("videos")
    )
    channels = materialize(channels, scratch)
    target = explode(linked_channels(col("description"), channel_url)).alias("target")
    edges = with_channel.select(col("channelId").alias("source"), target)
    edges = materialize(
        edges.filter(col("source") != col("target")).distinct(), scratch
    )
    known_ids = channels.select(col("node").alias("target"))
    return channels, materialize(
        lookup_join(edges, known_ids, ["target"], "left_semi"), scratch
    )


def compute_channel_pagerank(
    videos: DataFrame, channel_url: str = CHANNEL_URL
) -> DataFrame:
    """Compute each channel's PageRank from the channel links in video descriptions."""
    with scratch_folder(videos.sparkSession) as scratch:
        channels, edges = _build_link_graph(videos, channel_url, scratch)
        ranked = page_rank(channels, edges, scratch)
        for endpoint, name in (("target", "links_in"), ("source", "links_out")):
            degrees = edges.groupBy(col(endpoint).alias("node")).agg(
                count("*").alias(name)
            )
            ranked = ranked.join(degrees, "node", "left").fillna(0, [name])
        channel_id = col("node").alias("channelId")
        return materialize(ranked.select(channel_id, "links_in", "links_out", "score"))


def find_connected_components(
    videos: DataFrame, channel_url: str = CHANNEL_URL
) -> DataFrame:
    """Assign each channel to its connected component, labelled by the lowest channel id in it."""
    with scratch_folder(videos.sparkSession) as scratch:
        channels, edges = _build_link_graph(videos, channel_url, scratch)
        labelled = channels.join(connected_components(edges, scratch), "node", "left")
        members = materialize(
            labelled.withColumn("component", coalesce("component", "node")), scratch
        )
        totals = members.groupBy("component").agg(
            F.min("node").alias("network"),
            count("*").alias("network_channels"),
            F.sum("videos").alias("network_videos"),
        )
        joined = lookup_join(members, totals, ["component"]).drop("component", "videos")
        return materialize(joined.withColumnRenamed("node", "channelId"))
