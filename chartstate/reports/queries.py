"""Entry points that run each report on a dataset directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from chartstate.plans.records import rebuild_state
from chartstate.plans.rehearsal import written
from chartstate.reports import (
    audience,
    channels,
    charts,
    delivery,
    history,
    quality,
    reconciliation,
    regions,
    sketches,
    tags,
    views,
)
from chartstate.sources.datasets import (
    chart_pages,
    video_categories,
    video_log,
    video_records,
    video_store,
)


def check_record_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all video table constraint violations in the exported records."""
    return quality.record_violations(video_records(spark, data_dir))


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what a refresh from the log would insert, update and set to null."""
    return reconciliation.change_feed(
        video_store(spark, data_dir), video_log(spark, data_dir)
    )


def kept_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insert-only values in the video table that differ from the latest source values."""
    store = video_store(spark, data_dir)
    log = video_log(spark, data_dir)
    return reconciliation.insert_only_column_drift(store, log)


def reconcile_stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that differ between the stored table and a rebuild from the records and log."""
    rebuilt = rebuild_state(video_records(spark, data_dir), video_log(spark, data_dir))
    return reconciliation.table_differences(video_store(spark, data_dir), rebuilt)


def etag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ETags shared by log messages with different content."""
    return quality.etag_conflicts(video_log(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in the log, including undeclared ones."""
    return quality.payload_schema_drift(video_log(spark, data_dir))


def field_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and failed conversions per day and non-string field."""
    return quality.field_quality_by_day(video_log(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records where a video's counter decreased or became null."""
    return quality.counter_regressions(video_records(spark, data_dir))


def poll_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, empty and successful polls per region and day."""
    return delivery.poll_outcome_counts(chart_pages(spark, data_dir))


def page_limit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of a region's charted videos each page limit would publish, and its cost."""
    return delivery.page_limit_coverage(chart_pages(spark, data_dir))


def missed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where the half-hourly polling schedule delivered no data for a chart."""
    return delivery.missed_poll_gaps(chart_pages(spark, data_dir))


def undelivered_chart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items in saved pages that are missing from the log."""
    return delivery.undelivered_items(
        chart_pages(spark, data_dir), video_log(spark, data_dir)
    )


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each log partition for offset gaps, late messages and resent messages."""
    return delivery.partition_audit(video_log(spark, data_dir))


def video_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each video's title and description, with validity periods."""
    return written(history.text_history(video_records(spark, data_dir)), "text-history")


def daily_video_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write end-of-day snapshots of each video, partitioned by day."""
    return written(
        history.daily_snapshots(video_records(spark, data_dir)), "snapshots", "day"
    )


def daily_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos per day by views gained."""
    return views.daily_top_gainers(video_records(spark, data_dir))


def hourly_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each video's view count to an hourly series, interpolating gaps."""
    return views.hourly_view_series(video_records(spark, data_dir))


def views_at_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's counters as of 6, 24 and 72 hours after publication."""
    return views.views_at_age(video_records(spark, data_dir))


def view_velocity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views per hour between polls and flag spikes against each video's baseline."""
    return views.view_velocity(video_records(spark, data_dir))


def video_engagement_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each video's like and comment rates among videos of similar reach."""
    return audience.engagement_ranks(video_store(spark, data_dir))


def publish_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the publish times of charted videos by weekday and hour, in Paris time."""
    return audience.publish_time_profile(video_store(spark, data_dir))


def build_channel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the log's channels with their first and current names."""
    return written(channels.channel_table(video_log(spark, data_dir)), "channels")


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by the views of their charted videos."""
    return channels.leaderboard(video_store(spark, data_dir))


def channel_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's PageRank from the links in video descriptions."""
    return channels.compute_channel_pagerank(video_store(spark, data_dir))


def channel_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of channels that promote each other."""
    return channels.find_connected_components(video_store(spark, data_dir))


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty hashtags per day by day-over-day increase in video count."""
    return tags.rising_hashtags(video_records(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs that co-occur on at least two videos."""
    return tags.tag_pairs(video_log(spark, data_dir))


def chart_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's streaks of consecutive appearances on a chart."""
    return charts.find_chart_streaks(chart_pages(spark, data_dir))


def chart_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which videos entered, rose, fell, held rank or left between consecutive chart pages."""
    return charts.compute_rank_changes(chart_pages(spark, data_dir))


def global_chart_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one rating per video across all regional charts."""
    return charts.strength_ratings(chart_pages(spark, data_dir))


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily overlap in charted videos between regions."""
    return regions.region_overlap(chart_pages(spark, data_dir))


def video_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each video charted first and how long it took to reach the other regions."""
    return regions.region_spread(chart_pages(spark, data_dir))


def time_to_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time from publication to first chart appearance per region."""
    return regions.time_to_chart(chart_pages(spark, data_dir))


def category_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of chart entries per region and day, per region and overall."""
    return regions.category_shares(
        chart_pages(spark, data_dir), video_categories(spark, data_dir)
    )


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct videos per day, per trailing week and to date."""
    daily_sketches = sketches.daily_video_sketches(video_records(spark, data_dir))
    return sketches.distinct_reach(written(daily_sketches, "video-sketches"))


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each counter, per day."""
    return sketches.counter_quantiles(video_log(spark, data_dir))


def approx_frequent_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which channels account for at least 0.5% of the log's messages."""
    return sketches.frequent_channels(video_log(spark, data_dir))
