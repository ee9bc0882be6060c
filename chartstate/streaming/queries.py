"""Queries that replay a dataset folder through each streaming job.

The input is delivered in two batches. The job runs and stops after each, so its second run
resumes from the first run's checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartstate.plans.queries import decode_log_messages
from chartstate.plans.rehearsal import (
    database_from_store,
    simulate_log_stream,
    simulate_page_stream,
    table_from_store,
)
from chartstate.sources import datasets
from chartstate.sources.database import Database
from chartstate.sources.log import FileLog
from chartstate.sources.pages import save_chart_pages, stream_chart_pages
from chartstate.sources.table import Table
from chartstate.sources.workspace import new_folder
from chartstate.spec import VIDEOS
from chartstate.streaming import videos, windows
from chartstate.streaming.ingest import ingest_arriving_pages
from chartstate.streaming.refresh import refresh_incremental


def _is_early_poll(spark: SparkSession, data_dir: str) -> Column:
    """Return a predicate matching pages in the lower half of the dataset's page id range."""
    pages = datasets.chart_pages(spark, data_dir)
    min_id, max_id = pages.agg(F.min("page_id"), F.max("page_id")).first()
    return col("page_id") <= ((min_id or 0) + (max_id or 0)) // 2


def stream_refresh_video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert log messages into the video table; one row per video."""
    folder = new_folder(spark, "stream-refresh")
    table = table_from_store(folder, data_dir)
    for messages in simulate_log_stream(spark, data_dir):
        refresh_incremental(
            messages, table, Table(folder / "quarantine"), folder / "checkpoint"
        )
    return table.read().select(*VIDEOS.columns)


def stream_refresh_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Incrementally upsert log messages into a SQL table of stored videos; one row per video."""
    folder = new_folder(spark, "stream-database")
    target = database_from_store(folder, data_dir, database)
    for messages in simulate_log_stream(spark, data_dir):
        refresh_incremental(
            messages, target, Table(folder / "quarantine"), folder / "checkpoint"
        )
    return target.read()


def stream_ingest_chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten items of each incoming JSON page for all regions; one row per message."""
    folder = new_folder(spark, "stream-ingest")
    log = FileLog(folder / "log")
    input_dir = folder / "pages"
    pages = datasets.chart_pages(spark, data_dir)
    is_early = _is_early_poll(spark, data_dir)
    for batch_filter in (is_early, ~is_early):
        save_chart_pages(pages.filter(batch_filter), input_dir, "json")
        ingest_arriving_pages(
            stream_chart_pages(input_dir, "json"), log, folder / "checkpoint"
        )
    return decode_log_messages(log).drop("key")


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to one message per video version."""
    folder = new_folder(spark, "stream-versions")
    for messages in simulate_log_stream(spark, data_dir):
        versions = videos.record_versions(
            messages, folder / "versions", folder / "checkpoint"
        )
    return versions


def stream_video_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each video's log messages by inactivity gap."""
    folder = new_folder(spark, "stream-sessions")
    for messages in simulate_log_stream(spark, data_dir):
        sessions = videos.track_sessions(
            messages, folder / "sessions", folder / "checkpoint"
        )
    return sessions


def stream_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect videos that appear in the log but not in the stored table."""
    folder = new_folder(spark, "stream-new-videos")
    store = datasets.video_store(spark, data_dir)
    for messages in simulate_log_stream(spark, data_dir):
        new_videos = videos.announce_new_videos(
            messages, store, folder / "news", folder / "checkpoint"
        )
    return new_videos


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each video is first seen to reach 10,000 views, 20,000, 50,000 and so on."""
    folder = new_folder(spark, "stream-milestones")
    for messages in simulate_log_stream(spark, data_dir):
        milestones = videos.record_milestones(
            messages, folder / "milestones", folder / "checkpoint"
        )
    return milestones


def stream_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, invalid messages and distinct videos per 30-minute tumbling window."""
    folder = new_folder(spark, "stream-counts")
    for messages in simulate_log_stream(spark, data_dir):
        counts = windows.monitor_feed(
            messages, folder / "counts", folder / "checkpoint"
        )
    return counts


def stream_sliding_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten videos by view gain in two-hour windows that slide every 30 minutes."""
    folder = new_folder(spark, "stream-gains")
    for messages in simulate_log_stream(spark, data_dir):
        rankings = windows.rank_view_gains(
            messages, folder / "rankings", folder / "checkpoint"
        )
    return rankings


def stream_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fetched pages with log messages to measure publishing latency."""
    folder = new_folder(spark, "stream-lag")
    page_streams = simulate_page_stream(
        spark, data_dir, _is_early_poll(spark, data_dir)
    )
    for pages, messages in zip(page_streams, simulate_log_stream(spark, data_dir)):
        lags = windows.measure_delivery_lag(
            pages, messages, folder / "lags", folder / "checkpoint"
        )
    return lags
