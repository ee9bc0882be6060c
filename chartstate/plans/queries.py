"""End-to-end load jobs that run on a dataset directory.

Jobs write to new folders in the shared workspace, then read their output back and return it.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    lit,
    octet_length,
    struct,
    when,
)

from chartstate.functions.clock import time_bucket_start, time_bucket
from chartstate.functions.json_text import decode_value, extract_top_level_fields
from chartstate.operators.constraints import filter_valid_rows
from chartstate.operators.messages import (
    check_messages,
    parse_messages,
    parse_valid_messages,
)
from chartstate.operators.pages import extract_chart_entries
from chartstate.operators.state import with_merge_actions
from chartstate.plans.ingest import ingest_pages
from chartstate.plans.log_upkeep import LogArchive, compact_log, republish
from chartstate.plans.migration import add_columns
from chartstate.plans.quarantine import ValidatedLog
from chartstate.plans.records import get_latest_records, load_records, rebuild_state
from chartstate.plans.refresh import (
    ConstraintViolation,
    refresh_from_offsets,
    refresh_full,
    refresh_range,
    refresh_strict,
)
from chartstate.plans.rehearsal import (
    database_from_store,
    simulate_page_stream,
    read_log_first_half,
    table_from_store,
    written,
)
from chartstate.plans.workflow import ingest_and_refresh
from chartstate.sources import datasets
from chartstate.sources.database import Database
from chartstate.sources.files import CommitLog, Location
from chartstate.sources.log import FileLog, open_log
from chartstate.sources.table import Table
from chartstate.sources.upserts import KeyedTable, Target
from chartstate.sources.workspace import new_folder
from chartstate.spec import LOG_ORDER, VIDEOS

# Default time range for a targeted log replay.
REPLAY_START = datetime(2025, 4, 1, 22, tzinfo=timezone.utc)
REPLAY_UNTIL = datetime(2025, 4, 4, tzinfo=timezone.utc)
# Default start time for the first of the workflow's two runs.
FIRST_RUN_AT = datetime(2025, 4, 2, tzinfo=timezone.utc)


def decode_log_messages(log: FileLog) -> DataFrame:
    """Decode a log's messages to text and extract their ``id`` and ``etag`` fields."""
    text = decode_value(col("value"))
    return log.read().select(
        "timestamp",
        col("key").cast("string"),
        text.alias("value"),
        extract_top_level_fields(text, "id", "etag"),
    )


def _with_value_size(messages: DataFrame) -> DataFrame:
    return messages.withColumn("value_bytes", octet_length("value"))


def ingest_chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten of each saved French chart to a new log and return its messages."""
    log = FileLog(new_folder(spark, "log"))
    ingest_pages(datasets.chart_pages(spark, data_dir), log)
    return decode_log_messages(log)


def refresh_video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log into the video table and return the current row for each video."""
    folder = new_folder(spark, "refresh")
    table = table_from_store(folder, data_dir)
    refresh_full(
        datasets.video_log(spark, data_dir), table, Table(folder / "quarantine")
    )
    return table.read()


def _attempt_strict_refresh(
    attempt: int, messages: DataFrame, table: KeyedTable, before_df: DataFrame
) -> DataFrame:
    """Try a strict refresh and return one row with its outcome and changes since ``before_df``."""
    try:
        report = refresh_strict(messages, table)
        outcome = "loaded" if report.messages else "empty"
        counts = (report.messages, report.upserted, 0)
    except ConstraintViolation as error:
        outcome, counts = "failed", (error.messages, error.survivors, error.violations)

    row = struct(*VIDEOS.columns)
    old_df = before_df.select("id", row.alias("old"))
    joined_df = table.read().select("id", row.alias("new")).join(old_df, "id", "left")
    return joined_df.select(
        lit(attempt).alias("attempt"),
        lit(outcome).alias("outcome"),
        *(
            lit(count).cast("bigint").alias(name)
            for name, count in zip(("messages", "survivors", "violations"), counts)
        ),
        F.count("*").alias("table_rows"),
        count_if(~col("new").eqNullSafe(col("old"))).alias("rows_changed"),
    )


def refresh_video_table_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict refresh on the full log, then its valid messages; return one row per attempt."""
    table = table_from_store(new_folder(spark, "strict-refresh"), data_dir)
    before_df = table.read()
    log = datasets.video_log(spark, data_dir)
    valid_df = (
        check_messages(log, VIDEOS.narrowed()).filter("valid").select(*log.columns)
    )
    first_attempt = _attempt_strict_refresh(1, log, table, before_df)
    return first_attempt.unionByName(
        _attempt_strict_refresh(2, valid_df, table, before_df)
    )


def first_load_video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the video table and load it from the log. Table setup is idempotent."""
    folder = new_folder(spark, "first-load")
    table = KeyedTable(folder / "videos")
    refresh_full(
        datasets.video_log(spark, data_dir), table, Table(folder / "quarantine")
    )
    table.ensure()
    return table.read()


def _run_workflow_twice(
    folder: Location, data_dir: str, table: Target, first_run_at: datetime
) -> DataFrame:
    log = FileLog(folder / "log")
    quarantine = Table(folder / "quarantine")
    for pages in simulate_page_stream(
        folder.spark, data_dir, col("fetched_at") < first_run_at
    ):
        ingest_and_refresh(
            pages, log, table, quarantine, folder / "checkpoint", retry_delay=0
        )
    return table.read()


def scheduled_ingest_and_refresh(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Run the workflow at ``first_run_at`` and after the last page; return one row per video."""
    folder = new_folder(spark, "workflow")
    return _run_workflow_twice(
        folder, data_dir, table_from_store(folder, data_dir), first_run_at
    )


def scheduled_run_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Run the ingest and refresh workflow twice against a SQL table; return one row per video."""
    folder = new_folder(spark, "database-workflow")
    target = database_from_store(folder, data_dir, database)
    return _run_workflow_twice(folder, data_dir, target, first_run_at)


def upsert_videos_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Upsert the log's latest rows into a SQL table of stored videos; return one row per video."""
    folder = new_folder(spark, "database-load")
    target = database_from_store(folder, data_dir, database)
    refresh_full(
        datasets.video_log(spark, data_dir), target, Table(folder / "quarantine")
    )
    return target.read()


def refresh_small_change(
    spark: SparkSession, data_dir: str, files: int = 8
) -> DataFrame:
    """Upsert the log's latest half hour into a large table and return its rows with merge actions.

    All earlier messages are applied first. The initial table is written by at least ``files``
    tasks.
    """
    folder = new_folder(spark, "small-change")
    table = KeyedTable(folder / "videos")
    quarantine = Table(folder / "quarantine")
    num_partitions = max(files, spark.sparkContext.defaultParallelism)
    table.replace(
        datasets.video_store_large(spark, data_dir).repartition(num_partitions, "id")
    )

    log = datasets.video_log(spark, data_dir)
    latest_bucket = log.agg(F.max(time_bucket("timestamp"))).first()[0] or 0
    is_recent = col("timestamp") >= time_bucket_start(lit(latest_bucket).cast("long"))
    refresh_full(log.filter(~is_recent), table, quarantine)
    before_df = table.read()
    refresh_full(log.filter(is_recent), table, quarantine)
    return with_merge_actions(
        table.read(), before_df, parse_valid_messages(log.filter(is_recent))
    )


def backfill_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the favourite count, category and tags to the video table, backfilled from the log."""
    folder = new_folder(spark, "migration")
    table = table_from_store(folder, data_dir)
    add_columns(
        datasets.video_log(spark, data_dir), table, Table(folder / "quarantine")
    )
    return table.read()


def refresh_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh incrementally halfway through the log, at its end and again with no new messages."""
    folder = new_folder(spark, "offset-refresh")
    table = table_from_store(folder, data_dir)
    quarantine = Table(folder / "quarantine")
    full_log = datasets.video_log(spark, data_dir)
    for log in (read_log_first_half(spark, data_dir), full_log, full_log):
        refresh_from_offsets(log, table, quarantine, CommitLog(folder / "offsets"))
    return table.read()


def parse_video_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log message into typed video columns, flagging corrupt messages."""
    parsed_df = parse_messages(datasets.video_log(spark, data_dir))
    return parsed_df.select("partition", "offset", "corrupt", *VIDEOS.columns)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into typed records and a quarantine; return one row per invalid message."""
    validated_log = ValidatedLog(new_folder(spark, "split-log"))
    validated_log.replace(datasets.video_log(spark, data_dir))
    invalid_df = _with_value_size(validated_log.quarantine())
    return invalid_df.select(
        "partition", "offset", "timestamp", "value_bytes", "violations"
    )


def latest_record_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently observed exported record for each video."""
    return get_latest_records(datasets.video_records(spark, data_dir))


def merge_records_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported records into the video table and return its rows with merge actions."""
    table = table_from_store(new_folder(spark, "merge"), data_dir)
    before_df = table.read()
    records = datasets.video_records(spark, data_dir)
    load_records(records, table)
    return with_merge_actions(table.read(), before_df, filter_valid_rows(records))


def rebuild_video_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost video table from the exported records and the retained log."""
    records = datasets.video_records(spark, data_dir)
    log = datasets.video_log(spark, data_dir)
    return written(rebuild_state(records, log), "rebuilt-videos")


def read_log_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPLAY_START,
    until: datetime = REPLAY_UNTIL,
) -> DataFrame:
    """Resolve two timestamps to offsets and read the messages between them for a targeted replay."""
    messages = open_log(
        spark, datasets.get_dataset_path(data_dir, "video_log")
    ).read_between(start, until)
    return _with_value_size(messages).select(
        "partition", "offset", "timestamp", "value_bytes"
    )


def refresh_from_log_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPLAY_START,
    until: datetime = REPLAY_UNTIL,
) -> DataFrame:
    """Refresh the videos that have messages in the given time range; return one row per video."""
    folder = new_folder(spark, "range-refresh")
    table = table_from_store(folder, data_dir)
    log = open_log(spark, datasets.get_dataset_path(data_dir, "video_log"))
    refresh_range(log, start, until, table, Table(folder / "quarantine"))
    return table.read()


def republish_video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new log from the stored videos and return each message's parsed columns and text."""
    log = FileLog(new_folder(spark, "log"))
    republish(datasets.video_store(spark, data_dir), log)
    text = decode_value(col("value")).alias("value")
    return parse_messages(log.read()).select(*VIDEOS.columns, text)


def unpack_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart history partitioned by region, with the chart positions the log omits."""
    columns = ["channelId", "title", "viewCount"]
    entries = extract_chart_entries(
        datasets.chart_pages(spark, data_dir), columns
    ).select("page_id", "position", "chart_id", "region", "fetched_at", "id", *columns)
    # Range partitioning gives each task few regions to write but still splits large regions.
    table = written(
        entries.repartitionByRange("region", "page_id"), "chart-entries", "region"
    )
    # Empty-string partition values are read back as null, so restore them.
    return table.fillna("", ["region"])


def archive_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log halfway through and at its end; return one typed row per valid message."""
    archive = LogArchive(new_folder(spark, "archive"))
    archive.catch_up(read_log_first_half(spark, data_dir))
    archive.catch_up(datasets.video_log(spark, data_dir))
    return archive.records()


def compact_video_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to each video's first and last message; return one row per message kept."""
    compacted_log = FileLog(new_folder(spark, "compacted-log"))
    compact_log(datasets.video_log(spark, data_dir), compacted_log)

    window = Window.partitionBy("id").orderBy(*LOG_ORDER)
    is_first = lag("offset").over(window).isNull()
    is_last = lead("offset").over(window).isNull()
    role = when(is_first & is_last, "only").when(is_first, "first").otherwise("last")
    compacted_df = _with_value_size(
        check_messages(compacted_log.read(), VIDEOS.narrowed())
    )
    return compacted_df.select(
        "partition", "offset", "timestamp", "id", role.alias("role"), "value_bytes"
    )
