"""Individual ingestion and refresh steps, each run in isolation on a dataset folder.

They expose intermediate results, which helps when debugging missing or incorrect rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    is_valid_utf8,
    md5,
    octet_length,
    struct,
    when,
)

from chartstate.functions.conversions import parse_counter, parse_timestamp
from chartstate.functions.json_text import decode_value, extract_top_level_fields
from chartstate.operators.constraints import check_constraints
from chartstate.operators.messages import (
    check_messages,
    encode_rows,
    parse_messages,
    with_payload,
)
from chartstate.operators.pages import (
    PAGE_COLUMNS,
    PAGE_LIMIT,
    classify_pages,
    explode_items,
    select_regions,
    skip_failed_pages,
)
from chartstate.operators.state import (
    align_columns,
    observations_to_states,
    compute_current_state,
    dedupe_by_key,
    expand_struct,
)
from chartstate.plans.records import load_records, get_latest_valid_records
from chartstate.plans.rehearsal import database_from_store, build_log_half_filters
from chartstate.sources.database import Database
from chartstate.sources.datasets import (
    chart_pages,
    get_dataset_path,
    video_log,
    video_records,
    video_store,
)
from chartstate.sources.log import FileLog, open_log
from chartstate.sources.upserts import KeyedTable
from chartstate.sources.workspace import new_folder
from chartstate.spec import COUNTERS, LOG_ORDER, VIDEOS


def saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved response with its status and body size."""
    body_bytes = octet_length("body").alias("body_bytes")
    return chart_pages(spark, data_dir).select(*PAGE_COLUMNS, "status", body_bytes)


def default_region_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages for the default ingestion regions."""
    return select_regions(chart_pages(spark, data_dir)).select(*PAGE_COLUMNS)


def answered_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out failed polls, leaving only ``good`` and ``empty`` pages."""
    return skip_failed_pages(classify_pages(chart_pages(spark, data_dir))).drop("items")


def page_items(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Explode good pages into one row per item with its raw id, without validation."""
    items = explode_items(classify_pages(chart_pages(spark, data_dir)), limit)
    raw_id = extract_top_level_fields(decode_value(col("value")), "id")
    return items.select("page_id", "position", "region", raw_id)


def items_within_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items within the page limit, across all regions."""
    return page_items(spark, data_dir, PAGE_LIMIT)


def stored_rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored video as the JSON message that would be published."""
    messages = encode_rows(video_store(spark, data_dir))
    return messages.select(decode_value(col("value")).alias("value"))


def appended_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the retained messages to a new log in two batches and read back one row for each."""
    log = FileLog(new_folder(spark, "log"))
    for half_filter in build_log_half_filters(spark, data_dir):
        log.append(half_filter(video_log(spark, data_dir)))
    return log.read().select("timestamp", md5("value").alias("value_md5"))


def retained_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset, timestamp and size of every message in a full replay."""
    messages = open_log(spark, get_dataset_path(data_dir, "video_log")).read()
    value_bytes = octet_length("value").alias("value_bytes")
    return messages.select("partition", "offset", "timestamp", value_bytes)


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message and flag those in which invalid UTF-8 bytes were replaced."""
    return video_log(spark, data_dir).select(
        "partition",
        "offset",
        decode_value(col("value")).alias("text"),
        (~is_valid_utf8(col("value").cast("string"))).alias("repaired"),
    )


def top_level_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's top-level string fields and flag which nested objects are present."""
    fields = expand_struct(
        with_payload(video_log(spark, data_dir), VIDEOS.narrowed()), "payload"
    )
    flags = [
        col(name).isNotNull().alias(f"has_{name}") for name in ("snippet", "statistics")
    ]
    return fields.select("partition", "offset", "id", "kind", "etag", *flags)


def payload_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the twelve declared fields of every message, leaving them as strings."""
    leaf_paths = [f"payload.{field.path}" for field in VIDEOS.fields + VIDEOS.unstored]
    return with_payload(video_log(spark, data_dir)).select(
        "partition", "offset", *leaf_paths
    )


def _summarize_conversions(
    messages: DataFrame, columns: list[str], converted: Column
) -> DataFrame:
    """Return each distinct raw ``text`` in the given columns with its converted value and count."""
    paths = [
        f"payload.{field.path}" for field in VIDEOS.fields if field.name in columns
    ]
    return (
        with_payload(messages, VIDEOS.narrowed(*columns))
        .select(explode(array_compact(array(*paths))).alias("text"))
        .groupBy("text")
        .agg(converted.alias("converted"), count("*").alias("occurrences"))
    )


def converted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the publish timestamps in the log are parsed."""
    return _summarize_conversions(
        video_log(spark, data_dir), ["publishedAt"], parse_timestamp(col("text"))
    )


def converted_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the counter values in the log are parsed."""
    return _summarize_conversions(
        video_log(spark, data_dir), list(COUNTERS), parse_counter(col("text"))
    )


def surviving_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per id, unvalidated, as a strict refresh would try to load it."""
    parsed = parse_messages(video_log(spark, data_dir)).select(
        *LOG_ORDER, *VIDEOS.columns
    )
    return dedupe_by_key(parsed, ["id"], LOG_ORDER, count_as="messages")


def record_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each exported record against the table's constraints and list any violations."""
    checked = check_constraints(video_records(spark, data_dir))
    return checked.select("record_id", "valid", "violations")


def records_in_table_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the exported records would write to the sink."""
    return align_columns(get_latest_valid_records(video_records(spark, data_dir)))


def records_in_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported records into a new table, then rerun the idempotent table creation."""
    table = KeyedTable(new_folder(spark, "videos"))
    load_records(video_records(spark, data_dir), table)
    table.ensure()
    return table.read()


def records_in_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Upsert the exported records into a SQL table of stored videos; return one row per video."""
    target = database_from_store(new_folder(spark, "record-load"), data_dir, database)
    load_records(video_records(spark, data_dir), target)
    return target.read()


def refresh_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of how much a refresh would read, reject and upsert."""
    checked = check_messages(video_log(spark, data_dir), VIDEOS.narrowed())
    return checked.agg(
        (count("*") > 0).alias("has_rows"),
        count("*").alias("messages"),
        count_if(~col("valid")).alias("refused"),
        count_distinct(when(col("valid"), col("id"))).alias("to_upsert"),
    )


def state_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result of upserting every valid message, in order, into an empty table."""
    valid = check_messages(video_log(spark, data_dir)).filter("valid")
    return align_columns(
        compute_current_state(observations_to_states(valid, struct(*LOG_ORDER)))
    )
