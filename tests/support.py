"""Helpers for building small test inputs and comparing results. All data is synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from chartstate.crosscheck import load_crosscheck_sql
from chartstate.operators import offsets, pairs
from chartstate.reports import delivery

START = datetime(2025, 3, 30, tzinfo=timezone.utc)

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_VIDEO_FIELDS = [
    *((name, pa.string()) for name in ("id", "kind", "etag")),
    ("publishedAt", pa.timestamp("us")),
    *(
        (name, pa.string())
        for name in ("channelId", "title", "description", "channelTitle")
    ),
    *((name, pa.int64()) for name in ("viewCount", "likeCount", "commentCount")),
]
SCHEMAS = {
    "video_log": pa.schema(
        [
            ("offset", pa.int64()),
            ("partition", pa.int32()),
            ("topic", pa.string()),
            ("timestamp", _UTC_TIMESTAMP),
            ("timestampType", pa.int32()),
            ("key", pa.binary()),
            ("value", pa.binary()),
        ]
    ),
    "chart_pages": pa.schema(
        [
            ("page_id", pa.int64()),
            ("chart_id", pa.int64()),
            ("region", pa.string()),
            ("fetched_at", _UTC_TIMESTAMP),
            ("status", pa.int32()),
            ("body", pa.string()),
        ]
    ),
    "video_records": pa.schema(
        [("record_id", pa.int64()), ("observed_at", _UTC_TIMESTAMP), *_VIDEO_FIELDS]
    ),
    "video_store": pa.schema(_VIDEO_FIELDS),
    "video_store_large": pa.schema(_VIDEO_FIELDS),
    "video_categories": pa.schema(
        [("category_id", pa.string()), ("category_name", pa.string())]
    ),
}


def start_session():
    """Start a SparkSession in a non-UTC time zone with a DST transition within the test data."""
    # Tests are too short to benefit from the JVM's slower, optimising JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Athens")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark):
    """Simulate large inputs by forcing multiple tasks, salts, tiles, blocks and slices."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr(pairs, "TILE", 3)
        patch.setattr(delivery, "OFFSETS_PER_BLOCK", 16)
        patch.setattr(offsets, "PUSHED_BANDS", 2)
        yield


def fail_once(monkeypatch, target, method_name, when=lambda *args, **kwargs: True):
    """Patch a method to raise ``OSError`` on the first call matching the ``when`` predicate."""
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        monkeypatch.setattr(target, method_name, original)
        raise OSError("made-up failure")

    monkeypatch.setattr(target, method_name, inject_failure)


def timestamp_at(minutes=0, **kwargs):
    """Return ``START`` plus the given time offset."""
    return START + timedelta(minutes=minutes, **kwargs)


def video(video_id, views=1, etag="e", **snippet):
    """Build a video payload in the source API's format."""
    return {
        "kind": "video",
        "etag": etag,
        "id": video_id,
        "snippet": {"channelId": "c", "title": "t", "channelTitle": "name", **snippet},
        "statistics": {"viewCount": None if views is None else str(views)},
    }


def make_message(offset, value, minutes=0, partition=0):
    """Build a log row. Dicts are serialised to JSON; bytes and ``None`` pass through unchanged."""
    return {
        "offset": offset,
        "partition": partition,
        "topic": "videos",
        "timestamp": timestamp_at(minutes),
        "timestampType": 0,
        "value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def make_page(page_id, body, minutes=0, status=200, region="FR", chart_id=1):
    """Build a saved API response. A list body is serialised as the JSON ``items`` array."""
    return {
        "page_id": page_id,
        "chart_id": chart_id,
        "region": region,
        "fetched_at": timestamp_at(minutes),
        "status": status,
        "body": json.dumps({"items": body}) if isinstance(body, list) else body,
    }


def make_df(spark, table_name, rows):
    """Create a DataFrame from dicts using the schema of the named input table."""
    schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), schema
    )


def evaluate(spark, column_fn, texts):
    """Apply a column function to each string and return an input-to-result mapping."""
    df = spark.createDataFrame([(value,) for value in texts], "text string").coalesce(1)
    result = df.select("text", column_fn(col("text")).alias("result")).toArrow()
    return dict(zip(*result.to_pydict().values()))


def make_log_df(spark, *values):
    """Create a single-partition log with one message per value, one minute apart."""
    return make_df(
        spark,
        "video_log",
        (make_message(n, value, n) for n, value in enumerate(values)),
    )


def write_rows(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_dataset(data_dir, **tables):
    """Write each input table as Parquet, empty by default, and return the directory path."""
    for table_name in SCHEMAS:
        write_rows(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(statement))


def run_reference_query(data_dir, package, name):
    """Run one of the library's reference SQL queries against a dataset."""
    return run_sql(data_dir, load_crosscheck_sql(package, name))


def _to_normalized_arrow(result):
    """Convert a DataFrame or Arrow table to an Arrow table with timezone-naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_rows(result, *columns):
    """Collect the given columns (all by default) as tuples sorted by their non-float values."""
    table = _to_normalized_arrow(result.select(list(columns)) if columns else result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_mask = [
        not pa.types.is_floating(column_type) for column_type in table.schema.types
    ]
    return sorted(
        rows,
        key=lambda row: [(v is None, v) for v, is_key in zip(row, sort_mask) if is_key],
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert actual.num_rows == expected.num_rows
