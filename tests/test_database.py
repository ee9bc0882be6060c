"""Tests for SQL database upserts, run against SQLite. The malicious strings are synthetic."""

import sqlite3
import sys
from contextlib import closing
from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from chartstate.plans.queries import upsert_videos_to_database
from chartstate.plans.workflow import retry_once
from chartstate.sources.database import Database, DatabaseTable
from chartstate.sources.upserts import open_target
from chartstate.spec import VIDEOS
from tests.support import (
    assert_same_rows,
    make_df,
    make_message,
    collect_rows,
    video,
    write_dataset,
)


@pytest.fixture
def target(spark, tmp_path):
    """Return a table limited to one connection at a time, tracing each open and close to a file."""
    db_path = str(tmp_path / "videos.db")
    trace_path = tmp_path / "trace"

    def connect():
        def log_event(event):
            with trace_path.open("a") as file:
                file.write(f"{event} ")

        class TracedConnection(sqlite3.Connection):
            def close(self):
                log_event("close")
                super().close()

        log_event("open")
        return sqlite3.connect(db_path, factory=TracedConnection)

    table = DatabaseTable(
        spark, Database(connect, "?", 1), 'my "videos"', rows_per_statement=2
    )
    table.ensure()
    trace_path.write_text("")
    return table


def make_videos_df(spark, *rows):
    return make_df(spark, "video_store", rows)


def test_table_has_primary_key_and_preserves_column_case(target):
    with closing(target.database.connect()) as connection:
        columns = connection.execute(
            "SELECT * FROM pragma_table_info(?)", [target.name]
        ).fetchall()
    assert [column[1] for column in columns] == VIDEOS.columns
    assert [column[1:4] for column in columns if column[5]] == [
        ("id", "VARCHAR(255)", 1)
    ]


def test_round_trip_preserves_values(spark, target):
    videos_df = make_videos_df(
        spark,
        {"id": "", "title": "'; DROP TABLE videos; --", "viewCount": 2**63 - 1},
        {
            "id": "007",
            "title": '"\\\n\r%s?😀\x00',
            "description": "",
            "likeCount": -(2**63),
        },
        {"id": "7", "publishedAt": datetime(2025, 3, 30, 3, 30, 0, 1)},
        *({"id": letter} for letter in "aAbBé"),
    )
    target.upsert(videos_df)
    parallel_target = replace(
        target, database=replace(target.database, max_connections=3)
    )
    assert_same_rows(parallel_target.read(), videos_df)


def test_upsert_preserves_insert_only_columns_for_existing_key(spark, target):
    target.upsert(
        make_videos_df(
            spark, {"id": "a", "channelTitle": "old", "title": "t", "viewCount": 9}
        )
    )
    updates_df = make_videos_df(
        spark, {"id": "a", "channelTitle": "new", "kind": "k", "viewCount": 1}
    )
    for _ in range(2):
        target.upsert(updates_df)
    actual = collect_rows(target.read(), "channelTitle", "kind", "title", "viewCount")
    assert actual == [("old", None, None, 1)]


def test_failed_transaction_rolls_back_and_closes_connection(spark, target, tmp_path):
    target.upsert(make_videos_df(spark, {"id": "a", "viewCount": 1}))
    with closing(target.database.connect()) as connection:
        connection.execute('CREATE UNIQUE INDEX one_each ON "my ""videos""" (title)')
    rows = [
        {"id": key, "title": title, "viewCount": 2}
        for key, title in zip("abcde", "12344")
    ]

    with pytest.raises(Exception, match="UNIQUE constraint failed"):
        target.upsert(make_videos_df(spark, *rows))

    assert (tmp_path / "trace").read_text() == "open close " * 3
    assert collect_rows(target.read(), "id", "viewCount") == [("a", 1)]


def test_retry_after_rollback_does_not_lose_or_duplicate_rows(spark, target):
    def execute(statement):
        with closing(target.database.connect()) as connection:
            connection.execute(statement)

    execute('CREATE UNIQUE INDEX one_each ON "my ""videos""" (title)')
    videos_df = make_videos_df(
        spark, *({"id": key, "title": title} for key, title in zip("abcde", "12344"))
    )
    row_counts = []

    def attempt_upsert():
        try:
            target.upsert(videos_df)
        finally:
            row_counts.append(target.read().count())
            execute("DROP INDEX IF EXISTS one_each")

    retry_once(attempt_upsert, delay=0)
    assert row_counts == [0, 5]
    assert_same_rows(target.read(), videos_df)


def test_table_larger_than_key_sample_is_fully_read_in_balanced_partitions(
    spark, tmp_path
):
    target = open_target(spark, f"sqlite:{tmp_path}/videos.db")
    target.ensure()
    target.upsert(make_videos_df(spark, *({"id": f"{i:04}"} for i in range(4000))))
    partition_sizes = [
        size
        for _, size in collect_rows(target.read().groupBy(spark_partition_id()).count())
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (4, 4000)
    assert max(partition_sizes) < 1100


def test_query_writes_to_provided_database(spark, target, tmp_path):
    data_dir = write_dataset(tmp_path, video_log=[make_message(0, video("a"))])
    loaded_df = upsert_videos_to_database(spark, data_dir, target.database)
    assert collect_rows(loaded_df, "id") == [("a",)]
    assert "open" in (tmp_path / "trace").read_text()


def test_empty_upsert_opens_no_connection(spark, target, tmp_path):
    target.upsert(make_videos_df(spark))
    assert (tmp_path / "trace").read_text() == ""
    assert target.read().count() == 0


def test_postgres_target_uses_provided_dsn_and_table_name(spark, monkeypatch):
    # The DSN is fake; the psycopg2 stub returns it instead of connecting.
    monkeypatch.setitem(
        sys.modules, "psycopg2", SimpleNamespace(connect=lambda dsn: dsn)
    )
    target = open_target(spark, "postgresql://loader@db.example/charts", "trending")
    assert target.database.connect() == "postgresql://loader@db.example/charts"
    assert (target.name, target.database.placeholder) == ("trending", "%s")


def test_sqlite_rejects_unmounted_filesystem():
    with pytest.raises(ValueError, match="mounted"):
        Database.sqlite("hdfs://cluster/videos.db")
