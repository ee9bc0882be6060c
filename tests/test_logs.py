"""Tests for file logs, Kafka connector options, and offset-based message selection."""

import json

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from chartstate.operators.offsets import get_unread_messages, filter_by_time_range
from chartstate.plans.ingest import ingest_pages
from chartstate.plans.refresh import refresh_from_log
from chartstate.sources.files import CommitLog
from chartstate.sources.log import LOG_SCHEMA, FileLog, KafkaLog, open_log
from tests.support import (
    timestamp_at,
    make_df,
    make_log_df,
    make_message,
    make_page,
    collect_rows,
    video,
    write_rows,
)


def test_append_writes_null_keys_and_increasing_offsets(spark, folder):
    log = FileLog(folder, topic="t")
    assert log.append(make_log_df(spark, b"a", b"a", None).repartition(3)) == 3
    _, last_offsets = get_unread_messages(log.read(), {})
    assert log.append(make_log_df(spark, b"b", b"c")) == 2

    assert log.read().schema == LOG_SCHEMA
    assert len(set(collect_rows(log.read(), "partition", "offset"))) == 5
    assert set(collect_rows(log.read(), "topic", "timestampType", "key")) == {
        ("t", 0, None)
    }
    assert collect_rows(get_unread_messages(log.read(), last_offsets)[0], "value") == [
        (b"b",),
        (b"c",),
    ]


def test_file_log_has_fixed_partition_count_and_preserves_order(spark, folder):
    messages_df = spark.range(0, 400, numPartitions=40).selectExpr(
        "timestamp_seconds(id div 25) AS timestamp", "binary(string(id)) AS value"
    )
    log = FileLog(folder, partitions=3)
    log.append(messages_df)

    stored_rows = collect_rows(log.read(), "timestamp", "partition", "offset", "value")
    assert {row[1] for row in stored_rows} == {0, 1, 2}
    assert [int(row[3]) for row in stored_rows] == list(range(400))


def test_plain_parquet_log_is_read_only(spark, folder):
    write_rows(f"{folder.path}/export.parquet", "video_log", [make_message(7, b"a")])
    log = open_log(spark, folder.path)
    assert collect_rows(log.read(), "offset") == [(7,)]
    with pytest.raises(FileExistsError):
        log.append(make_log_df(spark, b"b"))


@pytest.fixture(params=["narrow bands", "wide bands"])
def late_log(request, spark):
    """Return a log with out-of-order timestamps within its partitions."""
    if request.param == "wide bands":
        request.getfixturevalue("as_if_large")
    minutes = {0: [0, 10, 1, 20, 11, 30], 1: [0, 1], 2: [25, 5], 3: [12]}
    rows = [
        make_message(2**33 + n, b"", m, p)
        for p in minutes
        for n, m in enumerate(minutes[p])
    ]
    return make_df(spark, "video_log", rows)


def places(messages_df):
    return [
        (p, offset - 2**33)
        for p, offset in collect_rows(messages_df, "partition", "offset")
    ]


def test_time_range_includes_late_messages_within_its_offsets(late_log):
    assert places(
        filter_by_time_range(late_log, timestamp_at(10), timestamp_at(20))
    ) == [(0, 1), (0, 2), (3, 0)]


def test_adjacent_time_ranges_cover_each_message_exactly_once(late_log):
    bounds = [(0, 10), (10, 20), (20, 99)]
    actual = [
        position
        for start, end in bounds
        for position in places(
            filter_by_time_range(late_log, timestamp_at(start), timestamp_at(end))
        )
    ]
    assert sorted(actual) == places(late_log)


def test_read_resumes_from_committed_offsets_and_includes_new_partitions(late_log):
    committed_offsets = {0: 2**33 + 4, 1: 2**33 + 1, 9: 5}
    unread_df, last_offsets = get_unread_messages(late_log, committed_offsets)
    assert places(unread_df) == [(0, 5), (2, 0), (2, 1), (3, 0)]
    assert last_offsets == {0: 2**33 + 5, 1: 2**33 + 1, 2: 2**33 + 1, 3: 2**33, 9: 5}


def test_kafka_url_is_parsed_into_connector_options(spark):
    # The broker names are placeholders; the test never connects to them.
    log = open_log(
        spark, "kafka://one:9092,two:9092/videos?partitions=2&minPartitions=64"
    )
    connection_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "minPartitions": "64",
    }

    assert log.sink_options() == {**connection_options, "topic": "videos"}
    assert log.source_options() == {
        **connection_options,
        "subscribe": "videos",
        "startingOffsets": "earliest",
    }
    starting_offsets = log.source_options(after={1: 41})["startingOffsets"]
    assert json.loads(starting_offsets) == {"videos": {"0": -2, "1": 42}}


@pytest.mark.parametrize("partitions", [None, 1])
def test_resuming_from_kafka_requires_partition_count(spark, partitions):
    with pytest.raises(ValueError, match="number of partitions"):
        KafkaLog(spark, "one:9092", partitions=partitions).source_options({1: 3})


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    """Return a KafkaLog backed by a fake connector that stores one partition as lines in a file."""
    topic_file = tmp_path / "topic"
    schema = LOG_SCHEMA
    sent_at = timestamp_at()

    class Topic(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return schema

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            topic_name = self.options["subscribe"]
            starting_offsets = self.options.get("startingOffsets")
            if starting_offsets is None:
                bounds = [
                    self.options[f"{prefix}Timestamp"]
                    for prefix in ("starting", "ending")
                ]
                yield 0, 0, topic_name, sent_at, 0, None, " ".join(bounds).encode()
                return
            first_offset = (
                0
                if starting_offsets == "earliest"
                else json.loads(starting_offsets)[topic_name]["0"]
            )
            for offset, value in enumerate(
                topic_file.read_bytes().splitlines()[first_offset:], first_offset
            ):
                yield offset, 0, topic_name, sent_at, 0, None, value

        def write(self, iterator):
            with topic_file.open("ab") as file:
                file.writelines(row.value + b"\n" for row in iterator)
            return WriterCommitMessage()

    spark.dataSource.register(Topic)
    monkeypatch.setattr("chartstate.sources.log.KAFKA_CONNECTOR", "Topic")
    return KafkaLog(spark, "one:9092", partitions=1)


def test_pages_are_loaded_into_table_via_kafka_topic(
    spark, topic, folder, table, quarantine
):
    for views in (1, 2):
        pages_df = make_df(
            spark,
            "chart_pages",
            [make_page(views, [video("a", views), video(f"b{views}")])],
        )
        assert ingest_pages(pages_df, topic).messages == 2
        assert (
            refresh_from_log(
                topic, table, quarantine, CommitLog(folder / "offsets")
            ).messages
            == 2
        )
    assert collect_rows(table.read(), "id", "viewCount") == [
        ("a", 2),
        ("b1", 1),
        ("b2", 1),
    ]
    assert (topic.read().count(), topic.read(after={0: 2}).count()) == (4, 1)
    assert topic.stream().isStreaming


def test_time_range_is_pushed_down_to_broker(topic):
    # For a time-range read, the fake connector echoes the bounds it received.
    assert collect_rows(
        topic.read_between(timestamp_at(0), timestamp_at(1)), "value"
    ) == [(b"1743292800000 1743292860000",)]
