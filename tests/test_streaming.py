"""Test streaming jobs across restarts, simulated crashes and arbitrary batch boundaries."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartstate.plans.refresh import refresh_full
from chartstate.plans.rehearsal import (
    database_from_store,
    simulate_log_stream,
    table_from_store,
)
from chartstate.sources.datasets import video_log, video_store
from chartstate.sources.files import CommitLog
from chartstate.sources.log import FileLog
from chartstate.sources.pages import stream_chart_pages
from chartstate.sources.table import Table
from chartstate.sources.upserts import open_target
from chartstate.spec import VIDEOS
from chartstate.streaming import videos, windows
from chartstate.streaming.ingest import ingest_arriving_pages
from chartstate.streaming.refresh import refresh_incremental
from chartstate.streaming.runs import iter_pending_batches
from tests.support import (
    assert_same_rows,
    run_reference_query,
    fail_once,
    make_df,
    make_log_df,
    make_message,
    make_page,
    collect_rows,
    video,
    write_rows,
)


@pytest.fixture
def deliver(folder):
    """Provide a function that writes a message file to the source folder and returns its stream."""
    input_dir = folder / "inbox"

    def write_messages(*messages):
        write_rows(
            (input_dir / f"{len(input_dir.names())}.parquet").path,
            "video_log",
            messages,
        )
        return FileLog(input_dir).stream()

    return write_messages


@pytest.fixture
def shuffled_thirds(awkward_files):
    messages = pq.read_table(f"{awkward_files}/video_log.parquet").to_pylist()
    random.Random(3).shuffle(messages)
    return [messages[:5], messages[5:300], messages[300:]]


@pytest.fixture(params=["before applying", "after applying"])
def crash(request, monkeypatch):
    """Fail the next run just before it records a batch as staged or applied in the commit log."""
    applied = request.param == "after applying"
    fail_once(
        monkeypatch,
        CommitLog,
        "add",
        lambda _, version, entry: entry.get("applied") is applied,
    )


def test_simulated_stream_replays_log_in_two_batches(spark, folder, awkward_files):
    batches = [
        collect_rows(batch.rows)
        for stream in simulate_log_stream(spark, awkward_files)
        for batch in iter_pending_batches(stream.select("partition", "offset"), folder)
    ]
    assert len(batches) == 2
    assert sorted(sum(batches, [])) == collect_rows(
        video_log(spark, awkward_files), "partition", "offset"
    )


@pytest.mark.parametrize("from_store", [table_from_store, database_from_store])
def test_video_table_is_independent_of_batch_boundaries(
    folder, quarantine, deliver, shuffled_thirds, awkward_dir, from_store
):
    table = from_store(folder, awkward_dir)
    for batch in [*shuffled_thirds, shuffled_thirds[1]]:
        refresh_incremental(deliver(*batch), table, quarantine, folder / "checkpoint")

    expected_df = run_reference_query(
        awkward_dir, "streaming", "stream_refresh_video_table"
    )
    assert_same_rows(table.read().select(*VIDEOS.columns), expected_df)
    expected_quarantine_df = run_reference_query(
        awkward_dir, "plans", "quarantine_bad_messages"
    )
    columns = ("partition", "offset", "violations")
    assert collect_rows(quarantine.read(), *columns) == collect_rows(
        expected_quarantine_df, *columns
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (videos.track_sessions, "stream_video_sessions"),
        (videos.record_milestones, "stream_view_milestones"),
        (videos.announce_new_videos, "stream_new_videos"),
        (windows.monitor_feed, "stream_run_counts"),
        (windows.rank_view_gains, "stream_sliding_view_gain"),
    ],
)
def test_streaming_tables_are_independent_of_batch_boundaries(
    spark, folder, deliver, shuffled_thirds, awkward_files, job, statement
):
    extra_args = (
        [video_store(spark, awkward_files)] if job is videos.announce_new_videos else []
    )
    for batch in shuffled_thirds:
        result_df = job(
            deliver(*batch), *extra_args, folder / "output", folder / "checkpoint"
        )
    assert_same_rows(
        result_df, run_reference_query(awkward_files, "streaming", statement)
    )


def test_restart_without_new_data_writes_nothing(spark, folder, table, quarantine):
    log = FileLog(folder / "log")
    log.append(make_log_df(spark, video("a")))
    versions = []
    for _ in range(2):
        refresh_incremental(log.stream(), table, quarantine, folder / "checkpoint")
        versions.append((table.version, quarantine.version))
    assert versions[0] == versions[1]
    assert collect_rows(table.read(), "id") == [("a",)]


@pytest.fixture(params=["{}/videos", "sqlite:{}/videos.db"])
def target(request, spark, tmp_path):
    return open_target(spark, request.param.format(tmp_path))


def test_late_message_does_not_overwrite_newer_row_after_batch_load(
    spark, folder, deliver, target, quarantine
):
    refresh_args = quarantine, folder / "checkpoint"
    refresh_incremental(
        deliver(make_message(0, video("a", 900), 60)), target, *refresh_args
    )
    refresh_full(make_log_df(spark, video("b", 1)), target, quarantine)
    late_messages = make_message(1, video("a", 5), 30), make_message(
        2, video("b", 2), 30
    )
    refresh_incremental(deliver(*late_messages), target, *refresh_args)
    assert collect_rows(target.read(), "id", "viewCount") == [("a", 900), ("b", 2)]


def test_crash_around_commit_causes_no_data_loss_or_duplicates(
    folder, deliver, target, quarantine, crash
):
    refresh_args = quarantine, folder / "checkpoint"
    first_stream = deliver(make_message(0, video("a", 2), 9), make_message(1, b"{"))
    with pytest.raises(OSError):
        refresh_incremental(first_stream, target, *refresh_args)
    refresh_incremental(
        deliver(make_message(2, video("a", 1)), make_message(3, video("b"))),
        target,
        *refresh_args,
    )
    assert collect_rows(target.read(), "id", "viewCount") == [("a", 2), ("b", 1)]
    assert collect_rows(quarantine.read(), "offset") == [(1,)]


def test_applied_messages_are_removed_from_checkpoint(
    folder, deliver, table, quarantine
):
    checkpoint = folder / "checkpoint"
    for offset in range(2):
        refresh_incremental(
            deliver(make_message(offset, video("a"))), table, quarantine, checkpoint
        )
        assert not list(Path(checkpoint.path).rglob("*.parquet"))


def test_run_recomputes_only_videos_with_new_messages(spark, folder, deliver):
    locations = folder / "news", folder / "checkpoint"
    store_dfs = [
        make_df(spark, "video_store", rows)
        for rows in ([], [{"id": "x", "channelId": "c"}])
    ]
    for offset, store_df in enumerate(store_dfs):
        stream = deliver(make_message(offset, video("ab"[offset])))
        new_videos_df = videos.announce_new_videos(stream, store_df, *locations)
    # If the first video had been recomputed, its known_channel would also be True.
    assert collect_rows(new_videos_df, "id", "known_channel") == [
        ("a", False),
        ("b", True),
    ]


def test_stream_reads_only_committed_appends(spark, folder, monkeypatch):
    log = FileLog(folder / "log")

    def read_new_batches():
        return [
            collect_rows(batch.rows, "value")
            for batch in iter_pending_batches(log.stream(), folder / "checkpoint")
        ]

    assert read_new_batches() == []
    log.append(make_log_df(spark, b"a"))
    fail_once(monkeypatch, CommitLog, "add")
    with pytest.raises(OSError):
        log.append(make_log_df(spark, b"b"))
    assert read_new_batches() == [[(b"a",)]]

    log.append(make_log_df(spark, b"b"))
    assert read_new_batches() == [[(b"b",)]]


def test_crash_recovery_does_not_double_count_messages(folder, deliver, crash):
    locations = folder / "sessions", folder / "checkpoint"
    with pytest.raises(OSError):
        videos.track_sessions(
            deliver(make_message(0, video("a")), make_message(1, video("a"), 90)),
            *locations,
        )
    sessions_df = videos.track_sessions(
        deliver(make_message(2, video("a"), 45)), *locations
    )
    assert collect_rows(sessions_df, "id", "messages") == [("a", 3)]


def test_ingestion_publishes_each_file_exactly_once_after_crash(folder, crash):
    log = FileLog(folder / "log")
    input_dir = folder / "pages"
    write_rows(
        (input_dir / "1.parquet").path, "chart_pages", [make_page(1, [video("a")])] * 2
    )
    with pytest.raises(OSError):
        ingest_arriving_pages(stream_chart_pages(input_dir), log, folder / "checkpoint")

    write_rows(
        (input_dir / "2.parquet").path,
        "chart_pages",
        [make_page(2, [video("b")], region="DE")],
    )
    ingest_arriving_pages(stream_chart_pages(input_dir), log, folder / "checkpoint")
    assert log.read().count() == 3


def test_file_with_old_modification_time_is_processed(folder, deliver):
    locations = folder / "versions", folder / "checkpoint"
    videos.record_versions(deliver(make_message(0, video("a", etag=None))), *locations)
    stream = deliver(
        make_message(1, video("a", etag=None)), make_message(2, video("b"))
    )
    os.utime(f"{folder.path}/inbox/1.parquet", (10**9, 10**9))
    assert collect_rows(videos.record_versions(stream, *locations), "id", "offset") == [
        ("a", 0),
        ("b", 2),
    ]


def test_delivery_lag_handles_late_messages_and_either_arrival_order(folder, deliver):
    input_dir = folder / "pages"

    def run_batch(batch_id, page, *messages):
        write_rows((input_dir / f"{batch_id}.parquet").path, "chart_pages", [page])
        streams = stream_chart_pages(input_dir), deliver(*messages)
        lags_df = windows.measure_delivery_lag(
            *streams, folder / "lags", folder / "checkpoint"
        )
        return {
            video_id: micros // 60_000_000
            for video_id, micros in collect_rows(lags_df, "id", "lag_micros")
        }

    initial_messages = [
        make_message(0, video("a"), 20),
        make_message(1, video("b"), 29),
    ]
    assert run_batch(1, make_page(1, [video("a")], -10), *initial_messages) == {"a": 30}
    assert run_batch(
        2, make_page(2, [video("b")], -1), make_message(2, video("a"), -5)
    ) == {"a": 5, "b": 30}


def test_day_partitions_without_new_data_are_not_rewritten(folder, deliver):
    locations = folder / "counts", folder / "checkpoint"
    windows.monitor_feed(deliver(make_message(0, video("a"))), *locations)
    first_day_parts = Table(locations[0]).parts
    counts_df = windows.monitor_feed(
        deliver(make_message(1, video("a"), 3 * 24 * 60)), *locations
    )
    assert (counts_df.count(), Table(locations[0]).parts[:1]) == (2, first_day_parts)
