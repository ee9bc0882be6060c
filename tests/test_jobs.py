"""Tests for batch job reports, outputs and failure recovery.

The corrupt messages are synthetic and the failures are injected.
"""

import json

import pytest

from chartstate.plans.ingest import IngestReport, ingest_pages
from chartstate.plans.log_upkeep import CompactionReport, LogArchive, compact_log
from chartstate.plans.migration import add_columns
from chartstate.plans.quarantine import ValidatedLog, SplitReport
from chartstate.plans.refresh import (
    ConstraintViolation,
    RefreshReport,
    refresh_from_offsets,
    refresh_full,
    refresh_range,
    refresh_strict,
)
from chartstate.plans.workflow import ingest_and_refresh
from chartstate.sources.datasets import video_log
from chartstate.sources.files import CommitLog
from chartstate.sources.log import FileLog
from chartstate.sources.pages import stream_chart_pages
from chartstate.sources.table import Table
from chartstate.sources.upserts import KeyedTable, open_target
from chartstate.spec import LOG_ORDER, VIDEOS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    fail_once,
    make_df,
    make_log_df,
    make_message,
    make_page,
    collect_rows,
    video,
    write_rows,
)

TRUNCATED_PAYLOAD = b'{"id": "a", "snippet": {"title": "\xff'


@pytest.fixture(params=["{}/videos", "sqlite:{}/videos.db"])
def target(request, spark, tmp_path):
    return open_target(spark, request.param.format(tmp_path))


def read_view_counts(target):
    return dict(collect_rows(target.read(), "id", "viewCount"))


def test_ingestion_publishes_top_n_items_per_page_in_order(spark, folder):
    page_rows = [
        make_page(1, [video("c"), video("a"), video("b")]),
        make_page(2, [video("x")], region="fr"),
        make_page(3, [video("y")], status=500),
        make_page(4, "<html>"),
        make_page(5, []),
    ]
    log = FileLog(folder)
    report = ingest_pages(make_df(spark, "chart_pages", page_rows), log, limit=2)

    assert report == IngestReport(pages=4, failed_pages=2, messages=2)
    published = [
        json.loads(row[-1]) for row in collect_rows(log.read(), *LOG_ORDER, "value")
    ]
    assert published == [video("c"), video("a")]


def test_ingestion_without_items_writes_nothing(spark, folder, tmp_path):
    pages = make_df(spark, "chart_pages", [make_page(1, None, status=None)])
    report = ingest_pages(pages, FileLog(folder))
    assert report == IngestReport(pages=1, failed_pages=1, messages=0)
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_ingestion_fails_when_log_is_not_writable(spark, folder, tmp_path):
    (tmp_path / "data").write_text("a file in the way")
    with pytest.raises(Exception, match="Mkdirs|directory"):
        ingest_pages(
            make_df(spark, "chart_pages", [make_page(1, [video("a")])]), FileLog(folder)
        )


def test_full_refresh_quarantines_invalid_messages_and_is_idempotent(
    spark, target, quarantine
):
    log = make_log_df(
        spark,
        video("a", 5),
        video("a", 3),
        TRUNCATED_PAYLOAD,
        TRUNCATED_PAYLOAD,
        video("a", 9, "e" * 256),
    )
    for _ in range(2):
        report = refresh_full(log, target, quarantine)
        assert report == RefreshReport(messages=5, refused=3, upserted=1)
        assert read_view_counts(target) == {"a": 3}
    quarantined = collect_rows(quarantine.read(), "offset", "violations", "value")
    assert [row[:2] for row in quarantined] == [
        (2, "corrupt"),
        (3, "corrupt"),
        (4, "long_etag"),
    ]
    assert quarantined[0][2] == TRUNCATED_PAYLOAD


def test_empty_log_only_creates_table(spark, table, quarantine):
    assert refresh_full(make_log_df(spark), table, quarantine) == RefreshReport()
    assert refresh_strict(make_log_df(spark), table) == RefreshReport()
    assert (table.version, table.read().count(), quarantine.exists()) == (1, 0, False)


def test_strict_refresh_reports_constraint_violations_and_loads_nothing(spark, target):
    refresh_strict(make_log_df(spark, video("a", 1, "e" * 256), video("a", 2)), target)
    assert read_view_counts(target) == {"a": 2}

    log = make_log_df(
        spark, video("a", 3), TRUNCATED_PAYLOAD, None, video("b", 1, "e" * 256)
    )
    with pytest.raises(
        ConstraintViolation, match=r"2 of 3 .* null_id \(1\), long_etag \(1\)"
    ):
        refresh_strict(log, target)
    assert read_view_counts(target) == {"a": 2}


def test_refresh_from_offsets_reads_each_message_once(
    spark, folder, target, quarantine
):
    payloads = [video("a", 1), video("b", 1), video("a", 2)]
    message_counts = [
        refresh_from_offsets(
            make_log_df(spark, *log), target, quarantine, CommitLog(folder / "o")
        ).messages
        for log in (payloads[:2], payloads, payloads)
    ]
    assert (message_counts, read_view_counts(target)) == ([2, 1, 0], {"a": 2, "b": 1})


@pytest.mark.parametrize("stop_at", ["publishing", "saving"])
def test_refresh_from_offsets_is_safe_to_retry_after_failure(
    spark, folder, table, quarantine, monkeypatch, stop_at
):
    log = make_log_df(spark, video("a", 1), TRUNCATED_PAYLOAD)
    offsets = CommitLog(folder / "offsets")
    fail_once(
        monkeypatch,
        *{"publishing": (table, "upsert"), "saving": (offsets, "add")}[stop_at],
    )
    with pytest.raises(OSError):
        refresh_from_offsets(log, table, quarantine, offsets)
    assert offsets.latest() == (0, {})

    refresh_from_offsets(log, table, quarantine, offsets)
    assert (read_view_counts(table), quarantine.read().count()) == ({"a": 1}, 1)

    version = table.version
    refresh_from_offsets(log, table, quarantine, offsets)
    assert (table.version, offsets.latest()) == (version, (1, {"positions": {"0": 1}}))


def test_range_refresh_never_writes_stale_values(spark, folder, target, quarantine):
    log = FileLog(folder / "log")
    log.replace(
        make_log_df(
            spark, video("b", 1), video("a", 5), TRUNCATED_PAYLOAD, video("a", 900)
        )
    )

    report = refresh_range(log, timestamp_at(1), timestamp_at(3), target, quarantine)
    assert (report, read_view_counts(target)) == (RefreshReport(2, 1, 1), {"a": 900})

    refresh_full(log.read(), target, quarantine)
    expected = collect_rows(target.read())
    refresh_range(log, timestamp_at(0), timestamp_at(3), target, quarantine)
    assert collect_rows(target.read()) == expected


def test_every_message_is_accepted_or_quarantined(spark, folder):
    validated_log = ValidatedLog(folder)
    report = validated_log.replace(
        make_log_df(spark, video("a"), None, video("a"), TRUNCATED_PAYLOAD)
    )
    assert report == SplitReport(accepted=2, refused=2)
    assert collect_rows(validated_log.records(), "offset", "id") == [(0, "a"), (2, "a")]
    assert collect_rows(validated_log.quarantine(), "offset", "value") == [
        (1, None),
        (3, TRUNCATED_PAYLOAD),
    ]


def test_new_columns_are_backfilled_once_and_preserved_on_refresh(
    spark, table, quarantine
):
    table.replace(make_df(spark, "video_store", [{"id": key} for key in "abcd"]))
    log = make_log_df(
        spark,
        video("a", tags=["x", 1.5, "", None, "x"], categoryId=7),
        video("b", tags=["old"], categoryId="1"),
        video("b", tags='["no array"]') | {"statistics": {"favoriteCount": " 3.9"}},
        video("c", tags=[{}]),
        video("unstored", tags=["y"]),
        TRUNCATED_PAYLOAD,
    )
    added_columns = add_columns(log, table, quarantine)
    version = table.version
    assert (add_columns(log, table, quarantine), table.version) == ([], version)
    refresh_full(make_log_df(spark, video("a", 9)), table, quarantine)

    assert table.read().columns == [
        *VIDEOS.columns,
        "favoriteCount",
        "categoryId",
        "tags",
    ]
    assert collect_rows(table.read(), "id", "viewCount", *added_columns) == [
        ("a", 9, None, "7", "x||x"),
        ("b", None, 3, None, None),
        ("c", None, None, None, ""),
        ("d", None, None, None, None),
    ]
    assert collect_rows(quarantine.read(), "offset") == [(5,)]


class TestWorkflow:
    @pytest.fixture
    def log(self, folder):
        return FileLog(folder / "log")

    @pytest.fixture
    def run(self, folder, log, table, quarantine):
        page_rows = [
            make_page(2, [video("a", 2)]),
            make_page(1, [video("a", 1)]),
            make_page(3, None, status=503),
        ]
        write_rows(f"{folder.path}/pages/1.parquet", "chart_pages", page_rows)
        pages = stream_chart_pages(folder / "pages")
        checkpoint = folder / "checkpoint"
        return lambda: ingest_and_refresh(
            pages, log, table, quarantine, checkpoint, retry_delay=0
        )

    def test_retries_each_task_without_duplicates(self, run, log, table, monkeypatch):
        fail_once(monkeypatch, log, "append")
        fail_once(monkeypatch, table, "upsert")
        report = run()
        assert report.ingest == IngestReport(pages=3, failed_pages=1, messages=2)
        assert (log.read().count(), read_view_counts(table)) == (2, {"a": 2})
        assert run().ingest == IngestReport()

    def test_refresh_runs_only_after_ingestion_succeeds(
        self, run, log, table, monkeypatch
    ):
        for _ in range(2):
            fail_once(monkeypatch, log, "append")
        with pytest.raises(OSError):
            run()
        assert not table.exists()
        assert run().refresh == RefreshReport(messages=2, upserted=1)


def test_archive_retains_expired_messages_and_partitions_late_arrivals_by_day(
    spark, folder
):
    minutes_per_day = 24 * 60
    rows = [
        make_message(0, video("a")),
        make_message(1, video("b"), minutes_per_day),
        make_message(2, TRUNCATED_PAYLOAD, minutes_per_day),
    ]
    rows.append(make_message(3, video("late"), 5))
    archive = LogArchive(folder)

    logs = [
        make_df(spark, "video_log", retained)
        for retained in (rows[:2], rows[1:], rows[1:])
    ]

    assert [archive.catch_up(log) for log in logs] == [2, 2, 0]
    day_by_video = {
        video_id: date.day
        for video_id, date in collect_rows(archive.records(), "id", "day")
    }
    assert (day_by_video, archive.records().count()) == (
        {"a": 30, "b": 31, "late": 30},
        3,
    )
    assert collect_rows(archive.refused(), "offset", "value") == [
        (2, TRUNCATED_PAYLOAD)
    ]


def test_compacted_log_replays_to_same_table(spark, folder, awkward_files):
    full_log = video_log(spark, awkward_files)
    compacted_log = FileLog(folder / "once")
    recompacted_log = FileLog(folder / "twice")

    report = compact_log(full_log, compacted_log)

    assert report.kept + report.dropped == full_log.count()
    assert set(collect_rows(compacted_log.read())) < set(collect_rows(full_log))
    assert compact_log(compacted_log.read(), recompacted_log) == CompactionReport(
        report.kept, dropped=0
    )
    tables = [KeyedTable(folder / name) for name in ("from-whole", "from-compacted")]
    for log, table in zip((full_log, compacted_log.read()), tables):
        refresh_full(log, table, Table(folder / "quarantine"))
    assert_same_rows(*(table.read() for table in tables))
