"""Test each exact report against hand-computed results, covering ties and boundary cases."""

from datetime import date

import pytest

from chartstate.functions.text import CHANNEL_URL
from chartstate.reports import queries
from tests.support import (
    timestamp_at,
    make_message,
    make_page,
    collect_rows,
    video,
    write_dataset,
)

HOUR, DAY = 60, 24 * 60
SUNDAY = date(2025, 3, 30)
MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)


def naive_utc_at(minutes):
    return timestamp_at(minutes).replace(tzinfo=None)


def records(columns, *rows):
    """Build records in load order from (minutes, *values) tuples for the given columns."""
    return [
        {
            "record_id": record_id,
            "observed_at": timestamp_at(minutes),
            **dict(zip(columns.split(), values)),
        }
        for record_id, (minutes, *values) in enumerate(rows, 1)
    ]


def store(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def log(*values):
    return [make_message(offset, value, offset) for offset, value in enumerate(values)]


def make_chart_page(page_id, video_ids, minutes=0, **kwargs):
    return make_page(page_id, list(map(video, video_ids)), minutes, **kwargs)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: collect_rows(
        query(spark, write_dataset(tmp_path, **tables))
    )


def test_record_constraints(report):
    rows = records(
        "id etag", (0, "a", "é" * 255 + " "), (0, "a", "e" * 256), (0, None), (0, None)
    )
    assert report(queries.check_record_constraints, video_records=rows) == [
        (1, "duplicate_id", "a", 2),
        (2, "long_etag", "a", 1),
        (3, "null_id", None, 2),
    ]


def test_change_feed(report):
    stored = store(
        "id etag title viewCount likeCount", ("a", "e", "t", 1), ("b", "e", "T", 9, 4)
    )
    messages = log(*map(video, "abc"))
    assert report(
        queries.merge_change_feed, video_store=stored, video_log=messages
    ) == [
        ("a", "no_change", "", "", 1, 1),
        ("b", "update", "title,viewCount,likeCount", "likeCount", 9, 1),
        ("c", "insert", "", "", None, 1),
    ]


def test_insert_only_column_drift(report):
    rows = [
        ("a", "video", "c", None, naive_utc_at(0)),
        ("b", "video", "c", "name", naive_utc_at(0)),
    ]
    stored = store("id kind channelId channelTitle publishedAt", *rows)
    messages = log(video("a", publishedAt="2025-03-30T02:00:00+02:00"), video("b"))
    assert report(
        queries.kept_column_drift, video_store=stored, video_log=messages
    ) == [
        ("a", "channelTitle", None, "name"),
        ("b", "publishedAt", "2025-03-30 00:00:00.000000", None),
    ]


def test_stored_video_reconciliation(report):
    rows = records("id viewCount", (0, "same", 1), (0, "stale", 2), (0, "lost", 1))
    stored = store("id viewCount", ("same", 1), ("stale", 1), ("stray", 1))
    actual = report(
        queries.reconcile_stored_videos, video_records=rows, video_store=stored
    )
    assert [row[0] for row in actual] == ["lost", "stale", "stray"]


def test_etag_conflicts(report):
    messages = log(
        video("a", 1), video("a", None), video("a", 3, etag="f"), video("b"), video("b")
    )
    actual = report(queries.etag_conflicts, video_log=messages)
    assert actual == [("a", "e", "viewCount", 2, naive_utc_at(0), naive_utc_at(1))]


def test_schema_drift(report):
    messages = log(
        {"id": "1.5", "snippet": {"Tags": "[]"}},
        b'{"id": 1.50}',
        b'{"id": 1',
        {"id": 2},
    )
    assert report(queries.payload_schema_drift, video_log=messages) == [
        ("id", "number", True, 2, naive_utc_at(1), naive_utc_at(3)),
        ("id", "string", True, 1, naive_utc_at(0), naive_utc_at(0)),
        ("snippet", "object", True, 1, naive_utc_at(0), naive_utc_at(0)),
        ("snippet.Tags", "string", False, 1, naive_utc_at(0), naive_utc_at(0)),
    ]


def test_field_quality(report):
    invalid_video = video("a", -1, publishedAt="2025-02-30")
    messages = log(invalid_video, video("a", ""), video("a", None), video(None))
    assert report(queries.field_quality_by_day, video_log=messages) == [
        (SUNDAY, "commentCount", 3, 3, 0, 0),
        (SUNDAY, "likeCount", 3, 3, 0, 0),
        (SUNDAY, "publishedAt", 3, 2, 1, 0),
        (SUNDAY, "viewCount", 3, 1, 1, 1),
    ]


def test_counter_regressions(report):
    observations = [(5, "a", 4), (5, "a", None), (9, "a", 1), (0, "a", 5), (9, "a", 1)]
    rows = records("id viewCount", *observations)
    assert report(queries.counter_regressions, video_records=rows * 2) == [
        (1, "viewCount", "a", naive_utc_at(5), "fell", 5, 4),
        (2, "viewCount", "a", naive_utc_at(5), "erased", 4, None),
    ]


def test_poll_outcomes(report):
    polls = [make_chart_page(1, "abcdefghijk", status=399)] * 2 + [
        make_chart_page(2, "a", status=400),
        make_page(3, "[]"),
    ]
    polls += [make_page(4, None, DAY - 1, status=None), make_chart_page(5, "", DAY)]
    assert report(queries.poll_outcome_counts, chart_pages=polls) == [
        ("FR", SUNDAY, 4, 1, 1, 1, 0, 1, 11, 10),
        ("FR", MONDAY, 1, 0, 0, 0, 1, 0, 0, 0),
    ]


def test_page_limit_coverage(report):
    polls = [make_chart_page(1, "abc"), make_chart_page(2, "bad")]
    assert report(queries.page_limit_coverage, chart_pages=polls) == [
        ("FR", 1, 2, 2, 0.5),
        ("FR", 2, 4, 2, 0.5),
        ("FR", 3, 6, 4, 1.0),
    ]


def test_missed_polls(report):
    polls = [
        make_chart_page(1, "a", 0, status=500),
        make_chart_page(2, "a", 29),
        make_chart_page(3, "a", 90),
        make_chart_page(4, "", 120),
    ]
    assert report(queries.missed_poll_gaps, chart_pages=polls) == [
        (1, naive_utc_at(30), naive_utc_at(90), 2, 0),
        (1, naive_utc_at(120), naive_utc_at(150), 1, 1),
    ]


def test_undelivered_items(report):
    items = [*map(video, "abcd"), video("e", etag=None), video("f", etag=None)]
    deliveries = zip([*items[:5], video("f")], [10, 40, 9, 41, 10, 10])
    messages = [
        make_message(offset, *delivery) for offset, delivery in enumerate(deliveries)
    ]
    polls = [make_page(1, items, 10)]
    actual = report(
        queries.undelivered_chart_items, chart_pages=polls, video_log=messages
    )
    assert [(row[1], row[4]) for row in actual] == [(3, "c"), (4, "d"), (6, "f")]


def test_partition_audit(report):
    rows = [(5, b"x", 9), (6, b"x", 9), (9, None, 2), (10, None, 2), (12, b"x", 8)]
    actual = report(
        queries.log_partition_audit, video_log=[make_message(*row) for row in rows]
    )
    assert actual == [(0, 5, 5, 12, 3, 2, 3, 420_000_000, 1)]


def test_text_history(report):
    observations = [
        (0, "a", "x"),
        (1, "a", None),
        (2, "a", "x"),
        (3, "a", "X"),
        (3, "a", "x"),
    ]
    rows = records("id title", *observations)
    assert report(queries.video_text_history, video_records=rows * 2) == [
        ("a", 1, "x", None, naive_utc_at(0), naive_utc_at(3), 2),
        ("a", 2, "X", None, naive_utc_at(3), naive_utc_at(3), 1),
        ("a", 3, "x", None, naive_utc_at(3), None, 1),
    ]


def test_daily_snapshots(report):
    rows = records(
        "id viewCount", (2 * DAY, "b", 7), (DAY - 1, "a", 1), (DAY - 1, "a", None)
    )
    actual = report(queries.daily_video_snapshots, video_records=rows)
    assert [(*row[:2], row[4], row[8]) for row in actual] == [
        (SUNDAY, "a", None, True),
        (MONDAY, "a", None, False),
        (TUESDAY, "a", None, False),
        (TUESDAY, "b", 7, True),
    ]


def test_top_gainers(report):
    observations = [
        (0, "b", 5),
        (0, "a", 9),
        (DAY, "a", 4),
        (2 * DAY, "b", 8),
        (1, "b", -1),
    ]
    rows = records("id viewCount", *observations)
    assert report(queries.daily_top_gainers, video_records=rows) == [
        (SUNDAY, 1, "a", 9, 9, 0, 1),
        (SUNDAY, 2, "b", 5, 5, 0, 1),
        (MONDAY, 1, "a", 9, 4, -5, 1),
        (TUESDAY, 1, "b", 8, 8, 0, 1),
    ]


def test_hourly_series(report):
    observations = [
        (30, "a", 1),
        (30, "a", 100),
        (120, "a", 10),
        (1, "b", 1),
        (59, "b", 2),
    ]
    rows = records("id viewCount", *observations)
    assert report(queries.hourly_view_series, video_records=rows) == [
        ("a", naive_utc_at(60), pytest.approx(70), 5_400),
        ("a", naive_utc_at(120), 10, 0),
    ]


def test_views_at_age(report):
    observations = [
        (6 * HOUR, "a", 1),
        (18 * HOUR, "a", 2, naive_utc_at(0)),
        (66 * HOUR - 1, "a", 3, naive_utc_at(5)),
    ]
    rows = records("id viewCount publishedAt", *observations)
    assert report(queries.views_at_age, video_records=rows) == [
        ("a", 6, naive_utc_at(6 * HOUR), 1, None),
        ("a", 24, naive_utc_at(18 * HOUR), 2, None),
        ("a", 72, None, None, None),
    ]


def test_velocity_spikes(report):
    views = [0, 10, 20, 30, 40, 50, 100, 151]
    rows = records(
        "id viewCount", *((n * HOUR + 1, "a", count) for n, count in enumerate(views))
    )
    actual = report(queries.view_velocity_spikes, video_records=rows)
    assert [row[3:] for row in actual] == [(10, None, False)] * 5 + [
        (50, 10, False),
        (51, 10, True),
    ]


def test_engagement_ranks(report):
    counts = [
        ("a", 10, 1),
        ("b", 20, 2),
        ("c", 99, 0),
        ("d", 50, -1),
        ("e", 100, 5),
        ("f", 0, 0),
    ]
    stored = store("id viewCount likeCount", *counts)
    actual = report(queries.video_engagement_ranks, video_store=stored)
    assert [(*row[:3], row[4]) for row in actual] == [
        ("a", 2, 0.1, 1),
        ("b", 2, 0.1, 1),
        ("c", 2, 0, 1 / 3),
        ("d", 2, None, None),
        ("e", 3, 0.05, 1),
    ]


def test_publish_times_across_dst_start(report):
    rows = [
        ("a", naive_utc_at(59), -1),
        ("b", naive_utc_at(60), 1, "c"),
        ("c", naive_utc_at(119), 4, "c"),
        ("d", None, 9),
    ]
    stored = store("id publishedAt viewCount channelId", *rows)
    assert report(queries.publish_time_profile, video_store=stored) == [
        (7, 1, 1, 0, None, 1 / 3),
        (7, 3, 2, 1, 2.5, 2 / 3),
    ]


def test_channel_table(report):
    channel_titles = zip("aabb", [None, "x", "X", None])
    messages = log(
        *(video(video_id, channelTitle=title) for video_id, title in channel_titles)
    )
    actual = report(queries.build_channel_table, video_log=messages)
    assert actual == [("c", "x", "X", 2, 2, naive_utc_at(0), naive_utc_at(3))]


def test_channel_leaderboard(report):
    rows = [
        ("b", "x", 2, "named"),
        ("a", "x", 2),
        ("c", "y", 4),
        ("d", "z", -1),
        ("e", None, 9),
    ]
    stored = store("id channelId viewCount channelTitle", *rows)
    assert report(queries.channel_leaderboard, video_store=stored) == [
        ("x", None, 2, 4, 0, 0, "a", 1, 0.5),
        ("y", None, 1, 4, 0, 0, "c", 1, 0.5),
        ("z", None, 1, 0, 0, 0, "d", 3, 0),
    ]


def test_channel_networks(report):
    links = [("c", "b"), ("a", "b"), ("b", "b"), ("b", "nobody"), ("d", "A")]
    rows = (
        (str(n), source, CHANNEL_URL + target)
        for n, (source, target) in enumerate(links)
    )
    actual = report(
        queries.channel_networks, video_store=store("id channelId description", *rows)
    )
    assert actual == [
        ("a", "a", 3, 4),
        ("b", "a", 3, 4),
        ("c", "a", 3, 4),
        ("d", "d", 1, 1),
    ]


def test_rising_hashtags(report):
    titles = [(0, "a", "#gone"), (1, "a", "#Z #z #same")]
    titles += [(DAY, "a", "#z #new #same"), (DAY, "b", "#z")]
    assert report(
        queries.rising_hashtags, video_records=records("id title", *titles)
    ) == [
        (SUNDAY, 1, "same", 1, 0, 1),
        (SUNDAY, 2, "z", 1, 0, 1),
        (MONDAY, 1, "z", 2, 1, 1),
        (MONDAY, 2, "new", 1, 0, 1),
    ]


def test_tag_pairs(report):
    tag_lists = [["x", "z"], [" X", "y", "x"], ["x", "y", "z", 1], ["x"], ["w"], [""]]
    messages = log(
        *(video(video_id, tags=tags) for video_id, tags in zip("aabcde", tag_lists))
    )
    assert report(queries.tag_pairs, video_log=messages) == [
        ("x", "y", 2, 3, 2, pytest.approx(4 / 3))
    ]


def test_chart_stays(report):
    polls = [
        make_chart_page(1, "ba"),
        make_chart_page(2, ""),
        make_chart_page(3, "aa"),
        make_chart_page(4, [None], 30),
        make_chart_page(5, "a", 60),
    ]
    assert report(queries.chart_stays, chart_pages=polls * 2) == [
        (1, "a", 1, naive_utc_at(0), naive_utc_at(0), 2, 1, False),
        (1, "a", 2, naive_utc_at(60), naive_utc_at(60), 1, 1, True),
        (1, "b", 1, naive_utc_at(0), naive_utc_at(0), 1, 1, False),
    ]


def test_rank_moves(report):
    polls = [
        make_chart_page(3, "abcd"),
        make_chart_page(2, "x", 30, status=500),
        make_chart_page(1, "baace", 60),
    ]
    assert [
        (row[1], *row[4:])
        for row in report(queries.chart_rank_moves, chart_pages=polls)
    ] == [
        ("a", 2, 1, "down"),
        ("b", 1, 2, "up"),
        ("c", 4, 3, "down"),
        ("d", None, 4, "left"),
        ("e", 5, None, "entered"),
    ]


def test_region_overlap(report):
    polls = [
        make_chart_page(1, "a"),
        make_chart_page(2, "b", region="fr"),
        make_chart_page(3, "b", region="DE"),
    ]
    polls += [
        make_chart_page(4, "c", region="JP"),
        make_chart_page(5, "a", DAY, region="DE"),
    ]
    assert report(queries.region_overlap, chart_pages=polls) == [
        (SUNDAY, "DE", "FR", 1, 2, 1, 0.5),
        (SUNDAY, "DE", "JP", 1, 1, 0, 0),
        (SUNDAY, "FR", "JP", 2, 1, 0, 0),
    ]


def test_region_spread(report):
    polls = [
        make_chart_page(1, "a"),
        make_chart_page(2, [None, "a"], region="de"),
        make_chart_page(3, "a", 9, chart_id=2),
    ]
    polls += [make_chart_page(4, "a", 0.999, region="AT")]
    assert report(queries.video_region_spread, chart_pages=polls) == [
        ("a", "AT", naive_utc_at(0.999), 1, 1, 3, "DE", 59),
        ("a", "DE", naive_utc_at(0), 2, 1, 1, "DE", 0),
        ("a", "FR", naive_utc_at(0), 1, 2, 2, "DE", 0),
    ]


def test_time_to_chart(report):
    publish_times = {
        "a": "2025-03-29",
        "b": "2025-03-28T14:00Z",
        "c": "2025-03-30T00:01Z",
        "d": None,
    }
    polls = [
        make_page(
            1,
            [
                video(video_id, publishedAt=time)
                for video_id, time in publish_times.items()
            ],
        )
    ]
    actual = report(queries.time_to_chart, chart_pages=polls)
    assert actual == [("FR", 4, 2, 1, 29, pytest.approx(33))]


def test_category_shares(report):
    items = [video("a", categoryId="1"), video("b", categoryId="01")]
    polls = [make_page(1, items), make_page(2, items[:1], DAY)]
    categories = [{"category_id": "1", "category_name": "M"}]
    assert report(
        queries.category_share_rollup, chart_pages=polls, video_categories=categories
    ) == [
        ("all", None, None, "M", 2, 1, 2, 2 / 3),
        ("all", None, None, "unknown", 1, 1, 0, 1 / 3),
        ("region", "FR", None, "M", 2, 1, 2, 2 / 3),
        ("region", "FR", None, "unknown", 1, 1, 0, 1 / 3),
        ("region_day", "FR", SUNDAY, "M", 1, 1, 1, 0.5),
        ("region_day", "FR", SUNDAY, "unknown", 1, 1, 0, 0.5),
        ("region_day", "FR", MONDAY, "M", 1, 1, 1, 1),
    ]
