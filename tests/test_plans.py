"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from chartstate.operators.messages import get_latest_messages, triage_messages
from chartstate.operators.offsets import PUSHED_BANDS, within_ranges
from chartstate.operators.pages import classify_pages, explode_items, select_regions
from chartstate.operators.skew import repeated_lookup_join
from chartstate.plans import queries as plans
from chartstate.reports import queries as reports
from chartstate.reports import views
from chartstate.sources.datasets import chart_pages, video_log


@pytest.fixture
def plan_of(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        with redirect_stdout(StringIO()) as stdout:
            df.explain()
        return stdout.getvalue()

    return explain


@pytest.fixture
def log(spark, sample_dir):
    return video_log(spark, sample_dir)


def test_filters_do_not_duplicate_json_parsing(plan_of, log):
    plan = plan_of(
        triage_messages(log).filter("valid AND viewCount > 0 AND title != ''")
    )
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 0)


def test_deduplication_uses_partial_aggregation_before_single_shuffle(plan_of, log):
    plan = plan_of(get_latest_messages(log, ["viewCount"]))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max_by")
    assert "description" not in plan


def test_ingestion_pushes_down_filter_and_does_not_shuffle(plan_of, spark, sample_dir):
    pages_df = chart_pages(spark, sample_dir)
    plan = plan_of(explode_items(classify_pages(select_regions(pages_df))))
    assert "EqualTo(region,FR)" in plan
    assert "Exchange" not in plan


def test_offset_ranges_are_pushed_down_to_scan(plan_of, log):
    assert "GreaterThanOrEqual(offset,5)" in plan_of(
        within_ranges(log, {0: (5, 9), 1: (0, 3)})
    )


def test_pushed_filter_size_is_bounded_for_many_partitions(plan_of, log):
    plan = plan_of(within_ranges(log, {p: (p, p + 9) for p in range(2000)}))
    assert plan.count("GreaterThanOrEqual(offset") == PUSHED_BANDS
    assert "BroadcastHashJoin" in plan
    assert "element_at" not in plan


def test_parse_video_messages_parses_once_without_shuffle(plan_of, spark, sample_dir):
    plan = plan_of(plans.parse_video_messages(spark, sample_dir))
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 0)


def test_chart_stays_uses_two_shuffles(plan_of, spark, sample_dir):
    assert plan_of(reports.chart_stays(spark, sample_dir)).count("Exchange") == 2


def test_undelivered_chart_items_uses_salted_join(plan_of, spark, sample_dir):
    plan = plan_of(reports.undelivered_chart_items(spark, sample_dir))
    assert re.search(r"Join \[version#\d+, slot#\d+L, _salt#", plan)


def test_quarantine_bad_messages_writes_parquet_once(spark, sample_dir, monkeypatch):
    writes = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: writes.append(original_parquet(*args, **kwargs)),
    )
    plans.quarantine_bad_messages(spark, sample_dir)
    assert len(writes) == 1


def test_daily_top_gainers_limits_before_shuffle_and_prunes_text_columns(
    plan_of, spark, sample_dir, monkeypatch
):
    assert "BroadcastHashJoin" in plan_of(reports.daily_top_gainers(spark, sample_dir))
    monkeypatch.setattr(views, "materialize", lambda df: df)
    plan = plan_of(reports.daily_top_gainers(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(day.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "title" not in plan


def test_repeated_lookup_join_reuses_cached_salted_input(plan_of, spark, as_if_large):
    with repeated_lookup_join(
        spark.range(50).selectExpr("id % 2 AS id"), ["id"]
    ) as join:
        assert "InMemoryTableScan" in plan_of(join(spark.range(2)))


@pytest.mark.parametrize(
    "query",
    [
        plans.parse_video_messages,
        plans.latest_record_per_video,
        reports.merge_change_feed,
        reports.payload_schema_drift,
        reports.counter_regressions,
        reports.undelivered_chart_items,
        reports.log_partition_audit,
        reports.hourly_view_series,
        reports.channel_leaderboard,
        reports.tag_pairs,
        reports.chart_stays,
        reports.region_overlap,
        reports.category_share_rollup,
    ],
)
def test_no_cross_join_global_window_or_python_stage(plan_of, spark, sample_dir, query):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plan)
    assert not re.search(r"Window \[.*\], \[\]", plan)
