"""Validate sketches and iterative ratings against exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from chartstate.operators.graphs import connected_components, page_rank
from chartstate.reports import queries
from chartstate.reports.sketches import frequent_channels
from tests.support import run_reference_query, collect_rows, run_sql


def exact_page_rank(nodes, edges):
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transitions[index[target], index[source]] = 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    teleport = np.full(len(nodes), 0.15) / max(len(nodes), 1)
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions, teleport))
    )


def test_link_rank_matches_exact_page_rank_within_tolerance(spark, data_dir):
    videos = collect_rows(
        run_sql(data_dir, "FROM video_store"), "channelId", "description"
    )
    nodes = sorted({channel for channel, _ in videos} - {None})
    edges = {
        (channel, target)
        for channel, text in videos
        for target in re.findall(
            r"https://video\.example/channel/([A-Za-z0-9_-]+)", text or ""
        )
        if channel in nodes and target in nodes and target != channel
    }
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    scores = exact_page_rank(nodes, edges)

    actual = collect_rows(queries.channel_link_rank(spark, data_dir))

    assert actual == [
        (n, in_degree[n], out_degree[n], pytest.approx(scores[n], rel=1e-3))
        for n in nodes
    ]
    assert sum(row[-1] for row in actual) == pytest.approx(1 if nodes else 0)


def test_page_rank_of_a_dense_graph(spark, folder):
    nodes = list(range(12))
    edges = [
        (a, b) for a in range(10) for b in range(11) if a != b and (a * b) % 5 != 1
    ]
    scores = page_rank(
        spark.range(12).toDF("node"),
        spark.createDataFrame(edges, ["source", "target"]),
        folder,
    )
    assert dict(collect_rows(scores)) == pytest.approx(
        exact_page_rank(nodes, edges), rel=1e-3
    )


def test_connected_components_converges_quickly_on_long_chains(spark, folder):
    edges = (
        spark.range(2000)
        .filter("id != 1200")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    labels = dict(collect_rows(connected_components(edges, folder)))
    assert {labels[node] for node in range(1201)} == {labels[0]}
    assert {labels[node] for node in range(1201, 2001)} == {labels[2000]} != {labels[0]}
    assert len(folder.names()) < 40


def test_strength_ratings_match_linear_system_solution(spark, data_dir):
    matchups = collect_rows(run_reference_query(data_dir, "reports", "chart_duels"))
    ids = sorted({row[0] for row in matchups})
    index = {video_id: i for i, video_id in enumerate(ids)}
    pair_counts = np.zeros((len(ids), len(ids)))
    wins = np.zeros(len(ids))
    for video_id, opponent_id, pair_count, win_count in matchups:
        pair_counts[index[video_id], index[opponent_id]] = pair_count
        wins[index[video_id]] += win_count
    totals = pair_counts.sum(axis=1)
    ratings = np.linalg.solve(
        np.eye(len(ids)) - pair_counts / totals[:, None] / 2, wins / totals / 2
    )

    assert collect_rows(queries.global_chart_strength(spark, data_dir)) == [
        (video_id, totals[i], wins[i], pytest.approx(ratings[i], rel=1e-4))
        for video_id, i in index.items()
    ]


def test_approx_distinct_reach_is_within_five_percent(spark, data_dir):
    exact = collect_rows(
        run_reference_query(data_dir, "reports", "exact_distinct_reach")
    )
    assert collect_rows(queries.approx_distinct_reach(spark, data_dir)) == [
        (day, *(pytest.approx(count, rel=0.05, abs=2) for count in counts))
        for day, *counts in exact
    ]


@pytest.mark.parametrize("data_dir", ["large", "awkward", "empty"], indirect=True)
def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = collect_rows(
        run_reference_query(data_dir, "reports", "sorted_daily_counters")
    )
    estimates = collect_rows(queries.approx_counter_quantiles(spark, data_dir))

    assert [row[:3] for row in estimates] == [
        (day, name, len(v)) for day, name, v in exact
    ]
    for (_, _, n, *quantiles), (_, _, values) in zip(estimates, exact):
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * n + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * n <= max_rank + tolerance


@pytest.mark.parametrize("data_dir", ["large", "awkward", "empty"], indirect=True)
def test_frequent_channels_meet_error_bounds(spark, data_dir):
    exact = dict(
        collect_rows(run_reference_query(data_dir, "reports", "messages_per_channel"))
    )
    total = sum(exact.values())
    estimates = collect_rows(queries.approx_frequent_channels(spark, data_dir))

    assert {row[0] for row in estimates} >= {
        c for c in exact if exact[c] >= 0.005 * total
    }
    for channel, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact[channel] >= 0.004 * total
        assert abs(estimate - exact[channel]) <= 0.001 * total


def test_frequent_channels_when_cardinality_exceeds_sketch_capacity(spark):
    # "busy" has 1 in 150 messages and "quiet" has 1 in 300; the rest each have a unique channel.
    channel_expr = "CASE WHEN id % 150 = 0 THEN 'busy' WHEN id % 300 = 1 THEN 'quiet' ELSE 'c' || id END"
    log = spark.range(0, 150_000, numPartitions=3).selectExpr(
        "id AS offset",
        "0 AS partition",
        "timestamp_seconds(id) AS timestamp",
        f"to_json(struct('v' AS id, struct({channel_expr} AS channelId) AS snippet)) AS value",
    )
    assert collect_rows(frequent_channels(log)) == [
        ("busy", pytest.approx(1000, abs=150), 150_000)
    ]
