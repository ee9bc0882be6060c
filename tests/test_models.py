"""Tests for model output rows and labels against reference SQL, and quality on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from chartstate.models import (
    categories,
    launches,
    next_regions,
    profiles,
    queries,
    topics,
)
from chartstate.sources import datasets
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_df,
    make_page,
    collect_rows,
    run_sql,
    video,
)

with_edge_case_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward", "empty"], indirect=True
)


def launch_outcomes(data_dir):
    return (
        run_reference_query(data_dir, "models", "launch_outcomes")
        .sort_by("id")
        .to_pylist()
    )


def check_forecast_rows(rows, data_dir):
    columns = ("id", "is_test", "start_views", "actual_views")
    expected = [
        row for row in launch_outcomes(data_dir) if row["actual_views"] is not None
    ]
    assert [row[:4] for row in rows] == [
        tuple(row[name] for name in columns) for row in expected
    ]
    assert all(0 <= row[4] < np.inf for row in rows)


def check_lasting_rows(rows, data_dir):
    expected = [row for row in launch_outcomes(data_dir) if row["watched"]]
    assert [row[:3] for row in rows] == [
        (r["id"], r["is_test"], r["lasting"]) for r in expected
    ]
    assert all(0 <= row[3] <= 1 for row in rows)


def check_category_rows(rows, data_dir):
    assert [row[:3] for row in rows] == collect_rows(
        run_reference_query(data_dir, "models", "category_splits")
    )
    assert {row[3] for row in rows} <= (
        {row[2] for row in rows if row[1] == "train"} or {None}
    )


def check_and_count_region_hits(rows, data_dir):
    """Validate region predictions; return (model hits, popularity baseline hits, holdout size)."""
    regions_by_video = defaultdict(list)
    predictions = defaultdict(list)
    region_spread = run_reference_query(data_dir, "reports", "video_region_spread")
    for video_id, _, region in collect_rows(region_spread, "id", "arrival", "region"):
        regions_by_video[video_id].append(region)
    held_out = {
        key: history.pop()
        for key, history in regions_by_video.items()
        if len(history) >= 3
    }
    for video_id, rank, region, held_out_region in rows:
        predictions[video_id].append(region)
        assert (rank, held_out_region) == (
            len(predictions[video_id]),
            held_out.get(video_id),
        )

    video_counts = Counter(
        region for history in regions_by_video.values() for region in history
    )
    regions_by_popularity = sorted(
        video_counts, key=lambda region: (-video_counts[region], region)
    )
    model_hits = baseline_hits = 0
    for video_id, history in regions_by_video.items():
        candidates = [
            region for region in regions_by_popularity if region not in history
        ]
        assert len(set(predictions[video_id]) & set(candidates)) == len(
            predictions[video_id]
        )
        assert len(predictions[video_id]) == min(3, len(candidates))
        model_hits += held_out.get(video_id) in predictions[video_id]
        baseline_hits += held_out.get(video_id) in candidates[:3]
    return model_hits, baseline_hits, len(held_out)


def test_forecast_beats_median_growth_baseline(spark, folder, large_dir):
    result = launches.forecast_views(
        datasets.video_records(spark, large_dir), folder / "model"
    )
    rows = collect_rows(result.rows)
    check_forecast_rows(rows, large_dir)

    test_mask = np.array([row[1] for row in rows])
    start, actual, predicted = np.log1p([row[2:] for row in rows]).T
    test_mae = np.abs(predicted - actual)[test_mask].mean()
    baseline_mae = np.abs(start + np.median((actual - start)[~test_mask]) - actual)[
        test_mask
    ].mean()
    assert test_mae <= 0.9 * baseline_mae
    assert result.metrics == pytest.approx(
        {"test_error": test_mae, "baseline_error": baseline_mae}, 0.01
    )
    assert PipelineModel.load((folder / "model").path).stages


def test_lasting_video_classifier_meets_auc_threshold(spark, folder, large_dir):
    result = launches.predict_lasting(
        datasets.video_records(spark, large_dir), folder / "model"
    )
    rows = collect_rows(result.rows)
    check_lasting_rows(rows, large_dir)

    positive_scores, negative_scores = (
        [r[3] for r in rows if r[1] and r[2] is label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.65
    assert result.metrics["test_auc"] == pytest.approx(auc, abs=0.01)


def test_category_classifier_meets_accuracy_threshold(spark, folder, large_dir):
    result = categories.classify_categories(
        datasets.video_log(spark, large_dir), folder / "model"
    )
    rows = collect_rows(result.rows)
    check_category_rows(rows, large_dir)

    accuracy = np.mean([row[2] == row[3] for row in rows if row[1] == "test"])
    assert accuracy >= 0.7
    assert result.metrics["test_accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("data_dir", ["sample", "large"], indirect=True)
def test_profile_clusters_are_compact_and_converged(spark, folder, data_dir):
    result = profiles.cluster_profiles(
        datasets.video_store(spark, data_dir), folder / "model"
    )
    rows = collect_rows(result.rows)
    points, clusters = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    within_cluster_share = (
        squared_distances[np.arange(len(rows)), clusters].sum() / (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert within_cluster_share <= 0.45
    assert result.metrics["within_cluster_share"] == pytest.approx(
        within_cluster_share, abs=0.01
    )


def test_next_region_hit_rate_matches_or_beats_popularity_baseline(spark, large_dir):
    result = next_regions.predict_next_regions(datasets.chart_pages(spark, large_dir))
    model_hits, baseline_hits, holdout_size = check_and_count_region_hits(
        collect_rows(result.rows), large_dir
    )
    assert model_hits >= baseline_hits
    expected_metrics = {
        "hit_rate": model_hits / holdout_size,
        "baseline_hit_rate": baseline_hits / holdout_size,
    }
    assert result.metrics == pytest.approx(expected_metrics)


def test_held_out_regions_do_not_leak_into_predictions(spark):
    def predict_with_holdout(held_out_region):
        regions_by_video = {
            "a": ["FR", "DE", held_out_region],
            "b": ["FR", "IT"],
            "c": ["ES", "JP"],
        }
        arrivals = [
            (key, n, region)
            for key in regions_by_video
            for n, region in enumerate(regions_by_video[key])
        ]
        pages = [
            make_page(i, [video(key)], n, region=r)
            for i, (key, n, r) in enumerate(arrivals)
        ]
        result = next_regions.predict_next_regions(make_df(spark, "chart_pages", pages))
        return collect_rows(result.rows, "id", "place", "region")

    assert predict_with_holdout("JP") == predict_with_holdout("BR")


def test_unsupervised_topics_meet_category_purity_threshold(spark, large_dir):
    category_by_video = dict(
        collect_rows(
            run_reference_query(large_dir, "models", "category_splits"),
            "id",
            "category_id",
        )
    )
    dominant_topics_df = queries.discover_video_topics(spark, large_dir).filter(
        "leading"
    )
    category_counts = defaultdict(Counter)
    for video_id, topic in collect_rows(dominant_topics_df, "id", "topic"):
        if category_by_video.get(video_id):
            category_counts[topic][category_by_video[video_id]] += 1
    majority_count = sum(max(counts.values()) for counts in category_counts.values())
    assert (
        majority_count / sum(counts.total() for counts in category_counts.values())
        >= 0.6
    )


@pytest.mark.parametrize("seed", range(1, 11))
def test_videos_with_same_vocabulary_share_a_topic(spark, folder, seed):
    vocabularies = [
        [f"{letter}word{number}" for number in range(40)] for letter in "ab"
    ]
    rng = np.random.default_rng(seed)
    titles = {
        f"{n % 2}-{n}": " ".join(rng.choice(vocabularies[n % 2], 5)) for n in range(100)
    }
    records = [{"id": key, "title": title} for key, title in titles.items()] + [
        {"id": "wordless"}
    ]

    result = topics.discover_topics(
        make_df(spark, "video_store", records), folder / "model", topics=2
    )

    rows = collect_rows(result.rows)
    assert np.reshape([row[2] for row in rows], (-1, 2)).sum(axis=1) == pytest.approx(
        [1] * 101
    )
    dominant_topic_counts = Counter((row[0][0], row[4][0]) for row in rows if row[3])
    assert dominant_topic_counts["0", "a"] + dominant_topic_counts["1", "b"] >= 85


def test_rare_hashtag_does_not_distort_topics(spark, folder):
    vocabularies = [
        ("goal", "match", "league", "striker"),
        ("flour", "oven", "dough", "butter"),
    ]
    rng = np.random.default_rng(1)
    titles = [
        " ".join(rng.choice(vocabularies[n % 2], 3)) + " #promo" * (n < 2)
        for n in range(100)
    ]
    store_df = make_df(
        spark, "video_store", [{"id": str(n), "title": t} for n, t in enumerate(titles)]
    )

    dominant_topics_df = topics.discover_topics(
        store_df, folder / "model", topics=2
    ).rows.filter("leading")

    actual = collect_rows(dominant_topics_df, "id", "topic_words")
    assert len(actual) == 100
    assert all(
        set(words.split()[:4]) == set(vocabularies[int(key) % 2])
        for key, words in actual
    )


def test_topics_are_independent_of_partitioning(spark, folder, sample_dir):
    store_df = datasets.video_store(spark, sample_dir)
    results = [
        topics.discover_topics(store_df.repartition(n), folder / str(n)).rows
        for n in (1, 8)
    ]
    assert_same_rows(*results)


@with_edge_case_datasets
def test_predictive_models_handle_edge_cases(spark, data_dir):
    check_forecast_rows(
        collect_rows(queries.forecast_next_day_views(spark, data_dir)), data_dir
    )
    check_lasting_rows(
        collect_rows(queries.predict_lasting_videos(spark, data_dir)), data_dir
    )
    check_category_rows(
        collect_rows(queries.classify_video_category(spark, data_dir)), data_dir
    )
    check_and_count_region_hits(
        collect_rows(queries.predict_next_regions(spark, data_dir)), data_dir
    )


@with_edge_case_datasets
def test_unsupervised_models_handle_edge_cases(spark, data_dir):
    valid_counts_sql = (
        "FROM video_store WHERE viewCount > 0 AND likeCount >= 0 AND commentCount >= 0"
    )
    clusters_df = queries.cluster_video_profiles(spark, data_dir)
    assert collect_rows(clusters_df, "id") == collect_rows(
        run_sql(data_dir, valid_counts_sql), "id"
    )
    topics_df = queries.discover_video_topics(spark, data_dir).filter("topic = 0")
    assert collect_rows(topics_df, "id") == collect_rows(
        run_sql(data_dir, "FROM video_store"), "id"
    )
