"""Tests for the quality classifier, using synthetic high- and low-quality text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from chartstate.llm import quality, queries
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_table_rows,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, label int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:7] * 60,
]


def example(number):
    text = generate_text(number, 40 + number % 50)
    return (text, 1) if number % 2 else (TEXT_CORRUPTIONS[number % 3](text), 0)


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(120)))
    return make_documents_df(spark, texts), table(
        spark, LABEL_SCHEMA, enumerate(labels)
    )


@pytest.fixture(scope="module")
def model(training):
    return quality.fit_quality_model(*training)


def test_document_statistics_match_hand_computed_values():
    stats = quality.document_statistics(
        pa.array(["", "Ab cd, Ab cd.\n#42 ÉÉÉÉ", "日本語"])
    )
    assert not stats[0].any()
    assert dict(zip(quality.STATISTICS, stats[1])) == pytest.approx(
        {
            "log_length": np.log(23),
            "capital_share": 6 / 72,
            "digit_share": 2 / 72,
            "prose_mark_share": 2 / 72,
            "symbol_share": 1 / 72,
            "log_word_length": np.log1p(14 / 6),
            "short_word_share": 5 / 16,
            "top_word_share": 1 / 16,
            "repeated_word_share": 2 / 16,
            "repeated_pair_share": 1 / 16,
            "log_line_words": np.log(4),
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, values = quality.fit_isotonic_regression(
        [(0.1, 2, 0), (0.2, 1, 1), (0.3, 3, 1), (0.9, 2, 2)]
    )
    assert dict(zip(knots, values)) == {0.1: 0, 0.2: 0.5, 0.3: 0.5, 0.9: 1}


def test_distributed_fit_matches_closed_form_ridge_solution(training):
    fitted_model = quality.fit_quality_model(
        training[0].repartition(7), training[1], ridge=0.5
    )
    texts, labels = zip(*map(example, range(120)))
    features = fitted_model.features(quality.document_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(features.shape[1]), features.T @ labels
    )
    assert fitted_model.weights == pytest.approx(expected, abs=1e-8)


def test_classifies_unseen_texts_without_shuffle(spark, model):
    texts, labels = zip(*map(example, range(500, 560)))
    filtered = model.keep(make_documents_df(spark, texts), 0.7)
    assert collect_rows(filtered, "doc_id") == [
        (doc_id,) for doc_id in np.flatnonzero(labels)
    ]
    assert "Exchange" not in get_executed_plan(filtered)


def test_scores_all_edge_case_rows(spark, model):
    noisy_suffix_text = generate_text(1) + " $$$" * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (4, noisy_suffix_text),
    ]
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "score label statistics"
    )

    scored = model.score(docs)

    null_text, empty_text, clean, duplicate, noisy, null_id = (
        row[1] for row in collect_rows(scored, "doc_id", "score")
    )
    assert scored.columns == docs.columns
    assert 0 <= null_text == empty_text <= 1
    assert noisy < 0.7 <= clean == duplicate == null_id
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, None), (None, 1), (1, 7)], 0.5),
        ([(0, 1), (0, 1), (1, 1)], 1),
        ([(2, 0)], 0),
    ],
)
def test_missing_or_single_class_labels_yield_constant_score(spark, labels, score):
    docs = with_extra_columns(
        make_documents_df(spark, [generate_text(0), generate_text(1), None]),
        "label statistics",
    )
    fitted_model = quality.fit_quality_model(docs, table(spark, LABEL_SCHEMA, labels))
    assert set(collect_rows(fitted_model.score(docs), "score")) == {(score,)}


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, sample_dir))
    assert [(row[0],) for row in rows] == sorted(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    assert (
        np.mean(
            [row[3] == labels[row[0]] for row in rows if row[1] and row[0] in labels]
        )
        > 0.96
    )
