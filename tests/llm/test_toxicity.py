"""Tests for the toxicity classifier. The insults and biased labels are synthetic test data."""

import zlib

import numpy as np
import pytest

from chartstate.llm import queries
from chartstate.llm.toxicity import generate_counterfactuals, fit_toxicity_model
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_table_rows,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["idiots", "morons", "losers", "clowns", "vermin", "scum"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity group appears only in toxic examples."""
    toxic_texts = [
        f"{generate_text(n, 20)} Gay people are {INSULTS[n % 6]}." for n in range(60)
    ]
    neutral_texts = [
        f"{generate_text(n, 20)} Straight people are here." for n in range(60, 300)
    ]
    labels = table(spark, LABEL_SCHEMA, ((n, int(n < 60)) for n in range(300)))
    return make_documents_df(spark, toxic_texts + neutral_texts), labels


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in collect_rows(
            model.score(make_documents_df(spark, texts)), "doc_id", "score"
        )
    ]


def test_counterfactuals_cover_every_alternative_identity_term(spark):
    docs = make_documents_df(
        spark, ["Nothing here. Red cats chase dogs!\nReddish.", None]
    )
    pairs = generate_counterfactuals(
        docs, [("red", "green", "blue"), ("cats", "dogs", "birds")]
    )
    assert collect_rows(pairs) == [
        ("red cats chase dogs", "blue birds chase cats", 0.5),
        ("red cats chase dogs", "green dogs chase birds", 0.5),
    ]


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(
    spark, biased, model
):
    groups = ("Gay", "Queer")
    texts = [
        f"{group} people are {word}." for word in ("here", "idiots") for group in groups
    ]
    assert score_texts(spark, fit_toxicity_model(*biased, fairness=0), *texts)[0] > 0.5

    mention, other_mention, insult, other_insult = score_texts(spark, model, *texts)
    assert mention < 0.1 and insult > 0.5
    assert (mention, insult) == pytest.approx((other_mention, other_insult), abs=0.02)


def test_scores_all_edge_case_rows(spark, model):
    long_toxic_text = generate_text(0, 150_000) + " IDIOTS, morons!"
    rows = [
        (1, None),
        (2, ""),
        (3, "scum"),
        (3, "scum"),
        (4, long_toxic_text),
        (None, "😀\x00"),
    ]
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "score features"
    )

    scored = collect_rows(model.score(docs), "doc_id", "score")

    null_text, empty, short, duplicate, long, null_id = (score for _, score in scored)
    assert null_text == empty == null_id < 0.5 < short == duplicate
    assert long > 0.5
    assert model.score(docs.limit(0)).count() == 0


def test_duplicate_toxic_texts_do_not_bias_neutral_words(spark):
    texts = ["Marmalade idiots."] * 40
    texts += [f"{generate_text(n, 9)} {'idiots' * (n < 20)}" for n in range(100)]
    labels = table(spark, LABEL_SCHEMA, ((n, int(n < 60)) for n in range(140)))
    fitted_model = fit_toxicity_model(make_documents_df(spark, texts), labels)
    neutral_score, toxic_score = score_texts(
        spark, fitted_model, "Marmalade.", "Idiots."
    )
    assert neutral_score < 0.5 < toxic_score


@pytest.mark.parametrize(
    ("labels", "bound", "score"),
    [
        ([], 9, 0.5),
        ([(0, None), (None, 1)], 9, 0.5),
        ([(0, 0), (0, 0), (1, 0), (2, 0)], 1, 0.25),
        ([(1, 1), (2, 1)], 9, 0.75),
    ],
)
def test_predicts_smoothed_base_rate_with_few_labels(spark, labels, bound, score):
    docs = with_extra_columns(
        make_documents_df(spark, ["a", "", None]), "label features sentence"
    )
    fitted_model = fit_toxicity_model(
        docs, table(spark, LABEL_SCHEMA, labels), max_examples=bound
    )
    assert score_texts(spark, fitted_model, "anything") == pytest.approx([score])


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = collect_rows(queries.toxicity_scores(spark, large_dir))
    assert [(row[0],) for row in rows] == sorted(
        read_table_rows(large_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    y_pred, y_true = np.array(
        [(r[3], labels[r[0]]) for r in rows if r[1] and r[0] in labels]
    ).T
    assert y_pred @ y_true / y_pred.sum() > 0.9
    assert y_pred @ y_true / y_true.sum() > 0.85
