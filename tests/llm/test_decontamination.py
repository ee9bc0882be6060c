"""Tests for benchmark decontamination against brute-force alignment, using synthetic items."""

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from chartstate.llm import decontamination, queries
from chartstate.llm.decontamination import (
    MatchRule,
    PassageIndex,
    contamination_report,
    find_contamination,
)
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_table_rows,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through the old capital of the northern kingdom"


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        substitution_costs = costs[:-1] + (text_chars != char)
        costs = np.append(costs[0] + 1, np.minimum(costs[1:] + 1, substitution_costs))
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def contains_excerpt(item, text, rule):
    """Check by brute-force alignment whether any item excerpt matches the text under the rule."""
    item_chars = np.array(list(item), "U1")
    text_chars = np.array(list(text), "U1")
    costs = np.zeros((len(item), len(text) + 1), int)
    offsets = np.arange(len(text) + 1)
    for length in range(1, min(len(item) + 1, 2 * rule.passage_length)):
        costs = costs[: len(item) - length + 1]
        substitution_costs = costs[:, :-1] + (
            item_chars[length - 1 :, None] != text_chars
        )
        costs = np.hstack(
            [costs[:, :1] + 1, np.minimum(costs[:, 1:] + 1, substitution_costs)]
        )
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
        meets_min_length = length >= min(rule.passage_length, len(item))
        if meets_min_length and costs.min() <= rule.budget(np.array(length)):
            return True
    return False


def apply_random_edits(text, num_edits, rng, alphabet):
    for _ in range(num_edits):
        offset = rng.randrange(len(text))
        inserted = rng.choice(["", rng.choice(alphabet)])
        text = text[:offset] + inserted + text[offset + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize(
    ("alphabet", "q"), [("ab", 3), ("abcd", 4), ("abcdefghé日", 6)]
)
@pytest.mark.parametrize("hits_at_once", [50, 10**6])
def test_search_has_no_false_negatives_or_false_positives(
    monkeypatch, alphabet, q, hits_at_once
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    rule = MatchRule(40, 10, 0.15, q)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = [random_text(length) for length in (10, 25, 40, 79)]
    corrupted = (
        apply_random_edits(rng.choice(passages[1:]), n % 16, rng, alphabet)
        for n in range(80)
    )
    texts = [
        random_text(rng.choice([0, 30])) + text + random_text(rng.choice([0, 30]))
        for text in corrupted
    ]

    matches = PassageIndex(passages, rule).search(pa.array(["", *texts]))

    assert [
        (row - 1, passage_idx, edits) for row, passage_idx, _, _, edits in matches
    ] == [
        (row, passage_idx, edits)
        for row, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= rule.budget(np.array(len(passage)))
    ]
    for row, passage_idx, start, end, edits in matches:
        assert (
            min_substring_edit_distance(
                passages[passage_idx], texts[row - 1][start:end]
            )
            == edits
        )


@pytest.mark.parametrize(
    ("alphabet", "q"), [("ab", 3), ("abcd", 4), ("abcdefghé日", 6)]
)
@pytest.mark.parametrize("hits_at_once", [50, 10**6])
def test_excerpts_match_exactly_when_within_edit_budget(
    monkeypatch, alphabet, q, hits_at_once
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    rule = MatchRule(24, 10, 0.15, q)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    # Synthetic data: random items and deliberately corrupted excerpts of them.
    items = [random_text(length) for length in (15, 30, 70, 260)]
    texts = []
    for i, item in enumerate(items * 30):
        offset = rng.randrange(max(len(item) - 24, 1))
        excerpt = apply_random_edits(
            item[offset : offset + rng.randint(18, 50)], i % 13, rng, alphabet
        )
        texts.append(
            random_text(rng.choice([0, 15]))
            + excerpt
            + random_text(rng.choice([0, 15]))
        )
    passages = rule.passages(pa.array(items))
    item_indices = passages.value_parent_indices().to_pylist()

    index = PassageIndex(passages.flatten().to_pylist(), rule, rule.passage_length)

    assert {
        (row, item_indices[passage_idx])
        for row, passage_idx, *_ in index.search(pa.array(texts))
    } == {
        (row, item_idx)
        for row, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if contains_excerpt(item, text, rule)
    }


def test_finds_verbatim_excerpt_at_every_offset(spark):
    item = "".join(random.Random(1).choices(ascii_lowercase, k=900))
    texts = [f"12 {item[offset : offset + 80]} 34" for offset in range(len(item) - 79)]
    matches = find_contamination(
        make_documents_df(spark, texts), table(spark, ITEM_SCHEMA, [(1, item)])
    )
    actual = set(collect_rows(matches.filter("edits = 0"), "doc_id", "start", "end"))
    assert actual == {(doc_id, 3, 83) for doc_id in range(len(texts))}


def test_each_excerpt_has_own_span_and_length_based_edit_budget(spark):
    # Synthetic data: a random item and excerpts deliberately corrupted in the middle.
    item = "".join(random.Random(2).choices(ascii_lowercase, k=300))
    corrupted = [
        item[50:104] + "0" * edits + item[104 + edits : 170] for edits in (12, 13)
    ]
    texts = [*corrupted, item[170:270] + "0" * 50 + item[30:120]]
    matches = find_contamination(
        make_documents_df(spark, texts), table(spark, ITEM_SCHEMA, [(1, item)])
    )
    actual = collect_rows(matches, "doc_id", "start", "end", "edits")
    assert actual == [(0, 0, 120, 12), (2, 0, 100, 0), (2, 150, 240, 0)]


def test_matching_tolerates_case_punctuation_and_small_edits(spark):
    variant = "WHICH river — flows\nthrough the old capitol, of the nothern kingdom"
    texts = [f"Éé😀 {variant}?!", QUESTION[:33], QUESTION[33:], generate_text(1)]
    matches = find_contamination(
        make_documents_df(spark, texts),
        table(spark, ITEM_SCHEMA, [(7, f"{QUESTION}?")]),
    )
    assert collect_rows(matches) == [(0, 7, 0, 4, 4 + len(variant), 2)]


def test_finds_partial_item_at_end_of_long_document(spark):
    item = generate_text(1, 100)
    docs = make_documents_df(spark, [generate_text(2, 200_000) + " " + item[200:400]])
    assert set(
        collect_rows(
            find_contamination(docs, table(spark, ITEM_SCHEMA, [(1, item)])), "item_id"
        )
    ) == {(1,)}


def test_results_are_independent_of_block_size(spark):
    items = table(
        spark,
        ITEM_SCHEMA,
        [(item_id, generate_text(item_id, 15)) for item_id in range(5)],
    )
    docs = make_documents_df(
        spark,
        [f"{generate_text(doc_id, 15)} {generate_text(4, 15)}" for doc_id in range(3)],
    )
    actual = collect_rows(
        find_contamination(docs, items, block_passages=2), "doc_id", "item_id"
    )
    assert actual == [(0, 0), (0, 4), (1, 1), (1, 4), (2, 2), (2, 4)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (3, None),
        (4, ""),
        (5, "river"),
    ]
    rows = [(1, None), (2, ""), (3, QUESTION), (3, QUESTION), (None, QUESTION)]
    conflicting_cols = "passage start edits spans contaminated"
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), f"item_id {conflicting_cols}"
    )
    benchmark = with_extra_columns(
        table(spark, ITEM_SCHEMA, items), f"doc_id {conflicting_cols}"
    )

    report = contamination_report(docs, find_contamination(docs, benchmark))

    assert collect_rows(report, "doc_id", "contaminated", "item_ids") == [
        *[(doc_id, False, []) for doc_id in (1, 2)],
        *[(doc_id, True, [1, 2]) for doc_id in (3, 3, None)],
    ]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == 0


def test_query_flags_only_contaminated_documents(spark, sample_dir):
    items = {
        item_id: text.lower()
        for item_id, text in read_table_rows(sample_dir, "benchmark", "item_id", "text")
    }
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    report = dict(
        collect_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "item_ids"
        )
    )
    assert report.keys() == texts.keys() and any(report.values())
    for doc_id, text in texts.items():
        text_lower = text.lower()
        assert {
            item_id for item_id, item in items.items() if item in text_lower
        } <= set(report[doc_id])
        for item in map(items.get, report[doc_id]):
            assert any(item[n : n + 30] in text_lower for n in range(len(item) - 30))
