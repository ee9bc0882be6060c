"""Tests for preference pair formatting, using synthetic chat turns."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from chartstate.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import get_executed_plan, table, with_extra_columns
from tests.support import collect_rows

TURN_SCHEMA = "pair_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ":", ">", " ")


def run_format_preferences(spark, chosen, rejected, *options):
    turn_dfs = (table(spark, TURN_SCHEMA, rows) for rows in (chosen, rejected))
    input_dfs = (
        with_extra_columns(df, "piece chosen prompt shared") for df in turn_dfs
    )
    return format_preferences(*input_dfs, *options)


def make_conversation(pair_id, *turns):
    return [(pair_id, turn_idx, *turn) for turn_idx, turn in enumerate(turns)]


def extract_loss_spans(text, mask):
    return [text[span["start"] : span["end"]] for span in mask]


def test_shared_prefix_becomes_prompt_and_loss_covers_only_assistant_turns(spark):
    prefix = ("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")
    chosen = ("assistant", "4 😀"), ("user", "Sure?"), ("assistant", "Yes")
    rejected = ("assistant", "5"), ("user", "Sure?")
    result = run_format_preferences(
        spark,
        make_conversation(1, *prefix, *chosen),
        make_conversation(1, *prefix, *rejected),
    )

    [row] = result.collect()
    assert row["prompt"] == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row["rejected"] == (
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nSure?<|im_end|>\n"
    )
    assert (row["prompt_turns"], row["chosen_turns"], row["rejected_turns"]) == (
        3,
        3,
        2,
    )
    assert extract_loss_spans(row["chosen"], row["chosen_mask"]) == [
        "4 😀<|im_end|>",
        "Yes<|im_end|>",
    ]
    assert extract_loss_spans(row["rejected"], row["rejected_mask"]) == ["5<|im_end|>"]
    assert "Python" not in get_executed_plan(result)


@pytest.mark.parametrize("piece_turns", [3, 1_024])
def test_concatenated_chunks_match_reference_for_random_pairs(
    spark, as_if_large, piece_turns
):
    rng = random.Random(1)

    def generate_turns():
        roles = rng.choices(["user", "assistant"], k=rng.randrange(8))
        return [(role, rng.choice("aab")) for role in roles]

    def render(turns):
        return "".join(f"<{role}:{text}> " for role, text in turns)

    prefixes = [[("system", "s"), *generate_turns()] for _ in range(80)]
    pairs = [
        [prefix + generate_turns(), prefix + generate_turns()] for prefix in prefixes
    ]
    rows_by_side = [
        [
            row
            for pair_id, turns in enumerate(side)
            for row in make_conversation(pair_id, *turns)
        ]
        for side in zip(*pairs)
    ]
    actual = defaultdict(lambda: ["", "", "", []])
    for row in (
        run_format_preferences(spark, *rows_by_side, SHORT_TEMPLATE, piece_turns)
        .orderBy("piece")
        .collect()
    ):
        parts = *row[2:5], extract_loss_spans(row["chosen"], row["chosen_mask"])
        actual[row["pair_id"]] = [
            acc + part for acc, part in zip(actual[row["pair_id"]], parts)
        ]

    for pair_id, pair in enumerate(pairs):
        prompt = commonprefix(pair)
        chosen, rejected = (side[len(prompt) :] for side in pair)
        loss_spans = [f"{text}>" for role, text in chosen if role == "assistant"]
        assert actual[pair_id] == [
            render(prompt),
            render(chosen),
            render(rejected),
            loss_spans,
        ]


def test_handles_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    chosen = [
        (1, 0, None, None),
        (1, None, "user", "a"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
    ]
    chosen += [(3, 0, "user", "b"), (3, 0, "user", "a"), (4, 0, "user", long_text)]
    rejected = [
        (1, 7, "user", "a"),
        (2, 0, "user", "a"),
        (3, 0, "user", "a"),
        (5, 0, "user", ""),
    ]
    result = run_format_preferences(
        spark, [*chosen, (None, 0, "user", "a")], rejected, SHORT_TEMPLATE
    )
    assert collect_rows(result, "pair_id", "prompt", "chosen", "rejected") == [
        (1, "<user:a> ", "<unknown:> ", ""),
        (2, "<user:a> ", "", ""),
        (3, "<user:a> ", "<user:b> ", ""),
        (4, "", f"<user:{long_text}> ", ""),
        (5, "", "", "<user:> "),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_format_preferences(spark, [], []).count() == 0
