"""Tests for BPE encoding and decoding against the ``tokenizers`` library, using synthetic text."""

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartstate.llm import bpe, queries
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_table_rows,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

EDGE_CASE_CHARS = [*" \n\t\xa0\x85\x1c\u3000'’.,!<|>1²aZéß日😀\u0301\U0001e4d0\0"]
EDGE_CASE_CHARS += ["'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=1)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, tokenizer, texts):
    for text, words in zip(
        texts, bpe.split_words(pa.array(texts), vocabulary.glued).to_pylist()
    ):
        assert "".join(words) == text
        assert sum(
            (encode_token_ids(tokenizer, word) for word in words), []
        ) == encode_token_ids(tokenizer, text)


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary, tokenizer):
    words = bpe.build_word_table(
        make_documents_df(spark, ["to be, or be", "to be", None]), vocabulary
    )
    counts = {" be": 3, " or": 1, ",": 1, "to": 2}
    assert collect_rows(words) == [
        (word, n, encode_token_ids(tokenizer, word)) for word, n in counts.items()
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1 << 25])
def test_edge_case_rows_round_trip_exactly(
    spark, vocabulary, tokenizer, broadcast_bytes
):
    rows = [
        (1, None),
        (2, ""),
        (3, "".join(EDGE_CASE_CHARS)),
        (4, generate_text(0, 60_000)),
        (5, "x" * 20_000),
    ]
    rows += [
        (6, "one text"),
        (6, "one text"),
        (6, "and another"),
        (None, "no id"),
        (None, "nor"),
    ]
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "ids word number ranks"
    )

    encoded = bpe.encode(docs, vocabulary, broadcast_bytes)

    actual = collect_rows(
        encoded.select("doc_id", bpe.decode("ids", vocabulary), "ids")
    )
    expected = [
        (doc_id, text or "", encode_token_ids(tokenizer, text)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert collect_rows(bpe.encode(make_documents_df(spark, []), vocabulary)) == []


def test_decoding_invalid_sequences_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    emoji_ids = encode_token_ids(tokenizer, "😀")
    sequences = [
        emoji_ids[:1],
        emoji_ids[1:] + [64],
        [50_256, 99_999, 64],
        [],
        None,
        [None, -1, 64],
    ]
    df = table(spark, "number int, ids array<int>", enumerate(sequences))
    decoded = [
        text
        for _, text in collect_rows(df.select("number", bpe.decode("ids", vocabulary)))
    ]
    assert decoded == [
        *tokenizer.decode_batch(sequences[:4], skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    def build_expected_row(doc_id, text):
        ids = encode_token_ids(tokenizer, text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = [
        build_expected_row(*row)
        for row in sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    ]
    assert collect_rows(queries.token_round_trip(spark, sample_dir)) == expected
