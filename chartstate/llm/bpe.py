"""Byte-level BPE encoding via a distinct-word table, matching the ``tokenizers`` library's ids.

Merges never cross word boundaries, so each distinct word in the corpus is encoded once and its
token ids are joined back to its occurrences. Word frequencies are heavily skewed, so the join is
split in two: the most frequent words are broadcast, up to a size limit, and the rest go through a
shuffle join that has no hot keys left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    log2,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from chartstate.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    broadcast_compressed,
    iter_chunk_slices,
    lengths_to_offsets,
    sanitise_text,
)
from chartstate.llm.characters import LETTER, OTHER, SPACE, CharacterBatch
from chartstate.sources.workspace import materialize, releasing_shuffles

# A byte-level vocabulary maps these bytes to themselves and the rest to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Join key between a rare word and its source text.
_TEXT_KEY_COLUMNS = ["number", "checksum"]


@dataclass(frozen=True)
class Vocabulary:
    """The JSON ``definition`` of a byte-level BPE tokenizer and the bytes of each token id.

    ``glued`` holds the adjacent character pairs in added tokens, which must not be split.
    """

    definition: str
    pieces: pa.Array
    glued: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, rejecting it unless words encode independently."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
            or any(
                [
                    config["normalizer"],
                    model.get("dropout"),
                    pre_tokenizer["add_prefix_space"],
                ]
            )
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, 0x100))
        token_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in model["vocab"].items()
        }
        token_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        no_split_pairs = [
            ord(a) << 32 | ord(b)
            for token in added_tokens
            for a, b in pairwise(token["content"])
        ]
        bytes_by_id = pa.array(
            [
                token_bytes.get(token_id, b"")
                for token_id in range(max(token_bytes) + 1)
            ],
            pa.binary(),
        )
        return cls(definition, bytes_by_id, np.array(no_split_pairs, np.int64))


def _word_start_mask(texts: pa.Array, no_split_pairs: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a word.

    A word starts at each transition between letters, digits, punctuation and whitespace, except
    after whitespace or an apostrophe, which may belong to the next word. The tokenizer also splits
    at all of these boundaries, and applies any further splits when it encodes the word.
    """
    characters = CharacterBatch(texts, gap=0)
    char_classes = np.minimum(characters.kinds, LETTER)
    boundaries = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) & (char_classes[:-1] != SPACE)
        )
        + 1
    )
    before = characters.points[boundaries - 1].astype(np.int64)
    after = characters.points[boundaries]
    is_ambiguous = (
        (char_classes[boundaries - 1] == OTHER)
        | (char_classes[boundaries] == OTHER)
        | (before == ord("'"))
    )
    can_split = ((char_classes[boundaries] == SPACE) | ~is_ambiguous) & ~np.isin(
        before << 32 | after, no_split_pairs
    )
    is_start = np.zeros(len(char_classes) + 1, bool)
    is_start[boundaries[can_split]] = is_start[characters.offsets] = True
    return is_start[:-1]


def split_words(texts: pa.Array, no_split_pairs: np.ndarray) -> pa.ListArray:
    """Split each text losslessly into words that can be encoded independently."""
    word_lists = []
    for chunk in iter_chunk_slices(texts):
        chunk_texts = texts[chunk]
        data = b"".join(chunk_texts.cast(pa.binary()).to_pylist())
        char_starts = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
        word_starts = char_starts[_word_start_mask(chunk_texts, no_split_pairs)]
        word_offsets = np.append(word_starts, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts), pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        text_offsets = lengths_to_offsets(pc.binary_length(chunk_texts).to_numpy())
        word_lists.append(
            to_list_array(words, np.searchsorted(word_starts, text_offsets))
        )
    return pa.concat_arrays(word_lists)


def build_word_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``count`` and token ``ids``."""
    definition = vocabulary.definition
    no_split_pairs = vocabulary.glued

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(
                split_words(batch["text"], no_split_pairs).flatten()
            )
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for words in batches:
            encodings = (
                tokenizer.encode(word, add_special_tokens=False)
                for word in words.tolist()
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

    return (
        documents.select(sanitise_text("text").alias("text"))
        .mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", encode_words("word"))
    )


def _get_min_broadcast_count(word_table: DataFrame, broadcast_bytes: int) -> int:
    """Return a count threshold whose qualifying words and their ids fit in ``broadcast_bytes``."""
    row_bytes = octet_length("word") + 4 * size("ids") + 8
    buckets = word_table.groupBy(floor(4 * log2("count")))
    buckets = buckets.agg(
        F.max("count").alias("top"), F.sum(row_bytes).alias("bytes")
    ).collect()
    buckets.sort(key=lambda bucket: -bucket["top"])
    cumulative_bytes = accumulate(bucket["bytes"] for bucket in buckets)
    excluded_counts = (
        bucket["top"]
        for bucket, total in zip(buckets, cumulative_bytes)
        if total > broadcast_bytes
    )
    return next(excluded_counts, 0) + 1


def _sort_by_count_desc(words: DataFrame) -> pa.RecordBatch:
    sorted_words = words.toArrow().sort_by([("count", "descending")])
    return pa.record_batch(
        {name: sorted_words[name].combine_chunks() for name in ("word", "ids")}
    )


def _lookup_word_ranks(words: pa.Array, frequent_words: pa.RecordBatch) -> np.ndarray:
    """Return each word's 1-based rank in ``frequent_words``, or 0 if it is rare."""
    encoded = pc.dictionary_encode(words)
    dictionary_indices = (
        pc.index_in(frequent_words["word"], encoded.dictionary).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(dictionary_indices >= 0)
    ranks = np.zeros(len(encoded.dictionary), np.int32)
    ranks[dictionary_indices[matched]] = matched + 1
    return ranks[encoded.indices.to_numpy()]


def _compress_ranks(ranks: np.ndarray, codec: pa.Codec) -> bytes:
    """Compress ranks to under two bytes each, a third of the shuffle size of the raw text."""
    byte_planes = ranks.view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + codec.compress(
        byte_planes, asbytes=True
    )


def _decompress_ranks(compressed: bytes, codec: pa.Codec) -> np.ndarray:
    byte_planes = codec.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little")
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view(np.int32)


def _assemble_token_ids(
    compressed_ranks: pa.Array, rare_ids: pa.Array, frequent_ids: pa.ListArray
) -> pa.ListArray:
    """Build each text's token ids from ``frequent_ids`` (by rank) and ``rare_ids`` (in order)."""
    codec = pa.Codec("zstd")
    ranks_per_text = [
        _decompress_ranks(blob, codec) for blob in compressed_ranks.to_pylist()
    ]
    ranks = np.concatenate(ranks_per_text)
    rare_tokens = rare_ids.flatten()
    is_frequent = ranks > 0
    frequent_tokens = frequent_ids.take(ranks[is_frequent] - 1)
    lengths = np.empty(len(ranks), np.int64)
    lengths[is_frequent], lengths[~is_frequent] = (
        frequent_tokens.value_lengths(),
        rare_tokens.value_lengths(),
    )
    from_frequent = np.repeat(is_frequent, lengths)
    ids = np.empty(len(from_frequent), np.int32)
    ids[from_frequent], ids[~from_frequent] = (
        frequent_tokens.flatten(),
        rare_tokens.flatten(),
    )
    return to_list_array(
        ids,
        lengths_to_offsets(lengths)[lengths_to_offsets(list(map(len, ranks_per_text)))],
    )


def _extract_rare_words(
    texts: DataFrame, frequent_words: Broadcast, no_split_pairs: np.ndarray
) -> DataFrame:
    """Return each occurrence of a non-broadcast ``word`` with its ``position`` and text key."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"], no_split_pairs)
            rare_indices = np.flatnonzero(
                _lookup_word_ranks(words.values, frequent_words.value) == 0
            )
            offsets = words.offsets.to_numpy()
            row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
            columns = [
                *batch.select(_TEXT_KEY_COLUMNS).take(row_indices).columns,
                rare_indices - offsets[row_indices],
            ]
            yield pa.record_batch(
                [*columns, words.values.take(rare_indices)],
                [*_TEXT_KEY_COLUMNS, "position", "word"],
            )

    schema = "number long, checksum int, position long, word string"
    return texts.select(*_TEXT_KEY_COLUMNS, "text").mapInArrow(find_rare_words, schema)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Tokenize each row's ``text`` and return its ``doc_id`` and token ``ids``.

    No special tokens, truncation or padding are applied; an added token in a text maps to its own
    id. Null and empty texts produce an empty list. Duplicate rows are preserved.
    ``broadcast_bytes`` limits the broadcast part of the word table and does not affect the result.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    no_split_pairs = vocabulary.glued
    with releasing_shuffles(spark):
        word_table = materialize(build_word_table(documents, vocabulary))
    is_frequent = col("count") >= _get_min_broadcast_count(word_table, broadcast_bytes)
    frequent_words = broadcast_compressed(
        spark, _sort_by_count_desc(word_table.filter(is_frequent))
    )
    pa.default_memory_pool().release_unused()

    @arrow_udf("binary")
    def encode_ranks(texts: pa.Array) -> pa.Array:
        words = split_words(texts, no_split_pairs)
        codec = pa.Codec("zstd")
        ranks = _lookup_word_ranks(words.values, frequent_words.value)
        offsets = words.offsets.to_pylist()
        return pa.array(
            [
                _compress_ranks(ranks[start:end], codec)
                for start, end in pairwise(offsets)
            ],
            pa.binary(),
        )

    @arrow_udf("array<int>")
    def assemble_ids(compressed_ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        # Token ids use several times the memory of the input batch, which Arrow's pool would retain.
        pa.default_memory_pool().release_unused()
        frequent_ids = frequent_words.value["ids"]
        id_chunks = (
            _assemble_token_ids(compressed_ranks[chunk], rare_ids[chunk], frequent_ids)
            for chunk in iter_chunk_slices(compressed_ranks)
        )
        return pa.concat_arrays(list(id_chunks))

    # The checksum distinguishes different texts that share a doc_id.
    text = sanitise_text("text")
    numeric_id = coalesce(col("doc_id").try_cast("long"), xxhash64("doc_id", text))
    texts = documents.select("doc_id", numeric_id, F.hash(text), text).toDF(
        "doc_id", *_TEXT_KEY_COLUMNS, "text"
    )
    rare_ids_by_text = (
        _extract_rare_words(texts, frequent_words, no_split_pairs)
        .join(word_table.filter(~is_frequent), "word")
        .repartition(*_TEXT_KEY_COLUMNS)
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(
            sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare_ids")
        )
    )
    return (
        texts.select("doc_id", *_TEXT_KEY_COLUMNS, encode_ranks("text").alias("ranks"))
        .join(rare_ids_by_text, _TEXT_KEY_COLUMNS, "left")
        .select("doc_id", assemble_ids("ranks", "rare_ids").alias("ids"))
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to text by looking up each id in the broadcast vocabulary.

    Added tokens are kept in the output, invalid UTF-8 sequences become U+FFFD, and null or unknown
    ids are skipped. A null list decodes to an empty string.
    """
    token_bytes = pa.concat_arrays([vocabulary.pieces, pa.array([b""])])
    unknown_id = len(token_bytes) - 1

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        token_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((token_ids < 0) | (token_ids > unknown_id), unknown_id, token_ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_chunk(id_lists[chunk]) for chunk in iter_chunk_slices(id_lists)]
        )

    return decode_batch(ids)
