"""Tests for SimHash clustering against reference fingerprints and all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from chartstate.llm import golay, queries, simhash
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_table_rows,
    table,
    with_extra_columns,
)
from tests.support import collect_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << n
        for n in range(64)
        if 2 * (hashes >> np.uint64(n) & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    component_ids = {}
    for root in range(len(fingerprints)):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for current in queue:
            for candidate, value in enumerate(fingerprints):
                if (
                    candidate not in component_ids
                    and (value ^ fingerprints[current]).bit_count() <= max_distance
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return [component_ids[i] for i in range(len(fingerprints))]


def all_pairs_share_key(left, right):
    return (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).all()


def test_words_two_bits_apart_always_share_a_codeword():
    # The Golay code is linear, so one word from each of its 2,048 cosets covers every case.
    words = np.arange(2_048) ^ 0x5A5000
    keys = golay.nearby_codewords(words)
    assert np.bincount([len(set(row)) for row in keys]).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1_771,
    ]
    for flip_mask in golay.bit_patterns(23, 2):
        assert all_pairs_share_key(keys, golay.nearby_codewords(words ^ flip_mask))


@pytest.mark.parametrize("distance", [2, 4])
def test_fingerprints_within_hamming_distance_share_a_bucket(distance):
    rng = np.random.default_rng(distance)
    flip_masks = rng.permutation(golay.bit_patterns(64, distance))[:5_000]
    fingerprints = rng.integers(-(2**63), 2**63, len(flip_masks))
    keys = [
        simhash.bucket_keys(values, distance)
        for values in (fingerprints, fingerprints ^ flip_masks)
    ]
    assert all_pairs_share_key(*keys)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "É é\xa0x y",
        "a b c d",
        generate_text(1, 120_000),
    ]
    fingerprints = make_documents_df(spark, texts).select(
        "doc_id", simhash.fingerprint(col("text"))
    )
    assert [value % 2**64 for _, value in collect_rows(fingerprints)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 64), (2, 3), (3, 3), (0, 1)])
def test_clusters_match_brute_force_regardless_of_bucket_size(
    spark, monkeypatch, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), []
    for num_bits in (8, 20, 64, 64):
        random_walk, bit_positions = [rng.getrandbits(63)], rng.sample(
            range(63), min(num_bits, 63)
        )
        for _ in range(60):
            flip_mask = sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4))
            )
            random_walk.append(rng.choice(random_walk[-3:]) ^ flip_mask)
        fingerprints += random_walk
    rng.shuffle(fingerprints)
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))

    result = simhash.simhash_classes(
        make_documents_df(spark, map(str, fingerprints)), 3, distance, bucket_size
    )

    assert [row[2] for row in collect_rows(result)] == reference_clusters(
        fingerprints, distance
    )


def test_assigns_clusters_to_edge_case_rows(spark):
    rows = [
        (5, None),
        (3, ""),
        (4, "a b"),
        (4, "a b"),
        (9, "A\nB"),
        (None, "a b"),
        (-1, "c"),
    ]
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "fingerprint node key"
    )
    actual = collect_rows(simhash.simhash_classes(docs), "doc_id", "component_id")
    assert actual == [(-1, -1), (3, 3), (4, 4), (4, 4), (5, 3), (9, 4)]
    assert simhash.simhash_classes(docs.limit(0)).count() == 0


def test_rejects_unsupported_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        simhash.simhash_classes(make_documents_df(spark, []), max_distance=5)


def test_query_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = [doc_ids[root] for root in reference_clusters(fingerprints, 2)]
    expected = list(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert collect_rows(queries.simhash_duplicates(spark, sample_dir)) == expected
