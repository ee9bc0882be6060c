"""Tests for minimax sharding against an exhaustive search over contiguous splits."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartstate.llm import queries, sharding
from chartstate.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    read_table_rows,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

ROW_SCHEMA = "key long, doc_id long, bytes long"


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best, end - prefix_sums)[prefix_sums <= end].min()
                for end in prefix_sums
            ]
        )
    return best[-1]


def collect_shard_assignments(spark, rows, num_shards):
    assigned = assign_shards(
        table(spark, ROW_SCHEMA, rows), num_shards, "key", "bytes", ["doc_id"]
    )
    return collect_rows(assigned, "shard", "slot", "key", "doc_id", "bytes")


@pytest.mark.parametrize(
    ("seed", "shards", "step"), [(0, 1, 9), (1, 3, 12), (2, 7, 30), (3, 8, 9_999)]
)
def test_minimises_max_shard_size_over_contiguous_splits(
    spark, monkeypatch, as_if_large, seed, shards, step
):
    monkeypatch.setattr(sharding, "OUTLINE_STEP", step)
    rng = random.Random(seed)
    rows = [
        (rng.randrange(200), n, int(rng.paretovariate(1.2) * 9) - 9) for n in range(500)
    ]

    result = collect_shard_assignments(spark, rows, shards)

    group_sizes = Counter()
    shard_sizes = Counter()
    next_slots = Counter()
    for shard, slot, key, _, size in result:
        assert slot == next_slots[shard] and 0 <= shard < shards
        group_sizes[key], shard_sizes[shard], next_slots[shard] = (
            group_sizes[key] + size,
            shard_sizes[shard] + size,
            slot + 1,
        )
    assert [row[2:] for row in result] == sorted(rows)
    assert len({(row[0], row[2]) for row in result}) == len(group_sizes)
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), shards
    )


def test_isolates_skewed_key_and_balances_remaining_shards(spark):
    rows = [(key, key, 1) for key in range(31) if key != 10] + [
        (10, n, 1) for n in range(500)
    ]
    assert Counter(row[0] for row in collect_shard_assignments(spark, rows, 4)) == {
        0: 10,
        1: 500,
        2: 10,
        3: 10,
    }


def test_handles_nulls_duplicates_and_fewer_groups_than_shards(spark):
    rows = [(1, 5, 2), (1, 5, 2), (None, None, 3), (None, 1, None), (2, 0, -4)]
    assert collect_shard_assignments(spark, rows, 9) == [
        (0, 0, None, None, 3),
        (0, 1, None, 1, None),
        (1, 0, 1, 5, 2),
        (1, 1, 1, 5, 2),
        (1, 2, 2, 0, -4),
    ]
    assert collect_shard_assignments(spark, [(1, 1, 0), (2, 2, 0)], 2) == [
        (0, 0, 1, 1, 0),
        (0, 1, 2, 2, 0),
    ]
    assert collect_shard_assignments(spark, [], 3) == []


def test_written_shards_preserve_extra_columns(spark, tmp_path):
    df = table(spark, ROW_SCHEMA, [(key, key, 1) for key in range(4)])
    assigned = assign_shards(
        with_extra_columns(df, "shard start size run _work"), 2, "key", "bytes"
    )
    write_shards(assigned, str(tmp_path / "shards"))

    second_shard = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert collect_rows(second_shard, "slot", "key", "size", "_work") == [
        (0, 2, "extra", "extra"),
        (1, 3, "extra", "extra"),
    ]
    assert "Python" not in get_executed_plan(assigned)


def test_computes_size_and_checksum_for_null_empty_and_long_texts(spark, tmp_path):
    texts = [None, "", "é" * 2_000_000]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    null_row, empty_row, long_row = collect_rows(
        queries.document_shards(spark, str(tmp_path))
    )
    assert null_row[1:5] == empty_row[1:5] and null_row[1:3] == (1, 0)
    assert long_row[1:3] == (4_000_001, zlib.crc32(texts[2].encode()))


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    rows = collect_rows(queries.document_shards(spark, sample_dir))
    for doc_id, size, crc, strategy, shard, slot, grown in rows:
        text = texts.pop(doc_id)
        assert (size, crc, strategy, grown) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        assert shard_by_text.setdefault(text, shard) == shard
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert not texts and sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.02 * shard_sizes.total() / 8
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
