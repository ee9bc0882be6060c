"""Tests comparing operators for groups too large for one task with Spark's built-in equivalents."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, percentile, rank

from chartstate.operators import skew
from chartstate.operators.pairs import count_co_occurrences
from chartstate.operators.ranking import exact_quantiles, compute_value_ranks
from chartstate.operators.sequences import (
    RunningAggregate,
    SequenceSpec,
    with_adjacent_rows,
    with_running_aggregates,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with one hot key on half the rows, and duplicate and null values."""
    return spark.range(600).selectExpr(
        "id AS step",
        "IF(id % 2 = 0, 0, id % 37) AS key",
        "nullif(pmod(hash(id), 9), 0) AS value",
    )


@pytest.mark.parametrize("steps_per_block", [1, 7, 1000])
def test_blockwise_windows_match_single_window_per_key(rows, steps_per_block):
    sequence_spec = SequenceSpec(
        ["key"], ["step"], floor(col("step") / steps_per_block)
    )
    aggregates = {
        "total": RunningAggregate.sum(col("value")),
        "least": RunningAggregate.min(col("value")),
    }
    actual_df = with_running_aggregates(
        with_adjacent_rows(rows, sequence_spec, ["value"]), sequence_spec, aggregates
    )
    window = Window.partitionBy("key").orderBy("step")

    assert collect_rows(
        actual_df, "step", "previous.value", "next.value", "total", "least"
    ) == collect_rows(
        rows, "step", *(f("value").over(window) for f in (lag, lead, F.sum, F.min))
    )


def test_value_ranks_match_window_functions(rows):
    window = Window.partitionBy("key").orderBy("value")
    expected_df = rows.dropna().select(
        "key",
        "value",
        rank().over(window) - 1,
        F.count("*").over(window),
        F.count("*").over(Window.partitionBy("key")),
    )
    assert collect_rows(compute_value_ranks(rows, ["key"], "value")) == collect_rows(
        expected_df.distinct()
    )


def test_exact_quantiles_match_builtin_percentile(rows):
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    percentile_exprs = [
        percentile("value", quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    actual_df = exact_quantiles(rows, ["key"], "value", quantiles)
    assert_same_rows(actual_df, rows.groupBy("key").agg(*percentile_exprs))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(2, 12).selectExpr("int(id) AS value", "-id AS found")
    actual_df = skew.lookup_join(rows, lookup_df, ["value"], how)
    assert_same_rows(actual_df, rows.join(lookup_df, "value", how))


def test_only_hot_keys_are_salted(rows):
    salted_keys = collect_rows(
        skew.KeySalter.of(rows, ["key"]).spread(rows), "key", "_salt"
    )
    assert max(Counter(salted_keys).values()) < 150
    assert {salt for key, salt in salted_keys if key} == {0}


def test_salt_count_is_proportional_to_row_count_for_many_hot_keys(spark, setting):
    setting("spark.sql.shuffle.partitions", "1800")
    key_sizes_df = spark.range(1200).selectExpr(
        "id AS key", "IF(id < 600, 20, 40) AS size"
    )
    salter = skew.KeySalter.from_sizes(key_sizes_df, "key", "size", total=36_000)
    assert Counter(collect_rows(salter.hot, "_salts")) == {(2,): 600, (4,): 600}


def test_duplicate_rows_are_distributed_across_salts(spark):
    duplicates_df = spark.range(0, 300, numPartitions=30).selectExpr("0 AS key")
    assert (
        len(
            set(
                collect_rows(
                    skew.KeySalter.of(duplicates_df, ["key"]).spread(duplicates_df)
                )
            )
        )
        == 6
    )


def test_tiled_co_occurrence_counts_each_pair_once(spark):
    rng = random.Random(5)
    weighted_sets = [
        (rng.sample(range(14), size), size % 3 + 1)
        for size in [0, 1, 2, 3, 3, 4, 7, 14, 14]
    ]
    expected_counts = Counter()
    for members, weight in weighted_sets:
        expected_counts.update(dict.fromkeys(combinations(sorted(members), 2), weight))

    actual_df = count_co_occurrences(
        spark.createDataFrame(weighted_sets, "members array<int>, weight int")
    )

    assert collect_rows(actual_df) == sorted(
        (*pair, count) for pair, count in expected_counts.items()
    )
