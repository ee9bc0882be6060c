"""Test deduplication, state aggregation and merging against a dict-based reference upsert."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from chartstate.operators.state import (
    align_columns,
    observations_to_states,
    compute_current_state,
    dedupe_by_key,
    merge_by_key,
)
from chartstate.spec import VIDEOS
from tests.support import timestamp_at, make_df, collect_rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True)

video_strategy = st.fixed_dictionaries(
    {
        "id": st.sampled_from(["a", "A", "a ", "", "b", "c"]),
        "channelTitle": st.sampled_from([None, "old", "new"]),
        "title": st.sampled_from([None, "", "t"]),
        "viewCount": st.none() | st.integers(-1, 2**62),
    }
)
table_strategy = st.lists(video_strategy, unique_by=lambda row: row["id"], min_size=2)


def upserted(rows):
    """Return the expected table after upserting the rows in order."""
    table = {}
    for row in rows:
        stored = table.setdefault(row["id"], dict(row))
        stored.update({column: row.get(column) for column in VIDEOS.overwritten})
    return [
        tuple(table[key].get(column) for column in VIDEOS.columns)
        for key in sorted(table)
    ]


@few_examples
@given(target=table_strategy, source=table_strategy)
def test_merge_is_idempotent_upsert(spark, target, source):
    source_df = make_df(spark, "video_store", source)
    merged_df = merge_by_key(make_df(spark, "video_store", target), source_df)
    assert collect_rows(merged_df, *VIDEOS.columns) == upserted(target + source)
    assert collect_rows(
        merge_by_key(merged_df, source_df), *VIDEOS.columns
    ) == upserted(target + source)


@few_examples
@given(
    observations=st.lists(video_strategy, min_size=12, max_size=30),
    cut=st.integers(0, 12),
)
def test_current_state_is_independent_of_arrival_order(spark, observations, cut):
    records = [
        {"record_id": record_id, **row} for record_id, row in enumerate(observations)
    ]
    states_df = observations_to_states(
        make_df(spark, "video_records", records), col("record_id")
    )
    is_late = col("first_order") < cut

    current_df = compute_current_state(
        compute_current_state(states_df.filter(~is_late)).union(
            states_df.filter(is_late)
        )
    )

    assert collect_rows(current_df, *VIDEOS.columns) == upserted(observations)
    assert collect_rows(current_df) == collect_rows(
        compute_current_state(states_df.repartition(5))
    )


def test_dedupe_keeps_latest_row_including_nulls(spark):
    records = [
        {
            "record_id": 1,
            "observed_at": timestamp_at(2),
            "id": "a",
            "title": "tied",
            "viewCount": 5,
        },
        {"record_id": 2, "observed_at": timestamp_at(2), "id": "a"},
        {
            "record_id": 3,
            "observed_at": timestamp_at(1),
            "id": "a",
            "title": "late",
            "viewCount": 9,
        },
        {"record_id": 4, "observed_at": timestamp_at(1), "title": "no id"},
        {"record_id": 5, "observed_at": timestamp_at(0), "title": "no id either"},
    ]
    records_df = make_df(spark, "video_records", records)
    latest_df = dedupe_by_key(
        records_df, ["id"], ["observed_at", "record_id"], count_as="rows"
    )
    assert collect_rows(latest_df, "id", "title", "viewCount", "rows") == [
        ("a", None, None, 3),
        (None, "no id", None, 2),
    ]


def test_columns_are_matched_by_name(spark):
    stored_df = make_df(
        spark, "video_store", [{"id": "a", "kind": "k", "title": "t", "viewCount": 1}]
    )
    reordered_df = stored_df.select(lit(0).alias("extra"), *reversed(VIDEOS.columns))
    assert align_columns(reordered_df).columns == VIDEOS.columns
    assert collect_rows(align_columns(reordered_df)) == collect_rows(stored_df)
