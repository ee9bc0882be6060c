"""Compare each deterministic query with its reference SQL, run in DuckDB."""

import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib.resources import files

import pytest

from chartstate.plans import queries as plans
from chartstate.plans import steps
from chartstate.reports import queries as reports
from chartstate.spec import VIDEOS
from chartstate.streaming import queries as streaming
from tests.support import (
    assert_same_rows,
    run_reference_query,
    large_data_paths,
    collect_rows,
    run_sql,
)


def _cases():
    """Yield a case for each query that has a same-named SQL file or shares another query's."""
    modules = [
        ("plans", plans),
        ("plans", steps),
        ("reports", reports),
        ("streaming", streaming),
    ]
    for package, module in modules:
        for file in sorted((files(f"chartstate.{package}") / "sql").iterdir()):
            if hasattr(module, file.stem):
                yield pytest.param(
                    getattr(module, file.stem), package, file.stem, id=file.stem
                )
    yield pytest.param(plans.upsert_videos_to_database, "plans", "refresh_video_table")
    yield pytest.param(
        plans.scheduled_run_to_database, "plans", "scheduled_ingest_and_refresh"
    )
    yield pytest.param(
        streaming.stream_refresh_to_database, "streaming", "stream_refresh_video_table"
    )


def _with_canonical_json(table):
    """Canonicalise the JSON in ``value`` so that comparisons ignore formatting and key order."""
    if "value" not in table.column_names or not table.num_rows:
        return table
    values = [
        json.dumps(json.loads(text), sort_keys=True)
        for text in table["value"].to_pylist()
    ]
    return table.set_column(table.column_names.index("value"), "value", [values])


@pytest.fixture(scope="class", params=["sample_dir", "awkward_files", "empty_dir"])
def outcomes(request, spark):
    """Run the selected queries concurrently and yield the dataset path and a future per query."""
    data_dir = request.getfixturevalue(request.param)
    selected = [
        test.callspec.params
        for test in request.session.items
        if test.cls is request.cls
    ]
    queries = [
        params["query"] for params in selected if params["outcomes"] == request.param
    ]
    overrides = (
        large_data_paths(spark) if request.param == "awkward_files" else nullcontext()
    )

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with overrides, ThreadPoolExecutor(6) as pool:
        yield data_dir, {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


class TestFixedResults:
    @pytest.mark.parametrize(("query", "package", "statement"), list(_cases()))
    def test_query_matches_reference_sql(self, outcomes, query, package, statement):
        data_dir, futures = outcomes
        expected = _with_canonical_json(
            run_reference_query(data_dir, package, statement)
        )
        assert_same_rows(_with_canonical_json(futures[query].result()), expected)


def test_republished_messages_round_trip_to_stored_rows(spark, data_dir):
    republished = plans.republish_video_table(spark, data_dir).toArrow()
    assert_same_rows(
        republished.select(VIDEOS.columns), run_sql(data_dir, "FROM video_store")
    )
    assert_same_rows(
        steps.stored_rows_as_json(spark, data_dir), republished.select(["value"])
    )
    for (text,) in collect_rows(republished, "value"):
        payload = json.loads(text)
        flattened = {**payload.pop("snippet"), **payload.pop("statistics"), **payload}
        assert sorted(flattened) == sorted(VIDEOS.columns)
        assert all(
            value is None or isinstance(value, str) for value in flattened.values()
        )
        assert (flattened["publishedAt"] or "Z").endswith("Z")


def test_message_texts_match_decoded_bytes(spark, data_dir):
    log = run_sql(data_dir, "FROM video_log")
    expected = []
    for *position, value in collect_rows(log, "partition", "offset", "value"):
        text = None if value is None else value.decode(errors="replace")
        expected.append(
            (*position, text, None if value is None else text.encode() != value)
        )
    assert collect_rows(steps.message_texts(spark, data_dir)) == expected


def test_deduplicates_to_one_source_message_per_version(spark, data_dir):
    versions = collect_rows(streaming.stream_distinct_versions(spark, data_dir))
    candidates = collect_rows(
        run_reference_query(data_dir, "streaming", "version_candidates")
    )
    assert set(versions) <= set(candidates)
    assert {row[:2] for row in versions} == {row[:2] for row in candidates}
    assert len(versions) == len({row[:2] for row in versions})
