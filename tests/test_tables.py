"""Test atomic writes, idempotency markers and upserts on Parquet tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, upper, when

from chartstate.plans import rehearsal
from chartstate.sources import upserts
from chartstate.sources.files import ConcurrentWriteError, CommitLog
from chartstate.sources.table import Table
from chartstate.sources.workspace import materialize, scratch_folder, get_shared_folder
from chartstate.spec import VIDEOS
from tests.support import make_df, collect_rows, write_rows


def make_videos_df(spark, video_ids, views=0):
    rows = [
        {"id": video_id, "kind": f"at {views}", "viewCount": views}
        for video_id in video_ids
    ]
    return make_df(spark, "video_store", rows).coalesce(1)


def test_table_creation_is_idempotent(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.ensure()
    assert (table.read().schema, table.read().count()) == (VIDEOS.schema, 0)

    table.upsert(make_videos_df(spark, "a"))
    table.ensure()
    assert collect_rows(table.read(), "id") == [("a",)]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder)
    table.replace(spark.range(3))
    failing_expr = when(col("id") == 99, raise_error("made-up failure")).otherwise(
        col("id")
    )

    with pytest.raises(Exception, match="made-up failure"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))

    assert (table.version, table.read().count()) == (1, 3)


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, folder):
    table = Table(folder)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_write_with_committed_idempotency_markers_is_skipped(spark, folder):
    table = Table(folder)
    rows_written = [
        table.append(spark.range(2), {"run": run_id}) for run_id in (1, 1, 2)
    ]
    assert (rows_written, table.read().count()) == ([2, 0, 2], 4)


def test_only_specified_partitions_are_replaced(spark, folder):
    table = Table(folder, partition_by=["day"])
    table.replace(spark.range(3).selectExpr("id", "id AS day"))
    table.replace_partitions(spark.range(1).selectExpr("9L AS id", "1L AS day"), [1, 2])
    assert collect_rows(table.read()) == [(0, 0), (9, 1)]


def test_table_rejects_location_with_unmanaged_files(spark, table):
    write_rows(f"{table.location.path}/part.parquet", "video_store", [{"id": "a"}])
    with pytest.raises(FileExistsError):
        table.ensure()
    with pytest.raises(FileExistsError):
        table.replace(make_videos_df(spark, "b"))


def test_commit_log_returns_latest_entry_and_rejects_duplicate_versions(folder):
    commit_log = CommitLog(folder)
    assert commit_log.latest() == (0, {})
    for version in range(1, 20):
        commit_log.add(version, {"n": version})
        assert commit_log.latest() == (version, {"n": version})
    with pytest.raises(ConcurrentWriteError):
        commit_log.add(19, {})
    assert commit_log.latest() == (19, {"n": 19})


def test_upsert_preserves_columns_not_in_spec(spark, table):
    table.replace(make_videos_df(spark, "ab").withColumn("note", upper("id")))
    table.upsert(make_videos_df(spark, "bc", 1))
    assert collect_rows(table.read(), "id", "kind", "viewCount", "note") == [
        ("a", "at 0", 0, "A"),
        ("b", "at 0", 1, "B"),
        ("c", "at 1", 1, None),
    ]


def test_rewrite_transforms_only_rows_with_matching_keys(spark, table):
    table.replace(make_videos_df(spark, "abc"))
    upserts.rewrite_rows_by_key(
        table, make_videos_df(spark, "bz").select("id"), lambda df: df.fillna(7)
    )
    assert collect_rows(table.read(), "id", "likeCount") == [
        ("a", None),
        ("b", 7),
        ("c", None),
    ]


def test_concurrent_writes_do_not_lose_updates(spark, table):
    table.replace(make_videos_df(spark, "a"))

    def simulate_concurrent_write(stored_df):
        table.upsert(make_videos_df(spark, "b"))
        return stored_df

    with pytest.raises(ConcurrentWriteError):
        upserts.rewrite_rows_by_key(
            table, table.read().select("id"), simulate_concurrent_write
        )
    assert collect_rows(table.read(), "id") == [("a",), ("b",)]


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with scratch_folder(spark) as scratch:
        assert materialize(spark.range(3), scratch).count() == 3
        assert Path(scratch.path).parent == Path(get_shared_folder(spark).path)
    assert not scratch.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark).path == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_once_result_is_plain_parquet(spark, folder, monkeypatch):
    monkeypatch.setattr(rehearsal, "new_folder", lambda spark, name: folder / name)
    entries_df = spark.sql(
        "SELECT * FROM VALUES ('01', 1), (NULL, 2) AS entries (region, position)"
    )

    result_df = rehearsal.written(entries_df, "entries", "region")

    assert (result_df.dtypes, collect_rows(result_df)) == (
        entries_df.dtypes,
        collect_rows(entries_df),
    )
    names = (folder / "entries").names()
    assert "region=01" in names and "_manifests" not in names
    assert rehearsal.written(entries_df.limit(0), "nothing", "region").count() == 0
