"""Helpers for running streams with the available-now trigger and applying their batches to tables.

Messages can be days late and none may be dropped, so no watermark could ever evict streaming
state. These jobs keep their state in tables instead. The stream parses its input and writes the
required columns to a staging journal, exactly once. Batch operators then merge the new rows into
the tables, and can pre-aggregate hot keys and update earlier results, which an append-only stream
cannot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartstate.sources.files import CommitLog, Location, ManagedFolder
from chartstate.sources.table import CommitMetadata

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless a provider is set.

    Spark's default holds all state on the heap, which state without a watermark would exhaust.
    """
    if spark.conf.get(_STATE_PROVIDER, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER)


def write_available_now(
    stream: DataFrame,
    output: Location,
    checkpoint: Location,
    partition_by: Sequence[str] = (),
) -> str:
    """Append the stream's pending rows to Parquet files exactly once, then stop the query.

    Returns the streaming query id, which is stable across restarts from the same checkpoint.
    """
    query = stream.writeStream.trigger(availableNow=True).start(
        output.path,
        format="parquet",
        partitionBy=list(partition_by) or None,
        checkpointLocation=checkpoint.path,
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query.id


@dataclass(frozen=True)
class IncrementalBatch:
    """The output of one streaming run.

    Attributes:
        rows: The new rows.
        journal: All rows so far, including the new ones, or None if the journal is not retained.
        marks: Commit metadata identifying this batch. Table writes that include it are idempotent.
    """

    rows: DataFrame
    journal: DataFrame | None
    marks: CommitMetadata


def iter_pending_batches(
    stream: DataFrame,
    checkpoint: Location,
    partition_by: Sequence[str] = (),
    keep_journal: bool = False,
) -> Iterator[IncrementalBatch]:
    """Process the stream's available input and yield any unapplied batches.

    A batch is marked as applied once the caller's loop body completes. If the job stops before
    that, the next run replays the same rows with the same commit metadata, ahead of any newer ones.
    Unless ``keep_journal`` is set, a run deletes the rows it staged as soon as they are applied.
    """
    journal = checkpoint / "journal"
    commit_log = CommitLog(checkpoint / "runs")

    def yield_and_commit(version: int, entry: dict) -> Iterator[IncrementalBatch]:
        schema = stream.withColumn("run", lit(0)).schema
        staged_rows = stream.sparkSession.read.schema(schema).parquet(journal.path)
        new_rows = staged_rows.filter(col("run") == entry["run"])
        all_rows = staged_rows.drop("run") if keep_journal else None
        yield IncrementalBatch(
            new_rows.drop("run"), all_rows, {entry["stream"]: entry["run"]}
        )
        commit_log.add(version + 1, {**entry, "applied": True})

    version, entry = commit_log.latest()
    if entry and not entry["applied"]:
        yield from yield_and_commit(version, entry)
        version += 1

    run_id = entry.get("run", 0) + 1
    with_run_id = stream.withColumn("run", lit(run_id))
    staging_dir = (
        None if keep_journal else ManagedFolder.claim(journal, f"run={run_id}")
    )
    stream_id = write_available_now(
        with_run_id, journal, checkpoint / "stream", ["run", *partition_by]
    )
    if (journal / f"run={run_id}").exists():
        entry = {"stream": stream_id, "run": run_id, "applied": False}
        commit_log.add(version + 1, entry)
        yield from yield_and_commit(version + 1, entry)
        if staging_dir:
            staging_dir.remove()
