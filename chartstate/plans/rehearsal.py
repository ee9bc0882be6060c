"""Helpers for running jobs on isolated copies of a stored dataset without modifying the input."""

import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from chartstate.operators.offsets import get_offset_ranges, within_ranges
from chartstate.sources import datasets
from chartstate.sources.database import Database, DatabaseTable
from chartstate.sources.files import Location
from chartstate.sources.upserts import KeyedTable
from chartstate.sources.workspace import new_folder


def table_from_store(folder: Location, data_dir: str) -> KeyedTable:
    """Create a video table in ``folder``, seeded with the dataset's stored videos."""
    table = KeyedTable(folder / "videos")
    table.replace(datasets.video_store(folder.spark, data_dir))
    return table


def database_from_store(
    folder: Location, data_dir: str, database: Database | None = None
) -> DatabaseTable:
    """Create a uniquely named SQL table, seeded with the dataset's stored videos.

    ``database`` defaults to a SQLite file in ``folder``, which must then be on a mounted
    filesystem.
    """
    if database is None:
        folder.make_folder()
        database = Database.sqlite((folder / "videos.db").path)
    table = DatabaseTable(folder.spark, database, f"videos_{uuid.uuid4().hex}")
    table.ensure()
    table.upsert(datasets.video_store(folder.spark, data_dir))
    return table


def build_log_half_filters(
    spark: SparkSession, data_dir: str
) -> list[datasets.Selection]:
    """Build two filters: one for messages up to each partition's midpoint, one for the rest."""
    ranges = get_offset_ranges(datasets.video_log(spark, data_dir))
    first_half, second_half = {}, {}
    for partition, (first, last) in ranges.items():
        midpoint = (first + last) // 2
        first_half[partition], second_half[partition] = (first, midpoint), (
            midpoint + 1,
            last,
        )
    return [partial(within_ranges, ranges=half) for half in (first_half, second_half)]


def read_log_first_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log up to and including each partition's midpoint offset."""
    first_half_filter, _ = build_log_half_filters(spark, data_dir)
    return first_half_filter(datasets.video_log(spark, data_dir))


def simulate_log_stream(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield a log stream after each of two batches arrives: the first half, then the rest."""
    return datasets.simulate_stream_batches(
        spark, data_dir, "video_log", build_log_half_filters(spark, data_dir)
    )


def simulate_page_stream(
    spark: SparkSession, data_dir: str, early: Column
) -> Iterator[DataFrame]:
    """Yield a page stream after each of two batches arrives: the ``early`` pages, then the rest."""
    batch_filters = [
        lambda pages: pages.filter(early),
        lambda pages: pages.filter(~early),
    ]
    return datasets.simulate_stream_batches(
        spark, data_dir, "chart_pages", batch_filters
    )


def written(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write rows as plain Parquet to a new path in the shared folder and read them back."""
    spark = rows.sparkSession
    path = new_folder(spark, name).path
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
