"""Standard input datasets, read from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from chartstate.sources.files import Location, stream_files
from chartstate.sources.log import LOG_SCHEMA
from chartstate.sources.pages import PAGE_SCHEMA, read_chart_pages
from chartstate.spec import VIDEOS

RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("observed_at", TimestampType()),
        *VIDEOS.schema,
    ]
)

_SCHEMAS = {
    "video_log": LOG_SCHEMA,
    "chart_pages": PAGE_SCHEMA,
    "video_records": RECORD_SCHEMA,
    "video_store": VIDEOS.schema,
    "video_store_large": VIDEOS.schema,
    "video_categories": "category_id string, category_name string",
}

# Filters a dataset to a subset of its rows.
Selection = Callable[[DataFrame], DataFrame]


def get_dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(get_dataset_path(data_dir, name))


def video_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained messages of the video topic."""
    return _read(spark, data_dir, "video_log")


def chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved chart poll responses."""
    return read_chart_pages(Location(spark, get_dataset_path(data_dir, "chart_pages")))


def video_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but unvalidated observations exported by previous runs."""
    return _read(spark, data_dir, "video_records")


def video_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the video table snapshot produced by previous runs."""
    return _read(spark, data_dir, "video_store")


def video_store_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the video table of a deployment with years of accumulated data."""
    return _read(spark, data_dir, "video_store_large")


def video_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps category IDs to names."""
    return _read(spark, data_dir, "video_categories")


def simulate_stream_batches(
    spark: SparkSession, data_dir: str, name: str, batch_filters: Sequence[Selection]
) -> Iterator[DataFrame]:
    """Yield one log or page stream per batch filter, each exposing one additional batch.

    No data is copied. Each stream unions one source per batch, which reads that batch's rows from
    the stored files. Sources for later batches use a glob filter that matches no files.
    """
    # File streams require a directory or a glob, and the dataset may be a single file.
    file_glob = Location(spark, f"{data_dir}/{{{name}}}.parquet")
    for current_batch in range(len(batch_filters)):
        source_dfs = []
        for batch_index, batch_filter in enumerate(batch_filters):
            pattern = "*" if batch_index <= current_batch else "not-delivered-yet"
            source_df = stream_files(
                file_glob, "parquet", _SCHEMAS[name], pathGlobFilter=pattern
            )
            source_dfs.append(batch_filter(source_df))
        yield reduce(DataFrame.union, source_dfs)
