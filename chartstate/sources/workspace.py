"""Intermediate results, stored in a shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chartstate.sources.files import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartstate-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the shared directory."""
    return ManagedFolder(get_shared_folder(spark), prefix).location


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a unique temporary path in the shared directory and delete it on exit."""
    folder = ManagedFolder(get_shared_folder(spark), "scratch")
    try:
        yield folder.location
    finally:
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection.

    Use this only for plans without joins. When one side of a join is empty, Spark abandons the
    other, whose tasks would then wait minutes for the deleted shuffle files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, parent: Location | None = None) -> DataFrame:
    """Write ``df`` to Parquet once and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics for join planning. Files go
    to a new directory under ``parent``. By default they go under the shared directory and are kept
    until the application exits, because a result returned to the caller may still read them.
    """
    spark = df.sparkSession
    folder = ManagedFolder(parent or get_shared_folder(spark), "step")
    try:
        df.write.parquet(folder.location.path)
    finally:
        if parent is None:
            folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.location.path)
