"""Reports that use the exported records to reconstruct the history overwritten by upserts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    length,
    sequence,
    sha2,
    unhex,
    unix_date,
    when,
)

from chartstate.functions.clock import to_utc_date
from chartstate.operators.sequences import (
    RunningAggregate,
    SequenceSpec,
    with_adjacent_rows,
    with_running_aggregates,
)
from chartstate.operators.state import dedupe_by_key
from chartstate.spec import COUNTERS, RECORD_ORDER


def text_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title and description.

    Reverting to an earlier text starts a new version. Changes are detected using SHA-256 digests,
    and the text columns, which make up most of the data, are joined back only at the end.
    """
    titled = records.filter(col("id").isNotNull() & col("title").isNotNull())
    hash_input = concat_ws(":", length("title"), "title", "description")
    digests = titled.select(
        "id", *RECORD_ORDER, unhex(sha2(hash_input, 256)).alias("digest")
    )

    sequence_spec = SequenceSpec.by_time(["id"], RECORD_ORDER)
    with_boundaries = with_adjacent_rows(
        digests.distinct(), sequence_spec, ["digest", "observed_at"]
    ).select(
        "id",
        *RECORD_ORDER,
        (~col("digest").eqNullSafe(col("previous.digest"))).alias("begins"),
        when(col("next.digest") != col("digest"), col("next.observed_at")).alias(
            "ends_at"
        ),
    )
    version = RunningAggregate.sum(col("begins").cast("int"))
    versions = (
        with_running_aggregates(with_boundaries, sequence_spec, {"version": version})
        .groupBy("id", col("version").cast("int"))
        .agg(
            F.max(when(col("begins"), col("record_id"))).alias("record_id"),
            F.min("observed_at").alias("valid_from"),
            F.max("ends_at").alias("valid_to"),
            count("*").alias("records"),
        )
    )
    texts = titled.select("record_id", "title", "description").dropDuplicates(
        ["record_id"]
    )
    return versions.join(texts, "record_id").select(
        "id", "version", "title", "description", "valid_from", "valid_to", "records"
    )


def daily_snapshots(records: DataFrame) -> DataFrame:
    """Build end-of-day snapshots of each video, forward-filled through the dataset's last day."""
    snapshot_columns = ["etag", "title", *COUNTERS]
    day = to_utc_date("observed_at")
    dated = records.filter(col("id").isNotNull()).select(
        "id", day.alias("seen_on"), *RECORD_ORDER, *snapshot_columns
    )
    # With one row per video and day, each window partition below is bounded by the date range.
    daily_latest = dedupe_by_key(dated, ["id", "seen_on"], RECORD_ORDER)
    next_seen = lead("seen_on").over(Window.partitionBy("id").orderBy("seen_on"))
    last_day = records.select(F.max(day)).scalar()
    snapshot_days = sequence(unix_date("seen_on"), unix_date("holds_until"))
    return (
        daily_latest.withColumn(
            "holds_until", coalesce(date_sub(next_seen, 1), last_day)
        )
        .withColumn("day", explode(snapshot_days))
        .select(
            date_from_unix_date("day").alias("day"),
            "id",
            *snapshot_columns,
            col("observed_at").alias("last_seen"),
            (col("day") == unix_date("seen_on")).alias("seen_that_day"),
        )
    )
