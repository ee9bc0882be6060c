"""View-count readings: the exported records that are usable in time series.

A *reading* has a non-null ID and a non-negative view count. If several records share a video and
timestamp, the most recently loaded one takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, max_by, min_by, struct, when

from chartstate.operators.state import dedupe_by_key
from chartstate.spec import RECORD_ORDER


def filter_usable_records(
    records: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return records with an ID and a valid view count, keeping duplicates to avoid a shuffle."""
    usable_df = records.filter(col("id").isNotNull() & (col("viewCount") >= 0))
    return usable_df.select("id", *RECORD_ORDER, "viewCount", *extra_cols)


def get_view_readings(records: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the usable records, deduplicated by video and observation time."""
    usable_df = filter_usable_records(records, extra_cols)
    return dedupe_by_key(usable_df, ["id", "observed_at"], ["record_id"]).drop(
        "record_id"
    )


def first_reading_value(value: Column | str, condition: Column | None = None) -> Column:
    """Aggregate usable records to the ``value`` of the earliest reading matching ``condition``."""
    sort_key = struct("observed_at", bitwise_not("record_id"))
    return min_by(value, sort_key if condition is None else when(condition, sort_key))


def aggregate_readings_by_period(records: DataFrame, period: Column) -> DataFrame:
    """Return the first and last reading of each video in each period.

    Rows are partially aggregated before the single shuffle. The result has at most one row per
    video and period, so a per-video window over it is bounded by the number of periods,
    regardless of skew in the input.
    """
    return (
        filter_usable_records(records)
        .groupBy("id", period)
        .agg(
            F.min("observed_at").alias("first_at"),
            first_reading_value("viewCount").alias("first_views"),
            F.max("observed_at").alias("last_at"),
            max_by("viewCount", struct(*RECORD_ORDER)).alias("last_views"),
        )
    )
