"""Time series reports on view counts.

Readings are aggregated to one row per video and period before any window function, so even the
most polled video's window partition is bounded by the number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_sub,
    desc,
    explode,
    get,
    inline,
    lag,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from chartstate.functions.clock import (
    HOUR,
    hours_between,
    micros_between,
    seconds_between,
    add_seconds,
    time_bucket_start,
    time_bucket,
    to_utc_date,
    utc_ntz_to_timestamp,
)
from chartstate.operators.ranking import top_n_per_group
from chartstate.operators.readings import (
    aggregate_readings_by_period,
    filter_usable_records,
    get_view_readings,
)
from chartstate.operators.skew import lookup_join
from chartstate.sources.workspace import materialize

BASELINE_WINDOW_ROWS = 5


def daily_top_gainers(records: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` videos per day by views gained.

    The gain is measured from the previous day's last reading, falling back to the day's first.
    Readings are counted after ranking and only for the top videos, to avoid shuffling the rest.
    """
    day = to_utc_date("observed_at").alias("day")
    daily = aggregate_readings_by_period(records, day)
    video_window = Window.partitionBy("id").orderBy("day")
    has_prev_day = lag("day").over(video_window) == date_sub("day", 1)
    start_views = when(has_prev_day, lag("last_views").over(video_window)).otherwise(
        col("first_views")
    )
    gains = daily.withColumns(
        {"start_views": start_views, "end_views": col("last_views")}
    ).withColumn("gain", col("end_views") - col("start_views"))
    output_cols = ["day", "place", "id", "start_views", "end_views", "gain"]
    top_gainers = materialize(
        top_n_per_group(gains, ["day"], [desc("gain"), "id"], size).select(*output_cols)
    )
    return (
        filter_usable_records(records)
        .select("id", day, "observed_at")
        .join(top_gainers, ["day", "id"])
        .groupBy(*output_cols)
        .agg(count_distinct("observed_at").alias("readings"))
    )


def hourly_view_series(records: DataFrame) -> DataFrame:
    """Resample each video's view count to every full hour between its first and last reading.

    Hours without an exact reading are linearly interpolated between the adjacent readings, and
    ``gap_seconds`` is the interval between those readings.
    """
    hourly = aggregate_readings_by_period(
        records, time_bucket("observed_at", HOUR).alias("slot")
    )
    prev_bucket = lag(struct("slot", "last_at", "last_views"))
    # Each row covers the hourly buckets after the previous row's, up to and including its own.
    bucket_range = sequence(coalesce(col("before.slot") + 1, "slot"), "slot")
    hourly_grid = (
        hourly.withColumn(
            "before", prev_bucket.over(Window.partitionBy("id").orderBy("slot"))
        )
        .withColumn("mark", explode(bucket_range))
        .withColumn("hour", time_bucket_start(col("mark"), HOUR))
    )
    is_exact = col("hour") == col("first_at")
    prev_time = col("before.last_at")
    prev_views = col("before.last_views")
    fraction = micros_between(prev_time, "hour") / micros_between(prev_time, "first_at")
    interpolated = prev_views + (col("first_views") - prev_views) * fraction
    return hourly_grid.filter(is_exact | col("before").isNotNull()).select(
        "id",
        "hour",
        when(is_exact, col("first_views").cast("double"))
        .otherwise(interpolated)
        .alias("views"),
        when(is_exact, 0.0)
        .otherwise(seconds_between(prev_time, "first_at"))
        .alias("gap_seconds"),
    )


def views_at_age(
    records: DataFrame, ages: Sequence[int] = (6, 24, 72), lookback_hours: int = 6
) -> DataFrame:
    """Return each video's latest counters as of the given ages, in hours since publication.

    Only readings at each cutoff or up to ``lookback_hours`` before it are considered.
    """
    readings = get_view_readings(records, ["likeCount", "publishedAt"])
    publish_observed_at = when(col("publishedAt").isNotNull(), col("observed_at"))
    publish_times = (
        readings.groupBy("id")
        .agg(
            utc_ntz_to_timestamp(min_by("publishedAt", publish_observed_at)).alias(
                "published"
            )
        )
        .filter(col("published").isNotNull())
    )
    reading = struct("observed_at", "viewCount", "likeCount")
    age_aggs = []
    for age in ages:
        cutoff = add_seconds("published", age * HOUR)
        in_lookback = col("observed_at").between(
            add_seconds(cutoff, -lookback_hours * HOUR), cutoff
        )
        latest = F.max(when(in_lookback, reading))
        age_aggs.append(struct(lit(age).alias("age_hours"), latest.alias("reading")))
    return (
        lookup_join(readings, publish_times, ["id"], keys_like=records)
        .groupBy("id")
        .agg(inline(array(*age_aggs)))
        .select("id", "age_hours", "reading.*")
    )


def view_velocity(records: DataFrame, spike_factor: float = 5.0) -> DataFrame:
    """Compute views per hour between each video's half-hourly readings and flag spikes.

    A spike is a rate above ``spike_factor`` times the median of the five preceding rates.
    """
    half_hourly = aggregate_readings_by_period(
        records, time_bucket("observed_at").alias("slot")
    )
    video_window = Window.partitionBy("id").orderBy("observed_at")
    view_change = col("last_views") - lag("last_views").over(video_window)
    elapsed_hours = hours_between(lag("observed_at").over(video_window), "observed_at")
    rates = (
        half_hourly.withColumnRenamed("last_at", "observed_at")
        .withColumns(
            {"view_change": view_change, "views_per_hour": view_change / elapsed_hours}
        )
        .filter(col("view_change").isNotNull())
    )
    recent_rates = collect_list("views_per_hour").over(
        video_window.rowsBetween(-BASELINE_WINDOW_ROWS, -1)
    )
    median = get(sort_array(recent_rates), BASELINE_WINDOW_ROWS // 2)
    baseline = col("usual_per_hour")
    is_spike = (baseline > 0) & (col("views_per_hour") > spike_factor * baseline)
    return (
        rates.select("id", "observed_at", "view_change", "views_per_hour")
        .withColumn(
            "usual_per_hour", when(F.size(recent_rates) == BASELINE_WINDOW_ROWS, median)
        )
        .withColumn("spike", coalesce(is_spike, lit(False)))
    )
