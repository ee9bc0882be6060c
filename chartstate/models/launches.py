"""Predict a video's performance from its first reading.

Videos first observed in the last week of the data form the test set. The models train on the rest.
"""

import logging
import math

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from chartstate.functions.clock import (
    DAY,
    hours_between,
    add_seconds,
    time_bucket,
    utc_ntz_to_timestamp,
)
from chartstate.functions.conversions import null_if_negative
from chartstate.models.scoring import ScoringResult, save_and_reload
from chartstate.operators.readings import first_reading_value, filter_usable_records
from chartstate.operators.skew import lookup_join
from chartstate.operators.state import expand_struct
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

TEST_PERIOD = 7 * DAY
HORIZON = 2 * DAY
LASTING_HALF_HOURS = 12
# Zero or decreasing view counts are usually bad data and would dominate the squared error.
GLITCH_WEIGHT = 0.01

_MAX_LOG_VIEWS = math.log(2**63)


def _build_features() -> dict[str, Column]:
    """Build features from the first reading, imputing nulls as 0 with a missing-value indicator."""
    log_views = log1p("viewCount")
    age_hours = hours_between(utc_ntz_to_timestamp(col("publishedAt")), "started_at")
    log_age = log1p(when(age_hours >= 0, least(age_hours, lit(7 * 24.0))))
    nullable_features = {"log_age": log_age}
    for reaction in ("like", "comment"):
        log_rate = log1p(null_if_negative(col(f"{reaction}Count"))) - log_views
        nullable_features[f"log_{reaction}_rate"] = when(log_rate <= 0, log_rate)

    features = {
        "log_views": log_views,
        "no_views": (col("viewCount") == 0).cast("double"),
        "log_age_squared": coalesce(log_age * log_age, lit(0.0)),
    }
    for name, value in nullable_features.items():
        features[name] = coalesce(value, lit(0.0))
        features[f"{name}_unknown"] = value.isNull().cast("double")
    return features


def _build_launch_examples(records: DataFrame, target_agg: Column) -> DataFrame:
    """Return each video's first reading, with ``target_agg`` over its readings up to the horizon.

    ``is_test`` flags the test set, and ``watched`` flags videos whose horizon ends within the data.
    """
    max_observed_at = records.select(F.max("observed_at")).scalar()
    flags = {
        "is_test": add_seconds("started_at", TEST_PERIOD) > max_observed_at,
        "watched": add_seconds("started_at", HORIZON) <= max_observed_at,
    }
    extra_cols = ["likeCount", "commentCount", "publishedAt"]
    reading = struct(col("observed_at").alias("started_at"), "viewCount", *extra_cols)
    first_readings = (
        filter_usable_records(records, extra_cols)
        .groupBy("id")
        .agg(first_reading_value(reading).alias("at"))
    )
    with scratch_folder(records.sparkSession) as scratch:
        first_readings = materialize(expand_struct(first_readings, "at"), scratch)
        targets = (
            lookup_join(
                filter_usable_records(records),
                first_readings.select("id", "started_at"),
                ["id"],
            )
            .filter(col("observed_at") <= add_seconds("started_at", HORIZON))
            .groupBy("id")
            .agg(target_agg)
        )
        return materialize(first_readings.join(targets, "id").withColumns(flags))


def _fit_and_score(
    launches: DataFrame, estimator: Estimator, model_location: Location
) -> DataFrame | None:
    """Fit on the training set and score all launches. Return ``None`` with no training rows."""
    features = _build_features()
    examples = launches.withColumns(features)
    train_df = examples.filter(~col("is_test"))
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return save_and_reload(
        Pipeline(stages=[assembler, estimator]).fit(train_df), model_location
    ).transform(examples)


def forecast_views(records: DataFrame, model_location: Location) -> ScoringResult:
    """Predict each video's views at its earliest reading 24 to 48 hours after it is first observed.

    A ridge regression models the growth in ``ln(1 + views)``. The metrics are the test mean
    absolute error of the model and of a baseline that predicts the training set's median growth.
    """
    is_after_first_day = col("observed_at") >= add_seconds("started_at", DAY)
    is_glitch = (col("viewCount") == 0) | (col("growth") < 0)
    launches = (
        _build_launch_examples(
            records,
            first_reading_value("viewCount", is_after_first_day).alias("actual_views"),
        )
        .filter(col("actual_views").isNotNull())
        .withColumn("growth", log1p("actual_views") - log1p("viewCount"))
        .withColumn("weight", when(is_glitch, GLITCH_WEIGHT).otherwise(1.0))
    )
    estimator = LinearRegression(
        labelCol="growth", weightCol="weight", regParam=1e-3, solver="normal"
    )
    scored = _fit_and_score(launches, estimator, model_location)
    if scored is None:
        scored = launches.withColumn("predicted_views", col("viewCount").cast("double"))
    else:
        log_views = greatest(log1p("viewCount") + col("prediction"), lit(0.0))
        views = expm1(least(log_views, lit(_MAX_LOG_VIEWS)))
        scored = scored.withColumn("predicted_views", views)

    median_growth = (
        launches.filter(~col("is_test"))
        .select(percentile_approx("growth", 0.5))
        .scalar()
    )
    errors = scored.filter("is_test").select(
        F.abs(log1p("predicted_views") - log1p("actual_views")).alias("test_error"),
        F.abs(col("growth") - median_growth).alias("baseline_error"),
    )
    metrics = (
        errors.agg(*(avg(name).alias(name) for name in errors.columns)).first().asDict()
    )
    logger.info("View forecast: %s", metrics)
    start_views = col("viewCount").alias("start_views")
    predictions = scored.select(
        "id", "is_test", start_views, "actual_views", "predicted_views"
    )
    return ScoringResult(predictions, metrics)


def predict_lasting(records: DataFrame, model_location: Location) -> ScoringResult:
    """Predict whether a video is observed in at least 12 half-hour buckets in its first two days.

    The model is a logistic regression; every probability is 0.5 if the training set is empty. The
    metric is ROC AUC on the test set.
    """
    is_lasting = count_distinct(time_bucket("observed_at")) >= LASTING_HALF_HOURS
    launches = (
        _build_launch_examples(records, is_lasting.alias("lasting"))
        .filter("watched")
        .withColumn("label", col("lasting").cast("double"))
    )
    estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    scored = _fit_and_score(launches, estimator, model_location)
    if scored is None:
        scored = launches.withColumn("probability", lit(0.5))
    else:
        scored = scored.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )

    test_df = scored.filter("is_test")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics = {"test_auc": None if test_df.isEmpty() else evaluator.evaluate(test_df)}
    logger.info("Lasting videos: %s", metrics)
    return ScoringResult(
        scored.select("id", "is_test", "lasting", "probability"), metrics
    )
