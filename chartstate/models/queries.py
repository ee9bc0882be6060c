"""Entry points that train and apply each model on a dataset directory.

Fitted models are saved in the shared directory, and their evaluation metrics are logged.
"""

from pyspark.sql import DataFrame, SparkSession

from chartstate.models import categories, launches, next_regions, profiles, topics
from chartstate.sources.datasets import (
    chart_pages,
    video_log,
    video_records,
    video_store,
)
from chartstate.sources.workspace import new_folder


def forecast_next_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's actual and predicted views one day after its first appearance."""
    model_location = new_folder(spark, "view-model")
    return launches.forecast_views(video_records(spark, data_dir), model_location).rows


def predict_lasting_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a video stays in the charts, as of its first appearance."""
    model_location = new_folder(spark, "lasting-model")
    return launches.predict_lasting(video_records(spark, data_dir), model_location).rows


def classify_video_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's source category and the category predicted from its text."""
    model_location = new_folder(spark, "category-model")
    return categories.classify_categories(
        video_log(spark, data_dir), model_location
    ).rows


def cluster_video_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored videos into four audience profiles."""
    model_location = new_folder(spark, "profile-model")
    return profiles.cluster_profiles(video_store(spark, data_dir), model_location).rows


def predict_next_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three regions that each video is most likely to reach next."""
    return next_regions.predict_next_regions(chart_pages(spark, data_dir)).rows


def discover_video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored video's topic distribution, with the top words of each topic."""
    model_location = new_folder(spark, "topic-model")
    return topics.discover_topics(video_store(spark, data_dir), model_location).rows
