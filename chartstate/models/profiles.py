"""Cluster videos into audience profiles by views, like rate and comment rate."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p

from chartstate.models.scoring import SEED, ScoringResult, save_and_reload
from chartstate.sources.files import Location

logger = logging.getLogger(__name__)


def cluster_profiles(
    store: DataFrame, model_location: Location, num_clusters: int = 4
) -> ScoringResult:
    """Assign a k-means cluster to each video with views and visible like and comment counts.

    The three features are log-transformed and standardised. The saved model contains the scaler
    and the centroids. The metric is the ratio of within-cluster variance to total variance.
    """
    log_views = log1p("viewCount")
    features = {
        "log_views": log_views,
        "log_like_rate": log1p("likeCount") - log_views,
        "log_comment_rate": log1p("commentCount") - log_views,
    }
    has_valid_counts = (
        (col("viewCount") > 0) & (col("likeCount") >= 0) & (col("commentCount") >= 0)
    )
    videos = (
        store.filter(has_valid_counts).withColumns(features).select("id", *features)
    )
    if videos.isEmpty():
        return ScoringResult(
            videos.withColumn("cluster", lit(0)), {"within_cluster_share": None}
        )

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
            KMeans(
                k=num_clusters,
                predictionCol="cluster",
                maxIter=100,
                tol=1e-3,
                seed=SEED,
            ),
        ]
    )
    model = pipeline.fit(videos)
    _, scaler, k_means = model.stages
    total_ss = (sum(k_means.summary.clusterSizes) - 1) * int(scaler.std.numNonzeros())
    metrics = {
        "within_cluster_share": (
            k_means.summary.trainingCost / total_ss if total_ss else None
        )
    }
    logger.info("Audience profiles: %s", metrics)
    clustered_df = save_and_reload(model, model_location).transform(videos)
    return ScoringResult(clustered_df.select(*videos.columns, "cluster"), metrics)
