"""Predict which regions a video will reach next."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    element_at,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from chartstate.models.scoring import ScoringResult
from chartstate.operators.pages import extract_valid_items
from chartstate.operators.pairs import compute_pairwise_overlaps
from chartstate.operators.skew import lookup_join
from chartstate.sources.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

MIN_REGIONS_TO_HOLD_OUT = 3
# Pseudo-count that smooths rates based on few videos towards the region's overall share.
PRIOR_VIDEOS = 20


def _build_region_histories(pages: DataFrame) -> DataFrame:
    """Split each video's regions into ``known`` regions and a ``held_out`` last region."""
    route = col("route")
    should_hold_out = size(route) >= MIN_REGIONS_TO_HOLD_OUT
    known_regions = F.slice(
        route["region"], 1, size(route) - should_hold_out.cast("int")
    )
    return (
        extract_valid_items(pages)
        .groupBy("id", upper("region").alias("region"))
        .agg(F.min("fetched_at").alias("at"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("at", "region"))).alias("route"))
        .select(
            "id",
            sort_array(known_regions).alias("known"),
            when(should_hold_out, element_at(route, -1)["region"]).alias("held_out"),
        )
    )


def _compute_region_affinities(histories: DataFrame) -> DataFrame:
    """Compute the smoothed share of each ``origin``'s videos seen in each other ``region``."""
    region_sets = histories.select(
        col("known").alias("members"), lit(1).alias("weight")
    )
    directed_pairs = array(
        *(
            struct(
                col(source).alias("origin"),
                col(f"sets_{source}").alias("origin_videos"),
                col(target).alias("region"),
                col(f"sets_{target}").alias("videos"),
            )
            for source, target in ("ab", "ba")
        )
    )
    share = col("videos") / histories.select(F.sum(size("known"))).scalar()
    affinity = (col("together") + PRIOR_VIDEOS * share) / (
        col("origin_videos") + PRIOR_VIDEOS
    )
    pairs = compute_pairwise_overlaps(region_sets).select(
        "together", inline(directed_pairs)
    )
    return pairs.select(
        "origin", "region", share.alias("share"), affinity.alias("affinity")
    )


def _recommend_regions(histories: DataFrame, top_k: int) -> DataFrame:
    """Return the ``proposed`` and most ``popular`` eligible regions per set of known regions.

    A region's score is its mean affinity with the known regions. There are far fewer distinct sets
    than videos, and each collected list has at most one element per region.
    """

    def collect_top_regions(score: Column) -> Column:
        return F.slice(sort_array(collect_list(struct(-score, "region"))), 1, top_k)[
            "region"
        ]

    origins = (
        histories.select("known").distinct().withColumn("origin", explode("known"))
    )
    return (
        lookup_join(origins, _compute_region_affinities(histories), ["origin"])
        .filter(~array_contains("known", col("region")))
        .groupBy("known", "region", "share")
        .agg(avg(col("affinity").cast("decimal(13, 12)")).alias("affinity"))
        .groupBy("known")
        .agg(
            collect_top_regions(col("affinity")).alias("proposed"),
            collect_top_regions(col("share")).alias("popular"),
        )
    )


def predict_next_regions(pages: DataFrame, top_k: int = 3) -> ScoringResult:
    """Rank the ``top_k`` most likely next regions for each video, excluding its known regions.

    For videos with three or more regions, the last region is held out of all training. The metrics
    are the hit rates of the recommendations and of a popularity baseline on that holdout.
    """
    with scratch_folder(pages.sparkSession) as scratch:
        histories = materialize(_build_region_histories(pages), scratch)
        recommendations = _recommend_regions(histories.drop("held_out"), top_k)
        videos = materialize(lookup_join(histories, recommendations, ["known"]))

    def hit_rate(regions_col: str) -> Column:
        return avg(array_contains(regions_col, col("held_out")).cast("int"))

    rates = [
        hit_rate("proposed").alias("hit_rate"),
        hit_rate("popular").alias("baseline_hit_rate"),
    ]
    metrics = videos.agg(*rates).first().asDict()
    logger.info("Next regions: %s", metrics)
    ranked_df = videos.select(
        "id", posexplode("proposed").alias("place", "region"), "held_out"
    )
    return ScoringResult(ranked_df.withColumn("place", col("place") + 1), metrics)
