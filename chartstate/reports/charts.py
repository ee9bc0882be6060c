"""Reports on chart positions over time. Failed and empty polls are skipped.

Each chart gains one page every half hour regardless of data volume, so the size of a per-chart
window partition is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    map_zip_with,
    row_number,
    struct,
    when,
)

from chartstate.operators.graphs import iterate_until_converged
from chartstate.operators.pages import (
    PAGE_ORDER,
    extract_chart_entries,
    build_page_rankings,
)
from chartstate.operators.skew import repeated_lookup_join
from chartstate.sources.workspace import materialize, scratch_folder


def _chart_window() -> WindowSpec:
    return Window.partitionBy("chart_id").orderBy(*PAGE_ORDER)


def compute_rank_changes(pages: DataFrame) -> DataFrame:
    """Classify each video's rank change between consecutive pages of a chart.

    The move is ``entered``, ``left``, ``up``, ``down`` or ``same``. A chart's first page produces
    no rows.
    """

    def pair_positions(video_id: Column, current: Column, previous: Column) -> Column:
        return struct(current.alias("position"), previous.alias("previous_position"))

    positions = map_zip_with("lineup", "previous", pair_positions)
    current = col("position")
    previous = col("previous_position")
    move = (
        when(previous.isNull(), "entered")
        .when(current.isNull(), "left")
        .when(current < previous, "up")
        .when(current > previous, "down")
        .otherwise("same")
    )
    return (
        build_page_rankings(pages)
        .withColumn("previous", lag("lineup").over(_chart_window()))
        .select(
            "page_id",
            "chart_id",
            "fetched_at",
            explode(positions).alias("id", "places"),
        )
        .select("page_id", "id", "chart_id", "fetched_at", "places.*")
        .withColumn("move", move)
    )


def find_chart_streaks(pages: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive pages on a chart, numbered per chart and video.

    Numbering the pages partitions the data by chart, so the later steps need no further shuffle.
    """
    page_num = col("number")
    video_window = Window.partitionBy("chart_id", "id").orderBy("number")
    return (
        build_page_rankings(pages)
        .withColumn("number", row_number().over(_chart_window()))
        .withColumn("on_last_page", lead("page_id").over(_chart_window()).isNull())
        .select("*", explode("lineup").alias("id", "position"))
        .withColumn(
            "entered", ~lag(page_num).over(video_window).eqNullSafe(page_num - 1)
        )
        .withColumn("stay", count_if("entered").over(video_window).cast("int"))
        .groupBy("chart_id", "id", "stay")
        .agg(
            F.min("fetched_at").alias("entered_at"),
            F.max("fetched_at").alias("last_seen_at"),
            count("*").alias("pages"),
            F.min("position").alias("best_position"),
            bool_or("on_last_page").alias("ongoing"),
        )
    )


def strength_ratings(pages: DataFrame, tolerance: float = 9e-5) -> DataFrame:
    """Compute one rating per video across all charts, adjusted for opponent strength.

    Each pair of entries on a page is a pairwise comparison (counted in ``duels``), won by the
    higher-ranked entry. A rating is half the win rate plus half the mean opponent rating. Pairs
    are never enumerated: an entry's opponent ratings sum to the page total minus its own rating.
    Each iteration at least halves the error, so the last change bounds the remaining error and
    every rating converges to within ``tolerance`` of its exact value.
    """
    page_window = Window.partitionBy("page_id")
    page_size = count("*").over(page_window)
    entries = extract_chart_entries(pages).select(
        "page_id",
        "id",
        (page_size - 1).alias("duels"),
        (page_size - row_number().over(page_window.orderBy("position"))).alias("wins"),
    )
    opponent_sum = F.sum("rating").over(page_window) - col("rating")
    comparisons, wins = F.sum("duels"), F.sum("wins")
    rating = (wins + F.sum("opponents")) / (2 * comparisons)
    aggregations = [
        comparisons.alias("duels"),
        wins.alias("wins"),
        rating.alias("rating"),
        F.abs(rating - F.max("rating")).alias("change"),
    ]
    with scratch_folder(pages.sparkSession) as scratch:
        entries = materialize(entries.filter(col("duels") > 0), scratch)
        with repeated_lookup_join(entries, ["id"]) as join_ratings:

            def update_ratings(ratings: DataFrame) -> DataFrame:
                rated = join_ratings(ratings.select("id", "rating"))
                return (
                    rated.withColumn("opponents", opponent_sum)
                    .groupBy("id")
                    .agg(*aggregations)
                )

            initial_ratings = entries.groupBy("id").agg(
                (wins / comparisons / 2 + 0.25).alias("rating")
            )
            converged = F.max("change") <= tolerance * F.min("rating")
            ratings = iterate_until_converged(
                initial_ratings, update_ratings, converged, scratch
            )
        return materialize(ratings.drop("change"))
