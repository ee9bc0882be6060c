"""Co-occurrence counts for pairwise reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

TILE = 32


def count_co_occurrences(sets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """For each group and pair ``a < b``, sum the ``weight`` of the sets that contain both.

    Each input row is one set, with its distinct elements in the ``members`` array. Sets are split
    into tiles of at most ``TILE`` by ``TILE`` pairs. A single shuffle aggregates identical tiles
    and distributes the rest, so a frequent set is exploded only once and a large set is spread
    across many tasks.
    """
    members = col("members")

    def explode_tile_starts(start: Column) -> Column:
        return explode(sequence(start, size(members), lit(TILE)))

    tiles = (
        sets.select(*group_cols, "weight", sort_array(members).alias("members"))
        .filter(size(members) > 1)
        .withColumn("left", explode_tile_starts(lit(1)))
        .withColumn("right", explode_tile_starts(col("left")))
        .withColumns(
            {side: F.slice(members, col(side), TILE) for side in ("left", "right")}
        )
        .groupBy(*group_cols, "left", "right")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        tiles.withColumn("a", explode("left"))
        .withColumn("b", explode("right"))
        .filter(col("a") < col("b"))
        .groupBy(*group_cols, "a", "b")
        .agg(F.sum("weight").alias("together"))
    )


def compute_pairwise_overlaps(
    sets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute all pairwise overlaps, including zeros, in a low-cardinality domain such as regions.

    Returns each pair ``a < b``, the number of sets that contain each member (``sets_a``,
    ``sets_b``) and the number that contain both (``together``). ``sets`` is scanned more than once.
    """
    member_counts = (
        sets.select(*group_cols, "weight", explode("members").alias("name"))
        .groupBy(*group_cols, "name")
        .agg(F.sum("weight").alias("sets"))
    )
    domain = member_counts.groupBy(*group_cols).agg(
        collect_list(struct("name", "sets")).alias("members")
    )
    all_pairs = count_co_occurrences(
        domain.withColumn("weight", lit(0)), group_cols
    ).select(
        *group_cols,
        *(col(f"{side}.name").alias(side) for side in "ab"),
        *(col(f"{side}.sets").alias(f"sets_{side}") for side in "ab"),
    )
    co_occurrences = count_co_occurrences(sets, group_cols)
    return all_pairs.join(co_occurrences, [*group_cols, "a", "b"], "left").fillna(
        0, ["together"]
    )
