"""Exact ranks, quantiles and top-N rows for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, spark_partition_id, when

from chartstate.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle (``WindowGroupLimit``), so a group's
    reducer receives at most ``n`` rows per task rather than the whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def compute_value_ranks(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative row counts for each distinct non-null value in each group.

    ``below`` counts the group's rows with a lower value, ``up_to`` those with at most this value,
    and ``total`` all rows with a non-null value. The grouping columns must not be null.

    Rows are first counted per value. The distinct values are then range-partitioned and ranked
    within each partition, and the partition totals give the offsets to group-wide ranks.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    # Range bounds are sampled, so materialize to give both uses below the same partition IDs.
    partitioned_df = materialize(
        counts.repartitionByRange(*group_by, value_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_by)
    offsets_df = (
        partitioned_df.groupBy(*group_by, "slice")
        .agg(F.sum("count").alias("rows"))
        .select(
            *group_by,
            "slice",
            (F.sum("rows").over(group_window.orderBy("slice")) - col("rows")).alias(
                "start"
            ),
            F.sum("rows").over(group_window).alias("total"),
        )
    )
    slice_window = Window.partitionBy(*group_by, "slice").orderBy(value_col)
    return (
        partitioned_df.join(offsets_df, [*group_by, "slice"])
        .withColumn("up_to", col("start") + F.sum("count").over(slice_window))
        .select(
            *group_by,
            value_col,
            (col("up_to") - col("count")).alias("below"),
            "up_to",
            "total",
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles, linearly interpolated, for each group with non-null values.

    Unlike ``percentile``, this never holds a group's values in memory.
    """

    def value_at(index: Column) -> Column:
        contains_index = (col("below") <= index) & (index < col("up_to"))
        return F.max(when(contains_index, col(value_col).cast("double")))

    def quantile(probability: float) -> Column:
        index = (col("total") - 1) * probability
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    ranks = compute_value_ranks(df, group_by, value_col)
    return ranks.groupBy(*group_by).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )
