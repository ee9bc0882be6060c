"""Deduplicate observations to one row per key and upsert those rows into a table.

Deduplication uses aggregations rather than windows. Each task partially aggregates its rows
before the shuffle, so a hot key reaches its reducer as one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from chartstate.spec import VIDEOS, TableSpec

# Columns holding the sort keys of a state's first and last observations.
ORDER_COLUMNS = ("first_order", "last_order")


def align_columns(df: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Select the spec's columns by name, reordered and cast to match the table schema."""
    return df.to(spec.schema)


def expand_struct(df: DataFrame, *columns: str) -> DataFrame:
    """Replace struct columns with their fields."""
    return df.select("*", *(f"{column}.*" for column in columns)).drop(*columns)


def _pick_row_struct(
    agg_fn: Callable[..., Column], columns: list[str], order_by: Sequence[str]
) -> Column:
    """Return a struct of ``columns`` from the row selected by ``min_by`` or ``max_by``."""
    if len(order_by) > 1:
        return agg_fn(struct(*columns), struct(*order_by))
    # Keeping structs out of the aggregation buffer avoids a sort for numbers and timestamps.
    return struct(*(agg_fn(name, order_by[0]).alias(name) for name in columns))


def dedupe_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the last row for each key, without mixing values from different rows.

    Null keys form one group, and the ``order_by`` columns must not be null. ``count_as`` names an
    optional extra column for the key's input row count.
    """
    last_row = _pick_row_struct(
        max_by, [name for name in df.columns if name not in key], order_by
    )
    count_cols = [col("_rows").alias(count_as)] if count_as else []
    deduped_df = df.groupBy(*key).agg(
        last_row.alias("_last"), count("*").alias("_rows")
    )
    return expand_struct(deduped_df, "_last").select(*df.columns, *count_cols)


def first_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key, without mixing values from different rows."""
    first_row = _pick_row_struct(
        min_by, [name for name in df.columns if name not in key], order_by
    )
    deduped_df = df.groupBy(*key).agg(first_row.alias("_first"))
    return expand_struct(deduped_df, "_first").select(*df.columns)


def observations_to_states(
    observations: DataFrame, sort_key: Column, spec: TableSpec = VIDEOS
) -> DataFrame:
    """Convert each observation to a single-observation state row ordered by ``sort_key``."""
    return observations.select(
        *spec.columns,
        sort_key.alias("first_order"),
        sort_key.alias("last_order"),
        lit(1).cast("bigint").alias("observations"),
    )


def compute_current_state(states: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Aggregate states to one row per key, equivalent to upserting them all in order.

    Insert-only columns (``spec.kept``) come from the state with the lowest ``first_order``, and
    overwritten columns from the one with the highest ``last_order``. The schema is unchanged, so
    the result can be aggregated again with newer, older or duplicate observations without
    reverting to stale values.
    """
    first_values = min_by(struct(*spec.kept), "first_order").alias("_first")
    last_values = max_by(struct(*spec.overwritten), "last_order").alias("_last")
    aggregated_df = states.groupBy(spec.key).agg(
        first_values,
        last_values,
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.sum("observations").alias("observations"),
    )
    return expand_struct(aggregated_df, "_first", "_last").select(*states.columns)


def _outer_join_by_key(
    target: DataFrame, source: DataFrame, spec: TableSpec
) -> DataFrame:
    """Full outer join on the key, with the two sides as nullable structs ``_old`` and ``_new``."""

    def pack_row(df: DataFrame, name: str) -> DataFrame:
        return df.select(spec.key, struct(*df.drop(spec.key).columns).alias(name))

    return pack_row(target, "_old").join(
        pack_row(source, "_new"), spec.key, "full_outer"
    )


def merge_by_key(
    target: DataFrame, source: DataFrame, spec: TableSpec = VIDEOS
) -> DataFrame:
    """Upsert ``source`` into ``target``. Both must have one row per key.

    New keys are inserted. For existing keys, the ``spec.overwritten`` columns are updated, even to
    null or a lower number, and the others are preserved, even if null. No rows are deleted. Target
    columns that are not in the spec are also preserved, and are null for new keys.
    """
    old, new = col("_old"), col("_new")
    values = {name: old[name] for name in target.columns if name != spec.key}
    values |= {
        name: when(old.isNull(), new[name]).otherwise(old[name]) for name in spec.kept
    }
    values |= {
        n: when(new.isNull(), old[n]).otherwise(new[n]) for n in spec.overwritten
    }
    joined_df = _outer_join_by_key(target, align_columns(source, spec), spec)
    return joined_df.withColumns(values).select(*target.columns)


def merge_in_order(
    target: DataFrame, states: DataFrame, spec: TableSpec = VIDEOS
) -> DataFrame:
    """Upsert one state per key without letting late data revert a row to stale values.

    Precedence follows ``compute_current_state``. ``first_order`` and ``last_order`` are added to
    the target if missing. Rows where they are null came from another write path and are treated
    as older than any state.
    """
    first, last = ORDER_COLUMNS
    missing_cols = [name for name in ORDER_COLUMNS if name not in target.columns]
    target = target.withColumns(
        {n: lit(None).cast(states.schema[n].dataType) for n in missing_cols}
    )
    old, new = col("_old"), col("_new")
    is_earlier = old.isNull() | (new[first] < old[first])
    is_later = new.isNotNull() & (old[last].isNull() | (new[last] > old[last]))

    values = {name: old[name] for name in target.columns if name != spec.key}
    for use_new, names in (
        (is_earlier, [*spec.kept, first]),
        (is_later, [*spec.overwritten, last]),
    ):
        values |= {
            name: when(use_new, new[name]).otherwise(old[name]) for name in names
        }
    return (
        _outer_join_by_key(target, states, spec)
        .withColumns(values)
        .select(*target.columns)
    )


def with_merge_actions(
    after_df: DataFrame,
    before_df: DataFrame,
    source: DataFrame,
    spec: TableSpec = VIDEOS,
) -> DataFrame:
    """Add an ``action`` column describing how upserting ``source`` affected each row.

    The action is ``inserted``, ``updated`` (even if no value changed) or ``untouched``. Only the
    key column is read from ``source`` and from the pre-merge snapshot ``before_df``.
    """
    existing_keys = before_df.select(spec.key, lit("updated").alias("action"))
    actions = source.select(spec.key).distinct().join(existing_keys, spec.key, "left")
    labeled_df = after_df.join(actions.fillna({"action": "inserted"}), spec.key, "left")
    return labeled_df.fillna({"action": "untouched"})
