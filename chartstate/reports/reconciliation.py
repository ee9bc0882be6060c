"""Reports that reconcile the video table with its sources and preview the effect of a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when
from pyspark.sql.types import TimestampNTZType

from chartstate.functions.conversions import format_timestamp
from chartstate.functions.reshaping import unpivot_columns
from chartstate.operators.messages import get_latest_messages
from chartstate.spec import VIDEOS, TableSpec


def _join_stored_and_current(
    store: DataFrame, messages: DataFrame, columns: list[str], how: str
) -> DataFrame:
    """Join each video's latest valid message (``current``) to its table row (``stored``)."""
    values = struct(*columns)
    current = get_latest_messages(messages, columns).select(
        "id", values.alias("current")
    )
    return current.join(store.select("id", values.alias("stored")), "id", how)


def change_feed(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the changes a refresh would make to each video in the log, without applying them.

    ``erased_columns`` lists the columns whose stored values would be overwritten with null.
    """
    stored = col("stored")
    current = col("current")
    changed, nulled = [], []
    for name in VIDEOS.overwritten:
        changed.append(
            when(stored.isNotNull() & ~stored[name].eqNullSafe(current[name]), name)
        )
        nulled.append(when(stored[name].isNotNull() & current[name].isNull(), name))
    action = when(stored.isNull(), "insert").when(stored != current, "update")
    return _join_stored_and_current(store, messages, VIDEOS.overwritten, "left").select(
        "id",
        action.otherwise("no_change").alias("action"),
        concat_ws(",", *changed).alias("changed_columns"),
        concat_ws(",", *nulled).alias("erased_columns"),
        stored["viewCount"].alias("old_views"),
        current["viewCount"].alias("new_views"),
    )


def insert_only_column_drift(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Find insert-only values that differ from the source. Upserts never correct these."""

    def format_value(side: str, name: str) -> Column:
        is_timestamp = VIDEOS.schema[name].dataType == TimestampNTZType()
        return format_timestamp(col(side)[name]) if is_timestamp else col(side)[name]

    values = {
        name: {
            f"{side}_value": format_value(side, name) for side in ("stored", "current")
        }
        for name in VIDEOS.kept
    }
    return (
        _join_stored_and_current(store, messages, VIDEOS.kept, "inner")
        .select("id", unpivot_columns("column_name", values))
        .filter(~col("stored_value").eqNullSafe(col("current_value")))
    )


def table_differences(
    actual: DataFrame, expected: DataFrame, spec: TableSpec = VIDEOS
) -> DataFrame:
    """Return one row per key that differs between two tables, or no rows if they are equal.

    ``finding`` is ``missing`` for a key only in ``expected``, ``unexpected`` for a key only in
    ``actual``, and otherwise ``differs``, with the column names in ``differing_columns``.
    """
    value_cols = [name for name in spec.columns if name != spec.key]
    actual_row = col("have")
    expected_row = col("want")
    joined = actual.select(spec.key, struct(*value_cols).alias("have")).join(
        expected.select(spec.key, struct(*value_cols).alias("want")),
        spec.key,
        "full_outer",
    )
    mismatches = [
        when(~actual_row[name].eqNullSafe(expected_row[name]), name)
        for name in value_cols
    ]
    unmatched_status = when(actual_row.isNull(), "missing").when(
        expected_row.isNull(), "unexpected"
    )
    differing_cols = when(
        unmatched_status.isNull(), concat_ws(",", *mismatches)
    ).otherwise("")
    return joined.filter(~actual_row.eqNullSafe(expected_row)).select(
        spec.key,
        unmatched_status.otherwise("differs").alias("finding"),
        differing_cols.alias("differing_columns"),
    )
