"""Schema migration that adds and backfills log fields the video table previously dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from chartstate.plans.refresh import last_valid_messages
from chartstate.sources.table import Table
from chartstate.sources.upserts import KeyedTable
from chartstate.spec import Field

FORWARDED_FIELDS = (
    Field("statistics.favoriteCount", LongType(), overwritten=True),
    Field("snippet.categoryId", overwritten=True),
    Field("snippet.tags", overwritten=True, separator="|"),
)


def add_columns(
    messages: DataFrame,
    table: KeyedTable,
    quarantine: Table,
    fields: Sequence[Field] = FORWARDED_FIELDS,
) -> list[str]:
    """Add missing fields to the table, backfilled from each key's latest valid message.

    Returns the names of the new columns. A key without a valid message gets nulls, and no row is
    added, removed or otherwise changed. The migration is atomic. If no column is missing, no data
    is read or written. Later refreshes update the new columns only if the table is opened with a
    spec that is ``widened`` by the same fields.
    """
    table.ensure()
    existing_cols = table.read().columns
    key = table.spec.key
    missing_fields = [field for field in fields if field.name not in existing_cols]
    new_cols = [field.name for field in missing_fields]
    if missing_fields:
        spec = table.spec.narrowed().widened(*missing_fields)
        with last_valid_messages(messages, spec, quarantine) as (latest_df, _):
            backfill_df = latest_df.select(key, *new_cols)
            table.rewrite(
                lambda df: df.join(backfill_df, key, "left").select(
                    *existing_cols, *new_cols
                )
            )
    return new_cols
