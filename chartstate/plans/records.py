"""Upsert exported records into the video table, or rebuild the table from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, struct

from chartstate.operators.constraints import filter_valid_rows
from chartstate.operators.messages import check_messages
from chartstate.operators.state import (
    observations_to_states,
    compute_current_state,
    dedupe_by_key,
)
from chartstate.sources.upserts import Target
from chartstate.spec import RECORD_ORDER, VIDEOS, TableSpec

_OBSERVATION_ORDER = (
    "struct<time: timestamp, from_log: boolean, partition: int, place: bigint>"
)


def get_latest_records(records: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Return the latest record for each key, without validation. Null keys form one group."""
    return dedupe_by_key(records, [spec.key], RECORD_ORDER)


def get_latest_valid_records(records: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Return the latest valid record for each key."""
    return get_latest_records(filter_valid_rows(records, spec), spec)


def load_records(records: DataFrame, table: Target) -> None:
    """Upsert the latest valid record for each key, creating the table if it does not exist."""
    table.ensure()
    table.upsert(get_latest_valid_records(records, table.spec))


def rebuild_state(
    records: DataFrame, messages: DataFrame, spec: TableSpec = VIDEOS
) -> DataFrame:
    """Rebuild the table as if every valid record and message were upserted in time order.

    On equal timestamps, records sort before messages. ``first_seen``, ``last_seen`` and
    ``observations`` describe each key's history, counting duplicate exports of a record once.
    """
    records = filter_valid_rows(records, spec)
    record_order = struct("observed_at", lit(False), lit(0), "record_id")
    message_order = struct("timestamp", lit(True), "partition", "offset")
    record_states = observations_to_states(
        records, record_order.cast(_OBSERVATION_ORDER), spec
    )
    log_states = observations_to_states(
        check_messages(messages, spec).filter("valid"),
        message_order.cast(_OBSERVATION_ORDER),
        spec,
    )
    # Duplicate records affect only a key's count, not its first or last values. Counting distinct
    # records separately needs just two columns and avoids shuffling all the text to deduplicate.
    record_counts = records.groupBy(spec.key).agg(
        count_distinct("record_id").alias("observations")
    )
    states = log_states.unionByName(
        record_states.drop("observations"), allowMissingColumns=True
    )
    states = states.unionByName(record_counts, allowMissingColumns=True)
    return compute_current_state(states, spec).select(
        *spec.columns,
        col("first_order.time").alias("first_seen"),
        col("last_order.time").alias("last_seen"),
        "observations",
    )
