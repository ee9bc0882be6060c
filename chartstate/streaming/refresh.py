"""Streaming upserts from the log into the video table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from chartstate.operators.messages import select_valid_records, triage_messages
from chartstate.operators.state import observations_to_states, compute_current_state
from chartstate.plans.quarantine import quarantine_invalid_messages
from chartstate.sources.files import Location
from chartstate.sources.table import Table
from chartstate.sources.upserts import Target
from chartstate.spec import LOG_ORDER
from chartstate.streaming.runs import iter_pending_batches


def refresh_incremental(
    messages: DataFrame, table: Target, quarantine: Table, checkpoint: Location
) -> int:
    """Upsert pending messages, quarantine invalid ones, and return the number of batches applied.

    The table may be in Parquet or in a database. In addition to the spec's columns, it stores the
    log position of each key's first and last message. A late or duplicate message therefore never
    overwrites newer data, and the result does not depend on how the log is split into runs.
    """
    table.ensure()
    spec, batch_count = table.spec, 0
    for batch in iter_pending_batches(triage_messages(messages, spec), checkpoint):
        quarantine_invalid_messages(batch.rows, quarantine)
        updates = observations_to_states(
            select_valid_records(batch.rows), struct(*LOG_ORDER), spec
        )
        table.upsert_in_order(compute_current_state(updates, spec))
        batch_count += 1
    return batch_count
