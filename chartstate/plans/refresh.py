"""Batch jobs that refresh the video table from the message log.

Each job supports both Parquet and SQL database targets.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from chartstate.operators.constraints import build_violation_conditions
from chartstate.operators.messages import (
    select_valid_records,
    check_messages,
    triage_messages,
)
from chartstate.operators.offsets import (
    offsets_from_json,
    offsets_to_json,
    get_unread_messages,
)
from chartstate.operators.state import dedupe_by_key
from chartstate.plans.quarantine import quarantine_invalid_messages
from chartstate.sources.files import CommitLog
from chartstate.sources.log import Log
from chartstate.sources.table import Table
from chartstate.sources.upserts import Target
from chartstate.sources.workspace import materialize, scratch_folder
from chartstate.spec import LOG_ORDER, TableSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    messages: int = 0
    refused: int = 0
    upserted: int = 0


class ConstraintViolation(ValueError):
    """Raised when rows to be loaded violate the table's constraints.

    Attributes:
        messages: The number of messages read.
        survivors: The number of rows left after deduplicating by key.
        violations: The number of deduplicated rows that violate a constraint.
        rules: The number of failing rows for each violated constraint.
    """

    def __init__(
        self, messages: int, survivors: int, violations: int, **rule_counts: int
    ) -> None:
        self.messages = messages
        self.survivors = survivors
        self.violations = violations
        self.rules = {rule: count for rule, count in rule_counts.items() if count}
        summary = ", ".join(f"{rule} ({count})" for rule, count in self.rules.items())
        super().__init__(
            f"{violations} of {survivors} rows break the table's rules: {summary}"
        )


def _total_message_count() -> Column:
    return coalesce(F.sum("messages"), lit(0)).alias("messages")


@contextmanager
def last_valid_messages(
    messages: DataFrame, spec: TableSpec, quarantine: Table
) -> Iterator[tuple[DataFrame, RefreshReport]]:
    """Quarantine invalid messages, then yield the latest valid message per key and a report.

    The log is read and parsed only once. Each invalid message gets a unique deduplication key so
    that it is retained, and only the small deduplicated result is staged until the context exits.
    """
    is_valid = col("valid")
    triaged = triage_messages(messages, spec).withColumn(
        "_place", when(~is_valid, struct("partition", "offset"))
    )
    deduped = dedupe_by_key(
        triaged, [spec.key, "_place"], LOG_ORDER, count_as="messages"
    )
    observation = Observation()
    observed = deduped.observe(
        observation,
        _total_message_count(),
        count_if(~is_valid).alias("refused"),
        count_if(is_valid).alias("upserted"),
    )
    with scratch_folder(messages.sparkSession) as scratch:
        staged = materialize(observed.drop("_place", "messages"), scratch)
        report = RefreshReport(**observation.get)
        if report.refused:
            quarantine_invalid_messages(staged, quarantine)
        yield select_valid_records(staged), report
    logger.info("%s", report)


def refresh_full(
    messages: DataFrame, table: Target, quarantine: Table
) -> RefreshReport:
    """Upsert the latest valid message per key, creating the table if it does not exist.

    Invalid messages are quarantined first, so they never supersede a valid one. The upsert is
    skipped if there are no valid messages.
    """
    table.ensure()
    with last_valid_messages(messages, table.spec, quarantine) as (rows, report):
        if report.upserted:
            table.upsert(rows)
    return report


def refresh_range(
    log: Log, start: datetime, end: datetime, table: Target, quarantine: Table
) -> RefreshReport:
    """Backfill the keys that have a valid message in the given time range.

    Each key gets its latest valid message from the entire log, so a backfill never overwrites a
    current row with stale data.
    """
    table.ensure()
    spec = table.spec
    with last_valid_messages(log.read_between(start, end), spec, quarantine) as (
        rows,
        report,
    ):
        if report.upserted:
            valid = select_valid_records(triage_messages(log.read(), spec))
            table.upsert(
                dedupe_by_key(valid, [spec.key], LOG_ORDER).join(rows, spec.key, "semi")
            )
    return report


def refresh_strict(messages: DataFrame, table: Target) -> RefreshReport:
    """Upsert the latest message per key, enforcing constraints at load time like a database.

    An invalid message is ignored if a later one supersedes it. Corrupt messages have a null key.

    Raises:
        ConstraintViolation: A deduplicated row violates a constraint. The table is left unchanged.
    """
    table.ensure()
    spec = table.spec
    checked = check_messages(messages, spec).select(*LOG_ORDER, *spec.columns, "valid")
    observation = Observation()
    deduped = dedupe_by_key(
        checked, [spec.key], LOG_ORDER, count_as="messages"
    ).observe(
        observation,
        _total_message_count(),
        F.count("*").alias("survivors"),
        count_if(~col("valid")).alias("violations"),
        *(
            count_if(condition).alias(rule)
            for rule, condition in build_violation_conditions(spec).items()
        ),
    )
    with scratch_folder(messages.sparkSession) as scratch:
        staged = materialize(deduped.select(*spec.columns), scratch)
        counts = observation.get
        if counts["violations"]:
            raise ConstraintViolation(**counts)
        if counts["survivors"]:
            table.upsert(staged)
    report = RefreshReport(messages=counts["messages"], upserted=counts["survivors"])
    logger.info("%s", report)
    return report


def refresh_from_offsets(
    messages: DataFrame, table: Target, quarantine: Table, offsets: CommitLog
) -> RefreshReport:
    """Incrementally refresh the table from the messages after the last committed offsets.

    Offsets are committed only after the table is published. If a run fails in between, the next
    run reprocesses the same messages, which is safe because the upsert is idempotent.
    """
    version, entry = offsets.latest()
    committed_offsets = offsets_from_json(entry)
    pending, end_offsets = get_unread_messages(messages, committed_offsets)
    table.ensure()
    if end_offsets == committed_offsets:
        return RefreshReport()
    report = refresh_full(pending, table, quarantine)
    offsets.add(version + 1, offsets_to_json(end_offsets))
    return report


def refresh_from_log(
    log: Log, table: Target, quarantine: Table, offsets: CommitLog | None = None
) -> RefreshReport:
    """Refresh the table from the entire log, or incrementally if ``offsets`` is given."""
    if offsets is None:
        return refresh_full(log.read(), table, quarantine)
    messages = log.read(after=offsets_from_json(offsets.latest()[1]))
    return refresh_from_offsets(messages, table, quarantine, offsets)
