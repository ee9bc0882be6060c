"""Quarantine messages that fail validation, along with their raw bytes and violations."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from chartstate.operators.messages import select_valid_records, refused, triage_messages
from chartstate.sources.files import Location
from chartstate.sources.table import Table
from chartstate.spec import VIDEOS, TableSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitReport:
    accepted: int = 0
    refused: int = 0


def quarantine_invalid_messages(triaged_df: DataFrame, quarantine: Table) -> int:
    """Append invalid messages that are not already quarantined and return the number appended."""
    invalid_df = refused(triaged_df)
    quarantine.ensure(invalid_df.schema)
    new_df = invalid_df.join(quarantine.read(), ["partition", "offset"], "left_anti")
    return quarantine.append(new_df.select(*invalid_df.columns))


class ValidatedLog:
    """A log split into typed records and a quarantine, with every message in exactly one of them.

    They are two partitions of one table, so a single parse and write commits both atomically.
    """

    def __init__(self, location: Location, spec: TableSpec = VIDEOS) -> None:
        self._table = Table(location, partition_by=["valid"])
        self._spec = spec

    def replace(self, messages: DataFrame) -> SplitReport:
        """Overwrite the table with ``messages``, split into valid and invalid partitions."""
        metrics, is_valid = Observation(), col("valid")
        counts = count_if(is_valid).alias("accepted"), count_if(~is_valid).alias(
            "refused"
        )
        self._table.replace(
            triage_messages(messages, self._spec).observe(metrics, *counts)
        )
        report = SplitReport(**metrics.get)
        logger.info("%s", report)
        return report

    def records(self) -> DataFrame:
        """Return the valid messages as typed records."""
        return select_valid_records(self._table.read())

    def quarantine(self) -> DataFrame:
        """Return the invalid messages with their raw bytes and violations."""
        return refused(self._table.read())
