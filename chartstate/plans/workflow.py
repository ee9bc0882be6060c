"""Workflow that publishes new pages and refreshes the table, to be scheduled every half hour."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from chartstate.functions.clock import MINUTE
from chartstate.operators.pages import DEFAULT_REGIONS, PAGE_LIMIT
from chartstate.plans.ingest import IngestReport
from chartstate.plans.refresh import RefreshReport, refresh_from_log
from chartstate.sources.files import CommitLog, Location
from chartstate.sources.log import Log
from chartstate.sources.table import Table
from chartstate.sources.upserts import Target
from chartstate.streaming.ingest import ingest_arriving_pages

logger = logging.getLogger(__name__)

RETRY_DELAY = 5 * MINUTE

Result = TypeVar("Result")


@dataclass(frozen=True)
class WorkflowReport:
    ingest: IngestReport
    refresh: RefreshReport


def retry_once(task: Callable[[], Result], delay: float = RETRY_DELAY) -> Result:
    """Run an idempotent task, retrying once after ``delay`` seconds if it fails."""
    try:
        return task()
    except Exception as error:
        logger.warning("Retrying in %s seconds after: %s", delay, error)
    time.sleep(delay)
    return task()


def ingest_and_refresh(
    pages: DataFrame,
    log: Log,
    table: Target,
    quarantine: Table,
    checkpoint: Location,
    regions: Sequence[str] | None = DEFAULT_REGIONS,
    limit: int | None = PAGE_LIMIT,
    retry_delay: float = RETRY_DELAY,
    offsets: CommitLog | None = None,
) -> WorkflowReport:
    """Publish pending pages from the ``pages`` stream, then replay the log into the table.

    Each run processes all pages that arrived since the previous run, so missed intervals need no
    backfill. The two tasks share only the log. Each is retried once, and the refresh starts only
    after ingestion succeeds. If ``offsets`` is given, only new messages are replayed.
    """
    ingest_report = retry_once(
        lambda: ingest_arriving_pages(
            pages, log, checkpoint, regions, limit, ordered=True
        ),
        retry_delay,
    )
    refresh_report = retry_once(
        lambda: refresh_from_log(log, table, quarantine, offsets), retry_delay
    )
    return WorkflowReport(ingest_report, refresh_report)
