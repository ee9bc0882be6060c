"""Publish the items of saved chart responses to the log."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from chartstate.operators.pages import (
    DEFAULT_REGIONS,
    FAILED_OUTCOMES,
    PAGE_LIMIT,
    classify_pages,
    explode_items,
    select_regions,
)
from chartstate.sources.log import Log
from chartstate.sources.table import CommitMetadata

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    pages: int = 0
    failed_pages: int = 0
    messages: int = 0


def publish_items(
    classified_df: DataFrame,
    log: Log,
    limit: int | None = PAGE_LIMIT,
    metadata: CommitMetadata | None = None,
) -> int:
    """Append the first ``limit`` items of each classified page to the log, without validation."""
    items = explode_items(classified_df, limit)
    return log.append(
        items.select(col("fetched_at").alias("timestamp"), "value"), metadata
    )


def page_count_aggregates() -> list[Column]:
    """Return aggregates over classified pages for the page counts in an ``IngestReport``."""
    is_failed = col("outcome").isin(*FAILED_OUTCOMES)
    return [count("*").alias("pages"), count_if(is_failed).alias("failed_pages")]


def ingest_pages(
    pages: DataFrame,
    log: Log,
    regions: Sequence[str] | None = DEFAULT_REGIONS,
    limit: int | None = PAGE_LIMIT,
) -> IngestReport:
    """Publish the first ``limit`` items of each page in ``regions``, one message per item.

    Failed polls are counted and skipped. Nothing is written if there are no items, and an error
    from the log fails the run. Runs in a single pass over the pages, without a shuffle.
    """
    metrics = Observation()
    classified_df = classify_pages(select_regions(pages, regions))
    published_count = publish_items(
        classified_df.observe(metrics, *page_count_aggregates()), log, limit
    )
    report = IngestReport(messages=published_count, **metrics.get)
    logger.info("%s", report)
    return report
