"""Streaming ingestion of chart page files into the log."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from chartstate.operators.pages import (
    PAGE_LIMIT,
    PAGE_ORDER,
    classify_pages,
    limit_items,
    select_regions,
)
from chartstate.plans.ingest import IngestReport, page_count_aggregates, publish_items
from chartstate.sources.files import Location
from chartstate.sources.log import Log
from chartstate.streaming.runs import iter_pending_batches

logger = logging.getLogger(__name__)


def _sort_by_poll_order(pages: DataFrame) -> DataFrame:
    """Sort pages in poll order. The row id tiebreaker lets duplicate pages spread across tasks."""
    with_row_id = pages.withColumn("_row", monotonically_increasing_id())
    return with_row_id.orderBy(*PAGE_ORDER, "_row").drop("_row")


def ingest_arriving_pages(
    pages: DataFrame,
    log: Log,
    checkpoint: Location,
    regions: Sequence[str] | None = None,
    limit: int | None = PAGE_LIMIT,
    ordered: bool = False,
) -> IngestReport:
    """Publish the items of all pages in the stream that no earlier run has published.

    Failed polls are counted and skipped. Even if a run is interrupted, each page file is delivered
    exactly once to a file log and at least once to Kafka. ``ordered`` adds a sort so that, in a
    file log, even pages with the same fetch timestamp are ordered by ``page_id``.
    """
    classified = classify_pages(select_regions(pages, regions))
    truncated = classified.withColumn("items", limit_items(col("items"), limit))
    counts: Counter[str] = Counter()
    for batch in iter_pending_batches(truncated, checkpoint):
        batch_pages = _sort_by_poll_order(batch.rows) if ordered else batch.rows
        counts["messages"] += publish_items(batch_pages, log, limit, batch.marks)
        counts.update(batch.rows.agg(*page_count_aggregates()).first().asDict())
    report = IngestReport(**counts)
    logger.info("%s", report)
    return report
