"""Poll charts over HTTP from the executors."""

from collections.abc import Iterator
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from chartstate.operators.pages import PAGE_LIMIT

_RESPONSE_SCHEMA = (
    "chart_id bigint, region string, fetched_at timestamp, status int, body string"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "chart_id": pa.int64(),
        "region": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


def poll_charts(
    charts: DataFrame,
    url: str,
    limit: int = PAGE_LIMIT,
    timeout: float = 30.0,
    max_connections: int = 16,
) -> DataFrame:
    """Fetch one page for each ``chart_id`` and ``region``, and return the unvalidated responses.

    ``url`` may contain the placeholders ``{chart_id}``, ``{region}`` and ``{limit}``. A failed
    request still produces a row, with the HTTP error status, or a null status if no response
    arrives within ``timeout`` seconds. Every action on the result repeats the requests, so save it
    once and read from the saved pages.
    """

    def fetch_page(page_url: str) -> tuple[int | None, str | None]:
        try:
            try:
                response = urlopen(page_url, timeout=timeout)
            except HTTPError as error_response:
                response = error_response
            with response:
                return response.status or 200, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None

    def poll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chart_id, region in zip(*batch.to_pydict().values()):
                page_url = url.format(
                    chart_id=chart_id, region=quote(region, safe=""), limit=limit
                )
                page = (
                    chart_id,
                    region,
                    datetime.now(timezone.utc),
                    *fetch_page(page_url),
                )
                yield pa.record_batch(
                    [[value] for value in page], schema=_RESPONSE_ARROW_SCHEMA
                )

    requests_df = charts.select(col("chart_id").cast("bigint"), "region")
    responses_df = requests_df.repartition(max_connections, "chart_id").mapInArrow(
        poll_partition, _RESPONSE_SCHEMA
    )
    return responses_df.select(xxhash64("chart_id", "fetched_at").alias("page_id"), "*")
