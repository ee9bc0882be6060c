"""Tests for chart polling with a mocked HTTP client. The URL and responses are synthetic."""

from http.client import IncompleteRead
from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

from chartstate.sources import polling
from tests.support import collect_rows


def test_poll_charts_returns_one_page_per_request_including_failures(
    spark, monkeypatch
):
    def fake_urlopen(url, timeout):
        region = url.rpartition("=")[2]
        if region == "DE":
            raise HTTPError(url, 403, "Forbidden", {}, BytesIO(b"quota used up"))
        if region in ("JP", "KR"):
            raise TimeoutError() if region == "JP" else IncompleteRead(b"")
        return addinfourl(BytesIO(url.encode() + b"\xff"), {}, url, 200)

    monkeypatch.setattr(polling, "urlopen", fake_urlopen)
    charts_df = spark.createDataFrame(
        enumerate(["F&R", "DE", "JP", "KR"]), ["chart_id", "region"]
    )

    pages_df = polling.poll_charts(
        charts_df, "https://charts.example/?n={limit}&r={region}", limit=3
    )

    assert collect_rows(pages_df, "chart_id", "status", "body") == [
        (0, 200, "https://charts.example/?n=3&r=F%26R�"),
        (1, 403, "quota used up"),
        (2, None, None),
        (3, None, None),
    ]
