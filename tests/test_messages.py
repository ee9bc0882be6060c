"""Tests for parsing and validating messages and pages. The corrupted values are synthetic."""

import json
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.types import LongType

from chartstate.operators.messages import (
    check_messages,
    parse_messages,
    parse_valid_messages,
)
from chartstate.operators.pages import (
    extract_chart_entries,
    classify_pages,
    explode_items,
)
from chartstate.plans.refresh import refresh_full
from chartstate.sources.upserts import KeyedTable
from chartstate.spec import VIDEOS, Field, TableSpec
from tests.support import make_df, make_log_df, make_page, collect_rows, video


def test_check_messages_reports_validity_and_violations(spark):
    cases = [
        (video("a"), ""),
        (video("a", views="many", publishedAt="soon"), ""),
        ({"id": "a", "snippet": None}, ""),
        (video("é" * 255), ""),
        (video("😀" * 255 + "   "), ""),
        (video("a", title="t" * 50_000), ""),
        (None, "null_id"),
        (b" \n", "null_id"),
        ({"ID": "a"}, "null_id"),
        (video("x" * 256), "long_id"),
        (video("x" * 255 + "\t"), "long_id"),
        (
            video(None, etag="e" * 256, channelId="c" * 256),
            "null_id,long_etag,long_channelId",
        ),
        (video("a", channelTitle="n" * 256), "long_channelTitle"),
        (b'{"id": "a", "snippet": {"ti', "corrupt"),
        (b'[{"id": "a"}]', "corrupt"),
        (b"null", "corrupt"),
        (b"\xff\xfe", "corrupt"),
        ({"id": "a", "statistics": "12"}, "corrupt"),
        ({"id": "a", "snippet": ""}, "corrupt"),
        ({"id": "a", "snippet": []}, "corrupt"),
    ]
    checked_df = check_messages(make_log_df(spark, *(value for value, _ in cases)))
    assert collect_rows(checked_df, "offset", "valid", "violations") == [
        (offset, not violations, violations)
        for offset, (_, violations) in enumerate(cases)
    ]


def test_trims_only_trailing_spaces_beyond_max_length(spark):
    ids = ["a  ", "x" * 254 + "   ", "x" * 300]
    checked_df = check_messages(make_log_df(spark, *map(video, ids)))
    assert collect_rows(checked_df, "offset", "id") == [
        (0, "a  "),
        (1, "x" * 254 + " "),
        (2, "x" * 300),
    ]


def test_corrupt_message_parses_to_null_fields(spark):
    parsed_df = parse_messages(make_log_df(spark, json.dumps(video("a")).encode()[:-2]))
    assert collect_rows(parsed_df, "corrupt", *VIDEOS.columns) == [(True, *[None] * 11)]


def test_non_string_values_and_invalid_utf8_parse_as_strings(spark):
    value = b'{"id": 7, "etag": [1, true], "snippet": {"title": "a\xffb\xe2\x82"}}'
    parsed_df = parse_messages(make_log_df(spark, value))
    assert collect_rows(parsed_df, "id", "etag", "title") == [("7", "[1,true]", "a�b�")]


@pytest.fixture(params=["messages", "pages", "pages with a stray item"])
def read_back(request, spark):
    """Return a function that parses JSON as messages or page items and collects selected columns."""

    def parse_payloads(payloads, *columns):
        if request.param == "messages":
            parsed_df = parse_valid_messages(
                make_log_df(spark, *(payload.encode() for payload in payloads)), columns
            )
        else:
            items = payloads if request.param == "pages" else [*payloads, '"stray"']
            body = f'{{"items": [{", ".join(items)}]}}'
            parsed_df = extract_chart_entries(
                make_df(spark, "chart_pages", [make_page(1, body)]), columns
            )
        return collect_rows(parsed_df, "id", *columns)

    return parse_payloads


def test_numbers_are_parsed_from_original_literals(read_back):
    literals = ["12345678.9", "25000000.0", "1e3", "1.50", "-0", "[1.50,-2E+400]"]
    template = '{"id": N, "statistics": {"viewCount": N }, "etag": ": 1.0,"}'
    payloads = [template.replace("N", literal) for literal in literals]
    view_counts = [12_345_678, 25_000_000, None, 1, 0, None]
    expected = sorted(
        (literal, count, ": 1.0,") for literal, count in zip(literals, view_counts)
    )
    assert read_back(payloads, "viewCount", "etag") == expected


def test_malformed_tags_do_not_drop_message_or_string_tags(read_back):
    cases = {
        '[{"k":1,"k":2},"x"]': ["x"],
        '[1.5, "1.5", " \\" y", "[z]", true, null, ["w"]]': ["1.5", ' " y', "[z]"],
        '"[\\"x\\"]"': None,
        '{"k":1,"k":2}': None,
        "[]": [],
    }
    payloads = [
        f'{{"id":"{n}","snippet":{{"title":"[t]","tags":{raw_tags}}}}}'
        for n, raw_tags in enumerate(cases)
    ]
    expected = [(str(n), "[t]", tags) for n, tags in enumerate(cases.values())]
    assert read_back(payloads, "title", "tags") == expected


@pytest.mark.parametrize("title", ["plain", '{curly \\" too}'])
def test_explode_items_preserves_numeric_precision(spark, title):
    item = (
        f'{{"title": "{title}", "n": [0.12345678901234567890123, 1e400, {10**41 + 1}]}}'
    )
    pages_df = make_df(spark, "chart_pages", [make_page(1, f'{{"items": [{item}]}}')])
    [(payload,)] = collect_rows(explode_items(classify_pages(pages_df)), "value")
    parse_lossless = partial(json.loads, parse_float=Decimal)
    assert parse_lossless(payload) == parse_lossless(item)


def test_classify_pages_assigns_first_matching_outcome(spark):
    cases = [
        (None, [video("a")], "transport_error"),
        (400, [video("a")], "http_error"),
        (200, None, "bad_body"),
        (200, "<html>", "bad_body"),
        (200, '{"items": [{"id": "a"}', "bad_body"),
        (200, "[]", "bad_body"),
        (200, '{"items":[{"id":"a"}]},null]}<html>', "bad_body"),
        (200, "{}", "empty"),
        (200, '{"items": "none"}', "empty"),
        (200, [], "empty"),
        (399, [None], "good"),
    ]
    pages = [
        make_page(n, body, status=status) for n, (status, body, _) in enumerate(cases)
    ]
    classified_df = classify_pages(make_df(spark, "chart_pages", pages))
    assert collect_rows(classified_df, "page_id", "outcome") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_explode_items_preserves_json_values_of_any_type(spark):
    bodies = [
        [
            {
                "id": "a",
                "new": {"deep": [None, 1.5, "é\n"]},
                "empty": None,
                "big": 10**40,
            }
        ],
        [None, 5, "text", '{"id": "a"}', [1], True, video("b")],
    ]
    pages_df = make_df(
        spark, "chart_pages", [make_page(n, body) for n, body in enumerate(bodies)]
    )
    items = collect_rows(
        explode_items(classify_pages(pages_df)), "page_id", "position", "value"
    )
    assert [json.loads(value) for _, _, value in items] == bodies[0] + bodies[1]


def test_invalid_and_duplicate_items_leave_gaps_in_chart_positions(spark):
    corrupt_item = {"id": "b", "snippet": "text"}
    items = [video("a"), corrupt_item, video("a"), "", [], video("b"), video(None)]
    pages_df = make_df(
        spark,
        "chart_pages",
        [make_page(1, items), make_page(1, items), make_page(2, [video("c")])],
    )
    entries = collect_rows(extract_chart_entries(pages_df), "page_id", "position", "id")
    assert entries == [(1, 1, "a"), (1, 6, "b"), (2, 1, "c")]


def test_full_refresh_supports_custom_table_spec(spark, folder, quarantine):
    fields = (
        Field("code"),
        Field("about.name"),
        Field("about.fans", LongType(), overwritten=True),
    )
    channels_table = KeyedTable(folder / "channels", TableSpec("code", fields))
    for name, fans in (("first", "1"), ("second", "2.5")):
        log_df = make_log_df(
            spark, {"code": "c", "about": {"name": name, "fans": fans}}
        )
        refresh_full(log_df, channels_table, quarantine)
    assert collect_rows(channels_table.read()) == [("c", "first", 2)]
