"""Tests for column functions on edge-case input formats. The malformed strings are synthetic."""

import json
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType, StructType

from chartstate.functions import text
from chartstate.functions.clock import to_utc_date, utc_ntz_to_timestamp
from chartstate.functions.conversions import (
    format_iso_8601,
    format_timestamp,
    parse_counter,
    parse_timestamp,
)
from chartstate.functions.json_text import STRING_ARRAY, parse_payload
from tests.support import evaluate

COUNTER_CASES = {
    "12": 12,
    " 12\t\n": 12,
    "012": 12,
    "+7": 7,
    "-1": -1,
    "-0": 0,
    "12.9": 12,
    "-12.9": -12,
    "12.": 12,
    ".5": 0,
    str(2**63 - 1): 2**63 - 1,
    f"{2**63 - 1}.9": 2**63 - 1,
    str(-(2**63)): -(2**63),
    **dict.fromkeys(
        [str(2**63), "1e3", "1,000", "", " ", ".", "-", "1 2", "\x0012", "١٢", None]
    ),
}
TIMESTAMP_CASES = {
    "2025-03-30T03:30:00Z": datetime(2025, 3, 30, 3, 30),
    "2025-03-30T03:30:00": datetime(2025, 3, 30, 3, 30),
    "2025-03-30T03:30:00+02:00": datetime(2025, 3, 30, 1, 30),
    "2025-03-30T23:30:00-0130": datetime(2025, 3, 31, 1),
    "2025-03-30T03:30Z": datetime(2025, 3, 30, 3, 30),
    "2025-03-30T03:30:00.000123Z": datetime(2025, 3, 30, 3, 30, 0, 123),
    "2025-03-30": datetime(2025, 3, 30),
    "1500-01-01T00:00:00Z": datetime(1500, 1, 1),
    "20250330T033000Z": datetime(2025, 3, 30, 3, 30),
    "20250330T0330+01": datetime(2025, 3, 30, 2, 30),
    "2025-03-30T03:30:00,5Z": datetime(2025, 3, 30, 3, 30, 0, 500_000),
    "2025-03-30 03": datetime(2025, 3, 30, 3),
    "2025-W01-1": datetime(2024, 12, 30),
    "2024-366T12:00Z": datetime(2024, 12, 31, 12),
    **dict.fromkeys(
        ["2025-W53-1", "2025-366", "2025-000", "2025-0330", "2025-03-30T03:3000"]
    ),
    **dict.fromkeys(
        ["2025-02-30T00:00:00Z", "2025-03-30T25:00:00Z", "2025-03-30T01:00:00+25:00"]
    ),
    **dict.fromkeys(["2025", "2025-03", "30/03/2025", "12:00:00", "now", "", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_do_not_depend_on_ansi_mode(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert evaluate(spark, parse_counter, COUNTER_CASES) == COUNTER_CASES
    assert evaluate(spark, parse_timestamp, TIMESTAMP_CASES) == TIMESTAMP_CASES


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.e \t", max_size=22), min_size=100, max_size=150))
def test_parse_counter_matches_python_reference(spark, texts):
    def parse_in_python(value):
        match = re.fullmatch(r"([+-]?)(\d+\.?\d*|\.\d+)", value.strip())
        number = match and int(f"{match[1]}0{match[2].partition('.')[0]}")
        return number if match and -(2**63) <= number < 2**63 else None

    assert evaluate(spark, parse_counter, texts) == {
        value: parse_in_python(value) for value in texts
    }


def test_timestamp_formatting_is_lossless_even_in_dst_gap(spark):
    def round_trip(value):
        return parse_timestamp(format_iso_8601(parse_timestamp(value)))

    assert evaluate(spark, round_trip, TIMESTAMP_CASES) == TIMESTAMP_CASES
    assert evaluate(
        spark, lambda value: format_timestamp(parse_timestamp(value)), TIMESTAMP_CASES
    ) == {
        raw: parsed and parsed.isoformat(" ", "microseconds")
        for raw, parsed in TIMESTAMP_CASES.items()
    }


def test_dates_use_utc_day_boundaries(spark):
    cases = {
        "2025-03-29T23:59:59.999999Z": date(2025, 3, 29),
        "2025-03-30T00:00:00Z": date(2025, 3, 30),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert evaluate(spark, lambda t: to_utc_date(t.cast("timestamp")), cases) == cases
    assert (
        evaluate(
            spark,
            lambda t: to_utc_date(utc_ntz_to_timestamp(parse_timestamp(t))),
            cases,
        )
        == cases
    )


def test_truncated_or_malformed_json_parses_to_null(spark):
    valid_json = json.dumps({"id": "a", "more": [{"b": None}, "]}"], "last": 1})
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        valid_json + suffix for suffix in ("}", "]", ",", ",null", " x", valid_json)
    ]
    texts += [
        valid_json + suffix
        for suffix in (",null]} junk", '],"values":[{"id":"b"}', ',"x":{}', "}}")
    ]
    texts += [
        '{"id":"a",1.5:2}',
        '{"id":"a","n":01.5}',
        '{"id":"a","n":1.5.2}',
        '{"id":1.e5}',
    ]
    schema = StructType().add("id", StringType())

    ids = evaluate(spark, lambda value: parse_payload(value, schema)["id"], texts)

    assert ids == {**dict.fromkeys(texts), valid_json: "a"}


def test_hashtags_match_letters_digits_and_underscores(spark):
    cases = {
        "#Été, #été#x_1 ## #日本語! a#b": ["été", "x_1", "日本語", "b"],
        "# #": [],
        None: [],
    }
    assert evaluate(spark, text.hashtags, cases) == cases


def test_normalise_tags_cleans_and_deduplicates_string_elements(spark):
    cases = {'[" A ", "a", "", 7, null, ["c"], "é"]': ["a", "é"], '"a"': [], None: []}
    assert (
        evaluate(
            spark, lambda t: text.normalise_tags(parse_payload(t, STRING_ARRAY)), cases
        )
        == cases
    )


def test_linked_channels_handles_concatenated_urls(spark):
    url = text.CHANNEL_URL
    cases = {
        f"{url}a-1. {url}a-1 {url} {url}{url}B": ["a-1", "https", "B"],
        url.upper() + "x": [],
    }
    assert evaluate(spark, text.linked_channels, cases) == cases
