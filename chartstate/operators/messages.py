"""Parse JSON messages into typed rows and serialise them back, in batch or streaming queries.

Building the expressions takes thousands of JVM calls, so they are cached.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, explode, struct, when
from pyspark.sql.types import LongType, TimestampNTZType

from chartstate.functions.conversions import (
    format_iso_8601,
    parse_counter,
    parse_timestamp,
)
from chartstate.functions.json_text import encode_json, is_blank, parse_payload
from chartstate.operators.constraints import check_constraints
from chartstate.operators.state import dedupe_by_key
from chartstate.spec import LOG_ORDER, VIDEO_DETAILS, VIDEOS, Field, TableSpec

_PARSERS = {LongType(): parse_counter, TimestampNTZType(): parse_timestamp}


@cache
def _build_payload_generator(spec: TableSpec) -> Column:
    # The parser decodes the bytes itself and replaces invalid UTF-8 with U+FFFD.
    payload = parse_payload(col("value").cast("string"), spec.payload_schema)
    # A generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    return explode(array(payload))


@cache
def _extract_typed_field(field: Field) -> Column:
    raw_value = col(f"payload.{field.path}")
    if field.separator is not None:
        return array_join(raw_value, field.separator)
    return _PARSERS[field.type](raw_value) if field.type in _PARSERS else raw_value


def with_payload(messages: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Parse the JSON in ``value`` into a ``payload`` struct of strings and add a ``corrupt`` flag.

    Malformed messages never fail the job. Their entire payload is null, so a truncated message
    cannot be mistaken for a video with missing counters. Null or blank messages also have a null
    payload, but are not flagged as corrupt.
    """
    is_corrupt = col("payload").isNull() & ~is_blank(col("value").cast("string"))
    return messages.withColumn("payload", _build_payload_generator(spec)).withColumn(
        "corrupt", is_corrupt
    )


def flatten_fields(parsed_df: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Extract each of the spec's fields from ``payload`` into a typed top-level column."""
    return parsed_df.withColumns(
        {field.name: _extract_typed_field(field) for field in spec.fields}
    )


def parse_messages(messages: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Parse the JSON in ``value`` and add ``payload``, ``corrupt`` and the spec's columns."""
    return flatten_fields(with_payload(messages, spec), spec)


def check_messages(messages: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Parse and validate messages, adding ``valid`` and the rejection reasons in ``violations``."""
    validated_df = check_constraints(parse_messages(messages, spec), spec)
    reason = when(col("corrupt"), "corrupt").otherwise(col("violations"))
    return validated_df.withColumn("violations", reason)


def triage_messages(messages: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Return one row per log message: typed columns if valid, otherwise raw bytes and violations.

    Valid and rejected records share one DataFrame so that a job can output both from one parse.
    """
    is_valid = col("valid")
    return check_messages(messages, spec).select(
        *LOG_ORDER,
        *(when(is_valid, col(name)).alias(name) for name in spec.columns),
        *(when(~is_valid, col(name)).alias(name) for name in ("value", "violations")),
        is_valid,
    )


def refused(triaged_df: DataFrame) -> DataFrame:
    """Return the log position, raw bytes and violations of messages rejected during triage."""
    return triaged_df.filter(~col("valid")).select(*LOG_ORDER, "value", "violations")


def select_valid_records(triaged_df: DataFrame) -> DataFrame:
    """Return the valid triaged messages as typed records."""
    return triaged_df.filter("valid").drop("value", "violations", "valid")


def parse_valid_messages(messages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the log position, ``id`` and requested video columns of every valid message."""
    validated_df = check_messages(messages, VIDEO_DETAILS.narrowed(*columns))
    return validated_df.filter("valid").select(*LOG_ORDER, "id", *columns)


def get_latest_messages(messages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per video from ``parse_valid_messages``. Batch only."""
    return dedupe_by_key(parse_valid_messages(messages, columns), ["id"], LOG_ORDER)


def _format_field(field: Field) -> Column:
    value = col(field.name)
    text = (
        format_iso_8601(value)
        if field.type == TimestampNTZType()
        else value.cast("string")
    )
    return text.alias(field.name)


def encode_rows(df: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Serialise each typed row to a JSON message ``value`` that parses back to the same row."""
    cols_by_parent: dict[str, list[Column]] = {}
    for field in spec.fields:
        cols_by_parent.setdefault(field.parent, []).append(_format_field(field))
    top_level = cols_by_parent.pop("", [])
    nested = [
        struct(*children).alias(parent) for parent, children in cols_by_parent.items()
    ]
    return df.select(encode_json(struct(*top_level, *nested)).alias("value"))
