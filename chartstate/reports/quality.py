"""Data quality reports for incoming messages and records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    map_keys,
    map_values,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import MapType, StringType

from chartstate.functions.clock import to_utc_date
from chartstate.functions.json_text import mark_strings, parse_payload, unmark_string
from chartstate.functions.reshaping import unpivot_columns
from chartstate.operators.constraints import build_violation_conditions
from chartstate.operators.messages import check_messages, parse_valid_messages
from chartstate.operators.sequences import SequenceSpec, with_adjacent_rows
from chartstate.spec import COUNTERS, RECORD_ORDER, VIDEOS


def record_violations(records: DataFrame) -> DataFrame:
    """Return one row per id and violated table constraint, with the number of offending rows."""
    rules = {**build_violation_conditions(), "duplicate_id": col("id").isNotNull()}
    violation_aggs = {
        rule: {
            "offending_rows": count_if(is_violated),
            "first_record_id": F.min(when(is_violated, col("record_id"))),
        }
        for rule, is_violated in rules.items()
    }
    max_allowed_rows = when(col("rule") == "duplicate_id", 1).otherwise(0)
    return (
        records.groupBy("id")
        .agg(unpivot_columns("rule", violation_aggs))
        .filter(col("offending_rows") > max_allowed_rows)
        .select("first_record_id", "rule", "id", "offending_rows")
    )


def _extract_json_shape(fields: Column) -> Column:
    """Return the keys of a marked JSON map and the first character of each value."""
    first_chars = transform(map_values(fields), lambda value: substring(value, 1, 1))
    return struct(map_keys(fields).alias("names"), first_chars.alias("openings"))


def _extract_field_paths(shape: Column, prefix: str) -> Column:
    """Return the ``path`` and the value's first character (``opening``) for each field in a shape."""

    def build_field(name: Column, first_char: Column) -> Column:
        path = concat(lit(prefix), unmark_string(name))
        return struct(path.alias("path"), first_char.alias("opening"))

    return coalesce(zip_with(shape["names"], shape["openings"], build_field), array())


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """List the fields and JSON types observed in the log, and whether the schema declares them.

    Covers top-level fields and the direct children of declared objects. There are few distinct
    JSON shapes, so messages are aggregated by shape before being exploded into fields.
    """
    marked_json = mark_strings(col("value").cast("string"))
    map_schema = MapType(StringType(), StringType())
    declared = VIDEOS.fields + VIDEOS.unstored
    parents = sorted({field.parent for field in declared if field.parent})
    nested = [
        from_json(col("top")[f" {name}"], map_schema).alias(name) for name in parents
    ]
    shapes = (
        messages.select(
            "timestamp", explode(array(parse_payload(marked_json, map_schema)))
        )
        .toDF("timestamp", "top")
        .select("*", inline(array(struct(*nested))))
        .groupBy(
            *(_extract_json_shape(col(name)).alias(name) for name in ("top", *parents))
        )
        .agg(
            count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    paths = concat(
        _extract_field_paths(col("top"), ""),
        *(_extract_field_paths(col(p), f"{p}.") for p in parents),
    )

    first_char = col("opening")
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        shapes.select(
            "messages", "first_seen", "last_seen", inline(array_distinct(paths))
        )
        .groupBy("path", json_type.alias("json_type"))
        .agg(
            col("path").isin(
                [path for f in declared for path in (f.path, f.parent) if path]
            ),
            F.sum("messages"),
            F.min("first_seen"),
            F.max("last_seen"),
        )
        .toDF("path", "json_type", "declared", "messages", "first_seen", "last_seen")
    )


def field_quality_by_day(messages: DataFrame) -> DataFrame:
    """Count missing values and failed conversions per day and non-string field."""
    typed_fields = [field for field in VIDEOS.fields if field.type != StringType()]
    total = count("*")
    counts = {}
    for field in typed_fields:
        present = count(f"payload.{field.path}")
        converted = count(field.name)
        counts[field.name] = {
            "messages": total,
            "missing": total - present,
            "unreadable": present - converted,
            "converted": converted,
        }
    checked = check_messages(messages, VIDEOS.narrowed(*counts))
    grouped_by_day = checked.filter("valid").groupBy(
        to_utc_date("timestamp").alias("day")
    )
    return grouped_by_day.agg(unpivot_columns("field", counts))


def counter_regressions(records: DataFrame) -> DataFrame:
    """Find records where an unconditional upsert would decrease a video's counter or null it out."""
    history = records.filter(col("id").isNotNull()).select(
        "id", *RECORD_ORDER, *COUNTERS
    )
    with_previous = with_adjacent_rows(
        history.distinct(), SequenceSpec.by_time(["id"], RECORD_ORDER), COUNTERS
    )
    values = {
        name: {"previous_value": col("previous")[name], "new_value": col(name)}
        for name in COUNTERS
    }
    previous = col("previous_value")
    new = col("new_value")
    change = when(new < previous, "fell").when(
        new.isNull() & previous.isNotNull(), "erased"
    )
    return (
        with_previous.select("id", *RECORD_ORDER, unpivot_columns("counter", values))
        .select(
            "record_id",
            "counter",
            "id",
            "observed_at",
            change.alias("change"),
            previous,
            new,
        )
        .filter(col("change").isNotNull())
    )


def etag_conflicts(messages: DataFrame) -> DataFrame:
    """Find ETags shared by messages with different content, and list the columns that vary.

    A consumer that deduplicates messages by ``etag`` would miss these changes. A column
    varies if its minimum and maximum 64-bit hashes differ, so no text is sorted or shuffled.
    """
    content_cols = [name for name in VIDEOS.columns if name not in ("id", "etag")]
    varying_cols = [
        when(F.min(xxhash64(c)) < F.max(xxhash64(c)), c) for c in content_cols
    ]
    return (
        parse_valid_messages(messages, ["etag", *content_cols])
        .filter(col("etag").isNotNull())
        .groupBy("id", "etag")
        .agg(
            concat_ws(",", *varying_cols).alias("varying_columns"),
            count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(col("varying_columns") != "")
    )
