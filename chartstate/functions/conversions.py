"""Lenient conversions between payload strings and typed values. Unparseable input becomes null.

Nearly all input uses one format, which takes a fast path through a plain cast. Only the remaining
values fall back to the more expensive regexes that cover every format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    convert_timezone,
    date_add,
    get,
    lit,
    lpad,
    make_date,
    regexp_replace,
    rpad,
    split,
    translate,
    weekofyear,
    when,
)

from chartstate.functions.reshaping import let

# Sign (group 1), integer part (group 2) and fractional part, with at least one digit overall.
_COUNTER_PATTERN = r"\A\s*([+-]?)(?=\.?\d)(\d*)(?:\.\d*)?\s*\z"

# ISO 8601 calendar, week or ordinal date with optional time and zone, in basic or extended format.
_ISO_8601_PATTERN = (
    r"\A(?<year>\d{4})(?<dash>-?)"
    r"(?:(?<month>\d\d)\k<dash>(?<day>\d\d)|W(?<week>\d\d)\k<dash>(?<weekday>[1-7])|(?<nth>\d{3}))"
    r"(?:[T ](?<hour>[01]\d|2[0-3])"
    r"(?:(?<colon>:?)(?<minute>[0-5]\d)(?:\k<colon>(?<second>[0-5]\d)(?:[.,](?<part>\d+))?)?)?"
    r"(?<zone>Z|[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?))?)?\z"
)
_ISO_FIELDS = "year month day week weekday nth hour minute second part zone".split()
_UTC_SECONDS_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_counter(text: Column) -> Column:
    """Parse a bigint, truncating any fraction: " 12 " and "12.9" give 12, "1e3" gives null."""
    direct_cast = text.try_cast("bigint")
    integer_part = regexp_replace(text, _COUNTER_PATTERN, r"$1\0$2").try_cast("bigint")
    return when(direct_cast.cast("string") == text, direct_cast).when(
        text.rlike(_COUNTER_PATTERN), integer_part
    )


def _iso_fields_to_timestamp(values: Column) -> Column:
    """Build a timestamp from an array of ``_ISO_FIELDS``, or return null for an invalid date."""
    fields = {name: values[index] for index, name in enumerate(_ISO_FIELDS)}
    year, month, day, week, weekday, day_of_year = (
        fields[name].try_cast("int") for name in _ISO_FIELDS[:6]
    )
    # ISO week 1 is the week that contains 4 January.
    jan_4 = make_date(year, lit(1), lit(4))
    week_date = date_add(jan_4, 7 * (week - 1) + weekday - 1 - F.weekday(jan_4))
    ordinal_date = date_add(jan_4, day_of_year - 4)
    date_str = (
        when(month.isNotNull(), concat_ws("-", fields["year"], month, day))
        .when(weekofyear(week_date) == week, week_date.cast("string"))
        .when(F.year(ordinal_date) == year, ordinal_date.cast("string"))
    )
    time_str = concat_ws(
        ":", *(lpad(fields[name], 2, "0") for name in ("hour", "minute", "second"))
    )
    local_datetime = concat(
        date_str, lit("T"), time_str, lit("."), rpad(fields["part"], 6, "0")
    )
    zone = when(fields["zone"] == "", "Z").otherwise(fields["zone"])
    return convert_timezone(zone, lit("Z"), local_datetime.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column) -> Column:
    """Parse ISO 8601 to a UTC ``timestamp_ntz``. The zone defaults to UTC, the time to midnight."""
    delimited_fields = regexp_replace(
        text, _ISO_8601_PATTERN, ";".join(f"${{{name}}}" for name in _ISO_FIELDS)
    )
    return when(text.rlike(_UTC_SECONDS_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(_ISO_8601_PATTERN),
        let(split(delimited_fields, ";"), _iso_fields_to_timestamp),
    )


def format_timestamp(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS.ffffff``.

    Avoids ``date_format``, which converts through the session time zone and would shift times that
    fall in a DST gap.
    """
    parts = split(timestamp_ntz.cast("string"), r"\.")
    fraction = rpad(coalesce(get(parts, 1), lit("")), 6, "0")
    return concat(get(parts, 0), lit("."), fraction)


def format_iso_8601(timestamp_ntz: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601 with full precision and a ``Z`` suffix."""
    return concat(translate(timestamp_ntz.cast("string"), " ", "T"), lit("Z"))


def null_if_negative(counter: Column) -> Column:
    """Replace negative values, the source's sentinel for a hidden counter, with null."""
    return when(counter >= 0, counter)
