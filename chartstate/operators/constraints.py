"""Validate rows against a table's non-null key and maximum length constraints."""

import operator
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    octet_length,
    rtrim,
    substring,
    when,
)

from chartstate.spec import VIDEOS, TableSpec


def _exceeds_max_length(value: Column | str, max_length: int) -> Column:
    """Check whether a value is too long, ignoring trailing spaces. Null if its byte length fits.

    Byte length is checked first in constant time, because counting characters scans the value.
    """
    return when(octet_length(value) > max_length, length(rtrim(value)) > max_length)


def build_violation_conditions(
    spec: TableSpec = VIDEOS, get_column: Callable[[str], Column] = col
) -> dict[str, Column]:
    """Map each constraint name to its violation condition. ``get_column`` resolves column names.

    As in a SQL ``VARCHAR``, length is measured in characters and excess trailing spaces are allowed.
    """
    length_conditions = {
        f"long_{name}": _exceeds_max_length(get_column(name), max_length).eqNullSafe(
            True
        )
        for name, max_length in spec.limits.items()
    }
    return {f"null_{spec.key}": get_column(spec.key).isNull(), **length_conditions}


@cache
def _build_validation_columns(spec: TableSpec) -> dict[str, Column]:
    conditions = build_violation_conditions(spec)
    truncated_cols = {
        name: when(
            ~_exceeds_max_length(name, max_length), substring(name, 1, max_length)
        ).otherwise(col(name))
        for name, max_length in spec.limits.items()
    }
    violations = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in conditions.items())
    )
    return {
        **truncated_cols,
        "valid": ~reduce(operator.or_, conditions.values()),
        "violations": violations,
    }


def check_constraints(df: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Add a ``valid`` flag and ``violations``, a comma-separated list of violated constraints.

    Values that exceed their maximum length only by trailing spaces are truncated to that length.
    Other oversized values are left unchanged.
    """
    return df.withColumns(_build_validation_columns(spec.narrowed()))


def filter_valid_rows(df: DataFrame, spec: TableSpec = VIDEOS) -> DataFrame:
    """Return the rows that satisfy the table's constraints, with excess trailing spaces removed."""
    return check_constraints(df, spec).filter("valid").select(*df.columns)
