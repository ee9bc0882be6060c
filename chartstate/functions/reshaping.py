"""Expression helpers for let bindings and unpivoting columns into rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, get, inline, lit, struct, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def unpivot_columns(
    label_column: str, columns_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression with one row per label: ``label_column``, then its columns."""
    rows = [
        struct(
            lit(label).alias(label_column),
            *(value.alias(key) for key, value in columns.items())
        )
        for label, columns in columns_by_label.items()
    ]
    return inline(array(*rows))
