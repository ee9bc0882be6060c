"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, zip_with


def unique_column_name(df: DataFrame, base_name: str = "work") -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def interleave(segments: Column, separators: Column) -> Column:
    """Rejoin the ``segments`` produced by ``split``, inserting ``separators`` between them."""
    parts = zip_with(
        segments,
        separators,
        lambda segment, separator: concat_ws("", segment, separator),
    )
    return array_join(parts, "")
