"""Describes a keyed table: where each column lies in a message and how an upsert treats it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from chartstate.functions.json_text import STRING_ARRAY


@dataclass(frozen=True)
class Field:
    """One column of a table.

    Attributes:
        path: The column's place in a message, as ``name`` or ``object.name``.
        type: The type that it is stored with.
        max_length: The most characters that it may hold, if there is a limit.
        overwritten: Whether an upsert replaces it. Other columns keep their first value.
        separator: If given, the field is an array, whose texts are stored joined with this.
    """

    path: str
    type: DataType = StringType()
    max_length: int | None = None
    overwritten: bool = False
    separator: str | None = None

    @property
    def parent(self) -> str:
        """The object that holds the field, or empty text for a top-level field."""
        return self.path.rpartition(".")[0]

    @property
    def name(self) -> str:
        return self.path.rpartition(".")[2]


@dataclass(frozen=True)
class TableSpec:
    """A table with one row per key, filled from nested JSON messages.

    Attributes:
        key: The name of the key column.
        fields: The columns, in table order.
        unstored: Fields that messages are known to carry but the table does not hold.
    """

    key: str
    fields: tuple[Field, ...]
    unstored: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def overwritten(self) -> list[str]:
        """The columns that an upsert replaces."""
        return [field.name for field in self.fields if field.overwritten]

    @property
    def kept(self) -> list[str]:
        """The columns, other than the key, that keep the value they were inserted with."""
        return [
            name for name in self.columns if name not in (self.key, *self.overwritten)
        ]

    @property
    def limits(self) -> dict[str, int]:
        """The greatest length of each column that has one."""
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def payload_schema(self) -> StructType:
        """The schema that messages are parsed with.

        Numbers and times are read as text and converted afterwards, so that one unreadable
        value costs that value and not the whole message.
        """
        schema = StructType()
        for field in self.fields + self.unstored:
            if field.parent and field.parent not in schema.names:
                schema.add(field.parent, StructType())
            holder = schema[field.parent].dataType if field.parent else schema
            is_list = field.type == STRING_ARRAY or field.separator is not None
            holder.add(field.name, STRING_ARRAY if is_list else StringType())
        return schema

    def narrowed(self, *columns: str) -> TableSpec:
        """This spec with only the given columns and those that decide whether a row is valid.

        Parsing skips undeclared fields without decoding them, so a job that needs few columns
        runs faster on a narrowed spec.
        """
        needed = {self.key, *self.limits, *columns}
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in needed)
        )

    def widened(self, *fields: Field) -> TableSpec:
        """This spec with further columns at its end."""
        paths = {field.path for field in fields}
        unstored = tuple(field for field in self.unstored if field.path not in paths)
        return replace(self, fields=self.fields + fields, unstored=unstored)


VIDEOS = TableSpec(
    key="id",
    fields=(
        Field("id", max_length=255),
        Field("kind", max_length=255),
        Field("etag", max_length=255, overwritten=True),
        Field("snippet.publishedAt", TimestampNTZType()),
        Field("snippet.channelId", max_length=255),
        Field("snippet.title", overwritten=True),
        Field("snippet.description", overwritten=True),
        Field("snippet.channelTitle", max_length=255),
        Field("statistics.viewCount", LongType(), overwritten=True),
        Field("statistics.likeCount", LongType(), overwritten=True),
        Field("statistics.commentCount", LongType(), overwritten=True),
    ),
    unstored=(Field("statistics.favoriteCount"),),
)

# The video columns plus two fields that the table drops but reports can use.
VIDEO_DETAILS = VIDEOS.widened(
    Field("snippet.categoryId"), Field("snippet.tags", STRING_ARRAY)
)

# What "first" and "last" mean for log messages and for exported records.
LOG_ORDER = ("timestamp", "partition", "offset")
RECORD_ORDER = ("observed_at", "record_id")

COUNTERS = ("viewCount", "likeCount", "commentCount")
