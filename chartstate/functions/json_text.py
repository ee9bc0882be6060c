"""Strict JSON parsing and lossless serialisation."""

import secrets
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    map_keys,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from chartstate.functions.reshaping import let

# Field type that parses to the string elements of a JSON array, or null for any non-array value.
STRING_ARRAY = ArrayType(StringType(), containsNull=False)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Random sentinels that input cannot forge: three envelope keys and two escape delimiters.
_VALUE, _PLAIN, _SHIELDED, _OPEN, _CLOSE = (secrets.token_hex(8) for _ in range(5))
_ESCAPE_MARKER_PATTERN = rf'{_OPEN}{_CLOSE}|"?{_OPEN}(?!{_CLOSE})|{_CLOSE}"?'

# Matches everything up to the next number outside a string (group 1), then that number (group 2).
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_OPEN_BRACKET_PATTERN = r"\[|\\u005[bB]"
_MAY_NEED_ESCAPING_PATTERN = (
    rf'[:,\[]\s*+(?:-0|-?\d{{1,99}}+[\d.eE]|"(?:{_OPEN_BRACKET_PATTERN}))'
)


def decode_value(value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def encode_json(document: Column) -> Column:
    """Serialise a struct to UTF-8 JSON bytes, including null fields."""
    return to_json(document, {"ignoreNullFields": "false"}).cast("binary")


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return text.isNull() | text.rlike(r"\A\s*\z")


def _escape_ambiguous_values(text: Column) -> Column:
    """Escape values that are ambiguous when parsed as strings: numbers and array-like strings."""
    quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, rf'$1"{_OPEN}$2\{_CLOSE}"')
    return regexp_replace(quoted, f'"(?={_OPEN_BRACKET_PATTERN})', f'"{_OPEN}{_CLOSE}')


def _to_parsing_schema(schema: DataType) -> DataType:
    """Replace each ``STRING_ARRAY`` with ``StringType`` so that it accepts any JSON value."""
    if schema == STRING_ARRAY:
        return StringType()
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _to_parsing_schema(f.dataType)) for f in schema]
        )
    return (
        ArrayType(_to_parsing_schema(schema.elementType))
        if isinstance(schema, ArrayType)
        else schema
    )


def _postprocess_parsed_value(
    value: Column, schema: DataType, shielded: bool
) -> Column:
    """Recursively strip escape markers (if ``shielded``) and parse ``STRING_ARRAY`` fields."""
    postprocess = partial(_postprocess_parsed_value, shielded=shielded)
    if not shielded and _to_parsing_schema(schema) == schema:
        return value
    if schema == STRING_ARRAY:
        return when(
            value.startswith("["), parse_string_array(postprocess(value, StringType()))
        )
    if isinstance(schema, StructType):
        fields = (
            postprocess(value[field.name], field.dataType).alias(field.name)
            for field in schema
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, ArrayType):
        return transform(value, lambda item: postprocess(item, schema.elementType))
    if isinstance(schema, MapType):
        return transform_values(
            value, lambda _, item: postprocess(item, schema.valueType)
        )
    return regexp_replace(value, _ESCAPE_MARKER_PATTERN, "")


def parse_payload(text: Column, schema: DataType) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON value matching ``schema``.

    Leaf types must be strings or ``STRING_ARRAY``. Numbers parsed as strings keep their original
    formatting.

    ``from_json`` alone is too permissive for a loader: it keeps the leading fields of a truncated
    message and ignores anything after the closing brace. To catch both, the text is embedded
    between two random sentinel keys and accepted only if they parse as adjacent keys without an
    error. This still requires only a single parse.
    """
    entries_type = MapType(StringType(), _to_parsing_schema(schema))
    envelope_schema = (
        StructType().add("entries", entries_type).add("unparsed", StringType())
    )

    def wrap_in_envelope(content: Column, last_key: str) -> Column:
        prefix = f'{{"entries":{{"{_VALUE}":'
        suffix = f',"{last_key}":null}}}}'
        return concat(lit(prefix), content, lit(suffix))

    def unwrap_envelope(parsed: Column) -> Column:
        keys = when(parsed["unparsed"].isNull(), map_keys(parsed["entries"]))
        value = parsed["entries"][_VALUE]
        return when(
            keys == lit([_VALUE, _PLAIN]),
            _postprocess_parsed_value(value, schema, False),
        ).when(
            keys == lit([_VALUE, _SHIELDED]),
            let(value, lambda v: _postprocess_parsed_value(v, schema, True)),
        )

    escaped = when(
        text.rlike(_MAY_NEED_ESCAPING_PATTERN),
        wrap_in_envelope(_escape_ambiguous_values(text), _SHIELDED),
    )
    wrapped = escaped.otherwise(wrap_in_envelope(text, _PLAIN))
    return let(
        from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def extract_top_level_fields(text: Column, *field_names: str) -> Column:
    """Return a generator expression for one row of top-level JSON fields, null where missing."""
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return inline(array(parse_payload(text, schema)))


def mark_strings(text: Column) -> Column:
    """Insert a space after every quote, so each string starts with one. The JSON remains valid.

    "12" and 12 are identical when parsed as strings; the leading space distinguishes their types.
    """
    return replace(text, lit('"'), lit('" '))


def _unmark_strings(text: Column) -> Column:
    return replace(text, lit('" '), lit('"'))


def unmark_string(string: Column) -> Column:
    """Restore the original value of a string parsed from ``mark_strings`` output."""
    return _unmark_strings(substr(string, lit(2)))


def _parse_marked_elements(array_json: Column) -> Column:
    return parse_payload(mark_strings(array_json), ArrayType(StringType()))


def parse_string_array(array_json: Column) -> Column:
    """Extract the string elements of a JSON array that ``parse_payload`` returned as a string."""
    elements = _parse_marked_elements(array_json)
    return transform(
        F.filter(elements, lambda item: item.startswith(" ")), unmark_string
    )


def split_json_array(array_json: Column) -> Column:
    """Split a JSON array string from ``parse_payload`` into one JSON string per element."""

    def serialise_element(item: Column) -> Column:
        string_json = btrim(to_json(array(unmark_string(item))), lit("[]"))
        non_string_json = coalesce(_unmark_strings(item), lit("null"))
        return when(item.startswith(" "), string_json).otherwise(non_string_json)

    return transform(_parse_marked_elements(array_json), serialise_element)
