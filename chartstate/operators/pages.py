"""Parse saved chart responses into items and entries.

An *item* is an unvalidated element of a ``good`` page's ``items`` array. An *entry* is a valid
item, deduplicated by page and video to keep the video's best position on that page.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode,
    forall,
    greatest,
    inline,
    map_from_arrays,
    posexplode,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from chartstate.functions.json_text import split_json_array, parse_payload
from chartstate.functions.reshaping import let
from chartstate.operators.constraints import (
    build_violation_conditions,
    check_constraints,
)
from chartstate.operators.messages import flatten_fields
from chartstate.operators.state import first_by_key
from chartstate.spec import VIDEO_DETAILS, TableSpec

DEFAULT_REGIONS = ("FR",)
PAGE_LIMIT = 10

PAGE_COLUMNS = ("page_id", "chart_id", "region", "fetched_at")
PAGE_ORDER = ("fetched_at", "page_id")

FAILED_OUTCOMES = ("transport_error", "http_error", "bad_body")

_BODY_SCHEMA = StructType().add("items", ArrayType(StringType()))
_ANY_OBJECT_SCHEMA = StructType().add("items", StringType())


def select_regions(
    pages: DataFrame, regions: Sequence[str] | None = DEFAULT_REGIONS
) -> DataFrame:
    """Filter pages by region (case-sensitive). Return all pages if ``regions`` is ``None``."""
    return pages if regions is None else pages.filter(col("region").isin(*regions))


def _extract_item_json(body: Column, items: Column) -> Column:
    """Extract the JSON text of each item.

    When parsed as strings, objects keep all their fields, but an item that is itself a JSON string
    loses its quotes. The rare pages that may contain one fall back to a slower, exact split.
    """
    may_have_quoted_object = body.contains('"{') | body.contains(r'"\u007')
    all_objects = (
        forall(items, lambda item: item.startswith("{")) & ~may_have_quoted_object
    )
    fallback_items = split_json_array(parse_payload(body, _ANY_OBJECT_SCHEMA)["items"])
    return when(all_objects, items).when(items.isNotNull(), fallback_items)


@cache
def _build_page_generators() -> tuple[Column, Column]:
    """Build two single-row generators: one parses the body, one derives the outcome and items.

    Generators block predicate pushdown, so downstream filters do not re-parse the JSON.
    """
    status = col("status")
    body = col("body")
    items = col("_parsed.items")
    outcome = (
        when(status.isNull(), "transport_error")
        .when(status >= 400, "http_error")
        .when(size(items) > 0, "good")
        .when(parse_payload(body, _ANY_OBJECT_SCHEMA).isNull(), "bad_body")
        .otherwise("empty")
    )
    json_items = when(size(items) > 0, _extract_item_json(body, items))
    return (
        explode(array(parse_payload(when(status < 400, body), _BODY_SCHEMA))),
        inline(array(struct(outcome.alias("outcome"), json_items.alias("items")))),
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Replace ``status`` and ``body`` with the poll's ``outcome`` and, if ``good``, its ``items``.

    The outcome is the first match among ``transport_error``, ``http_error``, ``bad_body`` (not a
    JSON object), ``empty`` (no items) and ``good``. ``items`` contains each item's JSON text.
    """
    body_generator, outcome_generator = _build_page_generators()
    return pages.withColumn("_parsed", body_generator).select(
        *PAGE_COLUMNS, outcome_generator
    )


def skip_failed_pages(classified_df: DataFrame) -> DataFrame:
    """Filter out pages with a failed outcome. Empty charts are kept."""
    return classified_df.filter(~col("outcome").isin(*FAILED_OUTCOMES))


def limit_items(items: Column, limit: int | None = PAGE_LIMIT) -> Column:
    """Return the first ``limit`` items in page order, or all items if ``limit`` is ``None``."""
    return items if limit is None else F.slice(items, 1, limit)


def explode_items(classified_df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return one row per item, with its 1-based ``position`` and its UTF-8 JSON as ``value``."""
    items = posexplode(limit_items(col("items"), limit)).alias("_index", "_item")
    return (
        skip_failed_pages(classified_df)
        .select(*PAGE_COLUMNS, items)
        .select(
            *PAGE_COLUMNS,
            (col("_index") + 1).alias("position"),
            col("_item").cast("binary").alias("value"),
        )
    )


@cache
def _parse_item_payloads(spec: TableSpec) -> Column:
    """Parse the payload of each item on a ``good`` page, returning null for corrupt items.

    Pages whose items all match the schema are parsed in a single pass. Other pages fall back to
    per-item parsing, so that one corrupt item does not invalidate the rest of the page.
    """
    body = when(col("status") < 400, col("body"))
    schema = spec.payload_schema
    single_pass_payloads = parse_payload(
        body, StructType().add("items", ArrayType(schema))
    )["items"]
    json_items = let(
        parse_payload(body, _BODY_SCHEMA)["items"],
        lambda items: _extract_item_json(body, items),
    )
    return coalesce(
        single_pass_payloads,
        transform(json_items, lambda item: parse_payload(item, schema)),
    )


def extract_valid_items(
    pages: DataFrame, columns: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """Return the page columns, ``position``, ``id`` and requested video columns of valid items.

    Duplicates are kept. This saves a shuffle for callers that only need minimum or distinct
    values, and supports streaming input.
    """
    spec = VIDEO_DETAILS.narrowed(*columns)
    payloads = posexplode(limit_items(_parse_item_payloads(spec), limit)).alias(
        "_index", "payload"
    )
    items = pages.select(*PAGE_COLUMNS, payloads).withColumn(
        "position", col("_index") + 1
    )
    validated_df = check_constraints(flatten_fields(items, spec), spec)
    return validated_df.filter("valid").select(
        *PAGE_COLUMNS, "position", "id", *columns
    )


def dedupe_entries(items: DataFrame) -> DataFrame:
    """Deduplicate items by page and video, keeping the row with the minimum ``position``."""
    return first_by_key(items, [*PAGE_COLUMNS, "id"], ["position"])


def extract_chart_entries(
    pages: DataFrame, columns: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """Return the page columns, ``position``, ``id`` and requested video columns of every entry.

    Deduplication happens after parsing, so page bodies are never shuffled.
    """
    return dedupe_entries(extract_valid_items(pages, columns, limit))


def build_page_rankings(pages: DataFrame) -> DataFrame:
    """Return one row per ``good`` page, with a ``lineup`` map from entry id to position.

    The map is empty if the page has no valid items. It is built within the page's row, so the only
    shuffle is the one that removes duplicate pages.
    """
    spec = VIDEO_DETAILS.narrowed()
    fields = {field.name: field for field in spec.fields}

    def extract_valid_id(item: Column) -> Column:
        def get_field(name: str) -> Column:
            return (
                item[fields[name].parent][name] if fields[name].parent else item[name]
            )

        has_violation = greatest(*build_violation_conditions(spec, get_field).values())
        return when(~has_violation, substring(item[spec.key], 1, spec.limits[spec.key]))

    # A generator blocks predicate pushdown, so the filter below does not re-parse the JSON.
    ids = explode(array(transform(_parse_item_payloads(spec), extract_valid_id))).alias(
        "ids"
    )
    entry_ids = array_distinct(array_compact("ids"))
    positions = transform(
        entry_ids, lambda entry_id: array_position("ids", entry_id).cast("int")
    )
    return (
        pages.select(*PAGE_COLUMNS, ids)
        .filter(size("ids") > 0)
        .distinct()
        .select(*PAGE_COLUMNS, map_from_arrays(entry_ids, positions).alias("lineup"))
    )
