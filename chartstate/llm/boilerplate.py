"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Line frequency is computed per host, so a small site's footer is removed even though it is rare in
the corpus, while a sentence quoted once each by many sites is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from chartstate.functions.reshaping import let
from chartstate.llm.columns import unique_column_name
from chartstate.operators.skew import KeySalter, lookup_join
from chartstate.sources.workspace import materialize, scratch_folder

# Characters trimmed from both ends of a line before comparison.
PADDING = " \t\r"


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _line_hashes(site_hash: Column) -> Column:
    """Hash each line of ``text`` with its site, preserving order. Blank lines map to null."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(PADDING)))
    return transform(lines, lambda line: when(line != "", xxhash64(site_hash, line)))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``line`` hash over its site's frequency threshold, with its ``pages`` count."""
    site_page_counts = pages.groupBy("site").agg(count("*").alias("site_pages"))
    repeated_lines = (
        pages.select(
            "site", explode(array_distinct(array_compact("lines"))).alias("line")
        )
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    line_stats = lookup_join(
        repeated_lines, site_page_counts, ["site"], keys_like=pages
    )
    return line_stats.filter(col("pages") / col("site_pages") > max_ratio).select(
        "line", "pages"
    )


def remove_boilerplate(
    documents: DataFrame,
    host: Column | str,
    max_ratio: float = 0.05,
    min_pages: int = 3,
    count_column: str | None = "lines_removed",
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the host's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise hosts with few pages would
    lose all their content. Every row is returned. If ``count_column`` is set, it holds the number
    of lines removed.

    Each row counts as one page, including duplicate rows, and a line counts at most once per page.
    Comparison ignores leading and trailing spaces, tabs and carriage returns; retained lines keep
    their original order and content. Blank lines, null text and rows without a host are left
    unchanged. A page containing only boilerplate becomes an empty string.

    Aggregation uses only 64-bit hashes. The text is shuffled once, keyed by a row hash.
    """
    host = (col(host) if isinstance(host, str) else host).cast("string")
    site_hash = xxhash64(host)
    page_key = struct(
        xxhash64("doc_id").alias("id"), xxhash64(host, "text").alias("content")
    )
    hashed_pages = documents.filter(host.isNotNull()).select(
        page_key.alias("page"),
        site_hash.alias("site"),
        _line_hashes(site_hash).alias("lines"),
    )
    with scratch_folder(documents.sparkSession) as scratch_dir:
        pages = materialize(hashed_pages, scratch_dir)
        boilerplate = materialize(
            _find_boilerplate_lines(pages, max_ratio, min_pages), scratch_dir
        )
        lines = pages.select(
            "page", posexplode("lines").alias("number", "line")
        ).dropna()
        total_occurrences = boilerplate.agg(F.sum("pages")).first()[0] or 0
        matched_lines = KeySalter.from_sizes(
            boilerplate, "line", "pages", total_occurrences
        ).look_up(lines, boilerplate, "semi")
        removals = materialize(
            matched_lines.groupBy("page").agg(collect_set("number").alias("numbers"))
        )

    temp_column = unique_column_name(documents)
    removal = col(temp_column)
    # Removals scale with the corpus, so never broadcast them. A shuffle hash join avoids sorting
    # the documents.
    joined_df = documents.join(
        removals.select(struct("page", "numbers").alias(temp_column)).hint(
            "shuffle_hash"
        ),
        host.isNotNull() & (page_key == removal["page"]),
        "left",
    )

    def drop_boilerplate_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removal["numbers"]
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    cleaned_text = let(split("text", "\n"), drop_boilerplate_lines)
    output_columns = {
        "text": when(removal.isNull(), col("text")).otherwise(cleaned_text)
    }
    if count_column:
        output_columns[count_column] = coalesce(array_size(removal["numbers"]), lit(0))
    return joined_df.withColumns(output_columns).drop(temp_column)
