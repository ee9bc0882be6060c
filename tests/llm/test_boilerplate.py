"""Tests for per-host boilerplate line removal, using synthetic pages and URLs."""

import duckdb
import pyarrow as pa

from chartstate.llm import queries
from chartstate.llm.boilerplate import remove_boilerplate, url_host
from chartstate.llm.crosscheck import load_corpus_sql
from tests.llm.support import table, with_extra_columns
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "doc_id long, source string, text string"


def run_boilerplate_removal(spark, pages, **options):
    docs = table(
        spark, PAGE_SCHEMA, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    )
    result = remove_boilerplate(docs, "source", **options)
    return [row[1:] for row in collect_rows(result, "doc_id", "text", "lines_removed")]


def test_removes_line_only_from_hosts_where_it_exceeds_max_ratio(spark, as_if_large):
    above_ratio = [
        ("a", "one\nmenu"),
        ("a", " menu\r\n\ntwo\nmenu"),
        ("a", "menu"),
        ("a", "Menu"),
    ]
    at_ratio = [("b", "menu\nx"), ("b", "menu\nmenu\nmenu"), ("b", None), ("b", "")]
    assert run_boilerplate_removal(
        spark, above_ratio + at_ratio, max_ratio=0.5, min_pages=2
    ) == [
        *[("one", 1), ("\ntwo", 2), ("", 1), ("Menu", 0)],
        *[(text, 0) for _, text in at_ratio],
    ]


def test_ignores_small_hosts_null_hosts_and_blank_lines(spark):
    pages = (
        [("a", "menu")] * 2
        + [(None, "menu")] * 5
        + [("b", f"{n}\n \n") for n in range(5)]
    )
    assert run_boilerplate_removal(spark, pages) == [(text, 0) for _, text in pages]


def test_preserves_unique_lines_in_long_page(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    pages = [("a", "\nmenu\n".join(unique_lines)), ("a", "menu"), ("a", "menu")]
    assert run_boilerplate_removal(spark, pages)[0] == ("\n".join(unique_lines), 49_999)


def test_preserves_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a", "menu\nx"),
        (1, "a", "menu\nx"),
        (1, "a", "y\nmenu"),
        (None, "a", "menu\nz"),
    ]
    docs = with_extra_columns(
        table(spark, PAGE_SCHEMA, rows), "page line numbers site _work lines_removed"
    )
    result = remove_boilerplate(docs, "source")
    assert result.columns == docs.columns
    assert collect_rows(result, "doc_id", "text", "lines_removed", "page", "_work") == [
        (doc_id, text, 1, "extra", "extra")
        for doc_id, text in zip([1, 1, 1, None], "xxyz")
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_boilerplate_removal(spark, []) == []


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Site.example/a?b",
        "http://m.site.example:80",
        "no address",
        None,
    ]
    hosts = table(spark, "url string", zip(urls)).select(url_host("url"))
    assert collect_rows(hosts) == [
        ("m.site.example",),
        ("site.example",),
        (None,),
        (None,),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(
            connection.sql(load_corpus_sql("documents_without_boilerplate"))
        )
    assert_same_rows(queries.documents_without_boilerplate(spark, sample_dir), expected)
