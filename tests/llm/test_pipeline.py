"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chartstate.llm.queries import load_vocabulary
from tests.llm.support import generate_text, table, with_extra_columns
from tests.support import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 20)
FOOTER = "Tuvel sen rade."


def write_corpus(spark, data_dir, texts, labels):
    rows = [(doc_id, text, "xx", "site", len(text)) for doc_id, text in texts.items()]
    inputs = {
        "documents": table(spark, DOCUMENT_SCHEMA, rows),
        "labels": table(spark, "doc_id long, quality int", labels.items()),
        "benchmark": table(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, df in inputs.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = {
        n: f"{generate_text(n, 40 + n)}\n{generate_text(-n - 1_000, 30)}"
        for n in range(100)
    }
    low_quality = {
        n: generate_text(n).upper().replace(" ", "!! ") for n in range(100, 130)
    }
    texts = clean | low_quality | {n: f"{clean[n]}\n{FOOTER}" for n in range(0, 100, 4)}
    texts |= {
        200: clean[0],
        201: clean[1].lower(),
        202: f"{generate_text(202)} {ITEM}\n{generate_text(203, 30)}",
    }
    labels = dict.fromkeys(range(80), 1) | dict.fromkeys(range(100, 120), 0)

    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, labels))

    tokenizer = Tokenizer.from_str(load_vocabulary().definition)
    encoded = {doc_id: tokenizer.encode(text).ids for doc_id, text in clean.items()}
    assert collect_rows(result) == [
        (n, ids, len(ids), clean[n]) for n, ids in encoded.items()
    ]


@pytest.fixture(scope="module")
def all_good(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), {}, dict.fromkeys(range(9), 1)
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [1, 2, 3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4]),
        ("bpe_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, all_good, name, kept):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(4, 50_000)),
        (None, ITEM),
    ]
    conflicting_cols = "score lines_removed component_id item_id ids"
    docs = with_extra_columns(table(spark, DOCUMENT_SCHEMA, rows), conflicting_cols)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, all_good)
    assert [row[0] for row in collect_rows(result)] == kept
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes


def test_drops_document_quoting_middle_of_benchmark_item(spark, tmp_path):
    item = generate_text("quoted", 45)
    benchmark = table(spark, "item_id long, text string", [(1, item)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (1, generate_text(1)),
            (2, f"{generate_text(2)} {item[40:140]} {generate_text(3)}"),
        ],
    )
    result = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert collect_rows(result, "doc_id") == [(1,)]


def test_empty_corpus_returns_no_rows(spark, all_good):
    assert corpus_pipeline.run(spark, all_good).count() == 0
