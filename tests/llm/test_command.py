"""Tests for the corpus query CLI, using synthetic text."""

from chartstate.llm.__main__ import main
from tests.llm.support import make_documents_df
from tests.support import collect_rows


def test_writes_query_result_to_output_directory(spark, tmp_path):
    make_documents_df(spark, ["a", "bb"]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["document_shards", "--data", str(tmp_path), "--output", f"{tmp_path}/shards"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "size") == [
        (0, 2),
        (1, 3),
    ]
