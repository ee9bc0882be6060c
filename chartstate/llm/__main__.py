"""Run a corpus query on a dataset directory and write the result to a new Parquet directory."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chartstate.llm import queries

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.documents_without_boilerplate,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.pseudonymised_documents,
    queries.token_round_trip,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="python -m chartstate.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="dataset folder")
    parser.add_argument("--output", required=True, help="path to write to")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(args.query)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
