"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage reads the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from chartstate.llm import bpe, queries
from chartstate.llm.boilerplate import remove_boilerplate
from chartstate.llm.decontamination import find_contamination
from chartstate.llm.simhash import simhash_classes
from chartstate.sources.workspace import materialize, scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents, and filter by quality threshold."""
    return queries.train_quality_model(docs, sf_dir).keep(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped."""
    cleaned = remove_boilerplate(docs, host="source", count_column=None)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, the one with the smallest id. Null ids are dropped."""
    clusters = simhash_classes(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)
    canonical_ids = clusters.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    return (
        docs.join(canonical_ids, "doc_id", "semi")
        .dropDuplicates(["doc_id"])
        .select(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark passage."""
    matches = find_contamination(docs, queries.read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = materialize(matches.select("doc_id").distinct())
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ``ids``, token count and decoded text."""
    vocabulary = queries.load_vocabulary()
    return bpe.encode(docs, vocabulary).withColumns(
        {"n_tokens": size("ids").cast("long"), "text": bpe.decode("ids", vocabulary)}
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="dataset folder")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
