"""Corpus operators with their production parameters, each run on a full table of a dataset.

The dataset directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``.
"""

import hashlib
import logging
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    unhex,
)

from chartstate.llm import bpe
from chartstate.llm.boilerplate import remove_boilerplate
from chartstate.llm.decontamination import contamination_report, find_contamination
from chartstate.llm.embeddings import find_near_duplicates
from chartstate.llm.labels import in_fold
from chartstate.llm.neighbours import SearchConfig
from chartstate.llm.pseudonyms import pseudonymise
from chartstate.llm.quality import QualityModel, fit_quality_model
from chartstate.llm.sharding import assign_shards
from chartstate.llm.simhash import simhash_classes
from chartstate.llm.toxicity import fit_toxicity_model
from chartstate.sources.workspace import materialize

log = logging.getLogger(__name__)

# (held-out fold, number of folds), and the minimum score for a positive prediction.
QUALITY_FOLD, QUALITY_THRESHOLD = (2, 4), 0.7
TOXICITY_FOLD, TOXICITY_THRESHOLD = (0, 5), 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_COSINE = 0.93
SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
SECRET_SETTING = "spark.chartstate.pseudonym.secret"
TRIAL_SECRET = "public trial secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents outside the held-out fold."""
    labels = _read_training_labels(
        documents.sparkSession, data_dir, "quality", in_fold(*QUALITY_FOLD)
    )
    return fit_quality_model(documents, labels)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the standard BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.load(os.path.join(directory, TOKENIZER_FILE))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = train_quality_model(documents, data_dir).score(documents)
    return _select_predictions(scored, in_fold(*QUALITY_FOLD), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity_model(
        documents, _read_training_labels(spark, data_dir, "toxic", is_held_out)
    )
    return _select_predictions(model.score(documents), is_held_out, TOXICITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains and where they occur."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return contamination_report(documents, matches)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and pick one to keep per cluster."""
    embeddings = read_table(spark, data_dir, "embeddings")
    result = find_near_duplicates(embeddings, SearchConfig(MIN_COSINE), within="label")
    return result.classes.withColumn("audited_recall", lit(result.recall))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms keyed by the session's secret."""
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    if secret == TRIAL_SECRET:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    pseudonymised = pseudonymise(read_table(spark, data_dir, "documents"), secret)
    return pseudonymised.select(
        "doc_id", "text", size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )


def _summarise_token_ids(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype("<i4", copy=False)
    digests = [
        hashlib.sha256(ids[start:end]).hexdigest()
        for start, end in pairwise(lists.offsets.to_pylist())
    ]
    columns = [lists.value_lengths().cast(pa.int64()), pa.array(digests, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256"])


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of each output."""
    vocabulary = load_vocabulary(tokenizer_dir)
    summary = arrow_udf(_summarise_token_ids, "n_tokens long, ids_sha256 string")("ids")
    decoded_digest = sha2(bpe.decode("ids", vocabulary), 256)
    return (
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
        .select(
            "doc_id", summary.alias("summary"), decoded_digest.alias("decoded_sha256")
        )
        .select("doc_id", "summary.*", "decoded_sha256")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across many documents from the same source."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned.select("doc_id", "source", "text", "lines_removed")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts together.

    Groups are ordered by the digest of their text, which also shuffles the corpus for training.
    """
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(sha2(content, 256)).alias("digest"),
    )
    return assign_shards(
        materialize(manifest), SHARDS, "digest", "size", ["doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    clusters = simhash_classes(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))
