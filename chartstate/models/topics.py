"""Topic modelling of video titles and descriptions with non-negative matrix factorisation (NMF).

Training uses every word of every video. Feature hashing into a fixed number of buckets bounds the
model size, and each iteration is one pass over all videos. Topics are initialised from word hashes,
so they are deterministic and independent of partitioning.
"""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    pmod,
    posexplode_outer,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from chartstate.functions.text import hashtags, words
from chartstate.models.scoring import ScoringResult
from chartstate.sources.files import Location
from chartstate.sources.table import create_empty_df
from chartstate.sources.workspace import materialize

logger = logging.getLogger(__name__)

HASH_BUCKETS = 2**18
NUM_TOP_WORDS = 10
# Convergence threshold on the relative gain in explained sum of squares per iteration.
TOLERANCE = 1e-3
# Number of coordinate descent sweeps per non-negative least squares (NNLS) solve.
SWEEPS = 20

_RESULT_SCHEMA = (
    "id string, topic int, weight double, leading boolean, topic_words string"
)


def _build_term_table(documents: DataFrame, topics: int) -> pa.Table:
    """Build the vocabulary, with one row per non-empty hash bucket, sorted by ``slot``.

    Each row has the bucket's most frequent ``word``, its ``weight`` and its initial loadings
    (``start``). Without downweighting, stop words would make the topics split by language. No stop
    list covers every language, but stop words are rarely hashtags. The weight is therefore the
    inverse document frequency, scaled down for words used as hashtags less often than average.
    """
    is_hashtag = array_contains("hashtags", col("word"))
    top_word = F.min(struct(-col("videos"), "word"))["word"]
    initial_loadings = array(
        *((pmod(xxhash64("word", lit(n)), 997) + 1) / 997 for n in range(topics))
    )
    terms = (
        documents.select(explode("words").alias("word"), "hashtags")
        .groupBy("word")
        .agg(count("*").alias("videos"), count_if(is_hashtag).alias("tagged"))
        .groupBy(pmod(F.hash("word"), HASH_BUCKETS).alias("slot"))
        .agg(
            top_word.alias("word"),
            F.sum("videos").alias("videos"),
            F.sum("tagged").alias("tagged"),
        )
        .withColumn("start", initial_loadings)
        .toArrow()
        .sort_by("slot")
    )
    doc_freq = terms["videos"].to_numpy()
    tag_freq = terms["tagged"].to_numpy()
    expected_tag_freq = doc_freq * tag_freq.sum() / max(doc_freq.sum(), 1)
    weights = np.log1p(documents.count() / doc_freq) * np.minimum(
        (tag_freq + 1) / (expected_tag_freq + 1), 1
    )
    return terms.drop_columns(["videos", "tagged"]).append_column("weight", [weights])


def _make_nnls_solver(
    gram: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return an approximate coordinate descent solver for ``gram @ x = targets``, ``x >= 0``."""

    def solve(targets: np.ndarray, initial_guess: np.ndarray) -> np.ndarray:
        solution = initial_guess.copy()
        for topic in np.tile(np.flatnonzero(gram.diagonal()), SWEEPS):
            step = (targets[topic] - gram[topic] @ solution) / gram[topic, topic]
            solution[topic] = np.maximum(solution[topic] + step, 0)
        return solution

    return solve


def _make_topic_inference_fn(
    terms: pa.Table, loadings: np.ndarray
) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """Return a function that infers topic weights from each document's hash buckets.

    The function also returns the sparse document-term matrix as document indices, term indices and
    values. It captures only arrays and closures, so executors do not need this package installed.
    """
    buckets = terms["slot"].to_numpy()
    weights = terms["weight"].to_numpy()
    solve = _make_nnls_solver(loadings @ loadings.T)

    def infer_topics(doc_buckets: pa.Array) -> tuple[np.ndarray, ...]:
        doc_idx = np.repeat(
            np.arange(len(doc_buckets)), doc_buckets.value_lengths().to_numpy()
        )
        term_idx = np.searchsorted(buckets, doc_buckets.flatten().to_numpy())
        values = (
            weights[term_idx]
            / np.sqrt(np.bincount(doc_idx, weights[term_idx] ** 2))[doc_idx]
        )
        projections = [
            np.bincount(doc_idx, values * topic[term_idx], len(doc_buckets))
            for topic in loadings
        ]
        return (
            solve(np.array(projections), np.zeros((len(loadings), len(doc_buckets)))),
            doc_idx,
            term_idx,
            values,
        )

    return infer_topics


def _compute_sufficient_statistics(
    documents: DataFrame, terms: pa.Table, loadings: np.ndarray
) -> list[np.ndarray]:
    """Sum the topic-term and topic-topic outer products over all documents."""
    infer_topics, (num_topics, vocab_size) = (
        _make_topic_inference_fn(terms, loadings),
        loadings.shape,
    )
    topic_cols = [f"topic_{i}" for i in range(num_topics)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_topics, vocab_size + num_topics))
        for batch in batches:
            topic_weights, doc_idx, term_idx, values = infer_topics(batch["slots"])
            sums[:, :vocab_size] += [
                np.bincount(term_idx, values * weights[doc_idx], vocab_size)
                for weights in topic_weights
            ]
            sums[:, vocab_size:] += topic_weights @ topic_weights.T
        nonzero_idx = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_idx, *sums[:, nonzero_idx]], ["place", *topic_cols]
        )

    schema = ", ".join(["place long", *(f"{name} double" for name in topic_cols)])
    partial_sums = documents.select("slots").mapInArrow(aggregate_partition, schema)
    indices, *totals = partial_sums.groupBy("place").sum(*topic_cols).toArrow().columns
    sums = np.zeros((num_topics, vocab_size + num_topics))
    sums[:, indices.to_numpy()] = [total.to_numpy() for total in totals]
    return np.hsplit(sums, [vocab_size])


def _fit_nmf(documents: DataFrame, terms: pa.Table) -> np.ndarray:
    """Run alternating NNLS until convergence and return one row of term loadings per topic."""
    # Raising to a power makes the initial topics more distinct.
    loadings = np.stack(terms["start"].to_numpy()).T ** 4
    explained = 0.0
    while True:
        loadings /= np.linalg.norm(loadings, axis=1, keepdims=True).clip(1e-12)
        topic_term_sums, gram = _compute_sufficient_statistics(
            documents, terms, loadings
        )
        prev_explained = explained
        explained = (topic_term_sums * loadings).sum()
        if explained - prev_explained <= TOLERANCE * explained:
            # Round off floating-point noise caused by the order in which partial sums are merged.
            return loadings.round(8)
        loadings = _make_nnls_solver(gram)(topic_term_sums, loadings)


def _format_top_words(topic_loadings: np.ndarray, vocabulary: np.ndarray) -> str:
    top_idx = np.lexsort([vocabulary, -topic_loadings])[:NUM_TOP_WORDS]
    return " ".join(vocabulary[top_idx[topic_loadings[top_idx] > 0]])


def discover_topics(
    store: DataFrame, model_location: Location, topics: int = 16
) -> ScoringResult:
    """Fit a topic model and return one row per video and topic, with its ``weight`` and top words.

    A video's weights sum to 1, and ``leading`` flags its dominant topic. A video that shares no
    word with any topic has uniform weights and no dominant topic. The terms are saved as Parquet
    with their topic ``loadings``.
    """
    spark = store.sparkSession
    buckets = array_distinct(
        transform("words", lambda word: pmod(F.hash(word), HASH_BUCKETS))
    )
    tokenized_df = store.select(
        "id",
        array_distinct(words("title", "description")).alias("words"),
        hashtags("title", "description").alias("hashtags"),
    )
    documents = materialize(tokenized_df.withColumn("slots", buckets))
    terms = _build_term_table(documents, topics)
    metrics = {"vocabulary_size": len(terms)}
    if not len(terms):
        return ScoringResult(
            create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA)), metrics
        )

    loadings = _fit_nmf(documents, terms)
    model = terms.drop_columns("start").append_column(
        "loadings", pa.array(list(loadings.T))
    )
    spark.createDataFrame(model).write.parquet(model_location.path)
    top_words = [
        _format_top_words(topic, terms["word"].to_numpy()) for topic in loadings
    ]
    logger.info("Video themes: %s", top_words)

    infer_topics = _make_topic_inference_fn(terms, loadings)

    @arrow_udf("array<double>")
    def infer_topic_weights(doc_buckets: pa.Array) -> pa.Array:
        weights = infer_topics(doc_buckets)[0].T.round(10)
        return pa.ListArray.from_arrays(
            np.arange(len(weights) + 1) * topics, weights.ravel()
        )

    total_weight = aggregate("mix", lit(0.0), lambda acc, x: acc + x)
    dominant_topic = array_position("mix", array_max("mix")) - 1
    scored_df = (
        documents.select("id", infer_topic_weights("slots").alias("mix"))
        .withColumns({"total": total_weight, "first": dominant_topic})
        .select("id", "total", "first", posexplode_outer("mix").alias("topic", "part"))
        .select(
            "id",
            "topic",
            coalesce(try_divide("part", "total"), lit(1 / topics)).alias("weight"),
            ((col("total") > 0) & (col("topic") == col("first"))).alias("leading"),
            get(lit(top_words), "topic").alias("topic_words"),
        )
    )
    return ScoringResult(scored_df, metrics)
