"""A toxicity classifier trained to be invariant to the identity terms in a sentence.

The model is a logistic regression on words and word prefixes. Each labelled sentence containing an
identity term is paired with counterfactuals that substitute another, and training penalises the
difference between their logits
(Garg et al., "Counterfactual fairness in text classification through robustness", 2019).

Feature weights are non-negative, so benign words cannot offset toxic ones. The only downward
adjustment is for text length, because longer texts contain more of any word by chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_overlap,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    sequence,
    split,
    split_part,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from chartstate.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    find_run_starts,
    text_udf,
)
from chartstate.llm.characters import CharacterBatch
from chartstate.llm.labels import aggregate_valid_labels
from chartstate.sources.workspace import materialize, scratch_folder

# Lower-case identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "african",
        "european",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "french",
        "german",
    ),
    ("immigrants", "citizens", "refugees", "locals"),
    ("deaf", "blind", "disabled", "autistic"),
    ("elderly", "young", "teenage"),
)
# Each word also emits its prefixes of these lengths, so that inflected forms share features.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# The first, second and third occurrence of a word or stem in a text are separate features.
MAX_TERM_OCCURRENCES = 3
# Candidate features must be over-represented in toxic texts by at least this z-score.
MIN_EVIDENCE = 3.0
MAX_SWEEPS, TOLERANCE = 200, 1e-2

# A feature is a 64-bit hash whose lowest two bits store the occurrence index.
_TERM_MASK = ~np.int64(3)
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem in the texts."""
    characters = CharacterBatch(pc.utf8_lower(texts))
    hash_spans = characters.span_hasher()
    starts, ends = characters.words()
    row_indices = characters.owners(starts)
    # Invert whole-word hashes to distinguish them from prefixes with the same letters.
    chunks = [(row_indices, ~hash_spans(starts, ends))]
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(ends - starts >= length)
        row_indices = row_indices[long_enough]
        starts = starts[long_enough]
        ends = ends[long_enough]
        chunks.append((row_indices, hash_spans(starts, starts + length)))
    row_indices, hashes = map(np.concatenate, zip(*chunks))
    return row_indices, hashes.view(np.int64) & _TERM_MASK


def _extract_features(
    row_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and features for each term's first few occurrences, grouped by text."""
    keys = row_indices << 44 | terms >> 20 & (1 << 44) - 1
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    occurrences = np.arange(len(keys)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(keys))
    )
    within_limit = occurrences < MAX_TERM_OCCURRENCES
    return (
        row_indices[order[within_limit]],
        terms[order[within_limit]] + occurrences[within_limit],
    )


def _build_feature_sets(texts: pa.Array) -> pa.Array:
    row_indices, features = _extract_features(*_hash_terms(texts))
    return to_list_array(
        features, lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    )


def _log_length(byte_lengths: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the log of each text's length relative to 2 kB, or zero for texts up to 2 kB."""
    return np.log(np.maximum(byte_lengths.to_numpy() / 2_000, 1))


def _lookup_features(
    vocabulary: np.ndarray, rows: np.ndarray, features: np.ndarray
) -> list[np.ndarray]:
    """Return each feature's row and vocabulary index, dropping out-of-vocabulary features."""
    vocab_indices = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return [rows[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with a ``bias`` and positive ``weights`` for the ``vocabulary`` features.

    ``bulk_weight`` is the coefficient of the log text length.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    bulk_weight: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        row_indices, terms = _hash_terms(texts)
        in_vocab = np.flatnonzero(
            pc.is_in(terms, pa.array(self.vocabulary & _TERM_MASK))
        )
        row_indices, vocab_indices = _lookup_features(
            self.vocabulary, *_extract_features(row_indices[in_vocab], terms[in_vocab])
        )
        base_logits = self.bias + self.bulk_weight * _log_length(
            pc.binary_length(texts)
        )
        return pa.array(
            _sigmoid(
                base_logits
                + np.bincount(row_indices, self.weights[vocab_indices], len(texts))
            )
        )

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each full ``text`` is toxic, without a shuffle.

        Null and empty texts get the same score as any short, benign text.
        Duplicate rows are preserved and get equal scores.
        """
        limit_arrow_batch_size(documents.sparkSession)
        return documents.withColumn(
            output_col, text_udf(self._scores, "double")("text")
        )


def generate_counterfactuals(
    documents: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each ``sentence`` containing an identity term with its ``swapped`` counterfactuals.

    Both are normalised to lower-case words. Each term is rotated through its group in
    ``identity_terms`` by one position, then two, and so on, to cover every substitute. The
    ``weight`` of a sentence's pairs sums to 1.
    """
    num_shifts = max(map(len, identity_terms)) - 1
    substitutes = {
        term: " ".join(
            group[(index + shift + 1) % len(group)] for shift in range(num_shifts)
        )
        for group in identity_terms
        for index, term in enumerate(group)
    }
    terms = lit(list(substitutes))
    substitution_map = map_from_arrays(terms, lit(list(substitutes.values())))

    def swap_term(word: Column) -> Column:
        return coalesce(split_part(substitution_map[word], lit(" "), "shift"), word)

    return (
        documents.select(
            explode(split(lower("text"), _SENTENCE_END_PATTERN)).alias("sentence")
        )
        .select(regexp_extract_all("sentence", lit(_WORD_PATTERN), 0).alias("words"))
        .filter(arrays_overlap("words", terms))
        .withColumn("shift", explode(sequence(lit(1), lit(num_shifts))))
        .select(
            array_join("words", " ").alias("sentence"),
            array_join(transform("words", swap_term), " ").alias("swapped"),
            lit(1 / num_shifts).alias("weight"),
        )
    )


def _select_candidate_features(examples: DataFrame) -> np.ndarray:
    """Return the features significantly associated with toxic texts, by descending z-score."""
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    by_feature = examples.select(explode("features").alias("feature"), "label").groupBy(
        "feature"
    )
    excess_positives = F.sum(col("label") - base_rate)
    z_score = try_divide(
        excess_positives, sqrt((count("*") + 1) * base_rate * (1 - base_rate))
    )
    candidates = by_feature.agg(F.round(z_score, 6).alias("evidence"))
    candidates = candidates.filter(col("evidence") >= MIN_EVIDENCE).toArrow()
    return candidates.sort_by([("evidence", "descending"), ("feature", "ascending")])[
        0
    ].to_numpy()


def _collect_sorted(rows: DataFrame) -> pa.Table:
    """Collect rows derived from the training sample, in an order independent of partitioning."""
    return rows.withColumn("order", xxhash64(*rows.columns)).toArrow().sort_by("order")


def _build_inverted_index(
    feature_lists: pa.ChunkedArray, vocab_size: int
) -> list[np.ndarray]:
    """Map each vocabulary index to the rows that contain it."""
    vocab_indices = pc.list_flatten(feature_lists).to_numpy()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    end_offsets = np.cumsum(np.bincount(vocab_indices, minlength=vocab_size))
    return np.split(rows[np.argsort(vocab_indices, kind="stable")], end_offsets)[:-1]


def _run_coordinate_descent(
    examples: pa.Table,
    pairs: pa.Table,
    vocabulary: np.ndarray,
    l1_penalty: float,
    fairness: float,
) -> ToxicityModel:
    """Minimise log loss + l1_penalty * sum of weights + fairness * squared logit gaps of the pairs.

    Uses coordinate descent with damped Newton steps. Most sweeps update only the non-zero weights.
    """
    labels = examples["label"].to_numpy()
    pair_weights = 2 * fairness * pairs["weight"].to_numpy()
    vocab_size = len(vocabulary)
    log_lengths = _log_length(examples["bytes"])
    length_weight = 0.0
    rows_by_feature = _build_inverted_index(examples["features"], vocab_size)
    pairs_by_lost, pairs_by_gained = (
        _build_inverted_index(pairs[column], vocab_size)
        for column in ("lost", "gained")
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    weights, raw_scores, logit_gaps = (
        np.zeros(vocab_size),
        np.zeros(len(labels)),
        np.zeros(len(pair_weights)),
    )

    def update_weight(index: int) -> float:
        rows = rows_by_feature[index]
        lost_in = pairs_by_lost[index]
        gained_in = pairs_by_gained[index]
        probs = _sigmoid(bias + raw_scores[rows])
        gradient = (probs - labels[rows]).sum() + l1_penalty
        gradient += (
            pair_weights[lost_in] @ logit_gaps[lost_in]
            - pair_weights[gained_in] @ logit_gaps[gained_in]
        )
        hessian = (
            probs @ (1 - probs)
            + pair_weights[lost_in].sum()
            + pair_weights[gained_in].sum()
            + 1e-9
        )
        delta = max(min(-gradient / hessian, 2.0), -2.0, -weights[index])
        weights[index] += delta
        raw_scores[rows] += delta
        logit_gaps[lost_in] += delta
        logit_gaps[gained_in] -= delta
        return abs(delta)

    for sweep in range(MAX_SWEEPS):
        is_full_sweep = sweep % 20 == 0
        max_delta = max(
            map(
                update_weight,
                range(vocab_size) if is_full_sweep else np.flatnonzero(weights),
            ),
            default=0,
        )
        # A pseudocount of 0.5 per class keeps the bias finite.
        probs = _sigmoid(bias + np.append(raw_scores, 0))
        bias -= np.clip(
            (probs.sum() - labels.sum() - 0.5) / (probs @ (1 - probs)), -1, 1
        )
        probs = _sigmoid(bias + raw_scores)
        gradient = (probs - labels) @ log_lengths + length_weight
        delta = min(
            -gradient / (probs * (1 - probs) @ log_lengths**2 + 1), -length_weight
        )
        length_weight += delta
        raw_scores += delta * log_lengths
        if is_full_sweep and max_delta < TOLERANCE:
            break
    return ToxicityModel(
        vocabulary[weights > 0], weights[weights > 0], bias, length_weight
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 5.0,
    l1_penalty: float = 0.4,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on the full ``text`` of each ``doc_id`` that has a ``label`` (1 for toxic, else 0).

    Samples up to ``max_examples`` labelled ids, taking those with the lowest hashes. Texts are
    deduplicated so that a heavily duplicated page does not make all its words look toxic. Spark
    extracts the features and counterfactual pairs; the solver sees only which candidate features
    each example has.

    ``fairness`` scales the counterfactual penalty; 0 disables it. A feature gets a non-zero weight
    only if it corrects more than ``l1_penalty`` examples. See ``aggregate_valid_labels`` for how
    labels are handled. With no labels, all texts score 0.5.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    features_udf = text_udf(_build_feature_sets, "array<long>")
    sample = (
        aggregate_valid_labels(labels).orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated = (
        labelled.fillna("", "text").groupBy("text").agg(avg("label").alias("label"))
    )
    with scratch_folder(spark) as scratch:
        examples = materialize(
            deduplicated.withColumn("features", features_udf("text")), scratch
        )
        vocabulary = _select_candidate_features(examples)

        @arrow_udf("array<int>")
        def vocab_indices_udf(features: pa.Array) -> pa.Array:
            rows = pc.list_parent_indices(features).to_numpy()
            rows, vocab_indices = _lookup_features(
                vocabulary, rows, features.flatten().to_numpy()
            )
            counts = np.bincount(rows, minlength=len(features))
            return to_list_array(
                vocab_indices.astype(np.int32), lengths_to_offsets(counts)
            )

        original, swapped = (
            vocab_indices_udf(features_udf(column))
            for column in ("sentence", "swapped")
        )
        pairs = (
            generate_counterfactuals(examples, identity_terms)
            .select(original.alias("before"), swapped.alias("after"), "weight")
            .groupBy(
                array_except("before", "after").alias("lost"),
                array_except("after", "before").alias("gained"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        encoded = examples.select(
            vocab_indices_udf("features"), octet_length("text"), "label"
        )
        tables = map(
            _collect_sorted, (encoded.toDF("features", "bytes", "label"), pairs)
        )
        return _run_coordinate_descent(*tables, vocabulary, l1_penalty, fairness)
