"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007). Fitting then needs only sums over the labelled documents, so it
uses the full training set with memory usage independent of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, stddev_pop

from chartstate.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    limit_arrow_batch_size,
    find_run_starts,
    text_udf,
)
from chartstate.llm.characters import (
    CAPITAL,
    DIGIT,
    OTHER,
    PUNCTUATION,
    CharacterBatch,
    code_points,
    mix_hashes,
)
from chartstate.llm.labels import join_labels
from chartstate.sources.workspace import materialize, scratch_folder

STATISTICS = (
    "log_length",
    "capital_share",
    "digit_share",
    "prose_mark_share",
    "symbol_share",
    "log_word_length",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "log_line_words",
)
# Punctuation used in ordinary prose. All other punctuation counts as symbols.
PROSE_PUNCTUATION = ".,;:?'\"()-’“”、。，"
SHORT_WORD_LENGTH = 3
# Smoothing terms added to ratio denominators to avoid extreme values for very short texts.
PRIOR_CHARACTERS, PRIOR_WORDS = 50, 10
# Minimum standard deviation used for scaling, so that a near-constant statistic cannot dominate.
MIN_STDDEV = 0.05
# Ridge scores are clipped to 0..1 and calibrated at this resolution.
CALIBRATION_STEPS = 1_000


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, ...]:
    """Return each text's total and maximum per-item repeat counts, excluding first occurrences."""
    keys = np.sort(text_ids << 40 | (hashes >> np.uint64(24)).astype(np.int64))
    run_starts = find_run_starts(keys)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    text_ids = keys[run_starts] >> 40
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_ids, repeats)
    return np.bincount(text_ids, repeats, num_texts), max_repeats


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of language-independent ``STATISTICS`` over each full text."""
    characters = CharacterBatch(texts)
    char_codes = characters.points
    categories = characters.kinds
    length = np.diff(characters.offsets) - 1

    def compute_ratio(positions: np.ndarray) -> np.ndarray:
        return characters.per_text(positions) / (length + PRIOR_CHARACTERS)

    symbol_positions = np.flatnonzero(
        (categories == PUNCTUATION) | (categories == OTHER)
    )
    is_prose = np.isin(char_codes[symbol_positions], code_points(PROSE_PUNCTUATION))
    starts, ends = characters.words()
    word_counts = characters.per_text(starts)
    text_ids = characters.owners(starts)
    hashes = characters.span_hasher()(starts, ends)
    repeated_words, top_word_repeats = _count_repeats(hashes, text_ids, len(texts))
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = mix_hashes(mix_hashes(hashes[:-1]) + hashes[1:])
    repeated_bigrams, _ = _count_repeats(
        bigrams[same_text], text_ids[1:][same_text], len(texts)
    )
    mean_word_length = np.bincount(text_ids, ends - starts, len(texts)) / np.maximum(
        word_counts, 1
    )
    short_word_counts = characters.per_text(starts[ends - starts <= SHORT_WORD_LENGTH])
    line_counts = characters.per_text(np.flatnonzero(char_codes == ord("\n")))

    values = {
        "log_length": np.log1p(length),
        "capital_share": compute_ratio(np.flatnonzero(categories == CAPITAL)),
        "digit_share": compute_ratio(np.flatnonzero(categories == DIGIT)),
        "prose_mark_share": compute_ratio(symbol_positions[is_prose]),
        "symbol_share": compute_ratio(symbol_positions[~is_prose]),
        "log_word_length": np.log1p(mean_word_length),
        "short_word_share": short_word_counts / (word_counts + PRIOR_WORDS),
        "top_word_share": top_word_repeats / (word_counts + PRIOR_WORDS),
        "repeated_word_share": repeated_words / (word_counts + PRIOR_WORDS),
        "repeated_pair_share": repeated_bigrams / (word_counts + PRIOR_WORDS),
        "log_line_words": np.log1p(word_counts / line_counts),
    }
    return np.column_stack([values[name] for name in STATISTICS])


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel with given ``bandwidths``."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), num_features // 2)
        )
        return cls(samples / bandwidths[:, None])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * np.sqrt(2 / len(self))


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on ``features``, with calibrated probabilities (``chances``) at ``knots``.

    There is no intercept, so a text unlike any training example gets the lowest score.
    """

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def _scores(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.features(document_statistics(texts)) @ self.weights
        return pa.array(np.interp(raw_scores, self.knots, self.chances))

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each full ``text`` is high quality, without a shuffle.

        Null text is scored as an empty string. Duplicate rows are preserved and get equal scores.
        """
        limit_arrow_batch_size(documents.sparkSession)
        return documents.withColumn(
            output_col, text_udf(self._scores, "double")("text")
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        limit_arrow_batch_size(documents.sparkSession)
        return documents.filter(text_udf(self._scores, "double")("text") >= threshold)


def _compute_stddevs(examples: DataFrame) -> np.ndarray:
    """Return each statistic's standard deviation, rounded to be independent of summation order."""
    columns = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
    stddevs = [
        max(stddev or 0, MIN_STDDEV) for stddev in examples.agg(*columns).first()
    ]
    return np.round(stddevs, 4)


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Compute Z'Z and Z'y by summing within each partition, then element-wise across partitions."""
    size = len(features) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            rows = np.column_stack(
                [features(list_array_to_matrix(batch["statistics"])), batch["label"]]
            )
            sums += rows.T @ rows
        upper = sums[np.triu_indices(size)]
        yield pa.record_batch({"cell": np.arange(len(upper)), "value": upper})

    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(num_partitions).mapInArrow(
        sum_partition, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    row, column = (index[totals["cell"].to_numpy()] for index in np.triu_indices(size))
    sums = np.zeros((size, size))
    sums[row, column] = sums[column, row] = totals["value"].to_numpy()
    return sums[:-1, :-1], sums[:-1, -1]


def fit_isotonic_regression(
    points: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve by pooling adjacent violators and return its knots and values.

    ``points`` holds (score, example count, label sum) tuples, sorted by score.
    """
    pools: list[tuple[float, float, float, float]] = []
    for high, weight, total in points:
        low = high
        while pools and pools[-1][3] * weight >= total * pools[-1][2]:
            low, _, prev_weight, prev_total = pools.pop()
            weight, total = weight + prev_weight, total + prev_total
        pools.append((low, high, weight, total))
    curve = {end: total / weight for *ends, weight, total in pools for end in ends} or {
        0.0: 0.5
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    num_features: int = 384,
    bandwidth: float = 8.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``text`` of every ``doc_id`` with a ``label``: 1 for good, 0 for bad.

    The kernel ``bandwidth`` is in standard deviations of each statistic. To avoid label leakage,
    calibration uses each example's leave-one-out score, which ridge regression gives in closed
    form. See ``join_labels`` for label handling. With no labels, every text scores 0.5; with labels
    from only one class, every text is assigned that class.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    stats_udf = text_udf(
        lambda texts: matrix_to_list_array(document_statistics(texts)), "array<double>"
    )
    doc_stats = documents.select("doc_id", stats_udf("text").alias("statistics"))
    with scratch_folder(spark) as scratch:
        examples = materialize(join_labels(doc_stats, labels).drop("doc_id"), scratch)
        features = FourierFeatures.draw(
            bandwidth * _compute_stddevs(examples), num_features, seed
        )
        gram, moments = _compute_normal_equations(examples, features)
        inverse = np.linalg.inv(gram + ridge * np.eye(len(features)))
        weights = inverse @ moments

        @arrow_udf("double")
        def score_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
            design_matrix = features(list_array_to_matrix(statistics))
            leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
            scores = (design_matrix @ weights - leverage * label.to_numpy()) / (
                1 - leverage
            )
            return pa.array(
                np.round(scores.clip(0, 1) * CALIBRATION_STEPS) / CALIBRATION_STEPS
            )

        score_bins = examples.groupBy(
            score_leave_one_out("statistics", "label").alias("score")
        )
        points = sorted(
            map(tuple, score_bins.agg(count("*"), F.sum("label")).collect())
        )
    return QualityModel(features, weights, *fit_isotonic_regression(points))
