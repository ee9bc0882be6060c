"""Detect benchmark contamination in documents, tolerating edits and case or punctuation changes.

By the q-gram lemma, an excerpt of m characters that occurs with at most k edits shares at least m +
1 - q(k + 1) of its q-grams with that occurrence, all within k + 1 adjacent diagonals. Shared q-grams
are counted in overlapping bands of diagonals, and only bands that reach the bound are aligned
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given
length", 2006). Alignments extend in both directions from the shared q-grams, so an excerpt may
begin and end anywhere in its benchmark item. The filter has no false negatives, and the alignment
has no false positives.

Documents are never shuffled. They are scanned once for each block of benchmark passages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from chartstate.llm.batches import (
    limit_arrow_batch_size,
    iter_chunk_slices,
    lengths_to_offsets,
    sanitise_text,
    find_run_starts,
    text_udf,
)
from chartstate.llm.characters import OTHER, CharacterBatch, code_points
from chartstate.operators.skew import lookup_join
from chartstate.sources.files import Location
from chartstate.sources.workspace import materialize, scratch_folder

# Limits on the q-gram hits and alignment seeds that a task holds in memory at a time.
HITS_AT_ONCE, SEEDS_AT_ONCE = 1_000_000, 5_000
SCAN_BYTES = 1 << 19

_MATCH_COLUMNS = ("passage_id", "start", "end", "edits")
_QGRAM_HASH_BASE = np.uint32(0x9E3779B1)
# An alignment cell packs its edit count in the high 16 bits and its diagonal in the low 16 bits.
_EDIT_COST_UNIT = np.int32(1 << 16)
# A match is extended only if each additional edit gains more than this many characters.
_EDIT_PENALTY = 4


@dataclass(frozen=True)
class MatchRule:
    """Criteria for a contamination match. Lengths are in characters of the normalised text.

    Any excerpt of at least ``passage_length`` can match, wherever it begins in the item. Shorter
    items must match in full, and items below ``min_length`` are ignored because they would match by
    chance. The edit budget is ``edit_rate`` times the excerpt length, capped so that one q-gram
    stays intact. Excerpts of twice ``passage_length`` or more are evaluated in parts.
    """

    passage_length: int = 80
    min_length: int = 24
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if not (1 <= self.q <= self.min_length <= self.passage_length <= 10_000):
            raise ValueError(
                "Expected 1 <= q <= min_length <= passage_length <= 10,000"
            )
        if not 0 <= self.edit_rate < 0.5:
            raise ValueError("The edit rate must be at least 0 and below 0.5")

    @property
    def longest_excerpt(self) -> int:
        return 2 * self.passage_length - 1

    def budget(self, length: np.ndarray) -> np.ndarray:
        return np.minimum(
            (length * self.edit_rate + 1e-9).astype(np.int64), length // self.q - 1
        )

    def passages(self, texts: pa.Array) -> pa.Array:
        """Normalise each text and split it into a list of passages."""
        points, _, _ = normalise(texts, gap=1)
        items = points.tobytes().decode("utf-32-le").split("\0")[:-1]
        return pa.array(
            [self._cut(item.strip()) for item in items], pa.list_(pa.string())
        )

    def _cut(self, item: str) -> list[str]:
        """Split an item into bounded-size passages that overlap so every excerpt fits in one."""
        if len(item) < self.min_length:
            return []
        step = 4 * self.passage_length
        overlap = self.longest_excerpt - 1
        return [
            item[i : i + step + overlap]
            for i in range(0, max(len(item) - overlap, 1), step)
        ]


def normalise(texts: pa.Array, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase and concatenate texts, collapsing whitespace and punctuation runs to one space.

    Returns the code points, with ``gap`` zeros after each text; the original position of each code
    point; and the original start offset of each text.
    """
    characters = CharacterBatch(pc.utf8_lower(texts), gap)
    in_word = (characters.kinds >= OTHER) & (characters.points != 0)
    points = np.where(in_word, characters.points, np.uint32(ord(" ")))
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    gap_positions = (characters.offsets[1:, None] - np.arange(1, gap + 1)).ravel()
    points[gap_positions], keep_mask[gap_positions] = 0, True
    source_positions = np.flatnonzero(keep_mask)
    return points[source_positions], source_positions, characters.offsets


def _hash_qgrams(points: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. A collision only costs an extra comparison."""
    hashes = np.zeros(max(len(points) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += points[offset : offset + len(hashes)]
        hashes *= _QGRAM_HASH_BASE
    return hashes


class PassageIndex:
    """An inverted index from q-gram hashes to their positions in a block of passages.

    A match must cover a whole passage, or at least ``min_match_length`` characters of it if given.
    """

    def __init__(
        self,
        passages: Sequence[str],
        rule: MatchRule,
        min_match_length: int | None = None,
    ) -> None:
        self.rule, self.q = rule, rule.q
        self.lengths = np.array([len(passage) for passage in passages])
        self.shortest = self.lengths.clip(max=min_match_length or self.lengths)
        max_lengths = np.maximum(
            self.lengths.clip(max=rule.longest_excerpt), self.shortest
        )
        self.budgets = rule.budget(max_lengths)
        excerpt_lengths = np.arange(max_lengths.max() + 1)
        min_hits = excerpt_lengths + 1 - rule.q * (rule.budget(excerpt_lengths) + 1)
        self.needed = np.array(
            [min_hits[lo : hi + 1].min() for lo, hi in zip(self.shortest, max_lengths)]
        )
        # Bands start one stride apart and are two strides wide, so every match fits in one band.
        self.stride = int(self.budgets.max()) + 1
        self.longest = int(self.lengths.max())
        points = code_points(
            "".join(passage.ljust(self.longest, "\0") for passage in passages)
        )
        self.points = points.reshape(-1, self.longest)

        positions = np.flatnonzero(
            np.arange(self.longest) <= self.lengths[:, None] - rule.q
        )
        bits = min(len(positions).bit_length() + 4, 24)
        self.shift = np.uint32(32 - bits)
        slots = _hash_qgrams(points, rule.q)[positions] >> self.shift
        self.places = positions[np.argsort(slots)].astype(np.int32)
        self.slot_starts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << bits)
        ).astype(np.int32)
        self.slot_used = np.diff(self.slot_starts) > 0

    def seeds(self, points: np.ndarray) -> np.ndarray:
        """Return (passage, passage offset, text position) for the start of each shared q-gram run.

        Only runs in a band that meets the q-gram lemma's threshold are returned.
        """
        slots = _hash_qgrams(points, self.q) >> self.shift
        positions = np.flatnonzero(self.slot_used.take(slots))
        slot_starts = self.slot_starts.take(slots[positions])
        counts = self.slot_starts.take(slots[positions] + 1) - slot_starts
        hit_offsets = lengths_to_offsets(counts)
        max_span = self.longest + self.stride
        if hit_offsets[-1] > HITS_AT_ONCE and len(points) > 4 * max_span:
            mid = len(points) // 2
            left_seeds = self.seeds(points[: mid + max_span])
            right_seeds = self.seeds(points[mid:])
            return np.concatenate([left_seeds, right_seeds + [0, 0, mid]])

        entries = np.repeat(slot_starts - hit_offsets[:-1], counts) + np.arange(
            hit_offsets[-1]
        )
        passages, offsets = np.divmod(self.places.take(entries), self.longest)
        # Each passage has its own range of diagonals. Adding ``max_span`` keeps them positive.
        width = np.int64(len(points) + 2 * max_span)
        diagonals = passages * width + np.repeat(positions, counts) - offsets + max_span
        hits = np.sort(diagonals * self.longest + offsets)
        hits = hits[self._in_full_band(hits, width)]

        # Drop hash collisions from the few remaining hits, then reapply the band threshold.
        diagonals, offsets = np.divmod(hits, self.longest)
        passages, positions = np.divmod(diagonals + offsets - max_span, width)
        flat_offsets = passages * self.longest + offsets
        is_equal = np.ones(len(hits), bool)
        for i in range(self.q):
            is_equal &= self.points.take(flat_offsets + i) == points.take(positions + i)
        verified = np.flatnonzero(is_equal)[self._in_full_band(hits[is_equal], width)]
        continues_run = self.points.take(flat_offsets - 1) == points.take(positions - 1)
        continues_run &= (offsets > 0) & (positions > 0)
        return np.column_stack([passages, offsets, positions])[
            verified[~continues_run[verified]]
        ]

    def _in_full_band(self, hits: np.ndarray, width: np.int64) -> np.ndarray:
        """Return a mask of the sorted hits in a band that meets the q-gram lemma's threshold."""
        bins = hits // (self.longest * self.stride)
        starts = find_run_starts(bins)
        counts = np.diff(starts, append=len(hits))
        is_adjacent = np.diff(bins[starts]) == 1
        # A band spans two adjacent bins of diagonals, so each bin belongs to two bands.
        neighbour_counts = np.zeros_like(counts)
        neighbour_counts[:-1] = counts[1:] * is_adjacent
        neighbour_counts[1:] = np.maximum(
            neighbour_counts[1:], counts[:-1] * is_adjacent
        )
        min_hits = self.needed[hits[starts] // (self.longest * width)]
        return np.repeat(counts + neighbour_counts >= min_hits, counts)

    def _extend(
        self, points: np.ndarray, seeds: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each seed's extension length in the passage and the text for each edit count.

        All seeds advance together in ``direction``, one passage character at a time. Seeds that
        exceed their edit budget are pruned.
        """
        passages, offsets, positions = seeds.T
        max_extension = self.lengths[passages] - offsets
        if direction < 0:
            max_extension = offsets
            offsets = offsets - 1
            positions = positions - 1
        extensions = np.zeros((2, self.stride, len(seeds)), np.int64)
        active = np.flatnonzero(max_extension)
        centre = self.stride - 1
        diagonals = np.arange(2 * centre + 1, dtype=np.int32)[:, None]

        def read_chars(indices: np.ndarray) -> np.ndarray:
            # Out-of-range indices read the last code point, which is always gap padding.
            return points.take(indices.clip(-1, len(points) - 1))

        initial_edits = np.where(diagonals < centre, self.stride, diagonals - centre)
        cells = np.repeat(initial_edits * _EDIT_COST_UNIT, len(active), axis=1)
        text_chars = read_chars(
            positions[active] + direction * (diagonals - centre - 1)
        )
        for row in range(self.longest):
            if not len(active):
                break
            text_chars[:-1], text_chars[-1] = text_chars[1:], read_chars(
                positions[active] + direction * (row + centre)
            )
            passage_chars = self.points[
                passages[active], offsets[active] + direction * row
            ]
            deletion_costs = cells[1:] + _EDIT_COST_UNIT
            cells += (text_chars != passage_chars) * _EDIT_COST_UNIT
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            # Power-of-two steps combine to cover any run of insertions within the edit budget.
            for run in (1 << bit for bit in range(centre.bit_length())):
                np.minimum(
                    cells[run:], cells[:-run] + run * _EDIT_COST_UNIT, out=cells[run:]
                )
            edits, best_diagonal = np.divmod(
                (cells + diagonals).min(axis=0), _EDIT_COST_UNIT
            )
            keep_mask = edits <= self.budgets[passages[active]]
            extensions[0, edits[keep_mask], active[keep_mask]] = row + 1
            extensions[1, edits[keep_mask], active[keep_mask]] = (
                row + 1 + best_diagonal[keep_mask] - centre
            )
            keep_mask &= max_extension[active] > row + 1
            if not keep_mask.all():
                active = active[keep_mask]
                cells = cells.compress(keep_mask, axis=1)
                text_chars = text_chars.compress(keep_mask, axis=1)
        return extensions

    def align(self, points: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the best alignment within the edit budget for each seed that has one.

        Each row is (passage, passage start, passage end, text start, text end, edits).
        """
        backward = self._extend(points, seeds, -1)
        forward = self._extend(points, seeds, 1)
        is_long_enough = (
            backward[0].max(axis=0) + forward[0].max(axis=0)
            >= self.shortest[seeds[:, 0]]
        )
        backward = backward[..., is_long_enough]
        forward = forward[..., is_long_enough]
        passages, offsets, positions = seeds[is_long_enough].T
        best_scores = np.full(len(passages), -np.inf)
        best_backward_edits, best_forward_edits = np.zeros((2, len(passages)), np.int64)
        for backward_edits in range(self.stride):
            lengths = backward[0, backward_edits] + forward[0]
            edits = backward_edits + np.arange(self.stride)[:, None]
            max_edits = np.minimum(self.rule.budget(lengths), self.budgets[passages])
            is_valid = (lengths >= self.shortest[passages]) & (edits <= max_edits)
            scores = np.where(is_valid, lengths - _EDIT_PENALTY * edits, -np.inf)
            is_better = scores.max(axis=0) > best_scores
            best_backward_edits[is_better], best_forward_edits[is_better] = (
                backward_edits,
                scores.argmax(axis=0)[is_better],
            )
            best_scores = np.maximum(best_scores, scores.max(axis=0))
        anchors = np.array([offsets, positions])
        seed_indices = np.arange(len(passages))
        passage_starts, starts = (
            anchors - backward[:, best_backward_edits, seed_indices]
        )
        passage_ends, ends = anchors + forward[:, best_forward_edits, seed_indices]
        matches = np.column_stack(
            [
                passages,
                passage_starts,
                passage_ends,
                starts,
                ends,
                best_backward_edits + best_forward_edits,
            ]
        )
        return matches[np.isfinite(best_scores)]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return each excerpt's best match in each text as (text, passage, start, end, edits).

        An excerpt is dropped if the same text matches a longer excerpt that contains it.
        """
        # The gap between texts exceeds the edit budget, so no match can span two texts.
        points, source_positions, text_offsets = normalise(texts, gap=self.stride)
        seeds = self.seeds(points)
        chunks = [
            slice(i, i + SEEDS_AT_ONCE) for i in range(0, len(seeds) + 1, SEEDS_AT_ONCE)
        ]
        matches = np.concatenate([self.align(points, seeds[chunk]) for chunk in chunks])
        passages, passage_starts, passage_ends, starts, ends, edits = matches.T
        starts = starts.clip(0, len(points) - 1)
        ends = ends.clip(1, len(points))
        row_indices = (
            np.searchsorted(
                text_offsets, source_positions[(starts + ends) // 2], "right"
            )
            - 1
        )
        text_starts = text_offsets[row_indices]
        text_ends = text_offsets[row_indices + 1] - self.stride
        spans = (
            np.clip(
                [source_positions[starts], source_positions[ends - 1] + 1],
                text_starts,
                text_ends,
            )
            - text_starts
        )
        order = np.lexsort(
            [starts, edits, -passage_ends, passage_starts, passages, row_indices]
        )
        end_keys = (row_indices * len(self.lengths) + passages) * (
            self.longest + 1
        ) + passage_ends
        best_indices = order[find_run_starts(np.maximum.accumulate(end_keys[order]))]
        return np.column_stack([row_indices, passages, *spans, edits])[best_indices]


def _empty_matches(documents: DataFrame) -> DataFrame:
    null_columns = (lit(None).cast("long").alias(name) for name in _MATCH_COLUMNS)
    return documents.select("doc_id", *null_columns).filter(lit(False))


def _scan_documents(
    documents: DataFrame, block: list, rule: MatchRule, scratch: Location
) -> DataFrame:
    """Search all documents for one block of (passage_id, passage) rows."""
    ids, passages = zip(*block)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(passages, rule, rule.passage_length)
        passage_ids = np.array(ids)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], SCAN_BYTES):
                row_indices, passage_indices, *rest = index.search(
                    batch["text"][chunk]
                ).T
                columns = [
                    batch["doc_id"][chunk].take(row_indices),
                    passage_ids[passage_indices],
                    *rest,
                ]
                yield pa.record_batch(columns, ["doc_id", *_MATCH_COLUMNS])

    return materialize(
        documents.mapInArrow(search_batches, _empty_matches(documents).schema), scratch
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_passages: int = 10_000,
) -> DataFrame:
    """Return the closest match per document and benchmark excerpt, taking the earliest on ties.

    Both inputs need a ``text`` column. The result has ``doc_id``, ``item_id``, the index of the
    item's ``passage`` that contains the excerpt, 0-based ``start`` and ``end`` character offsets in
    the document, and the number of ``edits``. A long or heavily edited quote produces several rows,
    which may overlap. Null and empty texts never match, and duplicate rows in either input are
    reported once.

    At most ``block_passages`` distinct passages are indexed and broadcast at a time.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = documents.select("doc_id", sanitise_text("text").alias("text"))
    exploded_passages = posexplode(
        text_udf(rule.passages, "array<string>")("text")
    ).alias("passage", "text")
    with scratch_folder(spark) as scratch:
        passages = benchmark.select("item_id", exploded_passages).withColumn(
            "passage_id", xxhash64("text")
        )
        passages = materialize(passages, scratch)
        passage_iter = (
            passages.select("passage_id", "text").distinct().toLocalIterator()
        )
        block_matches = [_empty_matches(texts)]
        while block := list(islice(passage_iter, block_passages)):
            block_matches.append(_scan_documents(texts, block, rule, scratch))
        matches = lookup_join(
            reduce(DataFrame.union, block_matches),
            passages.drop("text"),
            ["passage_id"],
        )
        columns = ["doc_id", "item_id", "passage", "start", "end", "edits"]
        return materialize(matches.select(*columns).distinct())


def contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, matched ``item_ids`` and ``spans`` for each document row.

    ``spans`` lists the matches in text order. Both lists are empty for a clean document. Rows with
    the same ``doc_id``, including null, all get the same combined result.
    """
    span = struct("start", "end", "item_id", "passage", "edits")
    spans_by_doc = (
        matches.groupBy("doc_id")
        .agg(sort_array(collect_list(span)))
        .toDF("leaking", "spans")
    )
    spans = coalesce("spans", array())
    return (
        documents.select("doc_id")
        .join(spans_by_doc, col("doc_id").eqNullSafe(col("leaking")), "left")
        .select(
            "doc_id",
            col("spans").isNotNull().alias("contaminated"),
            sort_array(array_distinct(spans["item_id"])).alias("item_ids"),
            spans.alias("spans"),
        )
    )
