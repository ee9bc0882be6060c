"""Vectorised character operations on a batch of texts stored as one code point array."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from chartstate.llm.batches import lengths_to_offsets

SPACE, PUNCTUATION, OTHER, DIGIT, LETTER, CAPITAL = range(6)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# ASCII punctuation plus common punctuation from other scripts.
PUNCTUATION_MARKS = string.punctuation + "¡«»¿–—‘’‚“”„…、。「」！（），：；？"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _classify_code_points(points: np.ndarray) -> np.ndarray:
    characters = points.view("<U1")
    class_masks = {
        SPACE: np.isin(points, code_points(WHITE_SPACE)),
        PUNCTUATION: np.isin(points, code_points(PUNCTUATION_MARKS)),
        DIGIT: np.char.isdecimal(characters),
        OTHER: ~np.char.isalpha(characters),
        CAPITAL: np.char.isupper(characters),
    }
    return np.select(list(class_masks.values()), list(class_masks), LETTER).astype(
        np.uint8
    )


# Precomputed character classes for all code points that take one or two bytes in UTF-8.
_CHAR_CLASS_LOOKUP = _classify_code_points(np.arange(0x800, dtype="<u4"))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that every input bit affects the high bits of the result."""
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MIX_MULTIPLIER


class CharacterBatch:
    """The code points (``points``) and character classes (``kinds``) of concatenated texts.

    Each text is followed by ``gap`` newlines.
    """

    def __init__(self, texts: pa.Array, gap: int = 1) -> None:
        strings = texts.to_pylist()
        self.texts = len(strings)
        self.offsets = lengths_to_offsets([len(text) + gap for text in strings])
        self.points = code_points(("\n" * gap).join([*strings, ""]))
        self.kinds = _CHAR_CLASS_LOOKUP.take(self.points, mode="clip")
        lookup_misses = np.flatnonzero(self.points >= len(_CHAR_CLASS_LOOKUP))
        if len(lookup_misses):
            self.kinds[lookup_misses] = _classify_code_points(
                self.points[lookup_misses]
            )

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted ``positions`` fall in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the sorted ``positions``."""
        return np.repeat(np.arange(self.texts), self.per_text(positions))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each alphanumeric run."""
        boundaries = np.flatnonzero(np.diff(self.kinds >= DIGIT, prepend=False))
        return boundaries[::2], boundaries[1::2]

    def span_hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes 64-bit span hashes from start and end offsets."""

        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.points), base, np.uint64))

        prefix_sums = np.zeros(len(self.points) + 1, np.uint64)
        np.cumsum(compute_powers(_HASH_BASE) * self.points, out=prefix_sums[1:])
        inverse_powers = compute_powers(pow(_HASH_BASE, -1, 1 << 64))
        return lambda starts, ends: mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )
