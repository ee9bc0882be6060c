"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
A word is hashed to the codewords that it and its 23 one-bit neighbours decode to, giving one or six
keys. Two words within Hamming distance 2 are both within one bit of a common word, so they always
share a key (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant
indexing", 2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS = 23, 11
MAX_KEYS = 6
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101


def bit_patterns(width: int, max_weight: int) -> np.ndarray:
    """Return all ``width``-bit values with at most ``max_weight`` bits set."""
    positions = (
        bits for k in range(max_weight + 1) for bits in combinations(range(width), k)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in positions], np.uint64
    ).view(np.int64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_index_deltas() -> np.ndarray:
    """Build a syndrome lookup table of XOR masks that map a word's 12 high bits to its keys."""
    errors = bit_patterns(WORD_BITS, 3)
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flips = bit_patterns(WORD_BITS, 1)
    deltas = (flips ^ errors[_compute_syndromes(errors[:, None] ^ flips)]) >> CHECK_BITS
    return np.array([np.resize(np.unique(row), MAX_KEYS) for row in deltas], np.int16)


_INDEX_DELTAS = _build_index_deltas()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per word, either all distinct or all identical."""
    return (words >> CHECK_BITS)[:, None] ^ _INDEX_DELTAS[_compute_syndromes(words)]
