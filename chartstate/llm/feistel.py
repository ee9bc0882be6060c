"""A keyed, reversible permutation of short values, implemented as Spark expressions.

Uses a mixed-radix Feistel network (Black and Rogaway, "Ciphers with arbitrary finite domains",
2002). Rounds alternate between shifting the even- and odd-indexed symbols by a keyed SHA-512 hash
of the other half, so the output preserves the format of the input.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    sha2,
    shiftright,
    split,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from chartstate.functions.reshaping import let
from chartstate.llm.columns import interleave

ROUNDS = 10
# Each character is substituted within its own alphabet, preserving case.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher that encrypts with ``key``, or decrypts if ``inverse`` is set."""

    key: str = field(repr=False)
    inverse: bool = False

    @classmethod
    def of(cls, secret: str, inverse: bool = False) -> FeistelCipher:
        if not secret:
            raise ValueError("The secret must not be empty")
        return cls(hashlib.sha256(secret.encode()).hexdigest(), inverse)

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Apply the keyed permutation to an array of 2 to 64 integers, each below its radix.

        Each ``tweak`` selects a different permutation.
        """
        rounds = list(range(ROUNDS))[:: -1 if self.inverse else 1]

        def apply_round(state: Column, round_number: Column, moduli: Column) -> Column:
            def shift(digest: Column, symbol: Column, index: Column) -> Column:
                offset = conv(
                    substring(digest, shiftright(index, 1) * 4 + 1, 4), 16, 10
                )
                shifted = symbol + offset.cast("int") * (-1 if self.inverse else 1)
                is_active = (index + round_number) % 2 == 0
                return when(is_active, pmod(shifted, moduli[index])).otherwise(symbol)

            fixed_half = F.filter(
                state, lambda _, index: (index + round_number) % 2 == 1
            )
            parts = (part.cast("string") for part in (round_number, moduli, fixed_half))
            digest = sha2(concat_ws("|", lit(f"{self.key}|{tweak}"), *parts), 512)
            return let(
                digest,
                lambda hashed: transform(state, lambda x, i: shift(hashed, x, i)),
            )

        def apply_rounds(moduli: Column) -> Column:
            initial = symbols.cast("array<int>")
            return aggregate(
                lit(rounds), initial, lambda acc, n: apply_round(acc, n, moduli)
            )

        return let(radices, apply_rounds)

    def scramble(self, text: Column, tweak: str, pattern: str = "[0-9]") -> Column:
        """Apply the cipher to ASCII digits or letters matching ``pattern``, preserving the rest."""
        digits, letters = (lit(alphabet) for alphabet in ALPHABETS)

        def get_alphabet(char: Column) -> Column:
            return when(char <= "9", digits).otherwise(letters)

        def decode_symbol(old_char: Column, symbol: Column) -> Column:
            new_char = substring(get_alphabet(old_char), symbol + 1, 1)
            return when(old_char.between("A", "Z"), upper(new_char)).otherwise(new_char)

        def permute_chars(chars: Column) -> Column:
            symbols = transform(
                chars, lambda c: position(lower(c), get_alphabet(c)) - 1
            )
            radices = transform(chars, lambda c: length(get_alphabet(c)))
            return zip_with(chars, self.permute(symbols, radices, tweak), decode_symbol)

        chars = regexp_extract_all(text, lit(pattern), 0)
        return interleave(split(text, pattern), let(chars, permute_chars))
