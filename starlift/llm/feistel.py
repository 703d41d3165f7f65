"""A keyed permutation of mixed-radix digit strings, implemented as a Spark expression.

This is an alternating Feistel network with digit-wise addition; see Bellare, Rogaway and Spies,
"The FFX Mode of Operation for Format-Preserving Encryption" (2010). Each round adds a keyed hash of
one half of the digits to the other half and is invertible for any hash function. It is intended for
pseudonymization: it is not a certified cipher and offers little protection for very small domains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlift.llm.documents import let

PASSES = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a format-preserving permutation to ``digits``, or undo it if ``inverse`` is set.

    Each digit must be less than its radix. The Feistel halves are the digits at even and odd
    positions. ``key`` is a string column.
    """

    def apply_round(state: Column, round_idx: Column) -> Column:
        def in_target_half(pos: Column) -> Column:
            return pos % 2 == round_idx % 2

        def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
            digest = F.sha2(F.concat_ws(":", seed, pos), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = F.pmod(
                digit - shift if inverse else digit + shift, F.get(radices, pos)
            )
            return F.when(in_target_half(pos), shifted.cast("int")).otherwise(digit)

        source_half = F.filter(state, lambda _, pos: ~in_target_half(pos))
        message = F.concat_ws(
            ":", key, round_idx, radices.cast("string"), source_half.cast("string")
        )
        return let(
            F.sha2(message, 256),
            lambda seed: F.transform(
                state, lambda digit, pos: shift_digit(seed, digit, pos)
            ),
        )

    first, last = (PASSES - 1, 0) if inverse else (0, PASSES - 1)
    return F.aggregate(
        F.sequence(F.lit(first), F.lit(last)), digits.cast("array<int>"), apply_round
    )
