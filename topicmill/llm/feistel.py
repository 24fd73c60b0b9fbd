"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from topicmill.functions.expressions import let

ROUNDS = 10


class FeistelCipher:
    """A Feistel network over arrays of mixed-radix digits.

    The two halves are the digits at even and odd indices. Each round adds a keyed SHA-256 hash of one half to the
    digits of the other, modulo their radices. Rounds are invertible, so distinct inputs never collide.
    Digits always stay in range, so no cycle walking is needed.
    """

    def __init__(self, key: str):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key.encode()).hexdigest()

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Encrypt ``digits`` to an ``array<int>``. Each ``tweak`` selects an independent permutation."""

        def apply_round(state: Column, round_number: Column) -> Column:
            def is_active(index: Column) -> Column:
                return index % 2 == round_number % 2

            def update_digit(seed: Column, digit: Column, index: Column) -> Column:
                digest = sha2(concat_ws(":", seed, index), 256)
                offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
                return when(
                    is_active(index), ((digit + offset) % radices[index]).cast("int")
                ).otherwise(digit)

            fixed_half = F.filter(state, lambda _, index: ~is_active(index)).cast(
                "array<string>"
            )
            seed = concat_ws(
                ":", lit(self._key), tweak, size(state), round_number, fixed_half
            )
            return let(
                seed,
                lambda seed: transform(
                    state, lambda digit, index: update_digit(seed, digit, index)
                ),
            )

        return aggregate(
            sequence(lit(1), lit(ROUNDS)), digits.cast("array<int>"), apply_round
        )
