"""A keyed permutation of mixed-radix numbers, as a Spark expression.

Uses an alternating Feistel network with digit-wise addition, as in FFX (Bellare, Rogaway and Spies, 2010).
Each round shifts the digits at even or odd positions by a keyed hash of the others, so it is invertible and
every digit stays within its radix without cycle walking. This is not the certified FF1 cipher.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply the permutation defined by `key` and `radices` to a number given as an array of digits."""

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_number) % 2 == 0

        def shift_digits(digest: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, position), radices[position])
                return (
                    F.when(is_active(position), (digit + shift) % radices[position])
                    .otherwise(digit)
                    .cast("int")
                )

            return F.transform(state, shift_digit)

        unchanged_digits = F.filter(state, lambda _, position: ~is_active(position))
        message = F.concat(F.array(round_number), radices, unchanged_digits).cast(
            "array<string>"
        )
        return let(F.sha2(F.concat_ws(",", key, message, key), 256), shift_digits)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), digits.cast("array<int>"), apply_round
    )
