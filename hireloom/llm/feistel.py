"""A keyed, format-preserving permutation of short symbol sequences, as a Spark expression.

Each position has its own radix, so the output has exactly the same format as the input. The Feistel network alternates
between even and odd positions: one half is hashed with the key, and the digest is added to the other (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). It is not one of the standardised FF1 or FF3 modes.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the keyed permutation, or its ``inverse``, to an array of two or more integers, each in [0, radix)."""
    rounds = list(range(ROUNDS))
    sign = -1 if inverse else 1

    def apply_network(bases: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def is_active(position: Column) -> Column:
                return (position + round_index) % 2 == 0

            def add_digest(digest: Column) -> Column:
                def shift_symbol(symbol: Column, position: Column) -> Column:
                    offset = F.conv(
                        F.substring(
                            F.sha2(F.concat_ws(":", digest, position), 256), 1, 15
                        ),
                        16,
                        10,
                    )
                    return F.pmod(symbol + sign * offset.cast("long"), bases[position])

                return F.transform(
                    state,
                    lambda symbol, i: F.when(
                        is_active(i), shift_symbol(symbol, i)
                    ).otherwise(symbol),
                )

            inactive_half = F.filter(state, lambda _, position: ~is_active(position))
            return let(
                F.sha2(
                    F.concat_ws(
                        ":",
                        key,
                        round_index,
                        bases.cast("string"),
                        inactive_half.cast("string"),
                    ),
                    256,
                ),
                add_digest,
            )

        return F.aggregate(
            F.lit(rounds[::sign]), symbols.cast("array<long>"), apply_round
        )

    return let(radices, apply_network)
