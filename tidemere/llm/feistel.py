"""A keyed permutation of short symbol sequences, implemented as a Spark expression.

Uses a mixed-radix Feistel network (Black and Rogaway 2002): the symbols at even and odd positions form the
two halves, and each round adds a keyed digest of one half to the other. Every output has the same radices
as the input, so no cycle walking is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemere.llm.frames import bind_once

N_ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Bijectively map an array of integers, each less than the radix at its position, to another such array."""
    sign = -1 if inverse else 1

    def serialise(numbers: Column) -> Column:
        return F.array_join(numbers.cast("array<string>"), ",")

    def apply_round(state: Column, round_no: Column) -> Column:
        def in_target_half(position: Column) -> Column:
            return (position + round_no) % 2 == 0

        def add_digest(digest: Column) -> Column:
            def shift_symbol(symbol: Column, position: Column) -> Column:
                radix = F.get(radices, position)
                shifted = F.pmod(
                    symbol + sign * F.pmod(F.xxhash64(digest, position), radix), radix
                )
                return F.when(in_target_half(position), shifted.cast("int")).otherwise(
                    symbol
                )

            return F.transform(state, shift_symbol)

        source_half = F.filter(state, lambda _, position: ~in_target_half(position))
        return bind_once(
            F.sha2(
                F.concat_ws(
                    "|", key, round_no, serialise(radices), serialise(source_half)
                ),
                256,
            ),
            add_digest,
        )

    return F.aggregate(
        F.lit(list(range(N_ROUNDS))[::sign]), symbols.cast("array<int>"), apply_round
    )
