"""A blocked Bloom filter stored as a DataFrame of 64-bit words, built with an aggregation and probed with a join.

All bits of a key fall in one word (Putze, Sanders and Singler, 2007), and word indices are uniformly distributed. Keys
may contain nulls; equal keys of the same type always hash to the same word and bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)


@dataclass(frozen=True)
class BloomFilter:
    """Parameters of a Bloom filter over `key`, a list of SQL expressions. The filter has at most `words` rows."""

    key: Sequence[str]
    words: int
    bits_per_key: int

    def build(self, df: DataFrame) -> DataFrame:
        """Build the filter from the keys in `df`, with one row per non-empty word: its index `word` and its `bits`."""
        return df.groupBy(self._word().alias("word")).agg(
            bit_or(self._bits()).alias("bits")
        )

    def test(self, df: DataFrame, filter_df: DataFrame, output_col: str) -> DataFrame:
        """Add the boolean `output_col`, which is false only if the row's key is definitely not in `filter_df`."""
        probes = df.withColumns({"word": self._word(), "wanted": self._bits()}).join(
            filter_df, "word", "left"
        )
        return probes.select(
            *df.columns, expr("(bits & wanted) <=> wanted").alias(output_col)
        )

    def _word(self) -> Column:
        return pmod(xxhash64(*map(expr, self.key)), lit(self.words))

    def _bits(self) -> Column:
        """Return the key's 64-bit mask. Each bit position comes from six bits of a second hash."""
        position_hash = xxhash64(lit("bits"), *map(expr, self.key))
        mask = lit(0).cast("bigint")
        for i in range(self.bits_per_key):
            position = (
                shiftrightunsigned(position_hash, 6 * i).bitwiseAND(63).cast("int")
            )
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("bigint"), position)
            )
        return mask
