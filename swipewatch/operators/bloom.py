"""A distributed Bloom filter stored as a table of 64-bit words, so it need not fit on one machine.

All bits for a value fall in one word, so building takes one aggregation and probing takes one join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.joins import lookup

# Together these give a false positive rate of about 0.1%.
BITS_PER_VALUE = 24
BITS_SET_PER_VALUE = 6


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """Bloom filter of ``n_words`` words. ``words`` holds the ``bits`` of each non-zero ``word``."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column's non-null values, sized by approximate distinct count."""
        n_distinct = df.agg(F.approx_count_distinct(column)).first()[0]
        n_words = n_distinct * BITS_PER_VALUE // 64 + 1
        by_word = df.dropna(subset=[column]).groupBy(
            _word_index(column, n_words).alias("word")
        )
        return cls(by_word.agg(F.bit_or(_mask(column)).alias("bits")), n_words)

    def test(self, df: DataFrame, column: str, answer: str) -> DataFrame:
        """Add the membership flag ``answer``, with possible false positives but no false negatives."""
        indexed_df = df.withColumn("word", _word_index(column, self.n_words))
        might_contain = (
            F.col("bits").bitwiseAND(_mask(column)).eqNullSafe(_mask(column))
        )
        result_df = lookup(indexed_df, self.words, "word", "left").withColumn(
            answer, might_contain
        )
        return result_df.drop("word", "bits")


def _word_index(column: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_words))


def _mask(column: str) -> Column:
    bit_positions = [
        F.pmod(F.xxhash64(column, F.lit(n)), F.lit(64))
        for n in range(BITS_SET_PER_VALUE)
    ]
    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
