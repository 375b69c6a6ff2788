"""A Bloom filter built from DataFrame operations, used to drop rows with no join match before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, pmod

from telltale.plans.limits import BROADCAST_ROWS
from telltale.plans.scratch import Scratch

KEYS_PER_WORD = 6
# Offsets of the 6-bit fields in a key that determine which filter bits it sets.
BIT_FIELD_OFFSETS = (40, 46, 52, 58)


class KeyBloomFilter:
    """A blocked Bloom filter over the 64-bit hashes in the ``key`` column of a materialized DataFrame.

    Each key sets four bits in one word of a bitmap. The words are stored in a broadcast table capped at
    the broadcast limit. Beyond that cap, the false positive rate increases.
    """

    def __init__(self, keys: DataFrame, key: str, scratch: Scratch):
        n_words = 1 + min(
            keys.count() // KEYS_PER_WORD, BROADCAST_ROWS.of(scratch.spark)
        )
        self._word_no = pmod(key, lit(n_words))
        self._bits = reduce(
            Column.bitwiseOR,
            (
                expr(f"1L << int(({key} >> {offset}) & 63)")
                for offset in BIT_FIELD_OFFSETS
            ),
        )
        words = keys.groupBy(self._word_no.alias("filter_word_no")).agg(
            bit_or(self._bits).alias("filter_word")
        )
        self._words = scratch.hold(words)

    def marked(self, df: DataFrame) -> DataFrame:
        """Add ``may_match``, which is true for every row whose key is in the filter, with about 1% false positives."""
        joined = df.join(
            broadcast(self._words), self._word_no == col("filter_word_no"), "left"
        )
        all_bits_set = (
            coalesce("filter_word", lit(0)).bitwiseAND(self._bits) == self._bits
        )
        return joined.select(*df.columns, all_bits_set.alias("may_match"))

    def passing(self, df: DataFrame) -> DataFrame:
        return self.marked(df).where("may_match").drop("may_match")
