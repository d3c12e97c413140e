"""Bloom filter lookups of any number of keys in a much larger table, without a full shuffle."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from placematch.operators import skew
from placematch.session import materialize

# Caps the broadcast size. Beyond it false positives increase, but there are no false negatives.
MAX_SIEVE_WORDS = 2_000_000

_KEYS_PER_WORD = 4


class BloomFilter:
    """A blocked Bloom filter over materialized ``keys``; each sets three bits of one 64-bit word.

    If the keys are few enough to broadcast, exact lookups use a broadcast join and skip the filter.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        num_keys = keys.count()
        self._are_few = num_keys <= skew.MAX_BROADCAST_ROWS
        self._size = min(num_keys // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)

    def marked(self, df: DataFrame, flag_col: str, *key: Column | str) -> DataFrame:
        """Add ``flag_col``, true if the row's ``key`` is in the filter; false positives are rare."""
        word_index, mask = self._position(*key)
        joined = df.withColumn("_word", word_index).join(self._words, "_word", "left")
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.select(*df.columns, might_contain.alias(flag_col))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        flagged = self.marked(df, "_passes", *self.keys.columns)
        return flagged.filter("_passes").drop("_passes"), flagged.filter(
            "NOT _passes"
        ).drop("_passes")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys (an exact semi join)."""
        if self._are_few:
            return df.join(broadcast(self.keys), self.keys.columns, "left_semi")
        candidates, _ = self.split(df)
        return candidates.join(self.keys, self.keys.columns, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys (an exact anti join).

        ``df`` is evaluated once. It is materialized only if there are too many keys to broadcast.
        """
        if self._are_few:
            unmatched = df.join(broadcast(self.keys), self.keys.columns, "left_anti")
            return unmatched.select(*df.columns)
        candidates, unmatched = self.split(materialize(df))
        return unmatched.unionByName(
            candidates.join(self.keys, self.keys.columns, "left_anti")
        )

    @cached_property
    def _words(self) -> DataFrame:
        word_index, mask = self._position(*self.keys.columns)
        words = self.keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return broadcast(materialize(words))

    def _position(self, *key: Column | str) -> tuple[Column, Column]:
        """Return a key's word index and its bit mask within that word."""
        key_hash = xxhash64(*key)
        one = lit(1).cast("bigint")
        first, second, third = (
            call_function(
                "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            )
            for shift in (44, 50, 56)
        )
        return pmod(key_hash, lit(self._size)), first.bitwiseOR(second).bitwiseOR(third)
