"""A Bloom filter that pre-filters one side of a join before it is shuffled.

The filter is a table of 512-bit blocks, built and probed by ordinary Spark operators. A key hashes
to one block and sets one bit in each of its eight words (Putze, Sanders and Singler, 2007).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.sources.scratch import materialize

_WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 0.1%.
_BITS_PER_KEY = 16


class BloomFilter:
    """A broadcastable Bloom filter over ``count`` distinct ``keys``.

    The bit array is capped at ``max_bytes``. Exceeding its capacity only raises the false
    positive rate; there are never false negatives.
    """

    def __init__(self, keys: DataFrame, count: int, max_bytes: int = 64 << 20):
        self._key = keys.schema
        self._blocks = max(
            min(math.ceil(count * _BITS_PER_KEY / 8), max_bytes)
            // (8 * _WORDS_PER_BLOCK),
            1,
        )
        words = [
            F.bit_or(self._bit(i)).alias(f"_word{i}") for i in range(_WORDS_PER_BLOCK)
        ]
        self._bits = materialize(
            keys.groupBy(self._block().alias("_block")).agg(*words)
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._probe(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = [
            self._bit(i).bitwiseAND(F.col(f"_word{i}")) != 0
            for i in range(_WORDS_PER_BLOCK)
        ]
        return df.join(
            F.broadcast(self._bits),
            [self._block() == F.col("_block"), *bit_checks],
            how,
        )

    def _block(self) -> Column:
        return F.pmod(self._hash(0), F.lit(self._blocks))

    def _bit(self, word_index: int) -> Column:
        bit_position = (
            F.shiftright(self._hash(1), 6 * word_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    def _hash(self, seed: int) -> Column:
        # Cast to the key schema, since equal numbers of different types hash differently.
        key_columns = [
            F.col(f"`{field.name}`").try_cast(field.dataType) for field in self._key
        ]
        return F.xxhash64(F.lit(seed), *key_columns)
