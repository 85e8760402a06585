"""A split-block Bloom filter (Putze, Sanders and Singler, 2007), built as a DataFrame and probed by broadcast join.

Each key hashes to one block, stored as a row of eight 64-bit words, and sets one bit in each word.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.session import materialize

# The false positive rate is about 1 in 1,000 at KEYS_PER_BLOCK and 1 in 3 at MAX_KEYS_PER_BLOCK.
KEYS_PER_BLOCK = 32
MAX_KEYS_PER_BLOCK = 128

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


class BloomFilter:
    """A Bloom filter over the ``count`` rows of ``keys``, capped at ``max_blocks`` blocks regardless of row count."""

    def __init__(self, keys: DataFrame, count: int, max_blocks: int):
        key_hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in keys.schema)
        )
        self._block = F.pmod(
            key_hash, max(1, min(max_blocks, math.ceil(count / KEYS_PER_BLOCK)))
        )
        self._places = {
            word: F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
            for i, word in enumerate(_WORD_COLUMNS)
        }
        word_aggs = (
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_pos)
            ).alias(word)
            for word, bit_pos in self._places.items()
        )
        self._blocks = materialize(
            keys.groupBy(self._block.alias("_block")).agg(*word_aggs)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        might_contain = F.least(
            *(F.bit_get(word, bit_pos) for word, bit_pos in self._places.items())
        ).eqNullSafe(1)
        probed_df = df.withColumn("_block", self._block).join(
            F.broadcast(self._blocks), "_block", "left"
        )
        return tuple(
            probed_df.filter(condition).drop("_block", *_WORD_COLUMNS)
            for condition in (might_contain, ~might_contain)
        )
