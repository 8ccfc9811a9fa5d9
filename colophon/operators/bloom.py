"""A blocked Bloom filter implemented with built-in Spark functions.

Each key sets a few bits in one 64-bit word, so the filter is a table of at most ``N_WORDS`` rows
regardless of the number of keys, and a membership test is a single broadcast lookup.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from colophon.workspace import checkpoint_measured

# This size gives a false positive rate of about 5% with ten million keys.
N_WORDS = 2**20

_BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over a table's keys, with its estimated false positive rate.

    Keys are cast to strings before hashing, so integers match regardless of their width.
    """

    words: DataFrame
    key: Sequence[str]
    error_rate: float

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "BloomFilter":
        word_index, mask = _word_index_and_mask(key)
        words_df = df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        word_error_rate = F.pow(bit_count("_bits") / 64, _BITS_PER_KEY)
        checkpointed_df, error_rate_sum = checkpoint_measured(
            words_df, F.sum(word_error_rate)
        )
        return cls(checkpointed_df, key, error_rate_sum / N_WORDS)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        word_index, mask = _word_index_and_mask(self.key)
        joined_df = df.join(broadcast(self.words), word_index == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates_df, unmatched_df = (
            joined_df.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )
        return candidates_df, unmatched_df


def _word_index_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    digest = xxhash64(*(col(name).cast("string") for name in key))
    positions = (
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    word_index = pmod(shiftright(digest, 6 * _BITS_PER_KEY), lit(N_WORDS))
    return word_index, reduce(lambda a, b: a.bitwiseOR(b), bits)
