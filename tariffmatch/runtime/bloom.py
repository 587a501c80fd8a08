"""A DataFrame-backed Bloom filter for pre-filtering rows before a join whose other side is too large to broadcast."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.runtime.sizing import BROADCAST_BYTES, ROW_OVERHEAD_BYTES

# Each key sets four bits of one 64-bit word. At four keys per word, the false positive rate is about 0.5%.
BITS_PER_KEY = 4
KEYS_PER_WORD = 4
WORD_BYTES = 16 + ROW_OVERHEAD_BYTES


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` marking rows whose join keys may be in ``lookup_df``, without shuffling ``df``.

    Keys are compared as strings. There are no false negatives and few false positives. The filter size is capped at
    the broadcast limit, beyond which the false positive rate increases.
    """
    num_words = max(
        1,
        min(
            lookup_df.count() // KEYS_PER_WORD,
            BROADCAST_BYTES.get(df.sparkSession) // WORD_BYTES,
        ),
    )
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in join_keys))
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = functools.reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    return probed.withColumn(
        name, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")
