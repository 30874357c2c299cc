"""Bloom filter pre-filtering to reduce the number of rows shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import bit_mask
from tallyhouse.operators.joins import get_broadcast_threshold, fits_broadcast

# The Bloom filter is stored as 64-bit words and capped at 8 MB.
_MOST_WORDS = 2**20
_KEYS_PER_WORD = 4


def should_use_bloom_filter(rows: DataFrame) -> bool:
    """Return whether broadcasting is enabled and ``rows`` exceeds the broadcast threshold."""
    return get_broadcast_threshold(rows.sparkSession) > 0 and not fits_broadcast(rows)


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling, into possible ``keys_df`` matches and definite misses.

    ``keys_df`` must be materialized, and its first column must have the same type as ``key``. Each
    value sets four bits in a size-capped Bloom filter, so excess keys only add false positives.
    Rows with the same key always end up in the same output.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    def locate_bits(key_hash: Column) -> tuple[Column, Column]:
        bits = [bit_mask(F.shiftright(key_hash, shift)) for shift in (0, 6, 12, 18)]
        return F.pmod(F.shiftright(key_hash, 24), num_words), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = locate_bits(F.xxhash64(keys_df[0]))
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = locate_bits(F.col("_code"))
    hashed = rows.withColumn("_code", F.xxhash64(key))
    probed = hashed.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    temp_cols = "_code", "_word", "_bits"
    return probed.filter(might_contain).drop(*temp_cols), probed.filter(
        ~might_contain
    ).drop(*temp_cols)
