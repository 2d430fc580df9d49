"""A distributed Bloom filter, stored as a table so that it does not have to fit on one machine.

It is a split-block filter (Putze, Sanders and Singler, 2007): each key hashes to one row of eight 64-bit words
and sets one bit in each. It uses under two bytes per key and has a false positive rate of about 0.3%.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from closepass.functions.columns import all_of

_WORDS = tuple(f"word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 38


def build_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the keys in ``df``, as rows of ``block``, its words and the block count ``blocks``."""
    num_keys = df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    num_blocks = lit(max(1, math.ceil(num_keys / _KEYS_PER_BLOCK))).cast("bigint")
    return (
        df.groupBy(_block_index(keys, num_blocks).alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items()))
        .withColumn("blocks", num_blocks)
    )


def probe_filter(
    df: DataFrame, bloom: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``: false if the key is definitely not in the filter, otherwise true.

    Blocks are assigned by hash, so the join is not skewed as long as the keys in ``df`` are unique.
    """
    first_row = bloom.select("blocks").first()
    probes = df.withColumn(
        "block", _block_index(keys, lit(first_row["blocks"] if first_row else 1))
    )
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(keys).items()
    )
    return probes.join(bloom, "block", "left").select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_column)
    )


def _block_index(keys: Sequence[str], num_blocks: Column) -> Column:
    return pmod(xxhash64(*keys), num_blocks)


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return a key's single-bit mask for each word. Each mask is derived from six bits of a second hash."""
    second_hash = f"xxhash64('bits', {', '.join(keys)})"
    return {
        word: expr(f"shiftleft(1L, int(shiftright({second_hash}, {6 * index}) & 63))")
        for index, word in enumerate(_WORDS)
    }
