"""A distributed Bloom filter, stored as a table to scale beyond one machine.

The filter is split into blocks of 512 bits (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). A value sets one bit in each of the eight words of a single block. Building is
therefore an aggregation, and probing is an equi-join on uniformly distributed block indexes.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from shoppulse.functions.hashing import single_bit_mask

_WORDS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)

BLOOM_SCHEMA = ", ".join(f"{column} bigint" for column in ("block", *_WORDS, "blocks"))


def build_bloom_filter(
    df: DataFrame, column: str, bits_per_value: int = 16
) -> DataFrame:
    """Build a Bloom filter on ``column``. 16 bits per value give about 0.1% false positives."""
    distinct_count = df.agg(approx_count_distinct(column)).first()[0]
    num_blocks = distinct_count * bits_per_value // _BLOCK_BITS + 1
    return (
        df.groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(*(bit_or(_bit_mask(column, word)).alias(word) for word in _WORDS))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def with_membership(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every value in the filter and for occasional false positives."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df.withColumn(flag_col, lit(False))
    all_set = reduce(
        and_, (col(word).bitwiseAND(_bit_mask(column, word)) != 0 for word in _WORDS)
    )
    return (
        df.withColumn("block", _block_index(column, first_block.blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, coalesce(all_set, lit(False)).alias(flag_col))
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks))


def _bit_mask(column: str, word: str) -> Column:
    return single_bit_mask(pmod(xxhash64(column, lit(word)), lit(64)))
