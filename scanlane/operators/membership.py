"""A Bloom filter stored as a table, so it can be built and probed at any size without a broadcast.

It is a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007): an id sets one bit in each of the eight 64-bit words of a single row. At 32 ids
per row it uses two bytes per id and has a false positive rate of about 0.1%.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

IDS_PER_BLOCK = 32
_WORD_COLUMNS = tuple(f"word_{number}" for number in range(8))


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a column, with `block`, its word columns and `blocks` (the total block count)."""
    distinct_count = df.agg(approx_count_distinct(column)).first()[0]
    num_blocks = lit(max(math.ceil(distinct_count / IDS_PER_BLOCK), 1)).cast("bigint")
    return (
        df.groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()))
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add the boolean `output_column`, which is false only for values that are definitely not in the filter."""
    size_row = bloom_filter.select("blocks").first()
    might_contain = col("blocks").isNotNull()
    for word, mask in _bit_masks(column).items():
        might_contain &= col(word).bitwiseAND(mask) != 0
    with_block = df.withColumn(
        "block", _block_index(column, lit(size_row[0] if size_row else 1))
    )
    return with_block.join(bloom_filter, "block", "left").select(
        *df.columns, might_contain.alias(output_column)
    )


def _block_index(column: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(column), num_blocks)


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a single-bit mask for each word, each derived from six bits of a second hash."""
    return {
        word: expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, {column}), {6 * word_idx}) & 63))"
        )
        for word_idx, word in enumerate(_WORD_COLUMNS)
    }
