"""A distributed Bloom filter stored as a DataFrame, so its size is not limited to one machine.

Each key sets eight bits within one 256-bit block (a blocked Bloom filter; Putze, Sanders and Singler,
2007). Each block is a row, so building takes one aggregation and probing takes one join on the block number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, coalesce, expr, lit, pmod, xxhash64

_WORD_COLS = ["word0", "word1", "word2", "word3"]

# Sixteen bits per key give a false positive rate of about 1 in 700.
_KEYS_PER_BLOCK = 16


def build_filter(keys_df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter over ``key_col``. Each row has a ``block``, its four words, and the total ``blocks``."""
    num_blocks = keys_df.count() // _KEYS_PER_BLOCK + 1
    word_aggs = [bit_or(f"mask_{word}").alias(word) for word in _WORD_COLS]
    return (
        _with_probe_masks(keys_df, key_col, num_blocks)
        .groupBy("block")
        .agg(*word_aggs)
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def might_contain(
    df: DataFrame, key_col: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true for every key in the filter and false for nearly all others."""
    first_row = bloom_df.select("blocks").first()
    all_bits_set = expr(
        " AND ".join(f"({word} & mask_{word}) = mask_{word}" for word in _WORD_COLS)
    )
    probed_df = _with_probe_masks(
        df, key_col, first_row.blocks if first_row else 1
    ).join(bloom_df, "block", "left")
    return probed_df.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def _with_probe_masks(df: DataFrame, key_col: str, num_blocks: int) -> DataFrame:
    def bit_mask_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftrightunsigned(_hash, {6 * index}) & 63))"

    masks = {
        f"mask_{word}": expr(f"{bit_mask_sql(2 * i)} | {bit_mask_sql(2 * i + 1)}")
        for i, word in enumerate(_WORD_COLS)
    }
    hashed_df = df.withColumns(
        {
            "block": pmod(xxhash64(key_col), lit(num_blocks)),
            "_hash": xxhash64(lit(1), key_col),
        }
    )
    return hashed_df.withColumns(masks)
