"""Partition rows by a seeded hash into buckets that fit in memory, salting heavily duplicated rows to avoid skew."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tillstream.llm.frames import text_byte_length
from tillstream.operators.joins import small_lookup_join
from tillstream.sources.scratch import materialize

# Duplicates of a row stay in the same bucket unless they exceed this fraction of the bucket size.
_HOT_HASH_SHARE = 0.125
_PAGE_BITS = 14


class BucketedRows(NamedTuple):
    """The result of :func:`assign_buckets`.

    ``rows`` holds each ``record`` with its hash (``draw``) and bucket (``key``). ``counts`` holds the
    row ``count`` per ``key``.
    """

    rows: DataFrame
    counts: DataFrame
    total: int


def assign_buckets(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    *,
    seed: int,
    bucket_bytes: int,
    row_bytes: int,
    least: int = 1,
    width: Column | None = None,
) -> BucketedRows:
    """Assign each row to a hash bucket, using a minimum of ``least`` buckets.

    Row size is estimated as ``row_bytes`` plus ``width``, which defaults to the text's byte length.

    The hash covers both id and text, so duplicate texts with different ids are spread across buckets.
    If rows with the same id and text would skew a bucket, each is salted with its row number among
    those duplicates. All sizes are derived from per-hash statistics collected in one pass over the texts.
    """
    hashed_df = docs.select(
        xxhash64(lit(seed), id_col, text_col).alias("draw"),
        ((text_byte_length(text_col) if width is None else width) + row_bytes).alias(
            "bytes"
        ),
        struct("*").alias("record"),
    )
    hash_stats_df = materialize(
        hashed_df.groupBy("draw").agg(
            count("*").alias("count"), F.sum("bytes").alias("bytes")
        )
    )
    is_hot = (col("count") > 1) & (col("bytes") > _HOT_HASH_SHARE * bucket_bytes)
    total_bytes, total_rows, num_hot_hashes = hash_stats_df.agg(
        F.sum("bytes"), F.sum("count"), count_if(is_hot)
    ).first()
    hashed_df = hashed_df.drop("bytes")
    counts_df = hash_stats_df.filter(~is_hot).drop("bytes")
    if num_hot_hashes:
        hot_hashes_df = hash_stats_df.filter(is_hot).select("draw")
        salted_df = _rehash_hot_rows(
            small_lookup_join(hashed_df, hot_hashes_df, ["draw"], "left_semi")
        )
        hashed_df = small_lookup_join(
            hashed_df, hot_hashes_df, ["draw"], "left_anti"
        ).unionByName(salted_df)
        counts_df = counts_df.unionByName(
            salted_df.select("draw", lit(1).alias("count"))
        )
    bucket_key = pmod(
        "draw", lit(max(least, -(-(total_bytes or 0) // bucket_bytes)))
    ).alias("key")
    return BucketedRows(
        hashed_df.select(bucket_key, "draw", "record"),
        counts_df.groupBy(bucket_key).agg(F.sum("count").alias("count")),
        total_rows or 0,
    )


def _rehash_hot_rows(hot_df: DataFrame) -> DataFrame:
    """Salt each row's hash with its row number among the rows that share that hash.

    Rows are numbered within pages, so only the per-page counts of a hash are shuffled to a single task.
    The row ids that determine the pages are materialized first, so task retries cannot change the numbering.
    """
    materialized_df = materialize(
        hot_df.withColumn("row", monotonically_increasing_id())
    )
    paged_df = materialized_df.withColumn("page", shiftright("row", _PAGE_BITS))
    page_offset = F.sum("count").over(Window.partitionBy("draw").orderBy("page")) - col(
        "count"
    )
    offsets_df = (
        paged_df.groupBy("draw", "page")
        .count()
        .select("draw", "page", page_offset.alias("before"))
    )
    salt = col("before") + row_number().over(
        Window.partitionBy("draw", "page").orderBy("row")
    )
    return paged_df.join(offsets_df, ["draw", "page"]).select(
        xxhash64("draw", salt).alias("draw"), "record"
    )
