"""Set similarity joins that use MinHash LSH to avoid an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import OrderedGroups, total
from tillstream.sources.scratch import materialize

_HASHES_PER_BAND = 3
_MISS_RATE = 0.002
_MAX_BUCKET_SIZE = 16
_ROUNDING_TOLERANCE = 1e-9


def find_similar_sets(
    members_df: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs of sets ``a < b`` whose Jaccard similarity is at least ``threshold``.

    The input has columns ``name, member``. Candidates are sets whose MinHash signatures match in
    at least one band; the false negative rate at the threshold is 1 in 500. Each candidate pair
    is then verified by counting its intersection, so ``shared`` and ``similarity`` are exact.
    """
    members_df = materialize(members_df.distinct())
    num_bands = math.ceil(
        math.log(_MISS_RATE) / math.log1p(-min(threshold**_HASHES_PER_BAND, 0.99))
    )
    seeds_by_band = [
        range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        for band in range(num_bands)
    ]
    band_keys_sql = ", ".join(
        "xxhash64(" + ", ".join(f"min(xxhash64(hash, {seed}))" for seed in seeds) + ")"
        for seeds in seeds_by_band
    )
    signatures_df = materialize(
        members_df.select("name", xxhash64("member").alias("hash"))
        .groupBy("name")
        .agg(count("*").alias("size"), expr(f"array({band_keys_sql})").alias("bands"))
        .filter(col("size") >= min_size)
    )
    buckets_df = materialize(_build_lsh_buckets(signatures_df, members_df, threshold))

    # Positional filter: the overlap a pair requires, and the most it can reach from the matched member onward.
    min_overlap = (col("small_size") + col("large_size")) * (
        threshold / (1 + threshold)
    ) - _ROUNDING_TOLERANCE
    max_overlap = least(
        col("small_size") - col("small_rarer"), col("large_size") - col("large_rarer")
    )
    # The smaller set of a pair must share a larger fraction of its members, so a shorter index prefix suffices.
    in_index_prefix = (
        col("rarer")
        <= col("size") * (1 - 2 * threshold / (1 + threshold)) + _ROUNDING_TOLERANCE
    )
    index_df = buckets_df.filter(in_index_prefix).toDF(
        "bucket", "small", "small_size", "small_rarer"
    )
    candidates_df = (
        index_df.join(
            buckets_df.toDF("bucket", "large", "large_size", "large_rarer"), "bucket"
        )
        .filter(max_overlap >= min_overlap)
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(col("small_size") >= threshold * col("large_size"))
        .drop("bucket", "small_rarer", "large_rarer")
        .distinct()
    )
    overlaps_df = (
        lookup_join(
            members_df.toDF("small", "member"), candidates_df, ["small"], "inner"
        )
        .join(members_df.toDF("large", "member"), ["large", "member"], "left_semi")
        .groupBy(*candidates_df.columns)
        .agg(count("*").alias("shared"))
    )
    return overlaps_df.select(
        least("small", "large").alias("a"),
        greatest("small", "large").alias("b"),
        "shared",
        (col("shared") / (col("small_size") + col("large_size") - col("shared"))).alias(
            "similarity"
        ),
    ).filter(col("similarity") >= threshold)


def _build_lsh_buckets(
    signatures_df: DataFrame, members_df: DataFrame, threshold: float
) -> DataFrame:
    """Assign sets to buckets for the candidate join, returning ``bucket, name, size, rarer``.

    A very frequent member can hash many sets into the same band bucket. Such hot buckets are
    excluded from the self-join, and their sets are bucketed by their rarest members instead. This
    does not reduce recall, because two similar sets always share one of those members (the prefix
    filter of Chaudhuri, Ganti and Kaushik, 2006, with the shorter index prefix and positional
    filter of Xiao et al., 2008). ``rarer`` is the member's zero-based position in its set, rarest
    first, or 0 for a band bucket.
    """
    banded_df = signatures_df.select(
        explode("bands").alias("bucket"), "name", "size", lit(0).alias("rarer")
    )
    hot_buckets_df = (
        banded_df.groupBy("bucket")
        .count()
        .filter(col("count") > _MAX_BUCKET_SIZE)
        .select("bucket")
    )
    hot_sets_df = materialize(
        lookup_join(banded_df, hot_buckets_df, ["bucket"], "left_semi")
        .select("name", "size")
        .distinct()
    )
    if hot_sets_df.isEmpty():
        return banded_df
    member_counts_df = members_df.groupBy("member").count()
    hot_set_members_df = materialize(
        lookup_join(
            lookup_join(members_df, hot_sets_df, ["name"], "inner"),
            member_counts_df,
            ["member"],
            "inner",
        )
    )
    ranked_df = (
        OrderedGroups.of(hot_set_members_df, ["name"], ["count", "member"])
        .before(rarer=total(lit(1)))
        .rows
    )
    prefixes_df = ranked_df.filter(
        col("rarer") <= col("size") * (1 - threshold) + _ROUNDING_TOLERANCE
    )
    return lookup_join(banded_df, hot_buckets_df, ["bucket"], "left_anti").unionByName(
        prefixes_df.select(xxhash64("member").alias("bucket"), "name", "size", "rarer")
    )
