"""Deterministic, exact-size sampling that does not depend on row order or partitioning."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, shiftright, xxhash64

from tillstream.operators.ordered import OrderedGroups, total
from tillstream.sources.scratch import materialize

_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame,
    key_col: str,
    stratum_col: str,
    sampling_intervals: Mapping[str, int],
    seed: int,
) -> DataFrame:
    """Sample ceil(n / k) rows from each stratum of n rows, where k is its value in ``sampling_intervals``.

    Selects the rows with the lowest seeded hash of ``key_col``, which must be unique, and adds
    ``weight``, the number of input rows that each sampled row represents. A histogram of the
    hashes locates the cutoff bucket, so only the rows in that bucket have to be sorted.
    """
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), key_col)).filter(
        col(stratum_col).isin(*sampling_intervals)
    )
    hashed_df = hashed_df.withColumn("_bucket", shiftright("_draw", 64 - _BUCKET_BITS))
    histogram = sorted(hashed_df.groupBy(stratum_col, "_bucket").count().collect())

    stratum_sizes = Counter()
    cumulative_counts = Counter()
    cutoffs = {}
    for stratum, _, count in histogram:
        stratum_sizes[stratum] += count
    for stratum, bucket, count in histogram:
        sample_size = -(-stratum_sizes[stratum] // sampling_intervals[stratum])
        if cumulative_counts[stratum] < sample_size:
            cutoffs[stratum] = (
                stratum,
                bucket,
                sample_size - cumulative_counts[stratum],
                stratum_sizes[stratum] / sample_size,
            )
            cumulative_counts[stratum] += count

    cutoff_schema = (
        f"{stratum_col} string, _cut bigint, _from_cut bigint, weight double"
    )
    candidates_df = hashed_df.join(
        broadcast(
            df.sparkSession.createDataFrame(list(cutoffs.values()), cutoff_schema)
        ),
        stratum_col,
    )
    candidates_df = materialize(candidates_df.filter(col("_bucket") <= col("_cut")))
    cutoff_groups = OrderedGroups.of(
        candidates_df.filter(col("_bucket") == col("_cut")),
        [stratum_col],
        ["_draw", key_col],
    )
    cutoff_sample_df = cutoff_groups.before(_lower=total(lit(1))).rows.filter(
        col("_lower") < col("_from_cut")
    )
    output_cols = [*df.columns, "weight"]
    return (
        candidates_df.filter(col("_bucket") < col("_cut"))
        .select(*output_cols)
        .unionByName(cutoff_sample_df.select(*output_cols))
    )
