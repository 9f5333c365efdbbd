"""Skew-resistant joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from tillstream.functions.common import named

MAX_BROADCAST_ROWS = 100_000
# Maximum number of keys to broadcast as 8-byte hashes.
BROADCAST_HASHES = 1_000_000
# Maximum number of literal values in a filter pushed down to the scan.
PUSHED_VALUES = 1000

# Parquet pushdown reduces a longer IN list to a min/max range check.
_MAX_IN_LIST_SIZE = 10


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, with a lookup ``table`` of any size that has few rows per key.

    Adaptive query execution broadcasts the table if it turns out small, and otherwise splits skewed
    partitions of ``rows`` across tasks. Splitting requires both sides to come directly from a shuffle,
    which is not true of an aggregate on the join key, so the table is rebalanced first.
    """
    return rows.join(table.hint("rebalance"), list(on), how)


def small_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`lookup_join`, but count the narrow ``table`` and broadcast it if small, to avoid shuffling ``rows``."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), list(on), how)
    return lookup_join(rows, table, on, how)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, so that a long list does not nest deeply."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def pushdown_isin(name: str, values: Sequence[object]) -> Column:
    """Build an IN predicate for a few values, split into short lists so that Parquet can skip pages per value."""
    offsets = range(0, len(values), _MAX_IN_LIST_SIZE)
    return any_of(
        [
            named(name).isin(values[offset : offset + _MAX_IN_LIST_SIZE])
            for offset in offsets
        ]
    )


class KeyFilter:
    """Filters a much larger table down to the rows that match a batch of ``keys``.

    ``values`` holds the distinct values of the first key column if there are few enough for predicate
    pushdown. Otherwise ``hashes`` holds the key hashes if a count shows there are few enough to broadcast.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self.values = None
        self.hashes = None
        first_col, dtype = keys.dtypes[0]
        if dtype in ("string", "binary", "int", "bigint"):
            value_rows = (
                keys.select(named(first_col).alias("value"))
                .dropna()
                .distinct()
                .take(PUSHED_VALUES + 1)
            )
            self.values = (
                [value for (value,) in value_rows]
                if len(value_rows) <= PUSHED_VALUES
                else None
            )
        if self.values is None:
            hashes_df = keys.select(self._hash().alias("_key_hash")).distinct()
            self.hashes = hashes_df if hashes_df.count() <= BROADCAST_HASHES else None

    def thin(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` at the scan, dropping nearly all non-matching rows. No-op if there are too many keys."""
        if self.values is not None:
            return rows.filter(pushdown_isin(self.keys.columns[0], self.values))
        if self.hashes is not None:
            return rows.join(
                broadcast(self.hashes), self._hash() == col("_key_hash"), "left_semi"
            )
        return rows

    def exact(self, prefiltered_df: DataFrame) -> DataFrame:
        if self.values is not None and len(self.keys.columns) == 1:
            return prefiltered_df
        matched_df = lookup_join(
            prefiltered_df, self.keys.distinct(), self.keys.columns, "left_semi"
        )
        return matched_df.select(*map(named, prefiltered_df.columns))

    def _hash(self) -> Column:
        return xxhash64(
            *(named(field.name).try_cast(field.dataType) for field in self.keys.schema)
        )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` on all columns of ``keys``, prefiltering before any shuffle.

    If the first key column has few distinct values, a scan of files sorted by it skips nearly all pages.
    """
    key_filter = KeyFilter(keys)
    return key_filter.exact(key_filter.thin(rows))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` before expensive per-row work if there are too few partitions to use the cluster.

    Large inputs already have enough partitions and are returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Column, count_as: str | None = None
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, with the key's row count in ``count_as`` if given.

    Partial aggregation reduces rows before the shuffle, so a hot key costs only one row per task.
    """
    value_cols = [name for name in rows.columns if name not in key]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    latest_df = rows.groupBy(*key).agg(
        max_by(struct(*value_cols), order).alias("_last"), *count_aggs
    )
    return latest_df.select(*key, "_last.*", *([count_as] if count_as else []))


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], limit: int, place: str
) -> DataFrame:
    """Return the top ``limit`` rows for each key, with their 1-based row number in the ``place`` column.

    Spark optimizes this filter into a window group limit, so each task keeps only its top rows before the shuffle.
    """
    ranked_df = rows.withColumn(
        place, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked_df.filter(col(place) <= limit)
