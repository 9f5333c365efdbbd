"""Parquet lookup tables that serve repeated batch lookups by key without shuffling the stored rows.

The strategy depends on the batch size. A few keys become a pushdown filter that skips nearly all pages.
Up to a million are broadcast as hashes. Both use bucket pruning, which reads one bucket per non-skewed
key regardless of table size. Larger batches are shuffled to match the table's bucketing.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstream.model import conform_to_schema
from tillstream.operators.joins import KeyFilter, any_of, pushdown_isin
from tillstream.session import get_bucket_bytes
from tillstream.sources.files import StoragePath, generate_unique_name
from tillstream.sources.scratch import create_scratch_folder

# Small Parquet pages let selective lookups skip most of the data.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}
# Extra columns stored in a bucketed folder: the salted key hash that determines the bucket, and the bucket ID.
BUCKETING_COLUMNS = ("_slot", "_bucket")

_LAYOUT_FILE = "_layout.json"
# Spark's maximum bucket count per table. Once it is reached, buckets grow in size instead.
_MAX_BUCKETS = 100_000
# Spark suffixes each bucket file name with its bucket ID. Filtering on it prunes files without opening them.
_FILE_BUCKET_ID_SQL = (
    "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
)


class _BucketLayout(NamedTuple):
    """Bucketing by the leading key column. ``crowds`` lists the hash and salt count of each skewed key."""

    buckets: int
    crowds: list[tuple[int, int]]

    def placed(self, rows: DataFrame, leading_col: str, salt: Column) -> DataFrame:
        """Add :data:`BUCKETING_COLUMNS`. ``salt`` selects one of the ``_spread`` slots of the row's leading key."""
        hashed_df = rows.withColumn("_lead", xxhash64(leading_col))
        if self.crowds:
            skewed_keys_df = broadcast(
                rows.sparkSession.createDataFrame(
                    self.crowds, "_lead long, _spread long"
                )
            )
            with_spread_df = hashed_df.join(skewed_keys_df, "_lead", "left").fillna(
                {"_spread": 1}
            )
        else:
            with_spread_df = hashed_df.withColumn("_spread", lit(1).cast("long"))
        salted_df = with_spread_df.withColumn("_salt", salt).withColumn(
            "_slot", xxhash64("_lead", "_salt")
        )
        return salted_df.withColumn("_bucket", pmod(F.hash("_slot"), lit(self.buckets)))

    def homes(self, keys_df: DataFrame) -> DataFrame:
        """Return all candidate :data:`BUCKETING_COLUMNS` for each value in the first column of ``keys_df``."""
        all_salts = explode(sequence(lit(0).cast("long"), col("_spread") - 1))
        return self.placed(
            keys_df.select(keys_df.columns[0]).dropna().distinct(),
            keys_df.columns[0],
            all_salts,
        )


class LookupTable(NamedTuple):
    """Parquet folders that share ``schema`` and are each sorted by the same key."""

    folders: Sequence[StoragePath]
    schema: StructType

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose leading key columns match a row in ``keys_df``."""
        key_filter = KeyFilter(
            conform_to_schema(
                keys_df, StructType([self.schema[name] for name in keys_df.columns])
            )
        )
        dfs, unbucketed = [], []
        for folder in self.folders:
            if (folder / _LAYOUT_FILE).exists():
                layout = _BucketLayout(*json.loads((folder / _LAYOUT_FILE).read_text()))
                read = (
                    self._joined
                    if key_filter.values is None and key_filter.hashes is None
                    else self._pruned
                )
                dfs.append(read(folder, layout, key_filter).drop(*BUCKETING_COLUMNS))
            else:
                unbucketed.append(folder)
        if unbucketed:
            dfs.append(
                key_filter.thin(
                    unbucketed[0]
                    .spark.read.schema(self.schema)
                    .parquet(*map(str, unbucketed))
                )
            )
        return key_filter.exact(reduce(DataFrame.unionByName, dfs))

    def _placed_schema(self) -> StructType:
        return StructType([*self.schema]).add("_slot", "long").add("_bucket", "integer")

    def _pruned(
        self, folder: StoragePath, layout: _BucketLayout, key_filter: KeyFilter
    ) -> DataFrame:
        """Scan only the buckets that the keys hash to. A bounded set of bucket IDs is collected to the driver."""
        leading_col = key_filter.keys.columns[0]
        candidates_df = layout.homes(key_filter.keys)

        def scan_buckets(bucket_ids: set[int]) -> DataFrame:
            df = folder.spark.read.schema(self._placed_schema()).parquet(folder.path)
            file_filter = (
                f"{_FILE_BUCKET_ID_SQL} IN ({', '.join(map(str, bucket_ids))})"
                if bucket_ids
                else "FALSE"
            )
            return df.filter(file_filter) if len(bucket_ids) < layout.buckets else df

        if key_filter.values is None:
            return key_filter.thin(
                scan_buckets(
                    {
                        bucket
                        for (bucket,) in candidates_df.select("_bucket")
                        .distinct()
                        .collect()
                    }
                )
            )
        # Every bucket spans the full key range, so filter each one only on the keys that hash to it.
        candidates = candidates_df.collect()
        keys_by_bucket = defaultdict(list)
        for row in candidates:
            if row["_salt"] == 0:
                keys_by_bucket[row["_bucket"] if row["_spread"] == 1 else None].append(
                    row[leading_col]
                )
        predicates = [pushdown_isin(leading_col, keys_by_bucket.pop(None, []))]
        predicates += [
            (col("_bucket") == bucket) & pushdown_isin(leading_col, values)
            for bucket, values in keys_by_bucket.items()
        ]
        return scan_buckets({row["_bucket"] for row in candidates}).filter(
            any_of(predicates)
        )

    def _joined(
        self, folder: StoragePath, layout: _BucketLayout, key_filter: KeyFilter
    ) -> DataFrame:
        """Semi-join the bucketed table with the keys, shuffling only the keys."""
        spark = folder.spark
        schema = self._placed_schema()
        slots_df = (
            layout.homes(key_filter.keys)
            .select("_slot")
            .repartition(layout.buckets, "_slot")
        )
        with _temporary_table_name(spark) as name:
            columns = ", ".join(
                f"`{field.name}` {field.dataType.simpleString()}" for field in schema
            )
            location = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
            bucketing = f"CLUSTERED BY (_slot) INTO {layout.buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet {bucketing} LOCATION '{location}'"
            )
            return spark.table(name).join(
                slots_df.hint("shuffle_hash"), "_slot", "left_semi"
            )


def write_for_lookups(
    rows: DataFrame, key: Sequence[str], size: int, folder: StoragePath
) -> None:
    """Write ``rows`` (about ``size`` bytes) to a new folder, sorted by ``key`` and bucketed if large.

    With a composite ``key``, rows that share its first column are co-located unless they would overflow a
    bucket, in which case they are salted. There are fewer such skewed keys than buckets, so the list is small.
    """
    num_buckets = min(-(-size // get_bucket_bytes(rows.sparkSession)), _MAX_BUCKETS)
    if num_buckets <= 1:
        rows.repartitionByRange(*key).sortWithinPartitions(*key).write.options(
            **SMALL_PAGE_OPTIONS
        ).parquet(folder.path)
        return
    skewed_keys = []
    if len(key) > 1:
        salt_count = ceil(count("*") * (num_buckets / max(rows.count(), 1))).alias(
            "spread"
        )
        skewed_keys = (
            rows.groupBy(xxhash64(key[0]))
            .agg(salt_count)
            .filter("spread > 1")
            .collect()
        )
    layout = _BucketLayout(num_buckets, list(map(tuple, skewed_keys)))
    bucketed_df = layout.placed(rows, key[0], pmod(xxhash64(*key), "_spread")).select(
        *rows.columns, *BUCKETING_COLUMNS
    )
    with _temporary_table_name(rows.sparkSession) as name:
        writer = (
            bucketed_df.repartition(num_buckets, "_slot")
            .write.bucketBy(num_buckets, "_slot")
            .sortBy(*key)
        )
        writer.saveAsTable(
            name, "parquet", path=folder.qualified(), **SMALL_PAGE_OPTIONS
        )
    folder.commit_text(_LAYOUT_FILE, json.dumps(layout))


def write_lookup_table(rows: DataFrame, key: Sequence[str]) -> LookupTable:
    """Write ``rows`` to scratch storage, optimized for lookups by the leading columns of ``key``."""
    spark = rows.sparkSession
    scratch = create_scratch_folder(rows.sparkSession)
    folder = scratch / "sorted"
    write_for_lookups(rows, key, 0, folder)
    if (size := folder.size()) > get_bucket_bytes(spark):
        write_for_lookups(
            spark.read.schema(rows.schema).parquet(folder.path),
            key,
            size,
            scratch / "buckets",
        )
        folder = scratch / "buckets"
    return LookupTable([folder], rows.schema)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external and is needed
    only until the query plan is built.
    """
    name = f"tillstream_{generate_unique_name()}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
