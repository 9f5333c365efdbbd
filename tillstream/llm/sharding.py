"""Shuffle a corpus of any size into equal-sized shards using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniformly random
permutation (Rao, 1961), which is split into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillstream.llm.frames import configure_text_session, rows_before
from tillstream.llm.scatter import assign_buckets

_SHARD_FIELDS = [StructField("shard", IntegerType()), StructField("slot", LongType())]
# Estimated memory overhead per record, excluding its values.
_ROW_BYTES = 128


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    indices = range(count - 1, 0, -1)
    for i, j in zip(
        indices, rng.integers(0, np.array(indices, np.int64), endpoint=True).tolist()
    ):
        order[i], order[j] = order[j], order[i]
    return order


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` in it, replacing columns with those names.

    The result depends on the rows and arguments, not on partitioning or retries. Duplicate texts are
    distributed like any other rows. Null ids and texts are allowed. Rows with the same id and text each
    get a slot, but may swap positions between runs. With fewer rows than shards, the last shards are empty.
    Bucket sizing accounts for all columns, so long texts or wide extra columns only increase the bucket count.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    configure_text_session(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    row_width = octet_length(struct("*").cast("string")).cast("long")
    bucketed_df, bucket_counts, total_rows = assign_buckets(
        docs,
        id_col,
        text_col,
        seed=seed,
        bucket_bytes=bucket_bytes,
        row_bytes=_ROW_BYTES,
        least=num_shards,
        width=row_width,
    )
    offsets_df = rows_before(bucket_counts)
    shard_size, remainder = divmod(total_rows, num_shards)

    def shuffle_bucket(
        key: tuple, records: pa.Table, bucket_offset: pa.Table
    ) -> pa.Table:
        # Row order within a group is nondeterministic, so sort before shuffling.
        sort_indices = np.argsort(records["draw"].to_numpy(), kind="stable")
        permutation = fisher_yates(
            len(records), np.random.default_rng([seed % 2**64, key[0].as_py()])
        )
        position = bucket_offset["before"][0].as_py() + np.arange(len(records))
        shard = np.maximum(
            position // (shard_size + 1), (position - remainder) // max(shard_size, 1)
        )
        slot = position - shard * shard_size - np.minimum(shard, remainder)
        return pa.table(
            {
                "record": records["record"].take(sort_indices[permutation]),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = StructType([bucketed_df.schema["record"], *_SHARD_FIELDS])
    shuffled_df = (
        bucketed_df.groupBy("key")
        .cogroup(offsets_df.groupBy("key"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return shuffled_df.select("record.*", "shard", "slot")


def write_shards(docs: DataFrame, path: str, num_shards: int, **options) -> DataFrame:
    """Write :func:`shuffle_into_shards` output to the new directory ``path`` as ``shard=<n>/`` and read it back.

    A shard spans several files so that no single task has to write all of it. Each file is sorted by ``slot``.
    """
    sharded_df = shuffle_into_shards(docs, num_shards, **options)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
