"""Fingerprint and deduplicate payments that arrive more than once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, sha2, struct, unhex, when

from tillstream.functions.amounts import canonical_amount
from tillstream.functions.json_values import to_json_object
from tillstream.model import KEY_COL, TRANSACTION_SCHEMA
from tillstream.operators.joins import latest_per_key

VALUE_FIELDS = [name for name in TRANSACTION_SCHEMA.names if name != KEY_COL]


def content_struct() -> Column:
    """Return the non-key fields as a struct. In comparisons, null equals null and NaN equals NaN."""
    return struct(*VALUE_FIELDS)


def digest(*columns: Column | str) -> Column:
    """Return a SHA-256 digest of the columns, giving a 32-byte state key regardless of input length."""
    return unhex(sha2(to_json_object(*columns), 256))


def record_fingerprint() -> Column:
    """Return a digest that matches between two rows if and only if all seven fields are equal."""
    return digest(
        *(
            canonical_amount().alias(name) if name == "amount" else name
            for name in TRANSACTION_SCHEMA.names
        )
    )


def get_latest_versions(log_df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the row with the highest ``id`` for each transaction in an arrival log."""
    return latest_per_key(
        log_df.filter(col(KEY_COL).isNotNull()), [KEY_COL], col("id"), count_as
    )


def deduplicate_stream(stream_df: DataFrame, dedup_key: Column) -> DataFrame:
    """Keep one row per ``dedup_key``, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a frequently resent record
    would be shuffled to one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["_identity"]), batch["_identity"])
            )

    keyed_df = stream_df.withColumn("_identity", dedup_key)
    return (
        keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema.toNullable())
        .dropDuplicates(["_identity"])
        .drop("_identity")
    )


def deduplicate_log(log_df: DataFrame) -> DataFrame:
    """Remove duplicate records from an arrival log. Rows without a transaction id are always kept."""
    return deduplicate_stream(
        log_df, when(isnull(KEY_COL), digest("id")).otherwise(record_fingerprint())
    )
