"""Change data capture (CDC) for tables without a change log, based on comparing row digests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstream.functions.messages import make_headers, make_message
from tillstream.model import ACTION_HEADER
from tillstream.operators import envelopes
from tillstream.operators.joins import small_lookup_join
from tillstream.sources.files import (
    StoragePath,
    ProgressLog,
    TemporaryFolder,
    generate_unique_name,
)
from tillstream.sources.scratch import materialize, scratch_scope
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import Topics

_KEY = ["range", "key"]


class ChangeCapture:
    """Publishes a table's inserts, updates and deletes as envelopes, which the loader applies to a replica.

    A digest of every row is stored under ``state_dir``. Keys are hashed into ``ranges`` buckets, and
    each poll first compares one aggregate digest per range, which avoids shuffling rows. Only rows in
    changed ranges are then joined with their stored digests. The table therefore needs neither an
    incrementing id nor a modification timestamp, and rows are detected however late they arrive.

    A poll persists its changes before publishing them. If it is interrupted, the next poll completes it
    with the same delivery id, so no change is lost or duplicated. ``ranges`` is fixed by the first poll.
    """

    def __init__(
        self,
        spark: SparkSession,
        topics: Topics,
        topic: str,
        state_dir: str | StoragePath,
        key: Sequence[str],
        ranges: int = 65_536,
    ):
        self.spark = spark
        self.topics = topics
        self.topic = topic
        self.key = list(key)
        self.ranges = ranges
        self.state = StoragePath(spark, state_dir)
        self.notes = ProgressLog(self.state / "notes")
        self.digests = KeyedTable(spark, self.state / "digests", _KEY, compact_every=4)

    def poll(self, df: DataFrame, headers: Mapping[str, Column] | None = None) -> None:
        """Publish the changes since the last poll, if any, with the given constant ``headers``.

        Comparison is null-safe and NaN equals NaN. A schema change updates every row. Rows that share
        a key are deduplicated deterministically. A delete carries only the key.
        """
        progress = self.notes.read()
        ranges = progress.get("ranges", self.ranges)
        if "changes" in progress:
            self._finish(progress)
        with scratch_scope():
            if (changes := self._changes(df, ranges)) is None:
                return
            value = envelopes.assemble_envelope(
                envelopes.envelope_schema_json(df.schema), coalesce("payload", "key")
            )
            message = make_message(
                self.topic,
                "key",
                value,
                make_headers({ACTION_HEADER: col("action"), **(headers or {})}),
            )
            staging_dir = TemporaryFolder(self.state / "pending")
            changes.select(*_KEY, "digest", message.alias("message")).write.parquet(
                f"{staging_dir}/rows"
            )
        staging_dir.outlive()
        progress = {
            "ranges": ranges,
            "changes": staging_dir.path.rpartition("/")[2],
            "delivery": generate_unique_name(),
        }
        self.notes.write(**progress)
        self._finish(progress)
        staging_dir.remove()

    def _changes(self, df: DataFrame, ranges: int) -> DataFrame | None:
        """Return the ``action``, ``digest`` and ``payload`` of each changed key. Keys and rows are compared as JSON."""
        key_json = envelopes.payload(StructType([df.schema[name] for name in self.key]))
        hashed = df.select(
            key_json.alias("key"), envelopes.payload(df.schema).alias("payload")
        ).withColumns(
            {
                "range": pmod(xxhash64("key"), lit(ranges)),
                "digest": xxhash64(
                    xxhash64(lit(envelopes.envelope_schema_json(df.schema))), "payload"
                ),
            }
        )
        if not self.digests.exists():
            return _deduplicate_by_key(hashed).withColumn("action", lit("insert"))

        signed_digests = hashed.select("range", "digest", lit(1).alias("sign"))
        signed_digests = signed_digests.union(
            self.digests.read().select("range", "digest", lit(-1))
        )
        has_changed = (F.sum("sign") != 0) | (bit_xor("digest") != 0)
        changed_ranges = materialize(
            signed_digests.groupBy("range")
            .agg(has_changed.alias("differs"))
            .filter("differs")
            .select("range")
        )
        if changed_ranges.isEmpty():
            return None
        stored = self.digests.read(matching=changed_ranges).withColumnRenamed(
            "digest", "stored"
        )
        joined = _deduplicate_by_key(
            small_lookup_join(hashed, changed_ranges, ["range"], "left_semi")
        ).join(stored, _KEY, "full")
        action = (
            when(isnull("stored"), "insert")
            .when(isnull("digest"), "delete")
            .otherwise("update")
        )
        return joined.filter("NOT digest <=> stored").withColumn("action", action)

    def _finish(self, progress: dict) -> None:
        changes = self.spark.read.parquet(
            f"{self.state}/pending/{progress['changes']}/rows"
        )
        self.topics.publish(changes.select("message.*"), progress["delivery"])
        self.digests.upsert(
            changes.drop("message"), progress["delivery"], deleted=isnull("digest")
        )
        self.notes.write(ranges=progress["ranges"])


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    return df.groupBy(*_KEY).agg(
        F.max("digest").alias("digest"), max_by("payload", "digest").alias("payload")
    )
