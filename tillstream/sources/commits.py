"""Commit log that tracks each reader's offset per topic partition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, greatest, lit, struct

from tillstream.operators.joins import PUSHED_VALUES, any_of, small_lookup_join
from tillstream.sources.files import StoragePath
from tillstream.sources.tables import AppendTable

_TOPIC_PARTITION_KEY = ["topic", "msg_partition"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each reader's latest commit per partition, even if it rewinds the offset."""
    latest = F.max(struct("committed_at", "next_offset")).alias("latest")
    return (
        commits.groupBy("reader", *_TOPIC_PARTITION_KEY)
        .agg(latest)
        .select("reader", *_TOPIC_PARTITION_KEY, "latest.*")
    )


def collect_offsets_if_small(offsets: DataFrame) -> dict[str, dict[int, int]] | None:
    """Collect ``next_offset`` by topic and partition, or return ``None`` if there are too many to inline in a filter."""
    rows = offsets.select(*_TOPIC_PARTITION_KEY, "next_offset").take(PUSHED_VALUES + 1)
    offsets_by_topic = {}
    for topic, partition, offset in rows:
        offsets_by_topic.setdefault(topic, {})[partition] = offset
    return offsets_by_topic if len(rows) <= PUSHED_VALUES else None


def is_unread(offsets: Mapping[int, int], base_offset: int = 0) -> Column:
    """Return a pushdown-friendly predicate for unread messages, whose stored offsets are relative to ``base_offset``."""
    predicates = [
        f"msg_partition = {partition}L AND msg_offset >= {offset - base_offset}L"
        for partition, offset in offsets.items()
    ]
    return ~col("msg_partition").isin(*offsets) | any_of(list(map(expr, predicates)))


def filter_unread(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return messages at or after their partition's ``next_offset``, and all messages of partitions without one.

    The offsets are pushed down as a filter, so the scan skips data that has already been read. Falls
    back to a join when there are more than :data:`~tillstream.operators.joins.PUSHED_VALUES` partitions.
    """
    if (offsets_by_topic := collect_offsets_if_small(offsets)) is None:
        joined = small_lookup_join(
            messages,
            offsets.select(*_TOPIC_PARTITION_KEY, "next_offset"),
            _TOPIC_PARTITION_KEY,
        )
        return joined.filter("next_offset IS NULL OR msg_offset >= next_offset").drop(
            "next_offset"
        )
    for topic, partition_offsets in sorted(offsets_by_topic.items()):
        messages = messages.filter(
            (col("topic") != topic) | is_unread(partition_offsets)
        )
    return messages


class CommitLog:
    """Combines a read-only commit history with a directory to which new commits are appended."""

    def __init__(self, history: DataFrame, additions: str | StoragePath):
        self.history = history
        self.additions = AppendTable(history.sparkSession, additions)

    def read(self) -> DataFrame:
        if not self.additions.exists():
            return self.history
        return self.history.unionByName(self.additions.read(self.history.schema))

    def positions(self, reader: str) -> DataFrame:
        return get_latest_commits(self.read().filter(col("reader") == reader))

    def advance(
        self, reader: str, messages: DataFrame, delivery_id: str | None = None
    ) -> None:
        """Commit the offset following ``messages`` in each of their partitions."""
        end_offsets = messages.groupBy(*_TOPIC_PARTITION_KEY).agg(
            (F.max("msg_offset") + 1).alias("reached")
        )
        # Guard against clock skew: the new commit must be the latest even if an earlier writer's clock ran ahead.
        min_commit_time = col("committed_at") + expr("INTERVAL 1 MICROSECOND")
        commits = end_offsets.join(
            self.positions(reader), _TOPIC_PARTITION_KEY, "left"
        ).select(
            lit(reader).alias("reader"),
            *_TOPIC_PARTITION_KEY,
            greatest("reached", "next_offset").alias("next_offset"),
            greatest(current_timestamp(), min_commit_time).alias("committed_at"),
        )
        self.additions.append(commits, delivery_id)
