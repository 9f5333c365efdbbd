"""Replicate and migrate tables to another database through topics."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstream.model import CLEAN_TOPIC, RAW_TOPIC
from tillstream.operators.records import deduplicate_stream
from tillstream.operators.scoring import score
from tillstream.sources.capture import ChangeCapture
from tillstream.sources.dataset import FolderDatabase
from tillstream.sources.exports import rows_to_messages
from tillstream.sources.files import StoragePath
from tillstream.sources.jdbc import JdbcDatabase, JdbcTable
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import Topics
from tillstream.streaming.ingest import start_ingest
from tillstream.streaming.loading import start_loading
from tillstream.streaming.runner import Schedule, start
from tillstream.streaming.scoring import start_scoring

_SNAPSHOT = "snapshot"
_MAX_CONCURRENT_TABLES = 4


def sync_table(
    source: DataFrame,
    replica: KeyedTable | JdbcTable,
    topics: Topics,
    topic: str,
    checkpoint_dir: str | StoragePath,
    headers: Mapping[str, Column] | None = None,
) -> None:
    """Publish the changes to ``source`` since the last call, and update ``replica`` from that topic alone.

    Rows are identified by the replica's key. A missing replica is created from the schema embedded in the
    messages, so it has the source's column names, types and values. Deletes are propagated, and an unchanged
    source publishes nothing. Both steps checkpoint to ``checkpoint_dir`` and resume from there on restart.
    """
    ChangeCapture(
        source.sparkSession, topics, topic, f"{checkpoint_dir}/capture", replica.key
    ).poll(source, headers)
    config = Schedule(f"{checkpoint_dir}/loading")
    start_loading(
        topics.stream(topic), replica, topics, config, fixed_types=StructType()
    ).awaitTermination()


def mirror_tables(
    source: FolderDatabase | JdbcDatabase,
    replicas: Mapping[str, KeyedTable | JdbcTable],
    topics: Topics,
    topic_prefix: str,
    checkpoint_dir: str | StoragePath,
) -> None:
    """Run :func:`sync_table` concurrently for the tables in ``replicas``, each through the topic ``topic_prefix + name``."""

    def sync(name: str) -> None:
        sync_table(
            source.read(name),
            replicas[name],
            topics,
            topic_prefix + name,
            f"{checkpoint_dir}/{name}",
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(source.spark)(sync), name)
            for name in replicas
        ]
    for future in futures:
        future.result()


def migrate_payments(
    snapshot: DataFrame,
    backlog: DataFrame,
    submissions: DataFrame,
    registry: SchemaRegistry,
    topics: Topics,
    table: KeyedTable | JdbcTable,
    checkpoint_dir: str | StoragePath,
    *,
    raw_topic: str = RAW_TOPIC,
    clean_topic: str = CLEAN_TOPIC,
) -> None:
    """Publish ``snapshot``, ``backlog`` and ``submissions`` to the clean topic in that order, then load it into ``table``.

    ``backlog`` is a stream of frames and ``submissions`` is a stream of ``submission_id, payload``. Each
    source is published at higher positions than the previous ones, so the latest payment takes precedence.
    A rerun skips the snapshot and resumes every stage from its checkpoint.
    """
    checkpoint_root = StoragePath(snapshot.sparkSession, checkpoint_dir)
    subject = f"{raw_topic}-value"
    if not (checkpoint_root / _SNAPSHOT).exists():
        topics.publish(
            rows_to_messages(score(snapshot), clean_topic, enveloped=True), _SNAPSHOT
        )
        checkpoint_root.commit_text(_SNAPSHOT, "published")
    frames = backlog.withColumn("topic", lit(raw_topic))
    start(
        frames, topics.publish, Schedule(checkpoint_root / "backlog")
    ).awaitTermination()
    # Deduplicate so that a retried request does not reuse the offset of its first attempt.
    unique_submissions = deduplicate_stream(submissions, col("submission_id"))
    writer_schema = registry.first(subject).text
    start_ingest(
        unique_submissions,
        registry,
        topics,
        Schedule(checkpoint_root / "ingest"),
        writer_schema=writer_schema,
        raw_topic=raw_topic,
    ).awaitTermination()
    start_scoring(
        topics.stream(raw_topic),
        registry,
        topics,
        Schedule(checkpoint_root / "scoring"),
        subject=subject,
        clean_topic=clean_topic,
    ).awaitTermination()
    start_loading(
        topics.stream(clean_topic), table, topics, Schedule(checkpoint_root / "loading")
    ).awaitTermination()
