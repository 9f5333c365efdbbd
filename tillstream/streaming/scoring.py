"""Second pipeline stage: decode Avro frames, flag large amounts, and publish scored envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.messages import make_message, to_messages_at_source_position
from tillstream.model import (
    CLEAN_TOPIC,
    FLAG_THRESHOLD,
    KEY_COL,
    PROCESSING_ERRORS_TOPIC,
    RAW_SUBJECT,
    SCORE_FIELDS_SCHEMA,
)
from tillstream.operators import envelopes
from tillstream.operators.avro_schema import to_spark_schema
from tillstream.operators.frames import decode_frames, make_schema_resolver
from tillstream.operators.quarantine import decode_dead_letter
from tillstream.operators.scoring import score
from tillstream.sources.commits import CommitLog, filter_unread
from tillstream.sources.registry import RegisteredSchema, SchemaRegistry
from tillstream.sources.scratch import materialize
from tillstream.sources.topics import Topics
from tillstream.streaming.runner import Schedule, start


def route_frames(
    messages: DataFrame,
    versions: Sequence[RegisteredSchema],
    threshold: float = FLAG_THRESHOLD,
    clean_topic: str = CLEAN_TOPIC,
    error_topic: str = PROCESSING_ERRORS_TOPIC,
    clock: Column | None = None,
) -> DataFrame:
    """Convert each frame to a scored envelope or a dead-letter message, preserving its source position."""
    envelope = envelopes.encode_envelope(
        StructType([*to_spark_schema(versions[-1].fields), *SCORE_FIELDS_SCHEMA])
    )
    output_message = when(
        col("fault").isNull(), make_message(clean_topic, KEY_COL, envelope)
    ).otherwise(decode_dead_letter(error_topic))
    return to_messages_at_source_position(
        score(decode_frames(messages, versions), threshold, clock), output_message
    )


def start_scoring(
    messages: DataFrame,
    registry: SchemaRegistry,
    topics: Topics,
    config: Schedule,
    *,
    subject: str = RAW_SUBJECT,
    threshold: float = FLAG_THRESHOLD,
    clean_topic: str = CLEAN_TOPIC,
    error_topic: str = PROCESSING_ERRORS_TOPIC,
) -> StreamingQuery:
    """Score a stream of frames. Schemas are fetched once, and the job fails fast if none is registered."""
    resolve_schemas = make_schema_resolver(registry, subject)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        topics.publish(
            route_frames(
                batch_df, resolve_schemas(batch_df), threshold, clean_topic, error_topic
            ),
            batch_id,
        )

    return start(messages, write_batch, config)


def start_scoring_from_commits(
    source: DataFrame | str,
    registry: SchemaRegistry,
    topics: Topics,
    commit_log: CommitLog,
    config: Schedule,
    *,
    consumer_group: str = "scoring",
    subject: str = RAW_SUBJECT,
    threshold: float = FLAG_THRESHOLD,
) -> StreamingQuery:
    """Score messages starting from a consumer group's committed offsets, committing after each micro-batch.

    This resumes from a consumer that stored its offsets in a commit log, and keeps that log
    up to date for lag monitoring. Offsets are committed only after the output is written.
    ``source`` is a stream of frames or the name of a topic in ``topics``, in which case consumed batches are skipped.
    """
    resolve_schemas = make_schema_resolver(registry, subject)
    committed_offsets = materialize(commit_log.positions(consumer_group))
    messages = (
        topics.stream(source, committed_offsets)
        if isinstance(source, str)
        else filter_unread(source, committed_offsets)
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        topics.publish(
            route_frames(batch_df, resolve_schemas(batch_df), threshold), batch_id
        )
        commit_log.advance(consumer_group, batch_df, batch_id)

    return start(messages, write_batch, config)
