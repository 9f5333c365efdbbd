"""Migrate a topic with mixed schema versions to a single target schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.messages import make_message, to_messages_at_source_position
from tillstream.model import PROCESSING_ERRORS_TOPIC, RAW_SUBJECT
from tillstream.operators.frames import (
    encode_record,
    make_schema_resolver,
    resolve_frames,
)
from tillstream.operators.quarantine import error_headers
from tillstream.sources.registry import RegisteredSchema, SchemaRegistry
from tillstream.sources.topics import Topics
from tillstream.streaming.runner import Schedule, start


def route_schema_upgrades(
    messages: DataFrame,
    versions: Sequence[RegisteredSchema],
    target_schema: RegisteredSchema,
    target_topic: str,
    error_topic: str = PROCESSING_ERRORS_TOPIC,
) -> DataFrame:
    """Re-encode each message with ``target_schema`` or dead-letter it, preserving its key and source position."""
    upgraded_message = make_message(
        target_topic, "msg_key", encode_record(col("record"), target_schema)
    )
    dead_letter = make_message(
        error_topic, "msg_key", "msg_value", error_headers("upgrade", col("fault"))
    )
    output_message = when(isnull("fault"), upgraded_message).otherwise(dead_letter)
    return to_messages_at_source_position(
        resolve_frames(messages, versions, target_schema.fields), output_message
    )


def start_schema_upgrade(
    messages: DataFrame,
    registry: SchemaRegistry,
    schema_text: str,
    topics: Topics,
    target_topic: str,
    config: Schedule,
    *,
    subject: str = RAW_SUBJECT,
    error_topic: str = PROCESSING_ERRORS_TOPIC,
) -> StreamingQuery:
    """Register a schema for ``target_topic`` and populate it from frames written with any version of ``subject``.

    Each frame is converted from its writer schema using Avro schema resolution. Frames that are malformed
    or incompatible with the target schema are quarantined with their original bytes and source position.
    """
    resolve_schemas = make_schema_resolver(registry, subject)
    target_schema = registry.register(f"{target_topic}-value", schema_text)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        topics.publish(
            route_schema_upgrades(
                batch_df,
                resolve_schemas(batch_df),
                target_schema,
                target_topic,
                error_topic,
            ),
            batch_id,
        )

    return start(messages, write_batch, config)
