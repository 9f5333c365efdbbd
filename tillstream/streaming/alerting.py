"""Raise alerts for large transaction amounts in JSON or framed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.amounts import raises_alert
from tillstream.functions.messages import make_message, to_messages_at_source_position
from tillstream.model import (
    ALERT_SCHEMA,
    ALERT_THRESHOLD,
    ALERT_TOPIC,
    APPLICATION_ERRORS_TOPIC,
    KEY_COL,
    PROCESSING_ERRORS_TOPIC,
    RAW_SUBJECT,
)
from tillstream.operators.envelopes import encode_alert_envelope
from tillstream.operators.frames import decode_frames, make_schema_resolver
from tillstream.operators.quarantine import application_dead_letter, decode_dead_letter
from tillstream.operators.validation import validate_json
from tillstream.sources.registry import RegisteredSchema, SchemaRegistry
from tillstream.sources.topics import Topics
from tillstream.streaming.runner import Schedule, start


def route_json_alerts(
    messages: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    alert_topic: str = ALERT_TOPIC,
    error_topic: str = APPLICATION_ERRORS_TOPIC,
) -> DataFrame:
    """Return an alert for each valid message above the threshold and a dead letter for each invalid one."""
    validated_df = validate_json(messages, "msg_value", ALERT_SCHEMA)
    return _route_alerts(
        validated_df,
        col("errors").isNull(),
        threshold,
        alert_topic,
        application_dead_letter(error_topic),
    )


def route_frame_alerts(
    messages: DataFrame,
    versions: Sequence[RegisteredSchema],
    threshold: float = ALERT_THRESHOLD,
    alert_topic: str = ALERT_TOPIC,
    error_topic: str = PROCESSING_ERRORS_TOPIC,
) -> DataFrame:
    """Return an alert for each valid frame above the threshold and a dead letter for each that fails to decode."""
    decoded_df = decode_frames(messages, versions)
    return _route_alerts(
        decoded_df,
        col("fault").isNull(),
        threshold,
        alert_topic,
        decode_dead_letter(error_topic),
    )


def start_json_alerting(
    messages: DataFrame,
    topics: Topics,
    stream_config: Schedule,
    *,
    threshold: float = ALERT_THRESHOLD,
    alert_topic: str = ALERT_TOPIC,
    error_topic: str = APPLICATION_ERRORS_TOPIC,
) -> StreamingQuery:
    return start(
        route_json_alerts(messages, threshold, alert_topic, error_topic),
        topics.publish,
        stream_config,
    )


def start_frame_alerting(
    messages: DataFrame,
    registry: SchemaRegistry,
    topics: Topics,
    stream_config: Schedule,
    *,
    subject: str = RAW_SUBJECT,
    threshold: float = ALERT_THRESHOLD,
    alert_topic: str = ALERT_TOPIC,
    error_topic: str = PROCESSING_ERRORS_TOPIC,
) -> StreamingQuery:
    resolve_schemas = make_schema_resolver(registry, subject)

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        topics.publish(
            route_frame_alerts(
                batch_df, resolve_schemas(batch_df), threshold, alert_topic, error_topic
            ),
            write_id,
        )

    return start(messages, write_batch, stream_config)


def _route_alerts(
    df: DataFrame,
    is_valid: Column,
    threshold: float,
    alert_topic: str,
    dead_letter: Column,
) -> DataFrame:
    routed_message = when(
        is_valid, make_message(alert_topic, KEY_COL, encode_alert_envelope())
    ).otherwise(dead_letter)
    return to_messages_at_source_position(
        df.filter(~is_valid | raises_alert(threshold)), routed_message
    )
