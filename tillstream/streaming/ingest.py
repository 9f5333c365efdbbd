"""First pipeline stage: validate client submissions and publish them as Avro frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.common import deterministic_uuid
from tillstream.functions.messages import make_message, to_messages_at_source_position
from tillstream.model import (
    KEY_COL,
    RAW_TOPIC,
    TRANSACTION_SCHEMA,
    VALIDATION_ERRORS_TOPIC,
)
from tillstream.operators.avro_schema import schema_text
from tillstream.operators.frames import encode_frame
from tillstream.operators.quarantine import validation_dead_letter
from tillstream.operators.validation import validate_json
from tillstream.sources.registry import RegisteredSchema, SchemaRegistry
from tillstream.sources.topics import Topics
from tillstream.streaming.runner import Schedule, start


def route_submissions(
    submissions: DataFrame,
    schema: RegisteredSchema,
    raw_topic: str = RAW_TOPIC,
    error_topic: str = VALIDATION_ERRORS_TOPIC,
    num_partitions: int = 64,
) -> DataFrame:
    """Return one message per submission: an Avro frame if it is valid, otherwise a dead letter.

    The submission id is used as the offset, which preserves per-key ordering for downstream stages.
    A record without an id is keyed by a deterministic UUID derived from the submission id.
    """
    key = coalesce(KEY_COL, deterministic_uuid(col("submission_id")))
    validated = validate_json(submissions, "payload", TRANSACTION_SCHEMA).withColumns(
        {
            "topic": lit("submissions"),
            "msg_partition": pmod(xxhash64(key), lit(num_partitions)),
            "msg_offset": col("submission_id"),
        }
    )
    message = when(
        col("errors").isNull(),
        make_message(raw_topic, KEY_COL, encode_frame(validated, schema)),
    ).otherwise(validation_dead_letter(error_topic, key, col("payload")))
    return to_messages_at_source_position(validated, message)


def start_ingest(
    submissions: DataFrame,
    registry: SchemaRegistry,
    topics: Topics,
    config: Schedule,
    *,
    writer_schema: str | None = None,
    raw_topic: str = RAW_TOPIC,
    error_topic: str = VALIDATION_ERRORS_TOPIC,
) -> StreamingQuery:
    """Validate and publish a stream of ``submission_id, payload``, registering the writer schema if it is new."""
    schema = registry.register(
        f"{raw_topic}-value", writer_schema or schema_text(TRANSACTION_SCHEMA)
    )
    return start(
        route_submissions(submissions, schema, raw_topic, error_topic),
        topics.publish,
        config,
    )
