"""Build and parse the dead letters that each pipeline stage writes for rejected records.

Every dead letter preserves the full rejected input. Its headers record the source of the input
and the rejection reason, so a single reader can handle all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    current_timestamp,
    get_json_object,
    isnull,
    length,
    lit,
    nullif,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    unix_micros,
    when,
)

from tillstream.functions import json_values as js
from tillstream.functions.common import evaluate_once, translate
from tillstream.functions.messages import (
    get_header,
    log_to_messages,
    make_headers,
    make_message,
)
from tillstream.model import (
    APPLICATION_ERRORS_TOPIC,
    DATABASE_ERRORS_TOPIC,
    HEADERS_TYPE,
    KEY_COL,
    PROCESSING_ERRORS_TOPIC,
    VALIDATION_ERRORS_TOPIC,
)
from tillstream.operators.validation import ERROR_MESSAGES, parse_errors

# Error header names, matching those written by Kafka Connect sink connectors.
TOPIC_HEADER = "__connect.errors.topic"
PARTITION_HEADER = "__connect.errors.partition"
OFFSET_HEADER = "__connect.errors.offset"
STAGE_HEADER = "__connect.errors.stage"
REASON_HEADER = "__connect.errors.exception.message"

# Placeholders for a missing key, used when writing and when displaying a dead letter, respectively.
UNKNOWN_KEY = "UNKNOWN_KEY"
NO_KEY = "NO_KEY"

# For each dead-letter topic, the stage that writes it and the JSON field that holds the rejected record.
STAGE_BY_TOPIC = {
    VALIDATION_ERRORS_TOPIC: "validation",
    PROCESSING_ERRORS_TOPIC: "decode",
    APPLICATION_ERRORS_TOPIC: "application",
    DATABASE_ERRORS_TOPIC: "sink",
}
PAYLOAD_FIELD_BY_TOPIC = {
    VALIDATION_ERRORS_TOPIC: "raw_payload",
    APPLICATION_ERRORS_TOPIC: "original_payload",
    DATABASE_ERRORS_TOPIC: "payload",
}

_CONVERSION_FAULTS = ("not_json", "not_envelope", "bad_field")


def error_headers(stage: Column | str, reason: Column) -> Column:
    """Build error headers with the row's topic, partition and offset, plus the stage and reason."""
    return make_headers(
        {
            TOPIC_HEADER: col("topic"),
            PARTITION_HEADER: col("msg_partition"),
            OFFSET_HEADER: col("msg_offset"),
            STAGE_HEADER: lit(stage),
            REASON_HEADER: reason,
        }
    )


def validation_dead_letter(topic: str, key: Column, payload: Column) -> Column:
    """Build the dead letter for a submission rejected by :func:`~tillstream.operators.validation.validate_json`."""

    def build_error_detail(error: Column) -> Column:
        return struct(
            error["code"].alias("type"),
            array_compact(array(error["field"])).alias("loc"),
            coalesce(
                translate(ERROR_MESSAGES, error["code"]),
                lit("The payload is no JSON object"),
            ).alias("msg"),
            try_element_at(js.to_variant_map("document"), error["field"]).alias(
                "input"
            ),
        )

    rejected_at = unix_micros(current_timestamp()).cast("decimal(20,0)") / 1_000_000
    metadata_json = js.to_json_object(
        transform(parse_errors(), build_error_detail).alias("error_details"),
        rejected_at.alias("rejected_at"),
    )
    value = js.prepend_json_field("raw_payload", _as_json(payload), metadata_json)
    return make_message(topic, key, value, error_headers("validation", col("errors")))


def application_dead_letter(topic: str) -> Column:
    """Build the dead letter for a message rejected by :func:`~tillstream.operators.validation.validate_json`."""
    # Read a non-string id from the raw JSON, because the variant would normalize its formatting.
    raw_id = when(
        js.as_text(js.get_field("document", KEY_COL)).isNotNull(),
        get_json_object(col("msg_value").cast("string"), f"$.{KEY_COL}"),
    )
    metadata_json = js.to_json_object(
        col("errors").alias("failure_reason"),
        when(js.decode_utf8("msg_value").isNull(), col("msg_value")).alias(
            "original_base64"
        ),
    )
    return make_message(
        topic,
        coalesce(KEY_COL, raw_id, lit(UNKNOWN_KEY)),
        js.prepend_json_field(
            "original_payload", _as_json(js.decode_utf8("msg_value")), metadata_json
        ),
        error_headers("application", col("errors")),
    )


def decode_dead_letter(topic: str) -> Column:
    """Build the dead letter for a frame with a ``fault``, using its raw bytes and a null key."""
    return make_message(topic, None, "msg_value", error_headers("decode", col("fault")))


def sink_dead_letter(topic: str) -> Column:
    """Build the dead letter for an envelope with a ``fault``: the original message plus error headers."""
    stage = when(col("fault").isin(*_CONVERSION_FAULTS), "convert").otherwise("write")
    original_headers = coalesce("headers", array().cast(HEADERS_TYPE))
    return make_message(
        topic,
        "msg_key",
        "msg_value",
        concat(original_headers, error_headers(stage, col("fault"))),
    )


def row_dead_letter(topic: str, columns: list[str], errors: Column) -> Column:
    """Build the dead letter for a table row missing a required value; ``errors`` is in ``field:code`` format."""
    error_details = transform(
        parse_errors(errors),
        lambda e: struct(e["code"].alias("type"), array(e["field"]).alias("loc")),
    )
    value = js.prepend_json_field(
        "raw_payload",
        js.to_json_object(*columns),
        js.to_json_object(error_details.alias("error_details")),
    )
    return make_message(
        topic,
        KEY_COL,
        value,
        make_headers({STAGE_HEADER: lit("validation"), REASON_HEADER: errors}),
    )


def keyless_row_dead_letters(
    log_df: DataFrame, topic: str = VALIDATION_ERRORS_TOPIC
) -> DataFrame:
    """Build dead letters for arrival log rows with no transaction id, using ``id`` as the offset."""
    return log_to_messages(
        log_df.filter(isnull(KEY_COL)),
        row_dead_letter(topic, log_df.columns, lit(f"{KEY_COL}:missing")),
    )


def parse_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Add ``document`` (the parsed message value) and ``carried`` (the rejected record, if it is an object)."""
    payload = coalesce(
        *(
            when(col("topic") == topic, js.get_field("document", field))
            for topic, field in PAYLOAD_FIELD_BY_TOPIC.items()
        )
    )
    return js.with_parsed_json(dead_letters_df, "msg_value").withColumn(
        "carried", evaluate_once(payload)
    )


def rejected_transaction_id() -> Column:
    """Return the transaction id from a parsed dead letter's payload, or null if it is not a string."""
    return js.string_or_null(js.get_field("carried", KEY_COL))


def normalize_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Normalize dead letters from any stage to one schema with ``stage``, ``transaction_id``, ``reason`` and ``rejected_at``."""
    error_details = try_variant_get(
        "document", "$.error_details", "array<struct<type:variant>>"
    )
    error_codes = array_compact(
        transform(error_details, lambda detail: js.string_or_null(detail["type"]))
    )
    stage = col("stage")
    reason = (
        when(
            (stage == "validation") & (array_size(error_codes) > 0),
            array_join(error_codes, ","),
        )
        .when(
            stage == "application",
            js.string_or_null(js.get_field("document", "failure_reason")),
        )
        .when(stage == "sink", get_header(REASON_HEADER))
    )
    return (
        parse_dead_letters(dead_letters_df)
        .withColumn("stage", translate(STAGE_BY_TOPIC, "topic"))
        .withColumns(
            {
                KEY_COL: rejected_transaction_id(),
                "reason": reason,
                "rejected_at": col("msg_time"),
            }
        )
        .drop("document", "carried", "msg_time")
    )


def inspect_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Extract the key, reason and original payload of application dead letters. Malformed ones yield nulls."""
    payload = js.get_field("document", "original_payload")
    has_key = length("msg_key") > 0
    return js.with_parsed_json(dead_letters_df, "msg_value").select(
        "msg_partition",
        "msg_offset",
        when(has_key, js.decode_utf8("msg_key")).otherwise(NO_KEY).alias("dead_key"),
        js.as_text(js.get_field("document", "failure_reason")).alias("reason"),
        nullif(to_json(payload), lit("null")).alias("original_payload"),
        js.string_or_null(js.get_field(payload, KEY_COL)).alias(KEY_COL),
    )


def _as_json(text: Column) -> Column:
    """Return ``text`` unchanged if it parsed as JSON (``document`` is not null), else encode it as a JSON string."""
    quoted = to_json(text.cast("variant"))
    return when(col("document").isNotNull(), text).otherwise(
        coalesce(quoted, lit("null"))
    )
