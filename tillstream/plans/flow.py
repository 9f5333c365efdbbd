"""The payment pipeline, as individual stages and end to end. Results are read back from the written output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, length, lit, when
from pyspark.sql.types import StructType

from tillstream.functions import json_values as js
from tillstream.functions.messages import get_header
from tillstream.model import (
    ALERT_SCHEMA,
    ALERT_TOPIC,
    APPLICATION_ERRORS_TOPIC,
    CLEAN_TOPIC,
    DATABASE_ERRORS_TOPIC,
    DECODED_SCHEMA,
    KEY_COL,
    LOADED_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_COLS,
    PROCESSING_ERRORS_TOPIC,
    RAW_SUBJECT,
    RAW_TOPIC,
    SCORED_SCHEMA,
    TRANSACTION_SCHEMA,
    VALIDATION_ERRORS_TOPIC,
    conform_to_schema,
)
from tillstream.operators import envelopes, quarantine
from tillstream.operators.frames import decode_headerless
from tillstream.operators.scoring import score
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.sources.commits import CommitLog
from tillstream.streaming import alerting, ingest, loading, scoring


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submissions. Return one row per submission, with its published frame or validation errors."""
    workspace = Workspace(spark, data_dir, "ingest")
    _run_ingest(workspace)
    key = col("msg_key").cast("string").alias("msg_key")
    metadata_cols = [col("msg_offset").alias("submission_id"), "topic"]
    frames = workspace.topics.read(RAW_TOPIC).select(
        *metadata_cols, key.alias(KEY_COL), key, F.hex("msg_value").alias("frame_hex")
    )
    errors = when(
        js.is_object("carried"), get_header(quarantine.REASON_HEADER)
    ).otherwise("unreadable")
    dead_letters = quarantine.parse_dead_letters(
        workspace.topics.read(VALIDATION_ERRORS_TOPIC)
    ).select(
        *metadata_cols,
        quarantine.rejected_transaction_id().alias(KEY_COL),
        key,
        errors.alias("errors"),
    )
    return frames.unionByName(dead_letters, allowMissingColumns=True)


def score_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw topic. Return one row per message, with its scored fields or quarantine reason."""
    workspace = Workspace(spark, data_dir, "scoring")
    _score(workspace, workspace.stream(dataset.RAW))
    return _read_outputs_and_errors(
        workspace, CLEAN_TOPIC, LOADED_SCHEMA, PROCESSING_ERRORS_TOPIC, "reason"
    ).drop("msg_key")


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the scoring consumer from its committed offsets. Return one row per previously unread message."""
    workspace = Workspace(spark, data_dir, "resume")
    commit_log = CommitLog(workspace.read(dataset.COMMITS), workspace.root / "commits")
    scoring.start_scoring_from_commits(
        workspace.stream(dataset.RAW),
        workspace.registry,
        workspace.topics,
        commit_log,
        workspace.schedule("scoring"),
    ).awaitTermination()
    results = _read_outputs_and_errors(
        workspace, CLEAN_TOPIC, SCORED_SCHEMA, PROCESSING_ERRORS_TOPIC, "reason"
    )
    return results.select(*POSITION_COLS, KEY_COL, "amount", "is_fraud")


def alert_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run alerting on the JSON topic. Return one row per alert and per quarantined message."""
    workspace = Workspace(spark, data_dir, "alerting")
    alerting.start_json_alerting(
        workspace.stream(dataset.JSON), workspace.topics, workspace.schedule("alerting")
    ).awaitTermination()
    return _read_outputs_and_errors(
        workspace, ALERT_TOPIC, ALERT_SCHEMA, APPLICATION_ERRORS_TOPIC, "errors"
    )


def load_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending envelopes into a copy of the keyed table and return it."""
    workspace = Workspace(spark, data_dir, "loading")
    return _run_load(
        workspace,
        workspace.stream(dataset.CLEAN),
        workspace.copy_of_payments(),
        LOADED_SCHEMA,
    )


def score_raw_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw topic, upsert the results into a copy of the keyed table, and return it."""
    workspace = Workspace(spark, data_dir, "score-and-load")
    _score(workspace, workspace.stream(dataset.RAW))
    return _run_load(
        workspace,
        workspace.topics.stream(CLEAN_TOPIC),
        workspace.copy_of_payments(),
        LOADED_SCHEMA,
    )


def submissions_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, score and load the submissions into a new keyed table and return it."""
    workspace = Workspace(spark, data_dir, "whole-flow")
    _run_ingest(workspace)
    _score(workspace, workspace.topics.stream(RAW_TOPIC))
    return _run_load(
        workspace,
        workspace.topics.stream(CLEAN_TOPIC),
        workspace.keyed_table("payments"),
        SCORED_SCHEMA,
    )


def alert_raw_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest alert for each transaction on the raw topic into a new keyed table and return it."""
    workspace = Workspace(spark, data_dir, "alert-and-load")
    alerting.start_frame_alerting(
        workspace.stream(dataset.RAW),
        workspace.registry,
        workspace.topics,
        workspace.schedule("alerting"),
    ).awaitTermination()
    return _run_load(
        workspace,
        workspace.topics.stream(ALERT_TOPIC),
        workspace.keyed_table("alerts"),
        ALERT_SCHEMA,
    )


def append_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid frame on the raw topic, including redeliveries, to a new table and return it."""
    workspace = Workspace(spark, data_dir, "appending")
    table = workspace.append_table("deliveries")
    loading.start_append_load(
        workspace.stream(dataset.RAW),
        workspace.registry,
        table,
        workspace.topics,
        workspace.schedule("appending"),
    ).awaitTermination()
    return table.read(DECODED_SCHEMA)


def inspect_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, reason and original payload of each application dead letter."""
    workspace = Workspace(spark, data_dir, "inspection")
    table = workspace.append_table("inspected")
    dead_letters = workspace.stream(dataset.DEAD_LETTERS).filter(
        col("topic") == APPLICATION_ERRORS_TOPIC
    )
    loading.start_dead_letter_inspection(
        dead_letters, table, workspace.schedule("inspection")
    ).awaitTermination()
    return table.read()


def sink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the envelopes that the loader would reject. Return one row each, with the stage and reason."""
    workspace = Workspace(spark, data_dir, "sink-rejects")
    validated = envelopes.validate_envelopes(
        conform_to_schema(workspace.read(dataset.CLEAN), MESSAGE_SCHEMA), LOADED_SCHEMA
    )
    workspace.topics.publish(loading.build_dead_letters(validated))
    return workspace.topics.read(DATABASE_ERRORS_TOPIC).select(
        *POSITION_COLS,
        get_header(quarantine.REASON_HEADER).alias("reason"),
        get_header(quarantine.STAGE_HEADER).alias("stage"),
        length("msg_value").cast("bigint").alias("value_bytes"),
    )


def decode_unframed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and score the transactions that were sent as plain Avro, without a frame header."""
    first_version = dataset.read_registry(spark, data_dir).first(RAW_SUBJECT)
    # Binary values compare bytewise, so only non-empty values that do not start with a zero byte reach the decoder.
    headerless = dataset.read_table(spark, data_dir, dataset.RAW).filter(
        col("msg_value") >= lit(b"\x01")
    )
    return score(decode_headerless(headerless, first_version)).select(
        *POSITION_COLS, *TRANSACTION_SCHEMA.names, "is_fraud"
    )


def _run_ingest(workspace: Workspace) -> None:
    ingest.start_ingest(
        workspace.stream(dataset.SUBMISSIONS),
        workspace.registry,
        workspace.topics,
        workspace.schedule("ingest"),
        writer_schema=workspace.registry.first(RAW_SUBJECT).text,
    ).awaitTermination()


def _score(workspace: Workspace, frames: DataFrame) -> None:
    scoring.start_scoring(
        frames, workspace.registry, workspace.topics, workspace.schedule("scoring")
    ).awaitTermination()


def _run_load(
    workspace: Workspace, messages: DataFrame, table, columns: StructType
) -> DataFrame:
    loading.start_loading(
        messages,
        table,
        workspace.topics,
        workspace.schedule("loading"),
        keep_clashes=True,
    ).awaitTermination()
    return conform_to_schema(
        (
            table.read(fields=columns.names)
            if table.exists()
            else workspace.spark.range(0)
        ),
        columns,
    )


def _read_outputs_and_errors(
    workspace: Workspace, topic: str, payload: StructType, error_topic: str, reason: str
) -> DataFrame:
    """Union the envelope payloads from ``topic`` with the rejection reasons from ``error_topic``."""
    metadata_cols = [
        *POSITION_COLS,
        "topic",
        col("msg_key").cast("string").alias("msg_key"),
    ]
    accepted = workspace.topics.read(topic).select(
        *metadata_cols, inline(array(envelopes.parse_trusted_payload(payload)))
    )
    rejected = workspace.topics.read(error_topic).select(
        *metadata_cols, get_header(quarantine.REASON_HEADER).alias(reason)
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
