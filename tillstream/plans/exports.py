"""Export jobs: tables to topics, topic archives, a masked extract, and synthetic load-test data."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    length,
    lit,
    replace,
    size,
    when,
)
from pyspark.sql.types import StructType

from tillstream.functions.cards import normalize_card_number, card_token, last_four
from tillstream.functions.common import join_with_commas
from tillstream.functions.messages import get_header, make_message
from tillstream.functions.times import SECOND, to_utc_date
from tillstream.model import (
    ALERT_SCHEMA,
    CARD_COL,
    CLEAN_TOPIC,
    KEY_COL,
    POSITION_COLS,
    RAW_SUBJECT,
    RAW_TOPIC,
    SCORED_SCHEMA,
    TRANSACTION_SCHEMA,
    VALIDATION_ERRORS_TOPIC,
)
from tillstream.operators import envelopes, quarantine
from tillstream.operators.frames import encode_frame
from tillstream.operators.scoring import score
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.sources.exports import Cursor, IncrementalExport, export_database
from tillstream.sources.files import WRITE_ID_COLUMN, StoragePath, generate_unique_name
from tillstream.sources.registry import RegisteredSchema
from tillstream.sources.synthetic import generate_transactions

# The topic name prefix for exported tables, and the tables that represent the source database.
TOPIC_PREFIX = "test-sqlite-jdbc-"
DATABASE_TABLES = (dataset.PAYMENTS, dataset.LOG, dataset.LABELS)

TOKEN_SECRET_CONF = "spark.tillstream.tokenSecret"
TOKEN_SECRET_ENV_VAR = "TILLSTREAM_TOKEN_SECRET"


def _march_2025_date(day: int) -> datetime:
    return datetime(2025, 3, day, tzinfo=timezone.utc)


def export_tables_to_topics(
    spark: SparkSession, data_dir: str, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Export each database table to its own topic. Return one row per message written."""
    workspace = Workspace(spark, data_dir, "export-tables")
    exported_topics = export_database(
        dataset.FolderDatabase(spark, data_dir, DATABASE_TABLES),
        workspace.topics,
        prefix,
    )
    value = col("msg_value").cast("string")
    return workspace.topics.read(*exported_topics).select(
        "topic",
        col("msg_key").cast("string").alias("row_key"),
        value.alias("msg_value"),
        size(json_object_keys(value)).alias("members"),
    )


def export_new_rows(
    spark: SparkSession,
    data_dir: str,
    polled_at: tuple[datetime | None, ...] = (
        _march_2025_date(11),
        _march_2025_date(21),
        None,
    ),
) -> DataFrame:
    """Incrementally export the arrival log by id, as of each time in ``polled_at`` (None means now).

    Return one row per published row, with its poll number.
    """
    workspace = Workspace(spark, data_dir, "export-new")
    arrival_log = workspace.read(dataset.LOG)
    topic = TOPIC_PREFIX + dataset.LOG
    export = IncrementalExport(
        spark, workspace.topics, topic, workspace.root / "marks", Cursor("id")
    )
    for poll_number, poll_time in enumerate(polled_at, 1):
        export.poll(
            (
                arrival_log
                if poll_time is None
                else arrival_log.filter(col("logged_at") < poll_time)
            ),
            {"poll": lit(poll_number)},
        )
    published = _parse_exported_rows(workspace.topics.read(topic), arrival_log.schema)
    return published.select(
        get_header("poll").cast("int").alias("poll"), "id", *TRANSACTION_SCHEMA.names
    )


def export_modified_rows(
    spark: SparkSession,
    data_dir: str,
    changed_since: datetime = _march_2025_date(20),
    ids_seen_before: datetime = _march_2025_date(18),
) -> DataFrame:
    """Publish the log rows inserted or updated since a high-water mark. Return one row per published row.

    The high-water mark is the ``changed_since`` timestamp and the maximum id logged before ``ids_seen_before``.
    """
    workspace = Workspace(spark, data_dir, "export-modified")
    arrival_log = workspace.read(dataset.LOG)
    topic = TOPIC_PREFIX + dataset.LOG
    cursor = Cursor("id", changed=["modified_at", "logged_at"])
    export = IncrementalExport(
        spark, workspace.topics, topic, workspace.root / "marks", cursor
    )
    max_id = (
        arrival_log.filter(col("logged_at") < ids_seen_before)
        .agg(F.max("id"))
        .first()[0]
    )
    export.start_at([round(changed_since.timestamp() * SECOND), max_id])
    export.poll(arrival_log)
    published = _parse_exported_rows(workspace.topics.read(topic), arrival_log.schema)
    return published.select(
        "id", coalesce(*cursor.changed).alias("changed_at"), *TRANSACTION_SCHEMA.names
    )


def _parse_exported_rows(messages: DataFrame, schema: StructType) -> DataFrame:
    return messages.select(
        "headers", inline(array(from_json(col("msg_value").cast("string"), schema)))
    )


def encode_frame_messages(
    payments: DataFrame,
    schema: RegisteredSchema,
    topic: str = RAW_TOPIC,
    error_topic: str = VALIDATION_ERRORS_TOPIC,
) -> DataFrame:
    """Encode each row as an Avro frame, or as a dead letter if a field required by the schema is null."""
    required_fields = [
        field.name for field in schema.fields if field.null_branch is None
    ]
    required_cols = [name for name in payments.columns if name in required_fields]
    errors = join_with_commas(
        when(isnull(name), f"{name}:missing") for name in required_cols
    )
    message = when(
        col("errors").isNull(),
        make_message(topic, KEY_COL, encode_frame(payments, schema)),
    ).otherwise(
        quarantine.row_dead_letter(error_topic, payments.columns, col("errors"))
    )
    return payments.withColumn("errors", errors).select(inline(array(message)))


def republish_as_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw topic from the keyed table. Return one row per payment, with its frame or missing fields."""
    workspace = Workspace(spark, data_dir, "republish-frames")
    workspace.topics.publish(
        encode_frame_messages(
            workspace.read(dataset.PAYMENTS), workspace.registry.latest(RAW_SUBJECT)
        )
    )
    is_frame = col("topic") == RAW_TOPIC
    return workspace.topics.read(RAW_TOPIC, VALIDATION_ERRORS_TOPIC).select(
        col("msg_key").cast("string").alias(KEY_COL),
        when(is_frame, F.hex("msg_value")).alias("frame_hex"),
        replace(get_header(quarantine.REASON_HEADER), lit(":missing")).alias(
            "null_fields"
        ),
    )


def envelope_messages(rows: DataFrame, topic: str = CLEAN_TOPIC) -> DataFrame:
    """Encode each row as an envelope whose schema is derived from the DataFrame's schema."""
    return rows.select(
        inline(
            array(make_message(topic, KEY_COL, envelopes.encode_envelope(rows.schema)))
        )
    )


def republish_as_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the keyed table and publish it as envelopes. Return one row per message written."""
    workspace = Workspace(spark, data_dir, "republish-envelopes")
    workspace.topics.publish(envelope_messages(score(workspace.read(dataset.PAYMENTS))))
    published = workspace.topics.read(CLEAN_TOPIC).select(
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        inline(array(envelopes.parse_trusted_payload(SCORED_SCHEMA))),
    )
    non_null_fields = concat_ws(
        ",", *(when(isnotnull(name), name) for name in SCORED_SCHEMA.names)
    )
    return published.select(
        "msg_key", "msg_value", non_null_fields.alias("payload_fields"), "is_fraud"
    )


def mask_card_numbers(payments: DataFrame, secret: str) -> DataFrame:
    """Replace each payment's card number with its last four digits and a token derived using ``secret``."""
    card = normalize_card_number(CARD_COL)
    token = card_token(payments.sparkSession, card, secret)
    return payments.select(
        *ALERT_SCHEMA.names,
        last_four(card).alias("card_last4"),
        token.alias("card_token"),
    )


def masked_extract(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Write a copy of the keyed table with card numbers masked, for analysts.

    Requires a secret. In order of precedence, it is read from the argument, the session's
    ``spark.tillstream.tokenSecret``, or the TILLSTREAM_TOKEN_SECRET environment variable.
    """
    secret = (
        secret
        or spark.conf.get(TOKEN_SECRET_CONF, None)
        or os.environ.get(TOKEN_SECRET_ENV_VAR, "")
    )
    workspace = Workspace(spark, data_dir, "masked-extract")
    return workspace.save(
        "masked_payments", mask_card_numbers(workspace.read(dataset.PAYMENTS), secret)
    )


def archive(messages: DataFrame, archive_dir: StoragePath) -> DataFrame:
    """Append unarchived messages to ``archive_dir``, partitioned by topic and day, and return the full archive."""
    messages_with_day = messages.withColumn("day", to_utc_date("msg_time"))

    def read_archive() -> DataFrame:
        return (
            messages.sparkSession.read.schema(messages_with_day.schema)
            .parquet(archive_dir.path)
            .drop(WRITE_ID_COLUMN)
        )

    new_messages = (
        messages_with_day.join(read_archive(), ["topic", *POSITION_COLS], "left_anti")
        if archive_dir.create().children()
        else messages_with_day
    )
    archive_dir.deliver(generate_unique_name(), new_messages, ["topic", "day"])
    return read_archive()


def manifest(archived_messages: DataFrame) -> DataFrame:
    """Summarize counts, offsets and bytes per topic, day and partition, to reconcile an archive with its source."""
    return archived_messages.groupBy("topic", "day", "msg_partition").agg(
        count("*").alias("messages"),
        count_if(isnull("msg_key")).alias("null_keys"),
        count_if(isnull("msg_value")).alias("null_values"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
    )


def archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics byte for byte, and return the archive's manifest."""
    workspace = Workspace(spark, data_dir, "archive")
    return workspace.save(
        "manifest",
        manifest(
            archive(
                dataset.read_all_messages(spark, data_dir), workspace.root / "archive"
            )
        ),
    )


def synthesize_transactions(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate as many synthetic transactions as there are rows in the keyed table."""
    return generate_transactions(
        spark, dataset.read_table(spark, data_dir, dataset.PAYMENTS).count(), seed
    )
