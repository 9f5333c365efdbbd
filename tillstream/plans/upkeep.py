"""Keyed table maintenance: backfills, merges, version history and reconciliation with its topic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tillstream.functions.amounts import raises_alert
from tillstream.functions.common import join_with_commas, translate
from tillstream.functions.field_types import to_field_kind
from tillstream.functions.messages import arrival_order, get_position_columns
from tillstream.model import (
    ALERT_THRESHOLD,
    FLAG_THRESHOLD,
    KEY_COL,
    POSITION_COLS,
    RAW_SUBJECT,
    TRANSACTION_SCHEMA,
    VALIDATION_ERRORS_TOPIC,
)
from tillstream.operators import envelopes, quarantine
from tillstream.operators.frames import decode_frames, make_schema_resolver
from tillstream.operators.joins import latest_per_key
from tillstream.operators.ordered import OrderedGroups, nearest_non_null, total
from tillstream.operators.records import (
    VALUE_FIELDS,
    content_struct,
    get_latest_versions,
)
from tillstream.operators.scoring import score
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.sources.registry import RegisteredSchema
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import Topics

RESTORE_POINT = datetime(2025, 3, 16, tzinfo=timezone.utc)


def backfill(table: KeyedTable, threshold: float = FLAG_THRESHOLD) -> None:
    """Score every stored row. Readers see the old table until the new one is complete."""
    table.replace(score(table.read(), threshold))


def backfill_fraud_flag(
    spark: SparkSession, data_dir: str, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return a copy of the keyed table with ``is_fraud`` and ``processed_at`` backfilled."""
    table = Workspace(spark, data_dir, "backfill").copy_of_payments()
    backfill(table, threshold)
    return table.read()


def merge_log(
    log: DataFrame,
    table: KeyedTable,
    topics: Topics,
    error_topic: str = VALIDATION_ERRORS_TOPIC,
) -> DataFrame:
    """Upsert each transaction's latest log row, and return it with its ``action`` and ``deliveries``.

    Unchanged rows are not rewritten. Log rows without a transaction id are quarantined.
    """
    topics.publish(quarantine.keyless_row_dead_letters(log, error_topic))
    stored = table.read().select(KEY_COL, content_struct().alias("stored"))
    action = (
        when(isnull("stored"), "insert")
        .when(col("stored") == content_struct(), "unchanged")
        .otherwise("update")
    )
    latest = get_latest_versions(
        log.select("id", *TRANSACTION_SCHEMA.names), count_as="deliveries"
    )
    report = materialize(
        latest.join(stored, KEY_COL, "left").select(
            *TRANSACTION_SCHEMA.names, action.alias("action"), "deliveries"
        )
    )
    table.upsert(
        report.filter(col("action") != "unchanged").select(*TRANSACTION_SCHEMA.names)
    )
    return report


def merge_log_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the arrival log into a copy of the keyed table, and report the action taken for each key."""
    workspace = Workspace(spark, data_dir, "merge-log")
    return merge_log(
        workspace.read(dataset.LOG), workspace.copy_of_payments(), workspace.topics
    )


def build_version_history(log: DataFrame) -> DataFrame:
    """Collapse consecutive identical log rows of a transaction into versions with validity intervals (SCD Type 2)."""
    keyed_log = log.filter(col(KEY_COL).isNotNull()).select(
        KEY_COL, "id", content_struct().alias("content"), "logged_at"
    )
    is_new_version = col("begins")
    history = (
        OrderedGroups.of(keyed_log, [KEY_COL], ["id"])
        .before(previous=nearest_non_null("content"), place=total(lit(1)))
        .with_columns(begins=~col("content").eqNullSafe(col("previous")))
        .before(earlier_versions=total(is_new_version.cast("int")))
        .after(
            successor=nearest_non_null(
                when(is_new_version, struct("place", "logged_at"))
            ),
            later_rows=total(lit(1)),
        )
    )
    return history.rows.filter(is_new_version).select(
        KEY_COL,
        "content.*",
        (col("earlier_versions") + 1).alias("version_number"),
        coalesce(col("successor.place") - col("place"), col("later_rows") + 1).alias(
            "deliveries"
        ),
        col("logged_at").alias("valid_from"),
        col("successor.logged_at").alias("valid_to"),
    )


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the arrival log to rebuild the version history that upserts overwrite."""
    return build_version_history(dataset.read_table(spark, data_dir, dataset.LOG))


def restore(payments: DataFrame, log: DataFrame, moment: datetime) -> DataFrame:
    """Merge the log rows visible as of ``moment`` into ``payments``. Only merged rows have ``logged_at`` set.

    A log row that was later updated in place is restored with its updated values, because the log
    does not keep the originals. ``edited_later`` flags such rows for manual review.
    """
    edited_later = coalesce(col("modified_at") > moment, lit(False)).alias(
        "edited_later"
    )
    log_as_of = log.filter(col("logged_at") <= moment).select(
        "id", *TRANSACTION_SCHEMA.names, "logged_at", edited_later
    )
    unchanged = payments.join(
        log_as_of.select(KEY_COL).distinct(), KEY_COL, "left_anti"
    ).withColumn("edited_later", lit(False))
    return unchanged.unionByName(
        get_latest_versions(log_as_of).drop("id"), allowMissingColumns=True
    )


def restore_table(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Write a point-in-time snapshot of the keyed table, for rolling back a bad load."""
    workspace = Workspace(spark, data_dir, "restore")
    return workspace.save(
        "restored_payments",
        restore(workspace.read(dataset.PAYMENTS), workspace.read(dataset.LOG), moment),
    )


def find_stale_alerts(
    messages: DataFrame,
    schema_versions: Sequence[RegisteredSchema],
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Find transactions whose latest valid frame raises no alert although an earlier one did."""
    event = struct(arrival_order(messages).alias("arrival"), "amount", "msg_time")
    transactions = (
        decode_frames(messages, schema_versions)
        .filter(isnull("fault"))
        .groupBy(KEY_COL)
        .agg(
            F.max(when(raises_alert(threshold), event)).alias("alerted"),
            F.max(event).alias("current"),
        )
    )
    return transactions.filter(col("alerted") < col("current")).select(
        KEY_COL,
        col("alerted.amount").alias("alerted_amount"),
        col("alerted.msg_time").alias("alerted_at"),
        col("current.amount").alias("current_amount"),
        col("current.msg_time").alias("corrected_at"),
    )


def stale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alerts superseded by a later correction. Alerting never retracts them, so they need manual follow-up."""
    messages = dataset.read_table(spark, data_dir, dataset.RAW)
    return find_stale_alerts(
        messages,
        make_schema_resolver(dataset.read_registry(spark, data_dir), RAW_SUBJECT)(
            messages
        ),
    )


def reconcile_with_table(messages: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each transaction's latest valid envelope with the table, on the fields the envelope declares."""
    valid_envelopes = envelopes.validate_envelopes(messages, TRANSACTION_SCHEMA).filter(
        isnull("fault")
    )
    topic_records = valid_envelopes.select(
        *envelopes.field_values(TRANSACTION_SCHEMA),
        *get_position_columns(messages),
        col("field_names").alias("declared"),
    )
    joined = latest_per_key(
        topic_records, [KEY_COL], arrival_order(topic_records)
    ).join(payments.select(KEY_COL, content_struct().alias("stored")), KEY_COL, "left")
    mismatched_fields = join_with_commas(
        expr(
            f"IF(array_contains(declared, '{name}') AND NOT `{name}` <=> stored.`{name}`, '{name}', NULL)"
        )
        for name in VALUE_FIELDS
    )
    joined = joined.withColumn(
        "differing", when(isnotnull("stored"), mismatched_fields)
    )
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("differing"), "same")
        .otherwise("stale")
    )
    return joined.select(KEY_COL, *POSITION_COLS, status.alias("status"), "differing")


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction of the clean topic as ``missing``, ``stale`` or ``same`` in the keyed table."""
    return reconcile_with_table(
        dataset.read_table(spark, data_dir, dataset.CLEAN),
        dataset.read_table(spark, data_dir, dataset.PAYMENTS),
    )


def plan_schema_evolution(messages: DataFrame, table: StructType) -> DataFrame:
    """Report the usage of each declared field name and type, and whether it is present, new or conflicting in ``table``."""
    declared_fields = inline(
        array_distinct(arrays_zip("field_names", "field_types"))
    ).alias("field_name", "declared_type")
    usage = (
        envelopes.decode_envelopes(messages)
        .select("msg_time", "payload", declared_fields)
        .groupBy("field_name", "declared_type")
        .agg(
            count("*").alias("messages"),
            count(try_element_at("payload", "field_name")).alias("filled"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    column_types = {field.name: to_field_kind(field.dataType) for field in table}
    stored_type = translate(column_types, "field_name")
    action = (
        when(stored_type.isNull(), "add")
        .when(stored_type == col("declared_type"), "present")
        .otherwise("conflict")
    )
    return usage.select(
        "field_name", "declared_type", action.alias("action"), *usage.columns[2:]
    )


def plan_table_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which columns the pending envelopes would add to the keyed table, and which conflict with its schema."""
    table_schema = dataset.read_table(spark, data_dir, dataset.PAYMENTS).schema
    return plan_schema_evolution(
        dataset.read_table(spark, data_dir, dataset.CLEAN), table_schema
    )
