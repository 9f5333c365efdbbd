"""Dead-letter handling: normalization, root-cause analysis, repair, retry and redaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from tillstream.functions import json_values as js
from tillstream.functions.cards import count_cards, redact_cards
from tillstream.functions.common import null_if_empty
from tillstream.functions.messages import (
    arrival_order,
    get_header,
    make_headers,
    make_message,
    get_position_columns,
)
from tillstream.model import (
    ALERT_SCHEMA,
    ALERT_THRESHOLD,
    APPLICATION_ERRORS_TOPIC,
    CARD_COL,
    DATABASE_ERRORS_TOPIC,
    KEY_COL,
    MESSAGE_SCHEMA,
    POSITION_COLS,
    TRANSACTION_SCHEMA,
    VALIDATION_ERRORS_TOPIC,
)
from tillstream.operators import envelopes, quarantine
from tillstream.operators.joins import latest_per_key
from tillstream.operators.validation import validate_members
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import SOURCE_OFFSET_HEADER, Topics

REPLAY_TOPIC = "replay_transactions"

_DEAD_LETTER_KEY = ["topic", *POSITION_COLS]


def unify_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dead-letter topics to one quarantine table, preserving message keys and values."""
    workspace = Workspace(spark, data_dir, "unify-letters")
    quarantine_df = workspace.save(
        "quarantine",
        quarantine.normalize_dead_letters(workspace.read(dataset.DEAD_LETTERS)),
    )
    return quarantine_df.select(
        *_DEAD_LETTER_KEY, "stage", KEY_COL, "reason", "rejected_at"
    )


def repair_dead_letters(letters: DataFrame) -> DataFrame:
    """Repair and revalidate the records in validation and application dead letters.

    Integers in string fields are cast to strings, and dollar signs and commas are stripped from
    string amounts. Adds the typed fields and an ``outcome`` of ``replayed``, ``still_invalid``
    or ``unreadable``. A card number is required only for validation dead letters.
    """

    def repair_field(name: str) -> Column:
        value = js.get_field("carried", name)
        if name == "amount":
            repaired_value = translate(js.string_or_null(value), "$,", "")
        else:
            repaired_value = when(
                js.is_integer(js.variant_type(value)), js.as_text(value)
            )
        return coalesce(repaired_value.cast("variant"), value).alias(name)

    parsed_df = quarantine.parse_dead_letters(
        letters.filter(
            col("topic").isin(VALIDATION_ERRORS_TOPIC, APPLICATION_ERRORS_TOPIC)
        )
    )
    repaired_fields = when(
        js.is_object("carried"), struct(*map(repair_field, TRANSACTION_SCHEMA.names))
    )
    is_ignorable_card_error = (col("topic") == APPLICATION_ERRORS_TOPIC) & col(
        "errors"
    ).rlike(rf"\A{CARD_COL}:\w+\z")
    outcome = (
        when(~col("is_object"), "unreadable")
        .when(isnull("errors") | is_ignorable_card_error, "replayed")
        .otherwise("still_invalid")
    )
    return validate_members(parsed_df, repaired_fields, TRANSACTION_SCHEMA).select(
        *letters.columns, outcome.alias("outcome"), *TRANSACTION_SCHEMA.names
    )


def _filter_unpublished(letters: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return dead letters not in ``published_df``, matching on either its offset or its source offset header."""
    offsets = explode(
        array("msg_offset", get_header(SOURCE_OFFSET_HEADER).cast("bigint"))
    ).alias("msg_offset")
    return letters.join(
        published_df.select("topic", "msg_partition", offsets, "msg_time"),
        [*_DEAD_LETTER_KEY, "msg_time"],
        "left_anti",
    )


def replay(
    letters: DataFrame, topics: Topics, replay_topic: str = REPLAY_TOPIC
) -> DataFrame:
    """Publish repaired records to the replay topic and keep the rest in quarantine, unchanged.

    Dead letters processed by an earlier run are not republished. Returns each dead letter's outcome.
    """
    outcomes_df = materialize(repair_dead_letters(letters))
    header_to_column = {
        quarantine.TOPIC_HEADER: "topic",
        quarantine.PARTITION_HEADER: "msg_partition",
        quarantine.OFFSET_HEADER: "msg_offset",
    }
    already_replayed_df = topics.read(replay_topic).select(
        *(
            get_header(name).cast(MESSAGE_SCHEMA[column].dataType).alias(column)
            for name, column in header_to_column.items()
        )
    )
    is_replayed = col("outcome") == "replayed"

    headers = make_headers(
        {name: col(column) for name, column in header_to_column.items()}
    )
    to_replay_df = outcomes_df.filter(is_replayed).join(
        already_replayed_df, _DEAD_LETTER_KEY, "left_anti"
    )
    topics.publish(
        to_replay_df.select(
            inline(
                array(
                    make_message(
                        replay_topic,
                        KEY_COL,
                        js.to_json_object(*TRANSACTION_SCHEMA.names),
                        headers,
                    )
                )
            )
        )
    )
    invalid_df = outcomes_df.filter(~is_replayed).select(*letters.columns)
    topics.publish(
        _filter_unpublished(
            invalid_df, topics.read(VALIDATION_ERRORS_TOPIC, APPLICATION_ERRORS_TOPIC)
        )
    )
    return outcomes_df.select(
        *_DEAD_LETTER_KEY,
        "outcome",
        *(when(is_replayed, col(name)).alias(name) for name in ALERT_SCHEMA.names),
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair common type errors in quarantined records and replay those that now pass validation."""
    workspace = Workspace(spark, data_dir, "replay-letters")
    return replay(workspace.read(dataset.DEAD_LETTERS), workspace.topics)


def retry_rejected_inserts(
    letters: DataFrame, table: KeyedTable, topics: Topics
) -> DataFrame:
    """Insert valid envelopes that the database rejected, skipping keys that already exist in the table."""
    validated_df = envelopes.validate_envelopes(
        letters.filter(col("topic") == DATABASE_ERRORS_TOPIC), TRANSACTION_SCHEMA
    )
    validated_df = materialize(
        validated_df.select(
            *letters.columns, "fault", *envelopes.field_values(TRANSACTION_SCHEMA)
        )
    )
    invalid_df = validated_df.filter(isnotnull("fault")).select(*letters.columns)
    topics.publish(_filter_unpublished(invalid_df, topics.read(DATABASE_ERRORS_TOPIC)))

    valid_df = validated_df.filter(isnull("fault")).select(
        *TRANSACTION_SCHEMA.names, *get_position_columns(letters)
    )
    existing_keys_df = table.read().select(KEY_COL, lit("skipped").alias("action"))
    report_df = latest_per_key(
        valid_df, [KEY_COL], arrival_order(valid_df), count_as="letters"
    ).join(existing_keys_df, KEY_COL, "left")
    report_df = materialize(
        report_df.select(
            *TRANSACTION_SCHEMA.names,
            "letters",
            coalesce("action", lit("inserted")).alias("action"),
        )
    )
    table.upsert(
        report_df.filter(col("action") == "inserted").select(*TRANSACTION_SCHEMA.names)
    )
    return report_df


def retry_sink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records rejected due to transient database errors into a copy of the keyed table."""
    workspace = Workspace(spark, data_dir, "retry-rejects")
    return retry_rejected_inserts(
        workspace.read(dataset.DEAD_LETTERS),
        workspace.copy_of_payments(),
        workspace.topics,
    )


def find_unresolved_transactions(letters: DataFrame, payments: DataFrame) -> DataFrame:
    """Return dead-lettered transactions missing from ``payments``. Only three topics contain transactions."""
    rejected_df = quarantine.parse_dead_letters(letters).select(
        quarantine.rejected_transaction_id().alias(KEY_COL),
        "topic",
        "msg_time",
        js.number_or_null(js.get_field("carried", "amount")).alias("amount"),
    )
    per_transaction_df = (
        rejected_df.filter(isnotnull(KEY_COL))
        .groupBy(KEY_COL)
        .agg(
            count("*").alias("letters"),
            array_join(sort_array(collect_set("topic")), ",").alias("topics"),
            F.min("msg_time").alias("first_rejected"),
            F.max("msg_time").alias("last_rejected"),
            F.max("amount").alias("max_amount"),
        )
    )
    would_alert = coalesce(col("max_amount") > ALERT_THRESHOLD, lit(False))
    return per_transaction_df.join(payments, KEY_COL, "left_anti").withColumn(
        "would_alert", would_alert
    )


def unresolved_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions that were quarantined at some stage and never reached the keyed table."""
    return find_unresolved_transactions(
        dataset.read_table(spark, data_dir, dataset.DEAD_LETTERS),
        dataset.read_table(spark, data_dir, dataset.PAYMENTS),
    )


def redact(letters: DataFrame) -> DataFrame:
    """Return each message value as text with card numbers masked. Handles non-JSON and truncated values too."""
    text = js.decode_utf8("msg_value")
    return letters.select(
        *_DEAD_LETTER_KEY,
        redact_cards(text).alias("redacted"),
        count_cards(text).alias("cards_found"),
    )


def redact_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a redacted copy of the dead letters for manual review, without keys, headers or card numbers."""
    workspace = Workspace(spark, data_dir, "redact-letters")
    return workspace.save(
        "redacted_letters", redact(workspace.read(dataset.DEAD_LETTERS))
    )


def count_causes(letters: DataFrame) -> DataFrame:
    """Count dead letters per cause, with first and last timestamps and an example with card numbers masked.

    Reasons containing an error code are grouped by their first code, regardless of stage. Other
    reasons are grouped by their text, with numbers and quoted values replaced by placeholders.
    """
    reason = col("reason")
    error_code = coalesce(
        regexp_substr(reason, lit(r"(?<=\bcode=)\w+")),
        null_if_empty(
            regexp_extract(
                reason, r"\A(?:\w+:)?([a-z]+(?:_[a-z0-9]+)+|missing)(?:,|\z)", 1
            )
        ),
    )
    normalized_reason = lower(reason)
    for pattern, replacement in (
        (r"'[^']*'|\"[^\"]*\"", "<value>"),
        (r"\b[\w.-]*\d[\w.-]*", "<n>"),
        (r"\s+", " "),
    ):
        normalized_reason = regexp_replace(normalized_reason, pattern, replacement)
    fallback_cause = concat_ws(
        " ", lit("no reason recorded at stage"), coalesce("stage", lit("unknown"))
    )

    recorded_reason = coalesce(
        "reason", when(col("stage") == "decode", get_header(quarantine.REASON_HEADER))
    )
    normalized_df = (
        quarantine.normalize_dead_letters(letters)
        .withColumn("reason", recorded_reason)
        .withColumns(
            {
                "letters": lit(1),
                "first_seen": col("rejected_at"),
                "last_seen": col("rejected_at"),
                "example": reason,
            }
        )
    )
    causes_df = _aggregate_by_cause(
        normalized_df,
        coalesce(error_code, null_if_empty(trim(normalized_reason)), fallback_cause),
    )
    return causes_df.withColumn("example", redact_cards(col("example")))


def _aggregate_by_cause(rows: DataFrame, cause: Column) -> DataFrame:
    return rows.groupBy(cause.alias("cause")).agg(
        F.sum("letters").alias("letters"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min(when(isnotnull("example"), struct(length("example"), "example")))[
            "example"
        ].alias("example"),
    )


def summarize_root_causes(causes_df: DataFrame, most: int | None = 12) -> DataFrame:
    """Add shares to the :func:`count_causes` output, rolling up all but the top ``most`` causes into ``other``."""
    summary_df = causes_df
    if most is not None:
        top_causes_df = (
            causes_df.orderBy(desc("letters"), "cause")
            .limit(most)
            .select("cause", col("cause").alias("named"))
        )
        summary_df = _aggregate_by_cause(
            causes_df.join(broadcast(top_causes_df), "cause", "left"),
            coalesce("named", lit("other")),
        )
    share = col("letters") / causes_df.agg(F.sum("letters")).scalar()
    return summary_df.select(
        "cause", "letters", share.alias("share"), "first_seen", "last_seen", "example"
    )


def dead_letter_causes(
    spark: SparkSession, data_dir: str, most: int | None = 12
) -> DataFrame:
    """Write all dead-letter causes to a table and return the top ``most``, each with an example."""
    workspace = Workspace(spark, data_dir, "letter-causes")
    return summarize_root_causes(
        workspace.save("causes", count_causes(workspace.read(dataset.DEAD_LETTERS))),
        most,
    )
