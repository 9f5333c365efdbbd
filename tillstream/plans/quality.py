"""Data quality reports for incoming producer messages and the stored payments table."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType

from tillstream.functions import json_values as js
from tillstream.functions.amounts import canonical_amount, is_finite_above, is_finite
from tillstream.functions.cards import normalize_card_number, validate_card
from tillstream.functions.common import empty_if_null, is_non_empty, null_if_empty
from tillstream.functions.times import parse_event_time, to_utc_date
from tillstream.model import CARD_COL, KEY_COL, TRANSACTION_SCHEMA
from tillstream.operators.joins import lookup_join
from tillstream.operators.records import get_latest_versions
from tillstream.operators.validation import parse_errors, validate_json
from tillstream.sources import dataset
from tillstream.sources.scratch import materialize

# Inclusive upper bounds of the amount bins used to measure drift; the last bin is unbounded.
DRIFT_BIN_EDGES = (5, 100, 1000, 10000)


def summarize_validation_errors(submissions: DataFrame) -> DataFrame:
    """Count validation errors per day, field and error code. A retried submission counts once."""
    validated_df = validate_json(submissions, "payload", TRANSACTION_SCHEMA).select(
        "submission_id",
        to_utc_date("received_at").alias("day"),
        when(col("is_object"), col("errors"))
        .otherwise("payload:unreadable")
        .alias("errors"),
    )
    # Each day has at most one row per combination of errors, so the window partitions are small.
    error_counts_df = validated_df.distinct().groupBy("day", "errors").count()
    error_counts_df = error_counts_df.withColumn(
        "submissions", F.sum("count").over(Window.partitionBy("day"))
    )
    return (
        error_counts_df.select("*", inline(parse_errors()))
        .groupBy("day", col("field").alias("field_name"), "code")
        .agg(
            F.sum("count").alias("faults"),
            F.sum(when(col("errors").contains(","), 0).otherwise(col("count"))).alias(
                "sole_faults"
            ),
            (F.sum("count") / F.max("submissions")).alias("rate"),
        )
    )


def validation_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which submission fields fail validation each day, and why."""
    return summarize_validation_errors(
        dataset.read_table(spark, data_dir, dataset.SUBMISSIONS)
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Compute the frequency of each top-level field name and JSON type among messages that are JSON objects."""
    objects_df = js.with_parsed_json(messages, "msg_value").filter(
        js.is_object("document")
    )
    fields_df = objects_df.select(
        "msg_time", posexplode_outer(js.to_variant_map("document"))
    )
    field_stats_df = materialize(
        fields_df.groupBy(
            col("key").alias("member"),
            js.json_type(js.variant_type(col("value"))).alias("json_type"),
        ).agg(
            count("*").alias("messages"),
            count_if(coalesce("pos", lit(0)) == 0).alias("as_first_member"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    return field_stats_df.filter(isnotnull("member")).select(
        "member",
        "json_type",
        col("member").isin(TRANSACTION_SCHEMA.names).alias("declared"),
        "messages",
        (col("messages") / field_stats_df.agg(F.sum("as_first_member")).scalar()).alias(
            "share"
        ),
        "first_seen",
        "last_seen",
    )


def json_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types on the JSON topic to detect schema drift: renamed, retyped and new fields."""
    return profile_json_fields(dataset.read_table(spark, data_dir, dataset.JSON))


def profile_fields(payments: DataFrame) -> DataFrame:
    """Compute null, distinct and invalid value counts and the maximum length for all seven fields in one pass."""
    as_strings_df = payments.withColumn("amount", canonical_amount().cast("string"))
    value_counts_df = (
        as_strings_df.unpivot([], TRANSACTION_SCHEMA.names, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    # Placeholder rows with a null count keep every field in the report even if the table is empty.
    placeholders_df = payments.sparkSession.range(1).select(
        explode(lit(TRANSACTION_SCHEMA.names)).alias("field_name")
    )
    field, value = col("field_name"), col("value")
    is_invalid = (
        when(field == "amount", ~is_finite_above(0, value.try_cast("double")))
        .when(field == "timestamp", parse_event_time(value).isNull())
        .otherwise(value == "")
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_rows_where(lit(True)).alias("row_count"),
            count_rows_where(value.isNull()).alias("nulls"),
            count(value).alias("distinct_values"),
            count_rows_where(value.isNotNull() & is_invalid).alias("unusable"),
            F.max(when(field != "amount", length(value)))
            .cast("bigint")
            .alias("max_length"),
        )
    )


def table_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keyed table for data quality issues that required-field and type checks miss."""
    return profile_fields(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def audit_card_numbers(payments: DataFrame) -> DataFrame:
    """Count payments and distinct card numbers per merchant and card validation result."""
    card_counts_df = payments.groupBy(
        empty_if_null("merchant").alias("merchant"),
        null_if_empty(normalize_card_number(CARD_COL)).alias("card"),
    ).count()
    validation_counts_df = card_counts_df.groupBy(
        "merchant", validate_card(col("card")).alias("verdict")
    ).agg(F.sum("count").alias("payments"), count("card").alias("cards"))
    return validation_counts_df.withColumn(
        "share",
        col("payments") / F.sum("payments").over(Window.partitionBy("merchant")),
    )


def card_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid stored card numbers by merchant to locate faulty terminals."""
    return audit_card_numbers(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def compute_amount_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of amounts for each location with both old and new payments."""
    tagged_dfs = [
        df.select("location", "amount", lit(side).alias("side"))
        for side, df in (("old", old), ("new", new))
    ]
    amount_bin = expr(" + ".join(f"int(amount > {edge})" for edge in DRIFT_BIN_EDGES))
    binned_df = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1])
        .filter(is_non_empty("location") & is_finite())
        .withColumn("band", amount_bin)
    )
    bin_indices = range(len(DRIFT_BIN_EDGES) + 1)

    def build_share_sql(side: str, bin_index: int) -> str:
        """Return SQL for a bin's share of payments, with add-one smoothing to avoid log(0) for empty bins."""
        return f"((count_if(side = '{side}' AND band = {bin_index}) + 1) / (count_if(side = '{side}') + {len(bin_indices)}))"

    psi_sql = " + ".join(
        f"({build_share_sql('new', i)} - {build_share_sql('old', i)}) * ln({build_share_sql('new', i)} / {build_share_sql('old', i)})"
        for i in bin_indices
    )
    count_cols = [
        count_if(col("side") == side).alias(f"{side}_payments")
        for side in ("old", "new")
    ]
    return (
        binned_df.groupBy("location")
        .agg(*count_cols, expr(psi_sql).alias("psi"))
        .filter("old_payments > 0 AND new_payments > 0")
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between stored and newly logged amounts for each location."""
    log_df = dataset.read_table(spark, data_dir, dataset.LOG).select(
        "id", KEY_COL, "location", "amount"
    )
    return compute_amount_drift(
        dataset.read_table(spark, data_dir, dataset.PAYMENTS),
        get_latest_versions(log_df),
    )


def build_canonical_merchant_names(payments: DataFrame) -> DataFrame:
    """Map each merchant name to the most frequent variant that differs only in case, whitespace or Unicode form."""

    @arrow_udf(StringType())
    def normalize_nfc(names: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", name) for name in names.to_pylist()],
            pa.string(),
        )

    match_key = trim(
        regexp_replace(lower(normalize_nfc("merchant")), r"[ \t\r\n]+", " ")
    )
    name_counts_df = (
        payments.filter(isnotnull("merchant"))
        .groupBy("merchant")
        .agg(count("*").alias("payments"))
    )
    name_counts_df = materialize(name_counts_df.withColumn("match_key", match_key))
    most_frequent_name = F.min(struct(-col("payments"), "merchant"))["merchant"]
    canonical_names_df = name_counts_df.groupBy("match_key").agg(
        most_frequent_name.alias("preferred"), count("*").alias("spellings")
    )
    return lookup_join(
        name_counts_df, canonical_names_df, ["match_key"], "inner"
    ).select(*name_counts_df.columns, "preferred", "spellings")


def merchant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant spelling to a canonical name so that reports group its variants together."""
    return build_canonical_merchant_names(
        dataset.read_table(spark, data_dir, dataset.PAYMENTS)
    )
