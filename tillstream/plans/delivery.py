"""Topic health metrics: schema usage, delivery receipts, consumer lag, offset gaps, skew, redeliveries and latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    length,
    lit,
    nullif,
    sha2,
    struct,
    try_divide,
    try_element_at,
    try_variant_get,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType

from tillstream.functions import json_values as js
from tillstream.functions.amounts import is_finite_alert
from tillstream.functions.common import ceil_div, floor_div, evaluate_once
from tillstream.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    parse_event_time,
    parse_utc_timestamp,
    to_utc_date,
)
from tillstream.model import KEY_COL, RAW_SUBJECT
from tillstream.operators import envelopes
from tillstream.operators.frames import (
    decode_frames,
    frame_schema_id,
    make_schema_resolver,
)
from tillstream.operators.joins import latest_per_key, lookup_join, small_lookup_join
from tillstream.operators.ordered import (
    OrderedGroups,
    highest,
    lowest,
    nearest_non_null,
    value_ranks,
)
from tillstream.operators.scoring import filter_with_event_time
from tillstream.operators.validation import extract_submission_ids
from tillstream.sources import dataset
from tillstream.sources.commits import get_latest_commits
from tillstream.sources.registry import RegisteredSchema
from tillstream.sources.scratch import materialize

WATERMARK_DELAYS = (0, MINUTE, 10 * MINUTE, HOUR, DAY, 7 * DAY)

_PARTITION_COLS = ["topic", "msg_partition"]
_OFFSETS_PER_BLOCK = 1 << 14


def get_latest_schema_versions(schemas: DataFrame) -> DataFrame:
    """Return each subject's latest version, with its version count and, for record schemas, its field names."""
    latest = latest_per_key(
        schemas, ["subject"], col("schema_version"), count_as="versions"
    )
    fields = try_variant_get("document", "$.fields", "array<struct<name:string>>")
    field_names = when(
        js.string_or_null(js.get_field("document", "type")) == "record",
        array_join(fields["name"], ","),
    )
    return js.with_parsed_json(latest, "schema_text").select(
        "subject",
        "schema_version",
        "schema_id",
        "schema_text",
        "versions",
        field_names.alias("field_names"),
    )


def latest_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered schema for each subject."""
    return get_latest_schema_versions(
        dataset.read_table(spark, data_dir, dataset.SCHEMAS)
    )


def count_schema_usage(
    messages: DataFrame, schema_versions: Sequence[RegisteredSchema]
) -> DataFrame:
    """Count messages and valid frames per day and schema id. Values without a header get schema id -1."""
    usage = (
        decode_frames(messages, schema_versions)
        .groupBy(
            to_utc_date("msg_time").alias("day"),
            coalesce(frame_schema_id(), lit(-1)).alias("schema_id"),
        )
        .agg(count("*").alias("messages"), count_if(isnull("fault")).alias("sound"))
    )
    version_by_id = {schema.schema_id: schema.version for schema in schema_versions}
    version_map = create_map(
        *(lit(item).cast("bigint") for pair in version_by_id.items() for item in pair)
    )
    version = try_element_at(version_map, "schema_id")
    is_latest = version.eqNullSafe(schema_versions[-1].version)
    return usage.select(
        "day",
        "schema_id",
        version.alias("schema_version"),
        is_latest.alias("is_latest"),
        "messages",
        "sound",
    )


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions producers use on the raw topic each day, and how many of their frames decode."""
    messages = dataset.read_table(spark, data_dir, dataset.RAW)
    return count_schema_usage(
        messages,
        make_schema_resolver(dataset.read_registry(spark, data_dir), RAW_SUBJECT)(
            messages
        ),
    )


def match_submissions_to_messages(
    submissions: DataFrame, messages: DataFrame
) -> DataFrame:
    """For each submission with a transaction id, return the count of messages with that key and the first position."""
    first_position = F.min(struct("msg_offset", "msg_partition", "topic")).alias(
        "first"
    )
    deliveries = (
        messages.filter(isnotnull("msg_key"))
        .groupBy("msg_key")
        .agg(count("*").alias("copies"), first_position)
    )
    submitted = (
        extract_submission_ids(submissions).select("submission_id", KEY_COL).distinct()
    )
    return lookup_join(
        submitted.withColumn("msg_key", col(KEY_COL).cast("binary")),
        deliveries,
        ["msg_key"],
    ).select(
        "submission_id",
        KEY_COL,
        isnotnull("copies").alias("delivered"),
        coalesce("copies", lit(0)).alias("copies"),
        "first.topic",
        "first.msg_partition",
        "first.msg_offset",
    )


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submitted transaction to its delivery on the JSON topic, or mark it undelivered."""
    return match_submissions_to_messages(
        dataset.read_table(spark, data_dir, dataset.SUBMISSIONS),
        dataset.read_table(spark, data_dir, dataset.JSON),
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Count unread messages per consumer and partition, for every topic in which the consumer has a commit.

    Committed offsets are joined as a small lookup table to avoid shuffling the messages.
    """
    group_cols = ["reader", *_PARTITION_COLS]
    committed_offsets = materialize(get_latest_commits(commits).drop("committed_at"))
    subscribed_messages = small_lookup_join(
        messages,
        committed_offsets.select("reader", "topic").distinct(),
        ["topic"],
        "inner",
    )
    is_unread = isnull("next_offset") | (col("msg_offset") >= col("next_offset"))
    lag_stats = (
        small_lookup_join(subscribed_messages, committed_offsets, group_cols)
        .groupBy(*group_cols)
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if(is_unread).alias("unread"),
            F.min(when(is_unread, col("msg_time"))).alias("oldest_unread"),
        )
    )
    return committed_offsets.join(lag_stats, group_cols, "full").withColumn(
        "unread", coalesce("unread", lit(0))
    )


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag on each partition of the topics it reads."""
    return compute_consumer_lag(
        dataset.read_table(spark, data_dir, dataset.COMMITS),
        dataset.read_all_messages(spark, data_dir),
    )


def compute_read_delays(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate the delay from each message to the first commit past its offset, per consumer, topic and write date.

    Joining each message to all later commits would be quadratic. Instead, the two are unioned and
    ordered by offset, and each message takes the minimum time of the commits that follow it.
    """
    group_cols = ["reader", *_PARTITION_COLS]
    first_commits = materialize(
        commits.groupBy(*group_cols, col("next_offset").alias("msg_offset")).agg(
            unix_micros(F.min("committed_at")).alias("committed_us")
        )
    )
    message_times = messages.select(*_PARTITION_COLS, "msg_offset", "msg_time")
    subscribed_messages = small_lookup_join(
        message_times,
        first_commits.select("reader", "topic").distinct(),
        ["topic"],
        "inner",
    )
    events = subscribed_messages.unionByName(
        first_commits, allowMissingColumns=True
    ).withColumn("is_message", isnotnull("msg_time"))
    timeline = OrderedGroups.of(events, group_cols, ["msg_offset", "is_message"]).after(
        read_us=lowest("committed_us")
    )
    wait_us = col("read_us") - unix_micros("msg_time")
    return (
        timeline.rows.filter("is_message")
        .groupBy("reader", "topic", to_utc_date("msg_time").alias("day"))
        .agg(
            count("*").alias("messages"),
            count_if(isnull("read_us")).alias("never_read"),
            avg(wait_us).alias("mean_wait_us"),
            F.max(wait_us).alias("max_wait_us"),
        )
    )


def reading_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily read delays per consumer, to show when a consumer fell behind."""
    commits = dataset.read_table(spark, data_dir, dataset.COMMITS)
    return compute_read_delays(commits, dataset.read_all_messages(spark, data_dir))


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's size, its ``load`` relative to the topic mean, and its most frequent non-empty key."""
    key_stats = messages.groupBy(
        *_PARTITION_COLS, nullif("msg_key", lit(b"")).alias("key")
    ).agg(
        count("*").alias("messages"),
        F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
    )
    partition_stats = key_stats.groupBy(*_PARTITION_COLS).agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min(
            when(
                isnotnull("key"), struct((-col("messages")).alias("minus_count"), "key")
            )
        ).alias("top"),
    )
    return partition_stats.select(
        *partition_stats.columns[:-1],
        (col("messages") / avg("messages").over(Window.partitionBy("topic"))).alias(
            "load"
        ),
        F.hex("top.key").alias("top_key_hex"),
        (-col("top.minus_count") / col("messages")).alias("top_key_share"),
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and whether it comes from a hot key, which adding partitions would not fix."""
    return compute_partition_load(dataset.read_all_messages(spark, data_dir))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the gaps between consecutive offsets in each partition.

    Offsets are unique, so windowing over fixed-size offset blocks bounds the rows per window however
    large the partition is. Gaps between blocks are derived from each block's first and last offset.
    """
    block_cols = [*_PARTITION_COLS, "block"]
    offsets = messages.select(
        *_PARTITION_COLS,
        floor_div("msg_offset", _OFFSETS_PER_BLOCK).alias("block"),
        struct("msg_offset", "msg_time").alias("upper"),
    )
    within_blocks = offsets.withColumn(
        "lower",
        lag("upper").over(Window.partitionBy(*block_cols).orderBy("upper.msg_offset")),
    )
    block_bounds = materialize(
        offsets.groupBy(*block_cols).agg(
            F.min("upper").alias("upper"), F.max("upper").alias("last")
        )
    )
    between_blocks = (
        OrderedGroups.of(block_bounds, _PARTITION_COLS, ["block"])
        .before(lower=nearest_non_null("last"))
        .rows.drop("last")
    )
    return (
        within_blocks.unionByName(between_blocks)
        .selectExpr(
            *_PARTITION_COLS,
            "lower.msg_offset + 1 AS first_missing",
            "upper.msg_offset - 1 AS last_missing",
            "upper.msg_offset - lower.msg_offset - 1 AS missing",
            "lower.msg_time AS time_before",
            "upper.msg_time AS time_after",
        )
        .filter("missing > 0")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset gaps in each partition, which may indicate lost messages."""
    return find_offset_gaps(dataset.read_all_messages(spark, data_dir))


def audit_redeliveries(messages: DataFrame) -> DataFrame:
    """Find duplicate message keys and classify their values as identical, all different, or mixed."""
    digest = coalesce(unhex(sha2("msg_value", 256)), lit(b""))
    duplicate_keys = (
        messages.filter(length("msg_key") > 0)
        .groupBy("msg_key")
        .agg(
            count("*").alias("messages"),
            count_distinct(digest).alias("distinct_values"),
            count_distinct("msg_partition").alias("partitions"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .filter(col("messages") > 1)
    )
    distinct_values = col("distinct_values")
    kind = (
        when(distinct_values == 1, "redelivered")
        .when(distinct_values == col("messages"), "changed")
        .otherwise("mixed")
    )
    return duplicate_keys.select(
        F.hex("msg_key").alias("key_hex"),
        *duplicate_keys.columns[1:],
        kind.alias("kind"),
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys on the raw topic, distinguishing exact redeliveries from changed content."""
    return audit_redeliveries(dataset.read_table(spark, data_dir, dataset.RAW))


def compute_daily_latency(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of payment-to-scoring latency, in microseconds, per scoring date."""
    times = struct(
        parse_event_time(envelopes.field_value("timestamp", StringType())).alias(
            "paid"
        ),
        parse_utc_timestamp(envelopes.field_value("processed_at", StringType())).alias(
            "scored"
        ),
    )
    latency = unix_micros("times.scored") - unix_micros("times.paid")
    decoded = envelopes.decode_envelopes(messages).withColumn(
        "times", evaluate_once(times)
    )
    latencies = materialize(
        decoded.select(
            to_utc_date("times.scored").alias("day"), latency.alias("latency")
        ).dropna()
    )

    def percentile(percent: int) -> Column:
        reaches_rank = col("last") >= ceil_div(col("size") * percent, 100)
        return F.min(when(reaches_rank, col("latency"))).alias(f"p{percent}_us")

    return (
        value_ranks(latencies, ["day"], "latency")
        .groupBy("day")
        .agg(
            F.max("size").alias("messages"),
            F.max(when(col("latency") < 0, col("last")).otherwise(0)).alias("negative"),
            *map(percentile, (50, 95, 99)),
            F.max("latency").alias("max_us"),
        )
    )


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily payment-to-scoring latency for the transactions on the clean topic."""
    return compute_daily_latency(dataset.read_table(spark, data_dir, dataset.CLEAN))


def backtest_watermarks(
    arrival_log: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """For each delay, count the rows with an event time that ``withWatermark`` would drop with one row per batch.

    This is an upper bound for any batch size. A single future-dated payment advances the
    watermark, so ``dropped_if_capped`` also reports the count when event times are first
    capped at the row's arrival time.
    """
    capped_time = least("paid_us", unix_micros("logged_at")).alias("capped_us")
    events = filter_with_event_time(arrival_log).select(
        "id", "paid_us", capped_time, is_finite_alert().alias("is_alert")
    )
    ordered_events = OrderedGroups.of(events, [], ["id"], sized_by=arrival_log)
    arrivals = ordered_events.before(
        latest=highest("paid_us"), latest_capped=highest("capped_us")
    ).rows

    def build_drop_stats(delay: int) -> Column:
        def is_late(time_col: str, max_time_col: str) -> Column:
            # Spark tracks the watermark in milliseconds, and a row exactly at the watermark is late.
            return col(time_col) <= floor_div(max_time_col, 1000) * 1000 - delay

        is_dropped = is_late("paid_us", "latest")
        return struct(
            lit(delay).cast("bigint").alias("delay_us"),
            count_if(is_dropped).alias("dropped"),
            count_if(is_dropped & col("is_alert")).alias("dropped_alerts"),
            try_divide(count_if(is_dropped), count("*")).alias("share"),
            count_if(is_late("capped_us", "latest_capped")).alias("dropped_if_capped"),
        )

    return arrivals.agg(array(*map(build_drop_stats, delays)).alias("outcomes")).select(
        inline("outcomes")
    )


def watermark_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest watermark delays on the arrival log to estimate the data loss from bounding streaming state."""
    return backtest_watermarks(dataset.read_table(spark, data_dir, dataset.LOG))
