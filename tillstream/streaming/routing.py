"""Record routing: deduplication, late-data routing and delivery timeout detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.common import floor_div
from tillstream.functions.json_values import decode_utf8
from tillstream.functions.times import HOUR, MINUTE
from tillstream.model import KEY_COL, VALIDATION_ERRORS_TOPIC
from tillstream.operators.joins import lookup_join
from tillstream.operators.quarantine import keyless_row_dead_letters
from tillstream.operators.records import deduplicate_log
from tillstream.operators.scoring import with_event_time
from tillstream.operators.validation import extract_submission_ids
from tillstream.sources.files import StoragePath
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.sources.topics import Topics
from tillstream.streaming.runner import Schedule, cached, start

RECEIPT_KEY = ("msg_key", "period", "earliest", "latest")
TIMEOUT_KEY = (KEY_COL, "submission_id")


def start_deduplication(
    log: DataFrame,
    output: AppendTable,
    topics: Topics,
    config: Schedule,
    error_topic: str = VALIDATION_ERRORS_TOPIC,
) -> StreamingQuery:
    """Deduplicate an at-least-once stream and append it to ``output``. A correction counts as a distinct record.

    Rows without a transaction id are quarantined.
    """

    def write_batch(batch: DataFrame, delivery: str) -> None:
        with cached(batch):
            output.append(batch.filter(isnotnull(KEY_COL)), delivery)
            topics.publish(keyless_row_dead_letters(batch, error_topic), delivery)

    return start(deduplicate_log(log), write_batch, config)


def route_by_lateness(log: DataFrame, late_threshold_us: int = HOUR) -> DataFrame:
    """Add ``delay_us`` (log time minus payment time) and ``route`` (undated, future, late or on_time)."""
    delay = col("delay_us")
    route = (
        when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay > late_threshold_us, "late")
        .otherwise("on_time")
    )
    with_delay = with_event_time(log).withColumn(
        "delay_us", unix_micros("logged_at") - col("paid_us")
    )
    return with_delay.drop("paid_at", "paid_us").withColumn("route", route)


def start_lateness_routing(
    log: DataFrame, output_dir: StoragePath, config: Schedule
) -> StreamingQuery:
    """Append full rows to the ``<output_dir>/route=<route>`` partitions in a single pass."""
    return start(
        route_by_lateness(log),
        lambda batch, delivery: output_dir.deliver(delivery, batch, ["route"]),
        config,
    )


def find_unconfirmed_submissions(
    submissions: DataFrame, receipts: DataFrame, before_us: int, after_us: int
) -> DataFrame:
    """Return submissions with no message for their key from ``before_us`` before to ``after_us`` after ``received_at``.

    ``receipts`` holds the ``earliest`` and ``latest`` message time per ``msg_key`` and ``period``,
    where a period is a time bucket as long as the whole window. A window therefore spans two
    consecutive buckets, so two lookups suffice no matter how often a key was sent.
    """
    window_start = unix_micros("received_at") - before_us
    periods = receipts.groupBy("msg_key", "period").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )
    df = submissions.withColumns(
        {
            "msg_key": col(KEY_COL).cast("binary"),
            "period": floor_div(window_start, before_us + after_us),
        }
    )
    df = lookup_join(df, periods.drop("earliest"), ["msg_key", "period"])
    df = lookup_join(
        df.withColumn("period", col("period") + 1),
        periods.drop("latest"),
        ["msg_key", "period"],
    )
    is_confirmed = (col("latest") >= window_start) | (
        col("earliest") <= window_start + before_us + after_us
    )
    return df.filter(~coalesce(is_confirmed, lit(False))).select(*submissions.columns)


def start_delivery_timeouts(
    submissions: DataFrame,
    messages: DataFrame,
    receipts: KeyedTable,
    timeouts: KeyedTable,
    config: Schedule,
    *,
    before_us: int = 2 * MINUTE,
    after_us: int = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain ``timeouts``, keyed by :data:`TIMEOUT_KEY`, as the set of submissions that no message has confirmed.

    A stream-stream outer join would need a watermark and drop late rows. Here, a message that was
    sent on time but is read late retracts the timeout. ``receipts``, keyed by
    :data:`RECEIPT_KEY`, is the state table that records when each key was seen.
    """
    submission_cols = ["submission_id", KEY_COL, "received_at"]
    sent_messages = messages.filter(isnotnull("msg_key")).select(
        "msg_key", unix_micros("msg_time").alias("sent_us")
    )
    events = (
        extract_submission_ids(submissions)
        .select(*submission_cols)
        .unionByName(sent_messages, allowMissingColumns=True)
    )

    def write_batch(batch: DataFrame, delivery: str) -> None:
        with cached(batch):
            new_receipts = (
                batch.filter(isnotnull("msg_key"))
                .groupBy(
                    "msg_key",
                    floor_div("sent_us", before_us + after_us).alias("period"),
                )
                .agg(
                    F.min("sent_us").alias("earliest"), F.max("sent_us").alias("latest")
                )
            )
            new_submissions = (
                batch.filter(isnotnull("submission_id"))
                .select(*submission_cols)
                .distinct()
            )
            known_receipts = new_receipts
            if receipts.exists():
                keys = new_submissions.select(
                    col(KEY_COL).cast("binary").alias("msg_key")
                )
                known_receipts = known_receipts.unionByName(
                    receipts.read(matching=keys)
                )
            changes = find_unconfirmed_submissions(
                new_submissions, known_receipts, before_us, after_us
            ).withColumn("withdrawn", lit(False))
            if timeouts.exists():
                pending = timeouts.read(
                    matching=new_receipts.select(decode_utf8("msg_key").alias(KEY_COL))
                )
                retracted = pending.join(
                    find_unconfirmed_submissions(
                        pending, new_receipts, before_us, after_us
                    ),
                    "submission_id",
                    "left_anti",
                )
                changes = changes.unionByName(
                    retracted.withColumn("withdrawn", lit(True))
                )
            timeouts.upsert(
                changes, delivery, columns=submission_cols, deleted=col("withdrawn")
            )
            receipts.upsert(new_receipts, delivery)

    return start(events, write_batch, config)
