"""Apply the amount-based fraud rules to typed payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, isnotnull, unix_micros

from tillstream.functions.amounts import is_flagged
from tillstream.functions.common import evaluate_once
from tillstream.functions.times import parse_event_time, format_utc_timestamp
from tillstream.model import FLAG_THRESHOLD, KEY_COL


def score(
    payments_df: DataFrame,
    threshold: float = FLAG_THRESHOLD,
    processing_time: Column | None = None,
) -> DataFrame:
    """Add ``is_fraud`` and ``processed_at``, the ``processing_time`` (default: now) as a UTC string."""
    processed_at = current_timestamp() if processing_time is None else processing_time
    return payments_df.withColumns(
        {
            "is_fraud": is_flagged(threshold),
            "processed_at": format_utc_timestamp(processed_at),
        }
    )


def with_event_time(payments_df: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into ``paid_at`` and ``paid_us`` (epoch microseconds); both are null if it is missing or invalid."""
    return payments_df.withColumn(
        "paid_at", evaluate_once(parse_event_time())
    ).withColumn("paid_us", unix_micros("paid_at"))


def filter_with_event_time(payments_df: DataFrame) -> DataFrame:
    """Apply :func:`with_event_time` and drop payments without a valid event time."""
    return with_event_time(payments_df).filter(isnotnull("paid_at"))


def with_fraud_labels(payments_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add ``confirmed_fraud``, which is null for unlabeled payments."""
    return payments_df.join(
        labels_df.select(KEY_COL, "confirmed_fraud"), KEY_COL, "left"
    )


def confirmed_frauds(payments_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    return payments_df.join(labels_df.filter("confirmed_fraud"), KEY_COL, "left_semi")
