"""Streaming aggregations, stored in tables that are updated after every micro-batch.

None of these jobs uses a watermark, so records that arrive weeks late are still counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.amounts import (
    finite_amount,
    from_scaled_decimal,
    to_scaled_decimal,
    is_finite,
    is_finite_alert,
    is_flagged,
    magnitude_bucket,
    sum_spend,
    positive_finite_amount,
)
from tillstream.functions.common import empty_if_null, is_non_empty
from tillstream.functions.times import HOUR, MINUTE, floor_time
from tillstream.model import ALERT_SCHEMA, CARD_COL, KEY_COL
from tillstream.operators.records import (
    get_latest_versions,
    digest,
    deduplicate_stream,
    record_fingerprint,
)
from tillstream.operators.scoring import filter_with_event_time
from tillstream.operators.validation import validate_json
from tillstream.sources.tables import KeyedTable
from tillstream.streaming.runner import Schedule, cached, start

HOURLY_KEY = ("hour_start", "location")
BURST_KEY = (CARD_COL, "window_start")
TOTALS_KEY = ("merchant", "magnitude")


def hourly_totals(log: DataFrame) -> DataFrame:
    """Aggregate payments, alerts, flags and spend by event-time hour and location, deduplicating redeliveries."""
    records_df = filter_with_event_time(
        log.filter(isnotnull(KEY_COL) & is_finite())
    ).select(
        record_fingerprint().alias("record"),
        floor_time("paid_at", HOUR).alias("hour_start"),
        empty_if_null("location").alias("location"),
        "amount",
    )
    return (
        deduplicate_stream(records_df, col("record"))
        .groupBy(*HOURLY_KEY)
        .agg(
            count("*").alias("payments"),
            count_if(is_finite_alert()).alias("alerts"),
            count_if(is_flagged()).alias("flagged"),
            sum_spend().alias("spend"),
        )
    )


def card_bursts(
    log: DataFrame,
    at_least: int = 4,
    slide: int = 5 * MINUTE,
    slides_per_window: int = 2,
) -> DataFrame:
    """Return the sliding windows in which a card has ``at_least`` or more distinct transactions.

    Streaming does not support distinct counts, so transaction ids are first deduplicated per window.
    The maximum amount is computed over all rows, since a correction may increase it.
    """
    valid_df = filter_with_event_time(
        log.filter(isnotnull(KEY_COL) & is_non_empty(CARD_COL))
    )
    latest_start = unix_micros(floor_time("paid_at", slide))
    window_starts = array(
        *(
            timestamp_micros(latest_start - step * slide)
            for step in range(slides_per_window)
        )
    )
    windowed_df = valid_df.select(
        KEY_COL,
        CARD_COL,
        explode(window_starts).alias("window_start"),
        finite_amount().alias("amount"),
    )
    deduplicated_df = deduplicate_stream(
        windowed_df.select(*BURST_KEY, KEY_COL), digest(*BURST_KEY, KEY_COL)
    )
    return (
        deduplicated_df.unionByName(
            windowed_df.select(*BURST_KEY, "amount"), allowMissingColumns=True
        )
        .groupBy(*BURST_KEY)
        .agg(count(KEY_COL).alias("payments"), F.max("amount").alias("max_amount"))
        .filter(col("payments") >= at_least)
    )


def reject_rates(
    messages: DataFrame, alarm_rate: float = 0.25, alarm_from: int = 10
) -> DataFrame:
    """Compute the hourly fraction of messages that the alerting job would quarantine, with an alarm flag."""
    hourly_counts_df = (
        validate_json(messages, "msg_value", ALERT_SCHEMA)
        .groupBy(floor_time("msg_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(~col("is_object")).alias("unreadable"),
            count_if(col("is_object") & isnotnull("errors")).alias("invalid"),
        )
    )
    reject_rate = (col("unreadable") + col("invalid")) / col("messages")
    return hourly_counts_df.withColumns(
        {
            "reject_rate": reject_rate,
            "alarm": (col("messages") >= alarm_from) & (reject_rate > alarm_rate),
        }
    )


def start_aggregate_upsert(
    aggregate_df: DataFrame, table: KeyedTable, config: Schedule
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate after each micro-batch."""
    return start(aggregate_df, table.upsert, config, mode="update")


def start_merchant_heavy_hitters(
    log: DataFrame, table: KeyedTable, config: Schedule, min_share: float = 0.005
) -> StreamingQuery:
    """Maintain a table of the merchants that account for at least ``min_share`` of rows with a merchant.

    The state is a single fixed-size frequent-items sketch. It never underestimates, so no
    heavy hitter is missed, and it overestimates by at most a fifth of ``min_share``.
    """
    sketch = expr(
        f"approx_top_k(merchant, {math.ceil(2 / min_share)}, {math.ceil(20 / min_share)})"
    )
    summary_df = log.filter(is_non_empty("merchant")).agg(
        sketch.alias("top"), count("*").alias("total")
    )
    estimates_df = summary_df.select(inline("top"), "total").toDF(
        "merchant", "arrivals", "total"
    )
    return start(
        estimates_df.filter(col("arrivals") / col("total") >= min_share),
        table.replace,
        config,
        mode="complete",
    )


def start_corrected_totals(
    log: DataFrame, latest_table: KeyedTable, totals_table: KeyedTable, config: Schedule
) -> StreamingQuery:
    """Maintain merchant totals using only the latest version of each transaction.

    ``latest_table``, keyed by transaction id, stores each transaction's current contribution. Each batch
    retracts the contributions it supersedes and adds its own, so only the affected merchants
    are rewritten. ``totals_table``, keyed by :data:`TOTALS_KEY`, buckets amounts by magnitude
    so that retractions are exact. Read it with :func:`read_merchant_totals`.
    """
    measures = {
        "payments": lit(1),
        "alerts": when(is_finite_alert(), 1).otherwise(0),
        "units": to_scaled_decimal(positive_finite_amount()),
    }
    measure_types = {"units": "decimal(38,18)"}

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        signed_measures = (
            (value * sign).alias(name) for name, value in measures.items()
        )
        return df.select(
            "merchant",
            magnitude_bucket(positive_finite_amount()).alias("magnitude"),
            *signed_measures,
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        latest_df = get_latest_versions(batch_df)
        existing_df = (
            latest_table.read(matching=batch_df.select(KEY_COL))
            if latest_table.exists()
            else latest_df.limit(0)
        )
        joined_df = latest_df.join(
            existing_df.select(
                KEY_COL, struct("id", "merchant", "amount").alias("old")
            ),
            KEY_COL,
            "left",
        )
        with cached(
            joined_df.filter(isnull("old") | (col("id") > col("old.id")))
        ) as updates_df:
            superseded_df = updates_df.filter(isnotnull("old")).select("old.*")
            deltas_df = compute_deltas(updates_df, 1).unionByName(
                compute_deltas(superseded_df, -1)
            )
            if totals_table.exists():
                deltas_df = deltas_df.unionByName(
                    totals_table.read(matching=deltas_df.select(*TOTALS_KEY))
                )
            new_totals_df = deltas_df.groupBy(*TOTALS_KEY).agg(
                *(
                    F.sum(name).cast(measure_types.get(name, "bigint")).alias(name)
                    for name in measures
                )
            )
            # Write the totals first: they are derived from the state of ``latest_table`` before this batch.
            totals_table.upsert(new_totals_df, batch_id, deleted=col("payments") == 0)
            latest_table.upsert(updates_df.drop("old"), batch_id)

    return start(
        log.select(
            KEY_COL, "id", empty_if_null("merchant").alias("merchant"), "amount"
        ),
        write_batch,
        config,
    )


def read_merchant_totals(totals_table: KeyedTable) -> DataFrame:
    spend = F.sum(from_scaled_decimal(col("units"), col("magnitude"))).alias("spend")
    return (
        totals_table.read()
        .groupBy("merchant")
        .agg(
            F.sum("payments").alias("payments"), F.sum("alerts").alias("alerts"), spend
        )
    )
