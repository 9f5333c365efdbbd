"""Approximate queries backed by sketches, where an exact result would need a full shuffle on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    substring,
)

from tillstream.functions.amounts import is_finite
from tillstream.functions.common import is_non_empty
from tillstream.functions.times import to_utc_date
from tillstream.model import CARD_COL, KEY_COL
from tillstream.operators import bloom
from tillstream.operators.scoring import filter_with_event_time
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset

QUANTILES = [0.5, 0.9, 0.99, 0.999]

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches are stored as a short list.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_card_sketches(payments: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of card numbers per merchant and day."""
    return (
        filter_with_event_time(
            payments.filter(is_non_empty("merchant") & is_non_empty(CARD_COL))
        )
        .groupBy("merchant", to_utc_date("paid_at").alias("day"))
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg(CARD_COL, _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time distinct cards per merchant by merging :func:`daily_card_sketches`."""
    period = explode(array(substring(col("day").cast("string"), 1, 7), lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("merchant", "period")
        .agg(
            F.sum("payments").alias("payments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cards"),
        )
    )


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily card sketches per merchant, and estimate longer periods from the sketches alone."""
    workspace = Workspace(spark, data_dir, "card-sketches")
    return estimate_distinct_cards(
        workspace.save(
            "daily_card_sketches", daily_card_sketches(workspace.read(dataset.PAYMENTS))
        )
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the amount :data:`QUANTILES` per location, using partial aggregation before the shuffle."""
    location_stats = (
        payments.filter(is_non_empty("location") & is_finite())
        .groupBy("location")
        .agg(
            count("*").alias("payments"),
            percentile_approx("amount", QUANTILES, _QUANTILE_ACCURACY).alias("amount"),
        )
        .withColumn("quantile", lit(QUANTILES))
    )
    estimates = location_stats.select(
        "location", "payments", inline(arrays_zip("quantile", "amount"))
    )
    return estimates.select("location", "quantile", "payments", "amount")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the upper amount quantiles per location, as candidates for local alert thresholds."""
    return estimate_amount_quantiles(
        dataset.read_table(spark, data_dir, dataset.PAYMENTS)
    )


def probe_bloom_filter(log: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each logged transaction id and whether ``bloom_filter`` might contain it."""
    delivery_counts = (
        log.filter(isnotnull(KEY_COL))
        .groupBy(KEY_COL)
        .agg(count("*").alias("deliveries"))
    )
    return bloom.might_contain(delivery_counts, KEY_COL, bloom_filter, "maybe_stored")


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the keyed table's ids, and use it to separate definite inserts from possible updates."""
    workspace = Workspace(spark, data_dir, "seen-before")
    return probe_bloom_filter(
        workspace.read(dataset.LOG),
        workspace.save(
            "stored_ids", bloom.build_filter(workspace.read(dataset.PAYMENTS), KEY_COL)
        ),
    )
