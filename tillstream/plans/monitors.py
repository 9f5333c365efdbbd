"""Streaming monitors that process all available input in a dataset, then read the results from their sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.model import KEY_COL, TRANSACTION_SCHEMA
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.streaming import casework, routing, totals


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the arrival log, keeping corrections."""
    workspace = Workspace(spark, data_dir, "first-deliveries")
    output_table = workspace.append_table("records")
    routing.start_deduplication(
        workspace.stream(dataset.LOG),
        output_table,
        workspace.topics,
        workspace.schedule("records"),
    ).awaitTermination()
    return output_table.read().select("id", *TRANSACTION_SCHEMA.names)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route arrival log rows by lateness and return each row's delay and route."""
    workspace = Workspace(spark, data_dir, "late-arrivals")
    output_dir = (workspace.root / "routes").create()
    routing.start_lateness_routing(
        workspace.stream(dataset.LOG), output_dir, workspace.schedule("routes")
    ).awaitTermination()
    routed_df = spark.read.schema(
        f"id bigint, {KEY_COL} string, delay_us bigint, route string"
    ).parquet(output_dir.path)
    return routed_df.select("id", KEY_COL, "delay_us", "route")


def stream_delivery_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions that did not arrive on the JSON topic within ten minutes."""
    workspace = Workspace(spark, data_dir, "delivery-timeouts")
    timeouts_table = workspace.keyed_table("timeouts", routing.TIMEOUT_KEY)
    routing.start_delivery_timeouts(
        workspace.stream(dataset.SUBMISSIONS),
        workspace.stream(dataset.JSON),
        workspace.keyed_table("sightings", routing.RECEIPT_KEY),
        timeouts_table,
        workspace.schedule("timeouts"),
    ).awaitTermination()
    return timeouts_table.read().select("submission_id", KEY_COL, "received_at")


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly payments, alerts, flags and spend per location, including late records."""
    return _run_aggregate(
        Workspace(spark, data_dir, "hourly-totals"),
        dataset.LOG,
        totals.hourly_totals,
        totals.HOURLY_KEY,
    )


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with four or more payments in a sliding ten-minute window."""
    return _run_aggregate(
        Workspace(spark, data_dir, "card-bursts"),
        dataset.LOG,
        totals.card_bursts,
        totals.BURST_KEY,
    )


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the JSON topic's hourly reject rate, with an alarm when a faulty producer floods the topic."""
    return _run_aggregate(
        Workspace(spark, data_dir, "reject-rate"),
        dataset.JSON,
        totals.reject_rates,
        ["hour_start"],
    )


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant totals, with each correction replacing the earlier version of its transaction."""
    workspace = Workspace(spark, data_dir, "corrected-totals")
    totals_table = workspace.keyed_table("totals", totals.TOTALS_KEY)
    totals.start_corrected_totals(
        workspace.stream(dataset.LOG),
        workspace.keyed_table("current"),
        totals_table,
        workspace.schedule("totals"),
    ).awaitTermination()
    return totals.read_merchant_totals(totals_table)


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter merchants (at least 0.5% of the arrival log) using fixed memory."""
    workspace = Workspace(spark, data_dir, "heavy-merchants")
    output_table = workspace.keyed_table("heavy_merchants", ["merchant"])
    totals.start_merchant_heavy_hitters(
        workspace.stream(dataset.LOG), output_table, workspace.schedule("heavy")
    ).awaitTermination()
    return output_table.read()


def stream_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts into cases, with at most 30 minutes between consecutive alerts."""
    workspace = Workspace(spark, data_dir, "alert-cases")
    cases_table = workspace.keyed_table("cases", casework.CASE_KEY)
    casework.start_alert_cases(
        workspace.stream(dataset.LOG),
        workspace.keyed_table("alerts", casework.ALERT_KEY),
        cases_table,
        workspace.schedule("cases"),
    ).awaitTermination()
    return cases_table.read()


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert, whether its user was notified, and the ID of the notification that covers it."""
    workspace = Workspace(spark, data_dir, "alert-throttle")
    decisions_table = workspace.append_table("decisions")
    throttler = casework.AlertThrottler(
        decisions_table,
        workspace.keyed_table("last_notices", ["user_id"]),
        workspace.topics,
    )
    throttler.work_off(
        workspace.stream(dataset.LOG),
        workspace.append_table("inbox"),
        f"{workspace.root}/checkpoints/throttle",
    )
    return decisions_table.read().select("id", "user_id", "notified", "notice_id")


def stream_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming alert with its user's payment history from the keyed table."""
    workspace = Workspace(spark, data_dir, "history-check")
    output_table = workspace.append_table("checked_alerts")
    casework.start_history_enrichment(
        workspace.stream(dataset.LOG),
        workspace.read(dataset.PAYMENTS),
        output_table,
        workspace.schedule("history"),
    ).awaitTermination()
    return output_table.read()


def stream_blocked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming payments on cards already blocklisted for confirmed fraud, regardless of amount."""
    workspace = Workspace(spark, data_dir, "blocked-cards")
    blocklist_df = casework.build_blocklist(
        *dataset.read_payments_and_labels(spark, data_dir)
    )
    output_table = workspace.append_table("blocked")
    casework.start_blocklist_check(
        workspace.stream(dataset.LOG),
        blocklist_df,
        output_table,
        workspace.schedule("blocks"),
    ).awaitTermination()
    return output_table.read()


def _run_aggregate(
    workspace: Workspace,
    source: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> DataFrame:
    output_table = workspace.keyed_table("result", key)
    totals.start_aggregate_upsert(
        aggregate_fn(workspace.stream(source)),
        output_table,
        workspace.schedule("result"),
    ).awaitTermination()
    return output_table.read()
