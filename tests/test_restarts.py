"""Tests for streaming jobs that receive input incrementally, with restarts, failures and replays in between.

The results must match a single run over the full input.
"""

import random
from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests import awkward, plain
from tests.support import assert_same_rows, group_rows, collect_rows, without
from tests.test_audits import compute_expected_reject_rates, compute_expected_timeouts
from tests.test_flow import decode_raw_frames, compute_expected_table
from tests.test_upgrades import compute_expected_upgrade
from tillstream.model import LOADED_SCHEMA, conform_to_schema
from tillstream.operators import joins
from tillstream.plans import flow, monitors, transfers
from tillstream.session import BUCKET_BYTES_KEY
from tillstream.sources.commits import CommitLog
from tillstream.sources.dataset import read_registry, stream_parquet, stream_table
from tillstream.sources.files import StoragePath
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.sources.topics import FolderTopics
from tillstream.streaming import (
    alerting,
    casework,
    ingest,
    loading,
    routing,
    scoring,
    totals,
    upgrading,
)
from tillstream.streaming.runner import Schedule

LOG_TABLE = "transaction_log"


class StreamHarness:
    """Feeds input to a streaming job incrementally and provides its output tables and topics."""

    def __init__(self, spark, data, folder: Path):
        self.spark = spark
        self.data = data
        self.folder = folder
        self.schedule = Schedule(str(folder / "checkpoint"))
        self.compact_every = 16
        self.topics = FolderTopics(spark, str(folder / "topics"))

    def stream(self, table: str):
        return stream_table(self.spark, str(self.folder), table)

    def keyed(self, name: str, *key_cols: str) -> KeyedTable:
        return KeyedTable(
            self.spark, str(self.folder / name), key_cols, self.compact_every
        )

    def appended(self, name: str) -> AppendTable:
        return AppendTable(self.spark, str(self.folder / name))

    def feed(
        self, start_query: Callable, *tables: str, shuffle: bool = True, parts: int = 3
    ) -> None:
        """Run the job after writing each part, then replay the last batch to simulate a crash before its commit."""
        rows_by_table = {table: self.data[table] for table in tables}
        for rows in rows_by_table.values() if shuffle else ():
            random.Random(len(rows)).shuffle(rows)
        for part in range(parts):
            for table, rows in rows_by_table.items():
                awkward.write(
                    self.folder,
                    table,
                    rows[part * len(rows) // parts : (part + 1) * len(rows) // parts],
                    f"part{part}",
                )
            start_query().awaitTermination()
        for commit_file in (self.folder / "checkpoint" / "commits").glob(
            f"*{parts - 1}*"
        ):
            commit_file.unlink()
        start_query().awaitTermination()


@pytest.fixture
def rig(spark, awkward_data, tmp_path) -> StreamHarness:
    return StreamHarness(spark, awkward_data, tmp_path)


def test_scoring_publishes_each_message_once(rig):
    registry = read_registry(rig.spark, str(rig.data.folder))
    rig.feed(
        lambda: scoring.start_scoring(
            rig.stream("raw_transactions"), registry, rig.topics, rig.schedule
        ),
        "raw_transactions",
    )
    published = collect_rows(
        rig.topics.read("clean_transactions", "dlq_processing_errors")
    )
    assert sorted(map(plain.arrival, published)) == sorted(
        map(plain.arrival, rig.data["raw_transactions"])
    )


@pytest.mark.parametrize(
    ("table", "start"),
    [
        (
            "submissions",
            lambda df, registry, *args: ingest.start_ingest(df, registry, *args),
        ),
        (
            "raw_transactions",
            lambda df, registry, *args: alerting.start_frame_alerting(
                df, registry, *args
            ),
        ),
        (
            "json_transactions",
            lambda df, _, *args: alerting.start_json_alerting(df, *args),
        ),
    ],
    ids=["ingest", "frame_alerts", "json_alerts"],
)
def test_restarted_stage_output_matches_single_run(rig, table, start):
    def collect_published(topics: FolderTopics) -> list[dict]:
        topic_names = [name.removeprefix("topic=") for name in topics.root.children()]
        return without(
            collect_rows(topics.read(*topic_names)), "msg_time", "msg_value", "headers"
        )

    registry = read_registry(rig.spark, str(rig.data.folder))
    single_run_topics = FolderTopics(rig.spark, str(rig.folder / "once"))
    rig.feed(
        lambda: start(rig.stream(table), registry, rig.topics, rig.schedule),
        table,
        parts=2,
    )
    start(
        rig.stream(table),
        registry,
        single_run_topics,
        Schedule(str(rig.folder / "one-run")),
    ).awaitTermination()
    assert collect_published(single_run_topics)
    assert_same_rows(
        collect_published(rig.topics), collect_published(single_run_topics)
    )


def test_dead_letter_inspection(rig):
    def start_query():
        dead_letters_df = rig.stream("dead_letters").filter(
            "topic = 'dlq_application_errors'"
        )
        return loading.start_dead_letter_inspection(
            dead_letters_df, rig.appended("inspected"), rig.schedule
        )

    rig.feed(start_query, "dead_letters", parts=2)
    assert_same_rows(
        collect_rows(rig.appended("inspected").read()),
        rig.data.run(flow.inspect_dead_letters),
    )


def test_scoring_does_not_start_without_a_schema(rig):
    with pytest.raises(LookupError):
        scoring.start_scoring(
            rig.topics.stream("raw_transactions"),
            SchemaRegistry(rig.spark),
            rig.topics,
            rig.schedule,
        )


def test_sink_failure_stops_job_and_restart_recovers(rig):
    class FailingTopics(FolderTopics):
        def publish(self, messages, delivery=None):
            raise ConnectionError("quarantine is down")

    registry = read_registry(rig.spark, str(rig.data.folder))
    table = rig.appended("table")
    awkward.write(rig.folder, "raw_transactions", rig.data["raw_transactions"])
    with pytest.raises(Exception, match="quarantine is down"):
        failing_topics = FailingTopics(rig.spark, rig.topics.root)
        loading.start_append_load(
            rig.stream("raw_transactions"),
            registry,
            table,
            failing_topics,
            rig.schedule,
        ).awaitTermination()
    loading.start_append_load(
        rig.stream("raw_transactions"), registry, table, rig.topics, rig.schedule
    ).awaitTermination()
    outcomes = Counter(reason is None for _, _, reason in decode_raw_frames(rig.data))
    assert (table.read().count(), rig.topics.read("dlq_processing_errors").count()) == (
        outcomes[True],
        outcomes[False],
    )


def test_committed_offsets_prevent_reprocessing_on_restart(rig):
    registry = read_registry(rig.spark, str(rig.data.folder))
    commit_log = CommitLog(
        rig.data.frame("reader_offsets"), str(rig.folder / "commits")
    )
    archive_offsets = collect_rows(commit_log.positions("archive"))
    counts = []
    for attempt in range(2):
        messages_df = stream_table(rig.spark, str(rig.data.folder), "raw_transactions")
        config = Schedule(str(rig.folder / f"checkpoint{attempt}"))
        scoring.start_scoring_from_commits(
            messages_df, registry, rig.topics, commit_log, config
        ).awaitTermination()
        counts.append(
            rig.topics.read("clean_transactions", "dlq_processing_errors").count()
        )
    assert counts[0] == counts[1] > 0
    assert collect_rows(commit_log.positions("archive")) == archive_offsets


def test_loading(rig):
    table = rig.keyed("table", "transaction_id")
    table.replace(rig.data.frame("processed_transactions"))
    rig.feed(
        lambda: loading.start_loading(
            rig.stream("clean_transactions"),
            table,
            rig.topics,
            rig.schedule,
            keep_clashes=True,
        ),
        "clean_transactions",
    )
    messages = rig.data["clean_transactions"]
    assert_same_rows(
        collect_rows(conform_to_schema(table.read(), LOADED_SCHEMA)),
        compute_expected_table(rig.data["processed_transactions"], messages),
    )
    assert (
        len(table.schema()) == len(LOADED_SCHEMA) + 3
    ), "x under two types, and Amount, are fields of their own"
    rejected = [
        m
        for m in messages
        if plain.parse_envelope(m["msg_value"], plain.LOADED_TYPES)[1]
    ]
    assert_same_rows(
        without(
            collect_rows(rig.topics.read("dlq_database_errors")),
            "topic",
            "msg_time",
            "headers",
            "msg_order",
        ),
        without(rejected, "topic", "msg_time"),
    )


def test_loading_into_a_constrained_table(rig):
    table = rig.keyed("table", "transaction_id")
    table.create(transfers.CONSTRAINED_SCHEMA)
    job_args = table, rig.topics, rig.schedule
    rig.feed(
        lambda: loading.start_loading(
            rig.stream("clean_transactions"),
            *job_args,
            fixed_types=StructType.fromDDL("x int"),
        ),
        "clean_transactions",
        parts=2,
    )
    single_run_rows = rig.data.run(transfers.load_constrained_table)
    amounts = {
        row["transaction_id"]: row["stored_amount"]
        for row in single_run_rows
        if row["outcome"] == "loaded"
    }
    expected = (
        {"transaction_id": key, "amount": amount} for key, amount in amounts.items()
    )
    assert_same_rows(collect_rows(table.read(fields=["amount"])), expected)
    assert rig.topics.read("dlq_database_errors").count() == sum(
        row["outcome"] != "loaded" for row in single_run_rows
    )


def test_schema_upgrade(rig):
    registry = SchemaRegistry(
        rig.spark,
        str(rig.data.folder / "schema_versions.parquet"),
        str(rig.folder / "schemas"),
    )
    job_args = registry, transfers.UPGRADED_SCHEMA, rig.topics, "new", rig.schedule
    rig.feed(
        lambda: upgrading.start_schema_upgrade(
            rig.stream("raw_transactions"), *job_args
        ),
        "raw_transactions",
        parts=2,
    )
    (schema,) = registry.versions("new-value")
    assert sorted(
        (*plain.arrival(m), m["msg_value"].hex().upper())
        for m in collect_rows(rig.topics.read("new"))
    ) == sorted(
        (*plain.arrival(row), f"{schema.schema_id:010X}{row['body_hex']}")
        for row in compute_expected_upgrade(rig.data)
        if row["body_hex"]
    )


def test_folder_topic_consumer_resumes_from_committed_offsets_with_new_checkpoint(rig):
    registry = read_registry(rig.spark, str(rig.data.folder))
    raw_df = rig.data.frame("raw_transactions")
    commit_log = CommitLog(
        rig.data.frame("reader_offsets").limit(0), str(rig.folder / "commits")
    )
    rig.topics.publish(raw_df)
    rig.topics.publish(raw_df)
    commit_log.advance(
        "scoring",
        rig.topics.read("raw_transactions").filter("msg_order < struct(1L, 17000L)"),
    )
    expected_count = raw_df.filter("msg_offset >= 17000").count()
    for checkpoint in "first", "first", "second":
        config = Schedule(str(rig.folder / checkpoint))
        query = scoring.start_scoring_from_commits(
            "raw_transactions", registry, rig.topics, commit_log, config
        )
        query.awaitTermination()
        assert (
            rig.topics.read("clean_transactions", "dlq_processing_errors").count()
            == expected_count
        )
        rig.topics.publish(raw_df)
        expected_count += raw_df.count()


def test_concurrent_stages_propagate_new_messages(rig):
    registry = read_registry(rig.spark, str(rig.data.folder))
    table = rig.keyed("table", "transaction_id")
    scoring_config, loading_config = (
        Schedule(str(rig.folder / name), "1 second") for name in ("scoring", "loading")
    )
    queries = [
        scoring.start_scoring(
            rig.topics.stream("raw_transactions"), registry, rig.topics, scoring_config
        ),
        loading.start_loading(
            rig.topics.stream("clean_transactions"), table, rig.topics, loading_config
        ),
    ]
    try:
        for partition_filter in ("msg_partition = 0", "msg_partition > 0"):
            rig.topics.publish(
                rig.data.frame("raw_transactions").filter(partition_filter)
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    frames_in_publish_order = sorted(
        decode_raw_frames(rig.data), key=lambda frame: frame[0]["msg_partition"] > 0
    )
    latest_by_key = {
        record["transaction_id"]: record
        for _, record, _ in frames_in_publish_order
        if record
    }
    expected = [
        plain.select_fields(record, plain.PAYMENT_COLUMNS)
        for record in latest_by_key.values()
    ]
    assert_same_rows(
        collect_rows(table.read().select(*plain.PAYMENT_COLUMNS)), expected
    )


def assert_first_deliveries(actual: list[dict], log: list[dict]) -> None:
    def get_dedup_key(row: dict) -> str:
        return repr(
            [
                row[name] + 0.0 if isinstance(row[name], float) else row[name]
                for name in plain.PAYMENT_COLUMNS
            ]
        )

    deliveries = group_rows(
        (row for row in log if row["transaction_id"] is not None), get_dedup_key
    )
    assert sorted(map(get_dedup_key, actual)) == sorted(deliveries)
    assert all(
        row["id"] in {delivery["id"] for delivery in deliveries[get_dedup_key(row)]}
        for row in actual
    )


def test_stream_first_deliveries(data):
    assert_first_deliveries(data.run(monitors.stream_first_deliveries), data[LOG_TABLE])


def test_deduplication(rig):
    output = rig.appended("output")
    rig.feed(
        lambda: routing.start_deduplication(
            rig.stream(LOG_TABLE), output, rig.topics, rig.schedule
        ),
        LOG_TABLE,
    )
    assert_first_deliveries(collect_rows(output.read()), rig.data[LOG_TABLE])
    assert rig.topics.read("validation_errors").count() == sum(
        row["transaction_id"] is None for row in rig.data[LOG_TABLE]
    )


@pytest.mark.parametrize(
    ("aggregate", "key", "statement"),
    [
        (totals.hourly_totals, totals.HOURLY_KEY, "stream_hourly_totals"),
        (totals.card_bursts, totals.BURST_KEY, "stream_card_bursts"),
    ],
)
def test_transaction_log_aggregates(rig, aggregate, key, statement):
    table = rig.keyed("result", *key)
    rig.feed(
        lambda: totals.start_aggregate_upsert(
            aggregate(rig.stream(LOG_TABLE)), table, rig.schedule
        ),
        LOG_TABLE,
        parts=2,
    )
    assert_same_rows(collect_rows(table.read()), rig.data.expected(statement))


def test_reject_rates(rig):
    table = rig.keyed("result", "hour_start")
    rig.feed(
        lambda: totals.start_aggregate_upsert(
            totals.reject_rates(rig.stream("json_transactions")), table, rig.schedule
        ),
        "json_transactions",
        parts=2,
    )
    assert_same_rows(
        collect_rows(table.read()), compute_expected_reject_rates(rig.data)
    )


@pytest.fixture(params=["filters", "buckets"])
def any_lookup(request, spark, rig, monkeypatch):
    """Run a monitor with default settings, then force the bucketed lookups used for large batches and state."""
    if request.param == "buckets":
        monkeypatch.setattr(joins, "PUSHED_VALUES", 0)
        monkeypatch.setattr(joins, "BROADCAST_HASHES", 0)
        spark.conf.set(BUCKET_BYTES_KEY, "8000")
        rig.compact_every = 1
    yield
    spark.conf.unset(BUCKET_BYTES_KEY)


def test_corrected_totals(rig):
    current_table = rig.keyed("current", "transaction_id")
    totals_table = rig.keyed("totals", *totals.TOTALS_KEY)
    rig.feed(
        lambda: totals.start_corrected_totals(
            rig.stream(LOG_TABLE), current_table, totals_table, rig.schedule
        ),
        LOG_TABLE,
    )
    assert_same_rows(
        collect_rows(totals.read_merchant_totals(totals_table)),
        rig.data.expected("stream_corrected_totals"),
    )


def test_alert_cases(rig, any_lookup):
    alerts = rig.keyed("alerts", *casework.ALERT_KEY)
    cases = rig.keyed("cases", *casework.CASE_KEY)
    rig.feed(
        lambda: casework.start_alert_cases(
            rig.stream(LOG_TABLE), alerts, cases, rig.schedule
        ),
        LOG_TABLE,
    )
    assert_same_rows(
        collect_rows(cases.read()), rig.data.expected("stream_alert_cases")
    )


def test_history_enrichment(rig, any_lookup):
    output = rig.appended("output")
    payments_df = rig.data.frame("processed_transactions")
    rig.feed(
        lambda: casework.start_history_enrichment(
            rig.stream(LOG_TABLE), payments_df, output, rig.schedule
        ),
        LOG_TABLE,
        parts=2,
    )
    assert_same_rows(
        collect_rows(output.read()), rig.data.expected("stream_history_check")
    )


def test_blocklist_check(rig):
    output = rig.appended("output")
    blocklist_df = casework.build_blocklist(
        rig.data.frame("processed_transactions"), rig.data.frame("fraud_labels")
    )
    rig.feed(
        lambda: casework.start_blocklist_check(
            rig.stream(LOG_TABLE), blocklist_df, output, rig.schedule
        ),
        LOG_TABLE,
        parts=2,
    )
    assert_same_rows(
        collect_rows(output.read()), rig.data.expected("stream_blocked_cards")
    )


def test_lateness_routing(rig):
    output_dir = StoragePath(rig.spark, str(rig.folder / "routes"))
    rig.feed(
        lambda: routing.start_lateness_routing(
            rig.stream(LOG_TABLE), output_dir, rig.schedule
        ),
        LOG_TABLE,
        parts=2,
    )
    routed_df = rig.spark.read.parquet(output_dir.path)
    assert_same_rows(
        collect_rows(routed_df.select("id", "transaction_id", "delay_us", "route")),
        rig.data.expected("stream_late_arrivals"),
    )
    assert_same_rows(
        collect_rows(routed_df.select(*rig.data.frame(LOG_TABLE).columns)),
        rig.data[LOG_TABLE],
    )


def test_delivery_timeouts(rig):
    receipts = rig.keyed("seen", *routing.RECEIPT_KEY)
    timeouts = rig.keyed("timeouts", *routing.TIMEOUT_KEY)

    def start_query():
        return routing.start_delivery_timeouts(
            rig.stream("submissions"),
            rig.stream("json_transactions"),
            receipts,
            timeouts,
            rig.schedule,
        )

    rig.feed(start_query, "submissions", "json_transactions")
    assert_same_rows(collect_rows(timeouts.read()), compute_expected_timeouts(rig.data))


def compute_expected_throttling(log: list[dict]) -> list[dict]:
    last_notified, decisions = {}, []
    for row in sorted(log, key=lambda row: row["id"]):
        if (
            (user_id := row["user_id"])
            and plain.is_finite(row["amount"])
            and row["amount"] > 1000
        ):
            if user_id not in last_notified or row["logged_at"] - last_notified[
                user_id
            ]["logged_at"] >= timedelta(hours=1):
                last_notified[user_id] = row
            decisions.append(
                {
                    "id": row["id"],
                    "user_id": user_id,
                    "notified": last_notified[user_id] is row,
                    "notice_id": last_notified[user_id]["id"],
                }
            )
    return decisions


def test_stream_alert_throttle(data):
    assert_same_rows(
        data.run(monitors.stream_alert_throttle),
        compute_expected_throttling(data[LOG_TABLE]),
    )


def test_alert_throttle(rig):
    decisions = rig.appended("decisions")
    state = rig.keyed("state", "user_id")
    rig.feed(
        lambda: casework.start_alert_throttle(
            rig.stream(LOG_TABLE), decisions, state, rig.topics, rig.schedule
        ),
        LOG_TABLE,
        shuffle=False,
    )
    expected = compute_expected_throttling(rig.data[LOG_TABLE])
    assert_same_rows(collect_rows(decisions.read().select(*expected[0])), expected)
    notifications = [
        plain.parse_object(message["msg_value"])
        for message in collect_rows(rig.topics.read(casework.NOTIFICATION_TOPIC))
    ]
    assert sorted(notification["id"] for notification in notifications) == [
        row["id"] for row in expected if row["notified"]
    ]
    assert not any("credit_card_num" in notification for notification in notifications)


def test_throttle_fails_on_out_of_order_alerts(rig):
    decisions = rig.appended("decisions")
    state = rig.keyed("state", "user_id")
    rig.data = {LOG_TABLE: rig.data[LOG_TABLE][::-1]}
    with pytest.raises(Exception, match="id order"):
        rig.feed(
            lambda: casework.start_alert_throttle(
                rig.stream(LOG_TABLE), decisions, state, rig.topics, rig.schedule
            ),
            LOG_TABLE,
            shuffle=False,
            parts=2,
        )
    assert len(decisions.root.children()) == 1


def test_unordered_backlog_is_throttled_in_bounded_batches_across_restart(rig):
    class FailingTopics(FolderTopics):
        def publish(self, messages, delivery=None):
            if delivery.endswith("-1"):
                raise ConnectionError
            super().publish(messages, delivery)

    def process_backlog(topics: FolderTopics) -> None:
        log_stream = stream_parquet(
            rig.spark, str(rig.folder / f"{LOG_TABLE}.parquet"), max_files=1
        )
        throttler = casework.AlertThrottler(
            decisions, rig.keyed("state", "user_id"), topics
        )
        throttler.work_off(
            log_stream, rig.appended("inbox"), rig.schedule.checkpoint, batch_alerts=300
        )

    decisions = rig.appended("decisions")
    log = rig.data[LOG_TABLE]
    for part in range(2):
        awkward.write(rig.folder, LOG_TABLE, log[::-1][part::2], f"part{part}")
    with pytest.raises(ConnectionError):
        process_backlog(FailingTopics(rig.spark, rig.topics.root))
    late_row = log[0] | {
        "id": -99,
        "user_id": "U-1",
        "amount": 2000.0,
        "logged_at": awkward.MARCH + timedelta(days=90),
    }
    awkward.write(rig.folder, LOG_TABLE, [late_row], "late")
    process_backlog(rig.topics)
    expected = [
        *compute_expected_throttling(log),
        {"id": -99, "user_id": "U-1", "notified": True, "notice_id": -99},
    ]
    assert_same_rows(collect_rows(decisions.read().select(*expected[0])), expected)
    assert len(decisions.root.children()) == 3


def test_user_with_continuous_alerts_is_notified_once_per_interval(spark, tiny_groups):
    alerts_df = spark.range(400).select(
        lit("busy").alias("user_id"), "id", (col("id") * 7).alias("logged_us")
    )
    assert {
        row.id: row.notice_id
        for row in casework.assign_notification_ids(alerts_df, 60).collect()
    } == {n: n - n % 9 for n in range(400)}


def assert_heavy_merchants(actual: list[dict], log: list[dict]) -> None:
    counts = Counter(row["merchant"] for row in log if row["merchant"])
    total = counts.total()
    reported = {row["merchant"]: row for row in actual}
    assert len(reported) == len(actual) and reported.keys() >= {
        name for name in counts if counts[name] >= 0.005 * total
    }
    for name, row in reported.items():
        assert row["total"] == total and counts[name] >= 0.0025 * total >= abs(
            row["arrivals"] - counts[name]
        )


def test_approx_heavy_merchants(data):
    assert_heavy_merchants(data.run(monitors.approx_heavy_merchants), data[LOG_TABLE])


def test_heavy_hitters_when_merchant_count_exceeds_sketch_capacity(rig):
    merchants = (
        [f"rare {n}" for n in range(30_000)]
        + ["heavy"] * 9000
        + ["borderline"] * 198
        + ["light"] * 97
    )
    rig.data = {LOG_TABLE: [{"merchant": name} for name in merchants]}
    table = rig.keyed("heavy", "merchant")
    rig.feed(
        lambda: totals.start_merchant_heavy_hitters(
            rig.stream(LOG_TABLE), table, rig.schedule
        ),
        LOG_TABLE,
    )
    assert_heavy_merchants(collect_rows(table.read()), rig.data[LOG_TABLE])
