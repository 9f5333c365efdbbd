"""Tests for query plan properties that must hold at any data volume."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

from tests.test_lookups import collect_with_metrics
from tillstream.model import ALERT_SCHEMA, RAW_SUBJECT
from tillstream.operators.joins import latest_per_key
from tillstream.operators.ordered import OrderedGroups, total
from tillstream.plans import patterns, reports, upkeep
from tillstream.sources.dataset import read_registry, stream_table
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import KeyedTable
from tillstream.streaming import alerting, casework, ingest, scoring
from tillstream.streaming.runner import Schedule, start


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_last_scan_metadata(query) -> str:
    return (
        query._jsq.streamingQuery()
        .lastExecution()
        .sparkPlan()
        .collectLeaves()
        .last()
        .metadata()
        .toString()
    )


@pytest.mark.parametrize(
    ("table", "route", "python_steps"),
    [
        (
            "submissions",
            lambda df, versions: ingest.route_submissions(df, versions[0]),
            1,
        ),
        ("raw_transactions", scoring.route_frames, 1),
        ("raw_transactions", alerting.route_frame_alerts, 1),
        ("json_transactions", lambda df, _: alerting.route_json_alerts(df), 0),
    ],
)
def test_stage_scans_and_decodes_once_without_shuffle(
    spark, awkward_data, table, route, python_steps
):
    versions = read_registry(spark, str(awkward_data.folder)).versions(RAW_SUBJECT)
    plan = get_query_plan(route(awkward_data.frame(table), versions))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, python_steps)


def test_report_prunes_columns_and_pushes_down_filters(awkward_data):
    plan = get_query_plan(
        patterns.find_split_payments(awkward_data.frame("processed_transactions")),
        "formatted",
    )
    assert "LessThanOrEqual(amount,1000.0)" in plan
    assert (
        "ReadSchema: struct<credit_card_num:string,amount:double,merchant:string,timestamp:string>"
        in plan
    )


def test_per_key_reductions_partially_aggregate_before_shuffle(awkward_data):
    latest_df = latest_per_key(
        awkward_data.frame("transaction_log"), ["transaction_id"], col("id")
    )
    assert "partial_max_by" in get_query_plan(latest_df)
    queue_df = reports.build_daily_review_queue(
        awkward_data.frame("processed_transactions"), awkward_data.frame("fraud_labels")
    )
    assert re.search(r"WindowGroupLimit .*, Partial", get_query_plan(queue_df))


def test_skewed_group_is_split_into_slices(spark, tiny_groups):
    df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    groups = OrderedGroups.of(df, ["key"], ["id"]).before(earlier=total(lit(1)))
    assert (
        groups.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 100
    )
    assert all(
        row.earlier == row.id // 3 for row in groups.rows.filter("key = -1").collect()
    )


def test_chained_scans_over_skewed_group_read_table_once(awkward_data, tiny_groups):
    plan = get_query_plan(
        upkeep.build_version_history(awkward_data.frame("transaction_log"))
    )
    assert (plan.count("FileScan"), plan.count("Union")) == (3, 1)


def test_small_lookup_scans_fraction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        spark.range(0, 500_000, numPartitions=2).selectExpr(
            "md5(string(id)) AS key", "id AS value"
        )
    )
    table.compact()
    matched_df = table.read(
        matching=spark.range(12).selectExpr("md5(string(id)) AS key")
    )
    assert sorted(row.value for row in matched_df.collect()) == list(range(12))
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 12 * 2000


def test_blocklist_lookup_pushes_down_filter_without_exposing_card_numbers(
    spark, monkeypatch
):
    monkeypatch.setattr(casework, "materialize", lambda df: df)
    # The card numbers are synthetic.
    cards_df = spark.range(50_000).withColumn(
        "credit_card_num", expr("string(4000000000 + id)")
    )
    blocklist = casework.write_blocklist_lookup(
        cards_df.selectExpr("credit_card_num", "timestamp_seconds(0) AS blocked_at")
    )
    log_df = cards_df.filter("id < 3").withColumns(
        {name: lit(None).cast("string") for name in ALERT_SCHEMA.names}
    )
    matched_df = casework.match_blocklist(
        materialize(log_df.withColumn("logged_at", timestamp_seconds("id"))), blocklist
    )
    assert sorted(row.id for row in matched_df.collect()) == [1, 2]
    plan = get_query_plan(matched_df, "formatted")
    assert re.search(r"PushedFilters: .*In\(page", plan), plan
    assert not re.search(r"\b400000000\d\b", plan)


def test_committed_offsets_are_pushed_down_to_scan(spark, awkward_data):
    offsets_df = spark.sql(
        "VALUES ('raw_transactions', 0L, 77L) AS t(topic, msg_partition, next_offset)"
    )
    plan = get_query_plan(
        scoring.filter_unread(awkward_data.frame("raw_transactions"), offsets_df),
        "formatted",
    )
    assert "Join" not in plan and "GreaterThanOrEqual(msg_offset,77)" in plan


def test_resuming_folder_topic_prunes_consumed_deliveries_and_pushes_down_offsets(
    spark, topics, tmp_path
):
    messages_df = spark.sql(
        "SELECT 't' AS topic, 0 AS msg_partition, id AS msg_offset FROM range(0, 50000, 1, 1)"
    )
    offsets_df = spark.sql(
        "VALUES ('t', 0L, 99990L) AS t(topic, msg_partition, next_offset)"
    )
    topics.publish(messages_df, "read")
    assert "GreaterThanOrEqual(msg_offset,99990)" in get_query_plan(
        scoring.filter_unread(topics.read("t"), offsets_df), "formatted"
    )
    topics.publish(messages_df, "begun")
    topics.publish(messages_df.filter("msg_offset < 5"), "unread")
    # Corrupt the first delivery's files so that any attempt to read them fails.
    for file in Path(topics.root.path).glob("*/delivery=read~*/*.parquet"):
        file.write_bytes(b"overwritten for the test")
    resumed_df = topics.read("t", after=offsets_df).withColumnRenamed("msg_offset", "n")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,49990\)",
        get_query_plan(resumed_df, "formatted"),
    )
    result, max_metrics = collect_with_metrics(resumed_df)
    assert result == (15, sum(range(99_990, 100_005))) and max_metrics["scan"] <= 20_000

    counts = []
    config = Schedule(str(tmp_path / "checkpoint"))
    query = start(
        topics.stream("t", offsets_df),
        lambda batch_df, _: counts.append(batch_df.count()),
        config,
    )
    query.awaitTermination()
    assert counts == [
        15
    ] and "GreaterThanOrEqual(msg_offset,49990)" in get_last_scan_metadata(query)


def test_small_upsert_does_not_shuffle_stored_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(1000).withColumn("value", lit("old")))
    table.upsert(spark.range(3).withColumn("value", lit("new")))
    plan = get_query_plan(table.read())
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    read_schemas = re.findall(
        r"-snapshot-.*\n(?:Pushed.*\n)?ReadSchema: (.*)",
        get_query_plan(table.read(), "formatted"),
    )
    assert sum("value" in schema for schema in read_schemas) == 1


def test_micro_batch_is_published_in_one_job(spark, awkward_data, topics, tmp_path):
    stream_df = stream_table(spark, str(awkward_data.folder), "raw_transactions")
    query = start(stream_df, topics.publish, Schedule(str(tmp_path / "checkpoint")))
    query.awaitTermination()
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1
    )
