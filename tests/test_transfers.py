"""Tests for multi-producer topics, loading into constrained tables, mirroring and migrations.

All payments and card numbers are synthetic.
"""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, format_string, lit
from pyspark.sql.types import StructType

from tests import awkward, plain
from tests.support import (
    assert_same_rows,
    make_envelope_batch,
    get_rejection_reasons,
    collect_rows,
    without,
)
from tests.test_flow import decode_raw_frames
from tillstream.functions.messages import (
    get_header,
    make_message,
    to_messages_at_source_position,
)
from tillstream.model import (
    CLEAN_TOPIC,
    KEY_COL,
    RAW_SUBJECT,
    RAW_TOPIC,
    TRANSACTION_SCHEMA,
)
from tillstream.operators.avro_schema import schema_text
from tillstream.operators.scoring import score
from tillstream.plans import exports, flow, transfers
from tillstream.session import MAX_BATCH_BYTES_KEY
from tillstream.sources import registry
from tillstream.sources.dataset import FolderDatabase, read_registry, stream_table
from tillstream.sources.jdbc import JdbcTable
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import SOURCE_OFFSET_HEADER, FolderTopics
from tillstream.streaming import loading, moving
from tillstream.streaming.ingest import route_submissions
from tillstream.streaming.runner import Schedule
from tillstream.streaming.scoring import start_scoring


@pytest.mark.parametrize("base", [0, 2**60, 2**62])
def test_later_producers_get_higher_offsets_and_stream_order_is_preserved(
    spark, topics, base
):
    def publish_batch(delivery_id: str, *offsets: int) -> None:
        offsets_df = spark.range(1).select(explode(lit(list(offsets))).alias("sent"))
        key = format_string(f"{delivery_id}:%d", "sent")
        offset = F.col("sent") + base
        message_cols = {
            "topic": lit("t"),
            "msg_partition": lit(0),
            "msg_offset": offset,
            "msg_key": key,
        }
        topics.publish(offsets_df.withColumns(message_cols), delivery_id)

    topics.publish(
        spark.range(0, 2, numPartitions=1).selectExpr(
            "'t' AS topic", "'first:' || id AS msg_key"
        )
    )
    publish_batch("early", 99)
    publish_batch("stream-0", 50)
    publish_batch("stream-1", 7, 60)
    publish_batch("other", 3)
    publish_batch("stream-2", 90)
    publish_batch("stream-3", 61)
    publish_batch("stream-1", 7, 60)
    ordered_df = topics.read("t").orderBy("msg_order")
    stored = ordered_df.select(
        "msg_offset", "msg_key", get_header(SOURCE_OFFSET_HEADER)
    ).collect()
    expected = [
        "first:0",
        "first:1",
        "early:99",
        "stream-1:7",
        "stream-0:50",
        "stream-1:60",
    ]
    expected += ["other:3", "stream-3:61", "stream-2:90"]
    assert [key.decode() for _, key, _ in stored] == expected
    assert len({offset for offset, _, _ in stored}) == len(stored)
    assert [key[:5] for _, key, _ in sorted(stored)] == [
        key[:5] for _, key, _ in stored
    ]
    assert all(
        key.decode().endswith(f":{int(source_offset or offset) - base}")
        for offset, key, source_offset in stored[2:]
    )


def test_table_respects_topic_order_when_stage_reads_epochs_in_reverse(
    spark, topics, tmp_path
):
    payments = [
        {KEY_COL: key, "amount": amount}
        for key, amount in (("a", 1.0), ("b", 1.0), ("a", 2.0), ("b", 2.0))
    ]
    messages_df = make_envelope_batch(
        spark, *payments, {KEY_COL: "a", "amount": 3.0}
    ).withColumn("topic", lit("inbox"))
    for delivery_id, offset_filter, base_offset in (
        ("old", "< 2", 2**61),
        ("stream-0", "= 4", 2**60),
        ("stream-1", "IN (2, 3)", 2**60),
    ):
        batch_df = messages_df.filter(f"msg_offset {offset_filter}")
        topics.publish(
            batch_df.withColumn("msg_offset", F.col("msg_offset") + base_offset),
            delivery_id,
        )
    for batch_id, epoch in enumerate([1, 0]):
        epoch_df = topics.read("inbox").filter(F.col("msg_order.epoch") == epoch)
        topics.publish(
            to_messages_at_source_position(
                epoch_df, make_message(CLEAN_TOPIC, None, "msg_value")
            ),
            f"stage-{batch_id}",
        )
    table = KeyedTable(spark, str(tmp_path / "table"), [KEY_COL])
    loading.load_envelopes(topics.read(CLEAN_TOPIC), table, topics)
    assert sorted(table.read().collect()) == [("a", 3.0), ("b", 2.0)]


@pytest.mark.parametrize("kind", ["parquet", "jdbc"])
def test_new_submission_overwrites_republished_payment(spark, request, tmp_path, kind):
    topics = FolderTopics(spark, str(tmp_path / "topics"), max_files=1)
    schema_registry = registry.SchemaRegistry(
        spark, additions=str(tmp_path / "schemas")
    )
    table = KeyedTable(spark, str(tmp_path / "table"), [KEY_COL])
    table = (
        JdbcTable(request.getfixturevalue("database"), "payments", [KEY_COL])
        if kind == "jdbc"
        else table
    )
    payment = dict.fromkeys(plain.PAYMENT_COLUMNS, "x") | {"amount": 10.0}

    def load_and_collect() -> list[tuple]:
        loading.start_loading(
            topics.stream(CLEAN_TOPIC), table, topics, Schedule(f"{tmp_path}/load")
        ).awaitTermination()
        return table.read().select("amount", "is_fraud").collect()

    topics.publish(exports.envelope_messages(score(spark.createDataFrame([payment]))))
    assert load_and_collect() == [(10.0, False)]
    submissions_df = spark.createDataFrame(
        [(0, json.dumps(payment | {"amount": 2e4}))],
        "submission_id long, payload string",
    )
    topics.publish(
        route_submissions(
            submissions_df,
            schema_registry.register(RAW_SUBJECT, schema_text(TRANSACTION_SCHEMA)),
        )
    )
    start_scoring(
        topics.stream(RAW_TOPIC), schema_registry, topics, Schedule(f"{tmp_path}/score")
    ).awaitTermination()
    assert load_and_collect() == [(2e4, True)]


def test_wide_and_narrow_envelopes_load_in_same_batch(spark, topics, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), [KEY_COL])
    wide_record = {KEY_COL: "wide", **{f"f{i}": i for i in range(1001)}, "amount": 2.0}
    loading.load_envelopes(
        make_envelope_batch(spark, wide_record, {KEY_COL: "narrow", "amount": 1.0}),
        table,
        topics,
        max_columns=20,
    )
    narrow_row, wide_row = sorted(
        collect_rows(table.read()), key=lambda row: row[KEY_COL]
    )
    assert wide_row == wide_record and get_rejection_reasons(topics) == {}
    assert narrow_row == dict.fromkeys(wide_record) | {KEY_COL: "narrow", "amount": 1.0}


def test_type_conflict_with_existing_or_newly_added_column_is_quarantined(
    spark, topics, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "table"), ["shop", "till"])
    table.replace(spark.sql("VALUES ('a', 1, 10) AS t(shop, till, points)"))
    records = [{"points": "many"}, {"points": 11, "Note": "x"}, {"Note": 5}]
    batch_df = make_envelope_batch(
        spark, *({"shop": "a", "till": 1} | record for record in records), {"shop": "b"}
    )
    loading.load_envelopes(batch_df, table, topics, fixed_types=StructType())
    assert collect_rows(table.read()) == [
        {"shop": "a", "till": 1, "points": 11, "Note": "x"}
    ]
    assert get_rejection_reasons(topics) == {
        0: "column_conflict",
        2: "column_conflict",
        3: "null_key",
    }


def test_each_constraint_violation_produces_one_dead_letter(spark, topics, database):
    database.execute(
        'CREATE TABLE "payments" ("transaction_id" VARCHAR(20) PRIMARY KEY, "user_id" VARCHAR(4) NOT NULL, '
        '"amount" DOUBLE CHECK ("amount" >= 0))'
    )
    overrides = [{}, {"user_id": "too long"}, {"amount": -1.0}, {"amount": 2.0}]
    records = [
        {KEY_COL: f"t{i}", "user_id": "U", "amount": 1.0} | override
        for i, override in enumerate(overrides)
    ]
    table = JdbcTable(database, "payments", [KEY_COL])
    loading.load_envelopes(
        make_envelope_batch(spark, *records, {KEY_COL: "t4", "amount": 1.0}),
        table,
        topics,
    )
    assert_same_rows(collect_rows(table.read()), [records[0], records[3]])
    assert get_rejection_reasons(topics) == {
        1: "too_long",
        2: "refused_by_table",
        4: "required_missing",
    }


def test_load_constrained_table(data):
    column_types = {name: "string" for name in [*plain.PAYMENT_COLUMNS, "processed_at"]}
    column_types |= {
        "amount": "double",
        "is_fraud": "boolean",
        "installments": "boolean",
    }
    expected, amounts = [], {}
    for message in sorted(data["clean_transactions"], key=plain.arrival):
        fields = plain.parse_envelope(message["msg_value"])[0] or {}
        values = {name: value for name, (_, value) in fields.items()}
        key = (
            values.get(KEY_COL) if fields.get(KEY_COL, [None])[0] == "string" else None
        )
        checks = {
            "unusable": key is None,
            "column_conflict": any(
                column_types.get(name, dtype) != dtype
                for name, (dtype, _) in fields.items()
            ),
            "required_missing": values.get("user_id") is None
            or values.get("amount") is None,
            "too_long": isinstance(values.get("merchant"), str)
            and len(values["merchant"]) > 255,
        }
        outcome = next((name for name, failed in checks.items() if failed), "loaded")
        if outcome == "loaded":
            new_columns = {
                name: dtype
                for name, (dtype, _) in fields.items()
                if name not in column_types
            }
            column_types, amounts[key] = column_types | new_columns, values["amount"]
        expected.append(
            plain.select_fields(message, ["msg_partition", "msg_offset"])
            | {KEY_COL: key, "outcome": outcome}
        )
    expected = [row | {"stored_amount": amounts.get(row[KEY_COL])} for row in expected]
    assert_same_rows(data.run(transfers.load_constrained_table), expected)


def test_mirror_database(data):
    actual = data.run(transfers.mirror_database)
    expected = [
        dict.fromkeys(actual[0])
        | row
        | {"table_name": name, "row_key": "/".join(str(row[col]) for col in key_cols)}
        for name, key_cols in transfers.MIRRORED_KEYS.items()
        for row in data[name]
    ]
    assert_same_rows(actual, expected)


def test_mirror_rerun_applies_updates_and_inserts(spark, topics, tmp_path):
    mirror_table = KeyedTable(spark, str(tmp_path / "copy"), ["ID"])
    datetime_literals = "TIMESTAMP '2025-03-30 01:02:03.000004Z', TIMESTAMP_NTZ '1999-01-01 00:00:00.5', DATE '2024-02-29'"
    for values in (
        f"(1L, 'old', {datetime_literals})",
        f"(1L, string(NULL), {datetime_literals}), (2L, 'new', NULL, NULL, NULL)",
    ):
        source_df = spark.sql(f"VALUES {values} AS t(ID, note, at, local, day)")
        source_df.write.parquet(
            str(tmp_path / "source" / "things.parquet"), mode="overwrite"
        )
        moving.mirror_tables(
            FolderDatabase(spark, str(tmp_path / "source")),
            {"things": mirror_table},
            topics,
            "m-",
            str(tmp_path / "read"),
        )
        assert mirror_table.read().dtypes == source_df.dtypes
        assert_same_rows(collect_rows(mirror_table.read()), collect_rows(source_df))


def compute_expected_migration(data) -> list[dict]:
    backlog = (record for _, record, _ in decode_raw_frames(data) if record)
    records = [
        *data["processed_transactions"],
        *backlog,
        *data.run(flow.submissions_into_table),
    ]
    latest_by_key = {
        record[KEY_COL]: plain.select_fields(record, plain.PAYMENT_COLUMNS)
        for record in records
    }
    return [
        row | {"is_fraud": plain.is_flagged(row["amount"])}
        for row in latest_by_key.values()
    ]


def test_migrate_live_table(sample_data):
    actual = sample_data.run(transfers.migrate_live_table)
    assert_same_rows(
        without(actual, "processed_at"), compute_expected_migration(sample_data)
    )
    assert all(row["processed_at"] for row in actual)


def test_migration_keeps_latest_payments_across_small_batches_and_two_runs(
    spark, awkward_data, topics, tmp_path, monkeypatch
):
    monkeypatch.setattr(registry, "PRELOADED_VERSIONS", 1)
    folder = str(tmp_path)
    table = KeyedTable(spark, str(tmp_path / "table"), [KEY_COL])
    backlog = awkward_data["raw_transactions"]
    submissions = awkward_data["submissions"]
    awkward.write(tmp_path, "raw_transactions", backlog[1::2], "part0")
    awkward.write(tmp_path, "raw_transactions", backlog[::2], "part1")
    spark.conf.set(MAX_BATCH_BYTES_KEY, "1")
    try:
        for run_index, new_submissions in enumerate([[], submissions]):
            awkward.write(tmp_path, "submissions", new_submissions, f"part{run_index}")
            streams = (
                stream_table(spark, folder, name)
                for name in ("raw_transactions", "submissions")
            )
            schema_registry = read_registry(spark, str(awkward_data.folder))
            moving.migrate_payments(
                awkward_data.frame("processed_transactions"),
                *streams,
                schema_registry,
                topics,
                table,
                f"{folder}/progress",
            )
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert len(list((tmp_path / "progress/backlog/commits").glob("[0-9]*"))) == 2
    assert_same_rows(
        collect_rows(table.read().select(*plain.PAYMENT_COLUMNS, "is_fraud")),
        compute_expected_migration(awkward_data),
    )
    for name in "raw_transactions", CLEAN_TOPIC:
        assert (
            topics.read(name)
            .groupBy("msg_partition", "msg_offset")
            .count()
            .filter("count > 1")
            .isEmpty()
        )
