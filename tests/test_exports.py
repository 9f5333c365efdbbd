"""Tests for exports, republishing, the masked extract, archiving and synthetic load-test data."""

import math
import re
import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, explode, lit, timestamp_seconds, when

from tests import plain
from tests.plain import PAYMENT_COLUMNS, NON_CARD_COLUMNS, select_fields
from tests.support import assert_same_rows, group_rows, collect_rows, without
from tests.test_plans import get_query_plan
from tillstream.functions.messages import get_header
from tillstream.plans import exports
from tillstream.sources import dataset
from tillstream.sources.exports import Cursor, IncrementalExport
from tillstream.sources.files import StoragePath
from tillstream.sources.synthetic import generate_transactions
from tillstream.sources.topics import FolderTopics


def test_export_tables_to_topics(data):
    messages_by_topic = group_rows(
        data.run(exports.export_tables_to_topics), lambda message: message["topic"]
    )
    assert set(messages_by_topic) == {
        f"test-sqlite-jdbc-{table}" for table in exports.DATABASE_TABLES
    }
    for table in exports.DATABASE_TABLES:
        rows_by_key = {str(next(iter(row.values()))): row for row in data[table]}
        table_messages = messages_by_topic[f"test-sqlite-jdbc-{table}"]
        assert sorted(message["row_key"] for message in table_messages) == sorted(
            rows_by_key
        )
        for message in table_messages:
            payload, row = (
                plain.parse_object(message["msg_value"]),
                rows_by_key[message["row_key"]],
            )
            assert message["members"] == len(payload)
            assert set(payload) == {
                name for name, value in row.items() if value is not None
            }
            for name, value in payload.items():
                convert = {datetime: datetime.fromisoformat, float: float}.get(
                    type(row[name]), lambda x: x
                )
                assert plain.nan_safe_equal(convert(value), row[name])


def test_republish_as_frames(data):
    schema_id, fields = list(
        plain.get_raw_topic_schemas(data["schema_versions"]).items()
    )[-1]
    expected = []
    for row in data["processed_transactions"]:
        null_fields = (
            ",".join(name for name in PAYMENT_COLUMNS if row[name] is None) or None
        )
        frame_hex = (
            None
            if null_fields
            else plain.encode_frame(row, schema_id, fields).hex().upper()
        )
        expected.append(
            {
                "transaction_id": row["transaction_id"],
                "frame_hex": frame_hex,
                "null_fields": null_fields,
            }
        )
    assert_same_rows(data.run(exports.republish_as_frames), expected)


def test_republish_as_envelopes(data):
    messages = data.run(exports.republish_as_envelopes)
    decoded_rows = []
    expected_fields = [
        *plain.TABLE_TYPES.items(),
        ("is_fraud", "boolean"),
        ("processed_at", "string"),
    ]
    for message in messages:
        fields = plain.parse_envelope(message["msg_value"].encode())[0]
        envelope, values = plain.parse_object(message["msg_value"]), {
            name: value for name, (_, value) in fields.items()
        }
        assert envelope["schema"] == {
            "type": "struct",
            "name": "record",
            "optional": False,
            "fields": [
                {"type": type_name, "optional": True, "field": name}
                for name, type_name in expected_fields
            ],
        }
        assert (
            message["payload_fields"].split(",")
            == list(envelope["payload"])
            == [n for n in values if values[n] is not None]
        )
        assert (message["msg_key"], message["is_fraud"]) == (
            values["transaction_id"],
            values["is_fraud"],
        )
        decoded_rows.append(values)
    expected = (
        row | {"is_fraud": plain.is_flagged(row["amount"])}
        for row in data["processed_transactions"]
    )
    assert_same_rows(without(decoded_rows, "processed_at"), expected)


def test_masked_extract(data):
    cards = {
        r["transaction_id"]: re.sub("[ -]", "", r["credit_card_num"] or "")
        for r in data["processed_transactions"]
    }
    # Dummy secret, for testing only.
    extract = data.run(
        lambda spark, dataset_dir: exports.masked_extract(
            spark, dataset_dir, "test secret"
        )
    )
    last_four = {
        key: card[-4:] if re.fullmatch("[0-9]{12,}", card) else None
        for key, card in cards.items()
    }
    expected = (
        select_fields(row, NON_CARD_COLUMNS)
        | {"card_last4": last_four[row["transaction_id"]]}
        for row in data["processed_transactions"]
    )
    assert_same_rows(without(extract, "card_token"), expected)
    pairs = {(cards[row["transaction_id"]], row["card_token"]) for row in extract}
    assert (
        len(pairs)
        == len({card for card, _ in pairs})
        == len({token for _, token in pairs})
    )
    assert all(
        token is None if not card else card not in token for card, token in pairs
    )


def test_secret_is_required_and_not_exposed_in_query_plan(awkward_data, monkeypatch):
    monkeypatch.delenv(exports.TOKEN_SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret"):
        awkward_data.run(exports.masked_extract)
    plan = get_query_plan(
        exports.mask_card_numbers(
            awkward_data.frame("processed_transactions"), "made up"
        ),
        "extended",
    )
    assert "363636" not in plan and "5C5C5C" not in plan.upper()


def test_tokens_are_deterministic_and_differ_between_secrets(awkward_data):
    def get_tokens(secret: str) -> set:
        masked_df = exports.mask_card_numbers(
            awkward_data.frame("processed_transactions"), secret
        )
        return {row["card_token"] for row in collect_rows(masked_df)} - {None}

    # Dummy secrets, for testing only.
    assert get_tokens("one") == get_tokens("one")
    assert not get_tokens("one") & get_tokens("another")


def test_incremental_archive_runs_store_each_message_once(
    spark, awkward_data, tmp_path
):
    messages_df = dataset.read_all_messages(spark, str(awkward_data.folder))
    archive_path = StoragePath(spark, str(tmp_path))
    for batch_df in (
        messages_df.filter("msg_offset % 3 = 0"),
        messages_df,
        messages_df,
    ):
        archived_df = exports.archive(batch_df, archive_path)
    assert_same_rows(collect_rows(archived_df.drop("day")), collect_rows(messages_df))
    assert (tmp_path / "topic=raw_transactions" / "day=2025-03-01").is_dir()


def test_synthesize_transactions(sample_data):
    rows = sample_data.run(exports.synthesize_transactions)
    count = len(sample_data["processed_transactions"])
    assert sorted(row["serial"] for row in rows) == list(range(count))
    assert len({row["transaction_id"] for row in rows}) == count
    for row in rows:
        parsed = uuid.UUID(row["transaction_id"])
        assert (str(parsed), parsed.version) == (row["transaction_id"], 4)
        assert re.fullmatch(
            "[0-9]{12,19}", row["credit_card_num"]
        ) and plain.passes_luhn(row["credit_card_num"])
        assert re.fullmatch("U-[1-9][0-9]{3}", row["user_id"])
        assert 5 <= row["amount"] <= 1000 and round(row["amount"], 2) == row["amount"]
        assert row["merchant"] and row["location"]
        assert row["timestamp"].endswith("+00:00") and plain.parse_event_time(
            row["timestamp"]
        )
    for buckets in (
        [(int(r["user_id"][2:]) - 1000) // 900 for r in rows],
        [min((r["amount"] - 5) // 99.5, 9) for r in rows],
    ):
        assert all(
            abs(Counter(buckets)[bucket] - count / 10) <= 5 * math.sqrt(count / 10)
            for bucket in range(10)
        )


def test_synthetic_row_depends_only_on_serial_and_seed(spark):
    small, large, reseeded = (
        collect_rows(generate_transactions(spark, num_rows, seed))
        for num_rows, seed in ((5, 1), (50, 1), (5, 2))
    )
    assert small == large[:5] != reseeded


class FailingTopics(FolderTopics):
    """Simulate a crash after a successful publish, before the caller can record its progress."""

    def publish(self, messages, delivery=None):
        super().publish(messages, delivery)
        raise ConnectionError("stopped")


def test_export_is_exactly_once_after_crash_before_watermark_commit(spark, tmp_path):
    def poll(topics_cls: type, num_rows: int) -> None:
        topics = topics_cls(spark, str(tmp_path / "topics"))
        IncrementalExport(
            spark, topics, "rows", str(tmp_path / "marks"), Cursor("id")
        ).poll(spark.range(num_rows))

    poll(FolderTopics, 0)
    with pytest.raises(ConnectionError):
        poll(FailingTopics, 5)
    poll(FolderTopics, 8)
    poll(FolderTopics, 8)
    published = collect_rows(
        FolderTopics(spark, str(tmp_path / "topics")).read("rows").orderBy("msg_offset")
    )
    assert sorted(int(message["msg_key"]) for message in published) == list(range(8))


def test_only_updated_rows_are_republished(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    export = IncrementalExport(
        spark,
        topics,
        "rows",
        str(tmp_path / "marks"),
        Cursor("id", ["edited", "added"]),
    )
    source_df = spark.range(4).withColumns(
        {"added": timestamp_seconds(lit(10)), "edited": lit(None).cast("timestamp")}
    )
    export.start_at([10_000_000, None])
    export.poll(source_df)
    export.poll(source_df)
    export.poll(
        source_df.withColumn("edited", when(col("id") == 1, timestamp_seconds(lit(20))))
    )
    assert sorted(
        int(message["msg_key"]) for message in collect_rows(topics.read("rows"))
    ) == [0, 1, 1, 2, 3]
    assert export.mark() == [20_000_000, 1]


def test_late_row_below_watermark_is_published_once_within_allowed_lateness(
    spark, topics, tmp_path
):
    def poll(poll_index: int, topics_cls: type = FolderTopics) -> None:
        publisher = topics_cls(spark, topics.root)
        export = IncrementalExport(
            spark,
            publisher,
            "rows",
            str(tmp_path / "marks"),
            Cursor("id"),
            late_polls=2,
        )
        visible_ids = [
            row_id for ids in ids_by_poll[: poll_index + 1] for row_id in ids
        ]
        export.poll(
            spark.range(1).select(explode(lit(visible_ids)).alias("id")),
            {"poll": lit(poll_index)},
        )
        assert export.mark() == [max(visible_ids)]

    ids_by_poll = [[-70, 1, 63, 2**40], [-1, 2, 2**41], [64], [3, 2**40 + 1], []]
    poll(0)
    with pytest.raises(ConnectionError):
        poll(1, FailingTopics)
    for poll_index in 2, 3, 4:
        poll(poll_index)
    published_df = topics.read("rows").select(
        get_header("poll").cast("int"), col("msg_key").cast("string").cast("long")
    )
    expected = [
        (poll_index, row_id)
        for poll_index, ids in enumerate(ids_by_poll)
        for row_id in ids
        if row_id != 3
    ]
    assert (
        sorted(map(tuple, published_df.collect())) == expected
    ), "3 came after its gap had closed"
