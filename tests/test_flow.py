"""Tests for the payment pipeline stages against the row-by-row reference implementation in ``plain``."""

import json
import uuid
from datetime import datetime, timedelta, timezone

from tests import plain
from tests.plain import (
    LOADED_TYPES,
    PAYMENT_COLUMNS,
    NON_CARD_COLUMNS,
    arrival,
    is_flagged,
    select_fields,
    position,
)
from tests.support import assert_same_rows, without
from tillstream.plans import flow

DECODED_COLUMNS = [*PAYMENT_COLUMNS, "channel", "installments"]


def decode_raw_frames(data) -> list[tuple[dict, dict | None, str | None]]:
    schemas = plain.get_raw_topic_schemas(data["schema_versions"])
    return [
        (m, *plain.decode_frame(m["msg_value"], schemas))
        for m in sorted(data["raw_transactions"], key=arrival)
    ]


def score_record(record: dict | None, columns: list[str]) -> dict:
    return select_fields(record, columns) | {
        "is_fraud": is_flagged(record["amount"]) if record else None
    }


def assert_recently_processed(rows: list[dict]) -> None:
    for processed_at in {row["processed_at"] for row in rows}:
        assert abs(
            datetime.fromisoformat(processed_at + "Z") - datetime.now(timezone.utc)
        ) < timedelta(hours=1)


def test_ingest_submissions(data):
    schema_id, fields = next(
        iter(plain.get_raw_topic_schemas(data["schema_versions"]).items())
    )
    expected = []
    for submission in data["submissions"]:
        record = plain.parse_object(submission["payload"])
        typed_record, errors = (
            ({}, ["unreadable"])
            if record is None
            else plain.validate_record(record, PAYMENT_COLUMNS)
        )
        expected.append(
            {
                "submission_id": submission["submission_id"],
                "topic": "validation_errors" if errors else "raw_transactions",
                "transaction_id": plain.get_string_field(record),
                "frame_hex": (
                    None
                    if errors
                    else plain.encode_frame(typed_record, schema_id, fields)
                    .hex()
                    .upper()
                ),
                "errors": ",".join(errors) or None,
            }
        )
    actual = data.run(flow.ingest_submissions)
    assert_same_rows(without(actual, "msg_key"), expected)
    for row in actual:
        assert row["msg_key"] == row["transaction_id"] or (
            row["transaction_id"] is None and uuid.UUID(row["msg_key"])
        )


def test_score_raw_stream(data):
    expected = [
        position(message)
        | score_record(record, DECODED_COLUMNS)
        | {
            "topic": "dlq_processing_errors" if reason else "clean_transactions",
            "reason": reason,
        }
        for message, record, reason in decode_raw_frames(data)
    ]
    actual = data.run(flow.score_raw_stream)
    assert_same_rows(without(actual, "processed_at"), expected)
    assert_recently_processed([row for row in actual if row["reason"] is None])


def test_resume_from_commits(data):
    scoring_commits = [
        c
        for c in data["reader_offsets"]
        if (c["reader"], c["topic"]) == ("scoring", "raw_transactions")
    ]
    start_offsets = {
        c["msg_partition"]: c["next_offset"]
        for c in sorted(
            scoring_commits, key=lambda c: (c["committed_at"], c["next_offset"])
        )
    }
    expected = [
        position(message) | score_record(record, ["transaction_id", "amount"])
        for message, record, _ in decode_raw_frames(data)
        if message["msg_offset"]
        >= start_offsets.get(message["msg_partition"], message["msg_offset"])
    ]
    assert_same_rows(data.run(flow.resume_from_commits), expected)


def test_alert_json_stream(data):
    expected = []
    for message in data["json_transactions"]:
        record, parse_error = plain.parse(message["msg_value"])
        typed_record, errors = (
            plain.validate_record(record, NON_CARD_COLUMNS)
            if isinstance(record, dict)
            else ({}, [parse_error or "not_an_object"])
        )
        raw_id = record.get("transaction_id") if isinstance(record, dict) else None
        key = (
            raw_id
            if isinstance(raw_id, str)
            else (
                "UNKNOWN_KEY"
                if raw_id is None
                else json.dumps(raw_id, separators=(",", ":"))
            )
        )
        if errors or typed_record["amount"] > 1000:
            topic = "dlq_application_errors" if errors else "fraud_alerts_topic"
            routing_fields = {
                "topic": topic,
                "msg_key": key,
                "errors": ",".join(errors) or None,
            }
            expected.append(
                position(message)
                | routing_fields
                | select_fields(None if errors else typed_record, NON_CARD_COLUMNS)
            )
    assert_same_rows(data.run(flow.alert_json_stream), expected)


def compute_expected_table(
    existing_rows: list[dict], messages: list[dict]
) -> list[dict]:
    table = {row["transaction_id"]: row for row in existing_rows}
    for _, values in plain.get_loadable_messages(messages, LOADED_TYPES):
        table[values["transaction_id"]] = (
            table.get(values["transaction_id"], {}) | values
        )
    return [select_fields(row, LOADED_TYPES) for row in table.values()]


def test_load_clean_stream(data):
    expected = compute_expected_table(
        data["processed_transactions"], data["clean_transactions"]
    )
    assert_same_rows(data.run(flow.load_clean_stream), expected)


def test_score_raw_into_table(data):
    table = {
        row["transaction_id"]: select_fields(row, [*DECODED_COLUMNS, "is_fraud"])
        for row in data["processed_transactions"]
    }
    table |= {
        record["transaction_id"]: score_record(record, DECODED_COLUMNS)
        for _, record, _ in decode_raw_frames(data)
        if record
    }
    actual = data.run(flow.score_raw_into_table)
    assert_same_rows(without(actual, "processed_at"), table.values())
    assert_recently_processed([row for row in actual if row["is_fraud"] is not None])


def test_submissions_into_table(data):
    table = {}
    for submission in sorted(data["submissions"], key=lambda row: row["submission_id"]):
        typed_record, errors = plain.validate_record(
            plain.parse_object(submission["payload"]) or {}, PAYMENT_COLUMNS
        )
        if not errors:
            table[typed_record["transaction_id"]] = score_record(
                typed_record, PAYMENT_COLUMNS
            )
    actual = data.run(flow.submissions_into_table)
    assert_same_rows(without(actual, "processed_at"), table.values())
    assert_recently_processed(actual)


def test_alert_raw_into_table(data):
    alerts = {
        r["transaction_id"]: select_fields(r, NON_CARD_COLUMNS)
        for _, r, _ in decode_raw_frames(data)
        if r and r["amount"] > 1000
    }
    assert_same_rows(data.run(flow.alert_raw_into_table), alerts.values())


def test_append_topic_to_table(data):
    expected = [
        select_fields(record, DECODED_COLUMNS)
        for _, record, _ in decode_raw_frames(data)
        if record
    ]
    assert_same_rows(data.run(flow.append_topic_to_table), expected)


def test_inspect_dead_letters(data):
    expected = []
    for dead_letter in data["dead_letters"]:
        if dead_letter["topic"] == "dlq_application_errors":
            payload = plain.parse_object(dead_letter["msg_value"]) or {}
            reason = payload.get("failure_reason")
            expected_fields = {
                "dead_key": (
                    plain.decode_utf8(dead_letter["msg_key"])
                    if dead_letter["msg_key"]
                    else "NO_KEY"
                ),
                "reason": (
                    reason
                    if reason is None or isinstance(reason, str)
                    else json.dumps(reason, separators=(",", ":"))
                ),
                "original_payload": payload.get("original_payload"),
                "transaction_id": plain.get_string_field(plain.carried(dead_letter)),
            }
            expected.append(position(dead_letter) | expected_fields)
    actual = data.run(flow.inspect_dead_letters)
    assert "null" not in {row["original_payload"] for row in actual}
    for row in actual:
        row["original_payload"] = plain.parse(row["original_payload"])[0]
    assert sorted(actual, key=arrival) == sorted(expected, key=arrival)


def test_sink_rejects(data):
    expected = []
    for message in data["clean_transactions"]:
        value = message["msg_value"]
        if reason := plain.parse_envelope(value, LOADED_TYPES)[1]:
            stage = (
                "convert"
                if reason in ("not_json", "not_envelope", "bad_field")
                else "write"
            )
            expected.append(
                position(message)
                | {
                    "reason": reason,
                    "stage": stage,
                    "value_bytes": None if value is None else len(value),
                }
            )
    assert_same_rows(data.run(flow.sink_rejects), expected)


def test_decode_unframed(data):
    fields = next(iter(plain.get_raw_topic_schemas(data["schema_versions"]).values()))
    expected = []
    for message in data["raw_transactions"]:
        value = message["msg_value"]
        record, trailing_bytes = (
            plain.decode_body(value, fields) if value and value[0] else None
        ) or (None, None)
        if trailing_bytes == 0:
            expected.append(position(message) | score_record(record, PAYMENT_COLUMNS))
    assert expected
    assert_same_rows(data.run(flow.decode_unframed), expected)
