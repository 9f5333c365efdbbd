"""Test the topic and table audits that parse JSON or Avro against the reference implementations in ``plain``."""

import math
import re
import unicodedata
from collections import Counter
from datetime import timedelta

from tests import plain
from tests.plain import (
    PAYMENT_COLUMNS,
    NON_CARD_COLUMNS,
    TABLE_TYPES,
    arrival,
    position,
)
from tests.support import assert_same_rows, group_rows
from tests.test_flow import decode_raw_frames
from tillstream.plans import delivery, monitors, patterns, quality, upkeep


def get_seen_range(messages: list[dict]) -> dict:
    return {
        "first_seen": min(m["msg_time"] for m in messages),
        "last_seen": max(m["msg_time"] for m in messages),
    }


def get_submissions_with_ids(data) -> list[dict]:
    deduped = {row["submission_id"]: row for row in data["submissions"]}.values()
    with_ids = (
        row
        | {"transaction_id": plain.get_string_field(plain.parse_object(row["payload"]))}
        for row in deduped
    )
    return [row for row in with_ids if row["transaction_id"] is not None]


def compute_expected_timeouts(data) -> list[dict]:
    by_key = group_rows(data["json_transactions"], lambda message: message["msg_key"])
    return [
        plain.select_fields(row, ["submission_id", "transaction_id", "received_at"])
        for row in get_submissions_with_ids(data)
        if not any(
            timedelta(minutes=-2)
            <= message["msg_time"] - row["received_at"]
            <= timedelta(minutes=10)
            for message in by_key.get(row["transaction_id"].encode(), [])
        )
    ]


def compute_expected_reject_rates(data) -> list[dict]:
    rows = []
    for hour, messages in group_rows(
        data["json_transactions"],
        lambda m: m["msg_time"].replace(minute=0, second=0, microsecond=0),
    ).items():
        records = [plain.parse_object(message["msg_value"]) for message in messages]
        unreadable = records.count(None)
        invalid = sum(
            bool(plain.validate_record(r, NON_CARD_COLUMNS)[1])
            for r in records
            if r is not None
        )
        rate = (unreadable + invalid) / len(records)
        counts = {
            "messages": len(records),
            "unreadable": unreadable,
            "invalid": invalid,
        }
        rows.append(
            {
                "hour_start": hour,
                **counts,
                "reject_rate": rate,
                "alarm": len(records) >= 10 and rate > 0.25,
            }
        )
    return rows


def test_stream_delivery_timeouts(data):
    assert_same_rows(
        data.run(monitors.stream_delivery_timeouts), compute_expected_timeouts(data)
    )


def test_stream_reject_rate(data):
    assert_same_rows(
        data.run(monitors.stream_reject_rate), compute_expected_reject_rates(data)
    )


def test_delivery_receipts(data):
    by_key = group_rows(data["json_transactions"], lambda message: message["msg_key"])
    expected = []
    for row in get_submissions_with_ids(data):
        deliveries = by_key.get(row["transaction_id"].encode(), [])
        first_delivery = plain.select_fields(
            min(deliveries, key=arrival, default=None),
            ["topic", "msg_partition", "msg_offset"],
        )
        expected.append(
            plain.select_fields(row, ["submission_id", "transaction_id"])
            | {"delivered": bool(deliveries), "copies": len(deliveries)}
            | first_delivery
        )
    assert_same_rows(data.run(delivery.delivery_receipts), expected)


def test_schema_usage(data):
    schemas = plain.get_raw_topic_schemas(data["schema_versions"])
    subject_versions = sorted(
        (r["schema_version"], r["schema_id"])
        for r in data["schema_versions"]
        if r["subject"] == "raw_transactions-value"
    )
    version_by_id = {schema_id: version for version, schema_id in subject_versions}
    groups = group_rows(
        data["raw_transactions"],
        lambda m: (m["msg_time"].date(), plain.parse_schema_id(m["msg_value"])),
    )
    expected = [
        {
            "day": day,
            "schema_id": schema_id,
            "schema_version": version_by_id.get(schema_id),
            "is_latest": version_by_id.get(schema_id) == subject_versions[-1][0],
            "messages": len(messages),
            "sound": sum(
                plain.decode_frame(m["msg_value"], schemas)[1] is None for m in messages
            ),
        }
        for (day, schema_id), messages in groups.items()
    ]
    assert_same_rows(data.run(delivery.schema_usage), expected)


def test_scoring_latency(data):
    latencies = []
    for message in data["clean_transactions"]:
        fields = plain.parse_envelope(message["msg_value"])[0] or {}
        paid_at, scored_at = (
            value if field_type == "string" else None
            for field_type, value in (
                fields.get(n, (None, None)) for n in ("timestamp", "processed_at")
            )
        )
        paid_at = plain.parse_event_time(paid_at)
        scored_at = plain.parse_event_time(
            (scored_at or "").replace("T", "?").replace(" ", "T") + "Z"
        )
        if paid_at and scored_at:
            latencies.append(
                (scored_at.date(), (scored_at - paid_at) // timedelta(microseconds=1))
            )
    expected = []
    for day, pairs in group_rows(latencies, lambda pair: pair[0]).items():
        values = sorted(latency for _, latency in pairs)
        percentiles = {
            f"p{p}_us": values[math.ceil(p * len(values) / 100) - 1]
            for p in (50, 95, 99)
        }
        expected.append(
            {
                "day": day,
                "messages": len(values),
                "negative": sum(v < 0 for v in values),
                "max_us": values[-1],
            }
            | percentiles
        )
    assert_same_rows(data.run(delivery.scoring_latency), expected)


def test_validation_fault_summary(data):
    deduped = {row["submission_id"]: row for row in data["submissions"]}.values()
    daily_totals = Counter()
    error_counts = Counter()
    sole_error_counts = Counter()
    for row in deduped:
        day, record = row["received_at"].date(), plain.parse_object(row["payload"])
        errors = (
            ["payload:unreadable"]
            if record is None
            else plain.validate_record(record, PAYMENT_COLUMNS)[1]
        )
        daily_totals[day] += 1
        for error in errors:
            error_counts[day, error] += 1
            sole_error_counts[day, error] += len(errors) == 1
    expected = [
        dict(zip(["field_name", "code"], error.split(":")))
        | {
            "day": day,
            "faults": count,
            "sole_faults": sole_error_counts[day, error],
            "rate": count / daily_totals[day],
        }
        for (day, error), count in error_counts.items()
    ]
    assert_same_rows(data.run(quality.validation_fault_summary), expected)


def test_json_member_drift(data):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    objects = [
        (m, record)
        for m in data["json_transactions"]
        if (record := plain.parse_object(m["msg_value"])) is not None
    ]
    occurrences = [
        m | {"use": (member, json_types[type(value)])}
        for m, record in objects
        for member, value in record.items()
    ]
    expected = [
        {
            "member": member,
            "json_type": json_type,
            "declared": member in PAYMENT_COLUMNS,
            "messages": len(group),
            "share": len(group) / len(objects),
        }
        | get_seen_range(group)
        for (member, json_type), group in group_rows(
            occurrences, lambda row: row["use"]
        ).items()
    ]
    assert_same_rows(data.run(quality.json_member_drift), expected)


def test_merchant_spellings(data):
    counts = Counter(
        row["merchant"]
        for row in data["processed_transactions"]
        if row["merchant"] is not None
    )
    groups = group_rows(
        counts,
        lambda name: re.sub(
            "[ \t\r\n]+", " ", unicodedata.normalize("NFC", name).lower()
        ).strip(" "),
    )
    expected = [
        {
            "merchant": name,
            "payments": counts[name],
            "match_key": key,
            "preferred": min(
                names, key=lambda spelling: (-counts[spelling], spelling.encode())
            ),
            "spellings": len(names),
        }
        for key, names in groups.items()
        for name in names
    ]
    assert_same_rows(data.run(quality.merchant_spellings), expected)


def test_reconcile_topic_with_table(data):
    stored = {row["transaction_id"]: row for row in data["processed_transactions"]}
    latest_by_key = {
        values["transaction_id"]: (m, values)
        for m, values in plain.get_loadable_messages(
            data["clean_transactions"], TABLE_TYPES
        )
    }
    expected = []
    for key, (message, values) in latest_by_key.items():
        differing = [
            n
            for n in PAYMENT_COLUMNS
            if key in stored
            and n in values
            and not plain.nan_safe_equal(values[n], stored[key][n])
        ]
        status = "missing" if key not in stored else "stale" if differing else "same"
        expected.append(
            {
                "transaction_id": key,
                "status": status,
                "differing": ",".join(differing) or None,
            }
            | position(message)
        )
    assert_same_rows(data.run(upkeep.reconcile_topic_with_table), expected)


def test_plan_table_evolution(data):
    occurrences = [
        message | {"pair": (name, field_type), "filled": value is not None}
        for message in data["clean_transactions"]
        for name, (field_type, value) in (
            plain.parse_envelope(message["msg_value"])[0] or {}
        ).items()
    ]
    expected = [
        {
            "field_name": name,
            "declared_type": field_type,
            "action": (
                "add"
                if name not in TABLE_TYPES
                else "present" if TABLE_TYPES[name] == field_type else "conflict"
            ),
            "messages": len(group),
            "filled": sum(row["filled"] for row in group),
        }
        | get_seen_range(group)
        for (name, field_type), group in group_rows(
            occurrences, lambda row: row["pair"]
        ).items()
    ]
    assert_same_rows(data.run(upkeep.plan_table_evolution), expected)


def test_stale_alerts(data):
    decoded = [
        (message, record) for message, record, _ in decode_raw_frames(data) if record
    ]
    expected = []
    for transaction_id, history in group_rows(
        decoded, lambda pair: pair[1]["transaction_id"]
    ).items():
        alerts = [pair for pair in history if pair[1]["amount"] > 1000]
        if alerts and alerts[-1] is not history[-1]:
            (alert_message, alert_record), (latest_message, latest_record) = (
                alerts[-1],
                history[-1],
            )
            expected.append(
                {
                    "transaction_id": transaction_id,
                    "alerted_amount": alert_record["amount"],
                    "alerted_at": alert_message["msg_time"],
                    "current_amount": latest_record["amount"],
                    "corrected_at": latest_message["msg_time"],
                }
            )
    assert_same_rows(data.run(upkeep.stale_alerts), expected)


def test_rule_scorecard(data):
    amounts = {
        row["transaction_id"]: row["amount"] for row in data["processed_transactions"]
    }
    labels = {
        row["transaction_id"]: row["confirmed_fraud"] for row in data["fraud_labels"]
    }
    labeled_ids = {key for key in amounts if labels.get(key) is not None}
    fraud_ids = {key for key in labeled_ids if labels[key]}
    hits_by_rule = {
        rule: {
            key
            for key, amount in amounts.items()
            if plain.is_finite(amount) and amount > threshold
        }
        for rule, threshold in (("alert", 1000), ("flag", 10000))
    }
    for query_name in (
        "amount_outliers",
        "location_hops",
        "double_charges",
        "card_testing",
    ):
        hits_by_rule[query_name.removesuffix("s")] = {
            row["transaction_id"] for row in data.expected(query_name)
        }
    expected = [
        {
            "rule": rule,
            "hits": len(hit_ids),
            "frauds": len(hit_ids & fraud_ids),
            "sole_frauds": len(
                (hit_ids & fraud_ids).difference(
                    *(ids for name, ids in hits_by_rule.items() if name != rule)
                )
            ),
            "hit_precision": (
                len(hit_ids & fraud_ids) / len(hit_ids & labeled_ids)
                if hit_ids & labeled_ids
                else None
            ),
            "hit_recall": len(hit_ids & fraud_ids) / len(fraud_ids),
        }
        for rule, hit_ids in hits_by_rule.items()
    ]
    assert_same_rows(data.run(patterns.rule_scorecard), expected)
