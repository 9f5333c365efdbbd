"""Tests for reading, repairing, retrying and redacting dead letters."""

import re

from tests import plain
from tests.plain import (
    PAYMENT_COLUMNS,
    NON_CARD_COLUMNS,
    TABLE_TYPES,
    select_fields,
    position,
)
from tests.support import assert_same_rows, group_rows, collect_rows, without
from tillstream.plans import letters
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import FolderTopics

STAGE_BY_TOPIC = {
    "validation_errors": "validation",
    "dlq_processing_errors": "decode",
    "dlq_application_errors": "application",
    "dlq_database_errors": "sink",
}


def place(message: dict) -> dict:
    return position(message) | {"topic": message["topic"]}


def get_reported_reason(message: dict) -> str | None:
    body = plain.parse_object(message["msg_value"]) or {}
    stage = STAGE_BY_TOPIC.get(message["topic"])
    if stage == "validation" and isinstance(body.get("error_details"), list):
        codes = [
            plain.get_string_field(d, "type")
            for d in body["error_details"]
            if isinstance(d, dict)
        ]
        return ",".join(code for code in codes if code is not None) or None
    if stage == "application":
        return plain.get_string_field(body, "failure_reason")
    errors = [
        h["value"]
        for h in message["headers"] or []
        if h and h["key"] == "__connect.errors.exception.message"
    ]
    return plain.decode_utf8(errors[-1]) if stage == "sink" and errors else None


def test_unify_dead_letters(data):
    expected = [
        place(message)
        | {
            "stage": STAGE_BY_TOPIC.get(message["topic"]),
            "transaction_id": plain.get_string_field(plain.carried(message)),
            "reason": get_reported_reason(message),
            "rejected_at": message["msg_time"],
        }
        for message in data["dead_letters"]
    ]
    assert_same_rows(data.run(letters.unify_dead_letters), expected)


def test_replay_dead_letters(data):
    expected = []
    for message in data["dead_letters"]:
        required_columns = {
            "validation_errors": PAYMENT_COLUMNS,
            "dlq_application_errors": NON_CARD_COLUMNS,
        }.get(message["topic"])
        if not required_columns:
            continue
        record = plain.carried(message)
        repaired = {
            k: str(v) if type(v) is int and k != "amount" else v
            for k, v in (record or {}).items()
        }
        if isinstance(repaired.get("amount"), str):
            repaired["amount"] = re.sub("[$,]", "", repaired["amount"])
        validated, errors = plain.validate_record(repaired, required_columns)
        outcome = (
            "unreadable"
            if record is None
            else "still_invalid" if errors else "replayed"
        )
        expected.append(
            place(message)
            | {"outcome": outcome}
            | select_fields(None if errors else validated, NON_CARD_COLUMNS)
        )
    assert_same_rows(data.run(letters.replay_dead_letters), expected)


def test_replay_is_idempotent_and_preserves_unreplayed_dead_letters(
    spark, awkward_data, tmp_path
):
    topics = FolderTopics(spark, str(tmp_path))
    for _ in range(2):
        outcomes = collect_rows(
            letters.replay(awkward_data.frame("dead_letters"), topics)
        )
    replayed = [row for row in outcomes if row["outcome"] == "replayed"]
    published = collect_rows(topics.read(letters.REPLAY_TOPIC))
    assert_same_rows(
        (
            select_fields(plain.parse_object(m["msg_value"]), NON_CARD_COLUMNS)
            for m in published
        ),
        (select_fields(row, NON_CARD_COLUMNS) for row in replayed),
    )
    assert all(
        m["msg_key"].decode() == plain.parse_object(m["msg_value"])["transaction_id"]
        for m in published
    )

    unreplayed_positions = [
        place(row) for row in outcomes if row["outcome"] != "replayed"
    ]
    remaining = collect_rows(topics.read("validation_errors", "dlq_application_errors"))
    expected = (
        message
        for message in awkward_data["dead_letters"]
        if place(message) in unreplayed_positions
    )
    assert_same_rows(without(remaining, "msg_order"), expected)


def test_retry_sink_rejects(data):
    stored_ids = {row["transaction_id"] for row in data["processed_transactions"]}
    rejects = [
        message
        for message in data["dead_letters"]
        if message["topic"] == "dlq_database_errors"
    ]
    loadable_by_id = group_rows(
        (values for _, values in plain.get_loadable_messages(rejects, TABLE_TYPES)),
        lambda v: v["transaction_id"],
    )
    expected = [
        select_fields(versions[-1], PAYMENT_COLUMNS)
        | {
            "letters": len(versions),
            "action": "skipped" if key in stored_ids else "inserted",
        }
        for key, versions in loadable_by_id.items()
    ]
    assert_same_rows(data.run(letters.retry_sink_rejects), expected)


def test_retry_is_insert_only_and_idempotent(spark, awkward_data, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["transaction_id"])
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    table.replace(awkward_data.frame("processed_transactions"))
    first_run, second_run = (
        collect_rows(
            letters.retry_rejected_inserts(
                awkward_data.frame("dead_letters"), table, topics
            )
        )
        for _ in range(2)
    )
    inserted = [
        select_fields(row, PAYMENT_COLUMNS)
        for row in first_run
        if row["action"] == "inserted"
    ]
    assert_same_rows(
        collect_rows(table.read()), awkward_data["processed_transactions"] + inserted
    )
    assert inserted and {row["action"] for row in second_run} == {"skipped"}
    rejects = [
        message
        for message in awkward_data["dead_letters"]
        if message["topic"] == "dlq_database_errors"
    ]
    assert topics.read("dlq_database_errors").count() == len(rejects) - sum(
        row["letters"] for row in first_run
    )


def test_unresolved_dead_letters(data):
    stored_ids = {row["transaction_id"] for row in data["processed_transactions"]}
    expected = []
    for key, messages in group_rows(
        data["dead_letters"],
        lambda message: plain.get_string_field(plain.carried(message)),
    ).items():
        if key is not None and key not in stored_ids:
            amounts = [
                float(a)
                for message in messages
                if type(a := plain.carried(message).get("amount")) in (int, float)
            ]
            expected.append(
                {
                    "transaction_id": key,
                    "letters": len(messages),
                    "topics": ",".join(
                        sorted({message["topic"] for message in messages})
                    ),
                    "first_rejected": min(message["msg_time"] for message in messages),
                    "last_rejected": max(message["msg_time"] for message in messages),
                    "max_amount": max(amounts, default=None),
                    "would_alert": max(amounts, default=0) > 1000,
                }
            )
    assert_same_rows(data.run(letters.unresolved_dead_letters), expected)


def test_redact_dead_letters(data):
    expected = []
    for message in data["dead_letters"]:
        text = plain.decode_utf8(message["msg_value"])
        card_count = 0
        for match in re.finditer(r"[0-9](?:[ -]?[0-9])*", text or ""):
            digits = re.sub("[ -]", "", match[0])
            if 13 <= len(digits) <= 19 and plain.passes_luhn(digits):
                text = (
                    text[: match.start()]
                    + re.sub("[0-9]", "*", match[0], count=len(digits) - 4)
                    + text[match.end() :]
                )
                card_count += 1
        expected.append(place(message) | {"redacted": text, "cards_found": card_count})
    assert_same_rows(data.run(letters.redact_dead_letters), expected)


def test_causes_have_low_cardinality_and_cover_all_dead_letters(data):
    causes = data.run(letters.dead_letter_causes)
    assert 3 <= len(causes) <= 13
    assert sum(row["letters"] for row in causes) == len(data["dead_letters"])
    assert abs(sum(row["share"] for row in causes) - 1) < 1e-9


def test_causes_ignore_stage_and_normalize_numbers(awkward_data):
    reasons = [
        get_reported_reason(message) or "" for message in awkward_data["dead_letters"]
    ]
    causes = {row["cause"]: row for row in awkward_data.run(letters.dead_letter_causes)}
    assert causes["float_type"]["letters"] == sum(
        "float_type" in reason for reason in reasons
    )
    assert causes["no answer after <n> ms"]["letters"] == sum(
        reason.startswith("No answer") for reason in reasons
    )
    assert causes["no answer after <n> ms"]["example"] in reasons
