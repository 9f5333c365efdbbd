"""Tests for user data erasure against a plain Python reference that scans every record."""

from tests import plain
from tests.support import Dataset, assert_same_rows
from tillstream.cli import main
from tillstream.plans import erasure


def get_all_records(data) -> list[tuple[str, str, dict, dict | None]]:
    """Return (table name, row key, raw row, decoded record) for every row."""
    schemas = plain.get_raw_topic_schemas(data["schema_versions"])
    decoders = {
        "processed_transactions": lambda row: row,
        "transaction_log": lambda row: row,
        "submissions": lambda row: plain.parse_object(row["payload"]),
        "raw_transactions": lambda row: plain.decode_frame(row["msg_value"], schemas)[
            0
        ],
        "json_transactions": lambda row: plain.parse_object(row["msg_value"]),
        "clean_transactions": lambda row: plain.carried(
            row | {"topic": "dlq_database_errors"}
        ),
        "dead_letters": plain.carried,
    }

    def get_row_key(row: dict) -> str:
        return (
            "{topic}/{msg_partition}/{msg_offset}".format(**row)
            if "topic" in row
            else str(next(iter(row.values())))
        )

    return [
        (table, get_row_key(row), row, decode(row))
        for table, decode in decoders.items()
        for row in data[table]
    ]


def get_normalized_user_id(record: dict | None) -> bytes:
    return (plain.get_string_field(record, "user_id") or "").strip(" ").encode().lower()


def compute_expected_removals(data, user_ids: set[bytes]) -> dict[tuple[str, str], str]:
    def get_link_keys(record: dict | None) -> set[tuple]:
        fields = (
            (name, plain.get_string_field(record, name))
            for name in ("transaction_id", "credit_card_num")
        )
        return {(name, value) for name, value in fields if value}

    rows, user_ids, removals = get_all_records(data), user_ids - {b""}, {}
    user_link_keys = {
        link_key
        for *_, record in rows
        if get_normalized_user_id(record) in user_ids
        for link_key in get_link_keys(record)
    }
    for table, key, row, record in rows:
        row_link_keys = get_link_keys(record) | get_link_keys(
            {"transaction_id": plain.decode_utf8(row.get("msg_key"))}
        )
        if get_normalized_user_id(record) in user_ids or (
            not get_normalized_user_id(record) and row_link_keys & user_link_keys
        ):
            removals[table, key] = (
                "user" if get_normalized_user_id(record) else "linked"
            )
    return removals


def test_erase_user_data(data):
    fraud_ids = {
        label["transaction_id"]
        for label in data["fraud_labels"]
        if label["confirmed_fraud"]
    }
    expected = compute_expected_removals(
        data,
        {
            get_normalized_user_id(row)
            for row in data["processed_transactions"]
            if row["transaction_id"] in fraud_ids
        },
    )
    assert set(expected.values()) == {"user", "linked"}
    expected_rows = (
        {"table_name": table, "row_key": key, "reason": reason}
        for (table, key), reason in expected.items()
    )
    assert_same_rows(data.run(erasure.erase_user_data), expected_rows)


def test_output_tables_omit_erased_rows_and_preserve_other_rows(
    spark, awkward_data, tmp_path
):
    (tmp_path / "users.txt").write_text(" u-1\n\nU-7\nnobody")
    arguments = [
        "--dataset",
        awkward_data.folder,
        "--users",
        tmp_path / "users.txt",
        "--output",
        tmp_path / "erased",
    ]
    for _ in range(2):
        main(["erase", *map(str, arguments)])
    output = Dataset(spark, tmp_path / "erased")
    removals = compute_expected_removals(awkward_data, {b"u-1", b"u-7"})
    assert {
        (row["table_name"], row["row_key"]): row["reason"]
        for row in output[erasure.REMOVED_ROWS]
    } == removals
    for table in {table for table, _ in removals}:
        retained_rows = [
            row
            for name, key, row, _ in get_all_records(awkward_data)
            if name == table and (name, key) not in removals
        ]
        assert_same_rows(output[table], retained_rows)
