"""Test change data capture (CDC) and table replication."""

import json

import pytest
from pyspark.sql.functions import col

from tests import plain
from tests.support import get_rejection_reasons, collect_rows
from tillstream.cli import main
from tillstream.functions.messages import get_header
from tillstream.model import ACTION_HEADER
from tillstream.operators import envelopes
from tillstream.sources.capture import ChangeCapture
from tillstream.sources.dataset import FolderDatabase
from tillstream.sources.jdbc import JdbcTable
from tillstream.sources.tables import KeyedTable
from tillstream.sources.topics import FolderTopics
from tillstream.streaming import loading
from tillstream.streaming.moving import mirror_tables, sync_table

# Column name -> (SQL type, value in case 0, value in case 1). Case 2 is null in every column.
COLUMN_CASES = {
    "money": ("decimal(18,2)", "9999999999999999.99", "-0.10"),
    "tiny share": ("decimal(31,30)", "0", "0.000000000000000000000000000001"),
    "größe": ("float", "0.1", "-3.4E38"),
    "msg_text": ("binary", "X'00FF80'", "repeat('long', 100)"),
    "order date": ("date", "'2024-02-29'", "'1900-01-01'"),
    "field_name": ("smallint", "-32768", "32767"),
    "A.b": ("tinyint", "-128", "127"),
    "fault": ("timestamp_ntz", "'2025-03-30 02:30:00.000001'", "'1999-12-31'"),
    "_note": ("string", "''", "'a \"b\" 😀'"),
}


def make_ledger_df(spark, *case_indexes: int):
    """Build one row per case index from ``COLUMN_CASES``, with sequential ``_id`` values starting at 0."""
    df = spark.createDataFrame(list(enumerate(case_indexes)), "_id long, number int")
    exprs = (
        f"get(array(CAST({a} AS {sql_type}), CAST({b} AS {sql_type})), number)"
        for sql_type, a, b in COLUMN_CASES.values()
    )
    return df.selectExpr("_id", *exprs).toDF("_id", *COLUMN_CASES)


def assert_equal_tables(replica_df, source_df) -> None:
    assert replica_df.dtypes == source_df.dtypes
    assert sorted(map(repr, collect_rows(replica_df))) == sorted(
        map(repr, collect_rows(source_df))
    )


def get_published_actions(topics, topic: str = "ledger") -> list[tuple]:
    published_df = topics.read(topic).select(
        "msg_order.epoch", col("msg_key").cast("string"), get_header(ACTION_HEADER)
    )
    return sorted(
        (epoch, *json.loads(key).values(), action)
        for epoch, key, action in published_df.collect()
    )


@pytest.mark.parametrize("kind", ["parquet", "jdbc"])
def test_replica_matches_source_schema_and_values(
    spark, topics, database, tmp_path, kind
):
    replica = (
        JdbcTable(database, "copy", ["_id"])
        if kind == "jdbc"
        else KeyedTable(spark, f"{tmp_path}/copy", ["_id"])
    )
    for case_indexes in (0, 1, 2, 0), (0, 1, 2, 0), (0, 2, 1):
        sync_table(
            make_ledger_df(spark, *case_indexes),
            replica,
            topics,
            "ledger",
            f"{tmp_path}/progress",
        )
        assert get_rejection_reasons(topics) == {}
        assert_equal_tables(replica.read(), make_ledger_df(spark, *case_indexes))
    inserts = [(0, key, "insert") for key in range(4)]
    assert get_published_actions(topics) == [
        *inserts,
        (1, 1, "update"),
        (1, 2, "update"),
        (1, 3, "delete"),
    ]
    assert all(
        plain.parse_envelope(message["msg_value"])[0]
        for message in collect_rows(topics.read("ledger"))
    )


def test_mirror_command_replicates_jdbc_table(spark, database, tmp_path):
    JdbcTable(database, "ledger", ["_id"]).upsert(make_ledger_df(spark, 0, 1, 2))
    cli_options = f"--topics {tmp_path}/topics --prefix db- --into {tmp_path}/ --checkpoint {tmp_path}/progress"
    main(f"mirror --from-jdbc {database.url} --copy ledger=_id {cli_options}".split())
    assert_equal_tables(
        KeyedTable(spark, f"{tmp_path}/ledger", ["_id"]).read(),
        make_ledger_df(spark, 0, 1, 2),
    )


@pytest.mark.parametrize(
    "step",
    [(FolderTopics, "publish"), (loading, "load_envelopes")],
    ids=lambda step: step[1],
)
def test_mirror_recovers_from_failure_without_loss_or_duplicates(
    spark, topics, tmp_path, monkeypatch, step
):
    def call_then_fail(*args, original=getattr(*step), **kwargs):
        original(*args, **kwargs)
        raise ConnectionError("stopped")

    def run_mirror(*case_indexes: int) -> None:
        make_ledger_df(spark, *case_indexes).write.parquet(
            f"{tmp_path}/source/ledger.parquet", mode="overwrite"
        )
        mirror_tables(
            FolderDatabase(spark, f"{tmp_path}/source"),
            {"ledger": replica},
            topics,
            "",
            f"{tmp_path}/progress",
        )

    replica = KeyedTable(spark, f"{tmp_path}/copy", ["_id"])
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(*step, call_then_fail)
        run_mirror(0, 1)
    run_mirror(1)
    assert_equal_tables(replica.read(), make_ledger_df(spark, 1))
    assert get_published_actions(topics) == [
        (0, 0, "insert"),
        (0, 1, "insert"),
        (1, 0, "update"),
        (1, 1, "delete"),
    ]


def test_capture_handles_swapped_values_reinserted_keys_and_duplicate_keys(
    spark, topics, tmp_path
):
    capture = ChangeCapture(
        spark, topics, "ledger", str(tmp_path / "state"), ["shop", "till"], ranges=1
    )
    unchanged_rows = [
        ("a", 0, float("nan")),
        ("b", 0, None),
        ("c", 0, 1.0),
        ("c", 0, 2.0),
        ("c", 0, 2.0),
    ]
    for rows in (
        [("a", 1, 1.0), ("a", 2, 2.0)],
        [("a", 1, 2.0), ("a", 2, 1.0)],
        [],
        [("a", 1, 2.0)],
    ):
        capture.poll(
            spark.createDataFrame(
                unchanged_rows + rows, "shop string, till int, total double"
            )
        )
    assert [action for action in get_published_actions(topics) if action[0]] == [
        *(
            (epoch, "a", till, action)
            for epoch, action in ((1, "update"), (2, "delete"))
            for till in (1, 2)
        ),
        (3, "a", 1, "insert"),
    ]


def test_value_invalid_for_logical_type_is_rejected_not_truncated(spark):
    def make_envelope(physical_type: str, logical_type: str, value: object) -> str:
        field = {
            "field": "x",
            "type": physical_type,
            "name": f"tillstream.{logical_type}",
        }
        return json.dumps({"schema": {"fields": [field]}, "payload": {"x": value}})

    cases = {
        ("string", "decimal(4,2)"): (
            ["-12.30", "007", "0.100"],
            ["123", "0.001", "1e1", "", 1.5],
        ),
        ("string", "decimal(2,3)"): (["a name that is no type is ignored"], []),
        ("string", "binary"): (["AP8=", ""], ["not base64!"]),
        ("string", "date"): (["2024-02-29"], ["2025-02-29"]),
        ("int32", "tinyint"): ([127], [128, "1"]),
        ("double", "float"): ([0.5, "NaN", "-Infinity"], [1e39]),
    }
    rows = [
        (make_envelope(physical_type, logical_type, x), expected_error)
        for (physical_type, logical_type), valid_and_invalid in cases.items()
        for expected_error, values in zip((None, "bad_field"), valid_and_invalid)
        for x in values
    ]
    decoded_df = envelopes.decode_envelopes(
        spark.createDataFrame(rows, "msg_value string, expected string")
    )
    assert decoded_df.filter("NOT fault <=> expected").collect() == []
