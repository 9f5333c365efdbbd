"""Tests for Parquet and JDBC tables that accept any number of new fields. All payments are synthetic."""

import math
import random

import pytest
from pyspark.sql.types import DoubleType, StructType

from tests.support import (
    DELETE,
    assert_same_rows,
    make_envelope_batch,
    get_rejection_reasons,
    collect_rows,
)
from tillstream.model import KEY_COL
from tillstream.sources.jdbc import JdbcTable
from tillstream.sources.sparse import SparseFields
from tillstream.sources.tables import KeyedTable
from tillstream.streaming.loading import load_envelopes

EDGE_CASE_FIELD_NAMES = [
    "note",
    "Note",
    "note ",
    "größe",
    "größe",
    "a.b",
    "`x`",
    '"',
    "${env:HOME}",
    "%41",
    "_deleted",
    "",
]
EDGE_CASE_FIELD_NAMES += [
    "msg_offset",
    "fault",
    "key_0",
    "text",
    "line\nbreak",
    "n" * 300,
]


@pytest.fixture(params=["parquet", "jdbc"])
def table(request, spark, tmp_path):
    if request.param == "jdbc":
        return JdbcTable(request.getfixturevalue("database"), "wide", [KEY_COL])
    return KeyedTable(spark, str(tmp_path / "table"), [KEY_COL])


def collect_non_null_fields(df) -> dict[str, dict]:
    rows = (
        {name: value for name, value in row.items() if value is not None}
        for row in collect_rows(df)
    )
    return {row.pop(KEY_COL): row for row in rows}


@pytest.mark.parametrize(
    "batches", [["TRUE"], [f"msg_offset = {offset}" for offset in range(3)]]
)
def test_wide_message_does_not_exhaust_columns_for_later_messages(
    spark, topics, tmp_path, batches
):
    table = KeyedTable(spark, str(tmp_path / "table"), [KEY_COL])
    wide_fields = {f"f{i}": i for i in range(200)}
    messages_df = make_envelope_batch(
        spark,
        {KEY_COL: "wide", **wide_fields},
        {KEY_COL: "a", "channel": "web"},
        {KEY_COL: "a", "note": "hi"},
    )
    for batch_filter in batches:
        load_envelopes(messages_df.filter(batch_filter), table, topics)
    assert collect_non_null_fields(table.read()) == {
        "wide": wide_fields,
        "a": {"channel": "web", "note": "hi"},
    }
    assert (
        table.definition().names == [KEY_COL, "channel", "note"]
        and get_rejection_reasons(topics) == {}
    )
    lookup_df = table.read(
        spark.sql(f"SELECT 'wide' AS {KEY_COL}"), fields=["f7", "note", "unheard"]
    )
    assert lookup_df.dtypes == [
        (KEY_COL, "string"),
        ("note", "string"),
        ("f7", "int"),
    ] and lookup_df.collect() == [("wide", None, 7)]


def test_fields_keep_latest_value_regardless_of_name_or_batch_order(
    spark, topics, table
):
    rng, records, expected = random.Random(1), [], {}
    for _ in range(400):
        key, names = rng.choice(["hot", f"k{rng.randrange(20)}"]), rng.sample(
            EDGE_CASE_FIELD_NAMES, rng.randint(1, 3)
        )
        record = {name: rng.choice([None, -0.5, 1e300, rng.random()]) for name in names}
        records.append({KEY_COL: key} | record)
        expected.setdefault(key, {}).update(record)
    for remainder in (1, 0, 1):
        batch_df = make_envelope_batch(spark, *records).filter(
            f"msg_offset % 2 = {remainder}"
        )
        load_envelopes(batch_df, table, topics, fixed_types=StructType(), max_columns=9)
    assert get_rejection_reasons(topics) == {} and 1 < len(table.definition()) <= 9
    assert_same_rows(
        collect_rows(table.read()),
        (
            dict.fromkeys(EDGE_CASE_FIELD_NAMES) | {KEY_COL: k} | row
            for k, row in expected.items()
        ),
    )
    expected_cells = {
        (key, name, value)
        for key, row in expected.items()
        for name, value in row.items()
        if value is not None
    }
    assert sorted(map(tuple, table.cells(DoubleType()).collect())) == sorted(
        expected_cells
    )


def test_sparse_field_keeps_first_type_and_rejected_message_writes_nothing(
    spark, topics, table
):
    records = [
        {"n": 1, "x": math.inf},
        {"n": "one", "y": 1.5},
        {"n": 2.5, "x": 0.0},
        {"z": "long" * 200},
    ]
    messages_df = make_envelope_batch(
        spark, *({KEY_COL: "a"} | record for record in records)
    )
    for batch_filter in "msg_offset < 2", "msg_offset >= 2":
        load_envelopes(messages_df.filter(batch_filter), table, topics, max_columns=1)
    has_length_limit = isinstance(table, JdbcTable)
    assert collect_non_null_fields(table.read()) == {
        "a": records[0] | ({} if has_length_limit else records[3])
    }
    assert get_rejection_reasons(topics) == {
        1: "column_conflict",
        2: "column_conflict",
    } | ({3: "too_long"} if has_length_limit else {})
    with pytest.raises(TypeError, match="sparse"):
        table.upsert(spark.sql(f"SELECT 'a' AS {KEY_COL}, 5 AS n"))


def test_reinserted_key_does_not_inherit_deleted_fields(spark, topics, table):
    initial_records = [{KEY_COL: key, "amount": 1.0, "rare": 1.0} for key in "abc"]
    changes = [
        {KEY_COL: "a", DELETE: True},
        {KEY_COL: "b", "other": 3.0},
        {KEY_COL: "b", DELETE: True},
        {KEY_COL: "b", "new": 2.0},
    ]
    messages_df = make_envelope_batch(spark, *initial_records, *changes)
    for batch_filter in "msg_offset < 3", "msg_offset >= 3", "msg_offset = 0":
        load_envelopes(messages_df.filter(batch_filter), table, topics, max_columns=1)
    assert collect_non_null_fields(table.read()) == {
        "b": {"new": 2.0},
        "c": {"amount": 1.0, "rare": 1.0},
    }


def test_replay_completes_batch_that_failed_between_column_and_sparse_writes(
    spark, topics, tmp_path, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError

    table = KeyedTable(spark, str(tmp_path / "table"), [KEY_COL])
    messages_df = make_envelope_batch(
        spark, *({KEY_COL: f"k{n}", "common": n, f"rare{n}": n} for n in range(20))
    )
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(SparseFields, "write", raise_connection_error)
        load_envelopes(messages_df, table, topics, "batch")
    load_envelopes(messages_df, table, topics, "batch")
    expected = {f"k{n}": {"common": n, f"rare{n}": n} for n in range(20)}
    assert collect_non_null_fields(
        table.read()
    ) == expected and table.definition().names == [KEY_COL, "common"]
    table.replace(table.read(fields=["rare3"]))
    assert table.schema().names == [KEY_COL, "rare3"]
