"""Tests for keyed and append-only tables, on Parquet and in an embedded database, and their maintenance jobs."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import plain
from tests.support import assert_same_rows, collect_rows, without
from tests.test_flow import compute_expected_table
from tillstream.model import LOADED_SCHEMA, conform_to_schema
from tillstream.plans import upkeep
from tillstream.sources.exports import Cursor, IncrementalExport, export_database
from tillstream.sources.jdbc import JdbcDatabase, JdbcTable
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.sources.topics import FolderTopics
from tillstream.streaming.loading import load_envelopes


@pytest.fixture
def database(spark):
    """Create an in-memory Derby database. Derby ships with Spark, runs in-process and opens no port."""
    return JdbcDatabase(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        connections=2,
        text_type="VARCHAR(32672)",
    )


@pytest.fixture
def parquet_table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["k"])


@pytest.fixture(params=["parquet", "jdbc"])
def table(request):
    if request.param == "jdbc":
        return JdbcTable(request.getfixturevalue("database"), "table", ["k"])
    return request.getfixturevalue("parquet_table")


def rows(spark, columns: str, *values: str):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(values)} AS t({columns})")


def read_sorted_rows(table) -> list[tuple]:
    return sorted(tuple(row) for row in table.read().collect())


def test_upsert_creates_table_adds_columns_and_updates_rows(spark, table):
    table.upsert(
        rows(
            spark, "k, a, at", "('x', 'old', 1)", "('x', 'new', 2)", "('y', 'kept', 1)"
        ),
        order=["at"],
    )
    assert read_sorted_rows(table) == [("x", "new"), ("y", "kept")]
    updates_df = rows(
        spark,
        "k, a, b, at, has_a",
        "('x', NULL, 1.5D, 3, true)",
        "('y', 'ignored', 2.5D, 3, false)",
        "('z', 'z', NULL, 3, true)",
    )
    for _ in range(2):
        table.upsert(
            updates_df, columns=["k", "a", "b"], order=["at"], sets={"a": col("has_a")}
        )
        assert read_sorted_rows(table) == [
            ("x", None, 1.5),
            ("y", "kept", 2.5),
            ("z", "z", None),
        ]
    table.upsert(rows(spark, "k, a", "('x', 'last')"))
    assert read_sorted_rows(table)[0] == ("x", "last", 1.5)


def test_late_arriving_row_only_updates_columns_not_set_by_newer_rows(spark, table):
    order_cols = ["major", "minor"]
    table.upsert(
        rows(spark, "k, a, major, minor", "('x', 'new', 5, 1)", "('y', 'old', 5, 1)"),
        order=order_cols,
    )
    table.upsert(
        rows(
            spark,
            "k, a, b, major, minor",
            "('x', 'old', 1, 5, 0)",
            "('y', 'new', 2, 6, 0)",
        ),
        order=order_cols,
    )
    assert read_sorted_rows(table) == [("x", "new", 1), ("y", "new", 2)]


def test_compaction_bounds_active_directories_across_many_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], compact_every=2)
    table.replace(spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS a"))
    for i in range(8):
        table.upsert(rows(spark, "k, a", f"({i % 3}L, '{i}')"), deleted=col("a") == "7")
        assert len(table.root.children()) - len(table.superseded()) <= 4
    assert sorted(
        map(
            tuple,
            table.read(matching=rows(spark, "k", "(0L)", "(1L)", "(2L)")).collect(),
        )
    ) == [(0, "6"), (2, "5")]


def test_jdbc_read_is_partitioned_on_string_key(spark, database):
    keys = ["", "a", "it's", "z\\", *(f"k{i}" for i in range(20))]
    table = JdbcTable(database, "texts", ["k"])
    table.upsert(
        spark.createDataFrame([(key, 1.5) for key in keys], "k string, a double")
    )
    assert table.read().rdd.glom().map(len).collect() == [12, 12]
    assert read_sorted_rows(table) == [(key, 1.5) for key in sorted(keys)]


def test_upsert_rejects_column_type_change(spark, table):
    table.upsert(rows(spark, "k, a", "('x', 'text')"))
    with pytest.raises(TypeError):
        table.upsert(rows(spark, "k, a", "('x', 1)"))
    assert read_sorted_rows(table) == [("x", "text")]


def test_ordering_is_preserved_across_batches_and_compaction(spark, parquet_table):
    parquet_table.replace(rows(spark, "k, a", "('x', 'stored')", "('y', 'stored')"))
    parquet_table.upsert(
        rows(spark, "k, a, at", "('x', NULL::string, 9)"), order=["at"]
    )
    parquet_table.compact()
    parquet_table.upsert(
        rows(spark, "k, a, at", "('x', 'late', 5)", "('y', 'first', -5)"), order=["at"]
    )
    assert read_sorted_rows(parquet_table) == [("x", None), ("y", "first")]


def test_upsert_applies_deletes_and_skips_redelivered_batches(spark, parquet_table):
    parquet_table.upsert(
        rows(spark, "k, n", "('x', 1)", "('y', 0)", "('z', 1)"),
        "one",
        deleted=col("n") == 0,
    )
    parquet_table.upsert(
        rows(spark, "k, n", "('x', 0)", "('y', 2)"), "two", deleted=col("n") == 0
    )
    parquet_table.upsert(rows(spark, "k, n", "('z', 7)"), "two")
    assert read_sorted_rows(parquet_table) == [("y", 2), ("z", 1)]
    assert [
        tuple(row)
        for row in parquet_table.read(
            matching=rows(spark, "k", "('y')", "('y')")
        ).collect()
    ] == [("y", 2)]


def test_upsert_writes_only_deltas_until_they_exceed_snapshot_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], compact_every=2)
    table.replace(spark.range(5000).selectExpr("id AS k", "md5(string(id)) AS a"))
    for key in range(2):
        table.upsert(spark.range(key, key + 1).selectExpr("id AS k", "'changed' AS a"))
    assert len(table.superseded()) == 2 and not any(
        "snapshot" in Path(path).name for path in table.superseded()
    )
    for _ in range(2):
        table.upsert(
            spark.range(2, 5000).selectExpr("id AS k", "sha1(string(id)) AS a")
        )
    assert len(table.superseded()) == 6 and all(
        Path(path).exists() for path in table.superseded()
    )
    assert (
        table.read().count() == 5000
        and table.read().filter("a = 'changed'").count() == 2
    )


def test_failed_write_leaves_table_unchanged(spark, parquet_table):
    parquet_table.replace(rows(spark, "k, a", "('x', 'safe')"))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS k", "IF(id = 7, raise_error('lost'), 'new') AS a"
    )
    for write in (parquet_table.replace, parquet_table.upsert):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert read_sorted_rows(parquet_table) == [("x", "safe")]


def test_append_keeps_duplicates_and_adds_new_columns(spark, database, tmp_path):
    for table in (AppendTable(spark, str(tmp_path)), JdbcTable(database, "log")):
        table.append(rows(spark, "k", "('x')", "('x')"), "a")
        table.append(rows(spark, "k, n", "('y', 1)"), "b")
        assert sorted(map(tuple, table.read().collect()), key=str) == [
            ("x", None),
            ("x", None),
            ("y", 1),
        ]


def test_load_envelopes_into_jdbc_table(spark, database, awkward_data, tmp_path):
    # Derby does not support NaN or infinity.
    messages = [
        m
        for m in awkward_data["clean_transactions"]
        if not any(token in (m["msg_value"] or b"") for token in (b"NaN", b"Infinity"))
    ]
    table = JdbcTable(database, "payments", ["transaction_id"])
    messages_df = spark.createDataFrame(
        messages, awkward_data.frame("clean_transactions").schema
    )
    load_envelopes(
        messages_df, table, FolderTopics(spark, str(tmp_path)), keep_clashes=True
    )
    assert_same_rows(
        collect_rows(conform_to_schema(table.read(), LOADED_SCHEMA)),
        compute_expected_table([], messages),
    )


def test_full_export_tracks_tables_and_incremental_export_tracks_rows(
    spark, database, tmp_path
):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    for name in ("first", "second"):
        JdbcTable(database, name).append(spark.range(10))
    assert export_database(database, topics, "db-") == ["db-first", "db-second"]
    database.execute('DROP TABLE "second"')
    assert export_database(database, topics, "db-") == ["db-first"]
    assert (topics.read("db-first").count(), topics.read("db-second").count()) == (
        20,
        10,
    )
    assert database.read("first").rdd.getNumPartitions() == 2

    export = IncrementalExport(
        spark, topics, "new", str(tmp_path / "marks"), Cursor("id")
    )
    export.start_at([6])
    export.poll(database.read("first"))
    assert sorted(
        int(message["msg_key"]) for message in collect_rows(topics.read("new"))
    ) == [7, 8, 9]


def test_backfill_fraud_flag(data):
    actual = data.run(upkeep.backfill_fraud_flag)
    expected = (
        row | {"is_fraud": plain.is_flagged(row["amount"])}
        for row in data["processed_transactions"]
    )
    assert_same_rows(without(actual, "processed_at"), expected)
    assert all(row["processed_at"] for row in actual)


def test_merge_log_is_idempotent(spark, awkward_data, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["transaction_id"])
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    table.replace(awkward_data.frame("processed_transactions"))
    log = awkward_data["transaction_log"]
    upkeep.merge_log(awkward_data.frame("transaction_log"), table, topics)
    merged = {
        row["transaction_id"]: plain.select_fields(row, plain.PAYMENT_COLUMNS)
        for row in awkward_data["processed_transactions"] + log
    }
    assert_same_rows(
        collect_rows(table.read()),
        (row for key, row in merged.items() if key is not None),
    )
    quarantined_ids = [
        plain.carried(dead_letter)["id"]
        for dead_letter in collect_rows(topics.read("validation_errors"))
    ]
    assert sorted(quarantined_ids) == [
        row["id"] for row in log if row["transaction_id"] is None
    ]
    assert {
        row["action"]
        for row in collect_rows(
            upkeep.merge_log(awkward_data.frame("transaction_log"), table, topics)
        )
    } == {"unchanged"}
