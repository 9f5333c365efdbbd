"""Tests for how a keyed table partitions the merge of its snapshot and changes across tasks."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.test_plans import get_query_plan
from tillstream.session import can_broadcast
from tillstream.sources import tables
from tillstream.sources.tables import KeyedTable

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_merges(setting):
    setting("spark.tillstream.mergeBytes", 128 << 10)
    setting(BROADCAST_THRESHOLD_KEY, "16k")


def keyed(spark, start: int, end: int, version: int) -> DataFrame:
    columns = (
        "md5(string(id)) AS key",
        f"sha2(string(id + {version}), 256) AS value",
        f"{version} AS version",
    )
    return spark.range(start, end, numPartitions=2).selectExpr(*columns)


def get_max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("upserts", [1, 2])
def test_read_partition_size_stays_bounded_as_table_grows(
    spark, tmp_path, small_merges, upserts
):
    for num_rows in (10_000, 40_000):
        table = KeyedTable(spark, str(tmp_path / str(num_rows)), ["key"])
        table.replace(keyed(spark, 0, num_rows, 0))
        for version in range(1, upserts + 1):
            table.upsert(keyed(spark, num_rows // 2, num_rows * 3 // 2, version))
        df = table.read()
        assert dict(df.groupBy("version").count().collect()) == {
            0: num_rows // 2,
            upserts: num_rows,
        }
        assert get_max_partition_size(df) < 1500
        plan = get_query_plan(df)
        assert (
            plan.count("FileScan"),
            plan.count("Exchange"),
            plan.count("Broadcast"),
        ) == (2, 2, 0)


def test_change_compaction_partition_size_stays_bounded(
    spark, tmp_path, small_merges, monkeypatch
):
    max_partition_sizes = []
    original_write = tables.write_for_lookups

    def write_spy(df, *args):
        max_partition_sizes.append(get_max_partition_size(df))
        original_write(df, *args)

    monkeypatch.setattr(tables, "write_for_lookups", write_spy)
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    table.replace(keyed(spark, 0, 120_000, 0))
    table.upsert(keyed(spark, 0, 15_000, 1))
    table.upsert(keyed(spark, 10_000, 25_000, 2))
    assert "-fold" in table.root.children()[-1]
    assert len(max_partition_sizes) == 1 and max_partition_sizes[0] < 1500
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 95_000,
        1: 10_000,
        2: 15_000,
    }


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_broadcast_and_shuffle_merges_return_same_rows(spark, tmp_path, setting, limit):
    setting(BROADCAST_THRESHOLD_KEY, limit)
    table = KeyedTable(spark, str(tmp_path), ["The Key", "part"])
    initial_rows = [
        ("kept", 1, 1, "a"),
        ("twice", 1, 2, "b"),
        ("twice", 1, 3, "c"),
        ("gone", 1, 4, "d"),
        (None, 1, 5, "e"),
    ]
    table.replace(
        spark.createDataFrame(
            initial_rows, "`The Key` string, part int, amount int, untouched string"
        )
    )

    def upsert_and_read(*rows: tuple) -> Counter:
        changes_df = spark.createDataFrame(
            rows, "`The Key` string, part int, amount int, note string, at int"
        )
        update_conditions = {"amount": col("amount") >= 0}
        delete_condition = col("note") == "delete"
        table.upsert(
            changes_df, order=["at"], sets=update_conditions, deleted=delete_condition
        )
        return Counter(map(tuple, table.read().collect()))

    unchanged = [
        ("kept", 1, 1, "a", None),
        (None, 1, 5, "e", None),
        (None, 1, 9, None, "keyless"),
    ]
    first_batch = [
        ("twice", 1, -1, "noted", 5),
        ("gone", 1, 0, "delete", 5),
        ("kept", 2, -1, "new", 5),
    ]
    assert upsert_and_read(*first_batch, (None, 1, 9, "keyless", 5)) == Counter(
        [
            *unchanged,
            ("twice", 1, 2, "b", "noted"),
            ("twice", 1, 3, "c", "noted"),
            ("kept", 2, None, None, "new"),
        ]
    )
    assert upsert_and_read(
        ("twice", 1, 7, "late", 4),
        ("kept", 2, 8, None, 6),
        ("never", 1, 0, "delete", 6),
    ) == Counter(
        [
            *unchanged,
            ("twice", 1, 7, "b", "noted"),
            ("twice", 1, 7, "c", "noted"),
            ("kept", 2, 8, None, None),
        ]
    )


@pytest.mark.parametrize(
    ("limit", "most"),
    [("-1", -1), ("100", 100), ("100b", 100), ("2k", 2048), ("3MB", 3 << 20)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit, most):
    setting(BROADCAST_THRESHOLD_KEY, limit)
    assert can_broadcast(spark, most) and not can_broadcast(spark, most + 1)
