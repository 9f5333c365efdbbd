"""Tests for the scan and shuffle cost of batched key lookups in a large table."""

import pytest
from pyspark.sql import DataFrame

from tillstream.operators import joins
from tillstream.session import BUCKET_BYTES_KEY
from tillstream.sources.tables import KeyedTable

NUM_ROWS = 600_000


def collect_with_metrics(df: DataFrame) -> tuple[tuple, dict[str, int]]:
    """Return the row count and sum of ``n``, plus the maximum rows and files handled by any one scan or shuffle."""
    totals_df = df.selectExpr("count(*)", "sum(n)")
    max_metrics = {"scan": 0, "files": 0, "shuffle": 0}
    result = tuple(totals_df.collect()[0])
    nodes = [totals_df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        name = node.getClass().getSimpleName()
        children = node.children()
        nodes += (
            [node.plan()]
            if name.endswith("QueryStageExec")
            else map(children.apply, range(children.size()))
        )
        if name == "FileSourceScanExec":
            max_metrics["scan"] = max(
                max_metrics["scan"], node.metrics().apply("numOutputRows").value()
            )
            max_metrics["files"] = max(
                max_metrics["files"], node.metrics().apply("numFiles").value()
            )
        if name == "ShuffleExchangeExec":
            max_metrics["shuffle"] = max(
                max_metrics["shuffle"],
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
    return result, max_metrics


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> KeyedTable:
    """Build a skewed table: one user has a third of the rows, the rest are unique. One row is updated after compaction."""
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("state")), ["User", "id"])
    table.replace(
        spark.range(NUM_ROWS).selectExpr(
            "IF(id % 3 = 0, 'hot', md5(string(id))) AS User", "id", "1L AS n"
        )
    )
    spark.conf.set(BUCKET_BYTES_KEY, str(1 << 20))
    try:
        table.compact()
    finally:
        spark.conf.unset(BUCKET_BYTES_KEY)
    table.upsert(spark.sql("SELECT md5('1') AS User, 1L AS id, 2L AS n"))
    return KeyedTable(spark, table.root, table.key)


@pytest.mark.parametrize(
    "broadcast_hashes", [joins.BROADCAST_HASHES, 0], ids=["broadcast", "buckets"]
)
def test_large_lookup_does_not_shuffle_stored_rows(
    spark, table, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(joins, "BROADCAST_HASHES", broadcast_hashes)
    users_df = spark.range(1, 300_000, 3).selectExpr("md5(string(id)) AS User")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result, max_metrics = collect_with_metrics(table.read(matching=users_df))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert result == (100_000, 100_001) and max_metrics["shuffle"] <= 100_001
    assert (
        table.read(matching=users_df.union(spark.sql("SELECT 'hot'"))).count()
        == 100_000 + NUM_ROWS // 3
    )
    assert spark.catalog.listTables() == []


def test_small_lookup_reads_one_page_per_key_and_hot_key_spans_buckets(spark, table):
    result, max_metrics = collect_with_metrics(
        table.read(matching=spark.range(1, 60, 3).selectExpr("md5(string(id)) AS User"))
    )
    assert result == (20, 21) and max_metrics["scan"] <= 20 * 2000
    assert (
        table.read(matching=spark.sql("SELECT 'hot' AS User")).count() == NUM_ROWS // 3
    )
    bucket_sizes = (
        spark.read.parquet(str(table.root / table.root.children()[1]))
        .groupBy("_bucket")
        .count()
        .collect()
    )
    assert (
        len(bucket_sizes) > 10
        and max(row["count"] for row in bucket_sizes) < NUM_ROWS / 5
    )


@pytest.mark.parametrize(
    "pushed_values", [joins.PUSHED_VALUES, 0], ids=["filter", "broadcast"]
)
def test_lookup_prunes_unmatched_buckets(spark, table, monkeypatch, pushed_values):
    monkeypatch.setattr(joins, "PUSHED_VALUES", pushed_values)
    users_df = spark.range(1, 9, 3).selectExpr("md5(string(id)) AS User")
    result, max_metrics = collect_with_metrics(table.read(matching=users_df))
    assert result == (3, 4) and max_metrics["files"] <= 3
    assert (
        table.read(matching=users_df.union(spark.sql("VALUES ('hot'), (NULL)"))).count()
        == 3 + NUM_ROWS // 3
    )
    assert table.read(matching=spark.sql("SELECT string(NULL) AS User")).count() == 0
