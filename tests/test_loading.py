"""Tests for the loader's per-batch caching, I/O and parsing. The messages are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, length, lit, sha2

from tests.support import make_envelope_batch
from tillstream.model import DATABASE_ERRORS_TOPIC, KEY_COL
from tillstream.plans import flow
from tillstream.sources.dataset import FolderDatabase
from tillstream.sources.tables import KeyedTable
from tillstream.streaming import loading, moving

NUM_ROWS = 5000


def make_payments_df(spark):
    return spark.range(NUM_ROWS).selectExpr(
        f"string(id) AS {KEY_COL}", "id / 4 AS amount", "'Corner Shop' AS merchant"
    )


@pytest.fixture
def batches(spark, monkeypatch) -> list[dict[str, int]]:
    """Record the size in bytes of the messages, input files and newly cached RDDs for each batch the loader upserts."""
    batch_metrics = []
    original_upsert = KeyedTable.upsert
    spark.catalog.clearCache()

    def get_cached_rdd_sizes() -> dict[int, int]:
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def upsert_spy(table, df, *args, **kwargs):
        if "msg_value" in df.columns:
            batch_metrics.append(
                {
                    "messages": df.agg(F.sum(length("msg_value"))).first()[0],
                    "files": sum(
                        Path(urlparse(file).path).stat().st_size
                        for file in df.inputFiles()
                    ),
                    "cached": sum(
                        size
                        for rdd_id, size in get_cached_rdd_sizes().items()
                        if rdd_id not in baseline_rdds
                    ),
                }
            )
        return original_upsert(table, df, *args, **kwargs)

    baseline_rdds = get_cached_rdd_sizes()
    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    return batch_metrics


def test_mirror_reads_batch_from_compressed_files_and_cleans_up(
    spark, topics, tmp_path, batches
):
    make_payments_df(spark).write.parquet(str(tmp_path / "source/payments.parquet"))
    replica = KeyedTable(spark, str(tmp_path / "copy"), [KEY_COL])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("*"))
    moving.mirror_tables(
        FolderDatabase(spark, str(tmp_path / "source")),
        {"payments": replica},
        topics,
        "",
        str(tmp_path / "at"),
    )
    assert sorted(replica.read().collect()) == sorted(make_payments_df(spark).collect())
    (batch,) = batches
    assert batch["cached"] == 0
    assert 0 < batch["files"] < batch["messages"] / 2
    assert set(checkpoint_dir.glob("*")) == initial_paths


def test_messages_sharing_a_schema_keep_order_and_rejects_preserve_bytes(
    spark, topics, tmp_path
):
    records = [{KEY_COL: key, "amount": 1.0, "note": "first"} for key in "ab"]
    records += [{KEY_COL: key, "amount": 2.0} for key in "ac"] + [
        {KEY_COL: key, "amount": 3.0, "note": 7} for key in "bd"
    ]
    batch_df = make_envelope_batch(spark, *records)
    table = KeyedTable(spark, str(tmp_path / "table"), [KEY_COL])
    loading.load_envelopes(batch_df, table, topics)
    assert sorted(map(tuple, table.read().collect())) == [
        ("a", 2.0, "first"),
        ("b", 1.0, "first"),
        ("c", 2.0, None),
    ]
    rejected_df = topics.read(DATABASE_ERRORS_TOPIC).select("msg_offset", "msg_value")
    assert sorted(rejected_df.collect()) == sorted(
        batch_df.filter("msg_offset >= 4").select(*rejected_df.columns).collect()
    )


def test_large_topic_file_is_splittable_by_row_group(spark, topics):
    value = concat(*(sha2(concat_ws("/", "id", lit(part)), 512) for part in range(8)))
    topics.publish(
        spark.range(0, 30_000, 1, 1).select(
            lit("large").alias("topic"), value.alias("msg_value")
        )
    )
    (file,) = Path(topics.root.path).rglob("*.parquet")
    assert pq.read_metadata(file).num_row_groups >= 3


def test_scored_frames_are_loaded_without_caching_batches(awkward_data, batches):
    assert awkward_data.run(flow.score_raw_into_table)
    assert batches and all(
        batch["cached"] == 0 and batch["files"] > 0 for batch in batches
    )
