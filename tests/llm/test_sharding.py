"""Test that shards contain every row exactly once, in a random but reproducible order."""

from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, group_rows, collect_rows, without
from tillstream.llm import sharding
from tillstream.llm.frames import rows_before
from tillstream.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_shards_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    rows_by_shard = group_rows(rows, lambda row: row["shard"])
    sizes = [len(rows_by_shard.get(shard, [])) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )
    assert (fisher_yates(0, rng), fisher_yates(1, rng)) == ([], [0])


def test_cumulative_counts_span_page_boundaries(spark):
    counts_df = spark.createDataFrame(
        [(key, 2) for key in (0, 5, 4095, 4096, 90_000)], "key long, count long"
    )
    assert sorted(map(tuple, rows_before(counts_df).collect())) == [
        (0, 0),
        (5, 2),
        (4095, 4),
        (4096, 6),
        (90_000, 8),
    ]


def test_write_shards_preserves_edge_case_rows(odd, nothing, tmp_path):
    for num_shards in 4, 24:
        written_rows = collect_rows(
            write_shards(
                odd.selectExpr("*", "'old' AS slot"),
                str(tmp_path / f"{num_shards}"),
                num_shards,
            )
        )
        assert_shards_balanced_and_contiguous(written_rows, num_shards)
        assert_same_rows(without(written_rows, "shard", "slot"), collect_rows(odd))
    assert write_shards(nothing, str(tmp_path / "none"), 4).count() == 0


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', string(id)) AS text"
    )

    def collect_shuffled_ids(df, seed: int) -> list[int]:
        rows = collect_rows(shuffle_into_shards(df, 7, seed=seed, bucket_bytes=20_000))
        assert_shards_balanced_and_contiguous(rows, 7)
        return [
            row["doc_id"]
            for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
        ]

    shuffled_ids = collect_shuffled_ids(docs_df, 1)
    assert (
        shuffled_ids
        == collect_shuffled_ids(docs_df.repartition(5), 1)
        != collect_shuffled_ids(docs_df, 2)
    )
    assert (
        abs(np.corrcoef(shuffled_ids, range(3000))[0, 1]) < 0.06
        and abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.06
    )


def test_heavily_duplicated_row_is_spread_evenly(spark):
    docs_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'copy' AS text", "id AS number"
    )

    def collect_shuffled_ids(df) -> list[int | None]:
        rows = collect_rows(shuffle_into_shards(df, 6, bucket_bytes=10_000))
        assert_shards_balanced_and_contiguous(rows, 6)
        assert_same_rows(without(rows, "shard", "slot"), collect_rows(docs_df))
        return [
            row["doc_id"]
            for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
        ]

    shuffled_ids = collect_shuffled_ids(docs_df)
    assert all(
        120 < shuffled_ids[start : start + 500].count(None) < 215
        for start in range(0, 3000, 500)
    )
    assert shuffled_ids == collect_shuffled_ids(docs_df.repartition(5))


@pytest.mark.parametrize(
    "extra",
    ["repeat('x', 10000)", "array(named_struct('image', binary(repeat('x', 10000))))"],
)
def test_bucket_sizing_accounts_for_wide_extra_column(spark, monkeypatch, extra):
    captured_counts = []
    monkeypatch.setattr(
        sharding,
        "rows_before",
        lambda counts_df: captured_counts.append(counts_df) or rows_before(counts_df),
    )
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "'short' AS text", f"{extra} AS extra"
    )
    assert_shards_balanced_and_contiguous(
        collect_rows(
            shuffle_into_shards(docs_df, 2, bucket_bytes=1_000_000).drop("extra")
        ),
        2,
    )
    assert (
        max(row["count"] for row in captured_counts[0].collect()) * 10_000 < 1_400_000
    )
