"""Test that buckets stay near their target size and match their reported counts, even with duplicate rows."""

from collections import Counter

import pytest

from tillstream.llm import scatter


@pytest.mark.parametrize("page_bits", [3, 14])
def test_duplicate_rows_do_not_skew_buckets(spark, monkeypatch, page_bits):
    monkeypatch.setattr(scatter, "_PAGE_BITS", page_bits)
    docs_df = spark.range(6000).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id div 4 END AS id",
        "IF(id % 4 = 0, NULL, 'text') AS text",
    )
    bucketed_df, counts_df, total_rows = scatter.assign_buckets(
        docs_df, "id", "text", seed=0, bucket_bytes=20_000, row_bytes=97
    )
    rows = bucketed_df.collect()
    bucket_sizes = Counter(row.key for row in rows)
    assert total_rows == 6000 and Counter(row.record for row in rows) == Counter(
        docs_df.collect()
    )
    assert (
        bucket_sizes == dict(counts_df.collect())
        and len(bucket_sizes) == 30
        and max(bucket_sizes.values()) < 280
    )
    # Only rows that appear twice still share a `draw` value, since they cause no skew.
    assert len({row.draw for row in rows}) == 4500


def test_empty_input_produces_no_buckets(nothing):
    bucketed_df, counts_df, total_rows = scatter.assign_buckets(
        nothing, "doc_id", "text", seed=0, bucket_bytes=100, row_bytes=1
    )
    assert (bucketed_df.count(), counts_df.count(), total_rows) == (0, 0, 0)
