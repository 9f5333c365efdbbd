"""Test sketch-pruned search against a full scan. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import make_edge_case_rows
from tests.support import assert_same_rows, collect_rows
from tillstream.llm import arrays, jobs, lexical_search
from tillstream.llm.lexical_search import build_index, search

QUERY_SCHEMA = "query_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_ranking(
    docs: list[tuple], queries: list[tuple], k: int = 10, name: str = "query_id"
) -> list[dict]:
    doc_terms = [
        (doc_id, term_freqs)
        for doc_id, text, *_ in docs
        if (term_freqs := Counter(tokenize(text)))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_tokens = sum(term_freqs.total() for _, term_freqs in doc_terms)
    length_norms = [
        25 + 75 * term_freqs.total() * len(doc_terms) // total_tokens
        for _, term_freqs in doc_terms
    ]
    expected = []
    for query_id, text in set(queries):
        idf_weights = [
            (
                t,
                math.floor(
                    1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[t] + 1))
                ),
            )
            for t in tokenize(text)
        ]
        scores = [
            (
                sum(
                    idf * (10**9 * term_freqs[t] // (1000 * term_freqs[t] + 8 * norm))
                    for t, idf in idf_weights
                    if t in term_freqs
                ),
                doc_id,
            )
            for (doc_id, term_freqs), norm in zip(doc_terms, length_norms)
        ]
        top_k = sorted(
            (-score, doc_id is None, doc_id or 0, doc_id)
            for score, doc_id in scores
            if score > 0
        )[:k]
        expected += [
            {name: query_id, "rank": rank, "doc_id": row[3], "score": -row[0]}
            for rank, row in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("page_bytes", "block_bytes", "k"), [(4 << 20, 8 << 20, 10), (5000, 4000, 3)]
)
def test_top_k_matches_full_scan(
    spark, corpus, corpus_rows, page_bytes, block_bytes, k
):
    rng = random.Random(4)
    queries = [
        (n, " ".join(rng.choices(corpus_rows[n][1].split(), k=rng.randint(1, 30))))
        for n in range(40)
    ]
    index = build_index(corpus, page_bytes=page_bytes)
    results_df = search(
        index,
        spark.createDataFrame(queries, QUERY_SCHEMA),
        k=k,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        collect_rows(results_df), compute_expected_ranking(corpus_rows, queries, k)
    )


def test_handles_edge_cases_as_documents_and_queries(odd):
    expected = compute_expected_ranking(
        make_edge_case_rows(), [row[:2] for row in make_edge_case_rows()], name="asked"
    )
    assert_same_rows(
        collect_rows(
            search(build_index(odd), odd.withColumnRenamed("doc_id", "asked"), "asked")
        ),
        expected,
    )


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    docs = [
        (n, "the same old text" if n % 3 else f"other {n}")
        for n in random.Random(5).sample(range(3000), 3000)
    ]
    index = build_index(
        spark.createDataFrame(docs, "doc_id long, text string"), page_bytes=1000
    )
    queries = [(1, "OLD, old text"), (2, "unheard")]
    assert_same_rows(
        collect_rows(search(index, spark.createDataFrame(queries, QUERY_SCHEMA))),
        compute_expected_ranking(docs, queries),
    )


def test_empty_documents_or_queries_return_no_rows(spark, corpus, nothing):
    assert (
        search(
            build_index(nothing), spark.createDataFrame([(1, "ka")], QUERY_SCHEMA)
        ).collect()
        == []
    )
    assert (
        search(build_index(corpus), spark.createDataFrame([], QUERY_SCHEMA)).collect()
        == []
    )


def test_upper_bounds_hold_and_prune_most_pairs(monkeypatch):
    monkeypatch.setattr(lexical_search._DocumentPage, "CELLS", 5000)
    rng = np.random.default_rng(6)
    texts = [
        " ".join(map(str, rng.zipf(1.3, rng.integers(1, 400)))) for _ in range(2000)
    ]
    total_tokens = sum(len(text.split()) for text in texts)
    (page_batch,) = lexical_search._build_page_batch(
        pa.record_batch({"id": range(2000), "text": texts}), 2000, total_tokens
    )
    page = lexical_search._DocumentPage(page_batch, 0)
    doc_freqs = page_batch["holders"][0].values.to_numpy()
    terms = rng.choice(len(doc_freqs), 50 * 8, p=doc_freqs / doc_freqs.sum())
    idf_weights = (1000 * np.log(4002 / (2 * doc_freqs[terms] + 1))).astype(np.int64)
    block = lexical_search._QueryBlock(
        arrays.segment_ids(np.full(50, 8)), terms, idf_weights, 50
    )

    scores = page.scores(block, *np.indices((50, 2000)).reshape(2, -1)).reshape(
        50, 2000
    )
    assert (page.bounds(block) >= scores).all()
    assert (
        page.rescore_by_bound(block, np.zeros((50, 10), np.int64)).shape[1]
        < 0.15 * scores.size
    )
    top_scores = np.concatenate(
        [score for _, _, score in page.contenders(block, np.zeros((50, 10), np.int64))]
    )
    assert top_scores.tolist() == (-np.sort(-scores)[:, :10]).ravel().tolist()


def test_benchmark_item_search_matches_full_scan(sample_data):
    docs, items = (
        [tuple(row.values())[:2] for row in sample_data[name]]
        for name in ("documents", "benchmark")
    )
    assert_same_rows(
        sample_data.run(jobs.search_benchmark_items),
        compute_expected_ranking(docs, items, name="item_id"),
    )
