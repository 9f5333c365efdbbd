"""Test the quantized block join against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from tillstream.llm import neighbours
from tillstream.llm.neighbours import (
    QuantizedVectors,
    nearest_neighbours,
    inner_product_bounds,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>, score string, vector string"


def brute_force_top_k(queries: list, rows: list, k: int) -> list[tuple]:
    def filter_valid(vectors: list) -> list:
        finite_vectors = (
            (i, v)
            for i, v in vectors
            if i is not None
            and v
            and all(x is not None and math.isfinite(x) for x in v)
        )
        return [
            (i, [float(np.float32(x)) for x in v]) for i, v in finite_vectors if any(v)
        ]

    scores_by_query = {}
    for query_id, query_vector in filter_valid(queries):
        for candidate_id, candidate_vector in filter_valid(rows):
            if candidate_id != query_id:
                scores = scores_by_query.setdefault(query_id, {})
                scores[candidate_id] = max(
                    scores.get(candidate_id, -math.inf),
                    sum(a * b for a, b in zip(query_vector, candidate_vector)),
                )
    top_k = {
        query_id: sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
        for query_id, scores in scores_by_query.items()
    }
    return sorted(
        (query_id, rank, *pair)
        for query_id, pairs in top_k.items()
        for rank, pair in enumerate(pairs, 1)
    )


def search(spark, queries: list, rows: list, k: int, **options) -> list[tuple]:
    dfs = (
        spark.createDataFrame([(*row, "x", "y") for row in side], VECTOR_SCHEMA)
        for side in (queries, rows)
    )
    return sorted(map(tuple, nearest_neighbours(*dfs, k, **options).collect()))


def assert_same_neighbours(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_inner_product_bounds_hold_and_are_tight_at_any_scale():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 1500)) * 10.0 ** rng.integers(-30, 30, (200, 1))
    quantized = QuantizedVectors.of(np.arange(200), vectors)
    lower, upper = inner_product_bounds(quantized, quantized)
    assert (
        quantized.codes.dtype == np.int8
        and (lower <= vectors @ vectors.T).all()
        and (vectors @ vectors.T <= upper).all()
    )
    assert ((upper - lower) / np.outer(quantized.length, quantized.length)).max() < 0.06


def test_matches_brute_force_across_blocks_and_tiles_with_duplicates_and_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_CANDIDATES", 32)
    rng = np.random.default_rng(1)
    rows = [
        (n, (rng.normal(size=8) * rng.uniform(0.1, 3)).tolist()) for n in range(300)
    ]
    rows += (
        [(1000 - n, rows[0][1]) for n in range(150)]
        + [rows[7]] * 9
        + [(8, [9.0] * 8), (-1, [5.0, 1.0])]
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan] * 8,
        [math.inf, 1.0],
    ]
    rows += [(2000 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0] * 8)
    ]
    queries = rows[:300:10] + rows[-20:]
    assert_same_neighbours(
        search(spark, queries, rows, 5, block_values=8 * 120),
        brute_force_top_k(queries, rows, 5),
    )
    assert_same_neighbours(
        search(spark, rows[:3], rows, 5, block_values=8 * 2),
        brute_force_top_k(rows[:3], rows, 5),
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 2.0])]
    assert search(spark, rows[:1], rows, 20) == [(1, 1, 3, 0.0), (1, 2, 2, -1.0)]
    assert search(spark, rows, [], 20) == search(spark, [], rows, 20) == []
