"""Exact top-k inner product search using a block matrix join on int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks. Each block pair is processed by one task,
which keeps the queries in memory and streams the candidates in tiles. The quantized product
approximates every inner product within a guaranteed error bound. Candidates whose upper bound is
below the k-th best lower bound are pruned; the few that remain are rescored with the original
vectors, and the per-tile results are heap-merged. Candidates are scanned in descending norm order,
so a query is skipped once the remaining norms are too small to reach its top k.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    count,
    desc_nulls_first,
    exists,
    explode,
    expr,
    forall,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillstream.llm.arrays import lengths_to_offsets

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
# The product of two int8 codes is below 2^14, so float32 can sum this many of them exactly.
_EXACT_TERMS = 1024
_STREAMED_BLOCKS = 4
_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
# One entry of a top-k ranking. Empty slots have an infinite negated score.
_RANKING_ENTRY_DTYPE = np.dtype([("negated", np.float64), ("id", np.int64)])
_TOP_K_DDL = "query_id long, ids array<long>, scores array<double>"


class QuantizedVectors(NamedTuple):
    """Vectors quantized as ``scale * codes + residual``.

    ``length`` and ``error`` hold the L2 norms of the vectors and of their residuals.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantizedVectors:
        max_abs = np.abs(vectors).max(1, keepdims=True).astype(np.float64)
        scaled = vectors / max_abs * 127
        codes = np.rint(scaled)
        scale = max_abs[:, 0] / 127
        norm, error = (
            np.linalg.norm(matrix, axis=1) * scale
            for matrix in (scaled, scaled - codes)
        )
        # Add a small margin to cover float64 rounding error.
        return cls(
            ids, vectors, codes.astype(np.int8), scale, norm, error + 1e-9 * norm
        )

    def take(self, rows: np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(*(field[rows] for field in self))


def inner_product_bounds(
    queries: QuantizedVectors, candidates: QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all inner products, using the codes and the Cauchy-Schwarz inequality."""
    estimate = np.zeros((len(queries.ids), len(candidates.ids)))
    for start in range(0, queries.codes.shape[1], _EXACT_TERMS):
        left, right = (
            side.codes[:, start : start + _EXACT_TERMS].astype(np.float32)
            for side in (queries, candidates)
        )
        estimate += left @ right.T
    estimate *= queries.scale[:, None]
    estimate *= candidates.scale
    max_error = np.stack([queries.error, queries.length + queries.error], 1) @ [
        candidates.length,
        candidates.error,
    ]
    return estimate - max_error, estimate + max_error


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    block_values: int = 1 << 24,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``id_col`` and ``score``.

    Ties are broken by the smaller id, and self-matches are excluded. Rows are dropped if the id is
    null or the vector is null, empty, all zeros, or has a null or non-finite component. Shorter
    vectors are zero-padded. Duplicate ids are deduplicated, keeping the highest score. Other
    columns are ignored, and the result is empty if either input is empty.

    :param block_values: approximate number of query components held per task, at five to nine bytes each.
        The candidates are shuffled once per query block, so set this as high as task memory allows.
    """
    valid_dfs = [
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    ]
    shapes = [df.agg(count("*"), F.max(F.size("vector"))).first() for df in valid_dfs]
    width = max(max_dim or 1 for _, max_dim in shapes)
    (num_queries, _), (num_candidates, _) = shapes
    query_blocks = max(1, -(-num_queries * (width + 4 * k) // block_values))
    # Candidates are streamed, so they are partitioned only to use all cores and keep each task's sort small.
    cores_per_block = -(
        -queries.sparkSession.sparkContext.defaultParallelism // query_blocks
    )
    candidate_blocks = max(
        1,
        min(cores_per_block, num_candidates // _TILE_CANDIDATES),
        -(-num_candidates * width // (_STREAMED_BLOCKS * block_values)),
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pair_batches in groupby(
            _split_batches_by_block(batches), lambda batch: batch["pair"][0].as_py()
        ):
            yield from _search_blocks(pair_batches, width, k)

    # Query rows have a null "length", so they sort before all candidates.
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    query_df = valid_dfs[0].select(
        "*",
        hash_to_block(query_blocks).alias("across"),
        explode_blocks(candidate_blocks).alias("down"),
    )
    candidate_df = valid_dfs[1].withColumns(
        {
            "length": squared_norm,
            "across": explode_blocks(query_blocks),
            "down": hash_to_block(candidate_blocks),
        }
    )
    paired_df = query_df.unionByName(candidate_df, allowMissingColumns=True).withColumn(
        "pair", expr(f"across * {candidate_blocks} + down")
    )
    sorted_df = paired_df.repartitionById(
        query_blocks * candidate_blocks, "pair"
    ).sortWithinPartitions("pair", desc_nulls_first("length"))
    block_top_k_df = sorted_df.select(
        "pair", isnull("length").alias("is_query"), "id", "vector"
    ).mapInArrow(search_partition, _TOP_K_DDL)
    by_query_df = block_top_k_df.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    top_k_df = by_query_df.mapInArrow(
        lambda batches: _merge_block_rankings(batches, k), _TOP_K_DDL
    )
    ranked_df = top_k_df.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return ranked_df.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.ids").alias(id_col),
        col("col.scores").alias("score"),
    )


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    vectors_df = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the block pair or the ``is_query`` flag changes."""
    for batch in batches:
        keys = 2 * batch["pair"].to_numpy().astype(np.int64) + batch[
            "is_query"
        ].to_numpy(zero_copy_only=False)
        yield from (
            batch[start:end]
            for start, end in pairwise(
                np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            )
        )


def _iter_quantized_tiles(
    batch: pa.RecordBatch, size: int, width: int
) -> Iterator[QuantizedVectors]:
    for tile in (batch[start : start + size] for start in range(0, len(batch), size)):
        values = pc.list_flatten(tile["vector"]).to_numpy()
        vectors = np.zeros((len(tile), width), values.dtype)
        vectors[
            np.arange(width) < pc.list_value_length(tile["vector"]).to_numpy()[:, None]
        ] = values
        yield QuantizedVectors.of(tile["id"].to_numpy().copy(), vectors)


def _merge_top_k(
    rankings: list[list[tuple[float, int]]], k: int
) -> list[tuple[float, int]]:
    """Merge sorted lists of (negated score, id) and return the top ``k`` entries, deduplicated by id."""
    seen = set()
    return list(
        islice(
            (
                entry
                for entry in heapq.merge(*rankings)
                if not (entry[1] in seen or seen.add(entry[1]))
            ),
            k,
        )
    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k rankings for one block pair. Query batches must precede candidate batches."""
    query_tiles = []
    for batch in batches:
        if batch["is_query"][0].as_py():
            for queries in _iter_quantized_tiles(batch, _TILE_QUERIES, width):
                query_tiles.append(
                    (
                        queries,
                        np.full(
                            (len(queries.ids), k),
                            np.array((np.inf, 0), _RANKING_ENTRY_DTYPE),
                        ),
                    )
                )
            continue
        for candidates in _iter_quantized_tiles(batch, _TILE_CANDIDATES, width):
            # Duplicate ids must not count towards the k entries that set the pruning threshold.
            is_first_occurrence = np.zeros(len(candidates.ids), bool)
            is_first_occurrence[np.unique(candidates.ids, return_index=True)[1]] = True
            max_norm = (candidates.length + candidates.error).max()
            for queries, top_k in query_tiles:
                threshold = -top_k["negated"][:, -1]
                active = np.flatnonzero(
                    ~((queries.length + queries.error) * max_norm < threshold)
                )
                for row, ranking in _search_tile(
                    queries.take(active),
                    candidates,
                    is_first_occurrence,
                    threshold[active],
                    k,
                ):
                    merged = _merge_top_k([top_k[active[row]].tolist(), ranking], k)
                    top_k[active[row], : len(merged)] = merged
    for queries, top_k in query_tiles:
        yield from _rankings_to_table(
            queries.ids.tolist(),
            [entries[entries["negated"] != np.inf].tolist() for entries in top_k],
        ).to_batches()


def _search_tile(
    queries: QuantizedVectors,
    candidates: QuantizedVectors,
    is_first_occurrence: np.ndarray,
    floor: np.ndarray,
    k: int,
) -> Iterator[tuple[int, list]]:
    """Yield the row index and exact ranking of each query that has candidates left after pruning.

    ``floor`` is the minimum score a candidate must reach for each query.
    """
    if not len(floor):
        return
    lower, upper = inner_product_bounds(queries, candidates)
    not_self = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) >= k:
        floor = np.maximum(
            floor,
            np.partition(np.where(not_self & is_first_occurrence, lower, -np.inf), -k)[
                :, -k
            ],
        )
    rows, columns = np.nonzero(not_self & ~(upper < floor[:, None]))
    # Accumulate one dimension at a time so that identical vectors get identical scores regardless of position.
    scores = np.zeros(len(rows))
    for left, right in zip(queries.vectors.T, candidates.vectors.T):
        scores += left[rows].astype(np.float64) * right[columns]
    ids = candidates.ids[columns]
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(queries.ids)))
    for row in np.flatnonzero(np.diff(offsets)):
        span = slice(offsets[row], offsets[row + 1])
        order = np.lexsort((ids[span], -scores[span]))[
            : k + np.count_nonzero(~is_first_occurrence)
        ]
        yield row, list(zip((-scores[span][order]).tolist(), ids[span][order].tolist()))


def _merge_block_rankings(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-block rankings incrementally. The input must be grouped by query id."""

    def iter_merged_rankings() -> Iterator[tuple[int, list]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for query_id, group in groupby(rows, itemgetter(0)):
            top_k = []
            for _, ids, scores in group:
                top_k = _merge_top_k(
                    [
                        top_k,
                        [
                            (-score, candidate_id)
                            for score, candidate_id in zip(scores, ids)
                        ],
                    ],
                    k,
                )
            yield query_id, top_k

    results = iter_merged_rankings()
    while chunk := list(islice(results, 4096)):
        yield from _rankings_to_table(*zip(*chunk)).to_batches()


def _rankings_to_table(
    query_ids: list[int], rankings: list[list[tuple[float, int]]]
) -> pa.Table:
    ids = [[candidate_id for _, candidate_id in ranking] for ranking in rankings]
    scores = [[-negated_score for negated_score, _ in ranking] for ranking in rankings]
    return pa.table([query_ids, ids, scores], schema=_TOP_K_SCHEMA)
