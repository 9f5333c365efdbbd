"""Ranked lexical search using integer BM25 scores, pruned with hashed max-sketches (Bruch et al., 2023).

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Given N documents with at least one term, L term occurrences in total, and a term's document frequency df:

    weight = floor(1000 * ln((2N + 2) / (2df + 1)))
    impact = 10^9 * tf div (1000 * tf + 8 * (25 + 75 * n * N div L))

where the term occurs tf times in a document of n terms. A score is the sum of weight times impact
over the query terms, including duplicates.

Each document's impacts are quantized to one byte, rounding up, and hashed into a sketch that stores
the maximum per coordinate. Looking up a query's terms in the sketch gives an upper bound on the score.
Documents are rescored exactly in descending order of that bound until it drops below the k-th best
score, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillstream.llm import arrays
from tillstream.llm.frames import configure_text_session, make_text_udf
from tillstream.operators.joins import lookup_join, small_lookup_join, top_n_per_key
from tillstream.sources.scratch import materialize

# Impacts are below one million, so this step size quantizes them to one byte for the sketches.
_QUANTIZATION_STEP = -(-1_000_000 // 255)
# Minimum number of sketch coordinates per term. Each term hashes to two coordinates.
_COORDINATES_PER_TERM = 6
_HASH_MULTIPLIERS = np.array([[0x9E3779B97F4A7C15], [0xD6E8FEB86659FD93]], np.uint64)

_PAGE_FIELDS = "terms array<string>, holders array<int>, sizes binary, numbers binary, impacts binary, sketches binary"
# Each index page is one large row, so Parquet must check the row group size after every row.
_PAGE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class SketchIndex:
    """A search index. Each row of ``pages`` holds the term dictionary, impacts and sketches for a group of documents."""

    pages: DataFrame
    documents: int


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    page_bytes: int = 4 << 20,
) -> SketchIndex:
    """Index the full text of ``docs`` in two passes without a shuffle, and write the index to shared storage.

    Every row is a document, including duplicates and rows with null IDs. Documents with null text or no
    terms are excluded from corpus statistics and never match. A page holds up to ``page_bytes`` of text,
    or a single longer document; page size does not affect results. Other columns are ignored, and empty
    input produces an empty index.
    """
    configure_text_session(docs.sparkSession)
    texts_df = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    lengths_df = texts_df.select(
        make_text_udf(lambda texts: [_split_terms(texts)[1]], "n long")("text")[
            "n"
        ].alias("n")
    )
    n_docs, total_terms = lengths_df.agg(count_if(col("n") > 0), F.sum("n")).first()

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_slice in arrays.slices(
                arrays.byte_lengths(arrays.fill_null_texts(batch["text"])), page_bytes
            ):
                yield from _build_page_batch(
                    batch[page_slice].sort_by("id"), n_docs, total_terms
                )

    schema = StructType.fromDDL(_PAGE_FIELDS).add(
        "ids", ArrayType(texts_df.schema["id"].dataType)
    )
    return SketchIndex(
        materialize(texts_df.mapInArrow(build_pages, schema), **_PAGE_OPTIONS), n_docs
    )


def search(
    index: SketchIndex,
    queries: DataFrame,
    id_col: str = "query_id",
    text_col: str = "text",
    *,
    k: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score per query: the query ID, ``rank``, ``doc_id`` and ``score``.

    Ties are broken by ascending document ID, nulls last. Queries are deduplicated on ID and text, and a
    query with no indexed terms returns no rows. Queries are sent to the tasks in blocks of about
    ``block_bytes``, with one index scan per block. Only each task's top candidates are shuffled.
    """
    if k < 1:
        raise ValueError("k must be positive")
    configure_text_session(queries.sparkSession)
    distinct_df = queries.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    ).distinct()
    tokenize_udf = make_text_udf(
        lambda texts: [arrays.to_list_array(*_split_terms(texts))],
        "terms array<string>",
    )
    tokenized_df = distinct_df.select(
        "id", tokenize_udf("text")["terms"].alias("terms")
    )
    queries_df = materialize(
        tokenized_df.withColumn("query", monotonically_increasing_id())
    )
    weights_df = materialize(
        _compute_query_weights(
            index, queries_df.select("query", explode("terms").alias("term"))
        )
    )

    total_bytes = weights_df.agg(F.sum(octet_length("term") + 20)).first()[0] or 1
    n_blocks = -(-total_bytes // block_bytes)
    block_id = pmod(xxhash64("query"), lit(n_blocks))
    block_results = (
        _retrieve_top_k(index, weights_df.filter(block_id == i).toArrow(), k)
        for i in range(n_blocks)
    )
    results_df = reduce(
        DataFrame.unionByName,
        map(materialize, block_results) if n_blocks > 1 else block_results,
    )
    return results_df.join(queries_df, "query").select(
        col("id").alias(id_col), "rank", "doc_id", "score"
    )


def _compute_query_weights(index: SketchIndex, query_terms_df: DataFrame) -> DataFrame:
    """Compute ``weight`` (IDF times query term frequency) per ``query`` and ``term``, keeping only positive weights."""
    term_freqs_df = query_terms_df.groupBy("query", "term").count()
    page_terms_df = index.pages.select(inline(arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    matched_df = small_lookup_join(
        page_terms_df, query_terms_df.select("term").distinct(), ["term"], "left_semi"
    )
    idf = floor(1000 * log(float(2 * index.documents + 2) / (2 * F.sum("holders") + 1)))
    weighted_df = lookup_join(
        term_freqs_df,
        matched_df.groupBy("term").agg(idf.alias("weight")),
        ["term"],
        "inner",
    )
    return weighted_df.filter("weight > 0").select(
        "query", "term", (col("weight") * col("count")).alias("weight")
    )


def _retrieve_top_k(index: SketchIndex, weights: pa.Table, k: int) -> DataFrame:
    weights = weights.sort_by("query")
    query_ids, term_counts = np.unique(weights["query"].to_numpy(), return_counts=True)
    term_ids, terms = arrays.factorize(weights["term"].combine_chunks())
    block = _QueryBlock(
        arrays.segment_ids(term_counts),
        term_ids,
        weights["weight"].to_numpy(),
        len(query_ids),
    )

    def scan_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.zeros((block.size, k), np.int64)
        for batch in batches:
            for row_idx in range(len(batch)):
                page = _DocumentPage(batch, row_idx)
                for query_idx, doc_idx, scores in page.contenders(
                    block.on(page.numbers_of(terms)), top_scores
                ):
                    yield pa.record_batch(
                        {
                            "query": query_ids[query_idx],
                            "score": scores,
                            "doc_id": page.ids.take(doc_idx),
                        }
                    )

    schema = StructType.fromDDL("query long, score long").add(
        "doc_id", index.pages.schema["ids"].dataType.elementType
    )
    candidates_df = index.pages.drop("holders").mapInArrow(scan_pages, schema)
    return top_n_per_key(
        candidates_df, ["query"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
    )


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts, returning the flattened terms and the number of terms per text."""
    data, offsets = arrays.to_byte_buffer(texts)
    return arrays.split_words(
        arrays.from_byte_buffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), offsets
        ).view(pa.string())
    )


def _sketch_width_bits(term_counts: np.ndarray) -> np.ndarray:
    """Return log2 of each document's sketch width. Widths vary because long documents would saturate a fixed-size sketch."""
    return np.maximum(np.frexp(term_counts * float(_COORDINATES_PER_TERM))[1], 8)


def _hash_to_coordinates(term_ids: np.ndarray, bits: int) -> np.ndarray:
    hashes = (term_ids.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIERS
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _build_page_batch(
    docs: pa.RecordBatch, n_docs: int, total_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the index page for ``docs``, or nothing if they have no terms.

    Sketches of equal width are stored as the columns of one matrix.
    """
    occurrences, doc_lengths = _split_terms(arrays.fill_null_texts(docs["text"]))
    if not len(occurrences):
        return
    term_ids, terms = arrays.factorize(occurrences)
    postings, term_freqs = np.unique(
        arrays.segment_ids(doc_lengths) << 32 | term_ids, return_counts=True
    )
    doc_idx = postings >> 32
    term_ids = postings.astype(np.int32)
    length_norms = np.array(
        [25 + 75 * length * n_docs // total_terms for length in doc_lengths.tolist()],
        np.int64,
    )
    impacts = (
        1_000_000_000 * term_freqs // (1000 * term_freqs + 8 * length_norms[doc_idx])
    )
    quantized = (-(-impacts // _QUANTIZATION_STEP)).astype(np.uint8)
    term_counts = np.bincount(doc_idx, minlength=len(docs))

    width_bits = _sketch_width_bits(term_counts)
    offsets = arrays.lengths_to_offsets(term_counts)
    sketches = []
    for bits in np.unique(width_bits).tolist():
        members = np.flatnonzero(width_bits == bits)
        posting_idx = arrays.segment_indices(offsets[members], term_counts[members])
        columns = arrays.segment_ids(term_counts[members])
        sketch = np.zeros(len(members) << bits, np.uint8)
        for rows in _hash_to_coordinates(term_ids[posting_idx], bits):
            np.maximum.at(sketch, rows * len(members) + columns, quantized[posting_idx])
        sketches.append(sketch)
    list_columns = {"terms": terms, "holders": np.bincount(term_ids).astype(np.int32)}
    binary_columns = {"sizes": term_counts, "numbers": term_ids, "impacts": impacts}
    yield pa.record_batch(
        {
            name: arrays.to_list_array(values, [len(values)])
            for name, values in list_columns.items()
        }
        | {
            name: [values.astype("<i4").tobytes()]
            for name, values in binary_columns.items()
        }
        | {
            "sketches": [b"".join(sketches)],
            "ids": arrays.to_list_array(docs["id"], [len(docs)]),
        }
    )


class _QueryBlock(NamedTuple):
    """The weighted terms of ``size`` queries, as parallel arrays sorted by query."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    size: int

    def on(self, page_term_ids: np.ndarray) -> _QueryBlock:
        """Remap the block's terms to a page's term IDs, dropping terms that are not in the page."""
        in_page = page_term_ids[self.terms] >= 0
        return _QueryBlock(
            self.queries[in_page],
            page_term_ids[self.terms[in_page]],
            self.weights[in_page],
            self.size,
        )


class _DocumentPage:
    # Limits how many upper bounds, and how many terms of rescored pairs, a task holds in memory at once.
    CELLS = 1 << 21

    def __init__(self, batch: pa.RecordBatch, row_idx: int):
        self.ids = batch["ids"][row_idx].values
        self.terms = batch["terms"][row_idx].values
        term_counts, term_ids, self.impacts = (
            np.frombuffer(batch[name][row_idx].as_buffer(), "<i4")
            for name in ("sizes", "numbers", "impacts")
        )
        self.postings = arrays.segment_ids(term_counts) << 32 | term_ids
        width_bits = _sketch_width_bits(term_counts)
        remaining = np.frombuffer(batch["sketches"][row_idx].as_buffer(), np.uint8)
        self.sketches = []
        for bits in np.unique(width_bits).tolist():
            members = np.flatnonzero(width_bits == bits)
            sketch, remaining = np.split(remaining, [len(members) << bits])
            self.sketches.append((bits, members, sketch.reshape(-1, len(members))))

    def numbers_of(self, terms: pa.Array) -> np.ndarray:
        """Return each term's ID in this page's dictionary, or -1 if it is absent."""
        indices = pc.index_in(self.terms, value_set=terms).fill_null(-1).to_numpy()
        term_ids = np.full(len(terms), -1)
        term_ids[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        return term_ids

    def contenders(
        self, block: _QueryBlock, top_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, document indices and scores of top-k candidates.

        ``top_scores`` holds the task's running top-k scores and is updated in place.
        """
        chunk_size = max(1, self.CELLS // len(self.ids))
        for start in range(0, block.size, chunk_size):
            term_slice = slice(
                *np.searchsorted(block.queries, [start, start + chunk_size])
            )
            chunk_top_scores = top_scores[start : start + chunk_size]
            chunk = _QueryBlock(
                block.queries[term_slice] - start,
                block.terms[term_slice],
                block.weights[term_slice],
                len(chunk_top_scores),
            )
            query_idx, doc_idx, scores = self.rescore_by_bound(chunk, chunk_top_scores)
            order = np.lexsort((doc_idx, -scores, query_idx))
            order = order[
                (_ranks_within_groups(query_idx[order]) < chunk_top_scores.shape[1])
                & (scores >= _score_thresholds(chunk_top_scores)[query_idx])[order]
            ]
            yield query_idx[order] + start, doc_idx[order], scores[order]

    def bounds(self, block: _QueryBlock) -> np.ndarray:
        """Compute an upper bound on the score of every query-document pair."""
        upper_bounds = np.zeros((block.size, len(self.ids)))
        query_ranges = list(
            pairwise(np.searchsorted(block.queries, np.arange(block.size + 1)).tolist())
        )
        weights = block.weights.astype(np.float64)
        for bits, members, sketch in self.sketches:
            (coords_a, coords_b), chunk_size = _hash_to_coordinates(
                block.terms, bits
            ), max(1, self.CELLS // len(members))
            sums = np.zeros((block.size, len(members)))
            for query_idx, (query_start, query_end) in enumerate(query_ranges):
                for start in range(query_start, query_end, chunk_size):
                    term_slice = slice(start, min(start + chunk_size, query_end))
                    sums[query_idx] += weights[term_slice] @ np.minimum(
                        sketch[coords_a[term_slice]], sketch[coords_b[term_slice]]
                    )
            upper_bounds[:, members] = sums
        return upper_bounds.astype(np.int64) * _QUANTIZATION_STEP

    def rescore_by_bound(
        self, block: _QueryBlock, top_scores: np.ndarray
    ) -> np.ndarray:
        """Rescore candidates in descending order of upper bound, updating ``top_scores`` in place.

        All queries are processed together, and the batch size doubles on each iteration.
        Returns the query index, document index and exact score of every rescored pair.
        """
        upper_bounds = self.bounds(block)
        query_idx, doc_idx = np.nonzero(
            upper_bounds >= _score_thresholds(top_scores)[:, None]
        )
        order = np.lexsort((-upper_bounds[query_idx, doc_idx], query_idx))
        query_idx = query_idx[order]
        doc_idx = doc_idx[order]
        batch_size = top_scores.shape[1]
        results = [np.zeros((3, 0), np.int64)]
        while len(query_idx):
            ranks = _ranks_within_groups(query_idx)
            in_batch = ranks < batch_size
            results.append(
                np.stack(
                    [
                        query_idx[in_batch],
                        doc_idx[in_batch],
                        self.scores(block, query_idx[in_batch], doc_idx[in_batch]),
                    ]
                )
            )
            batch_scores = np.zeros((block.size, batch_size), np.int64)
            batch_scores[query_idx[in_batch], ranks[in_batch]] = results[-1][2]
            top_scores[:] = np.sort(np.hstack([top_scores, batch_scores]), axis=1)[
                :, batch_size:
            ]
            is_pending = ~in_batch & (
                upper_bounds[query_idx, doc_idx]
                >= _score_thresholds(top_scores)[query_idx]
            )
            query_idx = query_idx[is_pending]
            doc_idx = doc_idx[is_pending]
            batch_size = 2 * batch_size
        return np.hstack(results)

    def scores(
        self, block: _QueryBlock, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each query-document pair."""
        offsets = np.searchsorted(block.queries, np.arange(block.size + 1))
        term_counts = np.diff(offsets)[query_idx]
        scores = np.zeros(len(query_idx), np.int64)
        for chunk in arrays.slices(term_counts, self.CELLS):
            term_idx = arrays.segment_indices(
                offsets[query_idx[chunk]], term_counts[chunk]
            )
            lookup_keys = (
                np.repeat(doc_idx[chunk], term_counts[chunk]) << 32
                | block.terms[term_idx]
            )
            posting_idx = np.searchsorted(self.postings, lookup_keys).clip(
                max=len(self.postings) - 1
            )
            term_scores = np.where(
                self.postings[posting_idx] == lookup_keys,
                block.weights[term_idx] * self.impacts[posting_idx],
                0,
            )
            scores[chunk] = arrays.segment_sums(term_scores, term_counts[chunk])
        return scores


def _score_thresholds(top_scores: np.ndarray) -> np.ndarray:
    """Return the minimum score needed to enter each query's top k. It is inclusive because ties are broken by ID."""
    return np.maximum(top_scores[:, 0], 1)


def _ranks_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group. ``group_ids`` must be sorted."""
    return (
        np.arange(len(group_ids))
        - arrays.lengths_to_offsets(np.bincount(group_ids))[group_ids]
    )
