"""Byte-level BPE encoding in overlapping chunks, and decoding.

Texts are split into overlapping chunks, which are pre-tokenized in parallel. The chunks are stitched
where their pre-token boundaries align, and the pre-tokens are then encoded. This runs in the task that
read the text, without a shuffle. Only oversized texts are first split into overlapping parts that are
distributed across the cluster and stitched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from tillstream.llm import arrays
from tillstream.llm.frames import (
    configure_text_session,
    text_byte_length,
    make_text_udf,
)
from tillstream.llm.pretokens import (
    mark_pretokens_chunked,
    overlapping_chunks,
    stitch_chunks,
)
from tillstream.llm.vocabulary import Vocabulary

# Encoding and decoding may run in two Python workers of the same task, so use small slices to limit memory.
_SLICE_BYTES, _SLICE_IDS = 1 << 20, 1 << 18


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    chunk_bytes: int = 1024,
    overlap_bytes: int = 64,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Tokenize each document, returning its id and the token ``ids`` of its full text.

    The output has one row per input row, including duplicates and null ids. A null text is treated as
    empty and produces no tokens. Texts larger than ``part_bytes`` are split across tasks. The size
    parameters do not affect the result. Other columns are ignored, and empty input gives empty output.
    """
    if min(chunk_bytes, part_bytes) < 1 or overlap_bytes < 0:
        raise ValueError("chunks need a positive size")
    configure_text_session(docs_df.sparkSession)
    texts_df = docs_df.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    is_short = text_byte_length("text") <= part_bytes

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        return [
            vocabulary.encode_marked(
                *arrays.to_byte_buffer(texts),
                mark_pretokens_chunked(texts, chunk_bytes, overlap_bytes),
            )
        ]

    def pack_boundary_masks(parts: pa.Array) -> pa.Array:
        masks = (
            mark_pretokens_chunked(parts[row : row + 1], chunk_bytes, overlap_bytes)
            for row in range(len(parts))
        )
        return pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"].cast(pa.binary())):
                starts, chunks = zip(
                    *overlapping_chunks(text.as_py(), part_bytes, overlap_bytes)
                )
                doc_keys = batch.select(["id", "version"]).take([row] * len(starts))
                yield doc_keys.append_column("start", pa.array(starts)).append_column(
                    "chunk", pa.array(chunks)
                )

    def stitch_and_encode(chunks: pa.Table) -> pa.Table:
        columns = (
            chunks.select(["start", "chunk", "marks"])
            .sort_by("start")
            .to_pydict()
            .values()
        )
        data, mask = stitch_chunks(
            [
                (start, chunk, _unpack_bits(bits, len(chunk)))
                for start, chunk, bits in zip(*columns)
            ]
        )
        token_ids = vocabulary.encode_marked(data, np.array([0, len(data)]), mask)
        return chunks.select(["id", "copies"])[:1].append_column("ids", token_ids)

    encoded = make_text_udf(encode_texts, "ids array<int>", _SLICE_BYTES)("text")
    short_encoded_df = texts_df.filter(is_short).select(
        "id", encoded["ids"].alias("ids")
    )
    long_df = texts_df.filter(~is_short).select(
        "id", xxhash64("text").alias("version"), "text"
    )
    chunks_df = long_df.mapInArrow(
        split_texts,
        long_df.drop("text")
        .schema.toNullable()
        .add("start", "long")
        .add("chunk", "binary"),
    )
    deduped_df = chunks_df.groupBy(*chunks_df.columns).agg(F.count("*").alias("copies"))
    marked_df = _split_copies_into_batches(
        deduped_df.withColumn(
            "marks", arrow_udf(pack_boundary_masks, BinaryType())("chunk")
        )
    )
    schema = (
        StructType([texts_df.schema.toNullable()["id"]])
        .add("copies", "long")
        .add("ids", ArrayType(IntegerType()))
    )
    stitched_df = marked_df.groupBy("id", "version", "lot").applyInArrow(
        stitch_and_encode, schema
    )
    long_encoded_df = stitched_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).select("id", "ids")
    return short_encoded_df.unionByName(long_encoded_df).toDF(id_col, "ids")


def _split_copies_into_batches(df: DataFrame) -> DataFrame:
    """Split each row's n ``copies`` into about sqrt(n) batches so that no task has to write all duplicates of a text."""
    batch_size = ceil(sqrt("copies"))
    batched_df = df.withColumn(
        "lot", explode(sequence(lit(0), col("copies") - 1, batch_size))
    )
    return batched_df.withColumn(
        "copies", least(batch_size, col("copies") - col("lot"))
    )


def _unpack_bits(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).view(bool)


def decode(vocabulary: Vocabulary, token_ids: Column | str) -> Column:
    """Decode token id arrays, preserving nulls. The result is binary because a token may end mid-character."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_slices = arrays.slices(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _SLICE_IDS
        )
        decoded = pa.concat_arrays(
            [
                pa.array([], pa.binary()),
                *(vocabulary.decode(id_lists[rows]) for rows in row_slices),
            ]
        )
        pa.default_memory_pool().release_unused()
        return decoded

    return arrow_udf(decode_batch, BinaryType())(token_ids)
