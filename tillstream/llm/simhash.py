"""Near-duplicate detection using SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from tillstream.llm import arrays
from tillstream.llm.frames import configure_text_session, make_text_udf
from tillstream.llm.hamming import find_hamming_edges
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.sources.scratch import materialize

_HASH_SEED = 42
# Lookup table from byte value to its bits, least significant first.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. The words of a shingle are joined by a single
    space, and repeated shingles count each time. Text with fewer than ``shingle_words`` words forms one
    shingle; null or blank text has fingerprint 0.
    """
    max_bytes = arrays.SLICE_BYTES // 2
    return make_text_udf(
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "bits long",
        max_bytes,
    )(text)["bits"]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = arrays.split_words(pc.ascii_lower(texts))
    joined_words = (
        pc.binary_join(
            arrays.to_list_array(words.cast(pa.string()), [len(words)]), " "
        )[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = arrays.lengths_to_offsets(arrays.byte_lengths(words) + 1)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    shingle_starts = arrays.segment_indices(
        arrays.lengths_to_offsets(word_counts)[:-1], shingle_counts
    )
    spans = map(
        slice,
        word_starts[shingle_starts].tolist(),
        (
            word_starts[shingle_starts + np.repeat(shingle_widths, shingle_counts)] - 1
        ).tolist(),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(joined_words.__getitem__, spans),
            repeat(_HASH_SEED),
        ),
        "<u8",
        len(shingle_starts),
    )

    # Count set bits with a histogram of byte values, which takes 8 passes over the hashes instead of 64.
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for batch in arrays.slices(shingle_counts, len(shingle_starts), most_rows=4096):
        bin_offsets = arrays.segment_ids(shingle_counts[batch]) * 256
        for byte_index, byte_values in enumerate(
            hashes[offsets[batch.start] : offsets[batch.stop]]
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        ):
            bit_counts = (
                np.bincount(
                    bin_offsets + byte_values,
                    minlength=len(shingle_counts[batch]) * 256,
                ).reshape(-1, 256)
                @ _BYTE_BITS
            )
            fingerprints[batch, byte_index] = np.packbits(
                2 * bit_counts > shingle_counts[batch, None], 1, "little"
            )[:, 0]
    return fingerprints.view("<i8")[:, 0]


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    distance: int = 2,
    cell_size: int = 32_768,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``distance``. They are deduplicated
    before indexing, so exact duplicates add no cost. Null and blank texts have fingerprint 0 and are
    matched like any other. Null ids are ignored when choosing ``component_id``, duplicate rows are kept,
    and other columns are ignored. Long texts are hashed in full, and empty input gives empty output.
    """
    fingerprints_df = _fingerprint_documents(docs, col(id_col), text_col, shingle_words)
    groups_df = lookup_join(
        fingerprints_df,
        _find_component_representatives(fingerprints_df, distance, cell_size),
        ["fingerprint"],
        "inner",
    )
    return groups_df.select(
        col("id").alias(id_col), "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    distance: int = 2,
    cell_size: int = 32_768,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group: the one with the smallest id, with all its columns.

    Null ids sort first. Ties between rows with the same id and text are broken arbitrarily.
    """
    doc_key = struct(
        col(id_col).alias("id"), xxhash64(text_col, isnull(text_col)).alias("version")
    )
    representatives_df = _find_component_representatives(
        _fingerprint_documents(docs, doc_key, text_col, shingle_words),
        distance,
        cell_size,
    )
    # A plain string join key lets dropDuplicates reuse the join's partitioning, so the texts are shuffled only once.
    keyed_df = docs.select(to_json(doc_key).alias("key"), struct("*").alias("row"))
    matched_df = keyed_df.join(
        representatives_df.select(to_json("leader").alias("key")).distinct(), "key"
    )
    return matched_df.dropDuplicates(["key"]).select("row.*")


def _fingerprint_documents(
    docs: DataFrame, doc_key: Column, text_col: str, shingle_words: int
) -> DataFrame:
    configure_text_session(docs.sparkSession)
    return materialize(
        docs.select(
            doc_key.alias("id"),
            simhash_fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )


def _find_component_representatives(
    fingerprints_df: DataFrame, distance: int, cell_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the smallest ``id`` in its connected component."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("first"))
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), distance, cell_size)
    )
    connected_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives_df = lookup_join(
        connected_df,
        connected_df.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
        "inner",
    )
    singletons_df = distinct_df.join(connected_df, "fingerprint", "left_anti").select(
        "fingerprint", col("first").alias("leader")
    )
    return singletons_df.unionByName(representatives_df.select("fingerprint", "leader"))
