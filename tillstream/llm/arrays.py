"""Vectorized helpers for text batches within a task: ragged arrays, byte buffers and word splitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Peak working memory is a small multiple of this size or of the longest text, whichever is larger.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start .. start + length - 1`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` by segment. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    if len(values):
        sums[lengths > 0] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=sums.dtype
        )
    return sums


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return a zero-based code for each value, assigned in order of first appearance, and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the :func:`factorize` codes for pairs of non-negative 32-bit integers."""
    return factorize(left.astype(np.int64) << 32 | right)[0]


def is_repeat(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the :func:`factorize` codes that already occurred earlier in the array."""
    mask = np.zeros(len(codes), bool)
    mask[1:] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return mask


def fill_null_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Combine any chunks into a single array and replace nulls with empty strings."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return texts.fill_null("") if texts.null_count else texts


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and their offsets. ``texts`` must not contain nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def slices(
    sizes: np.ndarray, max_size: int = SLICE_BYTES, most_rows: int = 1 << 30
) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Iterate over the texts in size-bounded slices, with nulls replaced by empty strings."""
    texts = fill_null_texts(texts)
    return (texts[row_slice] for row_slice in slices(byte_lengths(texts), max_bytes))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(trimmed)
    is_blank = byte_lengths(trimmed) == 0
    words = word_lists.flatten()
    # Splitting a blank text yields one empty string, which must not count as a word.
    return words.filter(byte_lengths(words) > 0) if is_blank.any() else words, np.diff(
        word_lists.offsets
    ) - is_blank


def build_byte_class_table(*byte_classes: bytes) -> np.ndarray:
    """Build a lookup table from byte value to class index. Unlisted bytes map to ``len(byte_classes)``."""
    table = np.full(256, len(byte_classes), np.uint8)
    for class_index, members in enumerate(byte_classes):
        table[list(members)] = class_index
    return table


def count_byte_classes(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Count each text's bytes by :func:`build_byte_class_table` class, returning a ``[class, text]`` matrix."""
    data, offsets = to_byte_buffer(texts)
    num_classes = int(table.max()) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bin_indices += table[data]
    return (
        np.bincount(bin_indices, minlength=len(texts) * num_classes)
        .reshape(-1, num_classes)
        .T
    )
