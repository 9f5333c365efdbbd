"""Pre-tokenize texts for byte-level BPE, either whole or in overlapping chunks.

Positions are UTF-8 byte offsets. Boundaries are stored as a boolean mask that marks the first byte of each pre-token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillstream.llm import arrays

# The split pattern used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER, _OTHER, _MAYBE_SPACE = range(3)


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from a character's last two bytes to its class, as far as two bytes determine it."""
    table = np.full((256, 256), _OTHER, np.uint8)
    for code_point in range(0x3001):
        char, (*prev_byte, last_byte) = chr(code_point), chr(code_point).encode()[-2:]
        if char.isspace() or (code_point < 0x800 and char.isalpha()):
            table[prev_byte or slice(None), last_byte] = (
                _MAYBE_SPACE if char.isspace() else _LETTER
            )
    return table.ravel()


_CHAR_CLASS_TABLE = _build_char_class_table()


def find_segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offsets of segments that can be pre-tokenized independently, plus the final end offset.

    It is safe to split between a letter and an ASCII non-letter, or between a non-whitespace
    character and whitespace, because no match spans or looks ahead past such a boundary.
    """
    is_start = np.zeros(len(data) + 1, bool)
    non_letters = np.flatnonzero(((data | 32) - np.uint8(97) >= 26) & (data < 128))
    prev_class = _CHAR_CLASS_TABLE[
        data.take(non_letters - 2, mode="wrap").astype(np.uint16) << 8
        | data[non_letters - 1]
    ]
    is_space = ((byte := data[non_letters]) == 32) | (byte - np.uint8(9) < 5)
    is_start[non_letters] = (prev_class == _LETTER) | (
        is_space & (prev_class == _OTHER)
    )
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def find_split_offsets(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment-relative offsets where :data:`SPLIT_PATTERN` splits, and the split count per segment."""
    is_single_word = pc.match_substring_regex(
        segments.view(pa.string()), r"^ ?\pL+$"
    ).to_numpy(zero_copy_only=False)
    findall = regex.compile(SPLIT_PATTERN).findall
    split_offsets = []
    split_counts = []
    for segment in segments.filter(~is_single_word).to_pylist():
        matches = findall(segment.decode(errors="surrogateescape"))
        position = 0
        split_counts.append(len(matches) - 1)
        for match in matches[:-1]:
            position += len(match.encode(errors="surrogateescape"))
            split_offsets.append(position)
    counts = np.zeros(len(segments), np.int64)
    counts[~is_single_word] = split_counts
    return np.array(split_offsets, np.int64), counts


def mark_pretokens(texts: pa.Array) -> np.ndarray:
    """Return a mask of pre-token starts over the texts' concatenated bytes. Duplicate segments are scanned once."""
    data, offsets = arrays.to_byte_buffer(texts)
    starts = find_segment_starts(data, offsets)
    codes, unique_segments = arrays.factorize(arrays.from_byte_buffer(data, starts))
    split_offsets, counts = find_split_offsets(unique_segments)
    split_segments = np.flatnonzero(counts[codes])
    first_split = arrays.lengths_to_offsets(counts)[codes[split_segments]]
    num_splits = counts[codes[split_segments]]
    mask = np.zeros(len(data), bool)
    mask[starts[:-1]] = mask[
        np.repeat(starts[split_segments], num_splits)
        + split_offsets[arrays.segment_indices(first_split, num_splits)]
    ] = True
    return mask


class Chunks(NamedTuple):
    """Ordered byte ranges over concatenated texts. ``follows`` flags chunks that continue the previous chunk's text."""

    starts: np.ndarray
    ends: np.ndarray
    follows: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, size: int, overlap: int
    ) -> Chunks:
        """Split texts at character boundaries into chunks of about ``size`` bytes plus ``overlap`` trailing bytes."""
        lengths = np.diff(offsets)
        counts = np.maximum(-((overlap - lengths) // size), lengths > 0)
        text_index = arrays.segment_ids(counts)
        chunk_index = arrays.segment_indices(np.zeros_like(counts), counts)
        starts, text_ends = (
            offsets[text_index] + chunk_index * size,
            offsets[text_index + 1],
        )

        def align_to_char_boundary(positions: np.ndarray) -> np.ndarray:
            for _ in range(3):
                positions = positions + (
                    (positions < text_ends)
                    & (data.take(positions, mode="clip") & 0xC0 == 0x80)
                )
            return positions

        ends = align_to_char_boundary(np.minimum(starts + size + overlap, text_ends))
        starts = np.where(chunk_index > 0, align_to_char_boundary(starts), starts)
        return cls(*(field[starts < ends] for field in (starts, ends, chunk_index > 0)))

    def marks(self, data: np.ndarray) -> np.ndarray:
        """Pre-tokenize each chunk independently and return the concatenated boundary masks."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        return mark_pretokens(
            arrays.from_byte_buffer(
                _gather_ranges(data, self.starts, self.ends), offsets
            )
        )

    def stitched(self, data: np.ndarray, chunk_masks: np.ndarray) -> np.ndarray:
        """Stitch ``chunk_masks`` into the exact boundary mask of the full texts.

        A chunk may start inside a pre-token, and its last boundary may be caused by truncation. The
        pattern has no lookbehind, so a chunk is synchronized once it shares the previous chunk's last
        reliable boundary. If an overlap is too short for that, only the affected chunks are merged
        and rescanned.
        """
        starts, ends, follows = self
        while True:
            offsets = arrays.lengths_to_offsets(ends - starts)
            boundaries = np.flatnonzero(chunk_masks)
            last_reliable = boundaries[
                np.maximum(np.searchsorted(boundaries, offsets[1:]) - 2, 0)
            ]
            sync_points = np.where(
                follows,
                np.roll(starts + np.maximum(last_reliable - offsets[:-1], 0), 1),
                starts,
            )
            sync_indices = offsets[:-1] + np.maximum(sync_points - starts, 0)
            is_synced = ~follows | (
                (sync_points >= np.maximum(starts, np.roll(sync_points, 1)))
                & chunk_masks[sync_indices]
            )
            if is_synced.all():
                return _gather_ranges(
                    chunk_masks,
                    sync_indices,
                    sync_indices + np.diff(sync_points, append=len(data)),
                )
            first = np.flatnonzero(is_synced)
            last = np.append(first[1:], len(starts)) - 1
            starts = starts[first]
            ends = ends[last]
            follows = follows[first]
            is_merged = last > first
            mask_starts = offsets[first]
            mask_starts[is_merged] = (
                len(chunk_masks)
                + arrays.lengths_to_offsets((ends - starts)[is_merged])[:-1]
            )
            rescanned = Chunks(
                starts[is_merged], ends[is_merged], follows[is_merged]
            ).marks(data)
            chunk_masks = _gather_ranges(
                np.concatenate([chunk_masks, rescanned]),
                mask_starts,
                mask_starts + ends - starts,
            )


def mark_pretokens_chunked(texts: pa.Array, size: int, overlap: int) -> np.ndarray:
    """Compute :func:`mark_pretokens` by scanning overlapping chunks in one batch and stitching the results."""
    data, offsets = arrays.to_byte_buffer(texts)
    chunks = Chunks.of(data, offsets, size, overlap)
    return chunks.stitched(data, chunks.marks(data))


def overlapping_chunks(
    text: bytes, size: int, overlap: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the start offset and bytes of each of a text's :class:`Chunks`, for distribution across tasks."""
    chunks = Chunks.of(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), size, overlap
    )
    return (
        (start, text[start:end])
        for start, end in dict(
            zip(chunks.starts.tolist(), chunks.ends.tolist())
        ).items()
    )


def stitch_chunks(
    chunks: Sequence[tuple[int, bytes, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Reassemble a text's bytes and exact boundary mask from its ordered ``(start, bytes, mask)`` chunks."""
    starts, ends = np.array(
        [(start, start + len(chunk)) for start, chunk, _ in chunks]
    ).T
    data = np.zeros(ends[-1], np.uint8)
    for start, chunk, _ in chunks:
        data[start : start + len(chunk)] = np.frombuffer(chunk, np.uint8)
    return data, Chunks(starts, ends, starts > 0).stitched(
        data, np.concatenate([mask for *_, mask in chunks])
    )


def _gather_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            values[:0],
            *(values[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
        ]
    )
