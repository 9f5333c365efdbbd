"""A byte-level BPE vocabulary with batch encoding and decoding."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm import arrays
from tillstream.llm.pretokens import find_split_offsets, find_segment_starts

_NO_MERGE = 1 << 30
# Pre-tokens up to this many bytes use the vectorized path, which applies one merge per pre-token per iteration.
_SHORT_PRETOKEN_BYTES = 48


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class Vocabulary:
    """A BPE vocabulary. ``tokens[id]`` holds a token's bytes, and ``merges`` lists (left id, right id, rank, merged id).

    The adjacent pair with the lowest rank is merged first, with ties going to the leftmost. With
    ``whole_pieces``, a pre-token that is already in the vocabulary skips merging. Files are read on
    the driver, and the lookup tables are serialized with the tasks.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int, int, int]],
        whole_pieces: bool,
    ):
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        left, right, ranks, merged = np.array(merges, np.int64).reshape(-1, 4).T
        self.tokens = pa.array(tokens, pa.binary())
        self.whole_pieces = whole_pieces
        self.byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int64
        )
        self.pairs = pd.Index(left << 32 | right)
        # Looking up an unknown pair returns index -1, so each table ends with a sentinel entry.
        self.ranks = np.append(ranks, _NO_MERGE)
        self.merged = np.append(merged, -1)

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a file with a Base64 token and its rank (also its id) per line. Any two tokens that form a token can merge."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[a], ranks[b], rank, rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        return cls(_order_tokens_by_id(ranks), merges, whole_pieces=True)

    @classmethod
    def from_json(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE file in the ``tokenizers`` format. Special tokens are treated as ordinary text."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            model["type"] != "BPE"
            or config.get("normalizer")
            or not is_plain_byte_level
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file stores printable, non-space bytes as themselves and maps the rest, in order, to code points from 256.
        printable_bytes = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 32
        ]
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in printable_bytes), 256)
        )
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        ]
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        return cls(
            _order_tokens_by_id(token_to_id),
            merges,
            whole_pieces=model.get("ignore_merges", False),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text token counts of non-null texts. Duplicate segments are encoded once."""
        data, offsets = arrays.to_byte_buffer(texts)
        starts = find_segment_starts(data, offsets)
        segment_codes, segments = arrays.factorize(
            arrays.from_byte_buffer(data, starts)
        )
        (split_offsets, split_counts), (segment_data, segment_offsets) = (
            find_split_offsets(segments),
            arrays.to_byte_buffer(segments),
        )
        piece_offsets = np.sort(
            np.concatenate(
                [
                    segment_offsets,
                    np.repeat(segment_offsets[:-1], split_counts) + split_offsets,
                ]
            )
        )
        ids, counts = self._encode_pieces(
            arrays.from_byte_buffer(segment_data, piece_offsets)
        )
        counts = arrays.segment_sums(counts, split_counts + 1)
        tokens_per_text = arrays.segment_sums(
            counts[segment_codes], np.diff(np.searchsorted(starts, offsets))
        )
        return (
            arrays.to_list_array(ids, counts).take(segment_codes).flatten().to_numpy(),
            tokens_per_text,
        )

    def encode_marked(
        self, data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
    ) -> pa.Array:
        """Return a list of token ids for each text delimited by ``offsets``. ``start_mask`` flags where pre-tokens start."""
        starts = np.append(np.flatnonzero(start_mask), len(data))
        piece_codes, pieces = arrays.factorize(arrays.from_byte_buffer(data, starts))
        ids = arrays.to_list_array(*self._encode_pieces(pieces)).take(piece_codes)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(starts, offsets)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to raw bytes. Null lists stay null, and unknown ids raise an error."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        data, offsets = arrays.to_byte_buffer(
            self.tokens.take(pc.list_flatten(ids)).fill_null(b"")
        )
        return pc.if_else(
            ids.is_valid(),
            arrays.from_byte_buffer(data, offsets[arrays.lengths_to_offsets(lengths)]),
            None,
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, starting with one symbol per byte. A merge sets its left symbol to the new id and its right to -1."""
        data, offsets = arrays.to_byte_buffer(pieces)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        symbols = self.byte_ids[data]
        needs_merge = lengths > 1
        if self.whole_pieces:
            piece_ids = (
                pc.index_in(pieces, value_set=self.tokens).fill_null(-1).to_numpy()
            )
            symbols[np.repeat(piece_ids >= 0, lengths)] = -1
            symbols[starts[piece_ids >= 0]] = piece_ids[piece_ids >= 0]
            needs_merge &= piece_ids < 0
        is_short = needs_merge & (lengths <= _SHORT_PRETOKEN_BYTES)
        positions = arrays.segment_indices(starts[is_short], lengths[is_short])
        symbols[positions] = self._merge_side_by_side(
            symbols[positions], lengths[is_short]
        )
        if (long_indices := np.flatnonzero(needs_merge & ~is_short)).size:
            merge_table = dict(
                zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
            )
            for start, stop in zip(starts[long_indices], offsets[long_indices + 1]):
                symbols[start:stop] = _merge_by_heap(
                    symbols[start:stop].tolist(), merge_table
                )
        return symbols[symbols >= 0].astype(np.int32), arrays.segment_sums(
            symbols >= 0, lengths
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized BPE merges to a batch of pre-tokens.

        Symbols form linked lists that end at a shared sentinel. A pair's sort key packs its rank into
        the high 32 bits and its position into the low 32 bits.
        """
        sentinel = len(symbols)
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        symbols, next_pos, prev_pos = (
            np.append(symbols, -1),
            np.arange(1, sentinel + 2),
            np.arange(-1, sentinel),
        )
        next_pos[starts + lengths - 1] = next_pos[sentinel] = prev_pos[starts] = (
            sentinel
        )
        keys = np.empty(sentinel + 1, np.int64)
        merged_ids = np.empty(sentinel + 1, np.int64)

        def update_pairs(positions: np.ndarray) -> None:
            pair_indices = self.pairs.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            keys[positions], merged_ids[positions] = (
                self.ranks[pair_indices] << 32 | positions,
                self.merged[pair_indices],
            )

        update_pairs(np.arange(sentinel + 1))
        while len(starts):
            # Finished pre-tokens between active ones have no mergeable pairs, so they do not affect the minimum.
            min_keys = np.minimum.reduceat(keys, starts)
            active = min_keys < _NO_MERGE << 32
            starts = starts[active]
            left = min_keys[active] & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right], keys[right] = (
                merged_ids[left],
                -1,
                _NO_MERGE << 32,
            )
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors] = left
            update_pairs(np.concatenate([left, prev_pos[left]]))
        return symbols[:sentinel]


def _order_tokens_by_id(token_to_id: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        tokens[token_id] = token
    return tokens


def _merge_by_heap(
    symbols: list[int], merge_table: dict[int, tuple[int, int]]
) -> list[int]:
    """Apply BPE merges to one long pre-token in O(n log n) time using a min-heap."""
    sentinel = len(symbols)
    symbols, next_pos, prev_pos, heap = (
        [*symbols, -1],
        [*range(1, sentinel + 1), sentinel],
        [sentinel, *range(sentinel)],
        [],
    )

    def push_pair(pos: int) -> None:
        if (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in merge_table:
            heapq.heappush(heap, (merge_table[pair][0], pos, pair))

    for position in range(sentinel):
        push_pair(position)
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = next_pos[left]
        if symbols[left] << 32 | symbols[right] == pair:
            symbols[left], symbols[right] = merge_table[pair][1], -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_pair(left)
            push_pair(prev_pos[left])
    return symbols[:sentinel]
