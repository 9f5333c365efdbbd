"""Pack documents into training sequences of several context sizes (Yao et al., 2025).

Documents are partitioned by a seeded hash into groups that fit in memory. Within a group, each is
assigned to the smallest context tier that fits it. Tiers are packed from longest to shortest, and
leftover space in their sequences is filled from the shorter tiers. Each tier's sequences are then
batched into steps, one sequence per data-parallel rank, so attention cost is balanced across ranks.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstream.llm import arrays
from tillstream.llm.frames import configure_text_session
from tillstream.llm.scatter import assign_buckets
from tillstream.llm.vocabulary import Vocabulary

_PIECE_DDL = "start long, length long, doc_tokens long, sequence_id long, offset long, context long, step_id long, rank long"
_ROW_BYTES = 64


class Piece(NamedTuple):
    document: int
    start: int
    length: int


class _PendingPieces:
    """Pieces that are not yet packed, indexed by length. A piece's tier is the smallest context that fits it."""

    def __init__(self):
        self.lengths, self.by_length = [], {}

    def add(self, piece: Piece) -> None:
        if piece.length not in self.by_length:
            insort(self.lengths, piece.length)
        self.by_length.setdefault(piece.length, []).append(piece)

    def longest(self) -> int:
        return self.lengths[-1] if self.lengths else 0

    def take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits. If none fits, split the shortest and requeue the remainder."""
        index = max(bisect_right(self.lengths, capacity) - 1, 0)
        pieces = self.by_length[self.lengths[index]]
        piece = pieces.pop()
        if not pieces:
            del self.by_length[self.lengths.pop(index)]
        if piece.length > capacity:
            self.add(
                Piece(piece.document, piece.start + capacity, piece.length - capacity)
            )
        return piece._replace(length=min(piece.length, capacity))


def plan_steps(
    lengths: Sequence[int], contexts: Sequence[int], ranks: int
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield ``(context size, sequences)`` for each training step, where a sequence is a list of pieces.

    Only the last sequence packed may be partially filled, and at most one step has fewer than ``ranks`` sequences.
    """
    contexts = sorted(set(contexts), reverse=True)
    pending = _PendingPieces()
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, contexts[0]):
            pending.add(Piece(doc_index, start, min(contexts[0], length - start)))
    for context, next_context in zip(contexts, [*contexts[1:], 0]):
        sequences = []
        # Keep adding sequences to the tier until its last step has one for every rank.
        while pending.longest() > next_context or (
            len(sequences) % ranks and pending.longest()
        ):
            sequence, capacity = [], context
            while capacity and pending.longest():
                sequence.append(pending.take(capacity))
                capacity -= sequence[-1].length
            sequences.append(sequence)
        sequences.sort(key=lambda sequence: -sum(piece.length**2 for piece in sequence))
        for step_start in range(0, len(sequences), ranks):
            yield context, sequences[step_start : step_start + ranks]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    contexts: Sequence[int] = (256, 512, 1024),
    end_id: int = 0,
    ranks: int = 8,
    seed: int = 0,
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Each document is terminated with ``end_id``, and every token belongs to exactly one piece.

    The output columns are ``id_col``; the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``; ``sequence_id`` and the piece's ``offset`` in that sequence; the sequence's
    ``context``, ``step_id`` and ``rank``; and the token ``ids`` as little-endian 32-bit integers.

    At most one sequence per group needs padding. A null text produces only ``end_id``, duplicate
    rows and null ids are packed normally, and other columns are ignored. The result is deterministic
    regardless of partitioning or task retries. Each text is encoded by a single task, however long
    it is. Empty input produces an empty result.
    """
    if not contexts or min(contexts) < 1 or ranks < 1:
        raise ValueError("contexts and ranks must be positive")
    configure_text_session(docs.sparkSession)
    texts_df = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    bucketed_df = assign_buckets(
        texts_df,
        "id",
        "text",
        seed=seed,
        bucket_bytes=group_bytes,
        row_bytes=_ROW_BYTES,
    ).rows
    column_names = StructType.fromDDL(_PIECE_DDL).names

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        encoded = [
            vocabulary.encode(batch)
            for batch in arrays.iter_text_slices(group["text"], 2 * group_bytes)
        ]
        ids, counts = (np.concatenate(parts) for parts in zip(*encoded))
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
        counts = counts + 1
        base_id, rows = key[0].as_py() << 32, []
        for step, (context, sequences) in enumerate(
            plan_steps(counts.tolist(), contexts, ranks)
        ):
            for rank, sequence in enumerate(sequences):
                offset = 0
                for piece in sequence:
                    rows.append(
                        (
                            *piece,
                            base_id + step * ranks + rank,
                            offset,
                            context,
                            base_id + step,
                            rank,
                        )
                    )
                    offset += piece.length
        doc_index, start, length, *sequence_columns = np.array(rows, np.int64).T
        tokens = ids[
            arrays.segment_indices(
                arrays.lengths_to_offsets(counts)[doc_index] + start, length
            )
        ]
        columns = dict(
            zip(column_names, [start, length, counts[doc_index], *sequence_columns])
        )
        packed_ids = arrays.from_byte_buffer(
            tokens.view(np.uint8), 4 * arrays.lengths_to_offsets(length)
        )
        return pa.table(
            {"id": group["id"].take(doc_index), **columns, "ids": packed_ids}
        )

    schema = StructType(
        [
            texts_df.schema.toNullable()["id"],
            *StructType.fromDDL(f"{_PIECE_DDL}, ids binary"),
        ]
    )
    pieces_df = (
        bucketed_df.select("key", "draw", "record.*")
        .groupBy("key")
        .applyInArrow(pack_group, schema)
    )
    return pieces_df.withColumnRenamed("id", id_col)
