"""Hamming-distance self-join of 64-bit fingerprints, using a Gray-order hierarchical index.

When fingerprints are sorted by Gray rank, neighbours share many bits. Each index node covers a
contiguous range and stores its common bits as a ``mask`` and a ``pattern``. A child's common bits
include its parent's, so the lower bound on the distance between two nodes can only grow with
depth. Once it exceeds the threshold, the node pair is pruned with all its descendants (Tang et
al., 2015). The upper levels are traversed with Spark joins, and each pair of cells within a task.

Two fingerprints at distance d match on at least one of d + 1 bit blocks. The index is therefore
built d + 1 times, each with a different block rotated to the front, and a mismatch in the leading
block also prunes a pair. This keeps the work per fingerprint nearly constant as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
)

from tillstream.llm.frames import rows_before
from tillstream.sources.scratch import materialize

_UPPER_FAN_OUT, _CELL_FAN_OUT = 16, 4
_PAIR_BATCH_SIZE = 1 << 15
_SIGN_BIT = -(1 << 63)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 32_768
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``fingerprint`` values, with ``a < b``.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    Each task returns a spanning forest of the pairs it finds, so a dense cluster produces about one
    edge per member. No task holds more than two cells of ``cell_size`` fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63")
    block_bits = 64 // (max_distance + 1)
    prefix_mask = _SIGN_BIT >> (block_bits - 1)
    n_rows = fingerprints.count()
    cells = materialize(
        _build_cells(
            fingerprints,
            [i * block_bits for i in range(max_distance + 1)],
            n_rows,
            cell_size,
        )
    )
    pairs = _find_close_cell_pairs(
        cells, -(-n_rows // cell_size), max_distance, prefix_mask
    )
    for side in "left", "right":
        members = cells.select(
            "shift", col("node").alias(side), col("members").alias(f"{side}_members")
        )
        pairs = pairs.join(members, ["shift", side])

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shift, *sides in zip(
                batch["shift"].to_pylist(),
                batch["left_members"],
                batch["right_members"],
            ):
                left, right = (side.values.to_numpy().view(np.uint64) for side in sides)
                yield _build_spanning_forest(
                    left,
                    right,
                    shift,
                    max_distance,
                    np.int64(prefix_mask).view(np.uint64),
                )

    return pairs.select("shift", "left_members", "right_members").mapInArrow(
        generate_edges, "a long, b long"
    )


def _build_cells(
    fingerprints: DataFrame, shifts: list[int], n_rows: int, cell_size: int
) -> DataFrame:
    """Split each rotation's Gray-ordered fingerprints into cells of ``cell_size``, numbered by ``node``.

    Cells are sized by row count, so a dense region spans many cells.
    """
    rotated = expr(
        "shiftleft(fingerprint, shift) | IF(shift = 0, 0L, shiftrightunsigned(fingerprint, 64 - shift))"
    )
    df = fingerprints.select("fingerprint", explode(lit(shifts)).alias("shift"))
    df = df.select("shift", rotated.alias("code"), rotated.alias("rank"))
    for bits in 1, 2, 4, 8, 16, 32:
        df = df.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", bits))
        )
    df = df.withColumn("rank", col("rank").bitwiseXOR(_SIGN_BIT))
    # The row id stores the sorted partition's id in the upper bits and the offset within it in the lower 33 bits.
    df = materialize(
        df.orderBy("shift", "rank").withColumn("row", monotonically_increasing_id())
    )
    df = df.withColumn("key", shiftright("row", 33))
    position = col("before") + col("row").bitwiseAND((1 << 33) - 1)
    node = call_function("div", position % max(n_rows, 1), lit(cell_size)).alias("node")
    with_offsets_df = df.join(rows_before(df.groupBy("key").count()), "key")
    return with_offsets_df.groupBy("shift", node).agg(
        bit_and("code").alias("pattern"),
        bitwise_not(bit_and("code").bitwiseXOR(bit_or("code"))).alias("mask"),
        array_sort(collect_list(struct("rank", "code")))["code"].alias("members"),
    )


def _find_close_cell_pairs(
    cells: DataFrame, n_cells: int, max_distance: int, prefix_mask: int
) -> DataFrame:
    """Traverse each rotation's index top-down and return the unpruned cell pairs, with ``left <= right``."""
    levels = [cells.select("shift", "node", "pattern", "mask")]
    while n_cells > _UPPER_FAN_OUT ** len(levels):
        common_mask = bit_and("mask").bitwiseAND(
            bitwise_not(bit_and("pattern").bitwiseXOR(bit_or("pattern")))
        )
        parents = levels[-1].groupBy(
            "shift", expr(f"node div {_UPPER_FAN_OUT}").alias("node")
        )
        levels.append(
            parents.agg(bit_and("pattern").alias("pattern"), common_mask.alias("mask"))
        )

    def key_by_parent(nodes: DataFrame, side: str) -> DataFrame:
        child = struct("node", "pattern", "mask").alias(f"{side}_child")
        return nodes.select(
            "shift", expr(f"node div {_UPPER_FAN_OUT}").alias(side), child
        )

    def child_col(side: str, field: str) -> Column:
        return col(f"{side}_child.{field}")

    pattern_diff = child_col("left", "pattern").bitwiseXOR(
        child_col("right", "pattern")
    )
    masked_diff = pattern_diff.bitwiseAND(child_col("left", "mask")).bitwiseAND(
        child_col("right", "mask")
    )
    is_close = (bit_count(masked_diff) <= max_distance) & (
        masked_diff.bitwiseAND(prefix_mask) == 0
    )
    pairs = cells.filter(col("node") == 0).select(
        "shift", col("node").alias("left"), col("node").alias("right")
    )
    for nodes in reversed(levels):
        for side in "left", "right":
            pairs = pairs.join(key_by_parent(nodes, side), ["shift", side])
        pairs = pairs.filter(
            is_close & (child_col("left", "node") <= child_col("right", "node"))
        )
        pairs = pairs.select(
            "shift",
            child_col("left", "node").alias("left"),
            child_col("right", "node").alias("right"),
        )
    return pairs


def _build_tree_levels(
    codes: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the node patterns and masks of each tree level, bottom-up from the individual fingerprints."""
    levels = [(codes, ~np.zeros_like(codes))]
    and_bits = codes
    or_bits = codes
    for _ in range(depth):
        starts = np.arange(0, len(and_bits), _CELL_FAN_OUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
        levels.append((and_bits, ~(and_bits ^ or_bits)))
    return levels


def iter_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, prefix_mask: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs between two Gray-ordered cells, in batches of bounded size."""
    depth = next(
        depth
        for depth in range(1, 64)
        if _CELL_FAN_OUT**depth >= max(len(left), len(right))
    )
    trees = (_build_tree_levels(left, depth), _build_tree_levels(right, depth))
    is_self_join = np.array_equal(left, right)
    left_child, right_child = np.divmod(np.arange(_CELL_FAN_OUT**2), _CELL_FAN_OUT)
    stack = [(depth - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left_parents, right_parents = stack.pop()
        (left_pattern, left_mask), (right_pattern, right_mask) = (
            trees[0][level],
            trees[1][level],
        )
        a = (left_parents[:, None] * _CELL_FAN_OUT + left_child).ravel()
        b = (right_parents[:, None] * _CELL_FAN_OUT + right_child).ravel()
        is_valid = (
            (a < len(left_pattern))
            & (b < len(right_pattern))
            & ((a <= b) | (not is_self_join))
        )
        a, b = a[is_valid], b[is_valid]
        masked_diff = (
            (left_pattern[a] ^ right_pattern[b]) & left_mask[a] & right_mask[b]
        )
        is_close = (np.bitwise_count(masked_diff) <= max_distance) & (
            masked_diff & prefix_mask == 0
        )
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
        else:
            batch_starts = range(0, len(a), _PAIR_BATCH_SIZE)
            stack += [
                (level - 1, a[i : i + _PAIR_BATCH_SIZE], b[i : i + _PAIR_BATCH_SIZE])
                for i in batch_starts
            ]


def _build_spanning_forest(
    left: np.ndarray,
    right: np.ndarray,
    shift: int,
    max_distance: int,
    prefix_mask: np.uint64,
) -> pa.RecordBatch:
    """Run union-find over two cells and return edges from each component's smallest fingerprint to its other members."""
    codes = np.concatenate([left, right])
    unrotated = codes >> np.uint64(shift) | codes << np.uint64(-shift % 64)
    values, value_ids = np.unique(unrotated.view(np.int64), return_inverse=True)
    roots = np.arange(len(values))
    for a, b in iter_close_pairs(left, right, max_distance, prefix_mask):
        a, b = value_ids[a], value_ids[len(left) + b]
        while (needs_union := roots[a] != roots[b]).any():
            a = roots[a[needs_union]]
            b = roots[b[needs_union]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    is_non_root = roots != np.arange(len(values))
    return pa.record_batch({"a": values[roots[is_non_root]], "b": values[is_non_root]})
