"""Find minimum-cost edits for batches of turn sequences using rank-convergent Viterbi (Maleki et al., 2014).

The role initials of a valid conversation match ``(s?(ua)+)?``, which a four-state automaton
accepts. A cost vector holds the remaining cost of the conversation from each state. Adding a
constant to it does not change any decision, so vectors are normalized to a minimum of zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, segment_ids, segment_indices

EDIT_COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
TRUNCATION_COST = 1

START, PRIMED, ASKED, ANSWERED = STATES = range(4)

# A turn's code is the 1-based index of its role initial (0 for other roles) plus its defect flag, if any.
ROLE_INITIALS = "sua"
TRUNCATED, UNUSABLE = 4, 8

# Possible moves at a turn: insertions before it, then an edit of the turn itself. Ties go to the first move.
MOVES = sorted("I" * insertions + edit for insertions in range(3) for edit in "DKR")

_INFEASIBLE_COST = 1000


def _advance_with_expected_turn(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


def _compute_transition(code: int, state: int, move: str) -> tuple[int, int]:
    """Return the cost of a move and the resulting state."""
    cost = sum(map(EDIT_COSTS.get, move))
    role_initial = f"?{ROLE_INITIALS}"[code % TRUNCATED]
    for _ in move[:-1]:
        state = _advance_with_expected_turn(state)
    if move[-1] == "D":
        return cost, state
    cost += (
        _INFEASIBLE_COST if code == UNUSABLE else TRUNCATION_COST * (code >= TRUNCATED)
    )
    if move[-1] == "R" or role_initial == ("a" if state == ASKED else "u"):
        return cost, _advance_with_expected_turn(state)
    return cost if (state, role_initial) == (START, "s") else _INFEASIBLE_COST, PRIMED


_TRANSITIONS = [
    [[_compute_transition(code, state, move) for move in MOVES] for state in STATES]
    for code in range(UNUSABLE + 1)
]
_COSTS, _TARGETS = np.moveaxis(np.array(_TRANSITIONS, np.int16), -1, 0)
# Minimum transition cost, indexed by turn code, source state and target state.
_STEP_COSTS = np.stack(
    [
        np.where(_TARGETS == target, _COSTS, _INFEASIBLE_COST).min(-1)
        for target in STATES
    ],
    -1,
)

# Insertions needed from each state to complete the conversation after the last turn.
CLOSING_INSERTIONS = [0, 2, 1, 0]
CLOSING_COSTS = np.array(CLOSING_INSERTIONS, np.int16) * EDIT_COSTS["I"]


def _backward_step(codes: np.ndarray, costs_after: np.ndarray) -> np.ndarray:
    costs_before = (_STEP_COSTS[codes] + costs_after[:, None, :]).min(2)
    return costs_before - costs_before.min(1, keepdims=True)


def _enumerate_cost_vectors() -> np.ndarray:
    reachable = [tuple(CLOSING_COSTS)]
    codes = np.arange(UNUSABLE + 1)
    for vector in reachable:
        reachable += sorted(
            set(map(tuple, _backward_step(codes, np.array([vector])))) - set(reachable)
        )
    return np.array(reachable, np.int16)


# The small set of cost vectors reachable in any conversation. The first is :data:`CLOSING_COSTS`.
COST_VECTORS = _enumerate_cost_vectors()


class BackwardCosts(NamedTuple):
    """Cost vectors after each turn (``behind``) and at the start of each sequence (``opening``), plus the pass count."""

    behind: np.ndarray
    opening: np.ndarray
    passes: int


class Path(NamedTuple):
    """For each turn, the index of its move in :data:`MOVES` and the states before and after that move."""

    moves: np.ndarray
    before: np.ndarray
    after: np.ndarray


def backward_costs(
    codes: np.ndarray,
    lengths: np.ndarray,
    closing_costs: np.ndarray,
    chunk_turns: int | None = None,
) -> BackwardCosts:
    """Compute backward costs for concatenated non-empty sequences of ``codes``, each with a ``closing_costs`` vector.

    A sequence of n turns is split into chunks, about sqrt(n) by default, and all chunks are processed
    in parallel from a speculative vector. A fix-up pass recomputes each chunk whose assumed vector differs
    from its successor's opening vector, stopping at the turn where the old and new costs converge.
    """
    offsets = lengths_to_offsets(lengths)
    chunk_sizes = (
        np.full(len(lengths), chunk_turns)
        if chunk_turns
        else np.ceil(np.sqrt(lengths)).astype(np.int64)
    )
    chunk_counts = -(-lengths // chunk_sizes)
    seq_ids = segment_ids(chunk_counts)
    chunk_indices = segment_indices(np.zeros_like(chunk_counts), chunk_counts)
    first_turn = offsets[seq_ids] + chunk_indices * chunk_sizes[seq_ids]
    last_turn = np.minimum(first_turn + chunk_sizes[seq_ids], offsets[seq_ids + 1]) - 1

    costs_after = np.full((len(codes), len(STATES)), -1, np.int16)
    opening_costs = np.empty((len(seq_ids), len(STATES)), np.int16)
    pending, passes = np.arange(len(seq_ids)), 0
    assumed_costs = np.where(
        (chunk_indices == chunk_counts[seq_ids] - 1)[:, None], closing_costs[seq_ids], 0
    ).astype(np.int16)
    while len(pending):
        chunks = pending
        positions = last_turn[pending]
        vectors = assumed_costs
        while len(chunks):
            costs_after[positions] = vectors
            vectors = _backward_step(codes[positions], vectors)
            finished = positions == first_turn[chunks]
            opening_costs[chunks[finished]] = vectors[finished]
            active = ~finished & (costs_after[positions - 1] != vectors).any(1)
            chunks = chunks[active]
            positions = positions[active] - 1
            vectors = vectors[active]
        predecessors = pending[chunk_indices[pending] > 0] - 1
        pending = predecessors[
            (
                costs_after[last_turn[predecessors]] != opening_costs[predecessors + 1]
            ).any(1)
        ]
        assumed_costs = opening_costs[pending + 1]
        passes = passes + 1
    return BackwardCosts(costs_after, opening_costs[chunk_indices == 0], passes)


def trace_best_path(
    codes: np.ndarray,
    lengths: np.ndarray,
    costs_after: np.ndarray,
    entry_states: np.ndarray,
) -> Path:
    """Trace the minimum-cost path through each sequence from its entry state, breaking ties lexicographically by move.

    Given the costs after it, each turn maps every state to a next state. These maps are composed with
    a parallel prefix scan, so a sequence of n turns takes log n steps.
    """
    turns = np.arange(len(codes))
    starts = lengths_to_offsets(lengths)[:-1]
    targets = _TARGETS[codes]
    best_moves = (_COSTS[codes] + costs_after[turns[:, None, None], targets]).argmin(2)
    next_states = np.take_along_axis(targets, best_moves[:, :, None], 2)[:, :, 0]
    next_states[starts] = next_states[starts, entry_states][:, None]
    stride = 1
    while stride < lengths.max(initial=0):
        next_states[stride:] = np.take_along_axis(
            next_states[stride:], next_states[:-stride], 1
        )
        stride *= 2
    prev_states = np.roll(next_states[:, 0], 1)
    prev_states[starts] = entry_states
    return Path(best_moves[turns, prev_states], prev_states, next_states[:, 0])
