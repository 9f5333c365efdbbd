"""Tests that compare conversation repair with an exhaustive search. All turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.support import assert_same_rows, group_rows, collect_rows
from tillstream.llm import trellis
from tillstream.llm.conversations import (
    _assign_spans,
    audit_repairs,
    repair_conversations,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def detect_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in seen
        is_truncated = non_whitespace and non_whitespace[-1] not in ".!?"
        faults.append(
            "blank"
            if not non_whitespace
            else "duplicate" if is_duplicate else "truncated" if is_truncated else None
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple[str, str]],
) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, audit string and lines of the minimum-cost repair.

    The search keeps only the best partial repair for each normalized role prefix.
    """

    def extend_repairs(repairs: dict, options: list[tuple]) -> dict:
        next_repairs = {}
        for (role_prefix, (cost, audit, lines)), (
            edit_cost,
            edit,
            role,
            text,
        ) in product(repairs.items(), options):
            next_prefix = re.sub(
                "(ua)+",
                "ua",
                role_prefix + (role[:1] or "?" if edit in ("K", "R", "I") else ""),
            )
            if re.fullmatch("s?(ua)?u?", next_prefix):
                repair = (
                    cost + edit_cost,
                    audit + edit,
                    (*lines, f"{role}:{text}") if edit not in ("D", "") else lines,
                )
                next_repairs[next_prefix] = min(
                    next_repairs.get(next_prefix, repair), repair
                )
        return next_repairs

    insertions = [(0, "", "", ""), (2, "I", "user", ""), (2, "I", "assistant", "")]
    repairs = extend_repairs(extend_repairs({"": (0, "", ())}, insertions), insertions)
    for (role, text), fault in zip(turns, detect_faults(turns)):
        penalty = int(fault == "truncated")
        keep_or_relabel = [
            (penalty, "K", role, text),
            (2 + penalty, "R", "user", text),
            (2 + penalty, "R", "assistant", text),
        ]
        repairs = extend_repairs(
            repairs,
            [
                (3, "D", "", ""),
                *([] if fault in ("blank", "duplicate") else keep_or_relabel),
            ],
        )
        repairs = extend_repairs(extend_repairs(repairs, insertions), insertions)
    return min(
        repair
        for role_prefix, repair in repairs.items()
        if re.fullmatch("(s?(ua)+)?", role_prefix)
    )


def compute_expected_audit(conv_id: int | None, rows: list[tuple]) -> dict:
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for _, turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, _, _ in rows if has_number}
    turns = [row[2:] for row in rows]
    (cost, audit, lines), faults = find_min_cost_repair(turns), detect_faults(turns)
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def assert_audit_matches_reference(spark, rows: list[tuple], **sizes) -> None:
    extra_columns = (
        f"1 AS {name}" for name in [*CONFLICTING_COLUMN_NAMES, "span", "step"]
    )
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr("*", *extra_columns)
    expected = [
        compute_expected_audit(*group)
        for group in group_rows(rows, lambda row: row[0]).items()
    ]
    assert_same_rows(
        collect_rows(audit_repairs(repair_conversations(turns_df, **sizes))), expected
    )


def generate_noisy_conversation(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", None]
    endings = [".", "!", "? \n", ".", " é", ".\xa0"]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, -turn, turn // 2]),
            rng.choice(roles),
            rng.choice(
                [f"text {rng.randrange(num_turns)}{rng.choice(endings)}"] * 9
                + [None, " \t\x0b"]
            ),
        )
        for turn in range(num_turns)
    ]


def test_all_short_role_patterns_get_min_cost_repair_with_lexicographic_tiebreak(spark):
    turn_variants = [
        (role, ending)
        for role in ("system", "user", "assistant", "tool")
        for ending in (".", "")
    ]
    patterns = [
        pattern
        for length in range(1, 5)
        for pattern in product([*turn_variants[:-1], ("user", None)], repeat=length)
    ]
    rows = [
        (conv_id, turn, role, "" if ending is None else f"turn {turn}{ending}")
        for conv_id, pattern in enumerate(patterns)
        for turn, (role, ending) in enumerate(pattern)
    ]
    assert_audit_matches_reference(spark, rows)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"chunk_turns": 1, "span_turns": 7}, {"chunk_turns": 5, "span_bytes": 40}],
)
def test_edge_case_rows_match_reference_across_chunk_and_span_sizes(spark, sizes):
    rng = random.Random(3)
    rows = [
        row
        for conv_id in [None, *range(60)]
        for row in generate_noisy_conversation(rng, conv_id, rng.randint(1, 40))
    ]
    rows += [(100, turn, "user", f"{turn}.") for turn in range(101)] + [
        (101, 4, "user", "Again.")
    ] * 50
    rows += [
        (102, 0, "user", "long " * 400_000 + "?"),
        (102, 2**62, "assistant", "Yes."),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    try:
        assert_audit_matches_reference(spark, rows + rows[:30], **sizes)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_edit_rows_describe_repaired_conversation(spark):
    rows = [
        (0, "system", "Be bri"),
        (1, "assistant", "Hello."),
        (4, "user", "Why?"),
        (5, "user", "Why?"),
    ]
    turns_df = spark.createDataFrame(
        [("chat", *row) for row in rows], "name string, n int, who string, said string"
    )
    edits_df = repair_conversations(turns_df, "name", "n", "who", "said").orderBy(
        "step"
    )
    assert [
        tuple(row)
        for row in edits_df.select(
            "edit", "cost", "role", "text", "turn", "fault", "gaps"
        ).collect()
    ] == [
        ("K", 1, "system", "Be bri", 0, "truncated", 0),
        ("I", 2, "user", "", None, None, None),
        ("K", 0, "assistant", "Hello.", 1, None, 0),
        ("K", 0, "user", "Why?", 4, None, 2),
        ("D", 3, "user", "Why?", 5, "duplicate", 0),
        ("I", 2, "assistant", "", None, None, None),
    ]


def test_empty_input_returns_empty_output(spark):
    assert_audit_matches_reference(spark, [])


def test_fix_up_passes_match_sequential_costs_and_stop_early_on_rank_convergence():
    mixed_codes = np.random.default_rng(0).integers(0, 9, 10_000)
    constant_codes = np.full(10_000, 2)
    pass_counts = []
    for codes in mixed_codes, constant_codes:
        args = codes, np.array([len(codes)]), trellis.CLOSING_COSTS[None]
        chunked = trellis.backward_costs(*args, 101)
        sequential = trellis.backward_costs(*args, len(codes))
        assert (chunked.behind == sequential.behind).all() and (
            chunked.opening == sequential.opening
        ).all()
        pass_counts.append(chunked.passes)
    assert pass_counts[0] == 2 and pass_counts[1] > 50


def test_conversation_of_duplicate_rows_is_split_across_spans(spark):
    rows = spark.sql(
        "SELECT struct(1 AS id) AS conversation, 0L AS turn, 'user' AS role, 'A' AS text FROM range(3000)"
    )
    sizes = [
        row["count"]
        for row in _assign_spans(rows, None, 100, 1 << 20)
        .groupBy("span")
        .count()
        .collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) <= 100
