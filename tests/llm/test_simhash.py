"""Test SimHash fingerprints and their connected components against a brute-force reference."""

import random

import pytest

from tests.llm import plain
from tests.llm.conftest import make_edge_case_rows
from tests.support import assert_same_rows, group_rows, collect_rows
from tillstream.llm.hamming import find_hamming_edges
from tillstream.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillstream.operators.graphs import connected_components


def make_clustered_fingerprints() -> set[int]:
    """Return signed 64-bit fingerprints: random values, a dense cluster, random walks and boundary values."""
    rng = random.Random(0)
    values = {rng.getrandbits(64) for _ in range(200)} | {
        0,
        1,
        2**63,
        2**64 - 1,
        2**63 - 1,
    }
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 12)
    values |= {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 4))
        for _ in range(150)
    }
    for value in [rng.getrandbits(64) for _ in range(10)]:
        for _ in range(25):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    return {value - 2**64 * (value >= 2**63) for value in values}


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 2), (3, 100), (0, 1000)])
def test_hamming_index_components_match_brute_force(spark, distance, cell_size):
    fingerprints = make_clustered_fingerprints()
    edges_df = find_hamming_edges(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        distance,
        cell_size,
    )
    groups = group_rows(
        collect_rows(connected_components(edges_df)), lambda row: row["component"]
    ).values()
    expected = {
        group
        for group in plain.find_connected_components(fingerprints, distance)
        if len(group) > 1
    }
    assert {frozenset(row["node"] for row in group) for group in groups} == expected


def test_groups_and_drops_near_duplicates_in_edge_case_rows(spark, odd):
    long_text = make_edge_case_rows()[9][1]
    extra_rows = [
        (100 + n, f"{long_text} extra{n}", None, None, None) for n in range(3)
    ]
    docs_df = odd.unionByName(
        spark.createDataFrame(extra_rows, odd.schema[:5]), allowMissingColumns=True
    )
    fingerprints = [
        (doc_id, plain.simhash(text))
        for doc_id, text, *_ in make_edge_case_rows() + extra_rows
    ]
    groups = plain.find_connected_components({value for _, value in fingerprints}, 2)
    expected = []
    for group in groups:
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            {"doc_id": doc_id, "fingerprint": value, "component_id": min_id}
            for doc_id, value in members
        ]
    actual = [
        row | {"fingerprint": row["fingerprint"] % 2**64}
        for row in collect_rows(near_duplicate_groups(docs_df))
    ]
    assert_same_rows(actual, expected)
    assert {row["component_id"] for row in actual if (row["doc_id"] or 0) >= 100} == {
        19
    }

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    deduped_fingerprints = [
        plain.simhash(row["text"]) for row in collect_rows(deduped_df)
    ]
    assert [
        sum(value in group for value in deduped_fingerprints) for group in groups
    ] == [1] * len(groups)


def test_empty_input_returns_no_groups(nothing):
    assert near_duplicate_groups(nothing).count() == 0
