"""Tests for loading into database tables with constraints. All account data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tests.support import DELETE, make_envelope_batch, get_rejection_reasons
from tillstream.functions.messages import get_header
from tillstream.model import DATABASE_ERRORS_TOPIC
from tillstream.sources.jdbc import JdbcDatabase, JdbcTable
from tillstream.streaming.loading import CONSTRAINT_HEADER, load_envelopes


@pytest.fixture
def calls(monkeypatch) -> Counter:
    """Count staging writes and transactions rejected by the database."""
    counts = Counter()
    original_staged = JdbcDatabase.staged
    original_refuses = JdbcDatabase.refuses_a_value
    monkeypatch.setattr(
        JdbcDatabase,
        "staged",
        lambda *args: counts.update(["staged"]) or original_staged(*args),
    )
    monkeypatch.setattr(
        JdbcDatabase,
        "refuses_a_value",
        lambda *args: counts.update(["failed"]) or original_refuses(*args),
    )
    return counts


def load(spark, database, topics, *records: dict) -> list[tuple]:
    table = JdbcTable(database, "T", ["ID"])
    load_envelopes(
        make_envelope_batch(spark, *records), table, topics, fixed_types=StructType()
    )
    return sorted(map(tuple, table.read().collect()))


def broken(topics) -> dict[int, str]:
    violations_df = (
        topics.read(DATABASE_ERRORS_TOPIC)
        .select("msg_offset", get_header(CONSTRAINT_HEADER).alias("name"))
        .dropna()
    )
    return get_rejection_reasons(topics) | dict(violations_df.collect())


@pytest.mark.parametrize("every", [100, 2])
def test_staging_write_count_is_independent_of_rejected_row_count(
    spark, database, topics, calls, every
):
    database.execute(
        "CREATE TABLE T (ID INT PRIMARY KEY, N INT CONSTRAINT POSITIVE CHECK (N > 0))"
    )
    stored = load(
        spark, database, topics, *({"ID": i, "N": i % every} for i in range(2000))
    )
    assert stored == [(i, i % every) for i in range(2000) if i % every]
    assert broken(topics) == dict.fromkeys(range(0, 2000, every), "POSITIVE")
    assert calls == {"staged": 3}


def test_constraints_are_checked_against_merged_row_for_each_message(
    spark, database, topics, calls
):
    database.execute(
        "CREATE TABLE SHOPS (NAME VARCHAR(9) PRIMARY KEY)",
        "INSERT INTO SHOPS VALUES 'known'",
        "CREATE TABLE T (ID INT PRIMARY KEY, LOW SMALLINT, HIGH INT NOT NULL DEFAULT 10, "
        "SHOP VARCHAR(9) CONSTRAINT LISTED REFERENCES SHOPS, CONSTRAINT RISING CHECK (LOW <= HIGH))",
        "INSERT INTO T VALUES (1, 0, 5, NULL)",
    )
    cases = [
        ({"ID": 1, "LOW": 6}, "RISING"),
        ({"ID": 1, "HIGH": 100}, None),
        ({"ID": 1, "LOW": 50}, None),
        ({"ID": 1, "SHOP": "unknown"}, "LISTED"),
        ({"ID": 1, "HIGH": 60}, None),
        ({"ID": 2, "LOW": 11}, "RISING"),
        ({"ID": 2, "LOW": 9, "SHOP": "known"}, None),
        ({"ID": 2, "LOW": 3, "HIGH": 2}, "RISING"),
        ({"ID": 3, "LOW": -70_000}, "out_of_range"),
    ]
    assert load(spark, database, topics, *(record for record, _ in cases)) == [
        (1, 50, 60, None),
        (2, 9, 10, "known"),
    ]
    assert broken(topics) == {
        offset: violation for offset, (_, violation) in enumerate(cases) if violation
    }
    assert not calls["failed"]


def test_unique_conflicts_favor_existing_row_or_first_writer(
    spark, database, topics, calls
):
    database.execute(
        "CREATE TABLE T (ID INT PRIMARY KEY, LOGIN VARCHAR(9) UNIQUE)",
        "INSERT INTO T VALUES (1, 'held'), (2, 'moved'), (3, 'freed')",
    )
    changes = [
        (4, "held"),
        (2, "new"),
        (5, "moved"),
        (6, "new"),
        (6, "new"),
        (7, "own"),
        (7, "held"),
        (8, "freed"),
    ]
    stored = load(
        spark,
        database,
        topics,
        {"ID": 3, DELETE: True},
        *({"ID": key, "LOGIN": login} for key, login in changes),
    )
    assert stored == [(1, "held"), (2, "new"), (5, "moved"), (7, "own"), (8, "freed")]
    assert (
        get_rejection_reasons(topics) == dict.fromkeys([1, 4, 5, 7], "refused_by_table")
        and not calls["failed"]
    )


def test_trigger_rejections_are_isolated_in_database(spark, database, topics, calls):
    database.execute(
        "CREATE TABLE T (ID INT PRIMARY KEY, N INT)",
        "CREATE TABLE AUDIT (N INT CHECK (N > 0))",
        "CREATE TRIGGER AUDITING AFTER INSERT ON T REFERENCING NEW AS R FOR EACH ROW INSERT INTO AUDIT VALUES (R.N)",
    )
    changes = [(1, 1), (2, 0), (3, 3), (4, 4), (4, -4), (4, -4)]
    assert load(
        spark, database, topics, *({"ID": key, "N": n} for key, n in changes)
    ) == [(1, 1), (3, 3), (4, 4)]
    assert (
        get_rejection_reasons(topics) == dict.fromkeys([1, 4, 5], "refused_by_table")
        and calls["staged"] == 2
    )


def test_deletes_of_referenced_rows_are_rejected_in_bulk(
    spark, database, topics, calls
):
    database.execute(
        "CREATE TABLE T (ID INT PRIMARY KEY, N INT)",
        "CREATE TABLE CASES (ID INT CONSTRAINT OPEN_CASE REFERENCES T)",
        f"INSERT INTO T VALUES {', '.join(f'({i}, 0)' for i in range(100))}",
        "INSERT INTO CASES SELECT ID FROM T WHERE ID < 50",
    )
    stored = load(
        spark,
        database,
        topics,
        *({"ID": i, DELETE: True} for i in range(101)),
        {"ID": 0, "N": 1},
    )
    assert stored == [(0, 1), *((i, 0) for i in range(1, 50))]
    assert (
        broken(topics) == dict.fromkeys(range(1, 50), "OPEN_CASE")
        and not calls["failed"]
    )


TREE = "CREATE TABLE T (ID INT PRIMARY KEY, UP INT CONSTRAINT TREE REFERENCES T, N INT)"


def test_orphaned_chain_is_rejected_and_valid_chain_loads_in_any_order(
    spark, database, topics, calls
):
    database.execute(TREE, "INSERT INTO T VALUES (0, NULL, 0)")
    valid_rows = [*((i, i - 1) for i in range(40, 0, -1)), (50, 51), (51, 50)]
    orphaned_rows = [(i, i - 1) for i in range(101, 141)]
    stored = load(
        spark,
        database,
        topics,
        *(
            {"ID": key, "UP": parent_id}
            for key, parent_id in orphaned_rows + valid_rows
        ),
    )
    assert stored == [
        (0, None, 0),
        *sorted((key, parent_id, None) for key, parent_id in valid_rows),
    ]
    assert broken(topics) == dict.fromkeys(range(40), "TREE") and calls == {"staged": 3}


def test_parents_can_be_inserted_and_deleted_in_same_batch_as_children(
    spark, database, topics, calls
):
    parent_ids = {
        1: "NULL",
        2: 1,
        3: 2,
        4: 3,
        10: "NULL",
        11: 10,
        20: "NULL",
        21: 20,
        30: "NULL",
        40: "NULL",
    }
    database.execute(
        TREE,
        *(
            f"INSERT INTO T VALUES ({key}, {parent_id}, NULL)"
            for key, parent_id in parent_ids.items()
        ),
    )
    cases = [
        *(({"ID": key, DELETE: True}, "TREE") for key in (3, 2, 1)),
        ({"ID": 12}, None),
        ({"ID": 11, "UP": 12}, None),
        ({"ID": 10, DELETE: True}, None),
        *(({"ID": key, DELETE: True}, None) for key in (21, 20, 30)),
        ({"ID": 31, "UP": 30}, "TREE"),
        ({"ID": 41, "UP": 40}, None),
        ({"ID": 40, DELETE: True}, "TREE"),
        ({"ID": 4, "UP": 99}, "TREE"),
        ({"ID": 4, "N": 7}, None),
    ]
    stored = load(spark, database, topics, *(record for record, _ in cases))
    assert {key: parent_id for key, parent_id, _ in stored} == {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        11: 12,
        12: None,
        40: None,
        41: 40,
    }
    assert (4, 3, 7) in stored and not calls["failed"]
    assert broken(topics) == {
        offset: violation for offset, (_, violation) in enumerate(cases) if violation
    }
