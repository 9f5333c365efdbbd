"""Bulk validation of a batch against a database table's constraints before it is written.

A database fails the whole statement without identifying the invalid row. Instead, constraints are read
from the catalog and evaluated as queries: the batch is staged as the rows its upserts would produce, and
each query returns the violating rows. The cost is independent of the number of violations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tillstream.functions.amounts import is_finite
from tillstream.operators.joins import any_of, lookup_join
from tillstream.operators.ordered import OrderedGroups, nearest_non_null
from tillstream.sources.database import JdbcDatabase, quoted
from tillstream.sources.references import (
    ForeignKey,
    SelfReferencingBatch,
    get_final_deletes,
    get_foreign_keys,
    find_referenced_deletes,
)
from tillstream.sources.scratch import materialize

CONSTRAINT_VIOLATION = "refused_by_table"

# Bit widths of the JDBC types TINYINT and SMALLINT, which Spark reads as integers.
_SMALL_INTEGER_BITS = {-6: 8, 5: 16}


@dataclass(frozen=True)
class UpsertBatch:
    """A batch of changes to the columns of ``schema``, stored under positional column names.

    ``rows`` has a :meth:`value` and a :meth:`flag` column for each field, the ``order`` columns,
    a ``deleted`` flag, and a row ID in ``row``.
    """

    rows: DataFrame
    schema: StructType
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        values: Mapping[str, Column],
        key: Sequence[str],
        order: Sequence[str],
        set_flags: Mapping[str, Column],
        deleted: Column | None,
    ) -> UpsertBatch:
        order_cols = [f"order_{i}" for i in range(len(order))]
        normalized_df = df.select(
            *(value.alias(f"value_{i}") for i, value in enumerate(values.values())),
            *(
                set_flags.get(name, lit(True)).eqNullSafe(True).alias(f"sets_{i}")
                for i, name in enumerate(values)
            ),
            *(
                col(name).cast("bigint").alias(alias)
                for name, alias in zip(order, order_cols)
            ),
            lit(False if deleted is None else deleted)
            .eqNullSafe(True)
            .alias("deleted"),
        )
        schema = StructType(
            [
                StructField(name, field.dataType)
                for name, field in zip(values, normalized_df.schema)
            ]
        )
        batch = cls(normalized_df, schema, key, order_cols)
        return replace(
            batch,
            rows=normalized_df.withColumn("row", xxhash64(*batch.keys, *order_cols)),
        )

    def value(self, name: str) -> str:
        return f"value_{self.schema.names.index(name)}"

    def flag(self, name: str) -> str:
        """Return the name of the flag column that indicates whether a row sets the column ``name``."""
        return f"sets_{self.schema.names.index(name)}"

    def flags(self, names: Iterable[str]) -> list[Column]:
        """Return the :meth:`flag` column for each of ``names`` that is a non-key column of the batch."""
        return [
            col(self.flag(name))
            for name in names
            if name in self.schema.names and name not in self.key
        ]

    @property
    def keys(self) -> list[str]:
        return list(map(self.value, self.key))

    @property
    def rank(self) -> Column:
        return struct(*self.order) if self.order else struct(lit(0))

    def without(self, refused: DataFrame) -> UpsertBatch:
        return replace(self, rows=self.rows.join(refused, "row", "left_anti"))

    def staged_value(self, database: JdbcDatabase, name: str) -> str:
        """Return SQL for a column of the staging table ``s``, cast because Spark chooses that table's types."""
        return f"CAST(s.{quoted(self.value(name))} AS {database.sql_type(self.schema[name])})"

    def same_key(self, database: JdbcDatabase) -> str:
        return " AND ".join(
            f"t.{quoted(name)} = {self.staged_value(database, name)}"
            for name in self.key
        )


def build_rejection_columns(
    reason: Column | str, constraint: Column | str | None = None
) -> list[Column]:
    """Build the row ID, reason and constraint columns for a rejected row."""
    return [
        col("row"),
        lit(reason).alias("reason"),
        lit(constraint).cast("string").alias("constraint"),
    ]


class _RowConstraint(NamedTuple):
    """A row-level constraint. ``broken`` is a SQL violation predicate over the ``columns`` of a row ``c``."""

    name: str
    columns: list[str]
    broken: str


class TableConstraints:
    """The constraints of an existing table: types, lengths, NOT NULL, CHECK, foreign keys and unique indexes."""

    def __init__(self, database: JdbcDatabase, table: str, key: Sequence[str]):
        self.database = database
        self.table = table
        self.columns = database.columns(table)
        outbound = get_foreign_keys(database, table)
        inbound = get_foreign_keys(database, table, inbound=True)
        self.rules = [
            *self._checks(),
            *(
                _build_foreign_key_constraint(fk)
                for fk in outbound
                if not fk.is_recursive
            ),
        ]
        self.recursive = [fk for fk in outbound if fk.is_recursive]
        self.inbound = [
            fk for fk in inbound if fk.restricts_deletes and not fk.is_recursive
        ]
        # An index that covers the key cannot be violated, since an upsert leaves one row per key.
        self.unique = {
            name: cols
            for name, cols in database.unique_indexes(table).items()
            if not {*key} <= {*cols}
        }

    def refusals(self, batch: UpsertBatch) -> list[DataFrame]:
        """Return materialized DataFrames with the :func:`build_rejection_columns` of every invalid row.

        Rejecting a row changes the state that later rows with the same key inherit, so the remaining rows
        are revalidated. This takes two passes, or three with a unique index, unless violations mask one another.
        """
        rejections = []
        rejected_df = _materialize_rejections(self._misfits(batch))
        while True:
            if rejected_df is not None:
                rejections = [*rejections, rejected_df]
                batch = batch.without(rejected_df)
            if not (self.rules or self.unique or self.recursive or self.inbound):
                return rejections
            if (rejected_df := self._offenders(batch)) is None:
                return rejections

    def _misfits(self, batch: UpsertBatch) -> DataFrame:
        """Find rows with a null, length or range violation. Some of these would fail even in staging."""
        violations = {
            "required_missing": [],
            "too_long": [],
            "not_finite": [],
            "out_of_range": [],
        }
        for field in batch.schema:
            column = self.columns[field.name]
            value = col(batch.value(field.name))
            dtype = field.dataType.typeName()
            if not column.nullable:
                violations["required_missing"].append(
                    col(batch.flag(field.name)) & value.isNull() & ~col("deleted")
                )
            if dtype == "string":
                violations["too_long"].append(
                    self.database.is_too_long(value, column.size)
                )
            elif dtype == "binary" and column.size:
                violations["too_long"].append(length(value) > column.size)
            elif dtype in ("double", "float") and not self.database.holds_non_finite:
                violations["not_finite"].append(value.isNotNull() & ~is_finite(value))
            elif dtype == "integer" and (
                bits := _SMALL_INTEGER_BITS.get(column.jdbc_type)
            ):
                violations["out_of_range"].append(
                    ~value.between(-(1 << bits - 1), (1 << bits - 1) - 1)
                )
        reason = coalesce(
            *(when(any_of(conditions), name) for name, conditions in violations.items())
        )
        return batch.rows.select(*build_rejection_columns(reason)).filter(
            isnotnull("reason")
        )

    def _offenders(self, batch: UpsertBatch) -> DataFrame | None:
        """Stage the batch once and return the first non-empty result of :meth:`_suspects`, if any."""
        constraint_cols = [
            *(rule.columns for rule in self.rules),
            *self.unique.values(),
        ]
        constraint_cols += [[*fk.pairs, *fk.pairs.values()] for fk in self.recursive]
        names = [
            name
            for name in self.columns
            if name in batch.key or any(name in cols for cols in constraint_cols)
        ]
        value_cols = [
            name
            for name in names
            if name in batch.schema.names and name not in batch.key
        ]
        latest = {
            f"held_{batch.value(n)}": when(col(batch.flag(n)), struct(batch.value(n)))
            for n in value_cols
        }
        versions_df = batch.rows
        if latest and batch.order:
            previous = {name: nearest_non_null(value) for name, value in latest.items()}
            versions_df = (
                OrderedGroups.of(versions_df, batch.keys, batch.order)
                .before(**previous)
                .rows
            )
            latest = {name: coalesce(value, name) for name, value in latest.items()}
        filled_cols = [
            column
            for name, value in zip(value_cols, latest.values())
            for column in (
                value[batch.value(name)].alias(batch.value(name)),
                value.isNotNull().alias(batch.flag(name)),
            )
        ]
        with self.database.staged(
            versions_df.filter("NOT deleted").select("row", *batch.keys, *filled_cols)
        ) as staging:
            select_list = ", ".join(
                f"{self._resulting_value(batch, name)} AS {quoted(name)}"
                for name in names
            )
            from_clause = f"{staging} s LEFT JOIN {quoted(self.table)} t ON {batch.same_key(self.database)}"
            upserted_sql = (
                f'(SELECT s."row" AS "#row", {select_list} FROM {from_clause}) c'
            )
            return next(
                (
                    df
                    for df in map(
                        _materialize_rejections, self._suspects(batch, upserted_sql)
                    )
                    if df is not None
                ),
                None,
            )

    def _suspects(self, batch: UpsertBatch, upserted_sql: str) -> Iterator[DataFrame]:
        """Yield rejections by constraint type, most certain first. Later checks assume the other rows are written."""
        if self.rules:
            yield self._rule_breakers(batch, upserted_sql)
        deletes_df = (
            get_final_deletes(batch) if self.inbound or self.recursive else None
        )
        for fk in self.inbound if deletes_df is not None else []:
            yield find_referenced_deletes(self.database, fk, batch, deletes_df).select(
                *build_rejection_columns(CONSTRAINT_VIOLATION, fk.name)
            )
        for fk in self.recursive:
            for violations_df in SelfReferencingBatch(
                self.database, fk, batch, upserted_sql
            ).offenders(deletes_df):
                yield violations_df.select(
                    *build_rejection_columns(CONSTRAINT_VIOLATION, fk.name)
                )
        if self.unique:
            yield reduce(
                DataFrame.union,
                (self._latecomers(batch, upserted_sql, name) for name in self.unique),
            )

    def _resulting_value(self, batch: UpsertBatch, name: str) -> str:
        if name in batch.key:
            return batch.staged_value(self.database, name)
        cases = []
        if name in batch.schema.names:
            cases.append(
                f"WHEN s.{quoted(batch.flag(name))} THEN {batch.staged_value(self.database, name)}"
            )
        if default := self.columns[name].default:
            cases.append(f"WHEN t.{quoted(batch.key[0])} IS NULL THEN {default}")
        return (
            f"CASE {' '.join(cases)} ELSE t.{quoted(name)} END"
            if cases
            else f"t.{quoted(name)}"
        )

    def _rule_breakers(self, batch: UpsertBatch, upserted_sql: str) -> DataFrame:
        """Find rows that violate a row-level constraint.

        A row may have inherited an invalid value, so it is rejected only if it sets all of the
        constraint's non-key columns in the batch, or is the first violation for its key.
        """
        queries = (
            f'SELECT "#row", {i} AS "rule" FROM {upserted_sql} WHERE {rule.broken}'
            for i, rule in enumerate(self.rules)
        )
        violations_df = batch.rows.join(
            materialize(
                self.database.query(" UNION ".join(queries)).toDF("row", "rule")
            ),
            "row",
        )
        first_ranks_df = violations_df.groupBy(*batch.keys).agg(
            F.min(batch.rank).alias("first")
        )
        inherits = array(
            *(
                any_of([~flag for flag in batch.flags(rule.columns)])
                for rule in self.rules
            )
        )
        rejected_df = lookup_join(violations_df, first_ranks_df, batch.keys).filter(
            ~inherits[col("rule")] | (batch.rank == col("first"))
        )
        return rejected_df.select(
            *build_rejection_columns(
                CONSTRAINT_VIOLATION,
                lit([rule.name for rule in self.rules])[col("rule")],
            )
        )

    def _latecomers(
        self, batch: UpsertBatch, upserted_sql: str, index_name: str
    ) -> DataFrame:
        """Find rows that violate a unique index by setting a value that another key owns.

        The owner is the existing row if it retains the value, otherwise the first key to set and retain it.
        """
        columns = list(map(quoted, self.unique[index_name]))
        holder_cols = [f"h.{quoted(name)}" for name in batch.key]
        value_cols = [f"unique_{i}" for i in range(len(columns))]
        projections = zip(
            [*(f"c.{name}" for name in columns), *holder_cols],
            [*value_cols, *batch.keys],
        )
        holders_df = self.database.query(
            f'SELECT c."#row" AS "row", {", ".join(f"{value} AS {quoted(name)}" for value, name in projections)} '
            f"FROM {upserted_sql} LEFT JOIN {quoted(self.table)} h ON {' AND '.join(f'h.{n} = c.{n}' for n in columns)} "
            f"WHERE {' AND '.join(f'c.{name} IS NOT NULL' for name in columns)}"
        )
        key = struct(*batch.keys)
        value = struct(*value_cols).alias("value")
        existing_key = when(isnotnull(batch.keys[0]), key)
        holders_df = materialize(
            holders_df.select("row", value, existing_key.alias("holder")).distinct()
        )
        sets_value = any_of(batch.flags(self.unique[index_name])).alias("sets")
        changes_df = batch.rows.select(
            "row", key.alias("key"), batch.rank.alias("rank"), sets_value
        )
        last_ranks_df = changes_df.groupBy("key").agg(F.max("rank").alias("last"))
        claims_df = changes_df.join(holders_df, "row")
        spans_df = claims_df.groupBy("value", "holder", "key").agg(
            F.min("rank").alias("since"), F.max("rank").alias("last")
        )
        is_new = ~col("key").eqNullSafe(col("holder"))
        candidates_df = spans_df.join(last_ranks_df, ["key", "last"]).select(
            "value", is_new.alias("is_new"), "since", "key"
        )
        existing_df = holders_df.select(
            "value", lit(False).alias("is_new"), col("holder").alias("key")
        ).dropna()
        candidates_df = candidates_df.unionByName(
            existing_df.distinct().join(last_ranks_df, "key", "left_anti"),
            allowMissingColumns=True,
        )
        owners_df = candidates_df.groupBy("value").agg(
            F.min(struct("is_new", "since", "key")).alias("owner")
        )
        is_conflict = (
            "sets AND key != owner.key AND (NOT owner.is_new OR rank >= owner.since)"
        )
        return (
            lookup_join(claims_df, owners_df, ["value"], "inner")
            .filter(is_conflict)
            .select(*build_rejection_columns(CONSTRAINT_VIOLATION, index_name))
        )

    def _checks(self) -> list[_RowConstraint]:
        def find_referenced_columns(clause: str) -> list[str]:
            patterns = {
                name: rf"(?i)(?<!\w){re.escape(quoted(name)[1:-1])}(?!\w)"
                for name in self.columns
            }
            return [
                name for name, pattern in patterns.items() if re.search(pattern, clause)
            ]

        # Some catalogs also list NOT NULL as a CHECK constraint, with the column name unquoted.
        not_null_clauses = {
            f"{name} IS NOT NULL"
            for name, column in self.columns.items()
            if not column.nullable
        }
        checks = (
            (name, clause)
            for name, clause in self.database.checks(self.table)
            if clause not in not_null_clauses
        )
        return [
            _RowConstraint(name, find_referenced_columns(clause), f"NOT ({clause})")
            for name, clause in checks
        ]


def _build_foreign_key_constraint(fk: ForeignKey) -> _RowConstraint:
    all_not_null = " AND ".join(
        f"c.{quoted(column)} IS NOT NULL" for column in fk.pairs
    )
    parent_query = f"SELECT 1 FROM {fk.parent} p WHERE {fk.matches('c', 'p')}"
    return _RowConstraint(
        fk.name, list(fk.pairs), f"{all_not_null} AND NOT EXISTS ({parent_query})"
    )


def _materialize_rejections(refused: DataFrame) -> DataFrame | None:
    refused = materialize(refused)
    return None if refused.isEmpty() else refused
