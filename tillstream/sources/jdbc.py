"""JDBC tables for any relational database that supports standard ``MERGE``.

Executors write rows to a staging table in parallel, and a single transaction then applies them to
the target table, so each batch is written atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, xxhash64
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from tillstream.operators.joins import any_of, lookup_join, filter_by_keys
from tillstream.sources.constraints import (
    CONSTRAINT_VIOLATION,
    TableConstraints,
    UpsertBatch,
    build_rejection_columns,
)
from tillstream.sources.database import (
    ANNOTATED_TYPES,
    TYPE_METADATA_TABLE,
    JdbcDatabase,
    literal,
    quoted,
)
from tillstream.sources.references import get_foreign_keys
from tillstream.sources.scratch import materialize
from tillstream.sources.sparse import SparseFields
from tillstream.sources.tables import (
    WriteRejectedError,
    merge_schemas,
    build_upsert_expressions,
)

__all__ = ["JdbcDatabase", "JdbcTable"]

_ALL_ROWS_PREDICATE = "1 = 1"


class JdbcTable:
    """A database table that is created on first write and whose schema evolves to include new columns.

    Implements the parts of :class:`~tillstream.sources.tables.KeyedTable` and
    :class:`~tillstream.sources.tables.AppendTable` that the loaders need. Delivery IDs are not tracked:
    upserts are idempotent, but a repeated append inserts duplicates. The version (``order``) of each
    value is stored in a hidden ledger table, so the target table needs no extra columns.
    """

    def __init__(self, database: JdbcDatabase, name: str, key: Sequence[str] = ()):
        self.database = database
        self.name = name
        self.key = list(key)

    @cached_property
    def sparse(self) -> SparseFields:
        return SparseFields(self)

    def companion(self, purpose: str, key: Sequence[str]) -> JdbcTable:
        """Return a hidden side table associated with this table."""
        return JdbcTable(self.database, f"_{purpose}_{self.name}", key)

    def exists(self) -> bool:
        return self.name in self.database.tables(hidden=True)

    def schema(self) -> StructType:
        return StructType([*self._columns(), *self.sparse.fields()])

    def definition(self) -> StructType:
        return self.database.definition(self.name) if self.exists() else StructType()

    def takes_column(self, name: str, existing_names: Collection[str]) -> bool:
        """Return whether ``name`` is a valid column name that does not collide with ``existing_names``.

        Two characters of the length limit are reserved for the suffix of the ledger's order columns.
        """
        fits_limit = len(name.encode()) + 2 <= (self.database.longest_name() or 128)
        is_available = name.lower() not in ("", *map(str.lower, existing_names))
        return (
            fits_limit and is_available and name.isprintable() and name.strip() == name
        )

    def is_too_long(self, text: Column) -> Column:
        return self.database.is_too_long(text)

    def read(
        self, matching: DataFrame | None = None, fields: Collection[str] | None = None
    ) -> DataFrame:
        df = self.database.read(self.name)
        return self.sparse.attach(
            df if matching is None else filter_by_keys(df, matching), fields, matching
        )

    def cells(
        self, data_type: DataType, field_col: str = "field", value_col: str = "value"
    ) -> DataFrame:
        return self.sparse.unpivot(
            self.database.read(self.name), data_type, field_col, value_col
        )

    def append(self, rows: DataFrame, delivery: str | None = None) -> None:
        self._create_or_widen(rows.schema)
        with self.database.staged(rows) as staging:
            names = ", ".join(map(quoted, rows.columns))
            values = ", ".join(
                f"CAST({quoted(f.name)} AS {self.database.sql_type(f)})"
                for f in rows.schema
            )
            self.database.execute(
                f"INSERT INTO {quoted(self.name)} ({names}) SELECT {values} FROM {staging}"
            )

    def upsert(
        self,
        rows: DataFrame,
        delivery: str | None = None,
        *,
        columns: Sequence[str] | Mapping[str, Column] | None = None,
        order: Sequence[str] = (),
        sets: Mapping[str, Column] | None = None,
        deleted: Column | None = None,
        skip_refused: bool = False,
    ) -> DataFrame | None:
        """Insert, update or delete by key. The highest ``order`` wins, including across earlier ordered upserts.

        Raises :class:`~tillstream.sources.tables.WriteRejectedError` if the database rejects a value.
        With ``skip_refused``, writes the valid rows instead and returns the ``order`` columns,
        ``reason`` and ``constraint`` of the rejected rows, or None if there are none.
        """
        batch = UpsertBatch.of(
            rows,
            build_upsert_expressions(rows, columns, self.key, order),
            self.key,
            order,
            sets or {},
            deleted,
        )
        self._empty_if_dropped(self._ledger())
        self._create_or_widen(batch.schema)
        if not skip_refused:
            string_cols = [
                col(batch.value(field.name))
                for field in batch.schema
                if field.dataType == StringType()
            ]
            if not batch.rows.filter(
                any_of(list(map(self.is_too_long, string_cols)))
            ).isEmpty():
                raise WriteRejectedError(
                    f"a text does not fit {self.database.text_type}"
                )
            return self._write(batch, isolate=False)

        rejections = TableConstraints(self.database, self.name, self.key).refusals(
            batch
        )
        remaining = reduce(UpsertBatch.without, rejections, batch)
        while (failed_keys := self._write(remaining, isolate=True)) is not None:
            # Reject the latest row of each failed key, along with its redeliveries, then retry the earlier rows.
            rows = lookup_join(
                remaining.rows.withColumn("key_hash", xxhash64(*remaining.keys)),
                failed_keys,
                ["key_hash"],
                "left_semi",
            )
            payload = struct(*map(remaining.value, remaining.schema.names), "deleted")
            latest_df = rows.groupBy("key_hash").agg(
                max_by(payload, remaining.rank).alias("last")
            )
            violations_df = lookup_join(rows, latest_df, ["key_hash"]).filter(
                payload == col("last")
            )
            rejections.append(
                materialize(
                    violations_df.select(*build_rejection_columns(CONSTRAINT_VIOLATION))
                )
            )
            remaining = replace(
                remaining,
                rows=materialize(rows.join(rejections[-1], "row", "left_anti")),
            )
        if not rejections:
            return None
        reason_agg = F.min(struct("reason", "constraint")).alias("why")
        reasons_df = reduce(DataFrame.union, rejections).groupBy("row").agg(reason_agg)
        rejected_df = (
            batch.rows.join(reasons_df, "row").select(*batch.order, "why.*").distinct()
        )
        return rejected_df.toDF(*order, "reason", "constraint")

    def forget_if_dropped(self) -> None:
        """Clear the sparse fields left over from a dropped table, so a recreated table does not inherit them."""
        self._empty_if_dropped(
            self.sparse.catalog, self.sparse.cells, self.sparse.cells._ledger()
        )

    def _empty_if_dropped(self, *side_tables: JdbcTable) -> None:
        if self.name not in (table_names := self.database.tables(hidden=True)):
            self.database.execute(
                *(
                    f"DELETE FROM {quoted(t.name)}"
                    for t in side_tables
                    if t.name in table_names
                )
            )

    def _columns(self) -> StructType:
        return self.database.schema(self.name) if self.exists() else StructType()

    def _ledger(self) -> JdbcTable:
        return self.companion("order", self.key)

    def _write(self, batch: UpsertBatch, isolate: bool) -> DataFrame | None:
        """Stage and apply the latest values for each key. Return the ``key_hash`` of any rejected keys."""
        # Row existence is resolved as an unnamed pseudo-column that every change sets.
        tracked_cols = {
            name: (batch.value(name), batch.flag(name))
            for name in batch.schema.names
            if name not in self.key
        }
        tracked_cols[""] = "deleted", "sets_row"
        rank = f"struct({', '.join(batch.order) or 0})"
        aggregates = []
        version_cols = {}
        for name, (value, flag) in tracked_cols.items():
            aggregates += [
                f"max_by({value}, IF({flag}, {rank}, NULL)) AS {value}",
                f"bool_or({flag}) AS {flag}",
            ]
            for i, order_col in enumerate(batch.order):
                aggregates.append(
                    f"max(IF({flag}, {rank}, NULL)).{order_col} AS {flag}_{order_col}"
                )
                version_cols[f"{name}#{i}"] = f's."{flag}_{order_col}"', flag
        latest_df = (
            batch.rows.withColumn("sets_row", lit(True))
            .groupBy(*batch.keys)
            .agg(*map(expr, aggregates))
        )
        latest_df = latest_df.withColumns(
            {"key_hash": xxhash64(*batch.keys), "refused": lit(False)}
        )
        try:
            with self.database.staged(latest_df) as staging:
                if version_cols:
                    self._ledger()._withdraw_overtaken(batch, staging, version_cols)
                build_statements = partial(
                    self._statements, batch, staging, version_cols
                )
                if not isolate:
                    self.database.execute(*build_statements(_ALL_ROWS_PREDICATE))
                elif self._apply_around_refusals(
                    staging, build_statements, _ALL_ROWS_PREDICATE
                ):
                    return materialize(
                        self.database.query(
                            f'SELECT "key_hash" FROM {staging} WHERE "refused"'
                        )
                    )
        except Exception as error:
            if self.database.refuses_a_value(error):
                raise WriteRejectedError(
                    f"table {self.name} refuses a value"
                ) from error
            raise
        return None

    def _apply_around_refusals(
        self, staging: str, build_statements: Callable[[str], list[str]], predicate: str
    ) -> bool:
        """Apply the staged rows that match ``predicate``, and return whether any were marked as rejected instead.

        Declared constraints are already validated, so this is a fallback for rules the catalog does not expose,
        such as triggers. On failure, the key hash range is bisected in the database without restaging any rows.
        """
        try:
            self.database.execute(*build_statements(predicate))
            return False
        except Exception as error:
            if not self.database.refuses_a_value(error):
                raise
        bounds = self.database.first_row(
            f'SELECT MIN("key_hash"), MAX("key_hash") FROM {staging} s WHERE {predicate}',
            2,
        )
        low, high = map(int, bounds)
        if low == high:
            self.database.execute(
                f'UPDATE {staging} s SET "refused" = TRUE WHERE {predicate}'
            )
            return True
        middle = (low + high) // 2
        halves = [
            f's."key_hash" BETWEEN {start} AND {end}'
            for start, end in ((low, middle), (middle + 1, high))
        ]
        return any(
            [
                self._apply_around_refusals(staging, build_statements, half)
                for half in halves
            ]
        )

    def _withdraw_overtaken(
        self,
        batch: UpsertBatch,
        staging: str,
        version_cols: Mapping[str, tuple[str, str]],
    ) -> None:
        """Clear the update flags of staged values that have a newer stored version. Call this on the ledger table."""
        key_fields = [batch.schema[name] for name in self.key]
        self._create_or_widen(
            StructType(
                [
                    *key_fields,
                    *(StructField(col_name, LongType()) for col_name in version_cols),
                ]
            )
        )
        is_stale = {}
        for col_name, (staged, flag) in reversed(version_cols.items()):
            stored = f"t.{quoted(col_name)}"
            is_stale[flag] = (
                f"({stored} > {staged} OR ({stored} = {staged} AND {is_stale.get(flag, '1 = 0')}))"
            )
        subquery = (
            f"SELECT 1 FROM {quoted(self.name)} t WHERE {batch.same_key(self.database)}"
        )
        updates = (
            f'SET "{flag}" = FALSE WHERE EXISTS ({subquery} AND {cond})'
            for flag, cond in is_stale.items()
        )
        self.database.execute(*(f"UPDATE {staging} s {update}" for update in updates))

    def _statements(
        self,
        batch: UpsertBatch,
        staging: str,
        version_cols: Mapping[str, tuple[str, str]],
        predicate: str,
    ) -> list[str]:
        names = [name for name in batch.schema.names if name not in self.key]
        values = {
            name: (batch.staged_value(self.database, name), batch.flag(name))
            for name in names
        }
        merge_prefix = f"MERGE INTO {quoted(self.name)} t USING {staging} s ON {batch.same_key(self.database)} WHEN MATCHED"
        is_delete = 's."sets_row" AND s."deleted"'
        upserts = self._merges(
            batch, staging, values, f"{predicate} AND NOT ({is_delete})", 's."sets_row"'
        )
        statements = [
            f"{merge_prefix} AND {predicate} AND {is_delete} THEN DELETE",
            *upserts,
        ]
        # Run deletes first to free unique values. A self-referencing table needs the reverse order,
        # so that parent rows are inserted first and deleted last.
        if any(fk.is_recursive for fk in get_foreign_keys(self.database, self.name)):
            statements.reverse()
        return [
            *statements,
            *(
                self._ledger()._merges(
                    batch, staging, version_cols, predicate, _ALL_ROWS_PREDICATE
                )
                if version_cols
                else []
            ),
        ]

    def _merges(
        self,
        batch: UpsertBatch,
        staging: str,
        values: Mapping[str, tuple[str, str]],
        predicate: str,
        insert_predicate: str,
    ) -> list[str]:
        """Build the upsert statements. ``values`` maps each non-key column to its staged value and update flag."""
        table = quoted(self.name)
        key_match = batch.same_key(self.database)
        columns = self.database.columns(self.name)
        updates = []
        insert_values = {
            name: batch.staged_value(self.database, name) for name in self.key
        }
        for name, (value, flag) in values.items():
            case_prefix = f'CASE WHEN s."{flag}" THEN {value} ELSE'
            updates.append(f"{quoted(name)} = {case_prefix} t.{quoted(name)} END")
            insert_values[name] = (
                f"{case_prefix} {columns[name].default} END"
                if columns[name].default
                else value
            )
        # New rows use a plain INSERT, because not every database checks constraints in a MERGE.
        insert = (
            f"INSERT INTO {table} ({', '.join(map(quoted, insert_values))}) SELECT {', '.join(insert_values.values())} "
            f"FROM {staging} s WHERE {predicate} AND {insert_predicate} AND NOT EXISTS (SELECT 1 FROM {table} t WHERE {key_match})"
        )
        merge = f"MERGE INTO {table} t USING {staging} s ON {key_match} WHEN MATCHED AND {predicate} THEN UPDATE SET "
        return [merge + ", ".join(updates), insert] if updates else [insert]

    def _create_or_widen(self, incoming_schema: StructType) -> None:
        existing_schema = self._columns()
        table = quoted(self.name)
        new_fields = merge_schemas(existing_schema, incoming_schema).fields[
            len(existing_schema) :
        ]
        if not new_fields:
            return
        self.sparse.refuse_columns([field.name for field in new_fields])
        definitions = [
            f"{quoted(f.name)} {self.database.sql_type(f)}"
            + " NOT NULL" * (f.name in self.key)
            for f in new_fields
        ]
        if existing_schema:
            statements = [
                f"ALTER TABLE {table} ADD COLUMN {definition}"
                for definition in definitions
            ]
        else:
            definitions += (
                [f"PRIMARY KEY ({', '.join(map(quoted, self.key))})"]
                if self.key
                else []
            )
            statements = [f"CREATE TABLE {table} ({', '.join(definitions)})"]
        self.database.execute(
            *statements, *self._type_notes(new_fields, is_new=not existing_schema)
        )

    def _type_notes(self, new_fields: Sequence[StructField], is_new: bool) -> list[str]:
        metadata_table = quoted(TYPE_METADATA_TABLE)
        has_metadata = TYPE_METADATA_TABLE in self.database.tables(hidden=True)
        column_types = {
            field.name: field.dataType.simpleString() for field in new_fields
        }
        entries = [
            (self.name, name, dtype)
            for name, dtype in column_types.items()
            if dtype in ANNOTATED_TYPES
        ]
        inserts = [
            f"INSERT INTO {metadata_table} VALUES ({', '.join(map(literal, entry))})"
            for entry in entries
        ]
        if has_metadata:
            return [
                f'DELETE FROM {metadata_table} WHERE "table" = {literal(self.name)}'
            ] * is_new + inserts
        create = f'CREATE TABLE {metadata_table} ("table" VARCHAR(255), "column" VARCHAR(255), "type" VARCHAR(255))'
        return [create, *inserts] if inserts else []
