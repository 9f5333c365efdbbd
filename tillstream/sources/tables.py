"""Append-only and keyed (upsert) tables backed by plain Parquet."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import DataType, StructField, StructType

from tillstream.functions.common import backticked, named
from tillstream.model import conform_to_schema
from tillstream.session import configure_session, can_broadcast, get_merge_task_count
from tillstream.sources.files import WRITE_ID_COLUMN, StoragePath, generate_unique_name
from tillstream.sources.lookups import (
    BUCKETING_COLUMNS,
    SMALL_PAGE_OPTIONS,
    LookupTable,
    write_for_lookups,
)
from tillstream.sources.sparse import SparseFields

_TOMBSTONE_COLUMN = "_deleted"
_SET_AT_PREFIX = "_set_at_"
_TOGETHER = "_together"
_DEFINITION_FILE = "_definition.json"
_COMPACTION = "fold"


class WriteRejectedError(Exception):
    """Raised when a table rejects a write because of a value in it. No rows are stored."""


def _escape_column_name(name: str) -> str:
    """Percent-encode a column name for storage, to avoid collisions with internal columns and case variants."""
    return (
        re.sub(r"\A_|[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), name)
        or "%"
    )


def _unescape_column_name(escaped_name: str) -> str:
    return "" if escaped_name == "%" else unquote(escaped_name)


def _stamp(generation: int, *order: str) -> str:
    """Build the SQL for a binary version stamp that sorts by ``generation``, then ``order``.

    Each unordered write starts a new generation.
    """
    hex_parts = (
        f"lpad(hex(nvl(bigint({part}) ^ {-(2**63)}L, 0)), 16, '0')"
        for part in (generation, *order)
    )
    return f"unhex(concat({', '.join(hex_parts)}))"


def build_upsert_expressions(
    rows: DataFrame,
    columns: Sequence[str] | Mapping[str, Column] | None,
    key: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    """Return the expression for each column that an upsert writes, including the key columns."""
    if not isinstance(columns, Mapping):
        columns = {
            name: named(name) for name in columns or rows.columns if name not in order
        }
    return {name: named(name) for name in key if name not in columns} | dict(columns)


def merge_schemas(schema: StructType, incoming_schema: StructType) -> StructType:
    """Extend ``schema`` with the new columns in ``incoming_schema``. Columns are never dropped or retyped."""
    existing_types = {field.name: field.dataType for field in schema}
    for field in incoming_schema:
        if (
            existing_types.get(field.name, field.dataType).simpleString()
            != field.dataType.simpleString()
        ):
            raise TypeError(
                f"column {field.name} is {existing_types[field.name]}, not {field.dataType}"
            )
    new_fields = [
        StructField(field.name, field.dataType)
        for field in incoming_schema
        if field.name not in existing_types
    ]
    return StructType([*schema, *new_fields])


class AppendTable:
    """An append-only table, created on first write. Appends are idempotent per write ID (``delivery``)."""

    def __init__(self, spark: SparkSession, path: str | StoragePath):
        self.spark = configure_session(spark)
        self.root = StoragePath(spark, path)

    def exists(self) -> bool:
        return bool(self.root.children())

    def append(self, rows: DataFrame, delivery: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored. A repeated write ID returns the rows of the original write."""
        write_dir = self.root.commit(
            f"{WRITE_ID_COLUMN}={delivery or generate_unique_name()}", rows
        )
        return self.spark.read.schema(rows.schema).parquet(write_dir.path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows. If ``schema`` is omitted, the schemas of all writes are merged."""
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(self.root.path).drop(WRITE_ID_COLUMN)


class _Commit(NamedTuple):
    number: int
    generation: int
    kind: str
    delivery: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        number, generation, kind, write_id = name.split("-", 3)
        return cls(int(number), int(generation), kind, write_id)

    @property
    def covers_from(self) -> int:
        """The number of the earliest commit whose rows are included in this one."""
        if self.kind.startswith(_COMPACTION):
            return int(self.kind.removeprefix(_COMPACTION))
        return 0 if self.kind == "snapshot" else self.number

    def __str__(self) -> str:
        return f"{self.number:010d}-{self.generation}-{self.kind}-{self.delivery}"


def _last(commits: list[_Commit]) -> _Commit:
    return commits[-1] if commits else _Commit(0, 0, "", "")


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later snapshot or compaction, oldest first."""
    active_commits = []
    for commit in reversed(commits):
        if not active_commits or commit.number < active_commits[-1].covers_from:
            active_commits.append(commit)
    return active_commits[::-1]


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Concurrent writers are not supported.

    Parquet cannot be updated in place, and rewriting a large table for each micro-batch is too
    expensive. The table is therefore a numbered series of commit directories: a snapshot and the
    deltas written since, each sorted by key. An upsert writes only its own rows, and reads take the
    latest value of each column. Every ``compact_every`` deltas are compacted into one commit,
    along with older commits that are not much larger, so only a few commits are ever active.
    Large compactions are bucketed so that lookups never shuffle them.

    Any column name is allowed. Rarely populated fields can be stored as :attr:`sparse` cells and read like columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | StoragePath,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = configure_session(spark)
        self.root = StoragePath(spark, path)
        self.key = list(key)
        self.compact_every = compact_every
        self._key = list(map(_escape_column_name, key))
        self._schemas: dict[_Commit, StructType] = {}

    @cached_property
    def sparse(self) -> SparseFields:
        return SparseFields(self)

    def companion(self, suffix: str, key: Sequence[str]) -> KeyedTable:
        """Return a hidden auxiliary table stored under this table's directory."""
        return KeyedTable(self.spark, self.root / f"_{suffix}", key, self.compact_every)

    def exists(self) -> bool:
        return bool(self.root.children())

    def schema(self) -> StructType:
        """Return the schema, including sparse fields. It is empty if the table does not exist."""
        return StructType([*self._columns(self._commits()), *self.sparse.fields()])

    def takes_column(self, name: str, other_names: Collection[str]) -> bool:
        """Return True, since file-backed tables accept any column name."""
        return True

    def is_too_long(self, text: Column) -> Column:
        """Return a false literal, since file-backed tables have no string length limit."""
        return lit(False)

    def forget_if_dropped(self) -> None:
        """Do nothing, since auxiliary tables are stored in this table's directory and are dropped with it."""

    def create(self, definition: StructType) -> None:
        """Create an empty table if none exists. Loaders enforce the definition's nullability and metadata."""
        if not self.exists():
            self.root.commit_text(_DEFINITION_FILE, definition.json())
            self.replace(conform_to_schema(self.spark.range(0), definition))

    def definition(self) -> StructType:
        """Return the table's columns with the constraints declared in :meth:`create`."""
        definition_path = self.root / _DEFINITION_FILE
        declared_schema = (
            StructType.fromJson(json.loads(definition_path.read_text()))
            if definition_path.exists()
            else StructType()
        )
        return merge_schemas(declared_schema, self._columns(self._commits()))

    def has_delivery(self, delivery: str) -> bool:
        return any(commit.delivery == delivery for commit in self._commits())

    def read(
        self, matching: DataFrame | None = None, fields: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, with each field under its declared name and type.

        :param matching: read only rows whose leading key columns match a row in this DataFrame.
        :param fields: read only the key and these fields, ignoring any that the table does not have.
        """
        commits = self._commits()
        column_names = self._columns(commits).names
        current_df = self._merged(commits, matching).filter(
            col(_TOMBSTONE_COLUMN).isNull()
        )
        return self.sparse.attach(
            current_df.select(*map(_escape_column_name, column_names)).toDF(
                *column_names
            ),
            fields,
            matching,
        )

    def cells(
        self, data_type: DataType, field_col: str = "field", value_col: str = "value"
    ) -> DataFrame:
        """Unpivot the non-null values of one type to key, field name and value. Scales to any number of fields."""
        dense_df = self.read(fields=self._columns(self._commits()).names)
        return self.sparse.unpivot(dense_df, data_type, field_col, value_col)

    def replace(self, rows: DataFrame, delivery: str | None = None) -> None:
        """Overwrite the table with ``rows``, whose keys must be unique. Readers see either the old or the new data."""
        snapshot_df = rows.toDF(*map(_escape_column_name, rows.columns)).withColumn(
            _TOMBSTONE_COLUMN, lit(None).cast("boolean")
        )
        if self._commit(
            self._commits(), snapshot_df, "snapshot", delivery, in_order=False
        ):
            for aux_table in filter(
                KeyedTable.exists, (self.sparse.cells, self.sparse.catalog)
            ):
                aux_table.replace(aux_table.read().limit(0))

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
    ) -> None:
        """Insert or update by key, creating the table and adding columns as needed.

        :param delivery: write ID for idempotency; a second write with the same ID is ignored.
        :param columns: the columns to write (by default all except ``order``), or a mapping of name to expression.
            Other columns keep their values.
        :param order: integer ordering columns. The highest value wins, including against earlier ordered upserts,
            so batch boundaries and replays do not affect the result. Without ``order``, keys must be unique
            and the rows overwrite the stored values.
        :param sets: for partial updates, the condition under which a row sets each column.
        :param deleted: the condition under which a row deletes its key instead.
        :param skip_refused: applies only to database tables, since file-backed tables never reject rows.
        """
        value_exprs = {
            _escape_column_name(name): value
            for name, value in build_upsert_expressions(
                rows, columns, self.key, order
            ).items()
        }
        update_flags = {
            _SET_AT_PREFIX + _escape_column_name(name): condition
            for name, condition in (sets or {}).items()
        }
        commits = self._commits()
        generation = _last(commits).generation + (not order)
        value_exprs[_TOMBSTONE_COLUMN] = when(
            lit(False) if deleted is None else deleted, True
        )
        flagged_df = rows.select(
            expr(_stamp(generation, *map(backticked, order))).alias("_stamp"),
            *(
                column.alias(name)
                for name, column in (value_exprs | update_flags).items()
            ),
        )
        masked_exprs, version_exprs = [], []
        for name in value_exprs:
            is_set = (
                backticked(_SET_AT_PREFIX + name)
                if _SET_AT_PREFIX + name in update_flags
                else "TRUE"
            )
            masked_exprs.append(
                f"IF({is_set}, {backticked(name)}, NULL) AS {backticked(name)}"
            )
            version_exprs += (
                []
                if name in self._key
                else [
                    f"IF({is_set}, _stamp, NULL) AS {backticked(_SET_AT_PREFIX + name)}"
                ]
            )
        changes = flagged_df.selectExpr(*masked_exprs, *version_exprs)
        stored_schema = self._stored_schema(commits)
        self.sparse.refuse_columns(
            [
                _unescape_column_name(name)
                for name in value_exprs
                if name not in (*stored_schema.names, _TOMBSTONE_COLUMN)
            ]
        )
        # Every commit contains all columns seen so far and one row per key.
        schema = merge_schemas(stored_schema, changes.schema)
        if order:
            always_set_cols = [
                name
                for name in value_exprs
                if name not in self._key and _SET_AT_PREFIX + name not in update_flags
            ]
            changes = self._latest_together(changes, always_set_cols)
        changes = conform_to_schema(changes, schema)
        self._commit(
            commits,
            changes,
            "changes" if commits else "snapshot",
            delivery,
            in_order=bool(order),
        )
        self._fold_if_due(commits)

    def compact(self) -> None:
        """Compact all active commits into a new snapshot optimized for lookups."""
        commits = self._commits()
        size = self._size(_get_active_commits(commits))
        self._commit(
            commits,
            self._merged(commits),
            "snapshot",
            None,
            in_order=True,
            folded_size=size,
        )

    def superseded(self) -> list[str]:
        """List the commit directories that new readers no longer need. The table's owner must delete them."""
        commits = self._commits()
        return [
            str(self.root / str(commit))
            for commit in sorted(set(commits) - set(_get_active_commits(commits)))
        ]

    def _commits(self) -> list[_Commit]:
        return [_Commit.parse(name) for name in self.root.children()]

    def _columns(self, commits: list[_Commit]) -> StructType:
        user_fields = (
            field
            for field in self._stored_schema(commits)
            if not field.name.startswith("_")
        )
        return StructType(
            [
                StructField(_unescape_column_name(field.name), field.dataType)
                for field in user_fields
            ]
        )

    def _stored_schema(self, commits: list[_Commit]) -> StructType:
        if not commits:
            return StructType()
        if commits[-1] not in self._schemas:
            self._schemas = {
                commits[-1]: self.spark.read.parquet(f"{self.root}/{commits[-1]}")
                .drop(*BUCKETING_COLUMNS)
                .schema
            }
        return self._schemas[commits[-1]]

    def _commit(
        self,
        commits: list[_Commit],
        rows: DataFrame,
        kind: str,
        delivery: str | None,
        in_order: bool,
        folded_size: int | None = None,
    ) -> bool:
        """Write the next commit and append it to ``commits``. Return False if the write ID is already committed."""
        last_commit = _last(commits)
        commit = _Commit(
            last_commit.number + 1,
            last_commit.generation + (not in_order),
            kind,
            delivery or generate_unique_name(),
        )
        if any(existing.delivery == delivery for existing in commits):
            # A stateful stream only saves its state when the batch is consumed, so write it to the noop sink.
            rows.write.format("noop").mode("append").save()
            return False
        if folded_size is None:
            self.root.commit(
                str(commit), rows.sortWithinPartitions(*self._key), **SMALL_PAGE_OPTIONS
            )
        else:
            self.root.commit_folder(
                str(commit), partial(write_for_lookups, rows, self._key, folded_size)
            )
        self._schemas = {commit: rows.schema.toNullable()}
        commits.append(commit)
        return True

    def _fold_if_due(self, commits: list[_Commit]) -> None:
        remaining = _get_active_commits(commits)
        if sum(commit.kind == "changes" for commit in remaining) < self.compact_every:
            return
        to_compact, total_size = [], 0
        while remaining:
            commit_size = (self.root / str(remaining[-1])).size()
            if remaining[-1].kind != "changes" and commit_size > 2 * total_size:
                break
            to_compact = [remaining.pop(), *to_compact]
            total_size = total_size + commit_size
        if remaining:
            compacted_df = self._latest_values(
                self._dealt(self._scan(commits, to_compact), total_size)
            )
            self._commit(
                commits,
                compacted_df,
                f"{_COMPACTION}{to_compact[0].covers_from}",
                None,
                in_order=True,
                folded_size=total_size,
            )
        else:
            self.compact()

    def _scan(
        self, commits: list[_Commit], commits_to_read: list[_Commit]
    ) -> DataFrame:
        return self.spark.read.schema(self._stored_schema(commits)).parquet(
            *(f"{self.root}/{c}" for c in commits_to_read)
        )

    def _size(self, commits: list[_Commit]) -> int:
        return sum((self.root / str(commit)).size() for commit in commits)

    def _dealt(self, rows: DataFrame, size: int) -> DataFrame:
        """Repartition stored ``rows`` by key for a merge totaling ``size`` bytes.

        AQE never increases the session's shuffle partition count, so partitions would otherwise grow with the table.
        """
        return rows.repartition(get_merge_task_count(self.spark, size), *self._key)

    def _merged(
        self, commits: list[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        active_commits = _get_active_commits(commits)
        if not active_commits:
            raise FileNotFoundError(f"no table at {self.root}")
        if (
            matching is not None
            or len(active_commits) == 1
            or active_commits[0].kind != "snapshot"
        ):
            if matching is None:
                df = self._scan(commits, active_commits)
            else:
                lookup_table = LookupTable(
                    [self.root / str(commit) for commit in active_commits],
                    self._stored_schema(commits),
                )
                keys_df = matching.toDF(*map(_escape_column_name, matching.columns))
                df = lookup_table.matching(
                    keys_df.select(*self._key[: len(keys_df.columns)])
                )
            return df if len(active_commits) == 1 else self._latest_values(df)
        snapshot = self._scan(commits, active_commits[:1])
        changes = self._scan(commits, active_commits[1:])
        changes_size = self._size(active_commits[1:])
        is_broadcastable = can_broadcast(self.spark, changes_size)
        if not is_broadcastable:
            total_size = self._size(active_commits[:1]) + changes_size
            snapshot = self._dealt(snapshot, total_size)
            changes = self._dealt(changes, total_size)
        return self._overlaid(
            snapshot,
            changes if len(active_commits) == 2 else self._latest_values(changes),
            is_broadcastable,
        )

    def _overlaid(
        self, snapshot: DataFrame, changes: DataFrame, is_broadcastable: bool
    ) -> DataFrame:
        """Merge ``changes`` into ``snapshot``, scanning the snapshot's values once.

        The snapshot is not shuffled if the changes are small enough to broadcast.
        """
        column_names = snapshot.columns

        def build_merge_expr(name: str) -> str:
            column = backticked(name)
            version_col = backticked(_SET_AT_PREFIX + name)
            if name in self._key:
                return column
            if name.startswith(_SET_AT_PREFIX):
                return f"greatest(old.{column}, new.{column}) AS {column}"
            if _SET_AT_PREFIX + name not in column_names:
                return f"old.{column}"
            return f"IF(new.{version_col} IS NULL OR new.{version_col} < old.{version_col}, old.{column}, new.{column}) AS {column}"

        joined_df = snapshot.alias("old").join(
            changes.alias("new"), self._key, "left" if is_broadcastable else "full"
        )
        updated_df = joined_df.selectExpr(*map(build_merge_expr, column_names))
        if not is_broadcastable:
            return updated_df
        # A full outer join cannot use a broadcast, so find the new keys with a separate anti join.
        existing_keys_df = snapshot.select(*self._key).join(
            changes.select(*self._key), self._key, "left_semi"
        )
        return updated_df.unionByName(
            changes.join(existing_keys_df, self._key, "left_anti")
        )

    def _latest_together(
        self, rows: DataFrame, column_names: Sequence[str]
    ) -> DataFrame:
        """Run :meth:`_latest_values` with ``column_names`` packed into one struct with a single version stamp.

        Every row must set all of these columns.
        """
        version_cols = [_SET_AT_PREFIX + name for name in column_names]
        packed_cols = {
            _TOGETHER: struct(*map(named, column_names)),
            _SET_AT_PREFIX + _TOGETHER: named(version_cols[0]),
        }
        latest_df = self._latest_values(
            rows.withColumns(packed_cols).drop(*column_names, *version_cols)
        )
        unpacked_cols = {
            name: col(_TOGETHER)[name] for name in column_names
        } | dict.fromkeys(version_cols, col(_SET_AT_PREFIX + _TOGETHER))
        return latest_df.withColumns(unpacked_cols).drop(*packed_cols)

    def _latest_values(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping each column's latest value. Partial aggregation shrinks hot keys before the shuffle."""
        column_names = rows.columns

        def build_agg_expr(name: str) -> str:
            column = backticked(name)
            version_col = backticked(_SET_AT_PREFIX + name)
            if name.startswith(_SET_AT_PREFIX):
                return f"max({column}) AS {column}"
            if _SET_AT_PREFIX + name not in column_names:
                return f"first({column}, TRUE) AS {column}"
            # A value without a version stamp comes from a snapshot, so any change takes precedence over it.
            return f"max_by({column}, coalesce({version_col}, IF({column} IS NULL, NULL, {_stamp(0)}))) AS {column}"

        return rows.groupBy(*self._key).agg(
            *(
                expr(build_agg_expr(name))
                for name in column_names
                if name not in self._key
            )
        )
