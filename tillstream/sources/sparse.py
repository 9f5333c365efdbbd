"""The fields of a keyed table that have no column of their own.

A column costs every row, and a database allows only so many. A sparse field costs only the keys that
have a value in it: each such *cell* is a row of a side table, keyed by the table's key and the field,
in which the last writer wins as in any other. A catalog beside it has each field's name and kind.
Both are tables like their owner, so they hold any number of fields, on Parquet or in a database.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    isnotnull,
    left,
    lit,
    map_from_entries,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField

from tillstream.functions import field_types
from tillstream.operators.joins import lookup, lookup_small

if TYPE_CHECKING:
    from tillstream.sources.jdbc import JdbcTable
    from tillstream.sources.tables import KeyedTable


def field_id() -> Column:
    """What identifies the field with a ``name`` and ``kind``. Unlike a name, no database folds, pads or cuts it."""
    return left(sha2(concat_ws(":", "kind", "name"), 256), lit(32)).alias("field_id")


class SparseFields:
    """``key`` has the neutral names under which the cells keep the key of their ``table``."""

    def __init__(self, table: KeyedTable | JdbcTable):
        self.table = table
        self.key = [f"key_{place}" for place in range(len(table.key))]
        self.catalog = table.companion("fields", ["field_id"])
        self.cells = table.companion("cells", [*self.key, "field_id"])

    def exists(self) -> bool:
        return self.catalog.exists()

    def register(
        self, declared: DataFrame, columns: Collection[str], keep_clashes: bool
    ) -> None:
        """Add the new fields among ``declared``, which has ``name``, ``kind``, and its first arrival in ``since``.

        A name belongs to the kind that had it first, or to one of the table's ``columns``. Another kind
        is left out, or with ``keep_clashes`` gets a field that is read as ``<name>:<kind>``.
        """
        fields = (
            declared.groupBy("name", "kind")
            .agg(F.min("since").alias("since"))
            .select("*", field_id())
        )
        owners = fields.groupBy("name").agg(
            F.min(struct("since", "kind"))["kind"].alias("owner")
        )
        owners = owners.filter(~col("name").isin(*columns))
        if self.exists():
            known = self.catalog.read()
            fields = fields.join(known, "field_id", "left_anti")
            owners = owners.join(known, "name", "left_anti")
        owns = col("kind").eqNullSafe(col("owner"))
        label = (
            when(owns, col("name"))
            .otherwise(concat_ws(":", "name", "kind"))
            .alias("label")
        )
        added = fields.join(owners, "name", "left").filter(owns | lit(keep_clashes))
        self.catalog.upsert(added.select("field_id", "name", "kind", label, "since.*"))

    def write(
        self,
        cells: DataFrame,
        delivery: str | None,
        order: Sequence[str],
        deletions: DataFrame | None,
    ) -> None:
        """Set each cell's ``text``, by :attr:`key` and ``field_id``. ``deletions`` clear their key's earlier cells."""
        if deletions is not None:
            last = (
                deletions.groupBy(*self.key)
                .agg(F.max(struct(*order)).alias("at"))
                .select(*self.key, "at.*")
            )
            touched = cells.select(*self.cells.key)
            if self.cells.exists():
                touched = touched.union(
                    self.cells.read(last.select(*self.key)).select(*self.cells.key)
                )
            cells = cells.unionByName(
                lookup(touched.distinct(), last, self.key, "inner"),
                allowMissingColumns=True,
            )
        self.cells.upsert(
            cells.select(*self.cells.key, "text", *order), delivery, order=order
        )

    def fields(self, labels: Collection[str] | None = None) -> list[StructField]:
        """The sparse fields, or those of them with these ``labels``, in the order in which they first arrived."""
        return [
            StructField(entry.label, field_types.type_of(entry.kind))
            for entry in self._entries(labels)
        ]

    def refuse_columns(self, names: Collection[str]) -> None:
        """A new column must not hide the cells of a sparse field."""
        if taken := self.fields(names):
            raise TypeError(
                f"{taken[0].name} is a sparse field, and cannot become a column"
            )

    def attach(
        self,
        rows: DataFrame,
        fields: Collection[str] | None,
        matching: DataFrame | None,
    ) -> DataFrame:
        """The table's ``rows`` with a typed column for each sparse field; with ``fields``, only those and the key."""
        names = rows.columns
        entries = self._entries(None if fields is None else set(fields) - set(names))
        if not entries and fields is None:
            return rows
        rows = self._neutral(rows)
        wanted = {*names} if fields is None else {*fields, *self.table.key}
        values = {
            name: neutral
            for name, neutral in zip(names, rows.columns)
            if name in wanted
        }
        if entries:
            cells = self._filled(rows, matching).filter(
                col("field_id").isin([entry.field_id for entry in entries])
            )
            texts = map_from_entries(collect_list(struct("field_id", "text"))).alias(
                "texts"
            )
            rows = rows.join(cells.groupBy(*self.key).agg(texts), self.key, "left")
        for entry in entries:
            values.setdefault(
                entry.label,
                field_types.parsed_sql(f"texts['{entry.field_id}']", entry.kind),
            )
        return rows.selectExpr(*values.values()).toDF(*values)

    def unpivot(
        self, rows: DataFrame, data_type: DataType, field_col: str, value_col: str
    ) -> DataFrame:
        """The key, field name and value of every non-null cell of one type, in the table's ``rows`` or here."""
        labels, rows = rows.columns, self._neutral(rows)
        typed = [
            (label, own.name)
            for label, own in zip(labels, rows.schema)
            if own.dataType == data_type
        ]
        pairs = [
            part
            for label, name in typed
            if name not in self.key
            for part in (lit(label), col(name))
        ]
        values = create_map(*pairs).cast(f"map<string, {data_type.simpleString()}>")
        found = rows.select(*self.key, explode(values)).filter(isnotnull("value"))
        if self.exists():
            kind = field_types.kind_of(data_type)
            named = (
                self.catalog.read()
                .filter(col("kind") == kind)
                .select("field_id", "label")
            )
            cells = lookup_small(self._filled(rows), named, ["field_id"], "inner")
            alive = lookup(cells, rows.select(*self.key), self.key, "left_semi")
            found = found.union(
                alive.selectExpr(
                    *self.key, "label", field_types.parsed_sql("text", kind)
                )
            )
        return found.toDF(*self.table.key, field_col, value_col)

    def _entries(self, labels: Collection[str] | None) -> list[Row]:
        if (labels is not None and not labels) or not self.exists():
            return []
        catalog = self.catalog.read()
        if labels is not None:
            catalog = catalog.filter(
                col("label").cast("binary").isin([label.encode() for label in labels])
            )
        return sorted(
            catalog.collect(),
            key=lambda entry: (entry.epoch, entry.offset, entry.place, entry.label),
        )

    def _filled(self, rows: DataFrame, matching: DataFrame | None = None) -> DataFrame:
        if not self.cells.exists():
            return rows.selectExpr(*self.key, "'' AS field_id", "'' AS text").limit(0)
        keys = None if matching is None else self._neutral(matching)
        return self.cells.read(keys).filter(isnotnull("text"))

    def _neutral(self, rows: DataFrame) -> DataFrame:
        """Fields may differ only in case, or be named like working columns, so all work goes by position."""
        keys = dict(zip(self.table.key, self.key))
        return rows.toDF(
            *(
                keys.get(name, f"column_{place}")
                for place, name in enumerate(rows.columns)
            )
        )
