"""Checks for foreign keys that cannot be validated row by row: inbound and self-referencing ones.

A delete is rejected while another row references its target. In a self-referencing table, such as refunds
that reference their payment, the same batch may also insert or delete a parent, and one rejection can
cascade through a whole chain. The database only runs indexed lookups of stored rows; Spark does the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, xxhash64

from tillstream.operators.joins import any_of, lookup_join
from tillstream.sources.database import JdbcDatabase, quoted
from tillstream.sources.scratch import materialize

if TYPE_CHECKING:
    from tillstream.sources.constraints import UpsertBatch

# JDBC codes for the RESTRICT and NO ACTION delete rules.
_RESTRICT_DELETE_RULES = ("1", "3")


class ForeignKey(NamedTuple):
    """A foreign key. ``pairs`` maps ``child`` columns to ``parent`` columns. Both table names are quoted SQL."""

    name: str
    child: str
    parent: str
    restricts_deletes: bool
    pairs: dict[str, str]

    @property
    def is_recursive(self) -> bool:
        return self.child == self.parent

    def matches(self, child_alias: str, parent_alias: str) -> str:
        """Return the SQL join condition between the child and parent tables under the given aliases."""
        return " AND ".join(
            f"{parent_alias}.{quoted(pk_col)} = {child_alias}.{quoted(fk_col)}"
            for fk_col, pk_col in self.pairs.items()
        )


def get_foreign_keys(
    database: JdbcDatabase, table: str, *, inbound: bool = False
) -> list[ForeignKey]:
    """Return the foreign keys that ``table`` declares or, with ``inbound``, those that reference it."""
    metadata_cols = (
        f"{prefix}{suffix}"
        for prefix in ("FK", "PK")
        for suffix in ("TABLE_SCHEM", "TABLE_NAME", "COLUMN_NAME")
    )
    method = "getExportedKeys" if inbound else "getImportedKeys"
    foreign_keys = {}
    for name, rule, *identifiers in database.metadata(
        method, table, [], "FK_NAME", "DELETE_RULE", *metadata_cols
    ):
        child, parent = (
            ".".join(quoted(part) for part in parts if part)
            for parts in (identifiers[:2], identifiers[3:5])
        )
        fk = foreign_keys.setdefault(
            (name, child, parent),
            ForeignKey(name, child, parent, rule in _RESTRICT_DELETE_RULES, {}),
        )
        fk.pairs[identifiers[2]] = identifiers[5]
    return list(foreign_keys.values())


def get_final_deletes(batch: UpsertBatch) -> DataFrame | None:
    """Return the deletes that are not followed by a write to the same key, or None if the batch has no deletes.

    The result is materialized and contains ``row``, the key columns, ``rank`` and ``node``.
    """
    deletes_df = batch.rows.filter("deleted").select(
        "row", *batch.keys, batch.rank.alias("rank")
    )
    if deletes_df.isEmpty():
        return None
    last_writes_df = (
        batch.rows.filter("NOT deleted")
        .groupBy(*batch.keys)
        .agg(F.max(batch.rank).alias("written"))
    )
    final_df = (
        lookup_join(deletes_df, last_writes_df, batch.keys)
        .filter("written IS NULL OR rank > written")
        .drop("written")
    )
    return materialize(final_df.withColumn("node", _hash_node_id(batch.keys)))


def find_referenced_deletes(
    database: JdbcDatabase, fk: ForeignKey, batch: UpsertBatch, deletes_df: DataFrame
) -> DataFrame:
    """Return the deletes from :func:`get_final_deletes` whose target row is referenced by another table."""
    with database.staged(deletes_df.select("node", *batch.keys).distinct()) as staging:
        referenced_df = database.query(
            f'SELECT s."node" FROM {staging} s JOIN {fk.parent} t ON {batch.same_key(database)} '
            f"WHERE EXISTS (SELECT 1 FROM {fk.child} c WHERE {fk.matches('c', 't')})"
        )
        return lookup_join(
            deletes_df, materialize(referenced_df), ["node"], "left_semi"
        )


class SelfReferencingBatch:
    """An upsert batch for a table with the self-referencing foreign key ``fk``.

    ``results_sql`` is SQL for the row that each write would produce, aliased as ``c``. For each such row,
    ``versions`` holds hashes of the value that children reference (``offers``), its foreign key value
    (``needs``), and the key of the stored row that it references (``parent``).
    """

    def __init__(
        self,
        database: JdbcDatabase,
        fk: ForeignKey,
        batch: UpsertBatch,
        results_sql: str,
    ):
        self.database = database
        self.link = fk
        self.batch = batch
        node_specs = {
            "offers": ("c", fk.pairs.values()),
            "needs": ("c", fk.pairs),
            "parent": ("p", batch.key),
        }
        from_clause = f"{results_sql} LEFT JOIN {fk.parent} p ON {fk.matches('c', 'p')}"
        sets_fk = any_of(batch.flags(fk.pairs)).alias("sets")
        self.rows = batch.rows.select(
            "row",
            _hash_node_id(batch.keys).alias("node"),
            batch.rank.alias("rank"),
            sets_fk,
        )
        self.versions = materialize(
            self.rows.join(
                self._nodes(from_clause, node_specs, 'c."#row" AS "row"'), "row"
            )
        )

    def offenders(self, deletes_df: DataFrame | None) -> Iterator[DataFrame]:
        """Yield the rows that violate the foreign key, given the result of :func:`get_final_deletes`.

        Each DataFrame is valid only if all the previous ones are empty.
        """
        yield self._orphans()
        if deletes_df is not None:
            deleted_parents_df = deletes_df.groupBy(col("node").alias("parent")).agg(
                F.min("rank").alias("gone")
            )
            references_df = lookup_join(
                self.versions, deleted_parents_df, ["parent"], "inner"
            )
            if self.link.restricts_deletes:
                yield self._held(deletes_df, references_df.filter("rank <= gone"))
            yield references_df.filter("rank > gone AND sets")

    def _orphans(self) -> DataFrame:
        """Return writes whose parent is neither stored nor in the batch, plus descendants that depend only on them."""
        pending_df = self.versions.withColumn(
            "needs", when(isnull("parent"), col("needs"))
        )
        required_df = pending_df.select("needs").dropna().distinct()
        missing_df = required_df.join(
            pending_df.select(col("offers").alias("needs")).distinct(),
            "needs",
            "left_anti",
        )
        sole_parent = when(
            (F.count("needs") == F.count("*")) & (F.min("needs") == F.max("needs")),
            F.min("needs"),
        )
        edges_df = (
            pending_df.groupBy(col("offers").alias("node"))
            .agg(sole_parent.alias("parent"))
            .dropna()
        )
        orphans_df = lookup_join(
            pending_df,
            _traverse_hierarchy(missing_df, edges_df, upward=False).toDF("needs"),
            ["needs"],
            "left_semi",
        )
        # A write that only inherits the foreign key value is revalidated after the write that set it is rejected.
        first_ranks_df = orphans_df.groupBy("node").agg(F.min("rank").alias("first"))
        return lookup_join(orphans_df, first_ranks_df, ["node"]).filter(
            "sets OR rank = first"
        )

    def _held(self, deletes_df: DataFrame, earlier_refs_df: DataFrame) -> DataFrame:
        """Return deletes of rows still referenced by a stored or previously written child, and of their ancestors."""
        batch, table = self.batch, self.link.parent
        with self.database.staged(deletes_df.select(*batch.keys).distinct()) as staging:
            from_clause = (
                f"{staging} s JOIN {table} t ON {batch.same_key(self.database)}"
            )
            from_clause += f" JOIN {table} c ON {self.link.matches('c', 't')}"
            stored_edges_df = materialize(
                self._nodes(
                    from_clause, {"node": ("c", batch.key), "parent": ("t", batch.key)}
                )
            )
        last_ranks_df = self.rows.groupBy("node").agg(F.max("rank").alias("rank"))
        final_edges_df = self.versions.join(last_ranks_df, ["node", "rank"]).select(
            "node", "parent"
        )
        retained_edges_df = stored_edges_df.union(
            earlier_refs_df.select("node", "parent")
        ).join(final_edges_df, ["node", "parent"], "left_semi")
        referenced_df = retained_edges_df.unionByName(
            stored_edges_df.join(last_ranks_df, "node", "left_anti")
        ).select("parent")
        unchanged_edges_df = stored_edges_df.join(
            self.versions.select("node").distinct(), "node", "left_anti"
        )
        return lookup_join(
            deletes_df,
            _traverse_hierarchy(referenced_df, unchanged_edges_df, upward=True),
            ["node"],
            "left_semi",
        )

    def _nodes(
        self,
        from_clause: str,
        node_specs: dict[str, tuple[str, Iterable[str]]],
        *passthrough_cols: str,
    ) -> DataFrame:
        """Select ``passthrough_cols`` and one node ID for each (table alias, columns) pair in ``node_specs``."""
        select_list = list(passthrough_cols)
        node_cols = []
        for node_name, (alias, columns) in node_specs.items():
            aliased_cols = {
                f"{node_name}_{i}": column for i, column in enumerate(columns)
            }
            select_list += [
                f"{alias}.{quoted(column)} AS {quoted(name)}"
                for name, column in aliased_cols.items()
            ]
            node_cols.append(_hash_node_id(aliased_cols).alias(node_name))
        df = self.database.query(f"SELECT {', '.join(select_list)} FROM {from_clause}")
        return df.select(*df.columns[: len(passthrough_cols)], *node_cols)


def _hash_node_id(columns: Iterable[str]) -> Column:
    """Hash ``columns`` into a node ID that is independent of type width. The ID is null if any column is null."""
    values = [col(name).cast("string") for name in columns]
    return when(~any_of([value.isNull() for value in values]), xxhash64(*values))


def _traverse_hierarchy(
    seeds_df: DataFrame, edges_df: DataFrame, *, upward: bool
) -> DataFrame:
    """Return the seed nodes and their ancestors or descendants. Each ``node`` must have at most one ``parent``.

    Uses pointer jumping, so a chain of a million nodes takes twenty iterations. Cycles are handled safely.
    """
    source, target = ("node", "parent") if upward else ("parent", "node")
    visited_df = materialize(seeds_df.toDF("node").distinct())
    count = 0
    while count < (count := visited_df.count()):
        edges_df = materialize(edges_df.select("node", "parent"))
        next_nodes_df = lookup_join(
            edges_df, visited_df.toDF(source), [source], "left_semi"
        ).select(target)
        visited_df = materialize(visited_df.union(next_nodes_df).distinct())
        two_hop_df = lookup_join(
            edges_df, edges_df.toDF("parent", "further"), ["parent"], "inner"
        )
        edges_df = two_hop_df.select("node", col("further").alias("parent"))
    return visited_df
