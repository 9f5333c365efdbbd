"""Erase users' payment data from every table and topic that contains it."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    translate,
    trim,
    when,
)

from tillstream.functions import json_values as js
from tillstream.functions.common import null_if_empty
from tillstream.model import CARD_COL, KEY_COL, POSITION_COLS, RAW_SUBJECT
from tillstream.operators.frames import decode_frames, make_schema_resolver
from tillstream.operators.joins import lookup_join, small_lookup_join
from tillstream.operators.quarantine import parse_dead_letters
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.sources.files import StoragePath
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.scratch import materialize, scratch_scope

REMOVED_ROWS = "removed_rows"

_IDENTIFIER_COLS = ("user_id", KEY_COL, CARD_COL)
_MESSAGE_KEY = ("topic", *POSITION_COLS)


class PersonalDataTable(NamedTuple):
    """A table of payment data. ``key`` identifies a row; ``traced`` adds user id, transaction id and card columns."""

    rows: DataFrame
    key: Sequence[str]
    traced: Callable[[DataFrame], DataFrame] = lambda rows: rows

    @classmethod
    def of_json(
        cls,
        rows: DataFrame,
        value: str = "msg_value",
        key: Sequence[str] = _MESSAGE_KEY,
    ) -> PersonalDataTable:
        return cls(
            rows,
            key,
            lambda rows: _with_identifiers(
                js.with_parsed_json(rows, value), "document"
            ),
        )

    @classmethod
    def of_envelopes(cls, messages: DataFrame) -> PersonalDataTable:
        payload = js.get_field("document", "payload")
        return cls(
            messages,
            _MESSAGE_KEY,
            lambda rows: _with_identifiers(
                js.with_parsed_json(rows, "msg_value"), payload
            ),
        )

    @classmethod
    def of_frames(
        cls, messages: DataFrame, registry: SchemaRegistry, subject: str = RAW_SUBJECT
    ) -> PersonalDataTable:
        return cls(
            messages,
            _MESSAGE_KEY,
            lambda rows: decode_frames(
                rows, make_schema_resolver(registry, subject)(rows)
            ),
        )

    @classmethod
    def of_letters(cls, letters: DataFrame) -> PersonalDataTable:
        return cls(
            letters,
            _MESSAGE_KEY,
            lambda rows: _with_identifiers(parse_dead_letters(rows), "carried"),
        )

    def row_key(self) -> Column:
        return concat_ws("/", *self.key)


def find_personal_rows(
    users: DataFrame, tables: Mapping[str, PersonalDataTable]
) -> DataFrame:
    """Return the ``table_name``, ``row_key`` and ``reason`` of each row associated with a ``user_id`` in ``users``.

    The reason is ``user`` if the row's user id matches, ignoring ASCII case and surrounding spaces. A row
    that is unparseable or has no user id is ``linked`` if its transaction id, message key or card appears
    in a matched record in any table. Rows that belong to another user are retained, even on a shared card.
    """
    target_users = (
        users.select(_normalize_user_id("user_id"))
        .dropna()
        .distinct()
        .withColumn("is_given", lit(True))
    )
    identifiers = reduce(
        DataFrame.union,
        (_extract_identifiers(name, table) for name, table in tables.items()),
    )
    # Materialize so each message is decoded only once, after filtering out the many rows of other users.
    candidates = materialize(
        small_lookup_join(identifiers, target_users, ["person"]).filter(
            "is_given OR person IS NULL"
        )
    )
    user_rows = candidates.filter("is_given")
    unattributed_rows = candidates.filter("person IS NULL")
    link_keys = user_rows.select(_explode_identifiers(KEY_COL, CARD_COL)).distinct()
    linked_rows = lookup_join(
        unattributed_rows.select(
            "*", _explode_identifiers(KEY_COL, CARD_COL, "sent_key")
        ),
        link_keys,
        ["link"],
        "left_semi",
    ).drop("link")
    reason = when(bool_or("is_given"), "user").otherwise("linked")
    return (
        user_rows.unionByName(linked_rows)
        .groupBy("table_name", "row_key")
        .agg(reason.alias("reason"))
    )


def erase(
    users: DataFrame,
    tables: Mapping[str, PersonalDataTable],
    destination: str | StoragePath,
) -> DataFrame:
    """Write a copy of each table without the rows found by :func:`find_personal_rows`, plus a list of those rows.

    All other rows are preserved exactly, including their positions and duplicates. The returned list contains
    no user ids or card numbers. If rerun after an interruption, the job writes only the missing outputs.
    The source tables are not modified; their owner is responsible for replacing them with the copies.
    """
    spark = users.sparkSession
    folder = StoragePath(users.sparkSession, destination)
    if not (folder / f"{REMOVED_ROWS}.parquet").exists():
        with scratch_scope():
            folder.commit(f"{REMOVED_ROWS}.parquet", find_personal_rows(users, tables))
    removed_rows = dataset.read_table(spark, folder.path, REMOVED_ROWS)
    for name, table in tables.items():
        if not (folder / f"{name}.parquet").exists():
            removed_keys = removed_rows.filter(col("table_name") == name).select(
                col("row_key").alias("_row_key")
            )
            retained_rows = small_lookup_join(
                table.rows.withColumn("_row_key", table.row_key()),
                removed_keys,
                ["_row_key"],
                "left_anti",
            )
            folder.commit(f"{name}.parquet", retained_rows.drop("_row_key"))
    return removed_rows


def load_personal_data_tables(
    spark: SparkSession, folder: str
) -> dict[str, PersonalDataTable]:
    """Load the seven tables in a dataset that contain payment data."""

    def read(name: str) -> DataFrame:
        return dataset.read_table(spark, folder, name)

    return {
        dataset.PAYMENTS: PersonalDataTable(read(dataset.PAYMENTS), [KEY_COL]),
        dataset.LOG: PersonalDataTable(read(dataset.LOG), ["id"]),
        dataset.SUBMISSIONS: PersonalDataTable.of_json(
            read(dataset.SUBMISSIONS), "payload", ["submission_id"]
        ),
        dataset.RAW: PersonalDataTable.of_frames(
            read(dataset.RAW), dataset.read_registry(spark, folder)
        ),
        dataset.JSON: PersonalDataTable.of_json(read(dataset.JSON)),
        dataset.CLEAN: PersonalDataTable.of_envelopes(read(dataset.CLEAN)),
        dataset.DEAD_LETTERS: PersonalDataTable.of_letters(read(dataset.DEAD_LETTERS)),
    }


def erase_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all tables and topics, excluding users with confirmed fraud. Return one row per removed row."""
    workspace = Workspace(spark, data_dir, "erasure")
    payments, labels = dataset.read_payments_and_labels(spark, data_dir)
    users = materialize(
        payments.join(labels.filter("confirmed_fraud"), KEY_COL, "left_semi").select(
            "user_id"
        )
    )
    return erase(
        users, load_personal_data_tables(spark, data_dir), workspace.root / "tables"
    )


def _with_identifiers(rows: DataFrame, record: Column | str) -> DataFrame:
    return rows.withColumns(
        {
            name: js.string_or_null(js.get_field(record, name))
            for name in _IDENTIFIER_COLS
        }
    )


def _normalize_user_id(user_id: str) -> Column:
    return null_if_empty(
        translate(trim(user_id), string.ascii_uppercase, string.ascii_lowercase)
    ).alias("person")


def _explode_identifiers(*col_names: str) -> Column:
    """Explode the non-empty values of these columns into rows, prefixed so that a card never matches an id."""
    prefixed = (
        concat(lit("card:" if name == CARD_COL else "id:"), null_if_empty(name))
        for name in col_names
    )
    return explode(array_compact(array(*prefixed))).alias("link")


def _extract_identifiers(name: str, table: PersonalDataTable) -> DataFrame:
    message_key = (
        js.decode_utf8("msg_key")
        if "msg_key" in table.rows.columns
        else lit(None).cast("string")
    )
    row_id_cols = lit(name).alias("table_name"), table.row_key().alias("row_key")
    return table.traced(table.rows).select(
        *row_id_cols,
        _normalize_user_id("user_id"),
        KEY_COL,
        CARD_COL,
        message_key.alias("sent_key"),
    )
