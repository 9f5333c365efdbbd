"""Test helpers for reading datasets as Python rows and comparing job results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests import awkward
from tillstream.functions.messages import get_header
from tillstream.model import (
    ACTION_HEADER,
    CLEAN_TOPIC,
    DATABASE_ERRORS_TOPIC,
    MESSAGE_SCHEMA,
)
from tillstream.operators.quarantine import REASON_HEADER
from tillstream.plans import sql

# Marker field: a record that contains it is sent as a delete event for its key.
DELETE = "<delete>"


class Dataset:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder

    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def frame(self, table: str) -> DataFrame:
        return self.spark.read.parquet(str(self.folder / f"{table}.parquet"))

    def run(self, job: Callable[[SparkSession, str], DataFrame]) -> list[dict]:
        return collect_rows(job(self.spark, str(self.folder)))

    def expected(self, job_name: str) -> list[dict]:
        """Run the job's reference SQL query in DuckDB and return its rows."""
        return self.query(sql.load_query(job_name))

    def query(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table in awkward.SCHEMAS:
                path = self.folder / f"{table}.parquet"
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
            return connection.sql(statement).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def make_envelope_batch(spark: SparkSession, *records: dict) -> DataFrame:
    """Build envelopes at increasing offsets, inferring field types from the Python values. None is typed as double."""
    type_names = {
        str: "string",
        float: "double",
        type(None): "double",
        int: "int32",
        bool: "boolean",
    }

    def make_message(offset: int, record: dict) -> tuple:
        (payload,) = without([record], DELETE)
        value = awkward.encode_envelope(
            payload, {name: type_names[type(value)] for name, value in payload.items()}
        )
        return (
            CLEAN_TOPIC,
            0,
            offset,
            None,
            value,
            None,
            [(ACTION_HEADER, b"delete")] if DELETE in record else None,
        )

    rows = [
        dict(zip(MESSAGE_SCHEMA.names, make_message(*indexed_record)))
        for indexed_record in enumerate(records)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(MESSAGE_SCHEMA))
    )


def get_rejection_reasons(topics) -> dict[int, str]:
    """Map the offset of each message rejected by the loader to its rejection reason."""
    return dict(
        topics.read(DATABASE_ERRORS_TOPIC)
        .select("msg_order.offset", get_header(REASON_HEADER))
        .collect()
    )


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def without(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert the rows match in any order. NaN equals NaN, and floats get a tolerance to allow for summation order."""

    def normalize(value):
        if isinstance(value, datetime):
            return (
                (value if value.tzinfo else value.replace(tzinfo=timezone.utc))
                .astimezone(timezone.utc)
                .isoformat()
            )
        return "NaN" if value != value else value

    def normalize_and_sort(rows: Iterable[dict]) -> list[dict]:
        rows = [{name: normalize(row[name]) for name in sorted(row)} for row in rows]
        return sorted(
            rows,
            key=lambda row: (
                repr([v for v in row.values() if not isinstance(v, float)]),
                [v for v in row.values() if isinstance(v, float)],
            ),
        )

    def is_close(a, b) -> bool:
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )

    actual = normalize_and_sort(actual)
    expected = normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row.keys() != expected_row.keys() or not all(
            is_close(actual_row[name], expected_row[name]) for name in actual_row
        ):
            assert (
                actual_row == expected_row
            ), f"{len(actual)} rows, {len(expected)} expected"
    assert len(actual) == len(expected)
