"""The schema registry: a small table of ``schema_id, subject, schema_version, schema_text``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tillstream.operators.avro_schema import AvroField, parse_fields
from tillstream.sources.files import StoragePath
from tillstream.sources.tables import AppendTable

# Subjects with up to this many versions are preloaded. Above that, only versions referenced by messages are fetched.
PRELOADED_VERSIONS = 1000

_REGISTRY_SCHEMA = (
    "schema_id bigint, subject string, schema_version bigint, schema_text string"
)


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    version: int
    text: str

    @property
    def fields(self) -> tuple[AvroField, ...]:
        return parse_fields(self.text)


class SchemaRegistry:
    """A registry backed by an existing read-only Parquet table and a folder for newly registered schemas."""

    def __init__(
        self,
        spark: SparkSession,
        table: str | None = None,
        additions: str | StoragePath | None = None,
    ):
        self.spark = spark
        self.table = table
        self.additions = AppendTable(spark, additions) if additions else None

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(_REGISTRY_SCHEMA)
        schemas_df = (
            reader.parquet(self.table)
            if self.table
            else self.spark.createDataFrame([], _REGISTRY_SCHEMA)
        )
        if self.additions and self.additions.exists():
            schemas_df = schemas_df.unionByName(self.additions.read(schemas_df.schema))
        return schemas_df

    def versions(self, subject: str) -> list[RegisteredSchema]:
        """Return the subject's schemas, oldest first. Raises if there are none, as jobs cannot start without one."""
        return _require_schemas(subject, self._of(subject).collect())

    def first(self, subject: str) -> RegisteredSchema:
        return _require_schemas(
            subject, self._of(subject).orderBy("schema_version").take(1)
        )[0]

    def latest(self, subject: str) -> RegisteredSchema:
        return _require_schemas(
            subject, self._of(subject).orderBy(desc("schema_version")).take(1)
        )[0]

    def resolver(self, subject: str) -> Callable[[DataFrame], list[RegisteredSchema]]:
        """Return a function that resolves a single-column DataFrame of schema IDs to versions that cover them.

        The last element is always the version that was latest when the resolver was created.
        """
        subject_df = self._of(subject)
        preloaded = _require_schemas(
            subject,
            subject_df.orderBy(desc("schema_version")).take(PRELOADED_VERSIONS + 1),
        )
        if len(preloaded) <= PRELOADED_VERSIONS:
            return lambda ids_df: preloaded
        older_df = subject_df.filter(col("schema_version") < preloaded[-1].version)
        return lambda ids_df: [
            *_schemas(
                older_df.join(
                    ids_df.toDF("schema_id").distinct(), "schema_id"
                ).collect()
            ),
            preloaded[-1],
        ]

    def register(self, subject: str, text: str) -> RegisteredSchema:
        """Return the subject's first version with the same fields as ``text``, registering a new one if needed.

        Readers match fields across all versions by name or alias, so a new version may only widen their types.
        """
        fields = parse_fields(text)
        incompatible_fields = set()
        last_version = 0
        for field in fields:
            field.default_value()
        for row in (
            self._of(subject)
            .coalesce(1)
            .sortWithinPartitions("schema_version")
            .toLocalIterator()
        ):
            (existing,) = _schemas([row])
            if existing.fields == fields:
                return existing
            pairs = ((field, field.written_as(existing.fields)) for field in fields)
            incompatible_fields |= {
                field.name
                for field, writer_field in pairs
                if writer_field and not field.can_read(writer_field)
            }
            last_version = existing.version
        if incompatible_fields:
            raise ValueError(
                f"the schema changes the type of {', '.join(sorted(incompatible_fields))} in subject {subject}"
            )
        if self.additions is None:
            raise LookupError(
                f"the schema is new to subject {subject}, and the registry is read-only"
            )
        existing_id = F.max(when(col("schema_text") == text, col("schema_id")))
        schema_id = (
            self.read()
            .agg(coalesce(existing_id, F.max("schema_id") + 1, lit(1)))
            .first()[0]
        )
        new_schema = RegisteredSchema(schema_id, last_version + 1, text)
        self.additions.append(
            self.spark.createDataFrame(
                [(schema_id, subject, new_schema.version, text)], _REGISTRY_SCHEMA
            )
        )
        return new_schema

    def _of(self, subject: str) -> DataFrame:
        return self.read().filter(col("subject") == subject)


def _schemas(rows: list) -> list[RegisteredSchema]:
    versions = {
        RegisteredSchema(row.schema_id, row.schema_version, row.schema_text)
        for row in rows
    }
    return sorted(versions, key=lambda schema: schema.version)


def _require_schemas(subject: str, rows: list) -> list[RegisteredSchema]:
    if not rows:
        raise LookupError(f"no schema is registered for subject {subject}")
    return _schemas(rows)
