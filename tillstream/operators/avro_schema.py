"""Parse flat Avro record schemas and convert them to and from Spark schemas."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SPARK_TYPES = {
    "string": StringType(),
    "bytes": BinaryType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
}

# Avro type promotions: writer type -> other types it can be read as.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


class AvroField(NamedTuple):
    name: str
    type: str
    null_branch: int | None = None
    """Index of the null branch in a nullable union, or None if the field is not nullable."""
    default: str | None = None
    """JSON-encoded default, used when the writer schema lacks this field. None if there is no default."""
    aliases: tuple[str, ...] = ()

    def written_as(self, writer_fields: Sequence[AvroField]) -> AvroField | None:
        """Return the writer field that matches this reader field by name, falling back to its aliases."""
        by_name = {field.name: field for field in writer_fields}
        return next(
            (by_name[name] for name in (self.name, *self.aliases) if name in by_name),
            None,
        )

    def can_read(self, writer_field: AvroField) -> bool:
        return self.type in (writer_field.type, *PROMOTIONS.get(writer_field.type, ()))

    def default_value(self) -> object:
        """Parse the default as the field's type, raising ``ValueError`` on a type mismatch."""
        value = json.loads(self.default or "null")
        if value is None and (self.default is None or self.null_branch is not None):
            return None
        is_number = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        if self.type in ("float", "double") and is_number:
            return float(value)
        bits = {"int": 31, "long": 63}.get(self.type)
        if bits and type(value) is int and -(1 << bits) <= value < 1 << bits:
            return value
        if (self.type, type(value)) in (
            ("string", str),
            ("boolean", bool),
            ("bytes", str),
        ):
            return value.encode("latin-1") if self.type == "bytes" else value
        raise ValueError(f"the default of field {self.name} is no {self.type}")


def parse_fields(schema_json: str) -> tuple[AvroField, ...]:
    """Parse the fields of an Avro record schema. Only primitive and nullable primitive fields are supported."""
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError(f"not an Avro record: {schema_json}")
    return tuple(map(_parse_field, schema["fields"]))


def _parse_field(field: dict) -> AvroField:
    name = field["name"]
    avro_type = field["type"]
    null_branch = None
    if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
        null_branch = avro_type.index("null")
        avro_type = avro_type[1 - null_branch]
    if isinstance(avro_type, dict):
        avro_type = avro_type.get("type")
    if not isinstance(avro_type, str) or avro_type not in SPARK_TYPES:
        raise ValueError(
            f"field {name} is neither a primitive nor a nullable primitive"
        )
    default = json.dumps(field["default"]) if "default" in field else None
    return AvroField(
        name, avro_type, null_branch, default, tuple(field.get("aliases", ()))
    )


def to_spark_schema(fields: Iterable[AvroField]) -> StructType:
    return StructType(
        [
            StructField(f.name, SPARK_TYPES[f.type], f.null_branch is not None)
            for f in fields
        ]
    )


def schema_text(schema: StructType, name: str = "Transaction") -> str:
    """Convert a Spark schema to Avro schema JSON. Nullable columns become unions with null."""
    avro_types = {
        spark_type: avro_type for avro_type, spark_type in SPARK_TYPES.items()
    }
    fields = [
        (
            {
                "name": field.name,
                "type": ["null", avro_types[field.dataType]],
                "default": None,
            }
            if field.nullable
            else {"name": field.name, "type": avro_types[field.dataType]}
        )
        for field in schema
    ]
    return json.dumps(
        {"type": "record", "name": name, "fields": fields}, separators=(",", ":")
    )
