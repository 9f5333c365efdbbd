"""Encode and decode Avro frames: a zero magic byte, a 4-byte big-endian schema id, then a binary Avro record."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    expr,
    is_valid_utf8,
    isnull,
    length,
    lit,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillstream.functions.common import as_column, evaluate_once
from tillstream.operators import avro_batches
from tillstream.operators.avro_schema import SPARK_TYPES, AvroField
from tillstream.operators.joins import any_of
from tillstream.sources.registry import RegisteredSchema, SchemaRegistry

# Serialize the helpers with the UDFs so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_batches)

HEADER_BYTES = 5


def frame_schema_id(value: Column | str = "msg_value") -> Column:
    """Extract the schema id from a frame's header, or null if the value does not start with a header."""
    value = as_column(value)
    has_header = (length(value) >= HEADER_BYTES) & (
        substring(value, 1, 1) == lit(b"\0")
    )
    return when(has_header, conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint"))


def frame_body(value: Column | str = "msg_value") -> Column:
    return substr(value, lit(HEADER_BYTES + 1))


def make_schema_resolver(
    registry: SchemaRegistry, subject: str
) -> Callable[[DataFrame], list[RegisteredSchema]]:
    """Return a function that finds the schema versions needed to decode a batch. Fails fast if the subject has none."""
    resolve = registry.resolver(subject)
    return lambda messages_df: resolve(messages_df.select(frame_schema_id()))


def encode_frame(df: DataFrame, schema: RegisteredSchema) -> Column:
    """Encode each row as a frame, or null if a required field is null. Fields not in ``df`` get their default or null."""

    def to_field_column(field: AvroField) -> Column:
        is_required = field.null_branch is None and field.default is None
        source_col = (
            col(field.name)
            if field.name in df.columns or is_required
            else lit(field.default_value())
        )
        return source_col.cast(SPARK_TYPES[field.type]).alias(field.name)

    return encode_record(struct(*map(to_field_column, schema.fields)), schema)


def encode_record(record: Column, schema: RegisteredSchema) -> Column:
    """Encode a struct as a frame. Its fields must match ``schema`` in order and type."""
    fields = [tuple(field) for field in schema.fields]

    @arrow_udf(BinaryType())
    def encode_avro(records: pa.Array) -> pa.Array:
        return avro_batches.encode(records, fields)

    return concat(lit(b"\0" + schema.schema_id.to_bytes(4, "big")), encode_avro(record))


def resolve_frames(
    messages_df: DataFrame,
    versions: Sequence[RegisteredSchema],
    reader_schema: Sequence[AvroField],
    strict: bool = True,
) -> DataFrame:
    """Decode each message with the writer schema in its header and resolve it to a ``record`` of ``reader_schema``.

    Follows Avro schema resolution. Fields match by name or alias, numeric types are promoted, and writer
    fields absent from the reader schema are dropped. Defaults apply only to fields absent from the writer
    schema, so an explicit null stays null. Trailing bytes are ignored.

    On failure, ``record`` is null and ``fault`` is ``null_value``, ``bad_header``, ``unknown_schema``,
    ``bad_body``, or ``incompatible`` for a valid frame. If ``strict`` is false, missing values become null instead.
    """
    schema_id = frame_schema_id()
    writer_schemas = {version.schema_id: version.fields for version in versions}
    values, failures = zip(
        *(
            _resolve_field(field, writer_schemas, schema_id, strict)
            for field in reader_schema
        )
    )
    fault = (
        when(
            col("_sound"),
            when(
                any_of(
                    [
                        failure
                        for field_failures in failures
                        for failure in field_failures
                    ]
                ),
                "incompatible",
            ),
        )
        .when(col("msg_value").isNull(), "null_value")
        .when(schema_id.isNull(), "bad_header")
        .when(~schema_id.isin(*writer_schemas), "unknown_schema")
        .otherwise("bad_body")
    )
    validated_df = _decode_bodies(
        messages_df, schema_id, frame_body(), writer_schemas
    ).withColumn("fault", fault)
    return validated_df.withColumn(
        "record", when(isnull("fault"), struct(*values))
    ).drop("_sound", "_written")


def decode_frames(
    messages_df: DataFrame, versions: Sequence[RegisteredSchema]
) -> DataFrame:
    """Add a column for each field of the last schema in ``versions``, plus ``fault`` from :func:`resolve_frames`.

    Fields missing from an older frame get their default, or null if they have none.
    """
    reader_schema = versions[-1].fields
    resolved_df = resolve_frames(
        messages_df, versions, reader_schema, strict=False
    ).withColumnRenamed("record", "_record")
    return resolved_df.withColumns(
        {field.name: col("_record")[field.name] for field in reader_schema}
    ).drop("_record")


def decode_headerless(messages_df: DataFrame, schema: RegisteredSchema) -> DataFrame:
    """Decode messages that contain exactly one headerless record of ``schema``, and drop all others.

    These messages carry no schema id, so trailing bytes are treated as a schema mismatch.
    """
    writer_schemas = {schema.schema_id: schema.fields}
    decoded_df = _decode_bodies(
        messages_df,
        lit(schema.schema_id).cast("bigint"),
        col("msg_value"),
        writer_schemas,
    )
    valid_df = decoded_df.where(col("_sound") & (col("_written._unread") == 0))
    field_cols = {
        field.name: _writer_value(field).cast(SPARK_TYPES[field.type])
        for field in schema.fields
    }
    return valid_df.withColumns(field_cols).drop("_sound", "_written")


def _slot_name(field: AvroField) -> str:
    """Return a writer field's name in ``_written``. Types may vary across versions, and names may differ only in case."""
    return f"{field.type}_{field.name.encode().hex()}"


def _writer_value(field: AvroField) -> Column:
    return col(f"_written.{_slot_name(field)}")


def _resolve_field(
    reader_field: AvroField,
    writer_schemas: Mapping[int, Sequence[AvroField]],
    schema_id: Column,
    strict: bool,
) -> tuple[Column, list[Column]]:
    """Resolve a reader field against each writer schema, returning its value and its failure conditions."""
    ids_by_writer_field = defaultdict(list)
    values = []
    failures = []
    for writer_id, writer_schema in writer_schemas.items():
        writer_field = reader_field.written_as(writer_schema)
        ids_by_writer_field[writer_field and AvroField(*writer_field[:3])].append(
            writer_id
        )
    for writer_field, writer_ids in ids_by_writer_field.items():
        matches_writer = (
            lit(True) if len(ids_by_writer_field) == 1 else schema_id.isin(writer_ids)
        )
        if writer_field is None:
            value, writer_failures = lit(reader_field.default_value()), (
                [lit(True)] if strict and reader_field.default is None else []
            )
        elif not reader_field.can_read(writer_field):
            value, writer_failures = lit(None), [
                _writer_value(writer_field).isNotNull()
            ]
        else:
            value = _writer_value(writer_field)
            is_bytes_to_string = (writer_field.type, reader_field.type) == (
                "bytes",
                "string",
            )
            writer_failures = (
                [~is_valid_utf8(value.cast("string"))] if is_bytes_to_string else []
            )
        if (
            strict
            and writer_field
            and writer_field.null_branch is not None
            and reader_field.null_branch is None
        ):
            writer_failures.append(_writer_value(writer_field).isNull())
        values.append(when(matches_writer, value.cast(SPARK_TYPES[reader_field.type])))
        failures += [matches_writer & failure for failure in writer_failures]
    return coalesce(*values).alias(reader_field.name), failures


def _decode_bodies(
    messages_df: DataFrame,
    schema_id: Column,
    body: Column,
    writer_schemas: Mapping[int, Sequence[AvroField]],
) -> DataFrame:
    """Add ``_written``, a struct with a slot for each writer field, and ``_sound``, which is true for a valid body."""
    layouts = {
        writer_id: [(_slot_name(f), f.type, f.null_branch) for f in writer_schema]
        for writer_id, writer_schema in writer_schemas.items()
    }
    fields_by_slot = {
        _slot_name(field): field
        for writer_schema in writer_schemas.values()
        for field in writer_schema
    }
    slot_types = {
        slot: BinaryType() if field.type == "string" else SPARK_TYPES[field.type]
        for slot, field in fields_by_slot.items()
    }
    result_schema = StructType(
        [
            StructField(slot, data_type)
            for slot, data_type in (slot_types | {"_unread": LongType()}).items()
        ]
    )
    arrow_result_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def decode_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return avro_batches.decode(schema_ids, bodies, layouts, arrow_result_type)

    utf8_checks = [
        f"is_valid_utf8(string(_written.{slot})) IS NOT FALSE"
        for slot, f in fields_by_slot.items()
        if f.type == "string"
    ]
    is_invalid = any_of(
        [~expr(condition) for condition in ["_written IS NOT NULL", *utf8_checks]]
    )
    return messages_df.withColumn(
        "_written", evaluate_once(decode_avro(schema_id, body))
    ).withColumn("_sound", evaluate_once(~is_invalid))
