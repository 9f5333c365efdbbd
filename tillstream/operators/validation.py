"""Validate JSON records against a declared schema and report every error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get_json_object,
    isnotnull,
    lit,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillstream.functions import json_values as js
from tillstream.functions.common import as_column, evaluate_once
from tillstream.model import KEY_COL

# Field-level error codes and the messages written for them in dead letters.
ERROR_MESSAGES = {
    "missing": "The field is required",
    "string_type": "The field must be a string",
    "float_parsing": "The text is not a number",
    "float_type": "The field must be a number",
}

_NUMERIC_TEXT_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def validate_json(df: DataFrame, value: Column | str, schema: StructType) -> DataFrame:
    """Parse the string or binary column ``value`` as JSON and validate it against ``schema``.

    All fields are required. A string field accepts only a string; a double accepts a number, a
    boolean or a numeric string. Fields not in the schema are dropped. The added columns are:

    * one typed column per field, null where that field is invalid;
    * ``document``, the parsed variant, and ``is_object``;
    * ``errors``, null for a valid record. For an object it lists ``field:code`` in field order.
      Otherwise it is ``null_value``, ``invalid_utf8``, ``malformed_json`` or ``not_an_object``.
    """
    value = as_column(value)
    record_error = (
        when(value.isNull(), "null_value")
        .when(js.decode_utf8(value).isNull(), "invalid_utf8")
        .when(col("document").isNull(), "malformed_json")
        .otherwise("not_an_object")
    )
    validated_df = validate_members(
        js.with_parsed_json(df, value), js.get_fields("document", schema.names), schema
    )
    validated_df = validated_df.withColumn(
        "errors", when(col("is_object"), col("errors")).otherwise(record_error)
    )
    return validated_df.withColumns(
        {
            f.name: _restore_signed_zero(f.name, value)
            for f in schema
            if f.dataType == DoubleType()
        }
    )


def validate_members(
    df: DataFrame, fields_struct: Column, schema: StructType
) -> DataFrame:
    """Like :func:`validate_json`, for a struct with one variant per field. A null struct means a non-object record."""
    types_sql = ", ".join(
        f"schema_of_variant(_members.`{name}`) AS `{name}`" for name in schema.names
    )
    errors_sql = ", ".join(
        f"'{field.name}:' || {_error_code_sql(field)}" for field in schema
    )
    return (
        df.withColumn("_members", evaluate_once(fields_struct))
        .withColumn("_kinds", evaluate_once(expr(f"struct({types_sql})")))
        .withColumns({field.name: expr(_typed_value_sql(field)) for field in schema})
        .withColumn(
            "errors", evaluate_once(expr(f"nullif(concat_ws(',', {errors_sql}), '')"))
        )
        .withColumn("is_object", isnotnull("_members"))
        .drop("_members", "_kinds")
    )


def extract_submission_ids(submissions_df: DataFrame) -> DataFrame:
    """Replace each submission's payload with its ``transaction_id``, dropping rows without a string id."""
    keyed_df = js.with_parsed_json(submissions_df, "payload").withColumn(
        KEY_COL, evaluate_once(js.string_or_null(js.get_field("document", KEY_COL)))
    )
    return keyed_df.filter(isnotnull(KEY_COL)).drop("payload", "document")


def parse_errors(errors: Column | str = "errors") -> Column:
    """Parse an ``errors`` string into ``array<struct<field, code>>``. The field is null for record-level errors."""

    def parse_entry(error: Column) -> Column:
        field = when(error.contains(":"), substring_index(error, ":", 1))
        return struct(
            field.alias("field"), substring_index(error, ":", -1).alias("code")
        )

    return transform(split(errors, ","), parse_entry)


def _typed_value_sql(field: StructField) -> str:
    value_sql = f"_members.`{field.name}`"
    type_sql = f"_kinds.`{field.name}`"
    if field.dataType == StringType():
        return f"IF({type_sql} = 'STRING', string({value_sql}), NULL)"
    if field.dataType == DoubleType():
        # try_cast already rejects nulls, arrays and objects, but would accept a string like "12d".
        not_numeric_sql = f"{type_sql} = 'STRING' AND string({value_sql}) NOT RLIKE r'{_NUMERIC_TEXT_PATTERN}'"
        return f"IF({not_numeric_sql}, NULL, try_cast({value_sql} AS double))"
    raise TypeError(f"cannot validate field {field.name} of type {field.dataType}")


def _error_code_sql(field: StructField) -> str:
    type_sql = f"_kinds.`{field.name}`"
    is_string = field.dataType == StringType()
    type_error_sql = (
        "'string_type'"
        if is_string
        else f"IF({type_sql} = 'STRING', 'float_parsing', 'float_type')"
    )
    return f"CASE WHEN {type_sql} IS NULL THEN 'missing' WHEN `{field.name}` IS NULL THEN {type_error_sql} END"


def _restore_signed_zero(field_name: str, value: Column) -> Column:
    """Restore ``-0.0`` from the raw JSON, because a variant stores it as a decimal, which has no negative zero."""
    raw_value = get_json_object(value.cast("string"), f"$['{field_name}']")
    return when(
        (col(field_name) == 0) & raw_value.startswith("-0."), lit(-0.0)
    ).otherwise(col(field_name))
