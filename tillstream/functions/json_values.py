"""Parse untrusted JSON with Spark's variant type, and serialize JSON losslessly.

A variant preserves the type of every value and distinguishes a missing field (SQL null) from a JSON null.
``from_json`` does neither: it would coerce a number to a string and a numeric string to null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from tillstream.functions.common import as_column, evaluate_once

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIME_FORMAT + "xxx",
    "timestampNTZFormat": _TIME_FORMAT,
    "ignoreNullFields": "true",
}


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(as_column(value).cast("string"))


def with_parsed_json(
    df: DataFrame, value: Column | str, output_col: str = "document"
) -> DataFrame:
    """Parse ``value`` into a variant column, which is null unless the input is exactly one UTF-8 JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    input is wrapped in an array with its own hash as a sentinel: the sentinel is parsed as the
    second element only if the entire input was a single value.
    """
    value = as_column(value)
    sentinel = xxhash64(value)
    wrapped_json = concat(
        lit("["), decode_utf8(value), lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return df.withColumn(
        output_col, evaluate_once(try_parse_json(wrapped_json))
    ).withColumn(
        output_col,
        evaluate_once(
            when(is_single_value, try_variant_get(output_col, "$[0]", "variant"))
        ),
    )


def get_field(value: Column | str, *path: str) -> Column:
    """Return the variant at a nested field path, or null if it is missing."""
    return try_variant_get(
        value, "$" + "".join(f"['{name}']" for name in path), "variant"
    )


def get_fields(value: Column | str, names: Iterable[str]) -> Column:
    """Return the named fields as a struct of variants, or null if the value is not an object."""
    return try_variant_get(
        value, "$", "struct<" + ",".join(f"`{name}`:variant" for name in names) + ">"
    )


def to_variant_map(value: Column | str) -> Column:
    """Return a map of field name to variant, or null if the value is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column | str) -> Column:
    return get_fields(value, ["_"]).isNotNull()


def variant_type(value: Column) -> Column:
    """Return the Spark type name of a variant, such as STRING, BIGINT, or VOID for a JSON null."""
    return schema_of_variant(value)


def is_number(type_name: Column) -> Column:
    return type_name.startswith("DECIMAL") | type_name.isin("BIGINT", "DOUBLE")


def is_integer(type_name: Column) -> Column:
    """Check for an integer type. Integers that overflow BIGINT, as 19-digit card numbers can, are stored as decimals."""
    return type_name.rlike(r"\A(?:BIGINT|DECIMAL\((?:19|[23]\d),0\))\z")


def json_type(type_name: Column) -> Column:
    """Map a :func:`variant_type` result to its JSON type name."""
    return (
        when(is_number(type_name), "number")
        .when(type_name == "VOID", "null")
        .otherwise(lower(substring_index(type_name, "<", 1)))
    )


def as_text(value: Column) -> Column:
    """Return strings unchanged, JSON null as SQL null, and any other value as compact JSON."""
    return try_variant_get(value, "$", "string")


def string_or_null(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(variant_type(value) == "STRING", as_text(value))


def number_or_null(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(is_number(variant_type(value)), try_variant_get(value, "$", "double"))


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, omitting nulls and keeping microsecond timestamp precision."""
    return to_json(struct(*columns), _WRITE_OPTIONS)


def prepend_json_field(name: str, json_value: Column, json_object: Column) -> Column:
    """Insert already serialized JSON verbatim as the first field of a non-empty JSON object."""
    return concat(
        lit(f'{{"{name}":'), json_value, lit(","), substr(json_object, lit(2))
    )
