"""Encode, decode and validate envelopes: JSON messages that embed their schema alongside the payload."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from tillstream.functions import field_types
from tillstream.functions import json_values as js
from tillstream.functions.amounts import is_finite
from tillstream.functions.common import named, evaluate_once
from tillstream.functions.field_types import to_field_kind
from tillstream.model import (
    ALERT_SCHEMA,
    ENVELOPE_TYPES,
    FINITE_ONLY,
    KEY_COL,
    MAX_LENGTH,
)
from tillstream.operators.joins import any_of, spread

_ENVELOPE_PARTS_SQL = """named_struct(
    'declared', try_variant_get(document, '$.schema.fields', 'array<struct<field:string,type:string,name:string>>'),
    'entries', try_variant_get(document, '$.schema.fields', 'array<struct<field:variant,optional:variant>>'),
    'texts', try_variant_get(document, '$.payload', 'map<string,string>'),
    'values', try_variant_get(document, '$.payload', 'map<string,variant>'))"""

_FIELD_TYPES_SQL = f"""IF(size(array_compact(parts.declared.name)) = 0, parts.declared.type,
    transform(parts.declared, f -> {field_types.resolve_kind_sql("f")}))"""

_FAULT_SQL = f"""CASE
    WHEN msg_value IS NULL THEN 'null_value'
    WHEN NOT is_json THEN 'not_json'
    WHEN parts.values IS NULL OR parts.entries IS NULL
        OR exists(parts.entries, entry -> schema_of_variant(entry.field) IS DISTINCT FROM 'STRING')
        THEN 'not_envelope'
    WHEN array_contains(transform(parts.declared, (f, place) -> TRUE <=> CASE
        WHEN parts.texts[f.field] IS NULL
            THEN f.type IN {tuple(ENVELOPE_TYPES)} AND to_json(parts.entries[place].optional) = 'true'
        WHEN f.name IS NOT NULL AND NOT {field_types.fits_kind_sql("kinds[place]", "parts.texts[f.field]")} THEN FALSE
        WHEN f.type = 'string' THEN schema_of_variant(parts.values[f.field]) = 'STRING'
        WHEN f.type = 'boolean' THEN schema_of_variant(parts.values[f.field]) = 'BOOLEAN'
        WHEN f.type = 'int64' THEN schema_of_variant(parts.values[f.field]) = 'BIGINT'
        WHEN f.type = 'int32' THEN schema_of_variant(parts.values[f.field]) = 'BIGINT'
            AND try_cast(parts.texts[f.field] AS int) IS NOT NULL
        WHEN f.type = 'double' THEN schema_of_variant(parts.values[f.field]) RLIKE '^(DECIMAL|BIGINT|DOUBLE)'
            OR parts.texts[f.field] IN ('NaN', 'Infinity', '-Infinity')
        END), FALSE)
        THEN 'bad_field'
    END"""

# A variant stores -0.0 as a decimal, which has no signed zero. Reparse these rare messages to recover the sign.
_PAYLOAD_SQL = r"""IF(string(msg_value) RLIKE r':\s*-0(?:\.0+)?\s*[,}]',
    transform_values(parts.texts, (name, text) -> IF(
        text IN ('0', '0.0') AND schema_of_variant(parts.values[name]) LIKE 'DECIMAL%'
            AND from_json(string(msg_value), 'payload map<string,string>').payload[name] LIKE '-%',
        '-0.0', text)),
    parts.texts)"""

_PAYLOAD_MARKER = '"payload":'
# Limits on the number and length of prefixes parsed once per batch. Messages with other prefixes are fully parsed.
_MOST_HEADS, _LONGEST_HEAD = 8, 16_384

# JSON values that are unambiguously valid for each type. Negative zero falls back to the full parse.
_PLAIN_VALUE_PATTERNS = {
    "string": r'"(?:[^"\\]++|\\.)*+"',
    "boolean": "true|false",
    "int32": r"-?\d{1,9}+",
    "int64": r"-?\d{1,18}+",
    "double": r'(?!-0(?:\.0+)?[\s,}])-?\d[\d.eE+-]*+|"(?:NaN|-?Infinity)"',
}


class _DeclaredField(NamedTuple):
    name: str
    type: str
    kind: str
    is_optional: bool


class EnvelopePrefix(NamedTuple):
    """The ``text`` that precedes the payload of a valid envelope, and the ``fields`` it declares."""

    text: bytes
    fields: list[_DeclaredField]


def encode_envelope(
    schema: StructType, name: str = "record", required: Collection[str] = ()
) -> Column:
    """Encode each row as an envelope that declares the columns of ``schema``. The payload omits null fields."""
    return assemble_envelope(
        envelope_schema_json(schema, name, required), payload(schema)
    )


def envelope_schema_json(
    schema: StructType, name: str = "record", required: Collection[str] = ()
) -> str:
    """Return the JSON of the envelope's ``schema`` member for the given columns."""
    fields = [
        field_types.make_field_schema(
            field.name, field.dataType, field.name not in required
        )
        for field in schema
    ]
    return json.dumps(
        {"type": "struct", "name": name, "optional": False, "fields": fields},
        separators=(",", ":"),
    )


def payload(schema: StructType) -> Column:
    """Serialize each row as the envelope's ``payload`` member. Equal values produce identical JSON."""
    return js.to_json_object(
        *(
            field_types.to_wire_value(named(f.name), f.dataType).alias(f.name)
            for f in schema
        )
    )


def assemble_envelope(schema_json: Column | str, payload_json: Column) -> Column:
    """Build an envelope from its serialized schema and payload."""
    return concat(
        lit('{"schema":'), lit(schema_json), lit(',"payload":'), payload_json, lit("}")
    )


def encode_alert_envelope() -> Column:
    """Encode an alert as an envelope. The card number is never included."""
    return encode_envelope(ALERT_SCHEMA, "fraud_record", required=[KEY_COL])


def parse_trusted_payload(schema: StructType, value_col: str = "msg_value") -> Column:
    """Parse the payload into a struct. Only for envelopes known to come from :func:`encode_envelope`."""
    envelope_schema = StructType([StructField("payload", schema.toNullable())])
    return from_json(col(value_col).cast("string"), envelope_schema)["payload"]


def find_common_prefixes(messages_df: DataFrame) -> list[EnvelopePrefix]:
    """Return a batch's most frequent prefixes, for :func:`decode_envelopes`. Only these are collected to the driver."""
    prefix_col = substring_index(
        col("msg_value").cast("string"), _PAYLOAD_MARKER, 1
    ).cast("binary")
    candidates_df = messages_df.select(evaluate_once(prefix_col).alias("start")).filter(
        length("start") <= _LONGEST_HEAD
    )
    frequent_df = (
        candidates_df.groupBy("start")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "start")
        .limit(_MOST_HEADS)
    )
    # With an empty payload, a valid prefix can fail validation only on its required fields.
    empty_payload_df = frequent_df.select(
        "start",
        concat("start", lit(_PAYLOAD_MARKER.encode() + b"{}}")).alias("msg_value"),
    )
    valid_df = _parse_and_validate(empty_payload_df, col("msg_value")).filter(
        "fault IS NULL OR fault = 'bad_field'"
    )
    optional_flags_sql = (
        "transform(parts.entries, entry -> to_json(entry.optional) <=> 'true')"
    )
    prefix_rows = valid_df.selectExpr(
        "start",
        "parts.declared.field",
        "parts.declared.type",
        "kinds",
        optional_flags_sql,
    ).collect()
    prefixes = []
    for text, names, types, *field_attrs in prefix_rows:
        if (
            text.rstrip().endswith(b",")
            and len(set(names)) == len(names) > 0
            and set(types) <= set(_PLAIN_VALUE_PATTERNS)
        ):
            prefixes.append(
                EnvelopePrefix(
                    bytes(text) + _PAYLOAD_MARKER.encode(),
                    list(map(_DeclaredField, names, types, *field_attrs)),
                )
            )
    return prefixes


def decode_envelopes(
    messages_df: DataFrame, prefixes: Sequence[EnvelopePrefix] = ()
) -> DataFrame:
    """Decode each message using its embedded schema, so a batch can mix any number of schemas.

    Adds ``fault``, which is ``null_value``, ``not_json``, ``not_envelope`` or ``bad_field``, or null
    for a valid envelope. Valid envelopes also get the declared ``field_names``, their kinds in ``field_types``,
    and the ``payload`` as a map of strings, from which :func:`field_value` extracts typed values.

    ``prefixes`` enables a fast path that does not affect these columns. The schema makes up most of an
    envelope, so when a message starts with a known prefix and unambiguously conforms to it, only the
    payload is parsed, and ``head`` holds the index of that prefix.
    """
    output_exprs = {
        "fault": "fault",
        "field_names": "IF(fault IS NULL, parts.declared.field, NULL)",
        "field_types": "IF(fault IS NULL, kinds, NULL)",
        "payload": f"IF(fault IS NULL, {_PAYLOAD_SQL}, NULL)",
    }
    df = spread(messages_df)
    value = col("msg_value")
    if prefixes:
        df = _with_plain_payload(df, prefixes)
        value = when(isnull("head"), value)
        fast_path_exprs = {
            "fault": "NULL",
            **_declared_fields_sql(prefixes),
            "payload": "plain_payload",
        }
        output_exprs = {
            name: f"IF(head IS NULL, {expr}, {fast_path_exprs[name]})"
            for name, expr in output_exprs.items()
        } | {"head": "head"}
    return _parse_and_validate(df, value).selectExpr(
        *messages_df.columns,
        *(f"{expr} AS {name}" for name, expr in output_exprs.items()),
    )


def validate_envelopes(
    messages_df: DataFrame,
    table_schema: StructType,
    key_cols: Sequence[str] = (KEY_COL,),
    prefixes: Sequence[EnvelopePrefix] = (),
) -> DataFrame:
    """Run :func:`decode_envelopes` and also flag envelopes that cannot be written to a keyed table.

    ``fault`` is ``column_conflict`` for a type mismatch with ``table_schema``, or ``null_key`` if a key field is missing.
    """
    expected_kinds = {
        field.name: to_field_kind(field.dataType) for field in table_schema
    }
    has_conflict = has_type_conflict(expected_kinds)
    if prefixes:
        prefix_conflicts = [
            str(
                any(expected_kinds.get(f.name, f.kind) != f.kind for f in prefix.fields)
            )
            for prefix in prefixes
        ]
        has_conflict = coalesce(
            F.expr(_select_by_prefix_sql(prefix_conflicts)), has_conflict
        )
    # A separate projection lets the key check use codegen, which the lambda in the conflict check does not support.
    decoded_df = decode_envelopes(messages_df, prefixes).withColumn(
        "is_keyless",
        evaluate_once(any_of([_is_field_missing(name) for name in key_cols])),
    )
    fault = coalesce(
        "fault",
        when(has_conflict, "column_conflict").when(col("is_keyless"), "null_key"),
    )
    return decoded_df.withColumn("fault", evaluate_once(fault)).drop("is_keyless")


def strip_prefixes(
    decoded_df: DataFrame, prefixes: Sequence[EnvelopePrefix]
) -> DataFrame:
    """Shrink messages decoded with ``prefixes`` for storage by removing data recoverable from the prefix index."""
    if not prefixes:
        return decoded_df
    stripped_exprs = {"msg_value": _after_prefix_sql(prefixes)} | dict.fromkeys(
        _declared_fields_sql(prefixes), "NULL"
    )
    return decoded_df.withColumns(
        {
            name: F.expr(f"IF(head IS NULL, {name}, {expr})")
            for name, expr in stripped_exprs.items()
        }
    )


def restore_prefixes(
    stripped_df: DataFrame, prefixes: Sequence[EnvelopePrefix]
) -> DataFrame:
    """Restore the data removed by :func:`strip_prefixes`."""
    if not prefixes:
        return stripped_df
    restored_exprs = {
        "msg_value": _select_by_prefix_sql(
            [f"concat(X'{prefix.text.hex()}', msg_value)" for prefix in prefixes]
        )
    }
    restored_exprs |= _declared_fields_sql(prefixes)
    return stripped_df.withColumns(
        {
            name: F.expr(f"IF(head IS NULL, {name}, {expr})")
            for name, expr in restored_exprs.items()
        }
    )


def has_type_conflict(expected_kinds: Mapping[str, str]) -> Column:
    """Return whether a decoded message declares any of the given fields with a different type."""
    map_args = ", ".join(
        f"{_sql_literal(name)}, '{kind}'" for name, kind in expected_kinds.items()
    )
    mismatches_sql = f"zip_with(field_names, field_types, (name, kind) -> map({map_args})[name] != kind)"
    return F.expr(
        f"array_contains({mismatches_sql}, TRUE) <=> TRUE"
        if expected_kinds
        else "FALSE"
    )


def first_constraint_violation(table_schema: StructType) -> Column:
    """Return the first table constraint that a decoded message violates, or null if there is none.

    The possible violations are ``required_missing``, ``too_long`` and ``not_finite``.
    """

    def get_value(field: StructField) -> Column:
        return field_value(field.name, field.dataType)

    missing_checks = [
        _is_field_missing(field.name) for field in table_schema if not field.nullable
    ]
    supported_fields = [
        field for field in table_schema if to_field_kind(field.dataType) != "other"
    ]
    too_long_checks = [
        length(get_value(field)) > field.metadata[MAX_LENGTH]
        for field in supported_fields
        if MAX_LENGTH in field.metadata
    ]
    not_finite_checks = [
        ~is_finite(get_value(field))
        for field in supported_fields
        if FINITE_ONLY in field.metadata
    ]
    checks_by_fault = {
        "required_missing": missing_checks,
        "too_long": too_long_checks,
        "not_finite": not_finite_checks,
    }
    return coalesce(
        *(
            when(any_of(conditions), fault)
            for fault, conditions in checks_by_fault.items()
        )
    )


def extra_fields(expected_kinds: Mapping[str, str]) -> Column:
    """Return the ``name``, ``kind``, ``place`` and ``text`` of declared fields that do not match ``expected_kinds``."""
    map_args = ", ".join(
        f"{_sql_literal(name)}, '{kind}'" for name, kind in expected_kinds.items()
    )
    entry_sql = "named_struct('name', name, 'kind', field_types[place], 'place', place, 'text', payload[name])"
    is_extra_sql = f"NOT map({map_args})[entry.name] <=> entry.kind"
    return F.expr(
        f"filter(transform(field_names, (name, place) -> {entry_sql}), entry -> {is_extra_sql})"
    )


def declares_field(name: str, kind: str) -> Column:
    """Return whether a decoded message declares the field with the given type."""
    return F.expr(_declares_field_sql(name, kind))


def field_value(name: str, data_type: DataType) -> Column:
    """Extract a typed field from a decoded message, or null if it is missing or not declared with that type."""
    kind = to_field_kind(data_type)
    return F.expr(
        f"IF({_declares_field_sql(name, kind)}, {field_types.parse_value_sql(f'payload[{_sql_literal(name)}]', kind)}, NULL)"
    )


def field_values(schema: StructType) -> list[Column]:
    return [
        field_value(field.name, field.dataType).alias(field.name) for field in schema
    ]


def _parse_and_validate(df: DataFrame, value: Column) -> DataFrame:
    """Parse the envelope in ``value`` and add the ``parts``, ``kinds`` and ``fault`` columns."""
    parsed_df = js.with_parsed_json(df, value).select(
        *df.columns,
        isnotnull("document").alias("is_json"),
        evaluate_once(F.expr(_ENVELOPE_PARTS_SQL)).alias("parts"),
    )
    return parsed_df.withColumn(
        "kinds", evaluate_once(F.expr(_FIELD_TYPES_SQL))
    ).withColumn("fault", evaluate_once(F.expr(_FAULT_SQL)))


def _with_plain_payload(
    messages_df: DataFrame, prefixes: Sequence[EnvelopePrefix]
) -> DataFrame:
    """Add ``plain_payload`` and the prefix index ``head``, which is null unless the message is guaranteed valid.

    A regex validates the types of the payload members, and the JSON parser validates everything else.
    """

    def field_check_sql(field: _DeclaredField) -> str:
        value_sql = f"plain_payload[{_sql_literal(field.name)}]"
        return f"({value_sql} IS NULL OR {field_types.fits_kind_sql(_sql_literal(field.kind), value_sql)}) <=> TRUE"

    when_clauses = (
        f"WHEN startswith(binary(msg_value), X'{prefix.text.hex()}') THEN {i}"
        for i, prefix in enumerate(prefixes)
    )
    is_plain_sql = _select_by_prefix_sql(
        [
            f"rest RLIKE {_sql_literal(_plain_payload_pattern(prefix.fields))}"
            for prefix in prefixes
        ]
    )
    # The parser stops at the end of the payload. The regex has already verified that only the closing brace follows.
    payload_sql = f"IF({is_plain_sql}, try_variant_get(try_parse_json(rest), '$', 'map<string,string>'), NULL)"
    checks_per_prefix = (
        [
            "TRUE",
            *(
                field_check_sql(field)
                for field in prefix.fields
                if field.kind != field.type
            ),
        ]
        for prefix in prefixes
    )
    all_valid_sql = _select_by_prefix_sql(
        [f"array_min(array({', '.join(checks)}))" for checks in checks_per_prefix]
    )
    return (
        messages_df.withColumn(
            "head", evaluate_once(F.expr(f"CASE {' '.join(when_clauses)} END"))
        )
        .withColumn(
            "rest", evaluate_once(js.decode_utf8(F.expr(_after_prefix_sql(prefixes))))
        )
        .withColumn("plain_payload", evaluate_once(F.expr(payload_sql)))
        .withColumn(
            "head",
            evaluate_once(
                F.expr(f"IF(plain_payload IS NOT NULL AND {all_valid_sql}, head, NULL)")
            ),
        )
        .drop("rest")
    )


def _plain_payload_pattern(fields: Sequence[_DeclaredField]) -> str:
    """Build a regex for the text after a prefix: an object with only these fields, in order, then the closing brace."""
    whitespace, member_patterns = r"[ \t\r\n]*+", []
    for field in fields:
        quoted_name = json.dumps(field.name, ensure_ascii=False)
        escaped_name = re.sub(
            r"[^A-Za-z0-9_]", lambda match: rf"\x{{{ord(match[0]):x}}}", quoted_name
        )
        or_null, quantifier = ("|null", "?+") if field.is_optional else ("", "")
        member_patterns.append(
            rf"(?:{escaped_name}:{whitespace}(?:{_PLAIN_VALUE_PATTERNS[field.type]}{or_null}){whitespace}(?:,{whitespace}|(?=\}}))){quantifier}"
        )
    return rf"\A{whitespace}\{{{whitespace}{''.join(member_patterns)}\}}{whitespace}\}}{whitespace}\z"


def _declared_fields_sql(prefixes: Sequence[EnvelopePrefix]) -> dict[str, str]:
    def attr_array_sql(attr: str) -> str:
        return _select_by_prefix_sql(
            [
                f"array({', '.join(_sql_literal(getattr(f, attr)) for f in prefix.fields)})"
                for prefix in prefixes
            ]
        )

    return {
        "field_names": attr_array_sql("name"),
        "field_types": attr_array_sql("kind"),
    }


def _after_prefix_sql(prefixes: Sequence[EnvelopePrefix]) -> str:
    return f"substr(binary(msg_value), {_select_by_prefix_sql([str(len(prefix.text) + 1) for prefix in prefixes])})"


def _select_by_prefix_sql(exprs: Sequence[str]) -> str:
    """Build a SQL CASE that selects from ``exprs`` by the prefix index in ``head``."""
    return f"CASE head {' '.join(f'WHEN {index} THEN {expr}' for index, expr in enumerate(exprs))} END"


def _is_field_missing(name: str) -> Column:
    return F.expr(
        f"NOT array_contains(field_names, {_sql_literal(name)}) OR payload[{_sql_literal(name)}] IS NULL"
    )


def _declares_field_sql(name: str, kind: str) -> str:
    return f"get(field_types, int(array_position(field_names, {_sql_literal(name)})) - 1) <=> {_sql_literal(kind)}"


def _sql_literal(text: str) -> str:
    """Build a string literal, hex-encoded to prevent SQL injection because field names come from messages."""
    return f"string(X'{text.encode().hex()}')"
