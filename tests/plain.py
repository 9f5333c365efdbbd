"""Pure-Python, per-record reference implementations of the wire formats and rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
import math
import re
import struct
from datetime import datetime, timezone

PAYMENT_COLUMNS = [
    "transaction_id",
    "credit_card_num",
    "user_id",
    "amount",
    "merchant",
    "location",
    "timestamp",
]
NON_CARD_COLUMNS = [name for name in PAYMENT_COLUMNS if name != "credit_card_num"]
TABLE_TYPES = {
    name: "double" if name == "amount" else "string" for name in PAYMENT_COLUMNS
}
LOADED_TYPES = TABLE_TYPES | {
    "channel": "string",
    "installments": "int32",
    "is_fraud": "boolean",
    "processed_at": "string",
}
DLQ_PAYLOAD_FIELDS = {
    "validation_errors": "raw_payload",
    "dlq_application_errors": "original_payload",
    "dlq_database_errors": "payload",
}


def select_fields(row: dict | None, names) -> dict:
    return {name: (row or {}).get(name) for name in names}


def arrival(message: dict) -> tuple[int, int]:
    return message["msg_offset"], message["msg_partition"]


def position(message: dict) -> dict:
    return select_fields(message, ["msg_partition", "msg_offset"])


def is_finite(amount: float | None) -> bool:
    return amount is not None and math.isfinite(amount)


def is_flagged(amount: float | None) -> bool | None:
    return None if amount is None else amount > 10000 or math.isnan(amount)


def nan_safe_equal(a, b) -> bool:
    return a == b or (a != a and b != b)


def decode_utf8(value: bytes | None) -> str | None:
    try:
        return None if value is None else value.decode()
    except UnicodeDecodeError:
        return None


def parse_event_time(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    try:
        return (
            datetime.fromisoformat(text).astimezone(timezone.utc)
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def parse(value: bytes | str | None) -> tuple[object, str | None]:
    """Parse JSON, returning ``(value, None)`` on success or ``(None, error_code)`` on failure."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    if value is None:
        return None, "null_value"
    text = value if isinstance(value, str) else decode_utf8(value)
    if text is None:
        return None, "invalid_utf8"
    try:
        return json.loads(text, parse_constant=reject_constant), None
    except ValueError:
        return None, "malformed_json"


def parse_object(value: bytes | str | None) -> dict | None:
    parsed, _ = parse(value)
    return parsed if isinstance(parsed, dict) else None


def get_string_field(record: dict | None, name: str = "transaction_id") -> str | None:
    value = (record or {}).get(name)
    return value if isinstance(value, str) else None


def validate_record(record: dict, names: list[str]) -> tuple[dict, list[str]]:
    """Validate the named fields of a JSON object and return their typed values and any validation errors."""
    typed_values, errors = {}, []
    for name in names:
        value = record.get(name)
        if name not in record:
            errors.append(f"{name}:missing")
        elif name != "amount":
            typed_values[name] = value
            errors += [] if isinstance(value, str) else [f"{name}:string_type"]
        elif isinstance(value, str) and not re.fullmatch(
            r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", value, re.ASCII
        ):
            errors.append("amount:float_parsing")
        elif isinstance(value, str | int | float):
            typed_values[name] = float(value)
        else:
            errors.append("amount:float_type")
    return typed_values, errors


def carried(letter: dict) -> dict | None:
    record = (parse_object(letter["msg_value"]) or {}).get(
        DLQ_PAYLOAD_FIELDS.get(letter["topic"])
    )
    return record if isinstance(record, dict) else None


def varint(number: int) -> bytes:
    remaining = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def encode_value(value, avro_type) -> bytes:
    if isinstance(avro_type, list):
        branch = (
            avro_type.index("null") if value is None else 1 - avro_type.index("null")
        )
        return varint(branch) + (
            b"" if value is None else encode_value(value, avro_type[branch])
        )
    if avro_type in ("string", "bytes"):
        data = value.encode() if isinstance(value, str) else value
        return varint(len(data)) + data
    if avro_type in ("int", "long"):
        return varint(value)
    return struct.pack(
        {"double": "<d", "float": "<f", "boolean": "?"}[avro_type],
        math.nan if value != value else value,
    )


def encode_frame(record: dict, schema_id: int, fields: list[dict]) -> bytes:
    return struct.pack(">bI", 0, schema_id) + b"".join(
        encode_value(record.get(f["name"]), f["type"]) for f in fields
    )


def decode_body(body: bytes, fields: list[dict]) -> tuple[dict, int] | None:
    """Decode an Avro body into ``(record, trailing_byte_count)``, or return None if it does not match the schema."""
    remaining = body

    def read_bytes(length: int) -> bytes:
        nonlocal remaining
        if not 0 <= length <= len(remaining):
            raise ValueError("length")
        chunk, remaining = remaining[:length], remaining[length:]
        return chunk

    def read_varint(bits: int = 64) -> int:
        zigzag = 0
        for index in range(10):
            byte = read_bytes(1)[0]
            zigzag |= (byte & 0x7F) << (7 * index)
            if byte < 0x80 and zigzag < 1 << bits:
                return (zigzag >> 1) ^ -(zigzag & 1)
            if byte < 0x80:
                break
        raise ValueError("varint")

    def read_value(avro_type):
        if isinstance(avro_type, list):
            return read_value({0: avro_type[0], 1: avro_type[1]}[read_varint()])
        readers = {
            "null": lambda: None,
            "string": lambda: read_bytes(read_varint()).decode(),
            "bytes": lambda: read_bytes(read_varint()),
            "int": lambda: read_varint(32),
            "long": read_varint,
            "double": lambda: struct.unpack("<d", read_bytes(8))[0],
            "float": lambda: struct.unpack("<f", read_bytes(4))[0],
            "boolean": lambda: {0: False, 1: True}[read_bytes(1)[0]],
        }
        return readers[avro_type]()

    try:
        return {field["name"]: read_value(field["type"]) for field in fields}, len(
            remaining
        )
    except (ValueError, KeyError):
        return None


def get_raw_topic_schemas(schema_versions: list[dict]) -> dict[int, list[dict]]:
    """Map each schema ID of the raw topic to its fields, ordered from oldest version to latest."""
    rows = sorted(
        (r for r in schema_versions if r["subject"] == "raw_transactions-value"),
        key=lambda r: r["schema_version"],
    )
    return {row["schema_id"]: json.loads(row["schema_text"])["fields"] for row in rows}


def parse_schema_id(value: bytes | None) -> int:
    return (
        int.from_bytes(value[1:5])
        if value and len(value) >= 5 and value[0] == 0
        else -1
    )


def decode_frame(
    value: bytes | None, schemas: dict[int, list[dict]]
) -> tuple[dict | None, str | None]:
    if value is None:
        return None, "null_value"
    if parse_schema_id(value) not in schemas:
        return None, "bad_header" if parse_schema_id(value) < 0 else "unknown_schema"
    decoded = decode_body(value[5:], schemas[parse_schema_id(value)])
    return (decoded[0], None) if decoded else (None, "bad_body")


def _matches_type(value, field_type) -> bool:
    is_integer = isinstance(value, int) and not isinstance(value, bool)
    return {
        "string": isinstance(value, str),
        "boolean": isinstance(value, bool),
        "double": is_integer
        or isinstance(value, float)
        or value in ("NaN", "Infinity", "-Infinity"),
        "int32": is_integer and -(2**31) <= value < 2**31,
        "int64": is_integer and -(2**63) <= value < 2**63,
    }[field_type]


def parse_envelope(
    value: bytes | None, table_types: dict | None = None
) -> tuple[dict | None, str | None]:
    """Parse an envelope, returning ``({field: (type, value)}, None)`` or ``(None, error_code)``.

    If ``table_types`` is given, also reject column type conflicts and null keys.
    """
    parsed, error = parse(value)
    if error:
        return None, "null_value" if value is None else "not_json"
    schema, payload = (
        (parsed.get("schema"), parsed.get("payload"))
        if isinstance(parsed, dict)
        else (None, None)
    )
    declared_fields = schema.get("fields") if isinstance(schema, dict) else None
    if not isinstance(payload, dict) or not isinstance(declared_fields, list):
        return None, "not_envelope"
    if not all(
        isinstance(entry, dict) and isinstance(entry.get("field"), str)
        for entry in declared_fields
    ):
        return None, "not_envelope"
    fields = {}
    for entry in declared_fields:
        field_type, field_value = entry.get("type"), payload.get(entry["field"])
        if field_type not in ("string", "boolean", "double", "int32", "int64"):
            return None, "bad_field"
        if not (
            entry.get("optional") is True
            if field_value is None
            else _matches_type(field_value, field_type)
        ):
            return None, "bad_field"
        fields[entry["field"]] = (
            field_type,
            (
                float(field_value)
                if field_type == "double" and field_value is not None
                else field_value
            ),
        )
    if table_types and any(
        table_types.get(name, field_type) != field_type
        for name, (field_type, _) in fields.items()
    ):
        return None, "column_conflict"
    if table_types and fields.get("transaction_id", (None, None))[1] is None:
        return None, "null_key"
    return fields, None


def get_loadable_messages(
    messages: list[dict], table_types: dict
) -> list[tuple[dict, dict]]:
    """Return ``(message, field_values)`` for each message that can be loaded into the table, in arrival order."""
    parsed = (
        (message, parse_envelope(message["msg_value"], table_types)[0])
        for message in sorted(messages, key=arrival)
    )
    return [
        (message, {name: value for name, (_, value) in fields.items()})
        for message, fields in parsed
        if fields
    ]


def roc_auc(pairs: list[tuple[float, bool]]) -> float:
    positives = [s for s, is_fraud in pairs if is_fraud]
    negatives = [s for s, is_fraud in pairs if not is_fraud]
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
