"""The types that a field of an envelope can have, and how their values travel as JSON.

An envelope declares one of five plain types. Every other column type rides on one of those, and the
``name`` in its declaration tells a reader what it was. A reader that ignores names still gets a
sound message. A field's *kind* is that name if it has one, and otherwise its plain type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from tillstream.model import ENVELOPE_TYPES

_PREFIX = "tillstream."

# Times are ISO-8601 and bytes are Base64. Decimals, of any precision, are strings of their digits.
_CARRIERS = {
    TimestampType(): "string",
    TimestampNTZType(): "string",
    DateType(): "string",
    BinaryType(): "string",
    FloatType(): "double",
    ShortType(): "int32",
    ByteType(): "int32",
}
_TYPES = ENVELOPE_TYPES | {
    _PREFIX + data_type.simpleString(): data_type for data_type in _CARRIERS
}
_KINDS = {data_type: kind for kind, data_type in _TYPES.items()}
_DECIMAL = r"\Atillstream\.decimal\(([1-9]|[12]\d|3[0-8]),(0|[1-9]\d?)\)"


def kind_of(data_type: DataType) -> str:
    """What a message has to declare for a column of this type; ``other`` if no message can."""
    return (
        _PREFIX + data_type.simpleString()
        if isinstance(data_type, DecimalType)
        else _KINDS.get(data_type, "other")
    )


def type_of(kind: str) -> DataType:
    decimal = re.fullmatch(_DECIMAL, kind)
    return DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _TYPES[kind]


def declaration(name: str, data_type: DataType, optional: bool) -> dict:
    """The entry for a column in an envelope's list of fields."""
    kind = kind_of(data_type)
    if kind == "other":
        raise TypeError(f"an envelope cannot declare column {name} of type {data_type}")
    entry = {"type": kind, "optional": optional, "field": name}
    return (
        entry
        if kind in ENVELOPE_TYPES
        else entry | {"type": _CARRIERS.get(data_type, "string"), "name": kind}
    )


def carried(value: Column, data_type: DataType) -> Column:
    """A value in the form that ``to_json`` writes without loss."""
    if isinstance(data_type, DecimalType):
        return value.try_cast("string")
    return value.cast("double") if data_type == FloatType() else value


def parsed_sql(text: str, kind: str) -> str:
    """SQL for the typed value of a payload's ``text``."""
    data_type = type_of(kind)
    if data_type == BinaryType():
        return f"try_to_binary({text}, 'base64')"
    return f"try_cast({text} AS {data_type.simpleString()})"


def kind_sql(entry: str) -> str:
    """SQL for the kind of an ``entry`` of ``type`` and ``name``. A name that is foreign or unfit is ignored."""
    pairs = tuple(
        f"{carrier}:{_KINDS[data_type]}" for data_type, carrier in _CARRIERS.items()
    )
    precision, scale = _digits(f"{entry}.name")
    is_ours = f"{entry}.type || ':' || {entry}.name IN {pairs} OR {entry}.type = 'string' AND {scale} <= {precision}"
    return f"IF({entry}.name IS NOT NULL AND ({is_ours}), {entry}.name, {entry}.type)"


def fits_sql(kind: str, text: str) -> str:
    """SQL for whether a sound value of the carrying type is also one of ``kind``, with nothing cut off."""
    precision, scale = _digits(kind)
    checked = (data_type for data_type in _CARRIERS if data_type != FloatType())
    cases = " ".join(
        f"WHEN {kind} = '{_KINDS[t]}' THEN {parsed_sql(text, _KINDS[t])} IS NOT NULL"
        for t in checked
    )
    return rf"""CASE {cases}
        WHEN {kind} = '{_KINDS[FloatType()]}'
            THEN abs(try_cast({text} AS float)) != float('Infinity') OR endswith({text}, 'Infinity')
        WHEN {precision} > 0 THEN {text} RLIKE r'\A-?\d+(\.\d+)?\z'
            AND length(regexp_extract({text}, r'\A-?0*(\d*)')) <= {precision} - {scale}
            AND length(trim(TRAILING '0' FROM regexp_extract({text}, r'\.(\d*)'))) <= {scale}
        ELSE TRUE END"""


def _digits(name: str) -> tuple[str, ...]:
    return tuple(
        rf"try_cast(regexp_extract({name}, r'{_DECIMAL}\z', {group}) AS int)"
        for group in (1, 2)
    )
