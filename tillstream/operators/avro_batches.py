"""Vectorized Avro encoding and decoding of Arrow batches for the UDFs in :mod:`tillstream.operators.frames`.

Spark's ``from_avro`` requires an extra package, supports only one schema per column and does not
report how many bytes it consumed. These helpers loop over a record's few fields and use NumPy to
process all rows of a batch at once. A field spec is a tuple starting with name, Avro type and null branch index.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FieldSpec = tuple[str, str, int | None]

_FLOAT_DTYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_MAX_VARINT_BYTES = 10


class _BatchCursor:
    """Tracks a read offset per row of a binary array. ``sound`` is a validity mask, cleared on a row's first invalid read."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        offsets = np.frombuffer(values.buffers()[1], np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        self.buffer = values.buffers()[2] or pa.py_buffer(b"\0")
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.sound = np.ones(len(values), bool)

    def advance(self, rows: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Advance the rows selected by the ``rows`` mask by ``length`` bytes and return the previous offsets of all rows."""
        start = self.position
        self.sound &= ~rows | ((length >= 0) & (length <= self.end - start))
        self.position = np.where(rows & self.sound, start + length, start)
        return start

    def fixed(self, rows: np.ndarray, width: int) -> np.ndarray:
        return self.bytes.take(
            self.advance(rows, width)[:, None] + np.arange(width), mode="clip"
        )

    def varint(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = np.where(rows, self.fixed(rows, 1)[:, 0], 0)
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            rows = rows & self.sound & (byte > 0x7F)
            if not rows.any():
                break
        else:
            self.sound &= ~rows
        if byte_index == _MAX_VARINT_BYTES - 1:
            self.sound &= byte <= 1
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def field(self, avro_type: str, null_branch: int | None) -> pa.Array:
        is_present = self.sound.copy()
        if null_branch is not None:
            branch = self.varint(is_present)
            self.sound &= (branch == 0) | (branch == 1)
            is_present = self.sound & (branch != null_branch)
        if avro_type in _FLOAT_DTYPES:
            dtype = _FLOAT_DTYPES[avro_type]
            return pa.array(
                self.fixed(is_present, dtype.itemsize).view(dtype)[:, 0],
                mask=~is_present,
            )
        if avro_type == "boolean":
            byte = self.fixed(is_present, 1)[:, 0]
            self.sound &= ~is_present | (byte <= 1)
            return pa.array(byte == 1, mask=~is_present)
        number = self.varint(is_present)
        if avro_type == "long":
            return pa.array(number, mask=~is_present)
        if avro_type == "int":
            self.sound &= number == number.astype(np.int32)
            return pa.array(number.astype(np.int32), mask=~is_present)
        # Interleave the start and end offsets so that the even-indexed slices of the buffer are the values.
        offsets = np.column_stack(
            [self.advance(is_present, number), self.position]
        ).ravel()
        slices = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self.buffer],
        )
        return slices.take(pa.array(np.arange(0, len(offsets), 2), mask=~is_present))


def decode(
    schema_ids: pa.Array,
    bodies: pa.Array,
    writer_schemas: Mapping[int, Sequence[FieldSpec]],
    result_type: pa.StructType,
) -> pa.StructArray:
    """Decode each body with the writer schema for its schema ID. Strings are returned as bytes without UTF-8 validation.

    ``result_type`` lists the fields to return followed by ``_unread``, the number of trailing bytes.
    A row is null if its schema ID is unknown, or its body is null or does not match the schema.
    """
    ids = pc.if_else(bodies.is_valid(), schema_ids, None).fill_null(-1).to_numpy()
    chunks = [pa.nulls(1, result_type)]
    num_decoded = 0
    take_indices = np.zeros(len(ids), np.int64)
    for schema_id in writer_schemas.keys() & set(np.unique(ids).tolist()):
        row_indices = np.flatnonzero(ids == schema_id)
        cursor = _BatchCursor(bodies.take(row_indices))
        columns = {
            name: cursor.field(avro_type, null_branch)
            for name, avro_type, null_branch, *_ in writer_schemas[schema_id]
        }
        columns["_unread"] = pa.array(cursor.end - cursor.position)
        arrays = [
            columns.get(field.name, pa.nulls(len(row_indices))).cast(
                field.type, safe=False
            )
            for field in result_type
        ]
        chunks.append(pa.StructArray.from_arrays(arrays, fields=list(result_type)))
        take_indices[row_indices] = np.where(
            cursor.sound, 1 + num_decoded + np.arange(len(row_indices)), 0
        )
        num_decoded += len(row_indices)
    return pa.concat_arrays(chunks).take(take_indices)


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    numbers = numbers.astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    width = max(1, -(-int(zigzag.max(initial=0)).bit_length() // 7))
    shifted = zigzag[:, None] >> (np.arange(width, dtype=np.uint64) * np.uint64(7))
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    varint_bytes = (shifted & np.uint64(0x7F)).astype(np.uint8) | np.where(
        shifted > 0x7F, 0x80, 0
    ).astype(np.uint8)
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_values(values: pa.Array, avro_type: str) -> list[pa.Array]:
    if avro_type in ("string", "bytes"):
        values = values.cast(pa.large_binary()).fill_null(b"")
        return [_encode_varints(pc.binary_length(values).to_numpy()), values]
    if avro_type in ("int", "long"):
        return [_encode_varints(values.fill_null(0).to_numpy())]
    if avro_type == "boolean":
        numbers = values.cast(pa.uint8()).fill_null(0).to_numpy()
    else:
        numbers = values.fill_null(0).to_numpy()
        numbers = np.where(np.isnan(numbers), np.nan, numbers).astype(
            _FLOAT_DTYPES[avro_type]
        )
    return [
        _build_binary_array(
            numbers.view(np.uint8), np.full(len(numbers), numbers.itemsize)
        )
    ]


def encode(records: pa.StructArray, fields: Sequence[FieldSpec]) -> pa.Array:
    """Encode each record as Avro binary. The result is null if the record or any required field is null."""
    empty_bytes = pa.scalar(b"", pa.large_binary())
    parts = []
    for (_, avro_type, null_branch, *_), values in zip(fields, records.flatten()):
        if null_branch is not None:
            is_null = values.is_null().to_numpy(zero_copy_only=False)
            parts.append(
                _encode_varints(np.where(is_null, null_branch, 1 - null_branch))
            )
        null_encoding = None if null_branch is None else empty_bytes
        parts.extend(
            pc.if_else(values.is_valid(), part, null_encoding)
            for part in _encode_values(values, avro_type)
        )
    return pc.if_else(
        records.is_valid(), pc.binary_join_element_wise(*parts, empty_bytes), None
    ).cast(pa.binary())
