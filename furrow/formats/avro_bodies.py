"""Vectorised Avro body decoder that reads a batch field by field with NumPy, using one cursor per record.

This is the only decoding step poorly suited to Spark expressions, because each field's offset depends
on all preceding bytes. Framing, schema resolution and logical types are handled in the JVM. The module is
pickled by value and sent to the executors, so it imports nothing from the package.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_VARINT_BYTES = 10
_FIXED_WIDTH_DTYPES = {
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
    "boolean": np.dtype("u1"),
}


class FieldReadSpec(NamedTuple):
    """Decoding spec for one field. `slot` names the output column it populates if the field is selected."""

    slot: str
    type: str
    null_branch: int | None
    symbols: tuple[str, ...]
    decimal_digits: int | None = None


def decode_bodies(
    schema_ids: pa.Array,
    bodies: pa.Array,
    read_specs: Mapping[int, Sequence[FieldReadSpec]],
    slots: pa.Schema,
) -> pa.StructArray:
    """Decode each body into a `slots` struct, or null if it is malformed or its schema id has no read specs."""
    ids = schema_ids.to_numpy(zero_copy_only=False)
    chunks = [pa.nulls(1, pa.struct(slots))]
    take_indices = np.zeros(len(bodies), np.int64)
    for schema_id in read_specs.keys() & set(pc.unique(schema_ids).to_pylist()):
        rows = np.flatnonzero(ids == schema_id)
        cursors = _Cursors(bodies.take(rows))
        values = {spec.slot: cursors.read(spec) for spec in read_specs[schema_id]}
        values["intact"] = pa.array(cursors.intact)
        columns = [
            values.get(slot.name, pa.nulls(len(rows))).cast(slot.type) for slot in slots
        ]
        take_indices[rows[cursors.intact]] = sum(map(len, chunks)) + np.flatnonzero(
            cursors.intact
        )
        chunks.append(pa.StructArray.from_arrays(columns, fields=list(slots)))
    return pa.concat_arrays(chunks).take(take_indices)


class _Cursors:
    """Tracks a read offset per body. A failed read clears the body's `intact` flag, and later reads skip it."""

    def __init__(self, bodies: pa.Array):
        _, offsets, data = bodies.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(bodies) + 1)
        self.data = np.frombuffer(data or b"", np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = np.ones(len(bodies), bool)

    def read(self, step: FieldReadSpec) -> pa.Array:
        has_value = self.intact.copy()
        if step.null_branch is not None:
            has_value &= self._number(has_value, 0, 1) != step.null_branch
            has_value &= self.intact
        if step.type in ("string", "bytes"):
            values = self._bytes(has_value, is_text=step.type == "string")
            if step.decimal_digits:
                self.intact[_find_decimal_overflows(values, step.decimal_digits)] = (
                    False
                )
            return values
        if step.type == "enum":
            symbol_indices = self._number(has_value, 0, len(step.symbols) - 1)
            return pa.array(step.symbols, pa.string()).take(
                self._array(symbol_indices, has_value)
            )
        if step.type in _FIXED_WIDTH_DTYPES:
            values = self._fixed(has_value, _FIXED_WIDTH_DTYPES[step.type])
            if step.type == "boolean":
                self.intact &= values <= 1
            return self._array(values, has_value)
        limits = np.iinfo(np.int32 if step.type == "int" else np.int64)
        return self._array(self._number(has_value, limits.min, limits.max), has_value)

    def _array(self, values: np.ndarray, has_value: np.ndarray) -> pa.Array:
        return pa.array(values, mask=~(has_value & self.intact))

    def _having(self, rows: np.ndarray, size: int) -> np.ndarray:
        in_bounds = self.at[rows] + size <= self.end[rows]
        self.intact[rows[~in_bounds]] = False
        return rows[in_bounds]

    def _number(self, has_value: np.ndarray, least: int, greatest: int) -> np.ndarray:
        zigzag = np.zeros(len(has_value), np.uint64)
        rows = np.flatnonzero(has_value)
        for byte_index in range(_MAX_VARINT_BYTES):
            rows = self._having(rows, 1)
            byte = self.data[self.at[rows]]
            self.at[rows] += 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            # The tenth byte of a 64-bit varint holds a single bit, so any larger value is an overflow.
            rows = rows[byte > (1 if byte_index == _MAX_VARINT_BYTES - 1 else 0x7F)]
        self.intact[rows] = False
        values = (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)
        self.intact &= ~has_value | ((least <= values) & (values <= greatest))
        return values

    def _fixed(self, has_value: np.ndarray, dtype: np.dtype) -> np.ndarray:
        rows = self._having(np.flatnonzero(has_value), dtype.itemsize)
        values = np.zeros(len(has_value), dtype)
        values[rows] = (
            self.data[self.at[rows, None] + np.arange(dtype.itemsize)]
            .view(dtype)
            .ravel()
        )
        self.at[rows] += dtype.itemsize
        return values

    def _bytes(self, has_value: np.ndarray, is_text: bool) -> pa.Array:
        size = self._number(has_value, 0, np.iinfo(np.int64).max)
        self.intact &= size <= self.end - self.at
        start = self.at
        self.at = self.at + np.where(self.intact, size, 0)

        # Interleaving the start and end offsets gives a view of the buffer with the field values at even indices.
        offsets = np.column_stack([start, self.at]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        value_indices = np.arange(0, len(offsets), 2)
        values = spans.take(self._array(value_indices, has_value))
        if is_text and (invalid_rows := _find_invalid_utf8(values)):
            self.intact[invalid_rows] = False
            values = spans.take(self._array(value_indices, has_value))
        return values


def _find_decimal_overflows(values: pa.Array, precision: int) -> list[int]:
    """Return the indices of two's complement values that exceed `precision`, skipping those too short to overflow."""
    limit = 10**precision
    candidates = np.flatnonzero(
        8 * pc.fill_null(pc.binary_length(values), 0).to_numpy() >= limit.bit_length()
    )
    unscaled_values = (
        int.from_bytes(value, signed=True)
        for value in values.take(candidates).to_pylist()
    )
    return [
        index
        for index, unscaled in zip(candidates, unscaled_values)
        if abs(unscaled) >= limit
    ]


def _find_invalid_utf8(values: pa.Array, offset: int = 0) -> list[int]:
    """Return the indices of invalid UTF-8 values. Arrow only validates whole arrays, so bisect to locate them."""
    try:
        values.cast(pa.large_string())
    except pa.ArrowInvalid:
        mid = len(values) // 2
        return (
            _find_invalid_utf8(values[:mid], offset)
            + _find_invalid_utf8(values[mid:], offset + mid)
            if mid
            else [offset]
        )
    return []
