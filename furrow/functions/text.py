"""Conversions between text and the raw bytes of keys, values and headers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    instr,
    lit,
    lower,
    nullif,
    octet_length,
    struct,
    substr,
    try_element_at,
    try_validate_utf8,
)

from furrow.functions.columns import ColumnOrName, as_column


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(as_column(data).cast("string"))


def encode_utf8(value: ColumnOrName) -> Column:
    """Encode a value's string representation as UTF-8. Binary values pass through unchanged."""
    return as_column(value).cast("string").cast("binary")


def lower_hex(data: ColumnOrName) -> Column:
    return lower(F.hex(data))


def key_hex() -> Column:
    """Format `record_key` as lowercase hex for display, aliased to `key_hex`."""
    return lower_hex("record_key").alias("key_hex")


def value_hex() -> Column:
    """Format `record_value` as lowercase hex for display, aliased to `value_hex`."""
    return lower_hex("record_value").alias("value_hex")


def total_bytes(data: ColumnOrName) -> Column:
    """Sum the byte lengths of a group's values, counting nulls as 0."""
    return coalesce(F.sum(octet_length(data)), lit(0))


def split_once(text: ColumnOrName, separator: str) -> tuple[Column, Column]:
    """Return the text before and after the first `separator`. Both are null if it is not found."""
    if not separator:
        raise ValueError("the separator must not be empty")
    position = nullif(instr(text, separator), lit(0))
    return substr(text, lit(1), position - 1), substr(text, position + len(separator))


def header_text(headers: ColumnOrName, name: str) -> Column:
    """Decode the last header with the given name, returning null if it is missing or not valid UTF-8."""
    matches = F.filter(headers, lambda header: header["header_key"] == name)
    return decode_utf8(try_element_at(matches, lit(-1))["header_value"])


def make_headers(values: Mapping[str, str | Column]) -> Column:
    """Build a header array from string literals or columns, encoding each value as UTF-8."""
    return array(
        *[
            struct(
                lit(name).alias("header_key"),
                encode_utf8(lit(value)).alias("header_value"),
            )
            for name, value in values.items()
        ]
    )
