"""Encode typed columns as framed Avro, using only Spark expressions so that publishing stays in the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    nullif,
    unix_millis,
    when,
)
from pyspark.sql.types import DataType, DecimalType, TimestampNTZType, TimestampType

from furrow.formats.schemas import MAGIC, Field, Schema, SchemaError
from furrow.functions.columns import all_of, is_finite
from furrow.functions.decimals import to_twos_complement
from furrow.functions.time import local_to_epoch_millis

# Maps each floating-point type to the JVM method that returns its IEEE 754 bits and to its size in bytes.
_FLOATING_POINT = {
    "float": ("'java.lang.Float', 'floatToIntBits'", 4),
    "double": ("'java.lang.Double', 'doubleToLongBits'", 8),
}


def encode(
    df: DataFrame, schema: Schema, output_col: str = "record_value"
) -> DataFrame:
    """Add a column with each row encoded as a framed Avro record, matching columns to schema fields by name.

    The value is null if the row violates the schema: a required field is null, a number is out of range for
    its type, or a string is not a valid enum symbol. Time values may be timestamps or epoch milliseconds.
    """
    return encode_by_writer(df, {schema: lit(True)}, output_col)


def encode_by_writer(
    df: DataFrame, writers: Mapping[Schema, Column], output_col: str = "record_value"
) -> DataFrame:
    """Like `encode`, but encode each row with the first schema whose condition is true, or null if none matches.

    Each field's stored value and numeric prefix go into temporary columns so that they are computed only once.
    """
    input_types = {column.name: column.dataType for column in df.schema}
    values = {}
    prefixes = {}
    is_valid = {}
    encoded = {}
    for index, field in enumerate(
        dict.fromkeys(field for schema in writers for field in schema.fields)
    ):
        value_col = f"_value_{index}"
        prefix_col = f"_number_{index}"
        input_value = _input_or_default(field, input_types)
        values[value_col] = _to_stored_value(
            field, input_value, input_types.get(field.name)
        )
        prefixes[prefix_col] = expr(
            f"coalesce({_numeric_prefix_sql(field, value_col)}, 0L)"
        )
        is_valid[field] = (
            isnotnull(value_col) | input_value.isNull()
            if field.nullable
            else isnotnull(value_col)
        )
        encoded[field] = expr(_encode_field_sql(field, value_col, prefix_col))

    record = lit(None).cast("binary")
    for schema, condition in reversed(writers.items()):
        header = lit(MAGIC + schema.id.to_bytes(4, "big", signed=True))
        framed = concat(header, *[encoded[field] for field in schema.fields])
        record = when(
            condition, when(all_of(is_valid[field] for field in schema.fields), framed)
        ).otherwise(record)
    return (
        df.withColumns(values)
        .withColumns(prefixes)
        .withColumn(output_col, record)
        .drop(*values, *prefixes)
    )


def _input_or_default(field: Field, input_types: Mapping[str, DataType]) -> Column:
    if field.name in input_types:
        return col(field.name)
    if not field.has_default:
        raise SchemaError(f"no column for field {field.name!r}, which has no default")
    return (
        field.present(field.stored_default)
        if field.logical == "decimal"
        else field.stored_default
    )


def _to_stored_value(
    field: Field, value: Column, input_type: DataType | None
) -> Column:
    """Convert a value to its storage representation, or null if it has none. Enum symbols become their indices."""
    if field.type == "enum":
        return nullif(array_position(lit(list(field.symbols)), value), lit(0)) - 1
    if field.logical == "decimal":
        return to_twos_complement(
            value.try_cast(DecimalType(field.precision, field.scale))
        )
    if field.type == "long" and isinstance(input_type, TimestampType):
        return unix_millis(value)
    if field.type == "long" and isinstance(input_type, TimestampNTZType):
        return local_to_epoch_millis(value)
    stored_value = value.try_cast(field.stored_type)
    if field.type == "float":
        return when(
            is_finite(stored_value) | ~is_finite(value.try_cast("double")), stored_value
        )
    return stored_value


def _numeric_prefix_sql(field: Field, value_col: str) -> str:
    """Build SQL for a field's numeric prefix: a float's IEEE 754 bits, or the zigzag-encoded value or length."""
    if field.type in _FLOATING_POINT:
        return f"bigint(reflect({_FLOATING_POINT[field.type][0]}, coalesce({value_col}, {field.type}(0))))"
    if field.type == "boolean":
        return f"bigint({value_col})"
    number = (
        f"bigint(octet_length({value_col}))"
        if field.type in ("string", "bytes")
        else f"bigint({value_col})"
    )
    return f"({number} << 1) ^ ({number} >> 63)"


def _encode_field_sql(field: Field, value_col: str, prefix_col: str) -> str:
    if field.type in _FLOATING_POINT:
        little_endian = [
            _byte_sql(f"({prefix_col} >>> {8 * i}) & 255")
            for i in range(_FLOATING_POINT[field.type][1])
        ]
        encoded = f"concat({', '.join(little_endian)})"
    elif field.type in ("string", "bytes"):
        encoded = (
            f"concat({_varint_sql(prefix_col, most_bytes=5)}, binary({value_col}))"
        )
    else:
        encoded = _varint_sql(prefix_col, most_bytes=10 if field.type == "long" else 5)
    if not field.nullable:
        return encoded
    null_tag, value_tag = (
        ("X'00'", "X'02'") if field.null_branch == 0 else ("X'02'", "X'00'")
    )
    return f"if({value_col} IS NULL, {null_tag}, concat({value_tag}, {encoded}))"


def _varint_sql(number: str, most_bytes: int) -> str:
    """Build SQL for a varint: seven bits per byte, low bits first, continuation bit set on all but the last byte."""

    def five_bytes_sql(start: int) -> str:
        shifted_groups = [
            f"((({number} >>> {7 * (start + i)}) & 127) << {32 - 8 * i})"
            for i in range(5)
        ]
        return f"unhex(hex({' | '.join(shifted_groups)} | {0x8080808080}))"

    continuation_bytes = f"concat({', '.join(five_bytes_sql(start) for start in range(0, most_bytes, 5))})"
    last_index = f"int((length(bin({number})) - 1) div 7)"
    last_byte = _byte_sql(f"{number} >>> (7 * {last_index})")
    return f"if(({number} >>> 7) = 0, {_byte_sql(number)}, concat(substring({continuation_bytes}, 1, {last_index}), {last_byte}))"


def _byte_sql(number: str) -> str:
    return f"unhex(hex({number}))"
