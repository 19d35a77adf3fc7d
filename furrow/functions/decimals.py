"""Convert decimals of up to 38 digits to and from the big-endian two's complement bytes of their unscaled value."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    conv,
    left,
    length,
    lit,
    lpad,
    ltrim,
    regexp_replace,
    right,
    substring_index,
    translate,
    try_add,
    try_multiply,
    unhex,
    when,
)

_HEX_DIGITS = "0123456789ABCDEF"
_UNSCALED_TYPE = "decimal(38,0)"

# `conv` is limited to 64 bits, so values are converted as two words.
_WORD_BASE = Decimal(2**64)
_HEX_DIGITS_PER_WORD = 16


def from_twos_complement(data: Column, precision: int, scale: int) -> Column:
    """Decode two's complement bytes of any length as a decimal, returning null on overflow."""
    is_negative = F.hex(data) >= "8"
    # Inverting the bits of a negative number gives its magnitude minus one.
    digits = ltrim(_invert_hex_if(is_negative, F.hex(data)), lit("0"))
    padded = when(
        length(digits) <= 2 * _HEX_DIGITS_PER_WORD,
        lpad(digits, 2 * _HEX_DIGITS_PER_WORD, "0"),
    )
    high, low = (
        conv(slice_fn(padded, lit(_HEX_DIGITS_PER_WORD)), 16, 10).cast(_UNSCALED_TYPE)
        for slice_fn in (left, right)
    )
    magnitude = try_add(
        try_multiply(high, lit(_WORD_BASE)), low + is_negative.cast("int")
    )
    text = concat(
        when(is_negative, "-").otherwise(""),
        magnitude.cast("string"),
        lit(f"E-{scale}"),
    )
    return text.try_cast(f"decimal({precision},{scale})")


def to_twos_complement(number: Column) -> Column:
    """Encode a decimal's unscaled value as minimal-length two's complement bytes."""
    is_negative = number < 0
    # In both plain and scientific notation, the unscaled digits come before any exponent.
    unscaled = translate(substring_index(number.cast("string"), "E", 1), "-.", "").cast(
        _UNSCALED_TYPE
    )
    bits = unscaled - is_negative.cast("int")
    low = lpad(
        conv((bits % _WORD_BASE).cast("string"), 10, 16), _HEX_DIGITS_PER_WORD, "0"
    )
    digits = concat(
        lpad(
            F.hex(call_function("div", bits, lit(_WORD_BASE))),
            _HEX_DIGITS_PER_WORD,
            "0",
        ),
        low,
    )
    return unhex(
        _invert_hex_if(is_negative, regexp_replace(digits, "^(00)+(?=[0-7])", ""))
    )


def _invert_hex_if(condition: Column, digits: Column) -> Column:
    return when(condition, translate(digits, _HEX_DIGITS, _HEX_DIGITS[::-1])).otherwise(
        digits
    )
