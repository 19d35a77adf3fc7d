"""Producer-compatible key partitioning, so topics written here are co-partitioned with topics written elsewhere."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
)

from furrow.functions.columns import ColumnOrName, as_column, let

# The MurmurHash2 multiplier and the seed used by the standard producers.
_MULTIPLIER = 0x5BD1E995
_SEED = 0x9747B28C


def partition_for_key(key: ColumnOrName, num_partitions: Column | int) -> Column:
    """Return the partition for a binary key: its hash with the sign bit cleared, modulo the partition count."""
    return (murmur2(key).bitwiseAND(0x7FFFFFFF) % num_partitions).cast("int")


def murmur2(key: ColumnOrName) -> Column:
    """Compute the unsigned 32-bit MurmurHash2 of a binary column."""
    key = as_column(key)
    size = length(key)
    offsets = F.slice(sequence(lit(0), size, lit(4)), 1, shiftright(size, 2))
    blocks = transform(offsets, lambda offset: _multiply(_word_at(key, offset)))

    def mix_block(state: Column, block: Column) -> Column:
        return _multiply(state).bitwiseXOR(_mix_bits(block, 24))

    def mix_tail(state: Column) -> Column:
        return when(size % 4 == 0, state).otherwise(
            _multiply(state.bitwiseXOR(_word_at(key, size - size % 4)))
        )

    def finalize(state: Column) -> Column:
        mixed = _mix_bits(state, 13)
        return mixed.bitwiseXOR(shiftright(mixed, 15))

    return let(
        aggregate(blocks, size.cast("long").bitwiseXOR(_SEED), mix_block, mix_tail),
        finalize,
    )


def _multiply(word: Column) -> Column:
    return (word * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _mix_bits(word: Column, shift: int) -> Column:
    return _multiply(word.bitwiseXOR(shiftright(word, shift)))


def _word_at(key: Column, offset: Column) -> Column:
    """Read up to four bytes at the zero-based `offset` as a little-endian integer."""
    reversed_bytes = concat(*[substring(key, offset + i, 1) for i in (4, 3, 2, 1)])
    return conv(F.hex(reversed_bytes), 16, 10).cast("long")
