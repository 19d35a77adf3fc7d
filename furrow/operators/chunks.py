"""Mitigate data skew by splitting hot keys into ordered chunks that separate tasks can process.

Chunk boundaries come from a bounded random sample. They affect only load balancing, not results,
because chunk numbers are non-decreasing in sort order within each key.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    map_from_arrays,
    rand,
    row_number,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from furrow.functions.columns import ColumnOrName, as_column, quoted

CHUNK_ROWS_OPTION = "spark.furrow.chunkRows"
DEFAULT_CHUNK_ROWS = 16_384

# Caps the plan size. Inputs that would need more split points get larger chunks instead.
MAX_SPLIT_POINTS = 16_384

_MIN_CHUNK_ROWS = 64
_SPLIT_POINTS_PER_PARTITION = 16
_SAMPLES_PER_CHUNK = 16
_SMALL_PARTITION_COUNT = 64
_POSITION = "_position"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class ChunkBoundary(NamedTuple):
    """The start of chunk `number` for a key. The position is stored as JSON to preserve any sort column exactly."""

    key_hash: int
    number: int
    position: str


@dataclass(frozen=True)
class ChunkPlan:
    """A plan with up to MAX_SPLIT_POINTS boundaries, hence at most that many hot keys and twice as many hot-key chunks."""

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    cuts: Sequence[ChunkBoundary]

    @property
    def is_heavy(self) -> Column:
        """True for rows that belong to a hot key, meaning one that this plan splits."""
        key_hashes = sorted({boundary.key_hash for boundary in self.cuts})
        return expr(
            f"{_key_hash(self.keys)} IN ({', '.join(f'{value}L' for value in key_hashes)})"
        )

    @property
    def last_number(self) -> Column:
        """The number of a hot key's last chunk."""
        last_chunk_by_hash = {
            boundary.key_hash: boundary.number for boundary in self.cuts
        }
        key_hashes = json_array_literal(map(str, last_chunk_by_hash), "array<bigint>")
        last_chunks = json_array_literal(
            map(str, last_chunk_by_hash.values()), "array<int>"
        )
        return try_element_at(
            map_from_arrays(key_hashes, last_chunks), expr(_key_hash(self.keys))
        )

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's zero-based chunk number within its key."""
        df = df.withColumn(_POSITION, _position(self.keys, self.order))
        df = with_range_index(
            df, _POSITION, [boundary.position for boundary in self.cuts], output_col
        )
        key_chunk_pairs = json_array_literal(
            (f"[{boundary.key_hash},{boundary.number}]" for boundary in self.cuts),
            "array<array<bigint>>",
        )
        preceding_boundary = get(key_chunk_pairs, col(output_col) - 1)
        chunk_number = when(
            preceding_boundary[0] == col(_POSITION)["key"], preceding_boundary[1]
        ).otherwise(0)
        return df.withColumn(output_col, chunk_number.cast("int")).drop(_POSITION)


def serialize_bound(value: ColumnOrName) -> Column:
    """Serialize a struct to the lossless JSON format expected by `with_range_index`."""
    return to_json(value, _JSON_TIMESTAMP_OPTIONS)


def with_range_index(
    df: DataFrame, value_col: str, bounds: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of `bounds` (sorted ascending) that are less than or equal to the struct column `value_col`.

    Each level of the binary search is a separate projection containing only the bounds reachable at that level,
    which keeps the whole search in generated code.
    """
    df = df.withColumn(output_col, lit(0))
    array_type = ArrayType(df.schema[value_col].dataType.toNullable())
    for level in reversed(range(len(bounds).bit_length())):
        pivot = get(
            json_array_literal(bounds[2**level - 1 :: 2 ** (level + 1)], array_type),
            output_col,
        )
        df = df.withColumn(
            output_col,
            col(output_col) * 2 + when(pivot <= col(value_col), 1).otherwise(0),
        )
    return df


def get_rows_per_chunk(spark: SparkSession, default: int = DEFAULT_CHUNK_ROWS) -> int:
    """Return the target rows per chunk from `spark.furrow.chunkRows`, or `default` if it is unset."""
    return int(spark.conf.get(CHUNK_ROWS_OPTION, str(default)))


def plan_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = (),
    row_count: int | None = None,
) -> ChunkPlan | None:
    """Plan chunk boundaries in one scan of the key and sort columns. Return None if every key fits in one chunk.

    Rows that tie on all of `order` share a chunk, so end it with a unique tiebreaker. If `row_count`
    is given, chunks are made small enough to use all shuffle partitions, which helps with wide rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced_chunk_rows = (
        DEFAULT_CHUNK_ROWS
        if row_count is None
        else max(row_count // (4 * num_partitions), _MIN_CHUNK_ROWS)
    )
    chunk_rows = get_rows_per_chunk(
        df.sparkSession, min(balanced_chunk_rows, DEFAULT_CHUNK_ROWS)
    )
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, chunk_rows)
    sample = df.select(_position(keys, order).alias("position"), rand(0).alias("draw"))
    sample = sample.filter(col("draw") < samples_per_chunk / chunk_rows)
    if num_partitions > _SMALL_PARTITION_COUNT:
        # Each partition applies the limit below locally first, so no single task reads the whole sample.
        sample = sample.repartition(math.isqrt(num_partitions), "draw")
    boundaries = (
        sample.orderBy("draw")
        .limit(_get_max_boundaries(df.sparkSession, num_partitions) * samples_per_chunk)
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("position.key").orderBy("position")),
        )
        .filter(col("rank") % samples_per_chunk == 0)
        .select(
            "position.key",
            (col("rank") / samples_per_chunk).cast("int"),
            serialize_bound("position"),
        )
        .collect()
    )
    return (
        ChunkPlan(
            keys, order, sorted(ChunkBoundary(*boundary) for boundary in boundaries)
        )
        if boundaries
        else None
    )


def _get_max_boundaries(spark: SparkSession, num_partitions: int) -> int:
    """Return the boundary limit: enough to balance the partitions, or MAX_SPLIT_POINTS if a chunk size is configured."""
    return (
        MAX_SPLIT_POINTS
        if spark.conf.get(CHUNK_ROWS_OPTION, None)
        else min(num_partitions * _SPLIT_POINTS_PER_PARTITION, MAX_SPLIT_POINTS)
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quoted, keys)])})"


def _position(keys: Sequence[str], order: Sequence[ColumnOrName]) -> Column:
    sort_cols = [
        as_column(column).alias(f"order_{index}") for index, column in enumerate(order)
    ]
    return struct(expr(_key_hash(keys)).alias("key"), *sort_cols)


def json_array_literal(elements: Iterable[str], array_type: ArrayType | str) -> Column:
    """Build an array that Catalyst constant-folds into one literal, avoiding a JVM call per element."""
    return from_json(
        lit(f"[{','.join(elements)}]"), array_type, _JSON_TIMESTAMP_OPTIONS
    )
