"""Hilbert curve indexing over multiple columns, each bucketed into cells of roughly equal weight."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, call_function, col, get, struct

from furrow.operators.chunks import (
    serialize_bound,
    json_array_literal,
    with_range_index,
)
from furrow.operators.running import total, with_running_aggregates


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one array of `bits`-bit coordinates per axis.

    Based on Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and axis swaps, then
    decode the interleaved bits as a Gray code.
    """
    axes = [np.array(axis, np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((axis >> level) ^ index) & 1
    return index


def weighted_bucket(
    cumulative_weight: Column,
    row_weight: Column,
    total_weight: Column,
    num_buckets: int,
) -> Column:
    """Return the equal-weight bucket containing a row's midpoint. `cumulative_weight` includes the current row."""
    doubled_midpoint = (cumulative_weight * 2 - row_weight).cast("decimal(20,0)")
    return call_function("div", doubled_midpoint * num_buckets, total_weight * 2).cast(
        "int"
    )


@dataclass(frozen=True)
class Axis:
    """The non-empty cells of one column and the minimum value in each."""

    column: str
    cells: Sequence[int]
    least_values: Sequence[str]


@dataclass(frozen=True)
class Grid:
    """A quantile grid with at most `2**bits` cells per axis, regardless of row count or cardinality."""

    axes: Sequence[Axis]
    bits: int

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight_col: str, bits: int
    ) -> "Grid":
        """Bucket each column by exact weighted quantiles over all rows. Nulls sort first, and ties share a cell."""
        if not 0 < len(columns) * bits < 64:
            raise ValueError(
                f"{len(columns)} dimensions of {bits} bits do not fit a 64-bit curve index"
            )
        return cls(
            [_fit_axis(df, column, weight_col, bits) for column in columns], bits
        )

    def with_curve_index(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's Hilbert index as `output_col`. Only the cell IDs are sent to Python."""
        bits = self.bits
        cell_cols = [f"_cell_{i}" for i in range(len(self.axes))]
        for axis, cell_col in zip(self.axes, cell_cols):
            df = df.withColumn("_value", struct(axis.column))
            df = with_range_index(df, "_value", axis.least_values, cell_col)
            df = df.withColumn(
                cell_col,
                get(
                    json_array_literal(map(str, [0, *axis.cells]), "array<int>"),
                    cell_col,
                ),
            )

        @arrow_udf("long")
        def curve_index(*cells: pa.Array) -> pa.Array:
            return pa.array(hilbert_index([axis.to_numpy() for axis in cells], bits))

        return df.withColumn(output_col, curve_index(*cell_cols)).drop(
            "_value", *cell_cols
        )


def _fit_axis(df: DataFrame, column: str, weight_col: str, bits: int) -> Axis:
    value_weights = df.groupBy(struct(column).alias("value")).agg(
        F.sum(weight_col).alias("own")
    )
    running_totals = with_running_aggregates(
        value_weights,
        [],
        ["value"],
        {"through": total("own"), "whole": total("own").overall()},
    )
    cell = weighted_bucket(col("through"), col("own"), col("whole"), 2**bits)
    cells = sorted(
        running_totals.groupBy(cell).agg(serialize_bound(F.min("value"))).collect()
    )
    return Axis(
        column, [cell_id for cell_id, _ in cells], [min_value for _, min_value in cells]
    )
