"""Per-key running aggregates that stay parallel under data skew.

A plain window sends each key to one task. Here a skewed key is split into ordered chunks. Each chunk runs
its own window, then merges in a carry: the aggregate of the preceding chunks, held as one row per chunk.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from furrow.functions.columns import ColumnOrName, all_of, any_of, as_column
from furrow.operators.chunks import ChunkPlan, plan_chunks

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_CHUNK = "_chunk"


@dataclass(frozen=True)
class Running:
    """An associative aggregate of `value` over a key's rows, by default up to and including the current row."""

    value: Column
    in_window: Callable[[Column], Column]
    in_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _CUMULATIVE_FRAME

    def before(self) -> "Running":
        """Return this aggregate over the preceding rows only. It is null for a key's first row."""
        return replace(self, frame=_PRECEDING_FRAME)

    def overall(self) -> "Running":
        """Return this aggregate over all rows of the key."""
        return replace(self, frame=_UNBOUNDED_FRAME)

    def final(self, order_by: Sequence[ColumnOrName]) -> Column:
        """Return the aggregate's final value for a group, for use in `groupBy(...).agg`."""
        return self.in_group(self.value, struct(*order_by))

    def over(self, window: WindowSpec) -> Column:
        """Apply the aggregate and its frame to an ordered window."""
        return self.in_window(self.value).over(window.rowsBetween(*self.frame))


def total(value: ColumnOrName) -> Running:
    """Return a running sum of non-null values."""
    return Running(
        as_column(value),
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: coalesce(a + b, a, b),
    )


def count() -> Running:
    """Return a running row count."""
    return total(lit(1))


def maximum(value: ColumnOrName) -> Running:
    """Return a running maximum."""
    return Running(as_column(value), F.max, lambda v, _: F.max(v), greatest)


def minimum(value: ColumnOrName) -> Running:
    """Return a running minimum."""
    return Running(as_column(value), F.min, lambda v, _: F.min(v), least)


def last_non_null(value: ColumnOrName) -> Running:
    """Return a running aggregate that forward-fills the last non-null value."""
    return Running(
        as_column(value),
        in_window=lambda v: last(v, ignorenulls=True),
        in_group=lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *steps: Mapping[str, Running],
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add a column for each named running aggregate, partitioned by `keys` and sorted ascending by `order_by`.

    Later steps may reference columns from earlier ones, and reshuffle only the rows of skewed keys. Null
    is treated as a regular key, and empty `keys` means a global ordering.

    Detecting skewed keys takes an extra scan of `df`. If that is expensive, pass a cheaper DataFrame with
    similar key and sort values as `sample_from`. See `plan_chunks` for `row_count`.
    """
    chunk_plan = plan_chunks(
        df if sample_from is None else sample_from, keys, order_by, row_count
    )
    if chunk_plan is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        for step in steps:
            df = df.withColumns(
                {name: aggregate.over(window) for name, aggregate in step.items()}
            )
        return df

    df = chunk_plan.assign(df, _CHUNK)
    for step in steps:
        df = _with_chunked_aggregates(df, keys, order_by, step, chunk_plan)
    return df.drop(_CHUNK)


def _with_chunked_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    step: Mapping[str, Running],
    chunk_plan: ChunkPlan,
) -> DataFrame:
    chunk_keys = [_CHUNK, *keys]
    carry_cols = {name: f"_carried_{name}" for name in [*chunk_keys, *step]}

    # One row per chunk of a skewed key. The chunk plan bounds this regardless of input size, so it is safe to broadcast.
    carry_window = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry_df = (
        _aggregate_chunks(df, keys, order_by, step, chunk_plan)
        .withColumns(
            {
                name: _carry_aggregate(aggregate, name).over(carry_window)
                for name, aggregate in step.items()
            }
        )
        .withColumnsRenamed(carry_cols)
    )

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    join_condition = all_of(
        col(name).eqNullSafe(col(carry_cols[name])) for name in chunk_keys
    )
    return (
        df.withColumns(
            {name: aggregate.over(chunk_window) for name, aggregate in step.items()}
        )
        .join(broadcast(carry_df), join_condition, "left")
        .withColumns(
            {
                name: _combine_with_carry(aggregate, carry_cols[name], name)
                for name, aggregate in step.items()
            }
        )
        .drop(*carry_cols.values())
    )


def _aggregate_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    step: Mapping[str, Running],
    chunk_plan: ChunkPlan,
) -> DataFrame:
    """Compute partial aggregates for each chunk of a skewed key.

    Rows whose aggregate inputs are all null are filtered out first, so an as-of join avoids a second scan
    of its events. Chunks left empty by the filter are restored with null aggregates.
    """
    has_value = any_of(aggregate.value.isNotNull() for aggregate in step.values())
    partials_df = (
        df.filter(chunk_plan.is_heavy & has_value)
        .groupBy(col(_CHUNK).alias("_own"), *keys)
        .agg(
            *[aggregate.final(order_by).alias(name) for name, aggregate in step.items()]
        )
    )
    chunk_id = col("_own")
    window = Window.partitionBy(*keys).orderBy("_own")
    fill_start = lag(chunk_id, default=-1).over(window) + 1
    fill_end = when(
        lead(chunk_id).over(window).isNull(), chunk_plan.last_number
    ).otherwise(chunk_id)
    filled_df = partials_df.withColumn(
        "_stands_for", sequence(fill_start, fill_end)
    ).withColumn(_CHUNK, explode("_stands_for"))
    return filled_df.select(
        *keys,
        _CHUNK,
        *[when(chunk_id == col(_CHUNK), col(name)).alias(name) for name in step],
    )


def _carry_aggregate(aggregate: Running, partial_col: str) -> Running:
    """Return the aggregate for a chunk's carry: over preceding chunks, or over all chunks if the frame is unbounded."""
    cross_chunk_agg = replace(aggregate, value=col(partial_col))
    return (
        cross_chunk_agg
        if aggregate.frame == _UNBOUNDED_FRAME
        else cross_chunk_agg.before()
    )


def _combine_with_carry(aggregate: Running, carry_col: str, local_col: str) -> Column:
    return (
        coalesce(carry_col, local_col)
        if aggregate.frame == _UNBOUNDED_FRAME
        else aggregate.combine(col(carry_col), col(local_col))
    )
