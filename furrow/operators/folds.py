"""Order-dependent folds over the rows of each key."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_list,
    first,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from furrow.functions.columns import (
    ColumnOrName,
    as_column,
    floor_div,
    hash_prefixed_keys,
)
from furrow.operators.chunks import plan_chunks, get_rows_per_chunk
from furrow.operators.running import count, with_running_aggregates
from furrow.session import materialize, new_checkpoint_path

_FOLD_CHUNK_ROWS = 500_000


def ordered_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    initial: Column,
    step: Callable[[Column, Column], Column],
    name: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Fold each key's values in order using `step(state, value)`. The state must never be null.

    Returns the keys, any `sums` aggregated in the same pass, and the final state in column `name`.

    `step` need not be associative, so a single key cannot be folded in parallel. If any key exceeds the chunk
    size, rows are sorted and collected into numbered chunks in parallel, and each key's state is then carried
    through its chunks sequentially. Each iteration reads only its own chunks and the state of unfinished keys.
    """
    sums = sums or {}
    chunk_rows = get_rows_per_chunk(df.sparkSession, _FOLD_CHUNK_ROWS)
    sorted_values = sort_array(
        collect_list(struct(*order, as_column(value).alias("_value")))
    )["_value"]
    chunk_aggs = [
        *(F.sum(expr).alias(sum_col) for sum_col, expr in sums.items()),
        sorted_values.alias("_values"),
    ]

    def fold_values(initial_state: Column, collected_df: DataFrame) -> DataFrame:
        return collected_df.withColumn(
            name, aggregate("_values", initial_state, step)
        ).drop("_values")

    max_key_rows = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_key_rows <= chunk_rows:
        return fold_values(
            initial, df.groupBy(*hash_prefixed_keys(keys)).agg(*chunk_aggs)
        ).select(*keys, *sums, name)

    ranked = with_running_aggregates(
        df, keys, order, {"_rank": count(), "_rows": count().overall()}
    )
    chunks = ranked.groupBy(
        *keys, floor_div(col("_rank") - 1, chunk_rows).alias("chunk")
    )
    chunks = materialize(
        chunks.agg(
            *chunk_aggs, bool_or(col("_rank") == col("_rows")).alias("_is_last")
        ),
        ["chunk"],
    )
    merge_aggs = [
        *(F.sum(sum_col).alias(sum_col) for sum_col in sums),
        bool_or("_is_last").alias("_is_last"),
    ]
    merge_aggs += [
        first(column, ignorenulls=True).alias(column) for column in (name, "_values")
    ]

    first_chunk_state = fold_values(
        initial, chunks.filter(col("chunk") == 0).drop("chunk")
    )
    checkpoint_path = new_checkpoint_path(df.sparkSession)
    reader = df.sparkSession.read.schema(first_chunk_state.schema)
    first_chunk_state.write.parquet(f"{checkpoint_path}/chunk=0")
    for chunk_number in range(1, math.ceil(max_key_rows / chunk_rows)):
        pending_state = reader.parquet(
            f"{checkpoint_path}/chunk={chunk_number - 1}"
        ).filter(~col("_is_last"))
        merged = pending_state.unionByName(
            chunks.filter(col("chunk") == chunk_number), allowMissingColumns=True
        )
        fold_values(col(name), merged.groupBy(*keys).agg(*merge_aggs)).write.parquet(
            f"{checkpoint_path}/chunk={chunk_number}"
        )
    return reader.parquet(checkpoint_path).filter("_is_last").select(*keys, *sums, name)


def with_ewma(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    alpha: float,
) -> DataFrame:
    """Add `smoothed`, the exponentially weighted moving average (EWMA) per key with smoothing factor `alpha`.

    Each series is initialised with its first value, and rows are shuffled once. Hot keys are split into chunks
    that are smoothed independently. The resulting initialisation error decays by a known factor per row, so
    one correction term per chunk removes it. Values must be finite and non-null.
    """
    if not 0 < alpha < 1:
        raise ValueError(
            f"the smoothing weight must lie strictly between 0 and 1, not {alpha}"
        )
    output_cols = [*df.columns, "smoothed"]
    df = df.withColumn("smoothed", as_column(value).cast("double"))
    chunk_plan = plan_chunks(df, keys, order)
    if chunk_plan is None:
        return _compute_ewma(df, keys, order, alpha).select(output_cols)

    non_skewed_df = _compute_ewma(df.filter(~chunk_plan.is_heavy), keys, order, alpha)
    skewed_df = _compute_ewma(
        chunk_plan.assign(df.filter(chunk_plan.is_heavy), "_chunk"),
        ["_chunk", *keys],
        order,
        alpha,
    )
    skewed_df = materialize(skewed_df).withColumn("_key", struct(*keys))
    corrected_df = skewed_df.join(
        broadcast(_compute_chunk_corrections(skewed_df, 1 - alpha)), ["_key", "_chunk"]
    ).withColumn(
        "smoothed", col("smoothed") + col("_error") * F.pow(lit(1 - alpha), "_rank")
    )
    return non_skewed_df.select(output_cols).union(corrected_df.select(output_cols))


def _compute_ewma(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], alpha: float
) -> DataFrame:
    """Replace `smoothed` with its per-key EWMA and add the one-based row number as `_rank`."""

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_ewma = 0.0
        for batch in batches:
            # Each row is an affine map `scale * ewma + offset`. Compose the maps with a prefix scan in doubling strides.
            is_first = batch["_rank"].to_numpy() == 1
            scale = np.where(is_first, 0.0, 1 - alpha)
            offset = np.where(is_first, 1.0, alpha) * batch["smoothed"].to_numpy()
            for stride in 2 ** np.arange((len(batch) - 1).bit_length()):
                offset[stride:] += scale[stride:] * offset[:-stride]
                scale[stride:] = scale[stride:] * scale[:-stride]
            ewma = scale * previous_ewma + offset
            previous_ewma = ewma[-1]
            yield batch.set_column(
                batch.schema.get_field_index("smoothed"), "smoothed", pa.array(ewma)
            )

    ranked = df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.mapInArrow(smooth_batches, ranked.schema.toNullable())


def _compute_chunk_corrections(chunks: DataFrame, decay: float) -> DataFrame:
    """Compute the true EWMA before each chunk minus the chunk's first value. The chunk plan bounds the result size."""
    chunk_stats = chunks.groupBy("_key", "_chunk").agg(
        min_by("smoothed", "_rank").alias("first"),
        max_by("smoothed", "_rank").alias("last"),
        F.pow(lit(decay), F.max("_rank")).alias("kept"),
    )
    chunk_window = Window.partitionBy("_key").orderBy("_chunk")
    boundary_delta = zeroifnull(lag("last").over(chunk_window) - col("first"))
    step = struct(
        "_chunk",
        boundary_delta.alias("jump"),
        lag("kept", default=0.0).over(chunk_window).alias("kept"),
    )
    steps = (
        chunk_stats.withColumn("step", step)
        .groupBy("_key")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )

    def propagate_error(errors: Column, step: Column) -> Column:
        return array_append(
            errors,
            step["jump"] + step["kept"] * zeroifnull(try_element_at(errors, lit(-1))),
        )

    errors = steps.select(
        "_key",
        "steps._chunk",
        aggregate("steps", array().cast("array<double>"), propagate_error),
    )
    return errors.toDF("_key", "_chunk", "_error").select(
        "_key", inline(arrays_zip("_chunk", "_error"))
    )
