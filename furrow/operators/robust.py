"""Exact, outlier-robust statistics per key: medians and sigma-clipped means.

All statistics use a histogram of distinct values, which is much smaller than the raw data when measurements
have limited resolution. Keys with high-cardinality values are still distributed across tasks.
"""

import itertools
import operator
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from furrow.functions.columns import ColumnOrName, as_column, hash_prefixed_keys
from furrow.operators import exact_moments
from furrow.operators.chunks import get_rows_per_chunk
from furrow.operators.exact_moments import Moments
from furrow.operators.joins import lookup_join
from furrow.operators.running import minimum, total, with_running_aggregates
from furrow.session import Intermediates, materialize

cloudpickle.register_pickle_by_value(exact_moments)

_CLIPPED_STATS_TYPE = pa.struct(
    {
        "kept": pa.int64(),
        "removed": pa.int64(),
        "rounds": pa.int32(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
    }
)
_CHUNK_STATS_TYPE = pa.struct(
    {"kept": pa.int64()}
    | dict.fromkeys(["mean", "stddev", "low", "high"], pa.float64())
)
_CLIP_CHUNK_ROWS = 500_000


def histogram(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return the keys, each distinct `value` cast to double, and its row count as `weight`."""
    return df.groupBy(*keys, as_column(value).cast("double").alias("value")).agg(
        count("*").alias("weight")
    )


def compute_median_and_mad(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Compute the count (`values`), `median` and median absolute deviation (`spread`) of finite values per key."""
    with_median = _with_median(
        materialize(histogram(df, keys, value)), keys, col("value"), "median"
    )
    abs_deviation = F.abs(col("value") - col("median"))
    with_mad = _with_median(materialize(with_median), keys, abs_deviation, "spread")
    return with_mad.groupBy(*keys, "median", "spread").agg(
        F.sum("weight").alias("values")
    )


def _with_median(
    counts: DataFrame, keys: Sequence[str], value: ColumnOrName, output_col: str
) -> DataFrame:
    twice_cumulative_weight = col("_so_far") * 2
    total_weight = col("_everything")
    median_bounds = with_running_aggregates(
        counts,
        keys,
        [value],
        {"_so_far": total("weight"), "_everything": total("weight").overall()},
        {
            "_lower": minimum(
                when(twice_cumulative_weight >= total_weight, value)
            ).overall(),
            "_upper": minimum(
                when(twice_cumulative_weight > total_weight, value)
            ).overall(),
        },
    )
    return median_bounds.select(
        *counts.columns, ((col("_lower") + col("_upper")) / 2).alias(output_col)
    )


def compute_sigma_clipped_stats(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, num_stddevs: float
) -> DataFrame:
    """Remove values more than `num_stddevs` standard deviations from their key's mean, iterating to convergence.

    Returns the keys, the `kept` and `removed` counts, `rounds` (iterations that removed values), and the `mean`
    and population `stddev` of the retained values. Keys must be non-null and values must be finite.

    Keys whose histogram fits in one chunk run all iterations in a single task. The few remaining keys are
    processed together, with one Spark aggregation per iteration. Both paths use the exact arithmetic of `Moments`.
    """
    if num_stddevs < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every value"
        )
    counts = materialize(histogram(df, keys, value))
    chunk_rows = get_rows_per_chunk(df.sparkSession, _CLIP_CHUNK_ROWS)
    hot_keys = counts.groupBy(*keys).count().where(col("count") > chunk_rows)
    if hot_keys.isEmpty():
        return _sigma_clip_local(counts, keys, num_stddevs)
    flagged = lookup_join(counts, materialize(hot_keys), keys, "left")
    chunk_number = pmod(xxhash64("value"), ceil(col("count") / chunk_rows))
    skewed_df = _collect_bins(
        flagged.where(isnotnull("count")).withColumn("_chunk", chunk_number),
        [*keys, "_chunk"],
    )
    non_skewed_stats = _sigma_clip_local(
        flagged.where(isnull("count")), keys, num_stddevs
    )
    return non_skewed_stats.unionByName(
        _sigma_clip_distributed(materialize(skewed_df), list(keys), num_stddevs)
    )


def _collect_bins(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    bins = collect_list(struct("value", "weight")).alias("bins")
    return counts.groupBy(*hash_prefixed_keys(keys)).agg(bins).select(*keys, "bins")


def _sigma_clip_local(
    counts: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    def sigma_clip(
        values: np.ndarray, weights: np.ndarray
    ) -> tuple[int, int, int, float, float]:
        initial_moments = moments = Moments.of(values, weights)
        for iteration in itertools.count():
            low, high = moments.limits(num_stddevs)
            in_bounds = (low <= values) & (values <= high)
            if in_bounds.all():
                return (
                    moments.size,
                    initial_moments.size - moments.size,
                    iteration,
                    moments.mean(),
                    moments.stddev(),
                )
            moments = Moments(
                *map(
                    operator.sub,
                    moments,
                    Moments.of(values[~in_bounds], weights[~in_bounds]),
                )
            )
            values = values[in_bounds]
            weights = weights[in_bounds]

    @arrow_udf(from_arrow_type(_CLIPPED_STATS_TYPE))
    def clip_histograms(values: pa.Array, weights: pa.Array) -> pa.Array:
        arrays = [column.to_numpy(zero_copy_only=False) for column in (values, weights)]
        return pa.array(map(sigma_clip, *arrays), _CLIPPED_STATS_TYPE)

    clipped = _collect_bins(counts, keys).withColumn(
        "clipped", clip_histograms("bins.value", "bins.weight")
    )
    return clipped.select(*keys, "clipped.*")


def _sigma_clip_distributed(
    chunks: DataFrame, keys: list[str], num_stddevs: float
) -> DataFrame:
    @arrow_udf("array<string>")
    def compute_hex_moments(values: pa.Array, weights: pa.Array) -> pa.Array:
        arrays = [column.to_numpy(zero_copy_only=False) for column in (values, weights)]
        return pa.array(
            [list(map(hex, moments)) for moments in map(Moments.of, *arrays)],
            pa.list_(pa.string()),
        )

    @arrow_udf(from_arrow_type(_CHUNK_STATS_TYPE))
    def merge_moments(partials: pa.Array) -> pa.Array:
        merged = [
            Moments(
                *[
                    sum(int(hex_value, 16) for hex_value in hex_values)
                    for hex_values in zip(*key_partials)
                ]
            )
            for key_partials in partials.to_pylist()
        ]
        return pa.array(
            [
                (
                    moments.size,
                    moments.mean(),
                    moments.stddev(),
                    *moments.limits(num_stddevs),
                )
                for moments in merged
            ],
            _CHUNK_STATS_TYPE,
        )

    def compute_stats(retained_bins: DataFrame) -> DataFrame:
        partials = retained_bins.select(
            *keys, compute_hex_moments("bins.value", "bins.weight").alias("part")
        )
        return partials.groupBy(*keys).agg(
            merge_moments(collect_list("part")).alias("new")
        )

    state = compute_stats(chunks).select(
        *keys, "new.*", lit(0).alias("rounds"), lit(0).cast("long").alias("removed")
    )
    bins_in_bounds = F.filter(
        "bins", lambda entry: entry["value"].between(col("low"), col("high"))
    )
    num_removed = col("kept") - col("new.kept")
    next_state = [
        *keys,
        *[f"new.{name}" for name in ("kept", "mean", "stddev")],
        greatest("low", "new.low").alias("low"),
        least("high", "new.high").alias("high"),
        (col("rounds") + (num_removed > 0).cast("int")).alias("rounds"),
        (col("removed") + num_removed).alias("removed"),
        (num_removed > 0).alias("is_open"),
    ]
    with Intermediates() as intermediates:
        state = materialize(state.withColumn("is_open", lit(True)))
        while not state.where("is_open").isEmpty():
            new_stats = compute_stats(
                lookup_join(chunks, state, keys).withColumn("bins", bins_in_bounds)
            )
            state = intermediates.supersede(
                state.join(new_stats, keys).select(next_state)
            )
        return intermediates.keep(state).select(
            *keys, "kept", "removed", "rounds", "mean", "stddev"
        )
