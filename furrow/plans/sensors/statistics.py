"""Batch statistics over all historical readings, used to tune thresholds and lateness bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    struct,
    unix_micros,
    when,
)

from furrow.functions.columns import hash_prefixed_keys, is_finite
from furrow.functions.time import (
    DAY,
    timestamp_literal,
    seconds_to_micros,
    millis_between,
    utc_date,
)
from furrow.operators.joins import lookup_join
from furrow.operators.robust import compute_sigma_clipped_stats
from furrow.plans.sensors.readings import (
    MEASURES,
    SENSOR_TELEMETRY,
    has_valid_timestamp,
    drop_null_sensor_ids,
    null_if_implausible,
)
from furrow.session import materialize
from furrow.sources.tables import read_table


def sensor_quantiles_approx(
    spark: SparkSession, data_dir: str, *, sketch_size: int = 1_024
) -> DataFrame:
    """Estimate p05, p50 and p95 per sensor and measure by merging per-task KLL sketches.

    Results are exact up to `sketch_size` readings. Above that, rank error is at most about 0.3% at the default size.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(null_if_implausible(measure)).alias("readings"),
            kll_sketch_agg_float(null_if_implausible(measure), sketch_size).alias(
                "sketch"
            ),
        )
        for measure in MEASURES
    ]
    return (
        drop_null_sensor_ids(read_table(spark, data_dir, SENSOR_TELEMETRY))
        .groupBy(*hash_prefixed_keys(["sensor_id"]))
        .agg(inline(array(*summaries)))
        .filter(col("readings") > 0)
        .withColumn(
            "estimates",
            kll_sketch_get_quantile_float("sketch", lit(list(quantiles.values()))),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .select("sensor_id", "measure", "readings", *quantiles)
    )


def arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 5_000
) -> DataFrame:
    """Estimate daily quantiles of the delay from `measured_at` to `record_ts`, which a lateness bound must cover."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    delay_ms = millis_between("measured_at", "record_ts")
    estimates = percentile_approx(delay_ms, list(quantiles.values()), accuracy)
    return (
        read_table(spark, data_dir, SENSOR_TELEMETRY)
        .filter(col("measured_at").isNotNull())
        .groupBy(utc_date("record_ts").alias("record_date"))
        .agg(
            count("*").alias("readings"),
            F.max(delay_ms).alias("max_delay_ms"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def soil_fertility_trend(
    spark: SparkSession, data_dir: str, *, start: str = "2026-07-06"
) -> DataFrame:
    """Fit a per-sensor linear regression of soil fertility on days since `start` to detect soil depletion.

    Sensors with fewer than three distinct timestamps are excluded, since a line fits any two points exactly.
    """
    fertility = col("soil_fertility").cast("double")
    elapsed_days = (
        unix_micros("measured_at") - unix_micros(timestamp_literal(start))
    ) / seconds_to_micros(DAY)
    is_constant = F.min(fertility) == F.max(fertility)
    readings = drop_null_sensor_ids(read_table(spark, data_dir, SENSOR_TELEMETRY))
    readings = readings.filter(
        col("soil_fertility").between(0, 100) & has_valid_timestamp()
    )
    # Scan again for a timestamp strictly between each sensor's min and max; a distinct count would shuffle them all.
    time_ranges = readings.groupBy("sensor_id").agg(
        F.min("measured_at").alias("first"), F.max("measured_at").alias("last")
    )
    is_interior_timestamp = (col("first") < col("measured_at")) & (
        col("measured_at") < col("last")
    )
    return (
        lookup_join(readings, materialize(time_ranges), ["sensor_id"])
        .groupBy("sensor_id")
        .agg(
            count("*").alias("readings"),
            when(is_constant, 0.0)
            .otherwise(regr_slope(fertility, elapsed_days))
            .alias("slope_per_day"),
            when(is_constant, F.min(fertility))
            .otherwise(regr_intercept(fertility, elapsed_days))
            .alias("level_at_start"),
            bool_or(is_interior_timestamp).alias("is_determined"),
        )
        .filter("is_determined")
        .drop("is_determined")
    )


def sensor_clipped_baseline(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute each sensor's baseline temperature by iterative sigma clipping until no outliers remain."""
    readings = drop_null_sensor_ids(
        read_table(spark, data_dir, SENSOR_TELEMETRY)
    ).filter(is_finite("temperature"))
    baselines = compute_sigma_clipped_stats(
        readings, ["sensor_id"], "temperature", deviations
    )
    return baselines.withColumnsRenamed(
        {"mean": "mean_temperature", "stddev": "stddev_temperature"}
    )
