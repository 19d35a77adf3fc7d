"""Models trained on historical readings: climate clustering, anomaly detection and heat alert forecasting."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    stddev,
)

from furrow.functions.columns import all_not_null, is_finite
from furrow.functions.time import (
    HOUR,
    floor_time,
    timestamp_literal,
    time_of_day_bucket,
    add_seconds,
)
from furrow.operators.clustering import k_means, standardise_columns, with_ntile
from furrow.operators.joins import lookup_join
from furrow.operators.robust import compute_median_and_mad
from furrow.plans.sensors.alerts import MAX_TEMPERATURE
from furrow.plans.sensors.readings import (
    MEASURES,
    SENSOR_TELEMETRY,
    has_valid_timestamp,
    drop_null_sensor_ids,
    is_plausible,
    null_if_implausible,
)
from furrow.session import materialize
from furrow.sources.tables import POSITION_COLUMNS, read_table
from furrow.streaming.job import Job, Settings

TRAINING_CUTOFF = "2026-07-11"

_ANOMALY_BLOCK_SECONDS = 6 * HOUR
_FORECAST_BLOCK_SECONDS = 3 * HOUR
_MIN_TRAINING_READINGS = 5

# Lower bound on the spread, in degrees. Without it, any change on a stuck (zero-variance) probe would look extreme.
_MIN_SPREAD = 0.5

# Fallback forecast standard deviation, in degrees, for a time of day with too few examples to estimate it.
_DEFAULT_SPREAD = 5.0


def sensor_climate_clusters(
    spark: SparkSession, data_dir: str, *, zones: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Cluster sensors into climate zones by their mean temperature, humidity and soil fertility.

    K-means is initialised from temperature quantile buckets and stops when the fraction of sensors that
    would change cluster is at most `tolerance`.
    """
    mean_exprs = {
        f"mean_{measure}": avg(null_if_implausible(measure)) for measure in MEASURES
    }
    sensors = drop_null_sensor_ids(
        read_table(spark, data_dir, SENSOR_TELEMETRY)
    ).groupBy("sensor_id")
    sensors = materialize(
        sensors.agg(*[expr.alias(name) for name, expr in mean_exprs.items()]).filter(
            all_not_null(*mean_exprs)
        )
    )
    bucketed_sensors = materialize(
        with_ntile(sensors, ["mean_temperature", "sensor_id"], zones, "band")
    )
    cluster_id = k_means(
        bucketed_sensors,
        standardise_columns(sensors, list(mean_exprs)),
        col("band"),
        zones,
        tolerance,
    )
    return bucketed_sensors.select(
        "sensor_id", *mean_exprs, cluster_id.alias("zone_no")
    )


def fit_baselines(readings: DataFrame) -> DataFrame:
    """Compute the median (`usual_temperature`) and MAD-based `spread` per sensor and six-hour `block` of the day.

    Groups with too few readings are excluded.
    """
    stats = compute_median_and_mad(
        _with_time_block(readings), ["sensor_id", "block"], "temperature"
    )
    return stats.filter(col("values") >= _MIN_TRAINING_READINGS).select(
        "sensor_id",
        "block",
        col("median").alias("usual_temperature"),
        greatest("spread", lit(_MIN_SPREAD)).alias("spread"),
    )


def flag_anomalies(
    readings: DataFrame, baselines: DataFrame, z_score_threshold: float
) -> DataFrame:
    """Return readings whose absolute robust z-score for their sensor and time of day exceeds `z_score_threshold`."""
    return (
        lookup_join(_with_time_block(readings), baselines, ["sensor_id", "block"])
        .filter(
            F.abs(col("temperature") - col("usual_temperature"))
            > z_score_threshold * col("spread")
        )
        .select(
            *POSITION_COLUMNS,
            "sensor_id",
            "measured_at",
            "temperature",
            "usual_temperature",
            "spread",
        )
    )


def sensor_anomalies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    cutoff: str = TRAINING_CUTOFF,
    spreads: float = 6.0,
) -> DataFrame:
    """Fit and save temperature baselines per sensor and time of day, then flag anomalies from `cutoff` onwards."""
    with Job("sensor_anomalies", spark, data_dir, settings) as job:
        readings = drop_null_sensor_ids(job.table(SENSOR_TELEMETRY)).filter(
            is_finite("temperature") & has_valid_timestamp()
        )
        is_training = col("measured_at") < timestamp_literal(cutoff)
        baselines = job.save_table(
            "temperature_baselines", fit_baselines(readings.filter(is_training))
        )
    return flag_anomalies(readings.filter(~is_training), baselines, spreads)


def heat_alert_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = TRAINING_CUTOFF,
    max_temperature: float = MAX_TEMPERATURE,
) -> DataFrame:
    """Predict the probability of a heat alert per sensor and three-hour block, from `cutoff` onwards.

    A block's predicted peak is the sensor's mean in the previous block, plus the average rise at that time of
    day before the cutoff. The probability of exceeding `max_temperature` assumes a logistic error distribution.
    """
    blocks = (
        drop_null_sensor_ids(read_table(spark, data_dir, SENSOR_TELEMETRY))
        .filter(is_plausible("temperature") & has_valid_timestamp())
        .groupBy(
            "sensor_id",
            floor_time("measured_at", _FORECAST_BLOCK_SECONDS).alias("block_start"),
        )
        .agg(F.max("temperature").alias("peak"), avg("temperature").alias("mean"))
    )
    blocks = materialize(blocks)
    lagged_means = blocks.select(
        "sensor_id",
        add_seconds("block_start", _FORECAST_BLOCK_SECONDS).alias("block_start"),
        "mean",
    )
    examples = blocks.drop("mean").join(lagged_means, ["sensor_id", "block_start"])
    examples = examples.withColumn(
        "time_of_day", time_of_day_bucket("block_start", _FORECAST_BLOCK_SECONDS)
    )

    is_training = col("block_start") < timestamp_literal(cutoff)
    rise = col("peak") - col("mean")
    rise_aggregates = [avg(rise).alias("rise"), stddev(rise).alias("spread")]
    model = examples.filter(is_training).groupBy("time_of_day").agg(*rise_aggregates)

    margin = col("mean") + coalesce("rise", lit(0.0)) - max_temperature
    scale = greatest(coalesce("spread", lit(_DEFAULT_SPREAD)), lit(_MIN_SPREAD)) * (
        math.sqrt(3) / math.pi
    )
    # The model is small enough to broadcast: one row for each of the eight blocks in a day.
    scored = examples.filter(~is_training).join(broadcast(model), "time_of_day", "left")
    return scored.select(
        "sensor_id",
        "block_start",
        (col("peak") > max_temperature).alias("alerted"),
        (1 / (1 + exp(-margin / scale))).alias("probability"),
    )


def _with_time_block(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "block", time_of_day_bucket("measured_at", _ANOMALY_BLOCK_SECONDS)
    )
