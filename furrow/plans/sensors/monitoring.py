"""Streaming jobs that monitor sensor health and field conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit, struct

from furrow.functions.columns import all_not_null
from furrow.functions.time import HOUR, floor_time, descending_time_key, add_seconds
from furrow.operators.changelog import latest_by_key
from furrow.operators.folds import with_ewma
from furrow.operators.running import last_non_null, with_running_aggregates
from furrow.plans.sensors.readings import (
    MEASURES,
    SENSOR_TELEMETRY,
    drop_null_sensor_ids,
    is_plausible,
    null_if_implausible,
)
from furrow.sinks.tables import KeyedTable, PartitionSpec
from furrow.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS
from furrow.streaming.job import Job, Settings
from furrow.streaming.state import (
    HIGH_WATER_MARK,
    OutOfOrderQuarantine,
    deduplicate,
    maintain_sessions,
)


def sensor_resend_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Deduplicate readings by sensor and measurement time, keeping the first record however late duplicates arrive."""
    with Job("sensor_resend_dedup", spark, data_dir, settings) as job:
        readings = job.stream(SENSOR_TELEMETRY, in_order=True).select(
            "sensor_id", "measured_at", *POSITION_COLUMNS, *MEASURES
        )
        readings = readings.filter(all_not_null("sensor_id", "measured_at"))
        topic = deduplicate(
            job, "sensor-telemetry-deduplicated", readings, "sensor_id", "measured_at"
        )
    return topic.read()


def sensor_hourly_stats(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Maintain hourly event-time aggregates per sensor, updating them when late readings arrive."""
    with Job("sensor_hourly_stats", spark, data_dir, settings) as job:
        hourly_stats = (
            job.stream(SENSOR_TELEMETRY)
            .filter(all_not_null("sensor_id", "measured_at"))
            .groupBy("sensor_id", floor_time("measured_at", HOUR).alias("hour_start"))
            .agg(
                count("*").alias("readings"),
                F.min(null_if_implausible("temperature")).alias("min_temperature"),
                F.max(null_if_implausible("temperature")).alias("max_temperature"),
                *[
                    avg(null_if_implausible(measure)).alias(f"mean_{measure}")
                    for measure in MEASURES
                ],
            )
        )
        table = job.maintain(
            "sensor_hourly_stats", hourly_stats, ["sensor_id", "hour_start"]
        )
    return table.read()


def sensor_silences(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    silent_seconds: float = 2 * HOUR,
) -> DataFrame:
    """Find each sensor's inactivity gaps longer than `silent_seconds`, including ongoing ones.

    The job maintains activity sessions per sensor, which a late record can extend or merge. Gaps are measured
    between consecutive sessions, and between the last session and the latest record from any sensor.
    """
    with Job("sensor_silences", spark, data_dir, settings) as job:
        job.pin(silent_seconds=silent_seconds)
        records = job.stream(SENSOR_TELEMETRY)
        table = maintain_sessions(
            job, "sensor_activity", records, "sensor_id", "record_ts", silent_seconds
        )
    sessions = table.read()
    latest_record_ts = table.read().agg(F.max("span_last")).scalar()
    next_session_start = {"resumed_at": last_non_null("span_start").before()}
    return (
        with_running_aggregates(
            drop_null_sensor_ids(sessions),
            ["sensor_id"],
            [descending_time_key("span_start")],
            next_session_start,
        )
        .filter(
            coalesce("resumed_at", latest_record_ts)
            > add_seconds("span_last", silent_seconds)
        )
        .select("sensor_id", col("span_last").alias("silent_from"), "resumed_at")
    )


def sensor_smoothed_temperature(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    weight: float = 0.2,
) -> DataFrame:
    """Compute a streaming exponentially weighted moving average (EWMA) of temperature per sensor, in arrival order."""
    with Job("sensor_smoothed_temperature", spark, data_dir, settings) as job:
        job.pin(weight=weight)
        readings = drop_null_sensor_ids(
            job.stream(SENSOR_TELEMETRY, in_order=True)
        ).filter(is_plausible("temperature"))
        readings, keys = readings.select(
            *POSITION_COLUMNS, "sensor_id", "temperature"
        ), ["sensor_id"]
        topic = job.topic(
            "sensor-smoothed-temperature", f"{readings.schema.toDDL()}, smoothed double"
        )
        state_columns = [
            *keys,
            struct(*ARRIVAL_ORDER).alias(HIGH_WATER_MARK),
            col("smoothed").alias("level"),
        ]
        state_schema = (
            readings.withColumn("smoothed", lit(0.0)).select(state_columns).schema
        )
        state_table = KeyedTable(
            job.state_folder("levels"),
            state_schema,
            keys,
            PartitionSpec.by_bucket(readings, keys),
        )
        quarantine = OutOfOrderQuarantine(
            job, SENSOR_TELEMETRY, readings, keys, ARRIVAL_ORDER
        )

        def smooth_batch(batch: DataFrame, batch_id: int) -> None:
            previous_state = state_table.read(
                before=batch_id, matching=batch.select(keys)
            )
            if not state_table.is_empty(before=batch_id):
                batch = quarantine.without(batch, previous_state, batch_id)
            # The EWMA is seeded with its first value, so sort the stored level first to resume from the previous state.
            series = batch.unionByName(
                previous_state.drop(HIGH_WATER_MARK), allowMissingColumns=True
            )
            series = series.withColumn("is_new", isnull("level"))
            smoothed = with_ewma(
                series,
                keys,
                ["is_new", *ARRIVAL_ORDER],
                coalesce("level", "temperature"),
                weight,
            )
            topic.append(smoothed.filter("is_new"), batch_id)
            state_table.upsert(
                latest_by_key(
                    topic.read_batch(batch_id).select(state_columns),
                    keys,
                    [HIGH_WATER_MARK],
                ),
                batch_id,
            )

        job.for_each_in_order("smooth", readings, "log_offset", smooth_batch)
    return topic.read()
