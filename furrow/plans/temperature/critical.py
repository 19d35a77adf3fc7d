"""Enrichment of readings from the device register, using current-snapshot lookups or as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from furrow.functions.time import utc_date
from furrow.operators.changelog import TOMBSTONE, drop_tombstones
from furrow.operators.joins import Lookup, asof_join, fits_broadcast
from furrow.plans.devices.register import DEVICE_CHANGES, get_current_devices
from furrow.plans.temperature.readings import (
    TEMPERATURE_TELEMETRY,
    TEMPERATURE_TOPIC,
    filter_keyed_readings,
)
from furrow.session import materialize
from furrow.sources.tables import POSITION_COLUMNS, read_table
from furrow.streaming.job import Job, Settings

# Minimum excess over a device's threshold, in degrees, for an alert to be HIGH rather than WARNING.
HIGH_EXCESS = 5

_KEY = ["record_key"]


def with_device_version(
    readings: DataFrame, changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add a `version` struct of `fields` from the device's latest change at or before each reading. See `asof_join`."""
    versions = changes.select(*_KEY, "record_ts", "log_offset", TOMBSTONE, *fields)
    return asof_join(readings, versions, _KEY, "record_ts", "record_ts", ["log_offset"])


def with_excess(
    readings: DataFrame, changes: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Add the device's threshold and `fields` as of each reading, and the `excess` over that threshold.

    Readings with no threshold in effect or a null temperature are dropped.
    """
    fields = ["temperature_threshold", *fields]
    return (
        with_device_version(readings, changes, fields)
        .filter(~col("version")[TOMBSTONE])
        .select(
            *readings.columns, *[col("version")[name].alias(name) for name in fields]
        )
        .withColumn(
            "excess", col("temperature").cast("long") - col("temperature_threshold")
        )
        .filter(col("excess").isNotNull())
    )


def prefilter_alert_candidates(
    readings: DataFrame, changes: DataFrame, by: int = 0
) -> DataFrame:
    """Keep readings more than `by` above their device's lowest historical threshold, to shrink the as-of join input.

    This drops most readings but is not worth a shuffle, so it is skipped if there are too many devices to broadcast.
    """
    min_thresholds = changes.groupBy(*_KEY).agg(
        F.min("temperature_threshold").cast("long").alias("_lowest")
    )
    if not fits_broadcast(min_thresholds):
        return readings
    return (
        readings.join(broadcast(min_thresholds), _KEY)
        .filter(col("temperature") > col("_lowest") + by)
        .drop("_lowest")
    )


def critical_alerts(
    readings: DataFrame, changes: DataFrame, high_excess: int = HIGH_EXCESS
) -> DataFrame:
    """Return one alert for each reading that exceeds its device's threshold as of the record time."""
    alert_level = (
        when(col("excess") >= high_excess, "HIGH")
        .otherwise("WARNING")
        .alias("alert_level")
    )
    alerting_readings = with_excess(
        prefilter_alert_candidates(readings, changes), changes
    ).filter(col("excess") > 0)
    return alerting_readings.select(
        *readings.columns, "temperature_threshold", "excess", alert_level
    )


def readings_lookup_join(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    keep_unknown: bool = False,
) -> DataFrame:
    """Enrich the reading stream from a snapshot of the device register, loaded once when the job starts.

    Readings from unknown devices are dropped, or kept with null device columns if `keep_unknown` is set.
    """
    device_columns = [
        "serial_no",
        "model",
        "temperature_threshold",
        "latitude",
        "longitude",
    ]
    with Job("readings_lookup_join", spark, data_dir, settings) as job:
        devices = materialize(
            get_current_devices(job.table(DEVICE_CHANGES)).select(
                *_KEY, *device_columns
            )
        )
        readings = drop_tombstones(job.stream(TEMPERATURE_TELEMETRY)).select(
            *POSITION_COLUMNS, *_KEY, "temperature"
        )
        output_schema = f"{readings.schema.toDDL()}, {devices.select(device_columns).schema.toDDL()}"
        topic = job.topic(f"{TEMPERATURE_TOPIC}-enriched", output_schema)
        lookup = Lookup(devices, _KEY)

        def enrich_batch(batch: DataFrame, batch_id: int) -> None:
            topic.append(
                lookup.enrich(batch, "left" if keep_unknown else "inner"), batch_id
            )

        job.for_each_batch("enrich", readings, enrich_batch)
    return topic.read()


def readings_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each reading with its point-in-time device version; `match_status` explains unmatched readings."""
    readings = drop_tombstones(read_table(spark, data_dir, TEMPERATURE_TELEMETRY))
    changes = read_table(spark, data_dir, DEVICE_CHANGES)
    version = col("version")
    match_status = (
        when(col("record_key").isNull(), "no_key")
        .when(~col("key_known"), "unknown")
        .when(version.isNull(), "not_yet")
        .when(version[TOMBSTONE], "deleted")
        .otherwise("matched")
    )
    active_version = when(~version[TOMBSTONE], version)
    return with_device_version(
        readings, changes, ["firmware", "temperature_threshold"]
    ).select(
        *POSITION_COLUMNS,
        *_KEY,
        "temperature",
        match_status.alias("match_status"),
        active_version["log_offset"].alias("version_offset"),
        active_version["firmware"].alias("firmware"),
        active_version["temperature_threshold"].alias("temperature_threshold"),
    )


def critical_alerts_by_model(
    spark: SparkSession, data_dir: str, *, high_excess: int = HIGH_EXCESS
) -> DataFrame:
    """Compute daily critical alert rates by device model and firmware version."""
    readings = filter_keyed_readings(read_table(spark, data_dir, TEMPERATURE_TELEMETRY))
    excess = col("excess")
    return (
        with_excess(
            readings, read_table(spark, data_dir, DEVICE_CHANGES), ["model", "firmware"]
        )
        .groupBy(utc_date("record_ts").alias("reading_date"), "model", "firmware")
        .agg(
            count("*").alias("readings"),
            count_if((excess > 0) & (excess < high_excess)).alias("warning_alerts"),
            count_if(excess >= high_excess).alias("high_alerts"),
            count_distinct(when(excess > 0, col("record_key"))).alias(
                "alerting_devices"
            ),
            (count_if(excess > 0) / count("*")).alias("alert_rate"),
        )
    )


def threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    shifts: Sequence[int] = range(-5, 6),
    high_excess: int = HIGH_EXCESS,
) -> DataFrame:
    """Count the critical alerts historical readings would trigger with all thresholds adjusted by each of `shifts`."""
    readings = filter_keyed_readings(read_table(spark, data_dir, TEMPERATURE_TELEMETRY))
    changes = read_table(spark, data_dir, DEVICE_CHANGES)
    excess = col("excess")
    counts_by_device = (
        with_excess(
            prefilter_alert_candidates(readings, changes, by=min(shifts)), changes
        )
        .filter(excess > min(shifts))
        .groupBy(*_KEY)
        .agg(
            array(*[count_if(excess > shift) for shift in shifts]).alias("alerts"),
            array(*[count_if(excess >= shift + high_excess) for shift in shifts]).alias(
                "high_alerts"
            ),
        )
    )
    totals_by_shift = [
        struct(
            lit(shift).alias("threshold_shift"),
            *[
                coalesce(F.sum(col(name)[index]), lit(0)).alias(name)
                for name in ("alerts", "high_alerts")
            ],
            count_if(col("alerts")[index] > 0).alias("alerting_devices"),
        )
        for index, shift in enumerate(shifts)
    ]
    return counts_by_device.agg(inline(array(*totals_by_shift)))
