"""Correlation of high-temperature and low-humidity alerts from the same sensor."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from furrow.functions.columns import all_not_null
from furrow.functions.time import DAY, MINUTE, window_index, build_time_range_filter
from furrow.operators.joins import with_lookback_matches
from furrow.plans.sensors.alerts import build_alert_rules
from furrow.plans.sensors.readings import SENSOR_TELEMETRY
from furrow.sinks.tables import KeyedTable, PartitionSpec
from furrow.sources.tables import POSITION_COLUMNS
from furrow.streaming.job import Job, Settings

_ALERT_COLUMNS = [*POSITION_COLUMNS, "sensor_id", "measured_at"]


def heat_with_dry_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    within_seconds: float = 30 * MINUTE,
) -> DataFrame:
    """Return high-temperature alerts that follow a low-humidity alert from the same sensor within `within_seconds`.

    This combination is the most damaging to crops. There is no lateness bound: a late low-humidity alert
    updates the high-temperature alerts that follow it in event time.
    """
    with Job("heat_with_dry_alerts", spark, data_dir, settings) as job:
        job.pin(within_seconds=within_seconds)
        alerts = _bucket_alerts_by_time(job.stream(SENSOR_TELEMETRY), within_seconds)
        daily_partition_spec = PartitionSpec(
            ["slot"], f"slot div {math.ceil(DAY / within_seconds)}"
        )
        state_table = KeyedTable(
            job.state_folder("alerts"),
            alerts.schema,
            ["slot", "sensor_id", *POSITION_COLUMNS],
            daily_partition_spec,
        )
        output_schema = f"{alerts.select(_ALERT_COLUMNS).schema.toDDL()}, dry_alerts bigint, first_dry_at timestamp"
        output_table = job.keyed_table(
            "heat_with_dry_alerts", output_schema, POSITION_COLUMNS
        )

        def correlate_batch(batch: DataFrame, batch_id: int) -> None:
            state_table.upsert(batch, batch_id)
            new_alerts = state_table.written_by(batch_id)
            heat_alerts = new_alerts.filter("is_hot")
            dry_alerts = new_alerts.filter("is_dry")
            if batch_id > 0:
                in_time_range = build_time_range_filter(
                    new_alerts, "measured_at", 2 * within_seconds
                )
                # A low-humidity alert can only match in its own time bucket and the next, so reprocess only those.
                heat_alerts = heat_alerts.unionByName(
                    state_table.read(
                        batch_id,
                        _expand_time_buckets(dry_alerts, 0, 1),
                        in_time_range & col("is_hot"),
                    )
                )
                dry_alerts = dry_alerts.unionByName(
                    state_table.read(
                        batch_id,
                        _expand_time_buckets(new_alerts, -1, 1),
                        in_time_range & col("is_dry"),
                    )
                )
            output_table.upsert(
                _with_dry_alert_matches(heat_alerts, dry_alerts, within_seconds),
                batch_id,
            )

        job.for_each_batch("correlate", alerts, correlate_batch)
    return output_table.read()


def _bucket_alerts_by_time(readings: DataFrame, bucket_seconds: float) -> DataFrame:
    """Return readings that trigger at least one alert rule, with their time bucket index as `slot`."""
    temperature_rule, humidity_rule = build_alert_rules()
    alerting_readings = readings.filter(
        all_not_null("sensor_id", "measured_at")
        & (temperature_rule.fires() | humidity_rule.fires())
    )
    return alerting_readings.select(
        *_ALERT_COLUMNS,
        window_index("measured_at", bucket_seconds).alias("slot"),
        temperature_rule.fires().alias("is_hot"),
        humidity_rule.fires().alias("is_dry"),
    )


def _with_dry_alert_matches(
    heat_alerts: DataFrame, dry_alerts: DataFrame, within_seconds: float
) -> DataFrame:
    matched = with_lookback_matches(
        heat_alerts.select(_ALERT_COLUMNS),
        dry_alerts,
        ["sensor_id"],
        "measured_at",
        within_seconds,
        POSITION_COLUMNS,
    )
    column_renames = {"partner_count": "dry_alerts", "first_partner_at": "first_dry_at"}
    return matched.filter(col("partner_count") > 0).withColumnsRenamed(column_renames)


def _expand_time_buckets(
    alerts: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Explode each alert into (`sensor_id`, `slot`) rows from `slot + start_offset` through `slot + end_offset`."""
    return alerts.select(
        "sensor_id",
        explode(sequence(col("slot") + start_offset, col("slot") + end_offset)).alias(
            "slot"
        ),
    )
