"""The device registry table and its fleet aggregates, maintained incrementally from the changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from furrow.functions.columns import all_not_null
from furrow.operators.changelog import (
    TOMBSTONE,
    changelog_to_snapshot,
    latest_changes,
    latest_by_key,
)
from furrow.sinks.tables import KeyedTable, PartitionSpec
from furrow.streaming.job import Job, Settings

DEVICE_CHANGES = "device_changes"
DEVICE_TOPIC = "devices"
DEVICE_FIELDS = (
    "device_id",
    "serial_no",
    "firmware",
    "model",
    "temperature_threshold",
    "latitude",
    "longitude",
)

_KEY = ["record_key"]
_ORDER = ["log_offset"]
_FLEET_KEYS = ["model", "firmware"]
_FLEET_SCHEMA = "model string, firmware string, devices bigint, mean_threshold double"


def get_current_devices(changes_df: DataFrame) -> DataFrame:
    """Return the current snapshot of the device registry from a complete changelog."""
    return changelog_to_snapshot(changes_df, _KEY, _ORDER)


def maintain_devices(job: Job, changes_df: DataFrame) -> KeyedTable:
    """Start a stage that merges each micro-batch of a changelog stream into the device registry table."""
    changes_df = changes_df.select(*_KEY, *_ORDER, *DEVICE_FIELDS, TOMBSTONE)
    return job.maintain("devices", latest_changes(changes_df, _KEY, _ORDER), _KEY)


def devices_table(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Maintain the device registry. The highest offset per key wins, regardless of which batch it arrives in."""
    with Job("devices_table", spark, data_dir, settings) as job:
        table = maintain_devices(job, job.stream(DEVICE_CHANGES))
    return table.read()


def device_fleet_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    min_devices: int = 2
) -> DataFrame:
    """Maintain active device counts per model and firmware, keeping groups of at least `min_devices`.

    Each change retracts the device's previous state from its group and adds the new state, so a batch
    updates only the affected groups. A group that falls below the minimum is deleted from the table.
    """
    with Job("device_fleet_counts", spark, data_dir, settings) as job:
        job.pin(min_devices=min_devices)
        changes_df = (
            job.stream(DEVICE_CHANGES)
            .filter(all_not_null(*_KEY))
            .withColumn("is_live", ~col(TOMBSTONE))
        )
        changes_df = changes_df.select(
            *_KEY, *_ORDER, *_FLEET_KEYS, "temperature_threshold", "is_live"
        )
        device_state = KeyedTable(
            job.state_folder("devices"),
            changes_df.schema,
            _KEY,
            PartitionSpec.by_bucket(changes_df, _KEY),
        )
        sum_state = KeyedTable(
            job.state_folder("sums"),
            _sum_fleet_partials(_shares(changes_df, 1)).schema,
            _FLEET_KEYS,
        )
        fleet_table = job.keyed_table("fleets", _FLEET_SCHEMA, _FLEET_KEYS)

        def update_fleet_counts(batch_df: DataFrame, batch_id: int) -> None:
            previous_df = device_state.read(
                before=batch_id, matching=batch_df.select(_KEY)
            )
            device_state.upsert(
                latest_by_key(batch_df.unionByName(previous_df), _KEY, _ORDER), batch_id
            )
            deltas_df = _shares(device_state.written_by(batch_id), 1).unionByName(
                _shares(previous_df, -1)
            )
            stored_sums_df = sum_state.read(
                before=batch_id, matching=deltas_df.select(_FLEET_KEYS)
            )
            sum_state.upsert(
                _sum_fleet_partials(deltas_df.unionByName(stored_sums_df)), batch_id
            )

            updated_df = sum_state.written_by(batch_id)
            mean_threshold = try_divide("threshold_sum", "thresholds").alias(
                "mean_threshold"
            )
            eligible_df = updated_df.filter(
                col("devices") >= max(min_devices, 1)
            ).select(*_FLEET_KEYS, "devices", mean_threshold)
            fleet_table.replace(
                fleet_table.read(
                    before=batch_id, matching=updated_df.select(_FLEET_KEYS)
                ),
                eligible_df,
                batch_id,
            )

        job.for_each_batch("recount", changes_df, update_fleet_counts)
    return fleet_table.read()


def _shares(devices_df: DataFrame, sign: int) -> DataFrame:
    """Return each active device's contribution to its group's aggregates. A `sign` of -1 retracts it."""
    threshold = col("temperature_threshold").cast("long")
    return devices_df.filter(col("is_live") & all_not_null(*_FLEET_KEYS)).select(
        *_FLEET_KEYS,
        lit(sign).alias("devices"),
        when(threshold.isNull(), 0).otherwise(sign).alias("thresholds"),
        (threshold * sign).alias("threshold_sum"),
    )


def _sum_fleet_partials(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*_FLEET_KEYS).agg(
        *[
            F.sum(name).alias(name)
            for name in partials_df.columns
            if name not in _FLEET_KEYS
        ]
    )
