"""Historical views derived from the device registry's changelog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from furrow.functions.time import timestamp_literal
from furrow.operators.changelog import TOMBSTONE, classify_changes, validity_periods
from furrow.operators.components import connected_components
from furrow.operators.joins import lookup_join
from furrow.operators.running import minimum, with_running_aggregates
from furrow.plans.devices.register import DEVICE_CHANGES, DEVICE_FIELDS
from furrow.session import materialize
from furrow.sources.tables import read_table
from furrow.streaming.job import Job, Settings


def device_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the changelog into insert, update and delete events that list the changed fields."""
    events_df = classify_changes(
        read_table(spark, data_dir, DEVICE_CHANGES),
        ["record_key"],
        ["log_offset"],
        DEVICE_FIELDS,
    )
    return events_df.select(
        "log_offset",
        "record_key",
        "change_kind",
        "changed_fields",
        col("old.temperature_threshold").alias("old_threshold"),
        when(~col(TOMBSTONE), col("temperature_threshold")).alias("new_threshold"),
    )


def device_history(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write each device version with its validity period (SCD Type 2), for point-in-time lookups."""
    period_cols = [
        "record_key",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    ]
    version_cols = [
        "log_offset",
        "serial_no",
        "firmware",
        "model",
        "temperature_threshold",
    ]
    with Job("device_history", spark, data_dir, settings) as job:
        periods_df = validity_periods(
            job.table(DEVICE_CHANGES), ["record_key"], "record_ts", "log_offset"
        )
        return job.save_table(
            "device_history", periods_df.select(*period_cols, *version_cols)
        )


def devices_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old_time: str = "2026-07-08",
    new_time: str = "2026-07-11"
) -> DataFrame:
    """List the devices that were added, removed or reconfigured between two timestamps."""

    def get_config_as_of(timestamp: str) -> Column:
        config = when(~col(TOMBSTONE), struct("firmware", "temperature_threshold"))
        return max_by(
            config,
            when(
                col("record_ts") <= timestamp_literal(timestamp),
                struct("record_ts", "log_offset"),
            ),
        )

    old, new = col("old"), col("new")
    return (
        read_table(spark, data_dir, DEVICE_CHANGES)
        .filter(
            isnotnull("record_key")
            & (
                col("record_ts")
                <= greatest(timestamp_literal(old_time), timestamp_literal(new_time))
            )
        )
        .groupBy("record_key")
        .agg(
            get_config_as_of(old_time).alias("old"),
            get_config_as_of(new_time).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "record_key",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            old["firmware"].alias("old_firmware"),
            new["firmware"].alias("new_firmware"),
            old["temperature_threshold"].alias("old_threshold"),
            new["temperature_threshold"].alias("new_threshold"),
        )
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group device IDs connected by shared serial numbers, to trace hardware that moved between IDs.

    Each ID is linked only to the minimum ID for each of its serial numbers, so the edge count grows
    linearly rather than quadratically with the number of IDs that share a serial number.
    """
    device_serials_df = (
        read_table(spark, data_dir, DEVICE_CHANGES)
        .filter(~col(TOMBSTONE) & col("record_key").isNotNull())
        .select("record_key", nullif("serial_no", lit("")).alias("serial_no"))
    )
    min_key_agg = {
        "least_holder": minimum(
            when(isnotnull("serial_no"), col("record_key"))
        ).overall()
    }
    edges_df = with_running_aggregates(
        device_serials_df.distinct(),
        ["serial_no"],
        ["record_key"],
        min_key_agg,
        sample_from=device_serials_df,
    )
    edges_df = materialize(edges_df)
    components_df = connected_components(
        edges_df.select("record_key", "least_holder")
    ).toDF("record_key", "root")

    # Count each serial number only at its minimum device ID to avoid double counting.
    serial_count = count_if(col("record_key") == col("least_holder")).alias("serials")
    devices_df = (
        edges_df.groupBy("record_key")
        .agg(serial_count)
        .join(components_df, "record_key", "left")
    )
    members_df = materialize(
        devices_df.withColumn("group_key", coalesce("root", "record_key"))
    )
    size_aggs = [
        count("*").alias("group_devices"),
        F.sum("serials").alias("group_serials"),
    ]
    result_df = lookup_join(
        members_df, members_df.groupBy("group_key").agg(*size_aggs), ["group_key"]
    )
    return result_df.select("record_key", "group_key", "group_devices", "group_serials")
