"""Streaming jobs that join readings with device changes and publish critical alerts to an append-only topic."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    greatest,
    isnotnull,
    least,
    lit,
    localtimestamp,
    timestamp_micros,
    unix_micros,
    when,
)

from furrow.formats.avro_encode import encode
from furrow.functions.text import make_headers
from furrow.functions.time import descending_time_key, collect_timestamp_literal
from furrow.operators.changelog import TOMBSTONE
from furrow.operators.joins import lookup_join
from furrow.operators.running import last_non_null, with_running_aggregates
from furrow.plans.devices.register import DEVICE_CHANGES, DEVICE_TOPIC
from furrow.plans.temperature.critical import HIGH_EXCESS, critical_alerts
from furrow.plans.temperature.readings import (
    TEMPERATURE_TELEMETRY,
    TEMPERATURE_TOPIC,
    filter_keyed_readings,
)
from furrow.session import cached
from furrow.sinks.tables import KeyedTable, PartitionSpec
from furrow.sources.tables import POSITION_COLUMNS
from furrow.streaming.job import Job, Settings
from furrow.streaming.topics import as_changelog

CRITICAL_TOPIC = f"{TEMPERATURE_TOPIC}-critical-temperature"

_KEY = ["record_key"]
_READING_COLUMNS = [*POSITION_COLUMNS, "record_ts", *_KEY, "device_id", "temperature"]
_VERSION_COLUMNS = [*_KEY, "record_ts", "log_offset"]
_ALERT_SCHEMA = (
    "log_partition int, log_offset bigint, record_ts timestamp, record_key string, device_id bigint, temperature int, "
    "temperature_threshold int, excess bigint, alert_level string, alert_timestamp timestamp_ntz"
)


class CriticalAlerter:
    """Evaluates each reading against its device's threshold as of the record time, using the changes received so far.

    Each trigger reads both logs to their latest offsets, and any backlog is processed in record-time order. If a
    device change still arrives after the readings it applies to, those are reloaded from their log with
    `load_readings(condition)` and re-evaluated. State consists of the device thresholds and the active alerts;
    readings are never copied into it.

    `publish(records, batch_id)` receives each new or changed alert, with an `alert_id` identifying its reading and an
    `is_withdrawn` flag. A later record with the same ID supersedes the earlier one. `alert_timestamp` is the local
    processing time, or `clock` if provided.
    """

    def __init__(
        self,
        job: Job,
        load_readings: Callable[[Column], DataFrame],
        publish: Callable[[DataFrame, int], object],
        high_excess: int,
        clock: Column | None,
    ):
        job.pin(high_excess=high_excess)
        self.alerts = job.keyed_table(
            "critical_alerts",
            _ALERT_SCHEMA,
            ["record_ts", *POSITION_COLUMNS],
            PartitionSpec.by_day("record_ts"),
        )
        self._job = job
        self._stored_readings = load_readings
        self._publish = publish
        self._high_excess = high_excess
        self._stamp = {"alert_timestamp": localtimestamp() if clock is None else clock}

    def start(self, readings: DataFrame, changes: DataFrame) -> None:
        """Start the alerting stage on the reading and device change streams."""
        # Treat a deleted device as having a null threshold.
        threshold = when(~col(TOMBSTONE), col("temperature_threshold")).alias(
            "temperature_threshold"
        )
        changes = changes.filter(isnotnull("record_key")).select(
            *_VERSION_COLUMNS, threshold
        )
        state_folder = self._job.state_folder("thresholds")
        threshold_table = KeyedTable(
            state_folder,
            changes.schema,
            _VERSION_COLUMNS,
            PartitionSpec.by_bucket(changes, _KEY),
        )
        events = filter_keyed_readings(readings).select(
            *_READING_COLUMNS, lit(True).alias("is_reading")
        )
        events = events.unionByName(
            changes.withColumn("is_reading", lit(False)), allowMissingColumns=True
        )

        def evaluate_batch(batch: DataFrame, batch_id: int) -> None:
            threshold_table.upsert(batch.filter(~col("is_reading")), batch_id)
            new_readings = batch.filter("is_reading").select(_READING_COLUMNS)
            new_changes = threshold_table.written_by(batch_id)
            high_water_mark = self._note_newest(new_readings, batch_id)
            if batch_id == 0:
                self._judge(new_readings, new_changes, batch_id)
                return
            threshold_history = threshold_table.read(
                batch_id + 1, matching=batch.select(_KEY)
            )
            with cached(
                _get_affected_time_ranges(
                    new_changes, threshold_history, high_water_mark
                )
            ) as time_ranges:
                with cached(
                    new_readings.union(self._readings_in(time_ranges)).distinct()
                ) as readings_to_evaluate:
                    self._judge(readings_to_evaluate, threshold_history, batch_id)

        self._job.for_each_in_order(
            "judge", events, unix_micros("record_ts"), evaluate_batch
        )

    def _note_newest(self, readings: DataFrame, batch_id: int) -> Column:
        """Persist the high-water mark of reading timestamps and return its value before this batch."""
        state_folder = self._job.state_folder("newest-reading")
        previous_max_micros = lit(
            json.loads(state_folder.read_text(f"{batch_id - 1}.json"))
            if batch_id
            else None
        ).cast("long")
        if not (state_folder / f"{batch_id}.json").exists():
            max_micros = readings.agg(
                greatest(F.max(unix_micros("record_ts")), previous_max_micros)
            ).first()[0]
            state_folder.write_text(f"{batch_id}.json", json.dumps(max_micros))
        return timestamp_micros(previous_max_micros)

    def _judge(
        self, readings: DataFrame, threshold_history: DataFrame, batch_id: int
    ) -> None:
        """Evaluate readings and publish only changes to the active alerts, so re-evaluation is idempotent."""
        existing_alerts = self.alerts.read(
            before=batch_id, matching=readings.select(self.alerts.keys)
        )
        computed_alerts = critical_alerts(
            readings,
            threshold_history.withColumn(TOMBSTONE, lit(False)),
            self._high_excess,
        )
        self.alerts.replace(existing_alerts, computed_alerts, batch_id, self._stamp)
        changed_alerts = self.alerts.changelog.read_batch(batch_id).withColumnRenamed(
            TOMBSTONE, "is_withdrawn"
        )
        self._publish(
            changed_alerts.withColumn("alert_id", concat_ws(":", *POSITION_COLUMNS)),
            batch_id,
        )

    def _readings_in(self, time_ranges: DataFrame) -> DataFrame:
        """Load the stored readings within each device's time range, pushing the overall bounds down to the scan."""
        min_ts, max_ts = (
            collect_timestamp_literal(time_ranges, bound)
            for bound in (F.min("first"), F.max("last"))
        )
        candidates = filter_keyed_readings(
            self._stored_readings(col("record_ts").between(min_ts, max_ts))
        )
        in_time_range = col("record_ts").between(col("first"), col("last"))
        return (
            lookup_join(candidates, time_ranges, _KEY)
            .filter(in_time_range)
            .select(_READING_COLUMNS)
        )


def critical_temperature(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    high_excess: int = HIGH_EXCESS,
    clock: Column | None = None,
) -> DataFrame:
    """Alert on readings that exceed their device's threshold as of the record time, and return the active alerts.

    A late device change appends corrections for the affected alerts; see `CriticalAlerter`.
    """
    with Job("critical_temperature", spark, data_dir, settings) as job:
        topic = job.topic(
            CRITICAL_TOPIC, f"{_ALERT_SCHEMA}, alert_id string, is_withdrawn boolean"
        )
        alerter = CriticalAlerter(
            job,
            lambda condition: job.table(TEMPERATURE_TELEMETRY).filter(condition),
            topic.append,
            high_excess,
            clock,
        )
        alerter.start(
            *[
                job.stream(name, in_order=True)
                for name in (TEMPERATURE_TELEMETRY, DEVICE_CHANGES)
            ]
        )
    return alerter.alerts.read().drop("record_ts")


def critical_temperature_wire(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    high_excess: int = HIGH_EXCESS,
    clock: Column | None = None,
) -> DataFrame:
    """Generate critical alerts from the encoded reading and device topics, and publish them as framed Avro.

    Undecodable records are skipped. The `alert_id` and `is_withdrawn` headers distinguish corrections from new alerts.
    """
    with Job("critical_temperature_wire", spark, data_dir, settings) as job:
        schema = job.registry.schema(CRITICAL_TOPIC)
        topic = job.numbered_topic(
            CRITICAL_TOPIC, order=["record_ts", *POSITION_COLUMNS]
        )
        headers = make_headers(
            {name: col(name) for name in ("alert_id", "is_withdrawn")}
        )

        def decode_readings(records: DataFrame) -> DataFrame:
            return as_changelog(
                records, job.registry, TEMPERATURE_TOPIC
            ).withColumnRenamed("id", "device_id")

        def load_readings(condition: Column) -> DataFrame:
            return decode_readings(
                job.stored_records(TEMPERATURE_TOPIC).filter(condition)
            )

        def publish_alerts(alerts: DataFrame, batch_id: int) -> None:
            topic.append(
                encode(
                    alerts.withColumns({"id": col("device_id"), "headers": headers}),
                    schema,
                ),
                batch_id,
            )

        changes = as_changelog(
            job.records(DEVICE_TOPIC, in_order=True), job.registry, DEVICE_TOPIC
        )
        alerter = CriticalAlerter(
            job, load_readings, publish_alerts, high_excess, clock
        )
        alerter.start(
            decode_readings(job.records(TEMPERATURE_TOPIC, in_order=True)), changes
        )
    return alerter.alerts.read().drop("record_ts", "alert_timestamp")


def _get_affected_time_ranges(
    changes: DataFrame, threshold_history: DataFrame, high_water_mark: Column
) -> DataFrame:
    """Return each device's time range (`first`, `last`) affected by `changes`, capped at `high_water_mark`."""
    descending_order = [descending_time_key("record_ts"), bitwise_not("log_offset")]
    validity_intervals = with_running_aggregates(
        threshold_history,
        _KEY,
        descending_order,
        {"next_change": last_non_null("record_ts").before()},
    )
    late_changes = validity_intervals.join(
        changes.filter(col("record_ts") <= high_water_mark),
        _VERSION_COLUMNS,
        "left_semi",
    )
    range_end = F.max(least("next_change", high_water_mark))
    return late_changes.groupBy(*_KEY).agg(
        F.min("record_ts").alias("first"), range_end.alias("last")
    )
