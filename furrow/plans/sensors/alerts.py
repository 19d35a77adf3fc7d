"""High-temperature and low-humidity alerts from field sensors."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    timestamp_micros,
    unix_micros,
)

from furrow.formats.avro_decode import UNDECODED_COLUMNS, decode
from furrow.formats.avro_encode import encode
from furrow.functions.columns import all_of, all_not_null, any_of
from furrow.functions.text import key_hex, value_hex
from furrow.operators.rules import ThresholdRule, find_alert_episodes, generate_alerts
from furrow.plans.sensors.readings import MEASURES, SENSOR_TELEMETRY
from furrow.sinks.quarantine import REJECTION_COLUMN, tag_rejected
from furrow.sinks.record_log import RecordLog
from furrow.sinks.topics import to_topic_records
from furrow.sources.tables import POSITION_COLUMNS, read_table
from furrow.streaming.documents import Collection, as_documents
from furrow.streaming.job import Job, Settings

_log = logging.getLogger(__name__)

SENSOR_TOPIC = "sensor-telemetry"
ALERT_TOPIC = "sensor-alerts"
ALERT_COLLECTION = "sensor_alerts"

MAX_TEMPERATURE = 35.0
MIN_HUMIDITY = 30.0

_ALERT_ID_COLUMNS = ("reading_offset", "alert_type")


def build_alert_rules(
    max_temperature: float = MAX_TEMPERATURE, min_humidity: float = MIN_HUMIDITY
) -> tuple[ThresholdRule, ThresholdRule]:
    """Return the high-temperature and low-humidity threshold rules, in that order."""
    # Consumers of the alert topic match on these alert types and messages. The symbol in "ºC" is U+00BA.
    temperature_message = f"Temperature exceeded {max_temperature:g}ºC"
    humidity_message = f"Humidity dropped below {min_humidity:g}%"
    return (
        ThresholdRule(
            "HIGH_TEMPERATURE",
            "temperature",
            max_temperature,
            above=True,
            details=temperature_message,
        ),
        ThresholdRule(
            "LOW_HUMIDITY",
            "humidity",
            min_humidity,
            above=False,
            details=humidity_message,
        ),
    )


def build_alert_records(
    readings: DataFrame, rules: Sequence[ThresholdRule]
) -> DataFrame:
    """Build alert records, keyed by sensor ID, from a batch or stream of readings."""
    key = col("sensor_id").alias("record_key")
    return generate_alerts(readings, rules).select(
        *POSITION_COLUMNS, key, "sensor_id", "alert_type", "measured_at", "details"
    )


def start_alerter(job: Job, rules: Sequence[ThresholdRule]) -> RecordLog:
    """Start a stage that publishes alerts from the sensor stream, and return the alert topic."""
    return job.publish(
        ALERT_TOPIC, build_alert_records(job.stream(SENSOR_TELEMETRY), rules)
    )


def start_document_writer(job: Job, alert_topic: RecordLog) -> Collection:
    """Start a stage that stores each record of the alert topic as one document."""
    alerts = alert_topic.read_stream().withColumnRenamed("measured_at", "timestamp")
    documents = as_documents(
        alerts,
        [*POSITION_COLUMNS, "alert_type"],
        ["sensor_id", "alert_type", "timestamp", "details"],
    )
    return Collection(job, ALERT_COLLECTION, documents)


def sensor_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> DataFrame:
    """Publish an alert for each reading above `max_temperature`, and one for each reading below `min_humidity`."""
    with Job("sensor_alerts", spark, data_dir, settings) as job:
        alert_topic = start_alerter(
            job, build_alert_rules(max_temperature, min_humidity)
        )
    return alert_topic.read().drop("record_key")


def sensor_alerts_wire(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> DataFrame:
    """Decode Avro readings and publish Avro-encoded alerts, quarantining records that fail to decode."""
    with Job("sensor_alerts_wire", spark, data_dir, settings) as job:
        rules = build_alert_rules(max_temperature, min_humidity)
        alert_schema = job.registry.schema(ALERT_TOPIC)
        decoded = decode(job.records(SENSOR_TOPIC), job.registry, SENSOR_TOPIC)
        readings = tag_rejected(
            decoded,
            [*POSITION_COLUMNS, "record_ts", "record_key", "payload.*"],
            UNDECODED_COLUMNS,
        )
        alerts = encode(
            generate_alerts(readings, rules, pass_through=isnotnull(REJECTION_COLUMN)),
            alert_schema,
        )
        # A reading can trigger both alerts, so reserve two output offsets per input offset.
        output_offset = shiftleft("log_offset", 1) + (
            col("alert_type") == rules[1].alert_type
        ).cast("int")
        alerts = alerts.withColumns(
            {"reading_offset": col("log_offset"), "log_offset": output_offset}
        )
        records = alerts.select(
            *POSITION_COLUMNS,
            "record_ts",
            "record_key",
            "record_value",
            *_ALERT_ID_COLUMNS,
            REJECTION_COLUMN,
        )
        alert_topic = job.publish_checked(
            ALERT_TOPIC, to_topic_records(records, ALERT_TOPIC)
        )
    published = alert_topic.read().select(
        "log_partition", *_ALERT_ID_COLUMNS, key_hex(), value_hex()
    )
    return published.withColumnRenamed("reading_offset", "log_offset")


def sensor_alert_documents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> DataFrame:
    """Write alerts to a document collection and check that the document count matches the alert count."""
    with Job("sensor_alert_documents", spark, data_dir, settings) as job:
        alert_topic = start_alerter(
            job, build_alert_rules(max_temperature, min_humidity)
        )
        collection = start_document_writer(job, alert_topic)
    documents = collection.read()
    alert_count = alert_topic.read().count()
    document_count = documents.count()
    is_catching_up = settings.follow and document_count < alert_count
    if document_count != alert_count and not is_catching_up:
        raise RuntimeError(
            f"collection {ALERT_COLLECTION!r} has {document_count} documents for {alert_count} alerts"
        )
    return documents.withColumnsRenamed({"_id": "doc_id", "timestamp": "alert_ts"})


def sensor_flow_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
    report: Callable[[int, dict[str, int]], object] | None = None,
) -> DataFrame:
    """Run the alerter and return its total input and output counts, collected in the pass that writes the alerts.

    Each batch's counts are logged, stored, and passed to the optional `report(batch_id, counts)` callback.
    """
    temperature_rule, humidity_rule = rules = build_alert_rules(
        max_temperature, min_humidity
    )
    count_exprs = {
        "records_in": count("*"),
        "empty_records": count_if(all_of(map(isnull, MEASURES))),
        "nan_records": count_if(any_of(map(isnan, MEASURES))),
        "heat_alerts": count_if(temperature_rule.fires()),
        "dry_alerts": count_if(humidity_rule.fires()),
        "alerts_out": count_if(temperature_rule.fires())
        + count_if(humidity_rule.fires()),
    }
    metric_exprs = [expr.alias(name) for name, expr in count_exprs.items()]
    metric_exprs.append(F.max(unix_micros("record_ts")).alias("latest"))

    with Job("sensor_flow_metrics", spark, data_dir, settings) as job:
        readings = job.stream(SENSOR_TELEMETRY)
        alert_topic = job.topic(
            ALERT_TOPIC, build_alert_records(readings, rules).schema
        )
        metrics_topic = job.topic(
            "sensor-flow-metrics", readings.agg(*metric_exprs).schema
        )

        def write_alerts_and_metrics(batch: DataFrame, batch_id: int) -> None:
            observation = Observation()
            was_written = alert_topic.append(
                build_alert_records(batch.observe(observation, *metric_exprs), rules),
                batch_id,
            )
            batch_metrics = (
                observation.get
                if was_written
                else batch.agg(*metric_exprs).first().asDict()
            )
            metric_columns = [
                lit(value).cast("long").alias(name)
                for name, value in batch_metrics.items()
            ]
            metrics_topic.append(
                spark.range(1, numPartitions=1).select(metric_columns), batch_id
            )
            _log.info("batch %d: %s", batch_id, batch_metrics)
            if report:
                report(batch_id, batch_metrics)

        job.for_each_batch(ALERT_TOPIC, readings, write_alerts_and_metrics)
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs]
    return metrics_topic.read().agg(
        *totals, timestamp_micros(F.max("latest")).alias("latest_record_ts")
    )


def sensor_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> DataFrame:
    """Group consecutive alerts into episodes, each with its start time, end time and most extreme value."""
    readings = read_table(spark, data_dir, SENSOR_TELEMETRY).filter(
        all_not_null("sensor_id", "measured_at")
    )
    return find_alert_episodes(
        readings,
        build_alert_rules(max_temperature, min_humidity),
        ["sensor_id"],
        "measured_at",
        POSITION_COLUMNS,
    )
