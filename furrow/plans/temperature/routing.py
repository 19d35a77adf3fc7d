"""Jobs that filter readings by a temperature threshold and expose them as a stream, a table or a changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from furrow.formats.avro_decode import UNDECODED_COLUMNS, decode
from furrow.functions.text import key_hex, value_hex
from furrow.operators.changelog import (
    TOMBSTONE,
    changelog_to_snapshot,
    filter_changelog,
    latest_by_key,
    drop_tombstones,
)
from furrow.plans.temperature.readings import TEMPERATURE_TELEMETRY, TEMPERATURE_TOPIC
from furrow.sinks.quarantine import tag_rejected
from furrow.sinks.topics import to_topic_records
from furrow.sources.tables import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    RAW_COLUMNS,
    read_table,
)
from furrow.streaming.job import Job, Settings

WARM_THRESHOLD = 30

HIGH_TOPIC = f"{TEMPERATURE_TOPIC}-high-temperature"
LOW_TOPIC = f"{TEMPERATURE_TOPIC}-low-temperature"

_KEY = ["record_key"]
_VALUE_COLUMNS = ["device_id", "temperature"]
_RECORD_COLUMNS = [*POSITION_COLUMNS, "record_ts", *_KEY, TOMBSTONE, *_VALUE_COLUMNS]


def build_cool_changelog(records: DataFrame, warm_from: int) -> DataFrame:
    """Build the cool-device changelog, converting each keyed record to a tombstone unless it is below `warm_from`."""
    return filter_changelog(
        records.select(_RECORD_COLUMNS),
        _KEY,
        _VALUE_COLUMNS,
        col("temperature") < warm_from,
    )


def high_temperature(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    warm_from: int = WARM_THRESHOLD,
) -> DataFrame:
    """Route readings at or above `warm_from` degrees to the high-temperature topic."""
    with Job("high_temperature", spark, data_dir, settings) as job:
        readings = drop_tombstones(
            job.stream(TEMPERATURE_TELEMETRY).select(_RECORD_COLUMNS)
        )
        topic = job.publish(
            HIGH_TOPIC, readings.filter(col("temperature") >= warm_from)
        )
    return topic.read().drop("record_ts")


def high_temperature_wire(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    warm_from: int = WARM_THRESHOLD,
) -> DataFrame:
    """Route encoded readings at or above `warm_from` degrees byte for byte to preserve all writer schema fields.

    Records that cannot be decoded are quarantined.
    """
    with Job("high_temperature_wire", spark, data_dir, settings) as job:
        reader_fields = [job.registry.schema(TEMPERATURE_TOPIC).field("temperature")]
        decoded = decode(
            job.records(TEMPERATURE_TOPIC),
            job.registry,
            TEMPERATURE_TOPIC,
            reader_fields,
        )
        routed = decoded.filter(
            (col("payload.temperature") >= warm_from) | isnotnull("reason")
        )
        topic = job.publish_checked(
            HIGH_TOPIC,
            to_topic_records(
                tag_rejected(routed, RAW_COLUMNS, UNDECODED_COLUMNS), HIGH_TOPIC
            ),
        )
    return topic.read().select(*POSITION_COLUMNS, key_hex(), value_hex())


def low_temperature(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    warm_from: int = WARM_THRESHOLD,
) -> DataFrame:
    """Publish the upserts from the cool-device changelog, excluding deletes."""
    with Job("low_temperature", spark, data_dir, settings) as job:
        updates = drop_tombstones(
            build_cool_changelog(job.stream(TEMPERATURE_TELEMETRY), warm_from)
        )
        topic = job.publish(LOW_TOPIC, updates)
    return topic.read().drop("record_ts")


def low_temperature_changelog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    warm_from: int = WARM_THRESHOLD,
) -> DataFrame:
    """Publish the cool-device changelog, including deletes so that downstream replicas stay in sync."""
    with Job("low_temperature_changelog", spark, data_dir, settings) as job:
        changes = build_cool_changelog(job.stream(TEMPERATURE_TELEMETRY), warm_from)
        topic = job.publish(f"{LOW_TOPIC}-changelog", changes)
    return topic.read().drop("record_ts").withColumnRenamed(TOMBSTONE, "is_delete")


def low_temperature_table(
    spark: SparkSession, data_dir: str, *, warm_from: int = WARM_THRESHOLD
) -> DataFrame:
    """Return the devices whose latest reading is below `warm_from`."""
    latest = changelog_to_snapshot(
        read_table(spark, data_dir, TEMPERATURE_TELEMETRY).select(_RECORD_COLUMNS),
        _KEY,
        ARRIVAL_ORDER,
    )
    return latest.filter(col("temperature") < warm_from).select(
        *_KEY, *_VALUE_COLUMNS, "record_ts"
    )


def last_low_temperature(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    warm_from: int = WARM_THRESHOLD,
) -> DataFrame:
    """Maintain a table of each device's latest reading below `warm_from`, even after the device has warmed up."""
    with Job("last_low_temperature", spark, data_dir, settings) as job:
        updates = drop_tombstones(
            build_cool_changelog(job.stream(TEMPERATURE_TELEMETRY), warm_from)
        )
        table = job.maintain(
            "last_low_temperature", latest_by_key(updates, _KEY, ARRIVAL_ORDER), _KEY
        )
    return table.read().select(*_KEY, *_VALUE_COLUMNS, "record_ts")
