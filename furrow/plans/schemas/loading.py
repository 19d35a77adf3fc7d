"""Jobs that read topics with mixed writer schema versions using a single reader schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, length, when

from furrow.formats.avro_decode import (
    UNDECODED_COLUMNS,
    decode,
    is_decoded,
    typed_fields,
    unpack_any,
    drop_raw_tombstones,
    writer_version,
)
from furrow.formats.avro_encode import encode
from furrow.formats.json_values import with_json_members
from furrow.functions.columns import all_not_null
from furrow.functions.text import decode_utf8, value_hex
from furrow.operators.changelog import latest_changes
from furrow.plans.temperature.readings import TEMPERATURE_TOPIC
from furrow.sinks.quarantine import tag_rejected
from furrow.sources.tables import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    RAW_COLUMNS,
    TOPIC_RECORDS,
)
from furrow.streaming.job import Job, Settings
from furrow.streaming.topics import read_changelog_stream, read_event_stream


def devices_inferred_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    topic: str = "devices",
) -> DataFrame:
    """Persist an encoded topic as a typed stream, inferring its columns from the schema registry."""
    with Job("devices_inferred_stream", spark, data_dir, settings) as job:
        typed_topic = job.publish(f"{topic}-typed", read_event_stream(job, topic))
    return typed_topic.read().drop("record_ts")


def devices_inferred_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    topic: str = "devices",
) -> DataFrame:
    """Maintain the latest record per key of an encoded topic, given only its name. A tombstone deletes its key."""
    with Job("devices_inferred_table", spark, data_dir, settings) as job:
        table = job.maintain(
            topic,
            latest_changes(
                read_changelog_stream(job, topic), ["record_key"], ARRIVAL_ORDER
            ),
            ["record_key"],
        )
    return table.read().drop("record_ts")


def temperature_read_old_schema(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    version: int = 1,
) -> DataFrame:
    """Read the temperature topic with an older reader schema, so consumers keep working after producers upgrade."""
    with Job("temperature_read_old_schema", spark, data_dir, settings) as job:
        typed_topic = job.publish(
            f"{TEMPERATURE_TOPIC}-v{version}",
            read_event_stream(job, TEMPERATURE_TOPIC, version),
        )
    return (
        typed_topic.read()
        .drop("record_ts", "record_key")
        .withColumnRenamed("id", "device_id")
    )


def temperature_read_new_schema(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    version: int = 3,
) -> DataFrame:
    """Load the records of all writer versions into one typed table, filling newer fields with their defaults."""
    with Job("temperature_read_new_schema", spark, data_dir, settings) as job:
        fields = job.registry.schema(TEMPERATURE_TOPIC, version).fields
        version_column = writer_version(job.registry.versions(TEMPERATURE_TOPIC)).alias(
            "writer_version"
        )
        columns = [
            *POSITION_COLUMNS,
            decode_utf8("record_key").alias("record_key"),
            version_column,
            *typed_fields(fields),
        ]
        records = decode(
            drop_raw_tombstones(job.records(TEMPERATURE_TOPIC)),
            job.registry,
            TEMPERATURE_TOPIC,
            fields,
        )
        typed_records = tag_rejected(
            records, columns, UNDECODED_COLUMNS
        ).withColumnRenamed("id", "device_id")
        table = job.publish_checked(f"{TEMPERATURE_TOPIC}-v{version}", typed_records)
    return table.read()


def decode_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Publish the decodable records of all topics, quarantine the rest, and return the quarantined records."""
    with Job("decode_quarantine", spark, data_dir, settings) as job:
        unpacked = unpack_any(
            job.stream(TOPIC_RECORDS), job.registry, job.registry.supported(), names=()
        )
        records = tag_rejected(unpacked, RAW_COLUMNS, UNDECODED_COLUMNS)
        job.publish_checked(TOPIC_RECORDS, records)
    value_size = length("record_value").alias("value_bytes")
    return (
        job.quarantine(TOPIC_RECORDS, records)
        .read()
        .select("topic", *POSITION_COLUMNS, "reason", "schema_id", value_size)
    )


def json_to_avro_migration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    version: int = 3,
) -> DataFrame:
    """Migrate the temperature topic from a mix of JSON and Avro schema versions to a single Avro schema.

    Keys, timestamps, headers and tombstones are preserved. Records that are invalid in both formats are quarantined.
    """
    with Job("json_to_avro_migration", spark, data_dir, settings) as job:
        target_schema = job.registry.schema(TEMPERATURE_TOPIC, version)
        records = decode(
            job.records(TEMPERATURE_TOPIC),
            job.registry,
            TEMPERATURE_TOPIC,
            target_schema.fields,
        )
        json_text = when(col("reason") == "bad_magic", decode_utf8("record_value"))
        records = with_json_members(
            records, json_text, "id bigint, temperature int"
        ).withColumn(
            "source_format",
            when(isnull("record_value"), "tombstone")
            .when(is_decoded(), "avro")
            .when(all_not_null("members.id", "members.temperature"), "json"),
        )
        fields = {name: col("payload")[name] for name in target_schema.names}
        fields |= {
            name: coalesce(fields[name], col("members")[name])
            for name in ("id", "temperature")
        }
        reason = when(isnull("source_format"), col("reason"))
        converted = encode(
            records.withColumns({**fields, "reason": reason}),
            target_schema,
            "converted",
        )
        columns = [
            col("converted").alias(name) if name == "record_value" else name
            for name in RAW_COLUMNS
        ]
        topic = job.publish_checked(
            TEMPERATURE_TOPIC,
            tag_rejected(converted, [*columns, "source_format"], UNDECODED_COLUMNS),
        )
    return topic.read().select(*POSITION_COLUMNS, "source_format", value_hex())
