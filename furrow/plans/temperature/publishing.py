"""Jobs that write typed readings to JSON and Avro topics and to a relational table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from furrow.formats.avro_decode import framed_schema_id
from furrow.formats.avro_encode import encode_by_writer
from furrow.formats.json_values import json_of_numbers
from furrow.functions.columns import all_not_null
from furrow.functions.text import (
    header_text,
    make_headers,
    encode_utf8,
    decode_utf8,
    value_hex,
)
from furrow.operators.changelog import TOMBSTONE, drop_tombstones
from furrow.plans.temperature.readings import TEMPERATURE_TELEMETRY, TEMPERATURE_TOPIC
from furrow.sinks.quarantine import tag_rejected
from furrow.sinks.topics import to_topic_records
from furrow.sources.tables import POSITION_COLUMNS
from furrow.streaming.job import Job, Settings

# Fields that producers populate in each schema version.
FIELDS_BY_VERSION = {
    1: ("device_id", "temperature"),
    2: ("device_id", "temperature", "humidity"),
    3: ("device_id", "temperature", "humidity", "read_at"),
}


def temperature_json_publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    client: str = "java"
) -> DataFrame:
    """Publish the readings as JSON, keyed by device ID, with a header that identifies the producer client."""
    has_value = ~col(TOMBSTONE) & all_not_null("device_id", "temperature")
    record_columns = [
        *POSITION_COLUMNS,
        "record_ts",
        encode_utf8("device_id").alias("record_key"),
        encode_utf8(
            json_of_numbers({"id": "device_id", "temperature": "temperature"})
        ).alias("record_value"),
        make_headers({"client": client}).alias("headers"),
    ]
    with Job("temperature_json_publish", spark, data_dir, settings) as job:
        readings = job.stream(TEMPERATURE_TELEMETRY)
        validated = readings.withColumn("reason", when(~has_value, "no_value"))
        records = to_topic_records(
            tag_rejected(validated, record_columns, readings.columns), TEMPERATURE_TOPIC
        )
        topic = job.publish_checked(TEMPERATURE_TOPIC, records)
    return topic.read().select(
        *POSITION_COLUMNS,
        decode_utf8("record_key").alias("record_key"),
        decode_utf8("record_value").alias("record_value"),
        header_text("headers", "client").alias("client"),
    )


def temperature_avro_publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    register: str | None = None
) -> DataFrame:
    """Publish the readings as framed Avro, encoding each with its registered writer schema version.

    Tombstones are preserved. Readings with an unregistered version or a missing required field are
    quarantined. No schema is registered unless `register` provides a schema definition to add first.
    """
    is_valid = col(TOMBSTONE) | col("record_value").isNotNull()
    with Job("temperature_avro_publish", spark, data_dir, settings) as job:
        if register:
            job.register_schema(TEMPERATURE_TOPIC, register)
        schemas = job.registry.versions(TEMPERATURE_TOPIC)
        writer_conditions = {
            schema: ~col(TOMBSTONE) & (col("schema_version") == schema.version)
            for schema in schemas
        }
        readings = job.stream(TEMPERATURE_TELEMETRY)
        is_registered = col("schema_version").isin(
            [schema.version for schema in schemas]
        )
        reason = (
            when(is_valid, None)
            .when(is_registered, "missing_field")
            .otherwise("unregistered_version")
        )
        validated = encode_by_writer(
            readings.withColumn("id", col("device_id")), writer_conditions
        ).withColumn("reason", reason)
        record_columns = [
            *POSITION_COLUMNS,
            "record_ts",
            encode_utf8("record_key").alias("record_key"),
            "record_value",
        ]
        records = to_topic_records(
            tag_rejected(validated, record_columns, readings.columns), TEMPERATURE_TOPIC
        )
        topic = job.publish_checked(TEMPERATURE_TOPIC, records)
    key_text = decode_utf8("record_key").alias("record_key")
    return topic.read().select(
        *POSITION_COLUMNS, key_text, framed_schema_id().alias("schema_id"), value_hex()
    )


def table_auto_evolve(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Load the readings into one table by writer schema version, evolving the table schema to add new columns."""
    with Job("table_auto_evolve", spark, data_dir, settings) as job:
        table = job.relational_table("temperature_readings")

        def load_by_version(batch: DataFrame, batch_id: int) -> None:
            for index, (version, fields) in enumerate(FIELDS_BY_VERSION.items()):
                version_readings = batch.filter(
                    col("schema_version") == version
                ).select(*POSITION_COLUMNS, *fields)
                table.load(
                    version_readings, load_id=batch_id * len(FIELDS_BY_VERSION) + index
                )

        job.for_each_batch(
            "load", drop_tombstones(job.stream(TEMPERATURE_TELEMETRY)), load_by_version
        )
    return table.read()
