"""Conversions between the schema of Spark's Kafka connector and the schema of stored topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from furrow.functions.text import encode_utf8
from furrow.operators.changelog import TOMBSTONE
from furrow.sinks.quarantine import REJECTION_COLUMN
from furrow.sources.tables import RAW_COLUMNS

_ENVELOPE_COLUMNS = {*RAW_COLUMNS, TOMBSTONE, REJECTION_COLUMN}


def from_broker(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows, read with `includeHeaders`, to the `topic_records` schema."""
    return messages.select(
        "topic",
        col("partition").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("record_ts"),
        col("timestampType").alias("ts_type"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("headers").cast("array<struct<header_key: string, header_value: binary>>"),
    )


def to_broker(records: DataFrame) -> DataFrame:
    """Convert a stored topic to Kafka sink rows, serializing typed columns as JSON and tombstones as null values.

    The partition is left unset so that the producer assigns it from the key.
    """
    if "record_value" in records.columns:
        value = encode_utf8("record_value")
    else:
        payload = struct(
            *[name for name in records.columns if name not in _ENVELOPE_COLUMNS]
        )
        value = encode_utf8(
            to_json(payload, {"ignoreNullFields": "false", "timeZone": "UTC"})
        )
    if TOMBSTONE in records.columns:
        value = when(~col(TOMBSTONE), value)
    columns = [encode_utf8("record_key").alias("key"), value.alias("value")]
    if "headers" in records.columns:
        columns.append(col("headers").cast("array<struct<key: string, value: binary>>"))
    return records.select(*columns)
