"""Jobs that read raw topics from the earliest, committed or latest offsets."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    length,
    lit,
    unix_millis,
    when,
)

from furrow.formats.avro_decode import is_framed
from furrow.functions.text import lower_hex, decode_utf8
from furrow.operators.offsets import (
    PARTITION,
    StartOffsets,
    get_latest_commits,
    get_end_offsets,
)
from furrow.sinks.record_log import RecordLog
from furrow.sources.tables import POSITION_COLUMNS, TOPIC_RECORDS, read_table
from furrow.streaming.job import Job, Settings

_START_OFFSETS_SCHEMA = "topic string, log_partition int, start_offset bigint"


def format_records(records: DataFrame) -> DataFrame:
    """Format raw records with their partition, offset, and key and value as text, using hex for non-text values."""
    value = col("record_value")
    text = decode_utf8("record_value")
    value_format = (
        when(value.isNull(), "tombstone")
        .when(is_framed(), "framed")
        .when(text.isNotNull(), "text")
        .otherwise("binary")
    )
    return records.withColumn("value_format", value_format).select(
        "topic",
        *POSITION_COLUMNS,
        unix_millis("record_ts").alias("record_ms"),
        decode_utf8("record_key").alias("key_text"),
        "value_format",
        when(col("value_format") == "text", text)
        .otherwise(lower_hex(value))
        .alias("value_text"),
        length(value).alias("value_bytes"),
        coalesce(array_size("headers"), lit(0)).alias("header_count"),
    )


def topic_scan(
    spark: SparkSession, data_dir: str, *, topic: str | None = None
) -> DataFrame:
    """Scan one or all topics without a schema, returning each record's position, timestamp, key and readable value."""
    return format_records(
        _filter_by_topic(read_table(spark, data_dir, TOPIC_RECORDS), topic)
    )


def topic_seek(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "dashboard",
    start: str | Mapping[str, Mapping[int | str, int]] = "committed",
) -> DataFrame:
    """Return the records that a consumer would read next.

    `start` is "committed" (the offsets of `group`), "earliest", or offsets by topic and partition. A
    partition without an offset is read from its first record.
    """
    if start == "committed":
        commits = read_table(spark, data_dir, "consumer_offsets").filter(
            col("consumer_group") == group
        )
        start_offsets = get_latest_commits(commits).select(
            *PARTITION, col("next_offset").alias("start_offset")
        )
    elif start == "earliest" or isinstance(start, Mapping):
        offset_map = {} if start == "earliest" else start
        rows = [
            (topic, int(partition), offset)
            for topic in offset_map
            for partition, offset in offset_map[topic].items()
        ]
        start_offsets = spark.createDataFrame(rows, _START_OFFSETS_SCHEMA)
    else:
        raise ValueError(
            f"start must be 'committed', 'earliest' or offsets by topic and partition, not {start!r}"
        )
    unread_records = StartOffsets(start_offsets).unread(
        read_table(spark, data_dir, TOPIC_RECORDS)
    )
    return unread_records.select(
        "topic", *POSITION_COLUMNS, "record_ts", "start_offset"
    )


def start_tail(
    job: Job,
    stored_records: DataFrame,
    stream: DataFrame,
    deliver: Callable[[DataFrame], object] | None = None,
) -> RecordLog:
    """Start a stage that forwards records from `stream` that are past the end offsets of `stored_records`.

    The end offsets are persisted on the first run, so a restart also delivers records that arrived between runs.
    """
    end_offsets_log = RecordLog(
        job.state_folder("start_offsets"), _START_OFFSETS_SCHEMA
    )
    end_offsets_log.append(get_end_offsets(stored_records), 0)
    start_offsets = StartOffsets(end_offsets_log.read())
    output_topic = job.topic("tail", format_records(stream).schema)

    def forward_batch(batch: DataFrame, batch_id: int) -> None:
        new_records = start_offsets.unread(batch).filter(
            ~col("log_offset").eqNullSafe(col("start_offset"))
        )
        output_topic.append(format_records(new_records), batch_id)
        if deliver:
            deliver(output_topic.read_batch(batch_id))

    job.for_each_batch("tail", stream.filter(start_offsets.scan_filter), forward_batch)
    return output_topic


def topic_tail(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    topic: str | None = None,
    deliver: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Tail one or all topics from their latest offsets, passing only new records to the `deliver` callback.

    Run with `Settings(follow=True, run_seconds=...)`. Returns all delivered records.
    """
    with Job("topic_tail", spark, data_dir, settings) as job:
        stored_records = _filter_by_topic(job.table(TOPIC_RECORDS), topic)
        stream = _filter_by_topic(job.stream(TOPIC_RECORDS), topic)
        output_topic = start_tail(job, stored_records, stream, deliver)
    return output_topic.read()


def _filter_by_topic(records: DataFrame, topic: str | None) -> DataFrame:
    return records if topic is None else records.filter(col("topic") == topic)
