"""Jobs that compact, rekey, repartition and archive topics, or load them from text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    left,
    lit,
    now,
    regexp_replace,
    sha2,
    when,
)

from furrow.folders import Folder
from furrow.functions.text import (
    key_hex,
    split_once,
    total_bytes,
    encode_utf8,
    decode_utf8,
    value_hex,
)
from furrow.functions.time import utc_date
from furrow.operators.changelog import latest_changes
from furrow.operators.joins import filter_by_keys
from furrow.operators.partitioning import (
    partition_by_key,
    partition_round_robin,
    with_key_partition,
)
from furrow.operators.running import count
from furrow.session import cached
from furrow.sinks.quarantine import reject_all
from furrow.sinks.topics import to_topic_records
from furrow.sources.lines import read_lines
from furrow.sources.tables import POSITION_COLUMNS, SCHEMAS, TOPIC_RECORDS, table_path
from furrow.streaming.job import Job, Settings
from furrow.streaming.state import RunningState

CONSOLE_LINES = "console_lines"

_MAX_FOLDER_TOPIC_LENGTH = 80
_LINE_KEY = ["file_name", "line_no"]
_LOADED_LINE_SCHEMA = f"{SCHEMAS[TOPIC_RECORDS]}, file_name string, line_no bigint"


def topic_compact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    keep_tombstones: bool = True,
) -> DataFrame:
    """Write a compacted copy of all topics, keeping the latest record per key and partition at its original offset."""
    with Job("topic_compact", spark, data_dir, settings) as job:
        latest_records = latest_changes(
            job.table(TOPIC_RECORDS),
            ["record_key", "topic", "log_partition"],
            ["log_offset"],
        )
        if not keep_tombstones:
            latest_records = latest_records.filter(isnotnull("record_value"))
        compacted = job.save_table(TOPIC_RECORDS, latest_records)
    return compacted.select(
        "topic", *POSITION_COLUMNS, "record_ts", key_hex(), value_hex()
    )


def topic_rekey(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    key_field: str = "category",
    partitions: int = 3,
) -> DataFrame:
    """Rekey the sales by `key_field` and write them to a new topic, matching the default producer partitioner."""
    with Job("topic_rekey", spark, data_dir, settings) as job:
        sales = job.table("sales_transactions").withColumn(
            "record_key", col(key_field).cast("string")
        )
        partitioned = partition_by_key(sales, ["row_id"], partitions)
        topic = job.create_topic(
            f"sales-by-{key_field}", partitioned, ["new_partition"]
        )
    return topic.select(
        "row_id", "transaction_id", "record_key", "new_partition", "new_offset"
    )


def topic_round_robin(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    partitions: int = 3,
) -> DataFrame:
    """Write the sensor records to a new topic with round-robin partitioning, in timestamp order and ignoring keys."""
    with Job("topic_round_robin", spark, data_dir, settings) as job:
        partitioned = partition_round_robin(
            job.table("sensor_telemetry"), ["record_ts", *POSITION_COLUMNS], partitions
        )
        topic = job.create_topic(
            "sensor-telemetry-balanced", partitioned, ["new_partition"]
        )
    return topic.select(*POSITION_COLUMNS, "sensor_id", "new_partition", "new_offset")


def topic_archive(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Archive all topics byte for byte, partitioned by topic and UTC date, and return a summary of the archive."""
    # Sanitize topic names that a file system might reject, and append a hash to keep them unique.
    sanitized = left(
        regexp_replace("topic", r"[^\w.-]", "_"), lit(_MAX_FOLDER_TOPIC_LENGTH)
    )
    is_path_safe = (sanitized == col("topic")) & (sanitized != "")
    folder_name = when(is_path_safe, sanitized).otherwise(
        concat_ws("~", sanitized, sha2("topic", 256))
    )
    partition_columns = {
        "topic_name": folder_name,
        "record_date": utc_date("record_ts"),
    }
    with Job("topic_archive", spark, data_dir, settings) as job:
        path = f"{job.root}/archive"
        records = job.stream(TOPIC_RECORDS).withColumns(partition_columns)
        job.start(
            "archive",
            records.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_columns),
        )
    archive = spark.read.schema(records.schema).parquet(path)
    return archive.groupBy("topic", "record_date", "log_partition").agg(
        F.count("*").alias("records"),
        count_if(isnull("record_value")).alias("tombstones"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        total_bytes("record_value").alias("value_bytes"),
    )


def console_files_import(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), *, files: str
) -> DataFrame:
    """Append lines from the text files at `files` to the `console_lines` table, skipping files already imported."""
    with Job("console_files_import", spark, data_dir, settings) as job:
        Folder(spark, table_path(data_dir, CONSOLE_LINES)).create()
        imported_files = job.table(CONSOLE_LINES).select("file_name")
        job.add_input(
            CONSOLE_LINES,
            filter_by_keys(read_lines(spark, files), imported_files, "left_anti"),
        )
    return job.table(CONSOLE_LINES)


def console_lines_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    topic: str = "console",
    separator: str = ",",
    partitions: int = 3,
) -> DataFrame:
    """Append delimited key-value lines to a topic and report whether each line was accepted.

    Offsets are assigned by file name and line number, which preserves per-key ordering. Lines without the
    separator are quarantined.
    """
    key, value = split_once("line_text", separator)
    reject_reason = lit("no_separator")
    metadata_columns = {
        "log_partition": col("new_partition"),
        "log_offset": col("size") - 1,
        "record_ts": now(),
    }
    with Job("console_lines_load", spark, data_dir, settings) as job:
        lines = job.stream(CONSOLE_LINES)
        partition_sizes = RunningState(
            job.state_folder(f"{topic}-sizes"),
            ["new_partition"],
            _LINE_KEY,
            {"size": count()},
        )
        output_topic = job.topic(topic, _LOADED_LINE_SCHEMA)
        quarantine = job.quarantine(topic, reject_all(lines, reject_reason))

        def load_batch(batch: DataFrame, batch_id: int) -> None:
            records = batch.filter(key.isNotNull()).select(
                *_LINE_KEY,
                encode_utf8(key).alias("record_key"),
                encode_utf8(value).alias("record_value"),
            )
            with cached(with_key_partition(records, partitions)) as partitioned:
                output_topic.append(
                    to_topic_records(
                        partition_sizes.advance(partitioned, batch_id).withColumns(
                            metadata_columns
                        ),
                        topic,
                    ),
                    batch_id,
                )
            quarantine.append(
                reject_all(batch.filter(key.isNull()), reject_reason), batch_id
            )

        job.for_each_batch(topic, lines, load_batch)
    text_columns = [
        decode_utf8(name).alias(name) for name in ("record_key", "record_value")
    ]
    accepted = output_topic.read().select(
        *_LINE_KEY, lit(True).alias("accepted"), *text_columns
    )
    rejected = quarantine.read().select(*_LINE_KEY, lit(False).alias("accepted"))
    return accepted.unionByName(rejected, allowMissingColumns=True)
