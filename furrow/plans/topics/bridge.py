"""Copy records between Kafka and stored topics. Both jobs require Spark's Kafka connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from furrow.folders import Folder
from furrow.sinks.record_log import RecordLog
from furrow.sources.broker import from_broker, to_broker
from furrow.sources.tables import TOPIC_RECORDS, table_path
from furrow.streaming.job import Job, Settings


def broker_import(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    options: Mapping[str, str]
) -> DataFrame:
    """Append the subscribed topics to the input table `topic_records`. `options` are passed to the Kafka source."""
    with Job("broker_import", spark, data_dir, settings) as job:
        messages = (
            spark.readStream.format("kafka")
            .options(**options, includeHeaders=True)
            .load()
        )
        writer = from_broker(messages).writeStream.format("parquet")
        job.start("import", writer.option("path", table_path(data_dir, TOPIC_RECORDS)))
    return job.table(TOPIC_RECORDS)


def broker_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    folder: str,
    options: Mapping[str, str]
) -> DataFrame:
    """Export the topic stored in `folder`, relative to `data_dir`, to Kafka with at-least-once delivery.

    `options` are passed to the Kafka sink and must include the destination `topic`.
    """
    topic = RecordLog.open(Folder(spark, data_dir) / folder)
    with Job("broker_export", spark, data_dir, settings) as job:
        job.start(
            options["topic"],
            to_broker(topic.read_stream())
            .writeStream.format("kafka")
            .options(**options),
        )
    return to_broker(topic.read())
