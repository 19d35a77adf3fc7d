"""End-to-end sensor and sales flows, each a pipeline of independently resumable stages."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from furrow.functions.time import MINUTE
from furrow.plans.sales.export import KEY_BY_TRANSACTION, create_sales_poller
from furrow.plans.sales.loading import create_sales_table, start_loader
from furrow.plans.sales.summary import SUMMARY_TOPIC, start_summary
from furrow.plans.sales.table import SALES_TABLE
from furrow.plans.sensors.alerts import (
    ALERT_TOPIC,
    MAX_TEMPERATURE,
    MIN_HUMIDITY,
    build_alert_rules,
    start_alerter,
    start_document_writer,
)
from furrow.session import new_checkpoint_path
from furrow.sinks.record_log import RecordLog
from furrow.sinks.relational import RelationalTable
from furrow.sinks.tables import KeyedTable
from furrow.streaming.job import Job, Settings

OUTPUT_TOPICS = (ALERT_TOPIC, SALES_TABLE, SUMMARY_TOPIC)


def count_output_rows(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per output with its `output_name` and `row_count`."""
    row_count = count("*").alias("row_count")
    count_dfs = [
        df.agg(lit(name).alias("output_name"), row_count)
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def set_up_outputs(job: Job) -> RelationalTable:
    """Validate that the output topics have registered schemas, then create any missing topic or table."""
    for topic in OUTPUT_TOPICS:
        job.registry.schema(topic)
    for topic in OUTPUT_TOPICS:
        job.topic_folder(topic).create()
    return create_sales_table(job)


def start_sales_flow(
    job: Job, table: RelationalTable, window_seconds: float
) -> tuple[RecordLog, KeyedTable]:
    """Start the feed load, table export and summary stages, and return the sales and summary topics.

    The export uses `row_id` as its cursor because late-arriving feed records are inserted with an old
    `sold_at`. Prices stay as decimals so that the summary totals reconcile with the table.
    """
    job.pin(window_seconds=window_seconds)
    start_loader(job, table)
    exporter = create_sales_poller(
        job, table.read, cursor=["row_id"], transforms=KEY_BY_TRANSACTION
    )
    job.poll(exporter.poll)
    return exporter.topic, start_summary(
        job, exporter.topic.read_stream(), window_seconds
    )


def sales_feed_to_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
) -> DataFrame:
    """Run the sales flow end to end: feed, sales table, exported topic, then summary per category and window."""
    with Job("sales_feed_to_summary", spark, data_dir, settings) as job:
        _, summary = start_sales_flow(job, create_sales_table(job), window_seconds)
    return summary.read().drop("record_key")


def all_flows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
    window_seconds: float = MINUTE,
) -> DataFrame:
    """Set up and run the sensor and sales flows together, and return row counts per output."""
    with Job("all_flows", spark, data_dir, settings) as job:
        table = set_up_outputs(job)
        alerts = start_alerter(job, build_alert_rules(max_temperature, min_humidity))
        documents = start_document_writer(job, alerts)
        sales, summary = start_sales_flow(job, table, window_seconds)
    outputs = {
        "alert_topic": alerts,
        "alert_documents": documents,
        "sales_table": table,
        "sales_topic": sales,
        "sales_summary": summary,
    }
    return count_output_rows({name: output.read() for name, output in outputs.items()})


def all_jobs_launch(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
    window_seconds: float = MINUTE,
) -> DataFrame:
    """Run both flows with a restart, as in a deployment, and return row counts per output.

    All stages start concurrently and stop after their first batch, leaving records in flight between
    stages. They are then restarted with `settings`.
    """
    parameters = {
        "max_temperature": max_temperature,
        "min_humidity": min_humidity,
        "window_seconds": window_seconds,
    }
    settings = replace(
        settings, output_dir=settings.output_dir or new_checkpoint_path(spark)
    )
    all_flows(
        spark, data_dir, replace(settings, follow=True, run_seconds=0), **parameters
    )
    return all_flows(spark, data_dir, settings, **parameters)
