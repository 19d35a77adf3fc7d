"""Generic connectors: database tables to topics, and encoded topics to document collections."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split

from furrow.formats.documents import explode_document_fields
from furrow.operators.transforms import TransformChain, apply_transforms
from furrow.plans.platform.flows import count_output_rows
from furrow.sinks.record_log import to_nullable_schema, empty_dataframe
from furrow.sources.tables import TOPIC_RECORDS
from furrow.streaming.documents import TopicCollections
from furrow.streaming.job import Job, Settings
from furrow.streaming.polling import TablePoller


def database_import(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    tables: Sequence[str],
    cursor: Sequence[str],
    transforms: TransformChain = (),
    topic_prefix: str = "",
) -> DataFrame:
    """Poll each table from the `Settings.jdbc` database into its own topic, and return row counts per topic.

    See `TablePoller` for `cursor` and `apply_transforms` for `transforms`.
    """
    if not settings.jdbc:
        raise ValueError("name the database to import from in Settings.jdbc")
    transform = partial(apply_transforms, chain=transforms)
    topics = {}
    with Job("database_import", spark, data_dir, settings) as job:
        for name in tables:
            table = job.relational_table(name)
            topic = topics[topic_prefix + name] = job.topic(
                topic_prefix + name, transform(table.read()).schema
            )
            job.poll(TablePoller(table.read, cursor, topic, transform).poll)
    return count_output_rows({name: topic.read() for name, topic in topics.items()})


def topic_documents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    collections: Mapping[str, str] | None = None,
) -> DataFrame:
    """Store each decodable topic record as a document using its writer schema, and return one row per field.

    `collections` maps topics to collection names. By default, every topic that has records or a configured
    producer is written to a collection of the same name. See `explode_document_fields` for the output columns.
    """
    with Job("topic_documents", spark, data_dir, settings) as job:
        if collections is None:
            stored_topics = [
                row.topic
                for row in job.table(TOPIC_RECORDS).select("topic").distinct().collect()
            ]
            collections = {
                topic: topic for topic in [*stored_topics, *settings.producers]
            }
        else:
            job.pin(collections=dict(collections))
        sink = TopicCollections(job, collections)
    sink.check_counts()
    topic_dfs = [
        sink.read(topic).withColumn("topic", lit(topic)) for topic in collections
    ]
    documents_df = reduce(
        DataFrame.union,
        topic_dfs,
        empty_dataframe(spark, to_nullable_schema("value string, topic string")),
    )
    doc_id_parts = split("doc_id", ":")
    return explode_document_fields(documents_df, "value").select(
        "topic",
        doc_id_parts[0].cast("int").alias("log_partition"),
        doc_id_parts[1].cast("long").alias("log_offset"),
        *(
            "field_name",
            "doc_id",
            "value_kind",
            "text_value",
            "whole_value",
            "real_value",
        ),
    )
