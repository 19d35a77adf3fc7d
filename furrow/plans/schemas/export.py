"""Export any encoded topic to a relational table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from furrow.formats.avro_decode import UNDECODED_COLUMNS, decode, drop_raw_tombstones
from furrow.formats.schemas import Field
from furrow.functions.columns import any_of
from furrow.functions.time import local_from_epoch_millis
from furrow.sinks.quarantine import filter_accepted, tag_rejected
from furrow.sinks.relational import Constraints, RelationalTable
from furrow.streaming.job import Job, Settings

# Earliest year that the datetime types of common databases are guaranteed to support.
_FIRST_DATABASE_YEAR = 1000


def start_table_export(
    job: Job, topic: str, version: int | None = None, table_pattern: str = "{topic}"
) -> RelationalTable:
    """Start a stage that appends a topic's records to a table, using the given schema version (default: latest).

    Timestamps are stored in UTC without a time zone. Records that cannot be decoded or have a timestamp
    outside the table's supported range are quarantined.
    """
    fields = job.registry.schema(topic, version).fields
    columns = {field.name: _to_table_column(field) for field in fields}
    is_out_of_range = any_of(
        col("payload")[name].isNotNull() & value.isNull()
        for name, value in columns.items()
    )
    records = decode(
        drop_raw_tombstones(job.records(topic)), job.registry, topic, fields
    )
    records = records.withColumn(
        "reason", coalesce("reason", when(is_out_of_range, "value_out_of_range"))
    )
    rows = tag_rejected(
        records,
        [value.alias(name) for name, value in columns.items()],
        UNDECODED_COLUMNS,
    )

    table_name = table_pattern.format(topic=topic)
    table = job.relational_table(table_name)
    quarantine = job.quarantine(table_name, rows)
    table.ensure(
        filter_accepted(rows).schema,
        Constraints(required=[field.name for field in fields if not field.nullable]),
    )
    job.for_each_batch(
        table_name,
        rows,
        lambda batch, batch_id: table.load_checked(batch, batch_id, quarantine),
    )
    return table


def topic_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    topic: str,
    version: int | None = None,
    table_pattern: str = "{topic}",
) -> DataFrame:
    """Export an encoded topic to a relational table, creating or evolving the table to match the topic's schema."""
    with Job("topic_export", spark, data_dir, settings) as job:
        table = start_table_export(job, topic, version, table_pattern)
    return table.read()


def _to_table_column(field: Field) -> Column:
    raw_value = col("payload")[field.name]
    if field.logical in ("timestamp-millis", "local-timestamp-millis"):
        return local_from_epoch_millis(raw_value, _FIRST_DATABASE_YEAR)
    return field.present(raw_value)
