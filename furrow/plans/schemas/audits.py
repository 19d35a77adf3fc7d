"""Audits of stored records that check whether a schema can be changed or retired."""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from furrow.formats.avro_decode import (
    framed_schema_id,
    is_decoded,
    unpack,
    writer_field_value,
)
from furrow.formats.schemas import (
    SUBJECT_SUFFIX,
    Field,
    SchemaRegistry,
    Schema,
    TableSchemaRegistry,
)
from furrow.functions.time import utc_date
from furrow.operators.joins import lookup_join
from furrow.sources.tables import TOPIC_RECORDS, read_table, read_registry_entries

# Proposed reader schema fields by topic, as Avro field definitions.
PROPOSED_FIELDS = {
    "temperature-telemetry": [
        {"name": "humidity", "type": "int"},
        {"name": "temperature", "type": "long"},
    ],
    "users": [
        {"name": "registertime", "type": "int"},
        {
            "name": "gender",
            "type": {"type": "enum", "symbols": ["MALE", "FEMALE", "OTHER"]},
        },
    ],
    "sales_transactions": [{"name": "price", "type": "double"}],
}

_INCOMPATIBILITY_REASONS = (
    "missing_field",
    "null_value",
    "wrong_type",
    "unknown_symbol",
)


def contract_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    proposals: Mapping[str, Sequence[dict[str, Any]]] = PROPOSED_FIELDS,
) -> DataFrame:
    """Count the stored records that are incompatible with each proposed reader field, by reason."""
    registry = TableSchemaRegistry(read_registry_entries(spark, data_dir))
    proposed_fields = [
        (topic, Field.parse(field))
        for topic, fields in proposals.items()
        for field in fields
    ]
    return audit_fields(
        read_table(spark, data_dir, TOPIC_RECORDS), registry, proposed_fields
    )


def audit_fields(
    records: DataFrame,
    registry: SchemaRegistry,
    proposed_fields: Sequence[tuple[str, Field]],
) -> DataFrame:
    """Return compatibility counts per topic and proposed field, computed in one pass over the decodable records."""
    writer_schemas = {topic: registry.versions(topic) for topic, _ in proposed_fields}
    field_names = {field.name for _, field in proposed_fields}
    unpacked = unpack(
        records.filter(col("topic").isin(*writer_schemas)),
        registry,
        list(chain(*writer_schemas.values())),
        field_names,
    )
    reason_columns = {
        f"obstacle_{i}": _incompatibility_reason(field, writer_schemas[topic])
        for i, (topic, field) in enumerate(proposed_fields)
    }
    field_stats = [
        struct(
            lit(topic).alias("topic"),
            lit(field.name).alias("field_name"),
            count_if(col("topic") == topic).alias("records"),
            *[
                count_if(col(column) == reason).alias(reason)
                for reason in _INCOMPATIBILITY_REASONS
            ],
            (count(column) == 0).alias("readable"),
        )
        for (topic, field), column in zip(proposed_fields, reason_columns)
    ]
    return (
        unpacked.filter(is_decoded())
        .withColumns(reason_columns)
        .agg(inline(array(*field_stats)))
    )


def schema_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily producer usage of each schema version, to show when an old version can be retired.

    Reads only the wire-format header of each value, so no payloads are decoded.
    """
    entries = read_registry_entries(spark, data_dir).drop("schema_json")
    is_latest = col("schema_version") == F.max("schema_version").over(
        Window.partitionBy("subject")
    )
    records = read_table(spark, data_dir, TOPIC_RECORDS).withColumns(
        {
            "schema_id": framed_schema_id(),
            "subject": concat("topic", lit(SUBJECT_SUFFIX)),
        }
    )
    daily = (
        lookup_join(
            records,
            entries.withColumn("is_latest", is_latest),
            ["schema_id", "subject"],
            "inner",
            entries,
        )
        .groupBy(
            "topic",
            utc_date("record_ts").alias("record_date"),
            "schema_version",
            "is_latest",
        )
        .agg(
            count("*").alias("records"),
            count_distinct("record_key").alias("distinct_keys"),
        )
    )
    share = col("records") / F.sum("records").over(
        Window.partitionBy("topic", "record_date")
    )
    return daily.select(
        "topic",
        "record_date",
        "schema_version",
        "records",
        share.alias("day_share"),
        "is_latest",
        "distinct_keys",
    )


def _incompatibility_reason(
    reader_field: Field, writer_schemas: Sequence[Schema]
) -> Column:
    return coalesce(
        *[
            when(
                col("schema_id") == schema.id,
                _incompatibility_for_writer(reader_field, schema),
            )
            for schema in writer_schemas
        ]
    )


def _incompatibility_for_writer(reader_field: Field, writer_schema: Schema) -> Column:
    writer_field = writer_schema.field(reader_field.name)
    if writer_field is None:
        return lit(None if reader_field.has_default else "missing_field").cast("string")
    value = writer_field_value(writer_field)
    reason = when(value.isNull(), None if reader_field.nullable else "null_value")
    if reader_field.type == "enum" and writer_field.stored_type == "string":
        return reason.when(~value.isin(*reader_field.symbols), "unknown_symbol")
    return reason.otherwise(
        None if reader_field.takes_type_of(writer_field) else "wrong_type"
    ).cast("string")
