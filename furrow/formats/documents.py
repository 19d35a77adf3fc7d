"""Convert decoded Avro records to Extended JSON, the format that document stores import and export.

Plain JSON cannot represent timestamps or NaN, or distinguish 1 from 1.0, so such values are wrapped in an object
whose key identifies their type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    schema_of_variant,
    struct,
    to_json,
    variant_get,
    when,
)

from furrow.formats.avro_decode import writer_field_value
from furrow.formats.schemas import Field, Schema
from furrow.functions.columns import ColumnOrName

# Extended JSON keys.
_ID_FIELD = "_id"
_DATE = "$date"
_LONG = "$numberLong"
_DOUBLE = "$numberDouble"
_DECIMAL = "$numberDecimal"

_TIME_TYPES = ("timestamp-millis", "local-timestamp-millis")


def to_json_document(doc_id: Column, writers: Sequence[Schema]) -> Column:
    """Serialise an unpacked record as a JSON document with `_id` and exactly the fields of its writer schema."""
    json_exprs = []
    for writer in writers:
        document = struct(
            doc_id.alias(_ID_FIELD),
            *[_json_field_value(field).alias(field.name) for field in writer.fields],
        )
        json_exprs.append(
            when(
                col("schema_id") == writer.id,
                to_json(document, {"ignoreNullFields": "false"}),
            )
        )
    return coalesce(*json_exprs, lit(None).cast("string"))


def explode_document_fields(documents: DataFrame, json_col: ColumnOrName) -> DataFrame:
    """Explode each document into one row per field, adding `doc_id`, `field_name`, `value_kind` and the value.

    `value_kind` is null, text (in `text_value`), whole or time (in `whole_value`, times as epoch milliseconds), real
    (in `real_value`), or other (as JSON in `text_value`).
    """
    parsed_df = documents.withColumn(
        "_members", explode(array(from_json(json_col, "map<string, variant>")))
    )
    entries_df = parsed_df.withColumn(
        "doc_id", col("_members")[_ID_FIELD].cast("string")
    )
    entries_df = entries_df.select(
        *documents.columns, "doc_id", explode("_members").alias("field_name", "_value")
    )
    value = col("_value")
    variant_schema = col("_found")
    value_kind = (
        when(value.isNull() | (variant_schema == "VOID"), "null")
        .when(variant_schema == "STRING", "text")
        .when(variant_schema == "BIGINT", "whole")
        .when(variant_schema.contains(_DATE), "time")
        .when(variant_schema.contains(_DOUBLE), "real")
        .otherwise("other")
    )
    epoch_millis = variant_get(value, f"$['{_DATE}']['{_LONG}']", "long")
    value_columns = {
        "text_value": when(
            col("value_kind").isin("text", "other"), value.cast("string")
        ),
        "whole_value": when(col("value_kind") == "whole", value.cast("long")).otherwise(
            epoch_millis
        ),
        "real_value": variant_get(value, f"$['{_DOUBLE}']", "double"),
    }
    fields_df = entries_df.filter(col("field_name") != _ID_FIELD).withColumn(
        "_found", schema_of_variant(value)
    )
    return (
        fields_df.withColumn("value_kind", value_kind)
        .withColumns(value_columns)
        .drop("_value", "_found")
    )


def _json_field_value(field: Field) -> Column:
    value = writer_field_value(field)
    if field.logical in _TIME_TYPES:
        return _wrap_in_struct(_DATE, _wrap_in_struct(_LONG, value.cast("string")))
    if field.logical == "decimal":
        return _wrap_in_struct(_DECIMAL, field.present(value).cast("string"))
    if field.type in ("float", "double"):
        return _wrap_in_struct(_DOUBLE, value.cast("double").cast("string"))
    return value


def _wrap_in_struct(name: str, value: Column) -> Column:
    return when(value.isNotNull(), struct(value.alias(name)))
