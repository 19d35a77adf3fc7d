"""Decode framed Avro values (magic byte 0, four-byte schema id, body) into typed columns."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    expr,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    shiftleft,
    shiftright,
    struct,
    substr,
    substring,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.formats import avro_bodies
from furrow.formats.avro_bodies import FieldReadSpec, decode_bodies
from furrow.formats.schemas import (
    FRAME_HEADER_BYTES,
    MAGIC,
    SUBJECT_SUFFIX,
    Field,
    SchemaRegistry,
    Schema,
    check_compatibility,
)
from furrow.functions.columns import ColumnOrName, as_column, quoted
from furrow.sources.tables import RAW_COLUMNS

cloudpickle.register_pickle_by_value(avro_bodies)

# Columns retained when an undecodable record is quarantined.
UNDECODED_COLUMNS = (*RAW_COLUMNS, "schema_id")


def is_framed(value: ColumnOrName = "record_value") -> Column:
    """Return whether a value starts with a frame header. Does not validate the schema id or the body."""
    return (length(value) >= FRAME_HEADER_BYTES) & (
        substring(value, 1, 1) == lit(MAGIC)
    )


def framed_schema_id(value: ColumnOrName = "record_value") -> Column:
    """Extract the signed schema id from the frame header, or null if the value is not framed."""
    unsigned_id = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long")
    return when(is_framed(value), shiftright(shiftleft(unsigned_id, 32), 32))


def _schema_matches_topic(writers: Sequence[Schema]) -> Column:
    """Return whether `schema_id` identifies a writer schema registered under the subject for the row's `topic`."""
    ids = lit([schema.id for schema in writers]).cast("array<bigint>")
    subjects = lit([schema.subject for schema in writers]).cast("array<string>")
    subject = try_element_at(map_from_arrays(ids, subjects), "schema_id")
    return subject.eqNullSafe(concat("topic", lit(SUBJECT_SUFFIX)))


def _schema_id_in(ids: Collection[int]) -> Column:
    return (
        expr(f"schema_id IN ({', '.join(f'{id_:d}L' for id_ in ids)})")
        if ids
        else lit(False)
    )


def is_decoded() -> Column:
    """Return whether a row from `unpack` or `decode` has a payload. False for tombstones and decoding failures."""
    return col("payload").isNotNull()


def unpack(
    records: DataFrame,
    registry: SchemaRegistry,
    writers: Sequence[Schema],
    names: Collection[str] = (),
) -> DataFrame:
    """Decode each value with its writer schema, selecting the fields in `names` for `writer_field_value`.

    Adds `schema_id`, `payload` (null unless the value is decodable) and `reason`, which is null for
    decodable values and tombstones, and otherwise bad_magic, short_frame, unknown_schema, wrong_subject
    or bad_body. Unselected fields are still validated.
    """
    value = col("record_value")
    matches_topic = _schema_matches_topic(writers)
    body = substr(value, lit(FRAME_HEADER_BYTES + 1))
    reason = (
        when(value.isNull() | is_decoded(), None)
        .when((length(value) > 0) & (substring(value, 1, 1) != lit(MAGIC)), "bad_magic")
        .when(length(value) < FRAME_HEADER_BYTES, "short_frame")
        .when(~_schema_id_in(registry.ids), "unknown_schema")
        .when(~matches_topic, "wrong_subject")
        .otherwise("bad_body")
    )
    return (
        records.withColumn("schema_id", framed_schema_id())
        .withColumn(
            "payload",
            _make_decoder_udf(writers, names)(
                when(matches_topic, col("schema_id")), body
            ),
        )
        .withColumn("reason", reason)
    )


def unpack_any(
    records: DataFrame,
    registry: SchemaRegistry,
    writers: Sequence[Schema],
    names: Collection[str],
) -> DataFrame:
    """Like `unpack`, with all supported schemas as `writers`. Flags other registered schemas as unsupported_schema."""
    is_unsupported = _schema_id_in(
        set(registry.ids) - {writer.id for writer in writers}
    )
    reason = when(is_unsupported, "unsupported_schema").otherwise(col("reason"))
    return unpack(records, registry, writers, names).withColumn("reason", reason)


def writer_field_value(
    writer_field: Field, payload: ColumnOrName = "payload"
) -> Column:
    """Return a field's value from `unpack`, or null if the row's writer schema has no field of that name and type."""
    return as_column(payload)[_slot_name(writer_field)]


def decode(
    records: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    reader: Sequence[Field] | None = None,
) -> DataFrame:
    """Decode one topic's records into `payload`, resolving every writer version to the reader schema.

    The reader defaults to the subject's latest schema, and is rejected before any record is read if it is
    incompatible with any writer. Fields missing from the writer get their default, and fields missing from the
    reader are dropped. Values keep their storage types; `typed_fields` applies the logical types. See also `unpack`.
    """
    writers = registry.versions(topic)
    reader = writers[-1].fields if reader is None else reader
    check_compatibility(reader, writers)
    unpacked_df = unpack(
        records.where(col("topic") == topic),
        registry,
        writers,
        {field.name for field in reader},
    )
    resolved_payload = struct(
        *[_resolve_field(field, writers).alias(field.name) for field in reader]
    )
    return unpacked_df.withColumn("payload", when(is_decoded(), resolved_payload))


def drop_raw_tombstones(records: DataFrame) -> DataFrame:
    """Filter out tombstones (raw records with a null value)."""
    return records.where(isnotnull("record_value"))


def typed_fields(reader: Sequence[Field]) -> list[Column]:
    """Return the `payload` fields as columns converted to their logical types."""
    return [
        field.present(col("payload")[field.name]).alias(field.name) for field in reader
    ]


def writer_version(writers: Sequence[Schema]) -> Column:
    """Look up the schema version for `schema_id`, or null if the id is not in `writers`."""
    ids = lit([writer.id for writer in writers]).cast("array<bigint>")
    versions = lit([writer.version for writer in writers]).cast("array<int>")
    return try_element_at(map_from_arrays(ids, versions), "schema_id")


def _slot_name(field: Field) -> str:
    return f"{field.name}_as_{field.type}"


def _build_read_spec(field: Field) -> FieldReadSpec:
    precision = field.precision if field.logical == "decimal" else None
    return FieldReadSpec(
        _slot_name(field), field.type, field.null_branch, field.symbols, precision
    )


def _resolve_field(reader_field: Field, writers: Sequence[Schema]) -> Column:
    writer_fields = {
        _slot_name(field): field
        for writer in writers
        if (field := writer.field(reader_field.name))
    }
    sources = [writer_field_value(field) for field in writer_fields.values()]
    ids_missing_field = [
        writer.id for writer in writers if writer.field(reader_field.name) is None
    ]
    if ids_missing_field:
        sources.append(
            when(col("schema_id").isin(ids_missing_field), reader_field.stored_default)
        )
    return coalesce(*[source.cast(reader_field.stored_type) for source in sources])


def _make_decoder_udf(writers: Sequence[Schema], names: Collection[str]):
    read_specs = {
        writer.id: list(map(_build_read_spec, writer.fields)) for writer in writers
    }
    slot_types = {
        _slot_name(field): field.stored_type
        for writer in writers
        for field in writer.fields
        if field.name in names
    }
    return_type = StructType.fromDDL(
        ", ".join(
            [
                "intact boolean",
                *(f"{quoted(slot)} {slot_types[slot]}" for slot in slot_types),
            ]
        )
    )
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def read_avro_bodies(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return decode_bodies(schema_ids, bodies, read_specs, arrow_schema)

    # Mark the UDF nondeterministic so Catalyst does not inline it into filters and decode every value twice.
    return read_avro_bodies.asNondeterministic()
