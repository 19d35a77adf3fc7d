"""Flat Avro record schemas, their Spark type mappings, and reader/writer compatibility checks."""

import json
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from furrow.functions.decimals import from_twos_complement
from furrow.functions.time import from_epoch_millis, local_from_epoch_millis

# Spark storage type for each Avro type, before any logical type is applied.
STORED_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
    "enum": "string",
}

# Writer-to-reader type promotions allowed by the Avro specification.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}

# A framed value starts with this magic byte, followed by the four-byte writer schema id.
MAGIC = b"\x00"
FRAME_HEADER_BYTES = 5

SUBJECT_SUFFIX = "-value"

# Maximum precision of Spark's DecimalType.
_MAX_DECIMAL_DIGITS = 38


class SchemaError(ValueError):
    """Raised when a schema is missing, unsupported, or incompatible with the records it must read."""


@dataclass(frozen=True)
class Field:
    """An Avro record field. For nullable fields, `null_branch` is the index of null in the union."""

    name: str
    type: str
    null_branch: int | None = None
    logical: str | None = None
    symbols: tuple[str, ...] = ()
    precision: int = 0
    scale: int = 0
    has_default: bool = False
    default: Any = None

    @classmethod
    def parse(cls, entry: dict[str, Any]) -> "Field":
        """Parse one entry of a schema's `fields` array."""
        name = entry["name"]
        declared_type = entry["type"]
        null_branch = None
        if isinstance(declared_type, list):
            if len(declared_type) != 2 or "null" not in declared_type:
                raise SchemaError(
                    f"field {name!r}: the only supported union is null with one other type"
                )
            null_branch = declared_type.index("null")
            declared_type = declared_type[1 - null_branch]
        type_spec = (
            declared_type
            if isinstance(declared_type, dict)
            else {"type": declared_type}
        )
        if (
            str(type_spec["type"]) not in STORED_TYPES
            or type_spec.get("precision", 0) > _MAX_DECIMAL_DIGITS
        ):
            raise SchemaError(f"field {name!r}: unsupported type {declared_type!r}")
        return cls(
            name=name,
            type=type_spec["type"],
            null_branch=null_branch,
            logical=type_spec.get("logicalType"),
            symbols=tuple(type_spec.get("symbols", ())),
            precision=type_spec.get("precision", 0),
            scale=type_spec.get("scale", 0),
            has_default="default" in entry,
            default=entry.get("default"),
        )

    @property
    def nullable(self) -> bool:
        return self.null_branch is not None

    @property
    def stored_type(self) -> str:
        return STORED_TYPES[self.type]

    @property
    def stored_default(self) -> Column:
        """The default value in its storage type. Avro declares bytes defaults as strings, one character per byte."""
        is_bytes = self.type == "bytes" and self.default is not None
        return lit(self.default.encode("latin-1") if is_bytes else self.default).cast(
            self.stored_type
        )

    def takes_type_of(self, writer_field: "Field") -> bool:
        """Return whether the writer's type equals or promotes to this one, ignoring nullability and enum symbols."""
        return self.type == writer_field.type or self.type in PROMOTIONS.get(
            writer_field.type, ()
        )

    def present(self, stored_value: Column) -> Column:
        """Convert a stored value to its logical type. Timestamps outside the years 1 to 9999 become null."""
        if self.logical == "timestamp-millis":
            return from_epoch_millis(stored_value)
        if self.logical == "local-timestamp-millis":
            return local_from_epoch_millis(stored_value)
        if self.logical == "decimal":
            return from_twos_complement(stored_value, self.precision, self.scale)
        return stored_value


@dataclass(frozen=True)
class Schema:
    """One registered version of a subject."""

    id: int
    subject: str
    version: int
    fields: tuple[Field, ...]

    def field(self, name: str) -> Field | None:
        """Return the field with the given name, or None if this version does not have it."""
        return next((field for field in self.fields if field.name == name), None)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]


def parse_fields(schema_json: str) -> tuple[Field, ...]:
    """Parse the fields of a flat record schema. Raises `SchemaError` for any other schema."""
    try:
        schema = json.loads(schema_json)
    except json.JSONDecodeError as error:
        raise SchemaError(f"only Avro schemas are supported: {error}") from error
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise SchemaError("only record schemas are supported")
    return tuple(Field.parse(entry) for entry in schema["fields"])


def check_compatibility(reader: Sequence[Field], writers: Iterable[Schema]) -> None:
    """Raise `SchemaError` unless the reader is compatible with every writer schema. Fields are matched by name."""
    errors = [
        f"{reader_field.name!r} {error} in version {writer.version} of {writer.subject}"
        for writer in writers
        for reader_field in reader
        if (
            error := _find_incompatibility(
                reader_field, writer.field(reader_field.name)
            )
        )
    ]
    if errors:
        raise SchemaError("incompatible reader schema: " + "; ".join(errors))


def _find_incompatibility(
    reader_field: Field, writer_field: Field | None
) -> str | None:
    if writer_field is None:
        return None if reader_field.has_default else "has no default and is missing"
    if not reader_field.takes_type_of(writer_field):
        return f"is a {reader_field.type} but was a {writer_field.type}"
    if writer_field.nullable and not reader_field.nullable:
        return "is required but may be null"
    if not set(writer_field.symbols) <= set(reader_field.symbols):
        return "lacks symbols that exist"
    return None


def subject_for_topic(topic: str) -> str:
    """Return the registry subject for a topic's value schemas."""
    return topic + SUBJECT_SUFFIX


class SchemaRegistry:
    """Registered schemas, kept on the driver because they determine the query plan's columns."""

    def __init__(self, schemas: Iterable[Schema]):
        self._schemas = list(schemas)

    @cached_property
    def ids(self) -> list[int]:
        """The schema ids across all subjects."""
        return [schema.id for schema in self._schemas]

    def of_subject(self, subject: str) -> list[Schema]:
        """Return a subject's versions, oldest first, or an empty list if the subject is unknown."""
        versions = [schema for schema in self._schemas if schema.subject == subject]
        return sorted(versions, key=lambda schema: (schema.version, schema.id))

    def supported(self) -> list[Schema]:
        """Return the schemas of all subjects, excluding any that are not flat records."""
        return self._schemas

    def versions(self, topic: str) -> list[Schema]:
        """Return every version of the topic's subject, oldest first."""
        versions = self.of_subject(subject_for_topic(topic))
        if not versions:
            raise SchemaError(
                f"no schema is registered under subject {subject_for_topic(topic)!r}"
            )
        return versions

    def schema(self, topic: str, version: int | None = None) -> Schema:
        """Return the given version of the topic's subject, defaulting to the latest."""
        matches = [
            schema
            for schema in self.versions(topic)
            if version in (None, schema.version)
        ]
        if not matches:
            raise SchemaError(
                f"subject {subject_for_topic(topic)!r} has no version {version}"
            )
        return matches[-1]

    def propose(self, topic: str, schema_json: str) -> Schema:
        """Dry-run a schema registration, returning an existing version with the same fields or the next version.

        A new version must be backward compatible with all earlier versions.
        """
        fields = parse_fields(schema_json)
        versions = self.of_subject(subject_for_topic(topic))
        if matches := [schema for schema in versions if schema.fields == fields]:
            return matches[-1]
        check_compatibility(fields, versions)
        next_id = max(self.ids, default=0) + 1
        return Schema(
            next_id,
            subject_for_topic(topic),
            versions[-1].version + 1 if versions else 1,
            fields,
        )


class TableSchemaRegistry(SchemaRegistry):
    """A schema registry backed by a table of `schema_id`, `subject`, `schema_version` and `schema_json`.

    Each subject is loaded lazily on first access, so the size and content of other subjects do not affect it.
    """

    def __init__(self, entries: DataFrame):
        super().__init__([])
        self._entries = entries
        self._read_subjects: set[str] = set()

    @cached_property
    def ids(self) -> list[int]:
        return [row.schema_id for row in self._entries.select("schema_id").collect()]

    def of_subject(self, subject: str) -> list[Schema]:
        if subject not in self._read_subjects:
            self._schemas += list(
                map(
                    _parse_entry,
                    self._entries.filter(col("subject") == subject).collect(),
                )
            )
            self._read_subjects.add(subject)
        return super().of_subject(subject)

    def supported(self) -> list[Schema]:
        schemas = []
        for entry in self._entries.collect():
            with suppress(SchemaError):
                schemas.append(_parse_entry(entry))
        return schemas


def _parse_entry(entry: Row) -> Schema:
    return Schema(
        entry.schema_id,
        entry.subject,
        entry.schema_version,
        parse_fields(entry.schema_json),
    )
