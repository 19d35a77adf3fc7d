"""Tests for supported schema types and schema evolution compatibility."""

import pytest

from furrow.formats.schemas import SchemaRegistry, Schema, SchemaError, parse_fields
from tests.support.plain_avro import build_record_schema

KIND_ENUM = {"type": "enum", "name": "Kind", "symbols": ["A", "B"]}
V1_FIELDS = {"id": "int", "note": ["null", "string"], "kind": KIND_ENUM}
REGISTRY = SchemaRegistry(
    [Schema(7, "t-value", 1, parse_fields(build_record_schema(**V1_FIELDS)))]
)


@pytest.mark.parametrize(
    "fields",
    [
        V1_FIELDS | {"humidity": ["null", "int"]},
        V1_FIELDS | {"id": "long"},
        {"id": "int"},
    ],
)
def test_backward_compatible_schema_gets_next_version(fields):
    proposed = REGISTRY.propose("t", build_record_schema(**fields))
    assert (proposed.id, proposed.version) == (8, 2)


@pytest.mark.parametrize(
    "change, problem",
    [
        ({"humidity": "int"}, "has no default"),
        ({"id": "string"}, "is a string but was"),
        ({"note": "string"}, "may be null"),
        ({"kind": KIND_ENUM | {"symbols": ["A"]}}, "lacks symbols"),
    ],
)
def test_backward_incompatible_schema_is_rejected(change, problem):
    with pytest.raises(SchemaError, match=problem):
        REGISTRY.propose("t", build_record_schema(**V1_FIELDS | change))


def test_registered_schema_keeps_its_id():
    assert REGISTRY.propose("t", build_record_schema(**V1_FIELDS)) == REGISTRY.schema(
        "t"
    )


def test_error_identifies_missing_subject_or_version():
    with pytest.raises(SchemaError, match="other-value"):
        REGISTRY.schema("other")
    with pytest.raises(SchemaError, match="no version 2"):
        REGISTRY.schema("t", 2)


@pytest.mark.parametrize(
    "declared", [["int", "string"], {"type": "array", "items": "int"}, "Other"]
)
def test_only_flat_records_are_supported(declared):
    with pytest.raises(SchemaError, match="supported"):
        parse_fields(build_record_schema(field=declared))
