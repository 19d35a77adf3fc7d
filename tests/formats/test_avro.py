"""Tests that framed Avro encoding and decoding match the specification byte for byte across schema versions."""

import json
import math
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from furrow.formats.avro_bodies import FieldReadSpec, decode_bodies
from furrow.formats.avro_decode import decode, typed_fields
from furrow.formats.avro_encode import encode
from furrow.formats.schemas import SchemaRegistry, Schema, parse_fields
from tests.support.plain_avro import frame, decode_avro_body, build_record_schema

COLOUR_ENUM = {"type": "enum", "name": "Colour", "symbols": ["RED", "GREEN"]}
DECIMAL_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 18, "scale": 2}
BOUNDARY_INTEGERS = [
    sign * 2**bits + delta
    for bits in range(64)
    for sign in (1, -1)
    for delta in (-1, 0)
]


def make_schema(schema_json: str, version: int = 1) -> Schema:
    return Schema(version, "t-value", version, parse_fields(schema_json))


def decode_records(encoded_df, *schemas):
    records_df = encoded_df.withColumn("topic", lit("t"))
    return decode(records_df, SchemaRegistry(schemas), "t").select(
        typed_fields(schemas[-1].fields)
    )


def random_floats(struct_format: str) -> list[float]:
    rng = random.Random(9)
    numbers = [
        struct.unpack(struct_format, rng.randbytes(struct.calcsize(struct_format)))[0]
        for _ in range(500)
    ]
    return [0.0, -0.0, math.inf, -math.inf, math.nan, *filter(math.isfinite, numbers)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"\0\0\0\1\2\2\4\x7f\x80\xc3\xa9\xff"), max_size=24
        ).map(bytes),
        min_size=1,
    )
)
def test_decoding_arbitrary_bytes_matches_reference_decoder(bodies):
    schema_json = build_record_schema(
        a=["null", "string"], b="int", c=COLOUR_ENUM, d="long", e="boolean"
    )
    read_specs = [
        FieldReadSpec(field.name, field.type, field.null_branch, field.symbols)
        for field in parse_fields(schema_json)
    ]
    arrow_schema = pa.schema(
        {
            "a": pa.string(),
            "b": pa.int32(),
            "c": pa.string(),
            "d": pa.int64(),
            "e": pa.bool_(),
        }
    )

    def decode_with_reference(body):
        try:
            return decode_avro_body(schema_json, body)
        except ValueError:
            return None

    actual = decode_bodies(
        pa.array([1] * len(bodies)), pa.array(bodies), {1: read_specs}, arrow_schema
    )
    assert actual.to_pylist() == list(map(decode_with_reference, bodies))
