"""Record-level transforms for imports and exports, referenced by name in their configuration.

Each transform is a projection, so Catalyst collapses a chain of them into a single projection.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from furrow.functions.time import from_epoch_millis, parse_utc

TransformChain = Sequence[Mapping[str, Any]]


def value_to_key(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Set `record_key` to a struct of the given value fields."""
    return records.withColumn("record_key", struct(*fields))


def extract_key_field(records: DataFrame, field: str) -> DataFrame:
    """Replace a struct key with one of its fields."""
    return records.withColumn("record_key", col("record_key").getField(field))


def cast_fields(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named fields to Spark SQL types."""
    return records.withColumns(
        {name: col(name).cast(type_name) for name, type_name in types.items()}
    )


def epoch_to_timestamp(records: DataFrame, field: str) -> DataFrame:
    """Convert a field from epoch milliseconds to a timestamp."""
    return records.withColumn(field, from_epoch_millis(field))


def parse_timestamp(records: DataFrame, field: str, pattern: str) -> DataFrame:
    """Parse a string field as a UTC timestamp."""
    return records.withColumn(field, parse_utc(field, pattern))


TRANSFORMS = {
    transform.__name__: transform
    for transform in (
        value_to_key,
        extract_key_field,
        cast_fields,
        epoch_to_timestamp,
        parse_timestamp,
    )
}


def apply_transforms(records: DataFrame, chain: TransformChain) -> DataFrame:
    """Apply transforms in order. Each step's `type` selects the transform; its other entries are keyword arguments."""
    for step in chain:
        kwargs = dict(step)
        name = kwargs.pop("type", None)
        if name not in TRANSFORMS:
            raise ValueError(
                f"unknown transform {name!r}; choose from {', '.join(TRANSFORMS)}"
            )
        records = records.transform(TRANSFORMS[name], **kwargs)
    return records
