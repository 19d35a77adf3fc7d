"""Read encoded topics as typed streams using the schema registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from furrow.formats.avro_decode import decode, typed_fields
from furrow.formats.schemas import SchemaRegistry
from furrow.functions.text import decode_utf8
from furrow.operators.changelog import TOMBSTONE, drop_tombstones
from furrow.sources.tables import POSITION_COLUMNS
from furrow.streaming.job import Job


def as_changelog(
    records_df: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    version: int | None = None,
) -> DataFrame:
    """Decode a topic's records into position, timestamp, string key, `is_tombstone` and schema field columns.

    Uses the latest schema unless `version` is given. Skips records that cannot be decoded, and raises an error if
    the topic has no registered subject.
    """
    fields = registry.schema(topic, version).fields
    valid_df = decode(records_df, registry, topic, fields).filter(isnull("reason"))
    key = decode_utf8("record_key").alias("record_key")
    is_tombstone = isnull("record_value").alias(TOMBSTONE)
    return valid_df.select(
        *POSITION_COLUMNS, "record_ts", key, is_tombstone, *typed_fields(fields)
    )


def read_changelog_stream(
    job: Job, topic: str, version: int | None = None
) -> DataFrame:
    """Read a topic as a changelog stream. See `as_changelog`."""
    schema = job.registry.schema(topic, version)
    return as_changelog(job.records(topic), job.registry, topic, schema.version)


def read_event_stream(job: Job, topic: str, version: int | None = None) -> DataFrame:
    """Read a topic of independent events. Like `read_changelog_stream`, but drops tombstones."""
    return drop_tombstones(read_changelog_stream(job, topic, version))
