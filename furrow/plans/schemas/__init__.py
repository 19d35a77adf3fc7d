"""Schema evolution for encoded topics: loading across versions, quarantine, migration and audits."""

from furrow.plans.schemas.audits import contract_audit, schema_version_adoption
from furrow.plans.schemas.export import topic_export
from furrow.plans.schemas.loading import (
    decode_quarantine,
    devices_inferred_stream,
    devices_inferred_table,
    json_to_avro_migration,
    temperature_read_new_schema,
    temperature_read_old_schema,
)

__all__ = [
    "contract_audit",
    "decode_quarantine",
    "devices_inferred_stream",
    "devices_inferred_table",
    "json_to_avro_migration",
    "schema_version_adoption",
    "temperature_read_new_schema",
    "temperature_read_old_schema",
    "topic_export",
]
