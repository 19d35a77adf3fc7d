"""Jobs that read, rewrite, archive and audit topics as raw bytes, without a schema."""

from furrow.plans.topics.bridge import broker_export, broker_import
from furrow.plans.topics.health import (
    consumer_lag,
    hot_keys_approx,
    key_placement_audit,
    records_by_client,
    topic_partition_load,
)
from furrow.plans.topics.reading import topic_scan, topic_seek, topic_tail
from furrow.plans.topics.rewriting import (
    console_files_import,
    console_lines_load,
    topic_archive,
    topic_compact,
    topic_rekey,
    topic_round_robin,
)

__all__ = [
    "broker_export",
    "broker_import",
    "console_files_import",
    "console_lines_load",
    "consumer_lag",
    "hot_keys_approx",
    "key_placement_audit",
    "records_by_client",
    "topic_archive",
    "topic_compact",
    "topic_partition_load",
    "topic_rekey",
    "topic_round_robin",
    "topic_scan",
    "topic_seek",
    "topic_tail",
]
