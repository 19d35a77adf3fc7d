"""Write typed streams or encoded topics to document collections."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import TimestampType

from furrow.formats.avro_decode import (
    UNDECODED_COLUMNS,
    is_decoded,
    unpack_any,
    drop_raw_tombstones,
    writer_field_value,
)
from furrow.formats.documents import to_json_document
from furrow.formats.schemas import Schema, subject_for_topic
from furrow.functions.time import MILLISECOND, floor_time
from furrow.session import cached
from furrow.sinks.quarantine import tag_rejected
from furrow.sinks.record_log import RecordLog
from furrow.sources.tables import POSITION_COLUMNS
from furrow.streaming.job import Job

_JSON_LINES_OPTIONS = {
    "format": "json",
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def as_documents(
    records: DataFrame, id_columns: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Build documents with the given fields, truncating timestamps to the millisecond precision of document stores.

    `_id` is derived from `id_columns`, so a replayed record overwrites its own document.
    """
    timestamp_columns = {
        field.name
        for field in records.schema
        if isinstance(field.dataType, TimestampType)
    }
    values = [
        floor_time(name, MILLISECOND).alias(name) if name in timestamp_columns else name
        for name in field_names
    ]
    return records.select(concat_ws(":", *id_columns).alias("_id"), *values)


class Collection:
    """A collection in the store configured by `Settings.documents`, falling back to JSON Lines in the job's folder."""

    def __init__(self, job: Job, name: str, documents: DataFrame):
        """Start a stage that writes the `documents` stream to the collection."""
        if job.settings.documents:
            self._options = {**job.settings.documents, "collection": name}
        else:
            self._options = {
                **_JSON_LINES_OPTIONS,
                "path": f"{job.root}/collections/{name}",
            }
        self._format = self._options.pop("format")
        self._spark = job.spark
        self._schema = documents.schema
        job.start(
            f"{name}-documents",
            documents.writeStream.format(self._format).options(**self._options),
        )

    def read(self) -> DataFrame:
        """Read the documents currently in the collection."""
        return (
            self._spark.read.format(self._format)
            .schema(self._schema)
            .options(**self._options)
            .load()
        )


class TopicCollections:
    """A JSON Lines collection for each encoded topic, with one document per decodable record.

    A document's `_id` is its record's partition and offset. If `Settings.documents` is set, each batch is also
    written to that store, where a replayed record overwrites its own document.
    """

    def __init__(self, job: Job, collections: Mapping[str, str]):
        """Start a stage that writes to `collections`, keyed by topic, and quarantines undecodable records."""
        if len(set(collections.values())) < len(collections):
            raise ValueError("each topic needs a collection of its own")
        self._job, self._names = job, collections
        self._logs = {
            topic: RecordLog(
                job.root / f"collections/{quote(name, safe='')}", "value string"
            )
            for topic, name in collections.items()
        }
        self._counts = job.state_folder("decodable")
        self._identity = concat_ws(":", *POSITION_COLUMNS)
        self._supported = job.registry.supported()
        records = drop_raw_tombstones(job.records(*collections))
        self._quarantine = job.quarantine(
            "records", tag_rejected(self._unpack(records), [], UNDECODED_COLUMNS)
        )
        job.for_each_batch("documents", records, self._deliver)

    def read(self, topic: str) -> DataFrame:
        """Read a topic's collection, with one JSON document per row in the `value` column."""
        return self._job.spark.read.text(
            self._logs[topic].folder.create().path, recursiveFileLookup=True
        )

    def check_counts(self) -> None:
        """Raise if a collection's document count differs from its topic's decodable record count."""
        batch_ids = [
            int(name.removesuffix(".json"))
            for name in self._counts.names()
            if name.endswith(".json")
        ]
        expected = self._decodable(before=max(batch_ids, default=-1) + 1)
        for topic, name in self._names.items():
            if (actual := self.read(topic).count()) != expected[topic]:
                raise RuntimeError(
                    f"collection {name!r} has {actual} documents for {expected[topic]} records"
                )

    def _unpack(self, records: DataFrame) -> DataFrame:
        field_names = {
            name
            for topic in self._names
            for schema in self._writers(topic)
            for name in schema.names
        }
        return unpack_any(records, self._job.registry, self._supported, field_names)

    def _writers(self, topic: str) -> list[Schema]:
        return [
            schema
            for schema in self._supported
            if schema.subject == subject_for_topic(topic)
        ]

    def _deliver(self, records: DataFrame, batch_id: int) -> None:
        with cached(self._unpack(records)) as unpacked:
            self._quarantine.append(
                tag_rejected(unpacked, [], UNDECODED_COLUMNS), batch_id
            )
            decoded_counts = Counter(
                dict(unpacked.filter(is_decoded()).groupBy("topic").count().collect())
            )
            for topic in decoded_counts:
                topic_records, log = (
                    unpacked.filter(is_decoded() & (col("topic") == topic)),
                    self._logs[topic],
                )
                if self._job.settings.documents:
                    self._send_to_store(topic_records, topic)
                if not log.has_batch(batch_id):
                    staging_dir = log.folder.staging()
                    topic_records.select(
                        to_json_document(self._identity, self._writers(topic))
                    ).write.text(staging_dir.path)
                    log.commit(staging_dir, batch_id)
        if not (self._counts / f"{batch_id}.json").exists():
            self._counts.write_text(
                f"{batch_id}.json",
                json.dumps(self._decodable(before=batch_id) + decoded_counts),
            )

    def _send_to_store(self, records: DataFrame, topic: str) -> None:
        options = {**self._job.settings.documents, "collection": self._names[topic]}
        for schema in self._writers(topic):
            fields = [
                field.present(writer_field_value(field)).alias(field.name)
                for field in schema.fields
            ]
            documents = records.filter(col("schema_id") == schema.id).select(
                self._identity.alias("_id"), *fields
            )
            documents.write.save(mode="append", **options)

    def _decodable(self, before: int) -> Counter:
        return Counter(
            json.loads(self._counts.read_text(f"{before - 1}.json")) if before else {}
        )
