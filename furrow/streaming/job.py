"""Manage a job's inputs, outputs, checkpoints and streaming query lifecycle."""

import json
import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from furrow.folders import Folder
from furrow.formats.schemas import SchemaRegistry, Schema, TableSchemaRegistry
from furrow.functions.columns import ColumnOrName, as_column
from furrow.session import (
    is_local,
    new_checkpoint_path,
    with_intermediate_cleanup,
    session_defaults,
)
from furrow.sinks.jdbc import JdbcTable
from furrow.sinks.quarantine import Quarantine, filter_accepted
from furrow.sinks.record_log import RecordLog
from furrow.sinks.relational import FileTable, RelationalTable
from furrow.sinks.tables import KeyedTable, PartitionSpec, VersionedTable
from furrow.sinks.topics import PartitionedTopic
from furrow.sources.tables import (
    SCHEMA_VERSIONS,
    SCHEMAS,
    TOPIC_RECORDS,
    read_table,
    read_registry_entries,
    stream_table,
    table_path,
)
from furrow.streaming.backlog import OrderedBatcher
from furrow.streaming.stages import PollStage, StreamStage

_log = logging.getLogger(__name__)

# Applied while a job runs, unless already set on the session.
_SPARK_DEFAULTS = {
    # Keep state off-heap in RocksDB and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This Parquet type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers avoid a sort when a task writes to only a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # The JVM won't JIT-compile larger methods, so encoding wide rows is faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# The default checkpoint manager spawns several processes for each file it writes to local disk.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_MONITOR_INTERVAL_SECONDS = 0.1


@dataclass(frozen=True)
class Settings:
    """Runtime configuration for a job.

    Attributes:
        output_dir: The job writes under `<output_dir>/<job name>`. Reuse the directory to resume a
            previous run. Defaults to a new directory under `spark.checkpoint.dir` for each run.
        follow: Keep processing new input until stopped, instead of exiting after the available input.
        trigger_seconds: Micro-batch trigger interval in follow mode.
        run_seconds: In follow mode, stop after this many seconds.
        stop: In follow mode, stop once this event is set.
        stop_grace_seconds: How long to wait for an in-flight batch during shutdown.
        files_per_batch: Number of files per batch when processing a backlog. Order-sensitive jobs use the
            same number of batches but split them by log position, so files may arrive in any order.
        producers: Maps encoded topics that are not in `topic_records` to the jobs that write them under the
            same `output_dir`.
        topic_partitions: Partition count for new topics whose partitions and offsets the job assigns.
        jdbc: Spark JDBC options. Relational tables are stored in this database if set, and in Parquet
            files otherwise.
        documents: Options for a document store's Spark connector, with the connector name under `format`.
            If unset, collections are stored as JSON Lines.
    """

    output_dir: str | None = None
    follow: bool = False
    trigger_seconds: float = 5.0
    run_seconds: float | None = None
    stop: threading.Event | None = None
    stop_grace_seconds: float = 300.0
    files_per_batch: int | None = None
    producers: Mapping[str, str] = field(default_factory=dict)
    topic_partitions: int = 3
    jdbc: Mapping[str, str] | None = None
    documents: Mapping[str, str] | None = None


class Job:
    """A single run of a named job. Start its stages inside a `with` block, upstream first.

    By default, each stage processes all available input before the next starts. With `Settings.follow`,
    stages run concurrently, and exiting the block waits for a stop condition and then stops them in order.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = Settings(),
    ):
        self.spark = spark
        self.settings = settings
        self.output_folder = Folder(
            spark, settings.output_dir or new_checkpoint_path(spark)
        )
        self.root = self.output_folder / name
        self._data_dir = data_dir
        self._stages: list[StreamStage | PollStage] = []
        self._scope = ExitStack()

    def __enter__(self) -> Self:
        _log.info("writing to %s", self.root)
        defaults = _SPARK_DEFAULTS | (
            _LOCAL_DISK_DEFAULTS if self.root.is_local() else {}
        )
        if is_local(self.spark):
            # Each shuffle partition has its own state store, and the default 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                2 * self.spark.sparkContext.defaultParallelism
            )
        self._scope.enter_context(session_defaults(self.spark, defaults))
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        with self._scope as stack:
            for stage in reversed(self._stages):
                stack.callback(
                    stage.stop, 0 if exc_type else self.settings.stop_grace_seconds
                )
            if self._stages and not exc_type:
                self._await_stop()

    def pin(self, **parameters: object) -> None:
        """Persist the parameters that the job's state depends on, and raise if they differ on resume."""
        pinned = json.loads(self._remember("_parameters.json", json.dumps(parameters)))
        if pinned != parameters:
            raise ValueError(
                f"{self.root} was started with {pinned}; use a new output folder for {parameters}"
            )

    def table(self, name: str) -> DataFrame:
        """Read the current snapshot of an input table."""
        return read_table(self.spark, self._data_dir, name)

    def stream(self, name: str, in_order: bool = False) -> DataFrame:
        """Stream an input table from its first record. Set `in_order` for use with `for_each_in_order`."""
        return stream_table(
            self.spark,
            self._data_dir,
            name,
            None if in_order else self.settings.files_per_batch,
        )

    def records(self, *topics: str, in_order: bool = False) -> DataFrame:
        """Union the raw records of encoded topics into one stream, from `topic_records` or their producer jobs."""
        streams = [
            self._produced(topic).read_stream()
            for topic in topics
            if topic in self.settings.producers
        ]
        stored_topics = [
            topic for topic in topics if topic not in self.settings.producers
        ]
        if stored_topics or not streams:
            streams.append(
                self.stream(TOPIC_RECORDS, in_order).filter(
                    col("topic").isin(stored_topics)
                )
            )
        return reduce(DataFrame.unionByName, streams)

    def stored_records(self, topic: str) -> DataFrame:
        """Read the current snapshot of an encoded topic's raw records."""
        if topic in self.settings.producers:
            return self._produced(topic).read()
        return self.table(TOPIC_RECORDS).filter(col("topic") == topic)

    @cached_property
    def registry(self) -> SchemaRegistry:
        """The schema registry, which loads each subject lazily."""
        return TableSchemaRegistry(read_registry_entries(self.spark, self._data_dir))

    def register_schema(self, topic: str, schema_json: str) -> Schema:
        """Register a schema as the topic's next version, unless already registered. See `SchemaRegistry.propose`."""
        schema = self.registry.propose(topic, schema_json)
        if schema.id not in self.registry.ids:
            entry = (schema.id, schema.subject, schema.version, schema_json)
            self.add_input(
                SCHEMA_VERSIONS,
                self.spark.createDataFrame([entry], SCHEMAS[SCHEMA_VERSIONS]),
            )
            del self.registry
        return schema

    def add_input(self, name: str, df: DataFrame) -> None:
        """Append rows to a directory-backed input table."""
        df.write.mode("append").parquet(table_path(self._data_dir, name))

    def topic_folder(self, name: str) -> Folder:
        return self.root / f"topics/{name}"

    def topic(self, name: str, schema: StructType | str) -> RecordLog:
        """Return an output topic that a stage can append batches to."""
        return RecordLog(self.topic_folder(name), schema)

    def numbered_topic(
        self, name: str, order: Sequence[ColumnOrName], extra: str = ""
    ) -> PartitionedTopic:
        """Return an encoded output topic that assigns its own partitions and offsets."""
        return PartitionedTopic(
            self.topic_folder(name), name, order, self.settings.topic_partitions, extra
        )

    def revised_topic(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_spec: PartitionSpec | None = None,
    ) -> KeyedTable:
        """Return a keyed topic. Its changelog retains every update, and reads return the latest row per key."""
        return KeyedTable(self.topic_folder(name), schema, keys, partition_spec)

    def quarantine(self, name: str, template_df: DataFrame) -> Quarantine:
        """Return the quarantine for validation-tagged rows with the schema of `template_df`."""
        return Quarantine(self.root / f"quarantine/{name}", template_df)

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_spec: PartitionSpec | None = None,
    ) -> KeyedTable:
        """Return an output table for upserts. Pass `partition_spec` if stages also use it for key lookups."""
        return KeyedTable(self.root / f"tables/{name}", schema, keys, partition_spec)

    def relational_table(self, name: str) -> RelationalTable:
        """Return a JDBC table if a database is configured, otherwise a file table in the job's directory."""
        if self.settings.jdbc:
            return JdbcTable(
                self.spark, self.settings.jdbc, name, writer=self._identity
            )
        return FileTable(self.root / f"tables/{name}")

    def state_folder(self, name: str) -> Folder:
        """Return the directory where a stage persists state between batches."""
        return self.root / f"state/{name}"

    def versioned_table(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> VersionedTable:
        """Return an output table that a batch job fully or partially recomputes."""
        return VersionedTable(self.root / f"tables/{name}", schema, partition_by)

    def save_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df` as the table's next version and read it back."""
        return self.versioned_table(name, df.schema, partition_by).replace(df).read()

    def save_quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Write a batch job's rejected rows as the next version of its quarantine table."""
        VersionedTable(self.root / f"quarantine/{name}", rejected_df.schema).replace(
            rejected_df
        )

    def create_topic(
        self, name: str, records: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `records` to a new topic and read it back. Raises if the topic already exists."""
        topic = self.topic(name, records.schema)
        if not topic.append(records, 0, partition_by):
            raise FileExistsError(f"topic {name!r} already exists at {topic.folder}")
        return topic.read()

    def publish(self, name: str, stream: DataFrame) -> RecordLog:
        """Start a stage that appends a stream to a topic exactly once, using Spark's file sink."""
        topic = self.topic(name, stream.schema)
        self.start(
            name, stream.writeStream.format("parquet").option("path", topic.folder.path)
        )
        return topic

    def publish_checked(self, name: str, stream: DataFrame) -> RecordLog:
        """Start a stage that routes validation-tagged rows to a topic or its quarantine in a single pass."""
        topic = self.topic(name, filter_accepted(stream).schema)
        quarantine = self.quarantine(name, stream)
        self.for_each_batch(
            name,
            stream,
            lambda batch_df, batch_id: quarantine.sift(batch_df, batch_id, topic),
        )
        return topic

    def maintain(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Start a stage that upserts the updated groups of a streaming aggregate into a table."""
        table = self.keyed_table(name, aggregate_df.schema, keys)
        self.for_each_update(name, aggregate_df, table.upsert)
        return table

    def for_each_update(
        self,
        name: str,
        aggregate_df: DataFrame,
        write: Callable[[DataFrame, int], bool],
    ) -> None:
        """Start a stage that passes each batch's updated groups to `write`, which returns whether it wrote them."""

        def write_or_replay(updates_df: DataFrame, batch_id: int) -> None:
            # Spark only commits aggregation state if the batch is evaluated, so force that even if already written.
            if not write(updates_df, batch_id):
                updates_df.write.format("noop").mode("append").save()

        self.start(
            name,
            aggregate_df.writeStream.outputMode("update").foreachBatch(
                with_intermediate_cleanup(write_or_replay)
            ),
        )

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Start a stage that calls `process_batch(batch_df, batch_id)`. The last batch is replayed after a failure.

        Intermediate tables materialised during a call are deleted when it returns.
        """
        self.start(
            name,
            stream.writeStream.foreachBatch(with_intermediate_cleanup(process_batch)),
        )

    def for_each_in_order(
        self,
        name: str,
        stream: DataFrame,
        position: ColumnOrName,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Like `for_each_batch`, but split a backlog into batches ordered by the integer column `position`."""
        folder = self.state_folder(f"{name}-batches")
        batcher = OrderedBatcher(
            folder, as_column(position), self.settings.files_per_batch, process_batch
        )
        self.for_each_batch(name, stream, batcher)

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a streaming write as a stage, checkpointed under `name`."""
        _log.info("starting stage %s", name)
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        if self.settings.follow:
            interval = f"{round(self.settings.trigger_seconds * 1000)} milliseconds"
            self._stages.append(
                StreamStage(writer.trigger(processingTime=interval).start())
            )
            return
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def poll(self, poll_fn: Callable[[], object]) -> None:
        """Start a stage that calls `poll_fn` once, or on every trigger in follow mode."""
        poll_fn = with_intermediate_cleanup(poll_fn)
        if self.settings.follow:
            self._stages.append(PollStage(poll_fn, self.settings.trigger_seconds))
        else:
            poll_fn()

    def catch_up(self) -> None:
        """Block until every stage has processed all available input."""
        for stage in self._stages:
            stage.catch_up()

    @cached_property
    def _identity(self) -> str:
        """A writer ID that is stable across runs sharing the same checkpoints, and therefore the same batch IDs."""
        return self._remember("_identity", uuid.uuid4().hex)

    def _produced(self, topic: str) -> RecordLog:
        folder = self.output_folder / f"{self.settings.producers[topic]}/topics/{topic}"
        return RecordLog(folder, SCHEMAS[TOPIC_RECORDS])

    def _remember(self, name: str, initial_text: str) -> str:
        """Return the contents of a job metadata file, creating it with `initial_text` if missing."""
        if (self.root / name).exists():
            return self.root.read_text(name)
        self.root.write_text(name, initial_text)
        return initial_text

    def _await_stop(self) -> None:
        stop_event = self.settings.stop or threading.Event()
        timeout = self.settings.run_seconds
        deadline = float("inf") if timeout is None else time.monotonic() + timeout
        while time.monotonic() < deadline and all(
            stage.is_running() for stage in self._stages
        ):
            if stop_event.wait(_MONITOR_INTERVAL_SECONDS):
                return
