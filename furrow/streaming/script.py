"""Run a SQL script over encoded topics as a single restartable stage.

    CREATE STREAM s [(columns)] WITH (topic = '...', format = 'avro' | 'json');
    CREATE TABLE t [(columns)] WITH (topic = '...', format = 'avro' | 'json');
    CREATE STREAM d AS SELECT ... FROM s [a [LEFT] JOIN t b ON a.x = b.y] [WHERE ...];
    CREATE TABLE g AS SELECT keys, count(*) AS n, ... FROM d [WHERE ...] GROUP BY keys;
    SELECT ...;

A declared topic has the columns `log_partition`, `log_offset`, `record_ts` and `record_key`, followed by its value
fields, taken from the latest schema for Avro or the column list for JSON. Values that do not match the schema are
quarantined. Declared tables are keyed by `record_key`. Derived tables are keyed by their grouping columns and exclude
groups with a null key.

Joins are as-of joins: each record matches the table row that was current at that record, and results are never
updated. Records are ordered by record timestamp if the script declares a table, and otherwise by offset, then
partition. A derived stream that feeds a table or a join must retain these ordering columns.

Each batch runs through all statements in order, so a table never lags behind the stream it is joined to.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, unix_micros, when
from pyspark.sql.types import StructType

from furrow.formats.avro_decode import decode, typed_fields, drop_raw_tombstones
from furrow.formats.json_values import with_json_members
from furrow.functions.columns import all_not_null
from furrow.functions.text import decode_utf8
from furrow.operators.changelog import TOMBSTONE, latest_by_key
from furrow.operators.joins import asof_join
from furrow.operators.running import maximum, minimum, total, with_running_aggregates
from furrow.sinks.quarantine import filter_accepted, tag_rejected
from furrow.sinks.record_log import RecordLog, to_nullable_schema, empty_dataframe
from furrow.sinks.tables import KeyedTable, PartitionSpec
from furrow.sources.tables import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    RAW_COLUMNS,
    SCHEMAS,
    TOPIC_RECORDS,
)
from furrow.streaming.job import Job
from furrow.streaming.script_text import Statement, grouping_in, join_in, statements_of
from furrow.streaming.sql import select
from furrow.streaming.state import HIGH_WATER_MARK, OutOfOrderQuarantine

# Maps each SQL aggregate function to the running aggregate that updates it incrementally.
_RUNNING_AGGREGATES = {"count": total, "sum": total, "min": minimum, "max": maximum}

# Matches logical plan operators that depend on more than one record.
_STATEFUL_OPERATOR_PATTERN = re.compile(
    r"^[\s:+-]*(Aggregate|Distinct|Except|GlobalLimit|Intersect|Sort|Window)\b",
    re.MULTILINE,
)

_KEY = ["record_key"]


class _Stream(ABC):
    """A stream backed by a topic of the same name."""

    log: RecordLog

    @abstractmethod
    def advance(self, records: DataFrame, batch_id: int) -> None:
        """Process a batch of raw records after all preceding statements have processed it."""

    def read(self) -> DataFrame:
        return self.log.read()


class _Table(ABC):
    """A table backed by a keyed table of the same name."""

    rows: KeyedTable

    @abstractmethod
    def advance(self, records: DataFrame, batch_id: int) -> None:
        """Process a batch of raw records after all preceding statements have processed it."""

    @abstractmethod
    def with_version(
        self, events: DataFrame, batch_id: int, quarantine: OutOfOrderQuarantine
    ) -> DataFrame:
        """As-of join a batch of events to the table on its keys, adding the matched row as the `version` struct."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.rows.read(before).drop(HIGH_WATER_MARK)


class Script:
    """A script's streams and tables, validated against their schemas before any records are read."""

    def __init__(self, job: Job, text: str):
        statements = list(statements_of(text))
        self._job = job
        self._pulls = [
            statement.query for statement in statements if not statement.name
        ]
        self._definitions = [statement for statement in statements if statement.name]
        self._by_time = any(
            statement.options and statement.kind == "table" for statement in statements
        )
        order = ["record_ts", *ARRIVAL_ORDER] if self._by_time else ARRIVAL_ORDER

        self._created: dict[str, _Stream | _Table] = {}
        for statement in self._definitions:
            if statement.name in self._created:
                raise ValueError(f"the script creates {statement.name!r} twice")
            if statement.options:
                relation_cls = (
                    _DeclaredStream if statement.kind == "stream" else _DeclaredTable
                )
                self._created[statement.name] = relation_cls(job, statement)
            else:
                relation_cls = (
                    _DerivedStream if statement.kind == "stream" else _DerivedTable
                )
                self._created[statement.name] = relation_cls(
                    job, statement, dict(self._created), order
                )

    def start(self) -> None:
        """Start the stage. Only pull queries may change between runs that share an output directory."""
        self._job.pin(definitions=[list(statement) for statement in self._definitions])
        topics = sorted(
            {
                statement.options["topic"]
                for statement in self._definitions
                if statement.options
            }
        )

        def process_batch(records: DataFrame, batch_id: int) -> None:
            for relation in self._created.values():
                relation.advance(records, batch_id)

        position = unix_micros("record_ts") if self._by_time else "log_offset"
        self._job.for_each_in_order(
            "script", self._job.records(*topics, in_order=True), position, process_batch
        )

    def pull(self) -> DataFrame:
        """Run the last pull query on the stored data. If there is none, read the last stream or table defined."""
        snapshots = {name: relation.read() for name, relation in self._created.items()}
        return (
            select(self._pulls[-1], snapshots)
            if self._pulls
            else snapshots[self._definitions[-1].name]
        )


class _DeclaredStream(_Stream):
    def __init__(self, job: Job, statement: Statement, keeps_tombstones: bool = False):
        self._job = job
        self._statement = statement
        self._keeps_tombstones = keeps_tombstones
        template_df = self._typed(
            empty_dataframe(job.spark, to_nullable_schema(SCHEMAS[TOPIC_RECORDS]))
        )
        self.log = job.topic(statement.name, filter_accepted(template_df).schema)
        self._quarantine = job.quarantine(statement.name, template_df)

    def advance(self, records: DataFrame, batch_id: int) -> None:
        self._quarantine.sift(self._typed(records), batch_id, self.log)

    def _typed(self, records: DataFrame) -> DataFrame:
        columns = self._statement.columns
        options = self._statement.options
        topic = options["topic"]
        value_format = options.get("format", "avro").lower()
        records = (
            records if self._keeps_tombstones else drop_raw_tombstones(records)
        ).filter(col("topic") == topic)
        if value_format == "avro":
            records = decode(records, self._job.registry, topic)
            records = records.withColumn(
                "members",
                struct(*typed_fields(self._job.registry.schema(topic).fields)),
            )
        elif value_format == "json" and columns:
            records = with_json_members(records, decode_utf8("record_value"), columns)
            is_malformed = isnotnull("record_value") & isnull("members")
            records = records.withColumn(
                "reason", when(is_malformed, "malformed_value")
            )
        else:
            raise ValueError(
                f"declare {self._statement.name!r} as 'avro', or as 'json' with a list of columns"
            )
        target_schema = (
            StructType.fromDDL(columns)
            if columns
            else records.schema["members"].dataType
        )
        fields = [
            col("members")[field.name].cast(field.dataType).alias(field.name)
            for field in target_schema
        ]
        tombstone_cols = (
            [isnull("record_value").alias(TOMBSTONE)] if self._keeps_tombstones else []
        )
        return tag_rejected(
            records,
            [*POSITION_COLUMNS, "record_ts", *_KEY, *fields, *tombstone_cols],
            RAW_COLUMNS,
        )


class _DeclaredTable(_Table):
    _ORDER = ("record_ts", *ARRIVAL_ORDER)

    def __init__(self, job: Job, statement: Statement):
        changelog_statement = statement._replace(name=f"{statement.name}-changes")
        self._changes = _DeclaredStream(job, changelog_statement, keeps_tombstones=True)
        template_df = self._as_versions(
            empty_dataframe(job.spark, self._changes.log.schema)
        )
        folder = job.state_folder(statement.name)
        self._versions = KeyedTable(
            folder,
            template_df.schema,
            [*_KEY, *POSITION_COLUMNS],
            PartitionSpec.by_bucket(template_df, _KEY),
        )
        self.rows = job.keyed_table(statement.name, self._changes.log.schema, _KEY)

    def advance(self, records: DataFrame, batch_id: int) -> None:
        self._changes.advance(records, batch_id)
        changes_df = self._changes.log.read_batch(batch_id).filter(all_not_null(*_KEY))
        self._versions.upsert(self._as_versions(changes_df), batch_id)
        latest_df = latest_by_key(
            self._versions.read(batch_id + 1, matching=changes_df.select(_KEY)),
            _KEY,
            self._ORDER,
        )
        self.rows.upsert(latest_df.select("change.*"), batch_id)

    def with_version(
        self, events: DataFrame, batch_id: int, quarantine: OutOfOrderQuarantine
    ) -> DataFrame:
        history_df = self._versions.read(batch_id + 1, matching=events.select(_KEY))
        joined_df = asof_join(
            events, history_df, _KEY, "record_ts", "record_ts", ARRIVAL_ORDER
        )
        change = col("version.change")
        return joined_df.withColumn(
            "version", when(~change[TOMBSTONE], change.dropFields(TOMBSTONE))
        )

    def _as_versions(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(*_KEY, *self._ORDER, struct("*").alias("change"))


class _DerivedStream(_Stream):
    def __init__(
        self,
        job: Job,
        statement: Statement,
        upstream: Mapping[str, _Stream | _Table],
        order: Sequence[str],
    ):
        self._job = job
        self._statement = statement
        self._earlier = upstream
        self._order = order
        self._join = join = join_in(statement.query)
        sources = _read_stream_batches(upstream, None)
        if join:
            table = upstream.get(join.table)
            if not isinstance(table, _Table) or set(join.keys) != set(table.rows.keys):
                raise ValueError(
                    f"{statement.name!r} must join a table of the script, and on exactly its key"
                )
            sources[join.table] = table.read(before=0)
        template_df = select(statement.query, sources)
        if match := _STATEFUL_OPERATOR_PATTERN.search(
            template_df._jdf.queryExecution().analyzed().toString()
        ):
            raise ValueError(
                f"the stream {statement.name!r} is derived record by record, so it cannot use {match[1]}"
            )
        self.log = job.topic(statement.name, template_df.schema)

    def advance(self, records: DataFrame, batch_id: int) -> None:
        query = self._statement.query
        sources = _read_stream_batches(self._earlier, batch_id)
        if join := self._join:
            # Attach the as-of table row to each record, then expose it to the query under the table's alias.
            sources[join.stream] = self._with_table_row(sources[join.stream], batch_id)
            lateral_view = f"LATERAL VIEW inline(array(_table_row)) {join.table_alias}"
            query = query.replace(
                join.text, f"FROM {join.stream} {join.stream_alias} {lateral_view}"
            )
        self.log.append(select(query, sources), batch_id)

    def _with_table_row(self, df: DataFrame, batch_id: int) -> DataFrame:
        table = self._earlier[self._join.table]
        join_keys = [
            col(self._join.keys[key]).cast(table.rows.schema[key].dataType).alias(key)
            for key in table.rows.keys
        ]
        order_cols = [name for name in self._order if name not in table.rows.keys]
        events = df.select(*join_keys, *order_cols, struct("*").alias("record"))
        quarantine = OutOfOrderQuarantine(
            self._job, self._statement.name, events, table.rows.keys, self._order
        )
        joined_df = table.with_version(events, batch_id, quarantine).select(
            "record.*", col("version").alias("_table_row")
        )
        return (
            joined_df
            if self._join.keeps_unmatched
            else joined_df.filter(isnotnull("_table_row"))
        )


class _DerivedTable(_Table):
    def __init__(
        self,
        job: Job,
        statement: Statement,
        upstream: Mapping[str, _Stream | _Table],
        order: Sequence[str],
    ):
        grouping = grouping_in(statement.query)
        input_exprs = [
            f"{_aggregate_input_sql(*call)} AS {name}"
            for name, call in grouping.aggregates.items()
        ]
        select_exprs = [
            *grouping.keys,
            *input_exprs,
            f"struct({', '.join(order)}) AS {HIGH_WATER_MARK}",
        ]
        self._shares_query = f"SELECT {', '.join(select_exprs)} FROM {grouping.rows}"
        self._earlier, self._order = upstream, order
        self._columns = select(
            statement.query, _read_stream_batches(upstream, None)
        ).columns
        self._keys = [name for name in self._columns if name not in grouping.aggregates]
        self._running = {
            name: _RUNNING_AGGREGATES[function](name)
            for name, (function, _) in grouping.aggregates.items()
        }
        self._running[HIGH_WATER_MARK] = maximum(HIGH_WATER_MARK)
        template_df = self._totals(self._shares(None))
        self.rows = job.keyed_table(
            statement.name,
            template_df.schema,
            self._keys,
            PartitionSpec.by_bucket(template_df, self._keys),
        )

    def advance(self, records: DataFrame, batch_id: int) -> None:
        inputs_df = self._shares(batch_id)
        state_df = self.rows.read(batch_id, matching=inputs_df.select(self._keys))
        self.rows.upsert(self._totals(inputs_df.unionByName(state_df)), batch_id)

    def with_version(
        self, events: DataFrame, batch_id: int, quarantine: OutOfOrderQuarantine
    ) -> DataFrame:
        state_df = self.rows.read(batch_id, matching=events.select(self._keys))
        if not self.rows.is_empty(before=batch_id):
            events = quarantine.without(events, state_df, batch_id)
        inputs_df = (
            self._shares(batch_id)
            .unionByName(state_df)
            .withColumn("_place", col(HIGH_WATER_MARK))
        )
        combined_df = events.withColumn("_place", struct(*self._order)).unionByName(
            inputs_df, allowMissingColumns=True
        )
        combined_df = combined_df.withColumn("_is_event", isnull(HIGH_WATER_MARK))
        running_df = with_running_aggregates(
            combined_df, self._keys, ["_place", "_is_event"], self._running
        ).filter("_is_event")
        return running_df.withColumn(
            "version", when(isnotnull(HIGH_WATER_MARK), struct(*self._columns))
        )

    def _shares(self, batch_id: int | None) -> DataFrame:
        """Return the batch's per-record aggregate inputs, excluding records with a null grouping key."""
        return select(
            self._shares_query, _read_stream_batches(self._earlier, batch_id)
        ).filter(all_not_null(*self._keys))

    def _totals(self, inputs_df: DataFrame) -> DataFrame:
        agg_exprs = [
            aggregate.final([HIGH_WATER_MARK]).alias(name)
            for name, aggregate in self._running.items()
        ]
        return (
            inputs_df.groupBy(*self._keys)
            .agg(*agg_exprs)
            .select(*self._columns, HIGH_WATER_MARK)
        )


def _read_stream_batches(
    relations: Mapping[str, _Stream | _Table], batch_id: int | None
) -> dict[str, DataFrame]:
    """Return each stream's rows for a batch, or an empty DataFrame with its schema if `batch_id` is None."""
    logs = {
        name: relation.log
        for name, relation in relations.items()
        if isinstance(relation, _Stream)
    }
    if batch_id is None:
        return {
            name: empty_dataframe(log.folder.spark, log.schema)
            for name, log in logs.items()
        }
    return {name: log.read_batch(batch_id) for name, log in logs.items()}


def _aggregate_input_sql(function: str, argument: str) -> str:
    if function != "count":
        return argument
    return "1L" if argument.strip() == "*" else f"bigint(({argument}) IS NOT NULL)"
