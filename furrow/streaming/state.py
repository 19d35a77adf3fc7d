"""State management for stages that depend on record order or must retract earlier results.

Spark's arbitrary stateful operators send all of a key's rows in a batch to a single task. This module instead
persists state in tables and updates it with operators that distribute skewed keys across tasks. A replayed batch
reads the same state snapshot as its first attempt, so it produces the same result.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from furrow.folders import Folder
from furrow.functions.time import (
    add_seconds,
    collect_timestamp_literal,
    build_time_range_filter,
)
from furrow.operators.changelog import first_by_key
from furrow.operators.joins import lookup_join
from furrow.operators.running import Running, with_running_aggregates
from furrow.operators.sessions import build_activity_spans, merge_spans
from furrow.operators.windows import GracePeriodWindows
from furrow.session import cached
from furrow.sinks.quarantine import reject_all
from furrow.sinks.record_log import RecordLog
from furrow.sinks.tables import KeyedTable, PartitionSpec
from furrow.sources.tables import ARRIVAL_ORDER
from furrow.streaming.job import Job

OUT_OF_ORDER = "out_of_order"
HIGH_WATER_MARK = "reached"

BY_WINDOW_DAY = PartitionSpec.by_day("window_start")

_IS_NEW = "_is_new"


class OutOfOrderQuarantine:
    """Quarantines records at or below their key's high-water mark from earlier batches.

    Output already published for the key cannot be retracted, so these records go to the `<name>-strays` quarantine
    with reason out_of_order and the job continues. Records that only lag behind other keys are unaffected.
    """

    def __init__(
        self,
        job: Job,
        name: str,
        template_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self._quarantine = job.quarantine(
            f"{name}-strays", reject_all(template_df, lit(OUT_OF_ORDER))
        )
        self._key = struct(lit(0), *keys).alias("_key")
        self._order = order

    def without(
        self, batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Quarantine out-of-order records and return the rest of the batch.

        `state_df` must have one row per known key, with its high-water mark in `reached` as a struct of the
        ordering columns.
        """
        joined_df = lookup_join(
            batch_df.select("*", self._key),
            state_df.select(self._key, HIGH_WATER_MARK),
            ["_key"],
            "left",
        )
        is_out_of_order = isnotnull(HIGH_WATER_MARK) & (
            struct(*self._order) <= col(HIGH_WATER_MARK)
        )
        out_of_order_df = joined_df.filter(is_out_of_order).select(batch_df.columns)
        self._quarantine.append(
            reject_all(out_of_order_df, lit(OUT_OF_ORDER)), batch_id
        )
        return joined_df.filter(~is_out_of_order).select(batch_df.columns)


class LateRecordFilter:
    """Drops late records across batches. The state holds each clock's latest offset and maximum event time."""

    def __init__(
        self, job: Job, name: str, windows: GracePeriodWindows, template_df: DataFrame
    ):
        self._windows = windows
        self._clock = clock = windows.clock
        schema = template_df.select(*clock.keys, clock.offset, clock.time).schema
        self._table = KeyedTable(job.state_folder(f"{name}-clocks"), schema, clock.keys)
        self._strays = OutOfOrderQuarantine(
            job, name, template_df, clock.keys, [clock.offset]
        )

    @contextmanager
    def on_time(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Update the clock state and yield the batch's on-time records with their windows."""
        clock = self._clock
        state_df = self._table.read(before=batch_id)
        if not self._table.is_empty(before=batch_id):
            batch_df = self._strays.without(
                batch_df,
                state_df.withColumn(HIGH_WATER_MARK, struct(clock.offset)),
                batch_id,
            )
        # A stored clock closes the same windows as a single record with its latest offset and maximum event time.
        ticks_df = batch_df.select(state_df.columns).unionByName(state_df)
        with cached(self._windows.crossings(ticks_df)) as crossings_df:
            self._table.upsert(
                crossings_df.groupBy(*clock.keys).agg(*clock.furthest()), batch_id
            )
            yield self._windows.judge(batch_df, crossings_df).filter(
                ~self._windows.is_late()
            )

    def time_before(self, batch_id: int) -> Column:
        """Return the maximum event time across all clocks before the batch as a literal, or null if there is none."""
        if self._table.is_empty(before=batch_id):
            return lit(None).cast("timestamp")
        return collect_timestamp_literal(
            self._table.read(before=batch_id), F.max(self._clock.time)
        )


class RunningState:
    """Maintains running aggregates across batches, with one state row per key.

    Without `quarantine`, records in a later batch are treated as later regardless of their `order` values.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        order: Sequence[str],
        aggregates: Mapping[str, Running],
        quarantine: OutOfOrderQuarantine | None = None,
    ):
        self._folder = folder
        self._keys = list(keys)
        self._order = list(order)
        self._aggregates = aggregates
        self._strays = quarantine

    def advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the state and return the batch with its running aggregate columns."""
        table, aggregates = self._table(batch_df), self._aggregates
        df = batch_df.withColumn(_IS_NEW, lit(True))
        if not table.is_empty(before=batch_id):
            state_df = table.read(before=batch_id, matching=batch_df.select(self._keys))
            if self._strays:
                df = self._strays.without(batch_df, state_df, batch_id).withColumn(
                    _IS_NEW, lit(True)
                )
            # Seed each key's aggregates with its stored state, as an extra row that sorts first.
            seed_df = state_df.select(
                *self._keys,
                *aggregates,
                f"{HIGH_WATER_MARK}.*",
                lit(False).alias(_IS_NEW),
            )
            df = df.unionByName(seed_df, allowMissingColumns=True)
            aggregates = {
                name: replace(
                    aggregate,
                    value=when(col(_IS_NEW), aggregate.value).otherwise(col(name)),
                )
                for name, aggregate in aggregates.items()
            }
        table.upsert(self._finals(df, aggregates), batch_id)
        return (
            with_running_aggregates(df, self._keys, [_IS_NEW, *self._order], aggregates)
            .filter(_IS_NEW)
            .drop(_IS_NEW)
        )

    def _table(self, template_df: DataFrame) -> KeyedTable:
        """Return the state table (keys, current aggregates and high-water mark) for the given input's schema."""
        schema = self._finals(
            template_df.withColumn(_IS_NEW, lit(True)), self._aggregates
        ).schema
        return KeyedTable(
            self._folder,
            schema,
            self._keys,
            PartitionSpec.by_bucket(template_df, self._keys),
        )

    def _finals(self, df: DataFrame, aggregates: Mapping[str, Running]) -> DataFrame:
        final_exprs = [
            aggregate.final([_IS_NEW, *self._order]).alias(name)
            for name, aggregate in aggregates.items()
        ]
        return df.groupBy(*self._keys).agg(
            *final_exprs, F.max(struct(*self._order)).alias(HIGH_WATER_MARK)
        )


def deduplicate(
    job: Job, name: str, records_df: DataFrame, key_col: str, time_col: str
) -> RecordLog:
    """Start a stage that publishes only the first record per key and timestamp, however late duplicates arrive.

    `dropDuplicates` would keep an arbitrary record within a batch and retain every key on the executors
    indefinitely. Instead, published keys are partitioned by day, and each batch reads only the partitions that could
    contain its duplicates. A duplicate that precedes the published record is quarantined as out of order.
    """
    topic = job.topic(name, records_df.schema)
    state_cols = [time_col, key_col, struct(*ARRIVAL_ORDER).alias(HIGH_WATER_MARK)]
    state_table = KeyedTable(
        job.state_folder(name),
        records_df.select(state_cols).schema,
        [time_col, key_col],
        PartitionSpec.by_day(time_col),
    )
    quarantine = OutOfOrderQuarantine(
        job, name, records_df, [time_col, key_col], ARRIVAL_ORDER
    )

    def publish_new_records(batch_df: DataFrame, batch_id: int) -> None:
        if not state_table.is_empty(before=batch_id):
            state_df = state_table.read(
                batch_id,
                matching=batch_df.select(time_col, key_col),
                where=build_time_range_filter(batch_df, time_col),
            )
            batch_df = quarantine.without(batch_df, state_df, batch_id).join(
                state_df, [time_col, key_col], "left_anti"
            )
        topic.append(
            first_by_key(batch_df, [time_col, key_col], ARRIVAL_ORDER), batch_id
        )
        state_table.upsert(topic.read_batch(batch_id).select(state_cols), batch_id)

    job.for_each_in_order(name, records_df, "log_offset", publish_new_records)
    return topic


def merge_window_aggregates(
    table: KeyedTable,
    partials_df: DataFrame,
    batch_id: int,
    merge_exprs: Mapping[str, Column],
) -> None:
    """Merge a batch into an aggregate table whose key includes `window_start`, ideally partitioned `BY_WINDOW_DAY`.

    `partials_df` has the table's columns, with any number of rows per key. `merge_exprs` maps each value column to
    the aggregate that combines it. Stored windows outside the batch's time range are not read.
    """

    def merge_partials(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            *[aggregate.alias(name) for name, aggregate in merge_exprs.items()]
        )

    if table.is_empty(before=batch_id):
        table.upsert(merge_partials(partials_df), batch_id)
        return
    with cached(merge_partials(partials_df)) as updates_df:
        state_df = table.read(
            batch_id,
            matching=updates_df.select(table.keys),
            where=build_time_range_filter(updates_df, "window_start"),
        )
        table.upsert(merge_partials(updates_df.unionByName(state_df)), batch_id)


def maintain_sessions(
    job: Job,
    name: str,
    events_df: DataFrame,
    key_col: str,
    time_col: str,
    gap_seconds: float,
    detail_cols: Sequence[str] = (),
) -> KeyedTable:
    """Start a stage that maintains a session table (see `merge_spans`), accepting arbitrarily late events.

    An event that bridges two stored sessions merges them, and the later session is deleted.
    """
    events_df = events_df.select(key_col, *detail_cols, time_col)
    schema = build_activity_spans(
        events_df, [key_col, *detail_cols], time_col, gap_seconds
    ).schema
    table = job.keyed_table(
        name,
        schema,
        [key_col, *detail_cols, "span_start"],
        PartitionSpec.by_bucket(events_df, [key_col]),
    )

    def read_candidate_sessions(spans_df: DataFrame, batch_id: int) -> DataFrame:
        if table.is_empty(before=batch_id):
            return table.read(batch_id)
        is_recent = col("span_last") >= add_seconds(
            collect_timestamp_literal(spans_df, F.min("span_start")), -gap_seconds
        )
        recent_df = table.read(
            batch_id, matching=spans_df.select(key_col), where=is_recent
        )
        # An open session may also have rows for detail values with no recent activity.
        return (
            table.read(batch_id, matching=recent_df.select(key_col, "span_start"))
            if detail_cols
            else recent_df
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_activity_spans(
                batch_df, [key_col, *detail_cols], time_col, gap_seconds
            )
        ) as spans_df:
            state_df = read_candidate_sessions(spans_df, batch_id)
            combined_df = spans_df.withColumn(_IS_NEW, lit(True)).unionByName(
                state_df.withColumn(_IS_NEW, lit(False))
            )
            table.replace(
                state_df,
                merge_spans(
                    combined_df, [key_col], gap_seconds, detail_cols, ties=[_IS_NEW]
                ),
                batch_id,
            )

    job.for_each_batch(name, events_df, merge_batch)
    return table
