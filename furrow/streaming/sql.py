"""Continuous queries written in Spark SQL over named streams."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from furrow.functions.columns import all_not_null, quoted
from furrow.operators.changelog import TOMBSTONE
from furrow.sinks.quarantine import REJECTION_COLUMN
from furrow.sinks.record_log import RecordLog
from furrow.sinks.tables import CHANGES, KeyedTable
from furrow.sources.tables import SCHEMAS
from furrow.streaming.job import Job
from furrow.streaming.state import HIGH_WATER_MARK

# Metadata columns that jobs store for internal use.
_INTERNAL_COLUMNS = (REJECTION_COLUMN, HIGH_WATER_MARK)


def open_sources(
    job: Job, streams: Sequence[str] = (), tables: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Open sources by name: input tables, or topics and keyed tables from any job in the same output directory.

    Streaming a keyed table returns its changelog, with `is_tombstone` marking deletes.
    """
    sources = {}
    for name in streams:
        sources[name] = (
            job.stream(name)
            if name in SCHEMAS
            else _find_output(job, name).read_stream().drop(*_INTERNAL_COLUMNS)
        )
    for name in tables:
        sources[name] = (
            job.table(name)
            if name in SCHEMAS
            else _find_output(job, name).read().drop(*_INTERNAL_COLUMNS)
        )
    return sources


def select(
    query: str, sources: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Plan a SQL query over the named `sources`, binding `:name` parameters from `args`.

    Sources are registered as temporary views only during analysis. Their names must not already be in use.
    """
    spark = next(iter(sources.values())).sparkSession
    view_names = []
    try:
        for name, df in sources.items():
            df.createTempView(quoted(name))
            view_names.append(name)
        return spark.sql(query, dict(args or {}))
    finally:
        for name in view_names:
            spark.catalog.dropTempView(name)


def start_push_query(
    job: Job,
    name: str,
    results: DataFrame,
    on_batch: Callable[[DataFrame], object] | None = None,
) -> RecordLog:
    """Start a stage that appends each result batch to a topic and passes it to the optional `on_batch` callback.

    Topic writes are exactly-once. `on_batch` is at-least-once: it may receive the last batch again after a failure.
    """
    topic = job.topic(name, results.schema)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        topic.append(batch_df, batch_id)
        if on_batch:
            on_batch(topic.read_batch(batch_id))

    job.for_each_batch(name, results, publish_batch)
    return topic


def maintain_aggregate_table(
    job: Job,
    name: str,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    having: str | None = None,
) -> KeyedTable:
    """Start a stage that materialises a streaming aggregate as a table, excluding groups with a null key.

    Pass group filters as `having` rather than in the query, so that groups that stop matching are deleted.
    A SQL HAVING clause would leave their stale rows in the table.
    """
    aggregate_df = aggregate_df.filter(all_not_null(*keys))
    if having:
        aggregate_df = aggregate_df.withColumn(
            TOMBSTONE, ~coalesce(expr(having), lit(False))
        )
    return job.maintain(name, aggregate_df, keys)


def _find_output(job: Job, name: str) -> RecordLog | KeyedTable:
    """Open the topic or keyed table called `name`. If several jobs have one, prefer the job with that name."""
    job_names = job.output_folder.names()
    candidate_paths = [
        f"{job_name}/{kind}/{name}"
        for job_name in job_names
        for kind in ("topics", "tables")
    ]
    existing_paths = [
        path for path in candidate_paths if (job.output_folder / path).exists()
    ]
    matches = [
        path for path in existing_paths if path.startswith(f"{name}/")
    ] or existing_paths
    if len(matches) != 1:
        raise ValueError(
            f"{name!r} must be an input table or one output below {job.output_folder}; found {existing_paths}"
        )
    folder = job.output_folder / matches[0]
    if (folder / CHANGES).exists():
        return KeyedTable.open(folder)
    if "/tables/" in matches[0]:
        raise ValueError(f"{folder} is neither a topic nor a keyed table")
    return RecordLog.open(folder)
