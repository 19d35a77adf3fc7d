"""DataFrame and Arrow helpers shared by the corpus operators."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

from furrow.operators.joins import fits_broadcast
from furrow.session import session_defaults


def nest(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a `row` struct alongside `working_cols` to avoid name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in working_cols.items()]
    )


def unnest(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns packed by `nest` and append `added_cols`, which replace any columns of the same name."""
    original_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in original_cols], *added_cols
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure `df` and add a broadcast hint if it is small enough; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, since the JVM and Python each hold several copies of a batch."""
    return session_defaults(
        rows.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    )


def release_memory() -> None:
    """Release unused memory to the OS. An idle Python worker would otherwise retain its peak usage alongside the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in all `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Yield each group of a partition sorted by numeric `keys`. Much cheaper than one Python UDF call per group."""
    buffer, current_key = [], None
    for batch in batches:
        columns = [batch[name].to_numpy() for name in keys]
        starts = run_starts(*columns).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
        release_memory()
    if buffer:
        yield pa.Table.from_batches(buffer)
        release_memory()
