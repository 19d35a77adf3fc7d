"""Build an index of archived captures, ordered by URL and time, using an external merge sort.

Each task that reads archives sorts its captures into a run. The key space is then partitioned into ranges of bounded
size, and one task per range merges its slice of every run using a loser tree. Partitioning uses the full sort key
to avoid skew, so a URL with millions of captures is spread across many ranges.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from furrow.functions.columns import ColumnOrName
from furrow.llm.frames import run_starts
from furrow.llm.loser_tree import merge_runs
from furrow.llm.words import or_empty
from furrow.operators.joins import lookup_join
from furrow.operators.running import total, with_running_aggregates
from furrow.session import Intermediates, materialize

_ORDER = ("url_key", "captured_at", "page_id", "archive", "offset")
_DETAIL_COLUMNS = ("url", "record_type", "payload_bytes", "payload_digest", "refers_to")

# Captures the host, port, path and query; ignores the scheme, user info and fragment.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: ColumnOrName) -> Column:
    """Canonicalize a URL to a SURT-style key such as `com,example,shop)/cart?a=1&b=2`. Null becomes an empty string.

    Lowercases the URL, strips the scheme, user info, `www.`, default port, trailing slash and fragment, and sorts the
    query parameters. The host is reversed so that a site and its subdomains sort together.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = reverse(split(regexp_replace(host, r"^www\d*\.|\.\z", ""), r"\."))
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    key = concat(
        array_join(host_labels, ","),
        regexp_replace(port, r"^:(80|443)?\z", ""),
        lit(")/"),
        regexp_replace(path, r"^/|/\z", ""),
        regexp_replace(sorted_query, r"(?s)^(?=.)", "?"),
    )
    return or_empty(key)


def write_capture_index(
    captures: DataFrame, path: str, *, range_rows: int = 200_000
) -> DataFrame:
    """Index the output of `read_archives` in a new directory and return the index. Captures are stored in `entries`.

    Rows are sorted by `url_key`, `captured_at`, `page_id`, `archive` and `offset`, nulls first. The result also
    includes each capture's global `position` and its `visit` number within its URL's history, both zero-based.
    Duplicate captures get separate positions. Each task merges about `range_rows` captures.
    """
    spark = captures.sparkSession
    entries = captures.withColumn("url_key", url_key("url")).select(
        *_ORDER, *_DETAIL_COLUMNS
    )
    schema = (
        f"{entries.schema.toNullable().toDDL()}, range int, position long, visit long"
    )
    with Intermediates():
        # Row IDs store the partition ID in their high bits, so they identify both the run and the position within it.
        runs = materialize(
            entries.sortWithinPartitions(*_ORDER).withColumn(
                "place", monotonically_increasing_id()
            )
        )
        num_ranges = max(
            math.ceil(runs.count() / range_rows), spark.sparkContext.defaultParallelism
        )
        runs.repartitionByRange(num_ranges, *_ORDER).mapInArrow(
            _merge_range, schema
        ).write.parquet(f"{path}/entries")
        _range_offsets(
            spark.read.schema(schema).parquet(f"{path}/entries")
        ).write.parquet(f"{path}/ranges")
    return read_capture_index(spark, path)


def read_capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index at `path` from any session, returning the same rows as `write_capture_index`."""
    entries, offsets = (
        spark.read.parquet(f"{path}/{name}") for name in ("entries", "ranges")
    )
    visit_offset = when(
        col("url_key") == col("first_key"), col("visits_before")
    ).otherwise(0)
    return lookup_join(entries, offsets, ["range"]).select(
        *_ORDER,
        *_DETAIL_COLUMNS,
        (col("position") + zeroifnull("rows_before")).alias("position"),
        (col("visit") + visit_offset).alias("visit"),
    )


def capture_history(index: DataFrame, url: str | None) -> DataFrame:
    """Return captures with the same canonical key as `url`, oldest first. The scan prunes non-matching row groups."""
    return index.filter(col("url_key") == url_key(lit(url).cast("string"))).orderBy(
        "visit"
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    entries = pa.Table.from_batches(batches).sort_by("place")
    keys = list(
        zip(*[_to_sort_keys(entries[name]) for name in _ORDER], range(len(entries)))
    )
    starts = run_starts(entries["place"].to_numpy() >> 33).tolist()
    runs = [keys[start:end] for start, end in zip(starts, [*starts[1:], len(keys)])]
    merged = entries.take([key[-1] for key in merge_runs(runs)]).drop_columns("place")

    position = np.arange(len(merged))
    url_starts = run_starts(merged["url_key"].to_numpy())
    index_columns = {
        "range": np.full(len(merged), TaskContext.get().partitionId(), np.int32),
        "position": position,
        "visit": position
        - np.repeat(url_starts, np.diff(url_starts, append=len(merged))),
    }
    for name, values in index_columns.items():
        merged = merged.append_column(name, [values])
    yield from merged.to_batches()


def _to_sort_keys(column: pa.ChunkedArray) -> list:
    """Convert a column to Python values that follow Spark's sort order."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return pc.fill_null(column, "").to_numpy().tolist()
    return (
        pc.fill_null(column.cast(pa.int64()), np.iinfo(np.int64).min)
        .to_numpy()
        .tolist()
    )


def _range_offsets(index: DataFrame) -> DataFrame:
    """Compute each range's local-to-global offsets: the count of preceding captures, overall and for its first URL."""
    ranges = materialize(
        index.groupBy("range").agg(
            count("*").alias("rows"),
            F.min("url_key").alias("first_key"),
            F.max(struct("url_key", "visit")).alias("last"),
        )
    )
    # Only a range's first URL can have captures in earlier ranges, and those are always at the end of each range.
    visits = (col("last.visit") + 1).alias("visits")
    ends = ranges.select("last.url_key", "range", lit(True).alias("is_end"), visits)
    starts = ranges.select("first_key", "range", lit(False), lit(0))
    visit_offsets = with_running_aggregates(
        ends.union(starts),
        ["url_key"],
        ["range", "is_end"],
        {"visits_before": total("visits")},
    )
    offsets = with_running_aggregates(
        ranges, [], ["range"], {"rows_before": total("rows").before()}
    )
    offsets = offsets.join(visit_offsets.filter(~col("is_end")), "range")
    return offsets.select("range", "first_key", "rows_before", "visits_before")
