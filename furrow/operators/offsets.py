"""Consumer offsets, unread records and consumer lag for topic partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
)

from furrow.functions.columns import all_of
from furrow.operators.changelog import latest_by_key
from furrow.operators.joins import Lookup, fits_broadcast
from furrow.operators.running import maximum, minimum, total, with_running_aggregates
from furrow.session import materialize

PARTITION = ("topic", "log_partition")

_MAX_PUSHDOWN_OFFSETS = 64


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds to a lower offset."""
    keys = ["consumer_group", *PARTITION]
    return latest_by_key(commits, keys, ["committed_at", "next_offset"]).select(
        *keys, "next_offset"
    )


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return the offset of each partition's last record as `start_offset`."""
    return records.groupBy(*PARTITION).agg(F.max("log_offset").alias("start_offset"))


class StartOffsets:
    """Per-partition start offsets. Partitions with a missing or null `start_offset` start at the earliest record."""

    def __init__(self, start_offsets: DataFrame):
        self._starts = Lookup(start_offsets, PARTITION)
        self._pushed = start_offsets.filter(col("start_offset").isNotNull()).take(
            _MAX_PUSHDOWN_OFFSETS
        )

    @property
    def scan_filter(self) -> Column:
        """A pushdown predicate with literal offsets for a subset of partitions, so the scan can skip earlier records."""
        return all_of(
            (col("topic") != row.topic)
            | (col("log_partition") != row.log_partition)
            | (col("log_offset") >= row.start_offset)
            for row in self._pushed
        )

    def unread(self, records: DataFrame) -> DataFrame:
        """Return the records at or after their partition's start offset, with `start_offset` added."""
        enriched = self._starts.enrich(records.filter(self.scan_filter), "left")
        return enriched.filter(
            col("start_offset").isNull() | (col("log_offset") >= col("start_offset"))
        )


def with_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Add `last_offset`, `lag_records` and `oldest_unread` to each commit. Offsets may have gaps.

    Commits and records are unioned and aggregated in descending offset order per partition, so each record
    is counted once regardless of how many consumer groups have yet to read it.
    """
    offset_ranges = materialize(_aggregate_offset_ranges(records, commits))
    merged = commits.withColumns(
        {"_offset": col("next_offset"), "_is_commit": lit(True)}
    ).unionByName(
        offset_ranges.withColumn("_is_commit", lit(False)), allowMissingColumns=True
    )
    descending_order = [col("_offset").isNull(), bitwise_not("_offset"), "_is_commit"]
    lag_aggs = {
        "last_offset": maximum("last_offset").overall(),
        "lag_records": total(coalesce("lag_records", lit(0))),
        "oldest_unread": minimum("oldest_unread"),
    }
    return (
        with_running_aggregates(merged, PARTITION, descending_order, lag_aggs)
        .filter("_is_commit")
        .select(*commits.columns, *lag_aggs)
    )


def _aggregate_offset_ranges(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per range between committed offsets, or one per record if `commits` is too large to broadcast."""
    range_id = col("log_offset")
    if fits_broadcast(commits):
        committed_offsets = commits.groupBy(*PARTITION).agg(
            collect_set("next_offset").alias("_marks")
        )
        records = records.join(broadcast(committed_offsets), list(PARTITION))
        range_id = size(F.filter("_marks", lambda offset: offset <= col("log_offset")))
    return records.groupBy(*PARTITION, range_id.alias("_stretch")).agg(
        F.min("log_offset").alias("_offset"),
        F.max("log_offset").alias("last_offset"),
        count("*").alias("lag_records"),
        F.min("record_ts").alias("oldest_unread"),
    )
