"""Topic health reports: producer traffic, key distribution and consumer lag."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from furrow.functions.placement import partition_for_key
from furrow.functions.text import header_text, key_hex, lower_hex, total_bytes
from furrow.operators.joins import lookup_join
from furrow.operators.offsets import PARTITION, get_latest_commits, with_lag
from furrow.session import materialize
from furrow.sources.tables import TOPIC_RECORDS, read_table

# Counters in the frequent-items sketch per potential hot key. With 64, the count error is at
# most 5% of the hot-key threshold.
_COUNTERS_PER_HOT_KEY = 64


def records_by_client(
    spark: SparkSession, data_dir: str, *, header: str = "client"
) -> DataFrame:
    """Aggregate each topic's traffic by the producer client identified in the record headers."""
    records = read_table(spark, data_dir, TOPIC_RECORDS)
    return records.groupBy("topic", header_text("headers", header).alias("client")).agg(
        count("*").alias("records"),
        total_bytes("record_value").alias("value_bytes"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's size, offset range and skew (record count relative to the topic average)."""
    partitions = read_table(spark, data_dir, TOPIC_RECORDS).groupBy(*PARTITION)
    return partitions.agg(
        count("*").alias("records"),
        count_if(isnull("record_value")).alias("tombstones"),
        total_bytes("record_value").alias("value_bytes"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    ).withColumn(
        "load_factor", col("records") / avg("records").over(Window.partitionBy("topic"))
    )


def key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with records outside their default hash partition, which breaks per-key ordering and joins."""
    records = read_table(spark, data_dir, TOPIC_RECORDS)
    partition_counts = materialize(
        records.groupBy("topic").agg(
            count_distinct("log_partition").alias("partitions")
        )
    )
    key_counts = (
        records.filter(isnotnull("record_key"))
        .groupBy("topic", "record_key", "log_partition")
        .count()
    )
    is_misplaced = col("log_partition") != col("expected_partition")
    return (
        lookup_join(key_counts, partition_counts, ["topic"])
        .withColumn(
            "expected_partition", partition_for_key("record_key", col("partitions"))
        )
        .groupBy("topic", "record_key", "expected_partition")
        .agg(
            F.sum("count").alias("records"),
            F.sum(when(is_misplaced, col("count"))).alias("misplaced"),
            count("*").cast("int").alias("partitions_used"),
        )
        .filter(col("misplaced") > 0)
        .select(
            "topic",
            key_hex(),
            "expected_partition",
            "records",
            "misplaced",
            "partitions_used",
        )
    )


def hot_keys_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.015
) -> DataFrame:
    """Find hot keys that cause partition skew: those with an estimated `share` or more of a topic's keyed records.

    Each task keeps a fixed-size sketch per topic, which avoids shuffling by key.
    """
    max_hot_keys = math.ceil(1 / share) + 1
    num_counters = max_hot_keys * _COUNTERS_PER_HOT_KEY
    top_keys = call_function(
        "approx_top_k", lower_hex("record_key"), lit(max_hot_keys), lit(num_counters)
    )
    return (
        read_table(spark, data_dir, TOPIC_RECORDS)
        .filter(isnotnull("record_key"))
        .groupBy("topic")
        .agg(count("*").alias("topic_total"), inline(top_keys))
        .filter(col("count") >= col("topic_total") * share)
        .select(
            "topic",
            col("item").alias("key_hex"),
            "topic_total",
            col("count").alias("estimated_records"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag: the number of stored records left to consume after a restart."""
    commits = get_latest_commits(read_table(spark, data_dir, "consumer_offsets"))
    return with_lag(commits, read_table(spark, data_dir, TOPIC_RECORDS))
