"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from furrow.functions.time import floor_time, add_seconds
from furrow.operators.running import maximum, with_running_aggregates


def build_activity_spans(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: float
) -> DataFrame:
    """Pre-aggregate events into one span per key and time bucket, with `span_start`, `span_last` and `events`.

    Buckets are `gap_seconds` wide, so events in the same bucket always share a session. This reduces a hot
    key to a few rows before the shuffle without changing the resulting sessions.
    """
    return (
        events_df.groupBy(*keys, floor_time(time_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_last"),
            count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    gap_seconds: float,
    detail_cols: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans into sessions, which can themselves be merged with later spans.

    A session has one row per distinct value of `detail_cols`, each with the session's start as
    `span_start`. This keeps distinct counts exact without collecting sets. `ties` lists the tiebreaker
    columns for spans with the same start time.
    """
    is_new_session = col("_reached").isNull() | (
        col("span_start") > add_seconds("_reached", gap_seconds)
    )
    sessionized_df = with_running_aggregates(
        spans_df,
        keys,
        ["span_start", *detail_cols, *ties],
        {"_reached": maximum("span_last").before()},
        {"_session_start": maximum(when(is_new_session, col("span_start")))},
    )
    return sessionized_df.groupBy(
        *keys, *detail_cols, col("_session_start").alias("span_start")
    ).agg(F.max("span_last").alias("span_last"), F.sum("events").alias("events"))
