"""Per-minute maximum temperatures and reports on dropped late readings. Stream time is tracked per partition."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from furrow.functions.time import DAY, HOUR, MINUTE, millis_between
from furrow.operators.windows import (
    StreamTimeSpec,
    GracePeriodWindows,
    seeded_max,
    with_tumbling_window,
)
from furrow.plans.temperature.readings import (
    TEMPERATURE_TELEMETRY,
    TEMPERATURE_TOPIC,
    filter_keyed_readings,
)
from furrow.sinks.tables import KeyedTable
from furrow.sources.tables import POSITION_COLUMNS, read_table
from furrow.streaming.job import Job, Settings
from furrow.streaming.state import (
    BY_WINDOW_DAY,
    LateRecordFilter,
    merge_window_aggregates,
)

GRACE_CANDIDATES = (0, 10, MINUTE, 5 * MINUTE, HOUR, DAY)

PARTITION_STREAM_TIME = StreamTimeSpec(["log_partition"], "log_offset", "record_ts")

MAXIMA_TOPIC = f"{TEMPERATURE_TOPIC}-max-temperature"
TIMED_READING_COLUMNS = (*POSITION_COLUMNS, "record_ts", "record_key", "temperature")
DEVICE_WINDOW_KEYS = ("record_key", "window_start")
MAXIMUM_SCHEMA = "window_start timestamp, record_ts timestamp, record_value string"


def revise_maxima(
    clocks: LateRecordFilter,
    maxima: KeyedTable,
    start_from: int | None,
    readings: DataFrame,
    batch_id: int,
) -> None:
    """Merge on-time readings into each window's maximum temperature (stored as text) and latest timestamp."""
    max_value = seeded_max(col("record_value").cast("int"), start_from).cast("string")
    with clocks.on_time(readings, batch_id) as on_time_readings:
        updates = on_time_readings.withColumnRenamed("temperature", "record_value")
        merge_window_aggregates(
            maxima,
            updates,
            batch_id,
            {"record_ts": F.max("record_ts"), "record_value": max_value},
        )


def max_temperature(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
    grace_seconds: float = 0,
    start_from: int | None = 0,
) -> DataFrame:
    """Maintain each device's maximum temperature per window and publish every update as text.

    Each maximum is seeded with `start_from`, so by default a window with only negative readings yields "0".
    Pass None for the true maximum. Readings that arrive after their window has closed are dropped.
    """
    with Job("max_temperature", spark, data_dir, settings) as job:
        job.pin(
            window_seconds=window_seconds,
            grace_seconds=grace_seconds,
            start_from=start_from,
        )
        readings = filter_keyed_readings(
            job.stream(TEMPERATURE_TELEMETRY, in_order=True)
        ).select(*TIMED_READING_COLUMNS)
        windows = GracePeriodWindows(
            PARTITION_STREAM_TIME, window_seconds, [grace_seconds]
        )
        late_filter = LateRecordFilter(job, TEMPERATURE_TELEMETRY, windows, readings)
        maxima = job.revised_topic(
            MAXIMA_TOPIC,
            f"record_key string, {MAXIMUM_SCHEMA}",
            DEVICE_WINDOW_KEYS,
            BY_WINDOW_DAY,
        )
        job.for_each_in_order(
            "maxima",
            readings,
            "log_offset",
            partial(revise_maxima, late_filter, maxima, start_from),
        )
    return maxima.read().select(
        *DEVICE_WINDOW_KEYS, col("record_value").alias("max_temperature")
    )


def late_readings(
    spark: SparkSession, data_dir: str, *, window_seconds: float = MINUTE
) -> DataFrame:
    """Return the readings that would be dropped with no grace period, with their lateness in milliseconds."""
    readings = PARTITION_STREAM_TIME.with_stream_time(
        filter_keyed_readings(read_table(spark, data_dir, TEMPERATURE_TELEMETRY))
    )
    late_records = with_tumbling_window(readings, "record_ts", window_seconds).filter(
        col("stream_time") >= col("window_end")
    )
    late_by_ms = millis_between("window_end", "stream_time").alias("late_by_ms")
    return late_records.select(
        *POSITION_COLUMNS,
        "record_key",
        "record_ts",
        "window_end",
        "stream_time",
        late_by_ms,
    )


def grace_period_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    window_seconds: float = MINUTE,
    graces: Sequence[int] = GRACE_CANDIDATES,
) -> DataFrame:
    """Count the dropped readings and affected device windows for each candidate grace period in a single pass."""
    windows = GracePeriodWindows(PARTITION_STREAM_TIME, window_seconds, graces)
    readings = windows.judge(
        filter_keyed_readings(read_table(spark, data_dir, TEMPERATURE_TELEMETRY))
    )
    # Readings that are on time under the shortest grace period only count toward the total, so they share one group.
    window_key = when(windows.is_late(min(graces)), struct("record_key", "window_end"))
    dropped_counts = array(*[count_if(windows.is_late(grace)) for grace in graces])
    window_counts = readings.groupBy(window_key).agg(
        count("*").alias("readings"), dropped_counts.alias("dropped")
    )
    grace_metrics = [
        struct(
            lit(grace).alias("grace_seconds"),
            coalesce(F.sum(col("dropped")[index]), lit(0)).alias("dropped_readings"),
            count_if(col("dropped")[index] > 0).alias("affected_windows"),
            coalesce(F.sum(col("dropped")[index]) / F.sum("readings"), lit(0.0)).alias(
                "dropped_share"
            ),
        )
        for index, grace in enumerate(graces)
    ]
    return window_counts.agg(inline(array(*grace_metrics)))
