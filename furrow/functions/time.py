"""Event-time arithmetic. Durations are in seconds, and results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    when,
)

from furrow.functions.columns import ColumnOrName, any_of, as_column, floor_div, let

MILLISECOND = 0.001
MINUTE = 60
HOUR = 3600
DAY = 86400

_MAX_RANGES = 32
_EPOCH = datetime(1970, 1, 1)
_LOCAL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_to_micros(seconds: float) -> int:
    return round(seconds * 1_000_000)


def timestamp_literal(value: str | datetime) -> Column:
    """Build a timestamp literal from an ISO string or datetime. Values without a time zone are treated as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return _from_micros((value - _EPOCH) // timedelta(microseconds=1))


def collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate a timestamp aggregate over `df` and return it as a literal to allow predicate pushdown."""
    return _from_micros(df.agg(unix_micros(aggregate)).first()[0])


def build_time_range_filter(
    df: DataFrame, time_col: str, margin_seconds: float = 0
) -> Column:
    """Build a pushdown-friendly predicate covering the ranges of `time_col` in `df`, padded by `margin_seconds`.

    Each day gets its own range, so one outlier timestamp cannot widen the filter to years. If there are
    too many days, longer periods are used.
    """
    period = DAY
    bounds = [unix_micros(F.min(time_col)), unix_micros(F.max(time_col))]
    while (
        len(
            ranges := df.groupBy(window_index(time_col, period))
            .agg(*bounds)
            .take(_MAX_RANGES + 1)
        )
        > _MAX_RANGES
    ):
        period *= _MAX_RANGES
    return any_of(
        col(time_col).between(
            add_seconds(_from_micros(start), -margin_seconds),
            add_seconds(_from_micros(end), margin_seconds),
        )
        for _, start, end in ranges
    )


def add_seconds(time: ColumnOrName, seconds: float) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(time) + seconds_to_micros(seconds))


def floor_time(time: ColumnOrName, seconds: float) -> Column:
    """Round `time` down to the start of its epoch-aligned window of length `seconds`."""
    if seconds_to_micros(seconds) <= 0:
        raise ValueError(f"a window must have a positive length, not {seconds} seconds")
    epoch_micros = unix_micros(time)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(seconds_to_micros(seconds)))
    )


def window_index(time: ColumnOrName, seconds: float) -> Column:
    """Return the index of the window of length `seconds` that contains `time`, counted from the epoch."""
    return floor_div(unix_micros(time), seconds_to_micros(seconds))


def time_of_day_bucket(time: ColumnOrName, seconds: int) -> Column:
    """Return the zero-based bucket of `time` within its UTC day, using buckets of length `seconds`."""
    return pmod(window_index(time, seconds), lit(DAY // seconds)).cast("int")


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(time, DAY).cast("int"))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in milliseconds, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def descending_time_key(time: ColumnOrName) -> Column:
    """Return a sort key that orders `time` descending, for operators that only sort ascending."""
    return bitwise_not(unix_micros(time))


def from_epoch_millis(millis: ColumnOrName, first_year: int = 1) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years `first_year` to 9999."""
    return when(_in_year_range(millis, first_year), timestamp_millis(millis))


def local_from_epoch_millis(millis: ColumnOrName, first_year: int = 1) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ, returning null outside the years `first_year` to 9999."""
    elapsed = expr("INTERVAL '0.001' SECOND") * as_column(millis)
    return when(_in_year_range(millis, first_year), expr(_LOCAL_EPOCH) + elapsed)


def local_to_epoch_millis(time: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to milliseconds since 1970-01-01 00:00, rounded down."""
    seconds = (as_column(time) - expr(_LOCAL_EPOCH)).cast("decimal(20,6)")
    return floor_div((seconds * 1_000_000).cast("long"), 1000)


def parse_utc(text: ColumnOrName, pattern: str) -> Column:
    """Parse text as a UTC timestamp, returning null unless it is a valid time that matches `pattern` exactly."""
    parsed = try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X"))
    return let(
        parsed, lambda time: when(_in_year_range(unix_millis(time), first_year=1), time)
    )


def _from_micros(epoch_micros: int | None) -> Column:
    return timestamp_micros(lit(epoch_micros).cast("long"))


def _in_year_range(millis: ColumnOrName, first_year: int) -> Column:
    start = datetime(first_year, 1, 1)
    end = datetime.max
    one_ms = timedelta(milliseconds=1)
    return as_column(millis).between(
        (start - _EPOCH) // one_ms, (end - _EPOCH) // one_ms
    )
