"""Tumbling windows and per-record late data detection based on stream time.

Spark's watermark is global to the query and advances only between micro-batches, so the records it
drops depend on batch boundaries. Stream time advances per record, so the result depends only on the
contents of the log.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, posexplode, when

from furrow.functions.columns import ColumnOrName
from furrow.functions.time import floor_time, descending_time_key, add_seconds
from furrow.operators.joins import lookup_join
from furrow.operators.running import maximum, minimum, with_running_aggregates
from furrow.session import materialize

WINDOW_COLUMNS = ("window_start", "window_end")


def with_tumbling_window(
    df: DataFrame, time_col: ColumnOrName, window_seconds: float
) -> DataFrame:
    """Add `window_start` (inclusive) and `window_end` (exclusive) for each row's epoch-aligned window."""
    start = floor_time(time_col, window_seconds)
    return df.withColumns(
        {"window_start": start, "window_end": add_seconds(start, window_seconds)}
    )


def seeded_max(value: ColumnOrName, seed: float | None) -> Column:
    """Return the group maximum with `seed` as the initial value, or the plain maximum if `seed` is None."""
    return F.max(value) if seed is None else greatest(F.max(value), lit(seed))


@dataclass(frozen=True)
class StreamTimeSpec:
    """The columns that define stream time: the maximum `time` of records with the same `keys` and a lower `offset`."""

    keys: Sequence[str]
    offset: str
    time: str

    def with_stream_time(self, df: DataFrame) -> DataFrame:
        """Add `stream_time` to a complete log.

        This requires a sort. Use `GracePeriodWindows` to detect late records without sorting them.
        """
        return with_running_aggregates(
            df, self.keys, [self.offset], {"stream_time": maximum(self.time).before()}
        )

    def furthest(self) -> list[Column]:
        """Return aggregates for a group's maximum offset and time, aliased to the original column names."""
        return [F.max(name).alias(name) for name in (self.offset, self.time)]


@dataclass(frozen=True)
class GracePeriodWindows:
    """Tumbling windows that close when stream time reaches the window end plus a grace period.

    Each window closes at a specific offset, and its records after that offset are late. The closing offsets
    come from an aggregate with one row per stream-time key and window, so the records are neither sorted
    nor shuffled. Several grace periods can be evaluated together for comparison.
    """

    clock: StreamTimeSpec
    seconds: float
    graces: Sequence[float] = (0,)

    def judge(self, df: DataFrame, crossings_df: DataFrame | None = None) -> DataFrame:
        """Add each record's window bounds and the closing offsets used by `is_late`.

        If `crossings_df` is omitted, it is computed from `df` with `crossings`.
        """
        crossings_df = (
            materialize(self.crossings(df)) if crossings_df is None else crossings_df
        )
        min_offsets = {
            name: minimum(name) for name in map(self._closed_at, self.graces)
        }
        join_keys = [*self.clock.keys, "window_end"]
        closing_offsets_df = with_running_aggregates(
            crossings_df,
            self.clock.keys,
            [descending_time_key("window_end")],
            min_offsets,
        )
        windowed_df = with_tumbling_window(df, self.clock.time, self.seconds)
        return lookup_join(
            windowed_df,
            closing_offsets_df.select(*join_keys, *min_offsets),
            join_keys,
            "left",
            no_larger_than=crossings_df,
        )

    def is_late(self, grace: float | None = None) -> Column:
        """Return a condition that is true for records that arrived after their window closed.

        Requires the columns added by `judge`. `grace` defaults to the first configured grace period.
        """
        closing_offset = col(
            self._closed_at(self.graces[0] if grace is None else grace)
        )
        return closing_offset.isNotNull() & (col(self.clock.offset) > closing_offset)

    def crossings(self, df: DataFrame) -> DataFrame:
        """Aggregate a log to one row per stream-time key and `window_end`, enough to determine when windows close.

        For each grace period, the row holds the first offset of a record that closes all windows up to
        that `window_end` and no later ones.
        """
        spec = self.clock
        last_closed_ends = [
            floor_time(add_seconds(spec.time, -grace), self.seconds)
            for grace in self.graces
        ]
        record_window_end = add_seconds(
            floor_time(spec.time, self.seconds), self.seconds
        )
        first_offsets = {
            self._closed_at(grace): F.min(
                when(col("_place") == index, col(spec.offset))
            )
            for index, grace in enumerate(self.graces)
        }
        window_ends = posexplode(array(*last_closed_ends, record_window_end)).alias(
            "_place", "window_end"
        )
        return (
            df.select(*spec.keys, spec.offset, spec.time, window_ends)
            .groupBy(*spec.keys, "window_end")
            .agg(
                *[offset.alias(name) for name, offset in first_offsets.items()],
                *spec.furthest(),
            )
        )

    def _closed_at(self, grace: float) -> str:
        return f"_closed_at_{list(self.graces).index(grace)}"
