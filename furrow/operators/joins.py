"""Lookup, as-of and time-range joins for event data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from furrow.functions.columns import all_of, all_not_null
from furrow.functions.time import descending_time_key, add_seconds
from furrow.operators.chunks import plan_chunks
from furrow.operators.running import (
    last_non_null,
    maximum,
    minimum,
    total,
    with_running_aggregates,
)

BROADCAST_BYTES_OPTION = "spark.furrow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(table: DataFrame) -> bool:
    """Scan `table` and return whether its estimated size is within `spark.furrow.broadcastBytes`."""
    max_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_OPTION, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes = lit(8 * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


class Lookup:
    """A lookup table with one row per key, whose size is estimated once for reuse across event batches.

    Small tables are broadcast. Large tables use a shuffle join, except for keys that are hot in the
    events. Hot keys are few by construction, so their lookup rows are broadcast to avoid shuffling the
    skewed events. If given, `no_larger_than` is a cheaper table to scan whose size is used as an upper bound.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        no_larger_than: DataFrame | None = None,
    ):
        self._table = table
        self._keys = list(keys)
        self._is_small = fits_broadcast(
            table if no_larger_than is None else no_larger_than
        )

    def enrich(self, events: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup columns onto `events`. With `how="left"`, unmatched events are kept with nulls."""
        if how not in ("inner", "left"):
            raise ValueError(f"a lookup join is 'inner' or 'left', not {how!r}")
        if self._is_small:
            return events.join(broadcast(self._table), self._keys, how)
        chunk_plan = plan_chunks(events, self._keys)
        if chunk_plan is None:
            return events.join(self._table, self._keys, how)
        skewed_df = events.filter(chunk_plan.is_heavy).join(
            broadcast(self._table.filter(chunk_plan.is_heavy)), self._keys, how
        )
        return skewed_df.unionByName(
            events.filter(~chunk_plan.is_heavy).join(self._table, self._keys, how)
        )


def lookup_join(
    events: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Run a one-off join of `events` to a lookup table with one row per key; see `Lookup`."""
    return Lookup(table, keys, no_larger_than).enrich(events, how)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `df` with a null-safe semi join on all columns of `keys_df`.

    With `how="left_anti"`, return the unmatched rows instead.
    """
    aliases = {name: f"_wanted_{name}" for name in keys_df.columns}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return df.join(keys_df.distinct().withColumnsRenamed(aliases), join_condition, how)


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    version_time_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Adds `version`, a struct of the version's non-key columns (null if no version existed yet), and
    `key_known`, which is true if the key has a version at any time. Timestamp ties resolve to the
    version with the highest `tiebreakers`; both sides must have those columns.

    Both sides are unioned and processed in one ordered pass, so events never fan out across versions.
    """
    version_struct = struct(*[name for name in versions.columns if name not in keys])
    changes = versions.filter(all_not_null(*keys, version_time_col)).select(
        *keys,
        *tiebreakers,
        col(version_time_col).alias("_time"),
        lit(False).alias("_is_event"),
        version_struct.alias("version"),
    )
    merged = events.withColumns(
        {"_time": col(event_time_col), "_is_event": lit(True)}
    ).unionByName(changes, allowMissingColumns=True)
    version_aggs = {
        "version": last_non_null("version"),
        "key_known": maximum(when(~col("_is_event"), True)).overall(),
    }
    matched = with_running_aggregates(
        merged, keys, ["_time", "_is_event", *tiebreakers], version_aggs
    )
    return (
        matched.filter("_is_event")
        .withColumn("key_known", isnotnull("key_known"))
        .drop("_time", "_is_event")
    )


def with_lookback_matches(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: float,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Count the same-key candidates in the `lookback_seconds` before each event, including both endpoints.

    Adds `partner_count` and `first_partner_at`. A sweep in descending time order avoids a pairwise join: each
    candidate enters the count at its time plus the lookback and exits just before its own time. If any candidate
    matches, so does the earliest one entered so far. `tiebreakers` distinguishes events with equal timestamps.
    """
    enter_phase, query_phase, exit_phase = 0, 1, 2

    def build_marker(timestamp, phase, delta):
        return struct(
            timestamp.alias("_time"),
            lit(phase).alias("_phase"),
            lit(delta).alias("_change"),
        )

    markers = candidates.filter(all_not_null(*keys, time_col)).select(
        *keys,
        *tiebreakers,
        time_col,
        inline(
            array(
                build_marker(add_seconds(time_col, lookback_seconds), enter_phase, 1),
                build_marker(col(time_col), exit_phase, -1),
            )
        ),
    )
    queries = events.withColumns(
        {"_time": col(time_col), "_phase": lit(query_phase), "_change": lit(0)}
    )
    candidate_time = when(col("_phase") == enter_phase, col(time_col))
    aggregated = with_running_aggregates(
        queries.unionByName(markers, allowMissingColumns=True),
        keys,
        [descending_time_key("_time"), "_phase", *tiebreakers],
        {
            "partner_count": total("_change"),
            "first_partner_at": minimum(candidate_time),
        },
    )
    return (
        aggregated.filter(col("_phase") == query_phase)
        .withColumn(
            "first_partner_at", when(col("partner_count") > 0, col("first_partner_at"))
        )
        .drop("_time", "_phase", "_change")
    )
