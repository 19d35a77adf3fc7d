"""Convert keyed changelogs to snapshots, filtered changelogs, CDC events or SCD Type 2 history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    first,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from furrow.functions.columns import ColumnOrName, all_not_null, any_of
from furrow.functions.time import descending_time_key
from furrow.operators.running import last_non_null, with_running_aggregates

TOMBSTONE = "is_tombstone"


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Filter out tombstone records and drop the tombstone flag column."""
    return records.filter(~col(TOMBSTONE)).drop(TOMBSTONE)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key by `order`, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, max_by)


def first_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order`. Output is sorted by key within each partition."""
    return _deduplicate_by_key(df, keys, order, min_by)


def latest_changes(
    changes: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest change per key, including tombstones. Changes with a null key are dropped."""
    return latest_by_key(changes.filter(all_not_null(*keys)), keys, order)


def changelog_to_snapshot(
    changes: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Build a snapshot from the latest change per key, excluding keys whose latest change is a tombstone."""
    return drop_tombstones(latest_changes(changes, keys, order))


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changelog from `old_df` to `new_df`. Both must have the same columns and one row per key."""
    row = struct(*new_df.columns)
    paired = (
        old_df.select(*keys, row.alias("old"))
        .unionByName(new_df.select(*keys, row.alias("new")), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[first(side, ignorenulls=True).alias(side) for side in ("old", "new")])
    )
    changed = paired.filter(~col("old").eqNullSafe(col("new")))
    return changed.withColumn("row", coalesce("new", "old")).select(
        "row.*", isnull("new").alias(TOMBSTONE)
    )


def filter_changelog(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    predicate: Column,
) -> DataFrame:
    """Filter a changelog, converting updates that fail `predicate` to tombstones."""
    is_retained = ~col(TOMBSTONE) & coalesce(predicate, lit(False))
    masked_values = {name: when(is_retained, col(name)) for name in value_cols}
    return changes.filter(all_not_null(*keys)).withColumns(
        {TOMBSTONE: ~is_retained, **masked_values}
    )


def classify_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """Classify each change by comparing it with the previous change for the same key.

    Adds `old` (the previous values, null if the key was absent or deleted), `change_kind` (insert, update,
    delete or none) and, for updates, `changed_fields` (comma-separated names of the changed columns).
    """
    version = struct(when(~col(TOMBSTONE), struct(*value_cols)).alias("value"))
    with_previous = with_running_aggregates(
        changes.filter(all_not_null(*keys)),
        keys,
        order,
        {"old": last_non_null(version).before()},
    )
    with_previous = with_previous.withColumn("old", col("old.value"))

    key_existed = col("old").isNotNull()
    is_changed = {name: ~col(name).eqNullSafe(col("old")[name]) for name in value_cols}
    change_kind = (
        when(col(TOMBSTONE), when(key_existed, "delete").otherwise("none"))
        .when(~key_existed, "insert")
        .when(any_of(is_changed.values()), "update")
        .otherwise("none")
    )
    changed_fields = concat_ws(
        ",", *[when(is_changed[name], name) for name in value_cols]
    )
    return with_previous.withColumn("change_kind", change_kind).withColumn(
        "changed_fields", when(col("change_kind") == "update", changed_fields)
    )


def validity_periods(
    changes: DataFrame, keys: Sequence[str], time_col: str, offset_col: str
) -> DataFrame:
    """Return one row per version with `valid_from` and an exclusive `valid_to` (null for the current version).

    Timestamp ties within a key resolve to the highest offset. A tombstone closes a period without opening one.
    """
    descending_order = [descending_time_key(time_col), bitwise_not(offset_col)]
    periods = with_running_aggregates(
        changes.filter(all_not_null(*keys)),
        keys,
        descending_order,
        {"valid_to": last_non_null(time_col).before()},
    )
    has_duration = ~col("valid_to").eqNullSafe(col(time_col))
    return (
        periods.filter(has_duration & ~col(TOMBSTONE))
        .withColumnRenamed(time_col, "valid_from")
        .drop(TOMBSTONE)
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(df.columns)
