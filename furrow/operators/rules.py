"""Threshold rules: generate an alert per record and triggered rule, and group consecutive alerts into episodes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnan,
    isnotnull,
    lit,
    struct,
    when,
)

from furrow.functions.columns import any_of
from furrow.operators.running import (
    count,
    last_non_null,
    total,
    with_running_aggregates,
)
from furrow.session import materialize


@dataclass(frozen=True)
class ThresholdRule:
    """An alert rule that fires when `measure` is strictly above, or strictly below, `limit`."""

    alert_type: str
    measure: str
    limit: float
    above: bool
    details: str

    def fires(self) -> Column:
        """Return the alert condition. Null and NaN values never fire.

        NaN is excluded by comparing with infinity: Spark orders NaN above it, and unlike `isnan` the
        comparison can be pushed down to the scan.
        """
        value = col(self.measure)
        return (
            (value > self.limit) & (value <= math.inf)
            if self.above
            else value < self.limit
        )


def generate_alerts(
    df: DataFrame, rules: Sequence[ThresholdRule], pass_through: Column | None = None
) -> DataFrame:
    """Return one row per record and triggered rule, with `alert_type` and `details` added.

    Records matching `pass_through` produce an extra row with both columns null. Uses one scan and no shuffle.
    """
    alert_specs = [(rule.fires(), rule.alert_type, rule.details) for rule in rules]
    if pass_through is not None:
        alert_specs.append((pass_through, None, None))
    conditions, alert_types, details = map(list, zip(*alert_specs))
    rule_indices = array(
        *[when(condition, index) for index, condition in enumerate(conditions)]
    )
    return (
        df.filter(any_of(conditions))
        .withColumn("_rule", explode(rule_indices))
        .filter(isnotnull("_rule"))
        .withColumns(
            {
                "alert_type": get(lit(alert_types), "_rule"),
                "details": get(lit(details), "_rule"),
            }
        )
        .drop("_rule")
    )


def find_alert_episodes(
    df: DataFrame,
    rules: Sequence[ThresholdRule],
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str],
) -> DataFrame:
    """Return one row per episode: a maximal run of consecutive records of a key that trigger a rule.

    Records are ordered by `time_col`, with `ties` as tiebreakers. A null or NaN measure neither extends nor
    ends an episode. The result has the keys, `alert_type`, `episode_no`, `started_at`, `last_alert_at`,
    `cleared_at`, `alerts` and `worst_value`.
    """
    # Gaps and islands: alerts preceded by the same number of non-alerting records form one episode,
    # which the next non-alerting record clears.
    running_aggs, rule_results = {}, []
    for index, rule in enumerate(rules):
        value = col(rule.measure)
        non_alert_count_col = f"_calm_{index}"
        prev_fired_col = f"_fired_{index}"
        fires = when(~isnan(value), rule.fires())
        running_aggs |= {
            non_alert_count_col: total((~fires).cast("int")).before(),
            prev_fired_col: last_non_null(fires).before(),
        }
        rule_result = struct(
            lit(index).alias("rule"),
            coalesce(non_alert_count_col, lit(0)).alias("streak"),
            when(fires, value).alias("alert_value"),
        )
        rule_results.append(when(fires | (~fires & col(prev_fired_col)), rule_result))

    is_alert = isnotnull("alert_value")
    is_above = get(lit([rule.above for rule in rules]), "rule")
    episodes_df = (
        with_running_aggregates(df, keys, [time_col, *ties], running_aggs)
        .select(*keys, time_col, inline(array(*rule_results)))
        .filter(isnotnull("rule"))
        .groupBy(*keys, "rule", "streak")
        .agg(
            F.min(when(is_alert, col(time_col))).alias("started_at"),
            F.max(when(is_alert, col(time_col))).alias("last_alert_at"),
            F.max(when(~is_alert, col(time_col))).alias("cleared_at"),
            F.count("alert_value").alias("alerts"),
            when(is_above, F.max("alert_value"))
            .otherwise(F.min("alert_value"))
            .alias("worst_value"),
        )
    )
    numbered_df = with_running_aggregates(
        materialize(episodes_df), [*keys, "rule"], ["streak"], {"episode_no": count()}
    )
    alert_type = get(lit([rule.alert_type for rule in rules]), "rule").alias(
        "alert_type"
    )
    return numbered_df.select(
        *keys,
        alert_type,
        "episode_no",
        *episodes_df.drop(*keys, "rule", "streak").columns,
    )
