"""Reports on the sales table, and audits of its loads and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from furrow.functions.columns import all_not_null, floor_div
from furrow.functions.money import revenue, sum_or_zero
from furrow.functions.time import (
    DAY,
    HOUR,
    floor_time,
    timestamp_literal,
    descending_time_key,
    seconds_to_micros,
    add_seconds,
    utc_date,
)
from furrow.operators.joins import lookup_join
from furrow.operators.ranking import top_n_per_group
from furrow.operators.running import minimum, with_running_aggregates
from furrow.plans.sales.loading import join_feed_with_stored
from furrow.plans.sales.table import SALES_TABLE, TRANSACTION_FEED, feed_to_sales
from furrow.session import materialize
from furrow.sources.tables import read_table

_HOURS_PER_DAY = DAY // HOUR

# Pseudocount added to each hour of the day to smooth the daily profile when data is sparse.
_PRIOR_SALES = 10


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll sales up to hourly, daily and grand totals, per category and across all categories (null category).

    Sales are pre-aggregated by hour and product, so the six grouping sets expand that result, not the full table.
    """
    measures = {
        "sale_count": lit(1),
        "total_quantity": col("quantity"),
        "total_revenue": revenue(),
    }
    hourly = (
        read_table(spark, data_dir, SALES_TABLE)
        .groupBy(floor_time("sold_at", HOUR).alias("hour"), "category", "product_id")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .withColumn("day", floor_time("hour", DAY))
    )
    grouping_sets = [
        period + category
        for period in (["hour"], ["day"], [])
        for category in (["category"], [])
    ]
    rollup = hourly.groupingSets(grouping_sets, "hour", "day", "category").agg(
        *[F.sum(name).alias(name) for name in measures],
        count_distinct("product_id").alias("products")
    )
    grain = (
        when(isnotnull("hour"), "hour")
        .when(isnotnull("day"), "day")
        .otherwise("all")
        .alias("grain")
    )
    return rollup.select(
        grain,
        coalesce("hour", "day").alias("period_start"),
        "category",
        *measures,
        "products"
    )


def top_products(spark: SparkSession, data_dir: str, *, places: int = 3) -> DataFrame:
    """Rank the products with the highest revenue in each category and day."""
    products = (
        read_table(spark, data_dir, SALES_TABLE)
        .groupBy(utc_date("sold_at").alias("sale_date"), "category", "product_id")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            F.sum(revenue()).alias("total_revenue"),
        )
    )
    ranked = top_n_per_group(
        products,
        ["sale_date", "category"],
        [desc("total_revenue"), "product_id"],
        places,
    )
    return ranked.select(
        "sale_date",
        "category",
        "place",
        "product_id",
        "total_quantity",
        "total_revenue",
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and revenue between the transaction feed and the sales table."""
    sales = feed_to_sales(read_table(spark, data_dir, TRANSACTION_FEED))
    priced_sales = sales.filter(all_not_null("transaction_id", "quantity", "price"))
    feed, stored = col("feed"), col("stored")
    status = (
        when(stored.isNull(), "feed_only")
        .when(feed.isNull(), "table_only")
        .when(feed == stored, "equal")
        .otherwise("different")
    )
    return (
        join_feed_with_stored(priced_sales, read_table(spark, data_dir, SALES_TABLE))
        .groupBy(utc_date("sold_at").alias("sale_date"), status.alias("match_status"))
        .agg(
            count("*").alias("pairs"),
            sum_or_zero(revenue(feed["price"], feed["quantity"])).alias("feed_revenue"),
            sum_or_zero(revenue(stored["price"], stored["quantity"])).alias(
                "table_revenue"
            ),
        )
    )


def cursor_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales per hour that an export with a `sold_at`-only cursor would miss when polling after every commit.

    The cursor reaches a timestamp at its first sale and advances past it at the first sale with a later timestamp.
    Both row ids are computed over the distinct timestamps to avoid sorting the full sales table.
    """
    sales = read_table(spark, data_dir, SALES_TABLE)
    timestamps = materialize(
        sales.groupBy("sold_at").agg(F.min("row_id").alias("reached_by"))
    )
    cursor_bounds = with_running_aggregates(
        timestamps,
        [],
        [descending_time_key("sold_at")],
        {"left_by": minimum("reached_by").before()},
    )
    sales = lookup_join(sales, cursor_bounds, ["sold_at"], no_larger_than=timestamps)
    is_late = isnotnull("left_by") & (col("row_id") > col("left_by"))
    is_tied = ~is_late & (col("row_id") > col("reached_by"))
    return sales.groupBy(floor_time("sold_at", HOUR).alias("hour_start")).agg(
        count("*").alias("sale_count"),
        count_if(is_tied).alias("missed_tied"),
        count_if(is_late).alias("missed_late"),
        sum_or_zero(when(is_tied | is_late, revenue())).alias("missed_revenue"),
    )


def sales_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2026-07-11",
    training_days: int = 5,
    horizon_hours: int = 48
) -> DataFrame:
    """Forecast hourly sale counts per category starting at `cutoff`, and return them with the actual counts.

    Each category's daily average is distributed over the day using the hourly profile of all sales
    in the training period, which is more stable than a per-category profile.
    """
    cutoff_ts = timestamp_literal(cutoff)
    hour_offset = floor_div(
        unix_micros("sold_at") - unix_micros(cutoff_ts), seconds_to_micros(HOUR)
    ).cast("int")
    hourly = materialize(
        read_table(spark, data_dir, SALES_TABLE)
        .filter(col("sold_at") >= add_seconds(cutoff_ts, -training_days * DAY))
        .filter(col("sold_at") < add_seconds(cutoff_ts, horizon_hours * HOUR))
        .groupBy("category", hour_offset.alias("hour"))
        .agg(count("*").alias("sales"))
    )
    is_training = col("hour") < 0
    hour_of_day = pmod("hour", lit(_HOURS_PER_DAY))

    training_counts = dict(
        hourly.filter(is_training).groupBy(hour_of_day).sum("sales").collect()
    )
    weights = [
        training_counts.get(hour, 0) + _PRIOR_SALES for hour in range(_HOURS_PER_DAY)
    ]
    share_of_day = get(lit([weight / sum(weights) for weight in weights]), hour_of_day)

    categories = hourly.groupBy("category").agg(
        (F.sum(when(is_training, col("sales"))) / training_days).alias("daily_sales"),
        map_from_entries(
            collect_list(when(~is_training, struct("hour", "sales")))
        ).alias("sales_by_hour"),
    )
    return (
        categories.filter(col("daily_sales") > 0)
        .withColumn("hour", explode(sequence(lit(0), lit(horizon_hours - 1))))
        .select(
            "category",
            timestamp_micros(
                unix_micros(cutoff_ts) + col("hour") * seconds_to_micros(HOUR)
            ).alias("hour_start"),
            coalesce(try_element_at("sales_by_hour", "hour"), lit(0)).alias(
                "actual_sales"
            ),
            (col("daily_sales") * share_of_day).alias("forecast_sales"),
        )
    )
