"""Ad hoc reports on user registration events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from furrow.functions.columns import all_not_null
from furrow.functions.time import from_epoch_millis, utc_date
from furrow.operators.ranking import top_n
from furrow.plans.users.streams import USER_REGISTRATIONS
from furrow.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS, read_table
from furrow.streaming.job import Job, Settings

# 2**14 buckets give a standard error of 0.8% from a sketch of at most 16 KB.
_SKETCH_BITS = 14


def user_first_ten(
    spark: SparkSession, data_dir: str, *, user: str = "User_9", limit: int = 10
) -> DataFrame:
    """Return the first `limit` records for `user` in arrival order."""
    events = read_table(spark, data_dir, USER_REGISTRATIONS).filter(
        col("userid") == user
    )
    return top_n(events.drop("record_ts"), ARRIVAL_ORDER, limit)


def users_latest_ten(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the latest `limit` registrations, adding the registration time as a timestamp."""
    events = read_table(spark, data_dir, USER_REGISTRATIONS).filter(
        col("registertime").isNotNull()
    )
    latest = top_n(
        events.drop("record_ts"), [desc("registertime"), *POSITION_COLUMNS], limit
    )
    return latest.withColumn("registered_at", from_epoch_millis("registertime"))


def active_users_approx(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate distinct users per day and region, with null dimensions marking subtotals and the grand total.

    Stores one HyperLogLog sketch per day and region and merges them to compute the totals.
    """
    with Job("active_users_approx", spark, data_dir, settings) as job:
        # Hash user IDs first because the sketch ignores empty strings.
        user_sketch = hll_sketch_agg(xxhash64("userid"), _SKETCH_BITS)
        daily_sketches = (
            job.table(USER_REGISTRATIONS)
            .filter(all_not_null("userid", "regionid"))
            .groupBy(utc_date("record_ts").alias("activity_date"), "regionid")
            .agg(count("*").alias("registrations"), user_sketch.alias("users"))
        )
        sketches = job.save_table("active_user_sketches", daily_sketches)
    return sketches.cube("activity_date", "regionid").agg(
        F.sum("registrations").alias("registrations"),
        hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
    )
