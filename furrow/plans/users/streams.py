"""Streams and tables maintained incrementally from user registration events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from furrow.functions.columns import any_of
from furrow.functions.time import MINUTE, from_epoch_millis
from furrow.operators.running import count
from furrow.operators.windows import WINDOW_COLUMNS, with_tumbling_window
from furrow.sinks.record_log import RecordLog
from furrow.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS
from furrow.streaming.job import Job, Settings
from furrow.streaming.sql import maintain_aggregate_table, start_push_query, select
from furrow.streaming.state import RunningState, OutOfOrderQuarantine, maintain_sessions

USER_REGISTRATIONS = "user_registrations"
REGISTRATION_STREAM = "users_registration"
_EVENTS_VIEW = "registration_events"

ONE_USER_QUERY = f"SELECT * FROM {REGISTRATION_STREAM} WHERE userid = :user"
PER_REGION_QUERY = f"""
    SELECT regionid, userid, count(*) AS registrations, max(record_ts) AS last_seen
    FROM {_EVENTS_VIEW}
    GROUP BY regionid, userid
"""


def select_registration_times(events: DataFrame) -> DataFrame:
    """Select the user ID and time of each registration, dropping records whose payload fields are all null."""
    has_payload = any_of(
        map(isnotnull, ("registertime", "userid", "regionid", "gender"))
    )
    registered_at = from_epoch_millis("registertime").alias("registered_at")
    return events.filter(has_payload).select(*POSITION_COLUMNS, "userid", registered_at)


def start_registration_stream(job: Job) -> RecordLog:
    """Start a stage that publishes the output of `select_registration_times`, and return its topic."""
    return job.publish(
        REGISTRATION_STREAM, select_registration_times(job.stream(USER_REGISTRATIONS))
    )


def users_registration(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Persist a derived stream of user IDs and registration times for downstream jobs."""
    with Job("users_registration", spark, data_dir, settings) as job:
        topic = start_registration_stream(job)
    return topic.read()


def users_registrations_count(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Maintain registration counts per user from the derived stream, and return the current counts."""
    with Job("users_registrations_count", spark, data_dir, settings) as job:
        registrations = _drop_null_user_ids(
            start_registration_stream(job).read_stream()
        )
        counts = registrations.groupBy("userid").agg(
            F.count("*").alias("registrations")
        )
        table = job.maintain("users_registrations_count", counts, ["userid"])
    return table.read()


def users_registrations_per_minute(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
) -> DataFrame:
    """Maintain registration counts per user and tumbling window on `record_ts`. Late records are never dropped."""
    with Job("users_registrations_per_minute", spark, data_dir, settings) as job:
        job.pin(window_seconds=window_seconds)
        events = with_tumbling_window(
            _drop_null_user_ids(job.stream(USER_REGISTRATIONS)),
            "record_ts",
            window_seconds,
        )
        counts = events.groupBy("userid", *WINDOW_COLUMNS).agg(
            F.count("*").alias("registrations")
        )
        table = job.maintain(
            "users_registrations_per_minute", counts, ["userid", "window_start"]
        )
    return table.read()


def frequent_registrants(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    min_registrations: int = 10,
) -> DataFrame:
    """Maintain a table of users who registered at least `min_registrations` times in a region.

    Repeated registrations suggest a client stuck in a retry loop.
    """
    with Job("frequent_registrants", spark, data_dir, settings) as job:
        job.pin(min_registrations=min_registrations)
        counts = select(
            PER_REGION_QUERY, {_EVENTS_VIEW: job.stream(USER_REGISTRATIONS)}
        )
        having = f"registrations >= {min_registrations:d}"
        table = maintain_aggregate_table(
            job, "frequent_registrants", counts, ["regionid", "userid"], having
        )
    return table.read()


def users_running_total(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Add a per-user running count to each registration, including the current row."""
    with Job("users_running_total", spark, data_dir, settings) as job:
        events = _drop_null_user_ids(job.stream(USER_REGISTRATIONS, in_order=True))
        events = events.select(*POSITION_COLUMNS, "userid", "registertime")
        quarantine = OutOfOrderQuarantine(
            job, USER_REGISTRATIONS, events, ["userid"], ARRIVAL_ORDER
        )
        totals = RunningState(
            job.state_folder("totals"),
            ["userid"],
            ARRIVAL_ORDER,
            {"total_registrations": count()},
            quarantine,
        )
        topic = job.topic(
            "users_running_total",
            f"{events.schema.toDDL()}, total_registrations bigint",
        )

        def write_running_totals(batch_df: DataFrame, batch_id: int) -> None:
            topic.append(totals.advance(batch_df, batch_id), batch_id)

        job.for_each_in_order("count", events, "log_offset", write_running_totals)
    return topic.read()


def user_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    quiet_seconds: float = 5 * MINUTE,
) -> DataFrame:
    """Sessionize each user's events with an inactivity gap of `quiet_seconds`. A late event can merge two sessions."""
    with Job("user_sessions", spark, data_dir, settings) as job:
        job.pin(quiet_seconds=quiet_seconds)
        events = _drop_null_user_ids(job.stream(USER_REGISTRATIONS))
        table = maintain_sessions(
            job,
            "user_sessions",
            events,
            "userid",
            "record_ts",
            quiet_seconds,
            ["regionid"],
        )
    sessions = table.read().groupBy("userid", col("span_start").alias("session_start"))
    return sessions.agg(
        F.max("span_last").alias("session_last"),
        F.sum("events").alias("registrations"),
        F.count("regionid").alias("regions"),
    )


def user_push_query(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    user: str = "User_9",
    query: str = ONE_USER_QUERY,
    deliver: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Run a continuous SQL query on the `users_registration` stream, filtering to one user by default.

    Calls `deliver` with each micro-batch of new matches while the job runs. Returns all delivered rows.
    """
    with Job("user_push_query", spark, data_dir, settings) as job:
        streams = {
            REGISTRATION_STREAM: select_registration_times(
                job.stream(USER_REGISTRATIONS)
            )
        }
        matches = start_push_query(
            job, "matches", select(query, streams, {"user": user}), deliver
        )
    return matches.read()


def _drop_null_user_ids(events: DataFrame) -> DataFrame:
    return events.filter(col("userid").isNotNull())
