"""Jobs defined in Spark SQL.

A script declares its own sources. A single query lists its sources in `streams`, which are read incrementally,
and `tables`, which are read in full. A source is an input table, or a topic or keyed table that another job
maintains under the same `output_dir`.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from furrow.streaming.job import Job, Settings
from furrow.streaming.script import Script
from furrow.streaming.sql import maintain_aggregate_table, open_sources, select

READINGS_WITH_DEVICES_SCRIPT = """
CREATE STREAM readings (id BIGINT, temperature INT) WITH (topic = 'temperature-telemetry', format = 'json');

CREATE TABLE devices WITH (topic = 'devices', format = 'avro');

CREATE STREAM readings_with_devices AS
SELECT r.log_partition, r.log_offset, lower(hex(r.record_key)) AS key_hex, r.id AS device_id, r.temperature,
       d.model, d.firmware, d.temperature_threshold
FROM readings r LEFT JOIN devices d ON r.record_key = d.record_key;
"""

REGISTRATION_COUNTS_SCRIPT = """
CREATE STREAM users WITH (topic = 'users', format = 'avro');

CREATE STREAM registration_times AS
SELECT log_partition, log_offset, userid, registertime AS registered_at,
       unix_micros(record_ts) - pmod(unix_micros(record_ts), 60000000) AS minute
FROM users;

CREATE TABLE registrations_per_user AS
SELECT userid, count(*) AS registrations FROM registration_times GROUP BY userid;

CREATE TABLE registrations_per_minute AS
SELECT userid, minute, count(*) AS registrations FROM registration_times GROUP BY userid, minute;

CREATE STREAM counted_registrations AS
SELECT u.log_partition, u.log_offset, u.userid, u.registertime AS registered_at, c.registrations AS total_registrations,
       unix_micros(u.record_ts) - pmod(unix_micros(u.record_ts), 60000000) AS minute
FROM users u JOIN registrations_per_user c ON u.userid = c.userid;

SELECT log_partition, log_offset, userid, registered_at, total_registrations,
       whole.registrations AS final_registrations, part.registrations AS minute_registrations
FROM counted_registrations
JOIN registrations_per_user whole USING (userid)
JOIN registrations_per_minute part USING (userid, minute);
"""


def sql_script(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    name: str,
    script: str,
) -> DataFrame:
    """Run a SQL script that declares encoded topics, derives streams and tables from them, and queries the result.

    See `furrow.streaming.script` for the supported statements. `pull_query` can read the script's streams and
    tables by name, even while the script is running.
    """
    with Job(name, spark, data_dir, settings) as job:
        runner = Script(job, script)
        runner.start()
    return runner.pull()


def sql_changing_table_join(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Enrich each JSON reading with its device's model, firmware and threshold using a point-in-time SQL join."""
    return sql_script(
        spark,
        data_dir,
        settings,
        name="sql_changing_table_join",
        script=READINGS_WITH_DEVICES_SCRIPT,
    )


def users_sql_script(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Add the user's running, total and per-minute registration counts to each registration using SQL."""
    return sql_script(
        spark,
        data_dir,
        settings,
        name="users_sql_script",
        script=REGISTRATION_COUNTS_SCRIPT,
    )


def create_stream_as(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    name: str,
    query: str,
    streams: Sequence[str],
    tables: Sequence[str] = (),
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Persist the result of a streaming SQL query as a topic that downstream queries can reference by name."""
    with Job(name, spark, data_dir, settings) as job:
        topic = job.publish(
            name, select(query, open_sources(job, streams, tables), args)
        )
    return topic.read()


def create_table_as(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    name: str,
    query: str,
    keys: Sequence[str],
    streams: Sequence[str],
    tables: Sequence[str] = (),
    having: str | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Materialize a streaming GROUP BY query as a table keyed by `keys`, and return its current state.

    A group stays in the table only while it satisfies the SQL predicate `having`.
    """
    with Job(name, spark, data_dir, settings) as job:
        table = maintain_aggregate_table(
            job,
            name,
            select(query, open_sources(job, streams, tables), args),
            keys,
            having,
        )
    return table.read()


def pull_query(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    query: str,
    tables: Sequence[str],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a one-off SQL query against the current state of tables and topics, even while their jobs are running."""
    return select(
        query,
        open_sources(Job("pull_query", spark, data_dir, settings), tables=tables),
        args,
    )
