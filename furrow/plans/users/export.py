"""Jobs that export the encoded users topic to relational tables created from its schemas."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.schemas.export import start_table_export
from furrow.streaming.job import Job, Settings

USERS_TOPIC = "users"


def users_export(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Export the users topic using schema version 1, in which the registration time is numeric."""
    with Job("users_export", spark, data_dir, settings) as job:
        table = start_table_export(job, USERS_TOPIC, version=1)
    return table.read()


def users_export_v2(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Export the users topic using its latest schema, in which the registration time is a timestamp.

    This requires a separate table because existing column types are never altered.
    """
    with Job("users_export_v2", spark, data_dir, settings) as job:
        table = start_table_export(job, USERS_TOPIC, table_pattern="{topic}_v2")
    return table.read()
