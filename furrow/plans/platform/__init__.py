"""Platform jobs: end-to-end flows, SQL-defined jobs, generic connectors and synthetic data generation."""

from furrow.plans.platform.connectors import database_import, topic_documents
from furrow.plans.platform.flows import (
    all_flows,
    all_jobs_launch,
    sales_feed_to_summary,
)
from furrow.plans.platform.statements import (
    create_stream_as,
    create_table_as,
    pull_query,
    sql_changing_table_join,
    sql_script,
    users_sql_script,
)
from furrow.plans.platform.synthetic import generate_sensor_table, generate_topic

__all__ = [
    "all_flows",
    "all_jobs_launch",
    "create_stream_as",
    "create_table_as",
    "database_import",
    "generate_sensor_table",
    "generate_topic",
    "pull_query",
    "sales_feed_to_summary",
    "sql_changing_table_join",
    "sql_script",
    "topic_documents",
    "users_sql_script",
]
