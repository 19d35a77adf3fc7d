"""Sales jobs: load transactions into the database, export them to a topic, and aggregate by category and minute."""

from furrow.plans.sales.export import (
    sales_decimal_publish,
    sales_incremental_ingest,
    sales_ingest_wire,
)
from furrow.plans.sales.loading import transactions_load, transactions_upsert
from furrow.plans.sales.reports import (
    cursor_loss_audit,
    feed_reconciliation,
    sales_demand_forecast,
    sales_rollup,
    top_products,
)
from furrow.plans.sales.summary import (
    late_sales_loss,
    sales_float_drift,
    sales_summary,
    sales_summary_backfill,
    sales_summary_closed,
    sales_summary_live,
    sales_summary_revisions,
    sales_summary_wire,
    sales_topic_chain,
)

__all__ = [
    "cursor_loss_audit",
    "feed_reconciliation",
    "late_sales_loss",
    "sales_decimal_publish",
    "sales_demand_forecast",
    "sales_float_drift",
    "sales_incremental_ingest",
    "sales_ingest_wire",
    "sales_rollup",
    "sales_summary",
    "sales_summary_backfill",
    "sales_summary_closed",
    "sales_summary_live",
    "sales_summary_revisions",
    "sales_summary_wire",
    "sales_topic_chain",
    "top_products",
    "transactions_load",
    "transactions_upsert",
]
