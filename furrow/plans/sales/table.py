"""The sales table definition and the mapping from transaction feed records to its columns."""

from pyspark.sql import DataFrame

from furrow.functions.money import exact_price
from furrow.functions.time import floor_time
from furrow.sinks.relational import Constraints

SALES_TABLE = "sales_transactions"
TRANSACTION_FEED = "transaction_feed"

SALE_KEY = ("transaction_id", "sold_at")
SALE_VALUES = ("product_id", "category", "quantity", "price")

SALES_CONSTRAINTS = Constraints(
    primary_key=SALE_KEY,
    required=SALE_VALUES,
    text_lengths={"transaction_id": 50, "product_id": 50, "category": 100},
)


def feed_to_sales(feed: DataFrame) -> DataFrame:
    """Derive the table's `price` and `sold_at` columns from the feed, keeping the original price in `sent_price`.

    The feed has no sale time, so `sold_at` defaults to the record timestamp truncated to whole seconds.
    """
    renamed = feed.withColumnRenamed("price", "sent_price")
    return renamed.withColumns(
        {"price": exact_price("sent_price"), "sold_at": floor_time("record_ts", 1)}
    )
