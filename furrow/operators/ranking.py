"""Select the top N rows globally or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from furrow.functions.columns import ColumnOrName


def top_n(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order`, ranked from 1 in `place`. Each task keeps only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group by `order`, ranked from 1 in `place`.

    Spark also applies the limit before the shuffle, so even a large group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
