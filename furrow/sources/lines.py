"""Read text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from furrow.operators.running import count, with_running_aggregates
from furrow.session import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files at `path` as `file_name`, `line_no` (1-based) and `line_text`. Large files are read in parallel."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    numbered = with_running_aggregates(
        materialize(lines), ["file_name"], ["block", "place"], {"line_no": count()}
    )
    return numbered.select("file_name", "line_no", "line_text")
