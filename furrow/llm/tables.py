"""Corpus tables, stored as `<data_dir>/<name>.parquet`, and holdout folds for their labels."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have the columns in `SCHEMAS`. Extra columns are preserved."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Fold(NamedTuple):
    """A hash-based fold: documents where the CRC-32 of the id as a string, modulo `parts`, equals `remainder`."""

    parts: int
    remainder: int

    def holds(self) -> Column:
        """Return a predicate for whether `doc_id` is in this fold. Null ids belong to no fold."""
        return (crc32(col("doc_id").cast("string")) % self.parts).eqNullSafe(
            self.remainder
        )

    def labels_outside(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return the training labels (`doc_id`, `label`) with this fold held out."""
        return labels.filter(~self.holds()).select(
            "doc_id", col(label_col).alias("label")
        )
