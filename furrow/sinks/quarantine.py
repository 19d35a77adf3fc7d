"""Quarantine for rejected records, stored in full with a rejection reason so they can be fixed and replayed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, struct, when
from pyspark.sql.types import StructType

from furrow.folders import Folder
from furrow.functions.columns import ColumnOrName
from furrow.sinks.record_log import RecordLog

REJECTION_COLUMN = "refused"


def tag_rejected(
    df: DataFrame, columns: Sequence[ColumnOrName], source_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Select `columns` plus a `refused` struct of `source_cols` and `reason`. The struct is null if `reason` is."""
    return df.select(
        *columns,
        when(isnotnull("reason"), struct(*source_cols, "reason")).alias(
            REJECTION_COLUMN
        ),
    )


def filter_accepted(tagged_df: DataFrame) -> DataFrame:
    """Return the accepted rows from `tag_rejected` output, without the rejection column."""
    return tagged_df.filter(isnull(REJECTION_COLUMN)).drop(REJECTION_COLUMN)


def reject_all(df: DataFrame, reason: ColumnOrName) -> DataFrame:
    """Tag every row as rejected with `reason`, in the `tag_rejected` output format."""
    source_cols = [name for name in df.columns if name != "reason"]
    return tag_rejected(
        df.select(*source_cols, reason).toDF(*source_cols, "reason"), [], source_cols
    )


class Quarantine:
    """A log of rejected records. Its schema comes from the rejection column of `template_df`."""

    def __init__(self, folder: Folder, template_df: DataFrame):
        self._log = RecordLog(
            folder, StructType([template_df.schema[REJECTION_COLUMN]])
        )

    def append(self, tagged_df: DataFrame, batch_id: int) -> None:
        """Append the rows tagged as rejected."""
        self._log.append(tagged_df.filter(isnotnull(REJECTION_COLUMN)), batch_id)

    def sift(self, tagged_df: DataFrame, batch_id: int, topic: RecordLog) -> None:
        """Route rejected rows to the quarantine and accepted rows to `topic` in a single pass, without caching."""
        if topic.has_batch(batch_id):
            return
        staging = topic.folder.staging()
        tagged_df.withColumn("is_refused", isnotnull(REJECTION_COLUMN)).write.parquet(
            staging.path, partitionBy="is_refused"
        )
        self._log.commit((staging / "is_refused=true").create(), batch_id)
        topic.commit((staging / "is_refused=false").create(), batch_id)

    def read(self) -> DataFrame:
        """Read the rejected records with their `reason`."""
        return self._log.read().select(f"{REJECTION_COLUMN}.*")
