"""Append-only Parquet storage for topics, quarantines and table changelogs."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.folders import Folder
from furrow.functions.columns import quoted

BATCH_ID = "batch_id"
PARTITION_COLUMN = "table_part"
_METADATA_FILE = "_note.json"


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a StructType or DDL string to a fully nullable schema, matching how Spark reads Parquet."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so unions and joins with it are optimized away."""
    return spark.read.schema(schema).parquet().filter("false")


class RecordLog:
    """A Parquet directory with one `batch_id=N` partition per committed batch.

    Each batch is written to a staging directory and renamed into place, so readers never see a partial batch.
    Committed batches are skipped when replayed after a failure. Any Spark job can read the log as plain Parquet.
    """

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = to_nullable_schema(schema)
        self._spark = folder.spark

    @classmethod
    def open(cls, folder: Folder) -> Self:
        """Open an existing log, inferring the schema from its files."""
        return cls(
            folder,
            folder.spark.read.parquet(folder.path)
            .drop(BATCH_ID, PARTITION_COLUMN)
            .schema,
        )

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than `before`."""
        ids = [
            int(name.partition("=")[2])
            for name in self.folder.names()
            if name.startswith(f"{BATCH_ID}=")
        ]
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH_ID}={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        return self.batch_folder(batch_id).exists()

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        note: str | None = None,
    ) -> bool:
        """Commit `df` in the log's schema, with optional `note` metadata. Return False if the batch already exists."""
        if self.has_batch(batch_id):
            return False
        staging = self.folder.staging()
        output_df = df.select(*map(quoted, self.schema.names)).to(self.schema)
        output_df.write.parquet(staging.path, partitionBy=partition_by)
        if note is not None:
            staging.write_text(_METADATA_FILE, note)
        return self.commit(staging, batch_id)

    def commit(self, staging: Folder, batch_id: int) -> bool:
        """Publish a staging directory as the given batch. Return False if the batch already exists."""
        if self.has_batch(batch_id):
            return False
        self.folder.create()
        staging.publish_as(self.batch_folder(batch_id))
        return True

    def note(self, batch_id: int) -> str:
        """Return the metadata committed with a batch, such as source offsets."""
        return self.batch_folder(batch_id).read_text(_METADATA_FILE)

    def last_note(self) -> str | None:
        """Return the latest batch's metadata, or None if no batch has been committed."""
        ids = self.batch_ids()
        return self.note(ids[-1]) if ids else None

    def read(self) -> DataFrame:
        """Read all committed records."""
        if not self.folder.exists():
            return empty_dataframe(self._spark, self.schema)
        return (
            self._spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*map(quoted, self.schema.names))
        )

    def read_stream(self) -> DataFrame:
        """Read the log as a stream, starting from the earliest record."""
        # Partition discovery only works if the partition directories exist when the stream starts.
        reader = self._spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", not self.read().inputFiles()
        )
        return reader.parquet(self.folder.create().path).select(
            *map(quoted, self.schema.names)
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` column."""
        schema = StructType(list(self.schema)).add(BATCH_ID, "long")
        if not batch_ids:
            return empty_dataframe(self._spark, schema)
        paths = [f"{self.folder}/{BATCH_ID}={batch_id}" for batch_id in batch_ids]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self.read_batches([batch_id]).drop(BATCH_ID, PARTITION_COLUMN)
