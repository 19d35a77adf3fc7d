"""Encoded output topics. All share the `topic_records` columns, so any job can read another job's output."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct
from pyspark.sql.types import StructType

from furrow.folders import Folder
from furrow.functions.columns import ColumnOrName, quoted
from furrow.operators.partitioning import with_key_partition
from furrow.operators.running import count, with_running_aggregates
from furrow.session import cached
from furrow.sinks.record_log import RecordLog
from furrow.sources.tables import POSITION_COLUMNS, RAW_COLUMNS, SCHEMAS, TOPIC_RECORDS

_PRODUCER_TIME = 0


def to_topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Conform records to the `topic_records` schema for `topic`, with missing columns null and extra columns last.

    This lets a job that forwards records one-to-one preserve their partitions and offsets without a shuffle.
    """
    input_columns = {name: col(quoted(name)) for name in records.columns}
    values = {"ts_type": lit(_PRODUCER_TIME)} | input_columns | {"topic": lit(topic)}
    envelope = [
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[TOPIC_RECORDS])
    ]
    return records.select(
        *envelope,
        *[column for name, column in input_columns.items() if name not in RAW_COLUMNS]
    )


class PartitionedTopic(RecordLog):
    """A topic that partitions records by key and assigns consecutive offsets across batches.

    `order` sets the append order within a batch. `extra` is the DDL for columns stored alongside the envelope.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        order: Sequence[ColumnOrName],
        partitions: int,
        extra: str = "",
    ):
        super().__init__(
            folder, ", ".join(filter(None, [SCHEMAS[TOPIC_RECORDS], extra]))
        )
        self._name = name
        self._order = order
        self._partitions = partitions

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        note: str | None = None,
    ) -> bool:
        """Commit a batch and the updated partition sizes. `df` needs `record_ts`, `record_key` and `record_value`."""
        if self.has_batch(batch_id):
            return False
        sizes = (
            json.loads(super().note(batch_id - 1))["sizes"]
            if batch_id
            else [0] * self._partitions
        )
        records = to_topic_records(
            df.withColumn("_order", struct(*self._order)), self._name
        )
        records = with_key_partition(
            records.select(*self.schema.names, "_order").drop(*POSITION_COLUMNS),
            len(sizes),
        )
        partition = coalesce("new_partition", pmod(F.hash("_order"), lit(len(sizes))))
        with cached(records.withColumn("log_partition", partition)) as partitioned:
            batch_counts = Counter(
                dict(partitioned.groupBy("log_partition").count().collect())
            )
            numbered = with_running_aggregates(
                partitioned, ["log_partition"], ["_order"], {"_number": count()}
            )
            offset = (
                lit(sizes).cast("array<bigint>")[col("log_partition")]
                + col("_number")
                - 1
            )
            metadata = {
                "sizes": [
                    size + batch_counts[index] for index, size in enumerate(sizes)
                ],
                "note": note,
            }
            return super().append(
                numbered.withColumn("log_offset", offset),
                batch_id,
                partition_by,
                json.dumps(metadata),
            )

    def note(self, batch_id: int) -> str:
        return json.loads(super().note(batch_id))["note"]
