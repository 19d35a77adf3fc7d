"""Assign partitions and offsets to records for a new topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from furrow.functions.columns import ColumnOrName, floor_div
from furrow.functions.placement import partition_for_key
from furrow.functions.text import encode_utf8
from furrow.operators.joins import lookup_join
from furrow.operators.running import count, with_running_aggregates
from furrow.session import materialize


def with_key_partition(records: DataFrame, num_partitions: int) -> DataFrame:
    """Add `new_partition` by applying the default partitioner to `record_key`. Null keys get a null partition."""
    _check_partitions(num_partitions)
    return records.withColumn(
        "new_partition", partition_for_key(encode_utf8("record_key"), num_partitions)
    )


def partition_by_key(
    records: DataFrame, order: Sequence[ColumnOrName], num_partitions: int
) -> DataFrame:
    """Add `new_partition` by key hash and a zero-based `new_offset` by `order` within each partition.

    Keys repeat, so each distinct key is hashed only once. Records with a null key are spread across all partitions.
    """
    key_partitions = materialize(
        with_key_partition(records.select("record_key").distinct(), num_partitions)
    )
    fallback_partition = pmod(F.hash(*order), lit(num_partitions))
    assigned = lookup_join(records, key_partitions, ["record_key"], "left")
    assigned = assigned.withColumn(
        "new_partition", coalesce("new_partition", fallback_partition)
    )
    numbered = with_running_aggregates(
        assigned, ["new_partition"], order, {"new_offset": count()}
    )
    return numbered.withColumn("new_offset", col("new_offset") - 1)


def partition_round_robin(
    records: DataFrame, order: Sequence[ColumnOrName], num_partitions: int
) -> DataFrame:
    """Add `new_partition` and `new_offset` by distributing records round-robin in the given `order`."""
    _check_partitions(num_partitions)
    row_index = col("_number") - 1
    return (
        with_running_aggregates(records, [], order, {"_number": count()})
        .withColumns(
            {
                "new_partition": (row_index % num_partitions).cast("int"),
                "new_offset": floor_div(row_index, num_partitions),
            }
        )
        .drop("_number")
    )


def _check_partitions(num_partitions: int) -> None:
    if num_partitions < 1:
        raise ValueError(f"a topic needs at least one partition, not {num_partitions}")
