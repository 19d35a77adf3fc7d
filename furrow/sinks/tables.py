"""Mutable tables stored as append-only Parquet directories."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import StructType

from furrow.folders import Folder
from furrow.functions.columns import quoted
from furrow.functions.time import DAY, seconds_to_micros
from furrow.operators.changelog import (
    TOMBSTONE,
    diff_snapshots,
    latest_by_key,
    drop_tombstones,
)
from furrow.operators.joins import filter_by_keys
from furrow.sinks.record_log import (
    BATCH_ID,
    PARTITION_COLUMN,
    RecordLog,
    to_nullable_schema,
    empty_dataframe,
)

CHANGES = "changes"
STATE_BUCKETS_OPTION = "spark.furrow.stateBuckets"

_SNAPSHOTS = "snapshots"
_INDEX = "index"


class PartitionSpec(NamedTuple):
    """Partitioning of a keyed table, where `number` is an integer SQL expression over the key columns in `columns`."""

    columns: Sequence[str]
    number: str

    @classmethod
    def by_day(cls, time_column: str) -> Self:
        """Partition by the day of a timestamp key column, so that old days are neither read nor rewritten."""
        return cls(
            [time_column],
            f"unix_micros({quoted(time_column)}) div {seconds_to_micros(DAY)}",
        )

    @classmethod
    def by_bucket(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Hash partition into `spark.furrow.stateBuckets` buckets, defaulting to the shuffle partition count."""
        conf = df.sparkSession.conf
        num_buckets = int(
            conf.get(STATE_BUCKETS_OPTION, None)
            or conf.get("spark.sql.shuffle.partitions")
        )
        return cls(
            list(columns),
            f"pmod(hash({', '.join(map(quoted, columns))}), {num_buckets})",
        )


class _Layer(NamedTuple):
    """The files that one batch wrote to one partition, either as changes or by compacting earlier layers."""

    log: str
    batch_id: int
    size: int


class KeyedTable:
    """A changelog-backed table with one row per key. Each batch, numbered from 0, writes only the keys it changes.

    Reads return the latest change for each key. Once a partition has `compact_after` layers, its newest layers are
    compacted, stopping at the first older layer that exceeds their combined size. A large layer is therefore only
    rewritten after an equal volume of changes. An index of each partition's active layers is written last, so readers
    do not need to list every batch. An existing table keeps the partition spec (`parts`) it was created with.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        parts: PartitionSpec | None = None,
        compact_after: int = 16,
    ):
        self.keys = list(keys)
        self.schema = StructType(
            [field for field in to_nullable_schema(schema) if field.name != TOMBSTONE]
        )
        self.changelog = RecordLog(
            folder / CHANGES, StructType(list(self.schema)).add(TOMBSTONE, "boolean")
        )
        self._folder = folder
        self._index = folder / _INDEX
        self._compact_after = compact_after
        if (self._index / "0.json").exists():
            parts = json.loads(self._index.read_text("0.json"))["parts"]
        self._parts = parts and PartitionSpec(*parts)

    @classmethod
    def open(cls, folder: Folder) -> Self:
        """Open an existing table using its stored schema and keys."""
        metadata = json.loads((folder / _INDEX).read_text("0.json"))
        return cls(folder, StructType.fromJson(metadata["schema"]), metadata["keys"])

    def upsert(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply `changes` (at most one per key), deleting tombstoned keys. Return False for a replayed batch."""
        if TOMBSTONE not in changes.columns:
            changes = changes.withColumn(TOMBSTONE, lit(False))
        was_written = self._write(CHANGES, changes, batch_id)
        if not (self._index / f"{batch_id}.json").exists():
            layers = self._layers(before=batch_id)
            for partition, layer in self._written(CHANGES, batch_id).items():
                layers.setdefault(partition, []).append(layer)
            index = {
                "keys": self.keys,
                "schema": self.schema.jsonValue(),
                "parts": self._parts,
            }
            self._index.write_text(
                f"{batch_id}.json",
                json.dumps(index | {"layers": self._compact(layers, batch_id)}),
            )
        return was_written

    def replace(
        self,
        old: DataFrame,
        new: DataFrame,
        batch_id: int,
        extra_columns: Mapping[str, Column] | None = None,
    ) -> None:
        """Replace the stored rows `old` with `new`, writing only the diff and deleting keys missing from `new`.

        `extra_columns` are set on every written row but are excluded from the comparison.
        """
        changes = (
            new
            if self.is_empty(before=batch_id)
            else diff_snapshots(old.select(new.columns), new, self.keys)
        )
        self.upsert(
            changes.withColumns(dict(extra_columns)) if extra_columns else changes,
            batch_id,
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        return drop_tombstones(self.changelog.read_batch(batch_id))

    def is_empty(self, before: int | None = None) -> bool:
        """Return whether the table has no active layers, either now or at the start of batch `before`."""
        return not self._layers(before)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot at the start of batch `before`.

        `matching` keeps the keys that match one of its rows, and `where` keeps those that satisfy a predicate.
        Both are applied before the shuffle, so a key that passes them once must pass in all later versions.
        If `matching` contains the table's partitioning columns, it is also used for partition pruning.
        """
        layers = self._layers(before)
        if (
            layers
            and self._parts
            and matching is not None
            and set(self._parts.columns) <= set(matching.columns)
        ):
            partitions = {
                _partition_dir_name(row[0])
                for row in matching.select(self._part_number()).distinct().collect()
            }
            layers = {
                partition: layers[partition] for partition in partitions & layers.keys()
            }
        if not layers:
            return empty_dataframe(self._folder.spark, self.schema)
        df = self._read_layers(layers)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = filter_by_keys(df, matching)
        if max(map(len, layers.values())) > 1:
            df = latest_by_key(df, self.keys, [BATCH_ID])
        return df.filter(~col(TOMBSTONE)).select(self.schema.names)

    def read_stream(self) -> DataFrame:
        """Read all upserts and deletes as a stream."""
        return self.changelog.read_stream()

    def _layers(self, before: int | None) -> dict[str, list[_Layer]]:
        """Return the active layers of each partition, oldest first."""
        if before is None:
            batch_ids = [
                int(name.removesuffix(".json"))
                for name in self._index.names()
                if name.endswith(".json")
            ]
            before = max(batch_ids, default=-1) + 1
        if before == 0:
            return {}
        stored_layers = json.loads(self._index.read_text(f"{before - 1}.json"))[
            "layers"
        ]
        return {
            partition: [_Layer(*layer) for layer in layers]
            for partition, layers in stored_layers.items()
            if layers
        }

    def _compact(
        self, layers: dict[str, list[_Layer]], batch_id: int
    ) -> dict[str, list[_Layer]]:
        keep_counts = {
            partition: _layers_to_keep(active)
            for partition, active in layers.items()
            if len(active) >= self._compact_after
        }
        if not keep_counts:
            return layers
        df = self._read_layers(
            {
                partition: layers[partition][count:]
                for partition, count in keep_counts.items()
            }
        )
        # Retain tombstones as long as an older layer may still contain their keys.
        has_older_layers = self._is_in(
            [partition for partition, count in keep_counts.items() if count]
        )
        self._write(
            _SNAPSHOTS,
            latest_by_key(df, self.keys, [BATCH_ID]).filter(
                has_older_layers | ~col(TOMBSTONE)
            ),
            batch_id,
        )
        layers = layers | {
            partition: layers[partition][:count]
            for partition, count in keep_counts.items()
        }
        for partition, layer in self._written(_SNAPSHOTS, batch_id).items():
            layers[partition].append(layer)
        return layers

    def _write(self, log_name: str, df: DataFrame, batch_id: int) -> bool:
        schema = StructType(list(self.changelog.schema))
        if not self._parts:
            return RecordLog(self._folder / log_name, schema).append(df, batch_id)
        df = df.withColumn(PARTITION_COLUMN, self._part_number()).hint(
            "rebalance", PARTITION_COLUMN
        )
        return RecordLog(
            self._folder / log_name, schema.add(PARTITION_COLUMN, "long")
        ).append(df, batch_id, [PARTITION_COLUMN])

    def _written(self, log_name: str, batch_id: int) -> dict[str, _Layer]:
        folder = self._folder / f"{log_name}/{BATCH_ID}={batch_id}"
        partitions = (
            [name for name in folder.names() if name.startswith(f"{PARTITION_COLUMN}=")]
            if self._parts
            else [""]
        )
        return {
            partition: _Layer(log_name, batch_id, (folder / partition).size())
            for partition in partitions
        }

    def _read_layers(self, layers: Mapping[str, Sequence[_Layer]]) -> DataFrame:
        schema = StructType(list(self.changelog.schema)).add(BATCH_ID, "long")
        paths_by_base = {}
        for partition, partition_layers in layers.items():
            for log_name, batch_id, _ in partition_layers:
                base = f"{self._folder}/{log_name}"
                paths_by_base.setdefault(base, []).append(
                    f"{base}/{BATCH_ID}={batch_id}/{partition}"
                )
        spark = self._folder.spark
        dfs = [
            spark.read.schema(schema).option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        return reduce(DataFrame.unionByName, dfs).drop(PARTITION_COLUMN)

    def _part_number(self) -> Column:
        return zeroifnull(expr(self._parts.number)).cast("long")

    def _is_in(self, parts: Sequence[str]) -> Column:
        if not self._parts:
            return lit(bool(parts))
        return self._part_number().isin(
            [int(dir_name.partition("=")[2]) for dir_name in parts]
        )


def _partition_dir_name(partition_id: int) -> str:
    return f"{PARTITION_COLUMN}={partition_id}"


def _layers_to_keep(layers: Sequence[_Layer]) -> int:
    """Count the oldest layers that compaction skips: up to the last one larger than all newer layers combined."""
    keep_count = max(len(layers) - 2, 0)
    while keep_count and layers[keep_count - 1].size <= sum(
        layer.size for layer in layers[keep_count:]
    ):
        keep_count -= 1
    return keep_count


class VersionedTable:
    """A table recomputed by batch jobs. Each run adds a version, which readers switch to atomically.

    With `partition_by`, a version overwrites only the partitions it contains or covers, leaving the rest unchanged.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: str | None = None
    ):
        self._versions = RecordLog(folder, schema)
        self._partition_by = partition_by

    def replace(
        self, df: DataFrame, covers: Callable[[str], bool] = lambda _: False
    ) -> Self:
        """Write `df` as the next version, also dropping existing partitions whose value satisfies `covers`."""
        if not self._partition_by:
            self._versions.append(df, self._versions.next_batch_id())
            return self
        retained = {
            name: version
            for name, version in self._partitions().items()
            if not covers(name.partition("=")[2])
        }
        df = df.hint("rebalance", self._partition_by)
        self._versions.append(
            df,
            self._versions.next_batch_id(),
            [self._partition_by],
            note=json.dumps(retained),
        )
        return self

    def read(self) -> DataFrame:
        """Read the latest version of the table, or of each partition if it is partitioned."""
        versions = self._versions
        schema = self._versions.schema
        if not self._partition_by:
            return versions.read_batches(versions.batch_ids()[-1:]).drop(BATCH_ID)
        paths = [
            f"{versions.batch_folder(version)}/{name}"
            for name, version in self._partitions().items()
        ]
        if not paths:
            return empty_dataframe(versions.folder.spark, schema)
        reader = versions.folder.spark.read.schema(schema).option(
            "basePath", versions.folder.path
        )
        return reader.parquet(*paths).select(schema.names)

    def _partitions(self) -> dict[str, int]:
        """Map each active partition to its version: the latest, or the one recorded in the latest commit's note."""
        latest_version = self._versions.next_batch_id() - 1
        if latest_version < 0:
            return {}
        names = self._versions.batch_folder(latest_version).names()
        partition_dirs = [
            name for name in names if name.startswith(f"{self._partition_by}=")
        ]
        return json.loads(self._versions.note(latest_version)) | dict.fromkeys(
            partition_dirs, latest_version
        )
