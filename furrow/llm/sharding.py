"""Shard a corpus by Hilbert curve order over its metadata, enabling file skipping for filters on any dimension.

The layout is computed from a metadata-only projection. The text is shuffled once, directly to its output partition.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    format_string,
    get,
    lit,
    octet_length,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from furrow.folders import Folder
from furrow.functions.columns import all_of, floor_div, quoted
from furrow.llm.frames import nest, unnest
from furrow.llm.hilbert import Grid, weighted_bucket
from furrow.llm.words import or_empty
from furrow.operators.chunks import (
    serialize_bound,
    json_array_literal,
    with_range_index,
)
from furrow.operators.running import total, with_running_aggregates
from furrow.session import materialize

BALANCE_MODES = ("bytes", "rows")

# Caps the size of the file boundary list. Beyond this limit, files get larger instead.
MAX_FILES = 1 << 18


class _FileRange(NamedTuple):
    """A contiguous range of the Hilbert curve that is written to one file."""

    number: int
    first_position: str
    first_slot: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus stored under `path`, with a manifest of per-file statistics."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each `file` with its `shard`, row count (`rows`) and min/max structs (`least`, `greatest`)."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def files(self, ranges: Mapping[str, tuple[Any, Any]]) -> list[str]:
        """Return the files whose statistics overlap all `ranges`, a mapping of dimension to inclusive bounds."""
        overlaps = all_of(
            (col("greatest")[name] >= low) & (col("least")[name] <= high)
            for name, (low, high) in ranges.items()
        )
        matching_files = self.manifest().filter(overlaps).select("file").collect()
        return sorted(f"{self.path}/shards/{row['file']}" for row in matching_files)

    def read(self, ranges: Mapping[str, tuple[Any, Any]] | None = None) -> DataFrame:
        """Read rows with their `shard` and `slot`. If given, `ranges` is used to prune files and filter rows."""
        schema = StructType.fromJson(
            json.loads(Folder(self.spark, self.path).read_text("schema.json"))
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/shards"
        )
        if not ranges:
            return reader.parquet(f"{self.path}/shards")
        files = self.files(ranges)
        df = reader.parquet(*files) if files else self.spark.createDataFrame([], schema)
        return df.filter(
            all_of(
                col(quoted(name)).between(*bounds) for name, bounds in ranges.items()
            )
        )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    law: str = "bytes",
    bits: int = 8,
    file_bytes: int = 256 << 20,
) -> ShardedCorpus:
    """Write `docs` (`doc_id`, `text`, the `dimensions`) to a new directory as `num_shards` contiguous curve ranges.

    `law` selects the balance mode. With "bytes", a row's weight is its UTF-8 text size plus one, and each shard
    differs from the mean by at most the largest row weight. With "rows", row counts differ by at most one. Adds
    `shard` and `slot`, the zero-based index in curve order within the shard, replacing any columns with those names.
    Each shard is split into files of about `file_bytes` of text.

    Null metadata sorts first and null text counts as zero bytes. Rows in the same grid cell are ordered by text
    checksum, which colocates duplicates, then by id, so even a heavily skewed cell is split evenly. In either mode,
    only rows that tie on the full sort key are never split. Empty input produces an empty corpus.
    """
    if law not in BALANCE_MODES or not 0 < num_shards <= MAX_FILES:
        raise ValueError(
            f"choose a law from {BALANCE_MODES} and from 1 to {MAX_FILES} shards"
        )
    axes = {f"axis_{index}": col(quoted(name)) for index, name in enumerate(dimensions)}
    size = octet_length(or_empty("text")).cast("long") + 1
    tiebreaker = struct(crc32(or_empty("text")).alias("checksum"), "doc_id")
    nested_df = nest(
        docs,
        **axes,
        size=size,
        weight=size if law == "bytes" else lit(1),
        tie=tiebreaker,
    )

    metadata_df = materialize(nested_df.drop("row"))
    grid = Grid.fit(metadata_df, list(axes), "weight", bits)
    total_bytes = metadata_df.agg(F.sum("size")).first()[0] or 1
    files_per_shard = min(
        math.ceil(total_bytes / num_shards / file_bytes), MAX_FILES // num_shards
    )
    ranges = _compute_file_ranges(
        _with_curve_position(metadata_df, grid), num_shards, files_per_shard
    )

    sharded_df = unnest(
        _partition_by_file_range(
            _with_curve_position(nested_df, grid), ranges, files_per_shard
        ),
        "slot",
        "shard",
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        f"{path}/shards", partitionBy="shard"
    )
    Folder(docs.sparkSession, path).write_text("schema.json", sharded_df.schema.json())
    corpus = ShardedCorpus(docs.sparkSession, path)
    _compute_file_stats(corpus.read(), dimensions).write.parquet(f"{path}/manifest")
    return corpus


def _with_curve_position(df: DataFrame, grid: Grid) -> DataFrame:
    return grid.with_curve_index(df, "curve").withColumn(
        "position", struct("curve", "tie")
    )


def _compute_file_ranges(
    df: DataFrame, num_shards: int, files_per_shard: int
) -> list[_FileRange]:
    """Split the curve into equal-weight ranges, omitting empty ones."""
    positions_df = materialize(
        df.groupBy("position").agg(
            F.sum("weight").alias("own"), count("*").alias("rows")
        )
    )
    aggregates = {"through": total("own"), "whole": total("own").overall()}
    cumulative_df = with_running_aggregates(
        positions_df, [], ["position"], aggregates, row_count=positions_df.count()
    )
    file_index = weighted_bucket(
        col("through"), col("own"), col("whole"), num_shards * files_per_shard
    )
    ranges_df = cumulative_df.groupBy(file_index.alias("number")).agg(
        F.min("position").alias("first"), F.sum("rows").alias("rows")
    )
    shard_window = Window.partitionBy(floor_div("number", files_per_shard)).orderBy(
        "number"
    )
    ranges_df = ranges_df.select(
        "number",
        serialize_bound("first"),
        F.sum("rows").over(shard_window) - col("rows"),
    )
    return sorted(_FileRange(*row) for row in ranges_df.collect())


def _partition_by_file_range(
    df: DataFrame, ranges: Sequence[_FileRange], files_per_shard: int
) -> DataFrame:
    """Repartition to one partition per file range, and assign each row its `shard` and `slot`."""
    df = with_range_index(df, "position", [r.first_position for r in ranges[1:]], "run")
    shard = get(
        json_array_literal(
            (str(r.number // files_per_shard) for r in ranges), "array<int>"
        ),
        "run",
    )
    first_slot = get(
        json_array_literal((str(r.first_slot) for r in ranges), "array<bigint>"), "run"
    )
    offset_in_range = (
        row_number().over(Window.partitionBy("run").orderBy("position")) - 1
    )
    partitioned_df = df.select("row", "position", "run").repartitionById(
        max(len(ranges), 1), "run"
    )
    return partitioned_df.withColumns(
        {"shard": shard, "slot": first_slot + offset_in_range}
    )


def _compute_file_stats(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    file_path = format_string(
        "shard=%d/%s", "shard", df.metadataColumn("_metadata")["file_name"]
    )
    projected_df = df.select(
        file_path.alias("file"),
        "shard",
        struct(*map(quoted, dimensions)).alias("values"),
    )
    min_values, max_values = (
        struct(*[agg_fn(col("values")[name]).alias(name) for name in dimensions])
        for agg_fn in (F.min, F.max)
    )
    by_file = projected_df.groupBy("file", "shard")
    return by_file.agg(
        count("*").alias("rows"),
        min_values.alias("least"),
        max_values.alias("greatest"),
    )
