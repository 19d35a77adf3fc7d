"""Cluster documents by the Jaccard similarity of their word shingles, using an exact parity-sketch similarity join.

1. Drop exact duplicates, keeping the document with the smallest id.
2. Compute the parity-sketch segments of each remaining text, per size band, and group them by digest. Most are unique
   and are discarded.
3. Apply prefix filtering: a document needs only one more segment than it can differ in, so it keeps its rarest and
   skips boilerplate. Segments have a global order, so similar documents keep one in common and share a candidate group.
4. Within each candidate group, prune pairs by Hamming distance and verify the rest against their shingle sets. Pairs
   that are already connected are skipped.
5. Compute connected components from the resulting edges.

See `parity_sketch` for how the sketches are built.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from furrow.llm.frames import (
    broadcast_if_small,
    nest,
    run_starts,
    shuffle_partitions,
    limit_arrow_batch_size,
    iter_sorted_groups,
    unnest,
)
from furrow.llm.parity_sketch import FIRST_BAND_MAX_SIZE, SEGMENT_DTYPE, Similarity
from furrow.llm.words import binary_array, to_byte_buffers, or_empty, text_slices
from furrow.operators.chunks import get_rows_per_chunk
from furrow.operators.components import connected_components
from furrow.operators.joins import lookup_join
from furrow.session import materialize

# Target bytes of source text per bucket. A task processes one bucket of segments at a time.
_BUCKET_TEXT_BYTES = 8 << 20

# A segment found in at least this many sampled documents is a heavy hitter. These are broadcast, at 24 bytes each.
_HEAVY_SAMPLE_THRESHOLD = 8
_MAX_HEAVY_SEGMENTS = 1 << 20

# A task compares at most about twice this many documents, or shingles, at a time.
_BLOCK_DOCUMENTS = 512
_BLOCK_SHINGLES = 1 << 20

_CANDIDATE_GROUP_KEYS = ["band", "pivot"]


def cluster_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each `doc_id` with its distinct shingle count (`n_shingles`) and its cluster's min id (`component_id`).

    Full texts are compared after ASCII lowercasing, and match if their Jaccard similarity is at least `threshold`. A
    text with fewer than `shingle_words` words is a single shingle. Null texts and texts without words never match.
    Shingles are identified by 64-bit hashes. Results are exact at any threshold, but below about 0.65 the sketches
    no longer prune candidate pairs.

    Rows with a null id are dropped. Rows that share an id are treated as one document, using the text with the smallest
    SHA-256. Columns other than `doc_id` and `text` are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = Similarity(shingle_words, Fraction(threshold).limit_denominator(10**6))
    docs = docs.select(
        col("doc_id").cast("long"), or_empty("text").alias("text")
    ).filter(col("doc_id").isNotNull())
    duplicate_map = _find_exact_duplicates(docs)
    texts = _drop_exact_duplicates(docs, duplicate_map)

    total_bytes = (
        duplicate_map.filter(col("doc_id") == col("original"))
        .agg(F.sum("bytes"))
        .first()[0]
        or 0
    )
    num_buckets = max(
        math.ceil(total_bytes / _BUCKET_TEXT_BYTES), shuffle_partitions(docs)
    )
    with limit_arrow_batch_size(docs):
        candidates = materialize(
            _assign_candidate_groups(
                _count_shared_segments(texts, similarity, num_buckets)
            )
        )
        sets = materialize(_build_shingle_sets(texts, candidates, similarity))
        roots = _find_components(
            candidates,
            sets.filter(col("shingles").isNotNull()).drop("n_shingles"),
            similarity,
        )

    originals = sets.join(roots, col("doc_id") == col("node"), "left")
    originals = originals.select(col("doc_id").alias("original"), "n_shingles", "root")
    component_id = when(col("n_shingles") > 0, coalesce("root", "original")).otherwise(
        col("doc_id")
    )
    clustered = lookup_join(
        duplicate_map, originals, ["original"], no_larger_than=duplicate_map
    )
    return clustered.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row, with the smallest id, per `cluster_near_duplicates` cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    rows_per_id = docs.groupBy(col("doc_id").cast("long").alias("doc_id")).count()
    is_canonical = col("doc_id") == col("component_id")
    duplicate_ids = clusters.join(rows_per_id, "doc_id").filter(
        ~is_canonical | (col("count") > 1)
    )
    duplicate_ids = materialize(
        duplicate_ids.select("doc_id", is_canonical.alias("stays"))
    )

    rows = nest(docs, doc_id=col("doc_id").cast("long"))
    deduplicated = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("stays")
    if not repeated_ids.isEmpty():
        canonical_row = min_by("row", _fingerprint(or_empty("row.text"))).alias("row")
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("doc_id").agg(canonical_row)
        )
    return unnest(deduplicated)


def _fingerprint(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Map each id to the smallest id with the same text (`original`). Repeated ids also get that text's fingerprint."""
    text_info = struct(
        _fingerprint(col("text")).alias("fingerprint"),
        octet_length("text").alias("bytes"),
    )
    by_id = docs.select("doc_id", text_info.alias("text")).groupBy("doc_id")
    fingerprints = by_id.agg(
        F.min("text").alias("text"), (count("*") > 1).alias("is_repeated")
    )
    fingerprints = materialize(fingerprints.select("doc_id", "text.*", "is_repeated"))
    duplicates = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), count("*").alias("ids")
    )
    duplicates = materialize(duplicates.filter(col("ids") > 1).drop("ids"))
    return materialize(
        lookup_join(fingerprints, duplicates, ["fingerprint"], "left").select(
            "doc_id",
            coalesce("original", "doc_id").alias("original"),
            "bytes",
            when(col("is_repeated"), col("fingerprint")).alias("chosen"),
        )
    )


def _drop_exact_duplicates(docs: DataFrame, duplicate_map: DataFrame) -> DataFrame:
    """Return one row per distinct text. Avoids shuffling text when the excluded ids are few enough to broadcast."""
    is_duplicate = col("doc_id") != col("original")
    is_repeated = col("chosen").isNotNull()
    excluded_ids = duplicate_map.filter(is_duplicate | is_repeated).select("doc_id")
    originals = docs.join(broadcast_if_small(excluded_ids), "doc_id", "left_anti")
    repeated = duplicate_map.filter(is_repeated & ~is_duplicate).select(
        "doc_id", "chosen"
    )
    if repeated.isEmpty():
        return originals
    chosen = docs.join(broadcast_if_small(repeated), "doc_id").filter(
        _fingerprint(col("text")) == col("chosen")
    )
    return originals.unionByName(chosen.drop("chosen").distinct())


def _iter_segments(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield similarity.segments(
                batch["doc_id"][chunk].to_numpy(),
                similarity.shingle(batch["text"][chunk]),
            )


def _find_heavy_segments(
    texts: DataFrame, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted digests, estimated frequencies and pivot ids of segments too frequent for one task.

    These are estimated from a sample. They affect segment partitioning and ranking, never which matches are found.
    """
    sample_factor = max(
        get_rows_per_chunk(texts.sparkSession) // _HEAVY_SAMPLE_THRESHOLD, 1
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _iter_segments(batches, similarity):
            yield pa.record_batch(
                {name: segments[name].astype(np.int64) for name in ("digest", "doc_id")}
            )

    heavy_hitters = (
        texts.filter(pmod(xxhash64("doc_id"), lit(sample_factor)) == 0)
        .mapInArrow(extract_segments, "digest long, doc_id long")
        .groupBy("digest")
        .agg(
            (count("*") * sample_factor).alias("frequency"),
            F.min("doc_id").alias("pivot"),
        )
        .filter(col("frequency") >= _HEAVY_SAMPLE_THRESHOLD * sample_factor)
        .orderBy(desc("frequency"), "digest")
        .limit(_MAX_HEAVY_SEGMENTS)
        .toArrow()
    )
    digests = heavy_hitters["digest"].to_numpy().view(np.uint64)
    order = np.argsort(digests)
    return (
        digests[order],
        heavy_hitters["frequency"].to_numpy()[order],
        heavy_hitters["pivot"].to_numpy()[order],
    )


def _count_shared_segments(
    texts: DataFrame, similarity: Similarity, num_buckets: int
) -> DataFrame:
    """Count each document's shared `segments`, by their `frequency` and the smallest id containing them (`pivot`).

    Segments are bucketed by digest and shuffled as packed binary. Heavy hitters are salted by document to avoid skew.
    """
    heavy_hitters = texts.sparkSession.sparkContext.broadcast(
        _find_heavy_segments(texts, similarity)
    )

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _iter_segments(batches, similarity):
            keys = segments["digest"].copy()
            heavy_idx, _ = _lookup_sorted(heavy_hitters.value[0], keys)
            keys[heavy_idx] ^= (
                segments["doc_id"][heavy_idx].astype(np.uint64)
                * np.uint64(0x9E3779B97F4A7C15)
                >> 20
            )
            bucket_ids = (keys % np.uint64(num_buckets)).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            starts = run_starts(bucket_ids[order])
            packed = binary_array(segments.take(order), np.r_[starts, len(order)])
            yield pa.record_batch(
                {"bucket": bucket_ids[order[starts]].astype(np.int32), "pack": packed}
            )

    def count_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_rows in iter_sorted_groups(batches, "bucket"):
            segments = to_byte_buffers(bucket_rows["pack"].combine_chunks())[0].view(
                SEGMENT_DTYPE
            )
            yield from _count_bucket_segments(
                segments, *heavy_hitters.value
            ).to_batches()

    return (
        texts.mapInArrow(pack_by_bucket, "bucket int, pack binary")
        .repartitionById(min(num_buckets, shuffle_partitions(texts)), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            count_by_bucket,
            "doc_id long, band int, spare int, frequency long, pivot long, segments long",
        )
    )


def _lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `queries` found in `sorted_values`, and their indices in `sorted_values`."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_values, queries)
    match_idx = np.flatnonzero(sorted_values.take(positions, mode="clip") == queries)
    return match_idx, positions[match_idx]


def _count_bucket_segments(
    segments: np.ndarray,
    heavy_digests: np.ndarray,
    heavy_frequencies: np.ndarray,
    heavy_pivots: np.ndarray,
) -> pa.Table:
    segments = segments.take(np.argsort(segments["digest"].copy()))
    starts = run_starts(segments["digest"])
    doc_counts = np.diff(starts, append=len(segments))
    frequency = doc_counts.copy()
    pivot = np.minimum.reduceat(segments["doc_id"].copy(), starts)
    heavy_idx, lookup_idx = _lookup_sorted(heavy_digests, segments["digest"][starts])
    frequency[heavy_idx], pivot[heavy_idx] = (
        heavy_frequencies[lookup_idx],
        heavy_pivots[lookup_idx],
    )

    is_shared = frequency > 1
    shared_segments = segments[np.repeat(is_shared, doc_counts)]
    table = pa.table(
        {
            "doc_id": shared_segments["doc_id"].copy(),
            "band": shared_segments["band"].astype(np.int32),
            "spare": shared_segments["spare"].copy(),
            "frequency": np.repeat(frequency[is_shared], doc_counts[is_shared]),
            "pivot": np.repeat(pivot[is_shared], doc_counts[is_shared]),
        }
    )
    segment_counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return segment_counts.rename_columns({"count_all": "segments"})


def _assign_candidate_groups(segment_counts: DataFrame) -> DataFrame:
    """Assign each document to candidate groups (`band`, `pivot`), skipping its `spare` most frequent segments.

    Segments with the same pivot form one group, so near duplicates are compared once rather than once per segment.
    """
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("frequency"), desc("pivot")
    )
    return (
        segment_counts.repartition("doc_id")
        .groupBy("doc_id", "band", "spare", "frequency", "pivot")
        .agg(F.sum("segments").alias("segments"))
        .withColumn(
            "is_needed", F.sum("segments").over(frequency_window) > col("spare")
        )
        .filter("is_needed")
        .select("doc_id", *_CANDIDATE_GROUP_KEYS)
        .distinct()
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `n_shingles` for every text, with `shingles` populated only for documents in a candidate group."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                sets = similarity.shingle(batch["text"][chunk])
                candidate_shingles = pc.if_else(
                    batch["is_member"][chunk], binary_array(*sets), None
                )
                columns = [
                    batch["doc_id"][chunk],
                    np.diff(sets.offsets),
                    candidate_shingles,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "n_shingles", "shingles"]
                )

    flags = broadcast_if_small(
        candidates.select("doc_id", lit(True).alias("is_member")).distinct()
    )
    return texts.join(flags, "doc_id", "left").mapInArrow(
        shingle_batches, "doc_id long, n_shingles long, shingles binary"
    )


def _find_components(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each matched document (`node`) with the smallest id in its connected component (`root`).

    A candidate group too large for one task is hash-partitioned into blocks twice, with different salts. This connects
    any dense cluster of near duplicates in linear work. Documents still outside the group's largest component are
    then compared with the whole group, block by block, so that no match is missed.
    """
    max_docs = min(_BLOCK_DOCUMENTS, get_rows_per_chunk(candidates.sparkSession))
    block_size = least(
        lit(max_docs),
        ceil(_BLOCK_SHINGLES / FIRST_BAND_MAX_SIZE / F.pow(lit(2), "band")),
    )
    sizes = candidates.groupBy(*_CANDIDATE_GROUP_KEYS).count().filter(col("count") > 1)
    sizes = sizes.select(
        *_CANDIDATE_GROUP_KEYS,
        block_size.alias("block"),
        ceil(col("count") / block_size).alias("blocks")
    )
    candidates = materialize(lookup_join(candidates, sizes, _CANDIDATE_GROUP_KEYS))

    tiles = candidates.withColumn(
        "row", explode(sequence(lit(0), least(col("blocks") - 1, lit(1))))
    )
    tiles = tiles.withColumns(
        {"column": _block_id("blocks", col("row")), "label": col("doc_id")}
    )
    roots = connected_components(_verify_candidates(tiles, shingle_sets, similarity))
    oversized = candidates.filter(col("blocks") > 1)
    if oversized.isEmpty():
        return roots

    oversized = oversized.join(roots, col("doc_id") == col("node"), "left")
    oversized = materialize(
        oversized.withColumn("label", coalesce("root", "doc_id")).drop("node", "root")
    )
    merged = connected_components(
        _verify_candidates(
            _build_cross_component_tiles(oversized), shingle_sets, similarity
        )
    )
    remapped = lookup_join(roots, merged.toDF("root", "new_root"), ["root"], "left")
    return remapped.select(
        "node", coalesce("new_root", "root").alias("root")
    ).unionByName(merged)


def _block_id(num_blocks_col: str, salt: Column) -> Column:
    return pmod(xxhash64("doc_id", *_CANDIDATE_GROUP_KEYS, salt), col(num_blocks_col))


def _build_cross_component_tiles(candidates: DataFrame) -> DataFrame:
    """Split each candidate group into a grid of tiles for a blocked cross join.

    Every document is replicated down one column. Those outside the largest component are also replicated along one row.
    """
    component_sizes = candidates.groupBy(
        *_CANDIDATE_GROUP_KEYS, "block", "label"
    ).count()
    group_stats = component_sizes.groupBy(*_CANDIDATE_GROUP_KEYS).agg(
        F.max(struct("count", "label"))["label"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / first("block")).alias("rows"),
    )
    members = lookup_join(
        candidates,
        materialize(group_stats.filter(col("rows") > 0)),
        _CANDIDATE_GROUP_KEYS,
    )
    column_side = members.withColumn("column", _block_id("blocks", lit(0)))
    column_side = column_side.withColumn(
        "row", explode(sequence(lit(0), col("rows") - 1))
    )
    row_side = members.filter(col("label") != col("largest")).withColumn(
        "row", _block_id("rows", lit(1))
    )
    return column_side.unionByName(
        row_side.withColumn("column", explode(sequence(lit(0), col("blocks") - 1)))
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between the `label`s of similar documents in the same tile (candidate group, `row`, `column`)."""
    tile_keys = [*_CANDIDATE_GROUP_KEYS, "row", "column"]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for tile_docs in iter_sorted_groups(batches, *tile_keys):
            shingles = [
                np.frombuffer(hashes, np.uint64)
                for hashes in tile_docs["shingles"].to_pylist()
            ]
            edges.extend(similarity.links(shingles, tile_docs["label"].to_numpy()))
            if len(edges) >= _BLOCK_DOCUMENTS:
                yield _edges_to_batch(edges)
                edges = []
        yield _edges_to_batch(edges)

    with_shingles = candidates.select(*tile_keys, "doc_id", "label").join(
        shingle_sets.hint("merge"), "doc_id"
    )
    by_tile = with_shingles.repartition(
        shuffle_partitions(candidates), *tile_keys
    ).sortWithinPartitions(*tile_keys)
    return by_tile.mapInArrow(find_edges, "label long, other long")


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()),
        names=["label", "other"],
    )
