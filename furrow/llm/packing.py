"""Pack document pieces into sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest piece that fits. Its shortest piece is then replaced by two unpacked
pieces if that leaves less unused capacity.

These choices depend only on the number of pieces of each length. The whole corpus is therefore planned at once from a
histogram with `capacity` entries, as repeating patterns, and Spark assigns the pieces of each length to the patterns'
slots. No capacity is lost to partitioning, and the plan does not grow with the corpus.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    sort_array,
    struct,
)

from furrow.llm.frames import nest, limit_arrow_batch_size, unnest
from furrow.operators.running import count, with_running_aggregates
from furrow.session import materialize


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence, in descending order, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


class _Placement(NamedTuple):
    """The sequence and offset assignment for pieces of one length with ranks in [`first_rank`, `end_rank`)."""

    piece_length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a zero-based `sequence_id` and a contiguous `offset` within it.

    Existing columns with those names are overwritten; other columns are preserved. Pieces of equal length are assigned
    in id order, so the result does not depend on partitioning. Duplicate rows each get their own slot. A piece with a
    null length or no tokens gets nulls, and one longer than `capacity` raises `ValueError`.
    """
    sort_key = struct("doc_id", "piece")
    with limit_arrow_batch_size(pieces):
        pieces = materialize(
            nest(pieces, length=col("length").cast("long"), order=sort_key)
        )
    length_counts = (
        pieces.filter(col("length") > 0)
        .groupBy(least("length", lit(capacity + 1)))
        .count()
    )
    histogram = dict(length_counts.collect())
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than a sequence of {capacity}"
        )

    columns = (
        np.array(list(_iter_placements(best_two_fit(histogram, capacity))), np.int64)
        .reshape(-1, len(_Placement._fields))
        .T
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=_Placement._fields)
    )
    rank = col("number") - 1
    join_cond = (
        (col("length") == col("piece_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    ranked = with_running_aggregates(
        pieces,
        ["length"],
        ["order"],
        {"number": count()},
        row_count=sum(histogram.values()),
    )
    relative_rank = rank - col("first_rank")
    packed = ranked.join(broadcast(placements), join_cond, "left").withColumns(
        {
            "sequence_id": col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence")),
            "offset": col("first_offset")
            + relative_rank % col("per_sequence") * col("length"),
        }
    )
    return unnest(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids` and its documents' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns for a `histogram` of piece counts by length.

    A pattern repeats until too few pieces of one of its lengths remain, so there are only a few patterns per length.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        greedy_counts = _fill_greedily(remaining, capacity)
        counts = _swap_one_for_two(greedy_counts, remaining, capacity)
        lengths = np.flatnonzero(counts)
        repeats = (
            int(
                (
                    (remaining - np.maximum(greedy_counts, counts))[lengths]
                    // counts[lengths]
                ).min()
            )
            + 1
        )
        remaining -= repeats * counts
        yield PackingPattern(
            tuple(np.repeat(lengths, counts[lengths])[::-1].tolist()), repeats
        )


def _fill_greedily(remaining: np.ndarray, capacity: int) -> np.ndarray:
    """Fill one sequence, longest pieces first, and return its piece counts by length."""
    counts = np.zeros_like(remaining)
    free_space = capacity
    max_length = capacity
    while len(
        candidate_lengths := np.flatnonzero(
            remaining[: min(free_space, max_length) + 1]
        )
    ):
        length = candidate_lengths[-1]
        counts[length] = min(remaining[length], free_space // length)
        free_space = free_space - counts[length] * length
        max_length = length - 1
    return counts


def _swap_one_for_two(
    counts: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Replace the shortest piece with the longest pair that fits, if that reduces unused capacity.

    Ties are broken in favour of the pair closest in length.
    """
    free_space = capacity - counts @ np.arange(capacity + 1)
    shortest = np.flatnonzero(counts)[0]
    if free_space == 0 or counts.sum() == 1:
        return counts
    pair_capacity = free_space + shortest
    available = remaining - counts
    lengths = np.flatnonzero(available[:pair_capacity])
    smaller = lengths[lengths <= pair_capacity // 2]
    larger = lengths[np.searchsorted(lengths, pair_capacity - smaller, "right") - 1]
    pair_totals = np.where(
        (smaller < larger) | (available[smaller] > 1), smaller + larger, 0
    )
    if pair_totals.max(initial=0) <= shortest:
        return counts
    best_idx = np.flatnonzero(pair_totals == pair_totals.max())[-1]
    new_counts = counts.copy()
    np.add.at(new_counts, [shortest, smaller[best_idx], larger[best_idx]], [-1, 1, 1])
    return new_counts


def _iter_placements(patterns: Iterator[PackingPattern]) -> Iterator[_Placement]:
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, slots in Counter(lengths).items():
            yield _Placement(
                length,
                next_rank[length],
                next_rank[length] + slots * repeats,
                slots,
                sequence_id,
                offset,
            )
            next_rank[length] += slots * repeats
            offset += slots * length
        sequence_id += repeats
