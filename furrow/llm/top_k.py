"""Exact top-k search by integer inner product, with the no-random-access algorithm of Fagin, Lotem and Naor (2001).

Queries and candidates are partitioned into blocks, and each block pair is processed in one task. For each dimension,
the task sorts candidates by magnitude and scans the list sequentially. The scanned entries give lower and upper
bounds on each candidate's score, and a query terminates once no other candidate can reach its top k lower bounds.
Exact scores are computed only for those k. Nothing is broadcast, so both inputs can be arbitrarily large.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from furrow.functions.columns import ColumnOrName
from furrow.session import materialize

# Scan depths, as fractions of the sorted lists, at which the stopping condition is checked.
_DEPTHS = (0.5, 0.8, 0.95, 1.0)

# Queries are batched so that each scan step is a matrix multiplication.
_QUERY_BATCH_SIZE = 128

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize components to `floor(scale * x)`. Return null for a null vector or any null or non-finite component.

    A vector whose squared norm overflows 64 bits is treated as infinite, so scores of the rest cannot overflow.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
    return when(squared_norm < 2.0**63, transform(scaled, lambda x: floor(x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_block: int = 4096,
    candidate_block: int = 4096
) -> DataFrame:
    """Return each query's top `k` candidates (all, if there are fewer) as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Candidates with the query's
    id are excluded, and ties are broken by ascending id. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    The result is empty if either input is empty.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_query_blocks = max(math.ceil(queries.count() / query_block), 1)
    num_candidate_blocks = max(math.ceil(candidates.count() / candidate_block), 1)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        # Hash by id so that duplicate vectors do not skew the blocks.
        df = df.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        )
        df = df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return df.groupBy("query_block", "candidate_block")

    matches_df = (
        group_by_tile(
            queries,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
    valid_vector = when(forall("vector", lambda x: x.isNotNull()), col("vector"))
    return materialize(
        df.groupBy("vec_id").agg(F.min(valid_vector).alias("vector")).dropna()
    )


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _RESULT_SCHEMA.empty_table()
    candidate_table = candidate_table.sort_by("vec_id")
    num_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_table, candidate_table)
    )
    queries = _to_matrix(query_table["vector"], num_dims)
    candidates = _to_matrix(candidate_table["vector"], num_dims)

    # Fetch k + 1 candidates, since one may be a self-match that is filtered out.
    results = []
    for query_idx, candidate_idx in find_top_candidates(queries, candidates, k + 1):
        scores = np.einsum("ij,ij->i", queries[query_idx], candidates[candidate_idx])
        results.append(
            pa.table(
                [
                    query_table["vec_id"].take(query_idx),
                    candidate_table["vec_id"].take(candidate_idx),
                    scores,
                ],
                schema=_RESULT_SCHEMA,
            )
        )
    return (
        pa.concat_tables(results)
        .filter(pc.field("query_id") != pc.field("vec_id"))
        .combine_chunks()
    )


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def find_top_candidates(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of queries and their top `k` candidates as the queries meet the stopping condition."""
    num_candidates = len(candidates)
    k = min(k, len(candidates))
    # float64 represents integers exactly up to 2**53. Fall back to Python integers for larger scores.
    max_magnitude = (
        float(np.abs(queries).sum(axis=1).max())
        * float(np.abs(candidates).max(initial=0))
        * num_candidates
    )
    dtype = np.float64 if max_magnitude < 2**51 else object
    steps = [
        (scanned.T.astype(dtype), unread_bounds.T.astype(dtype))
        for scanned, unread_bounds in _scan_sorted_lists(candidates)
    ]

    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        active_queries = np.arange(
            batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
        )
        # Scale scores by `num_candidates` and subtract the row index, so ties go to the earlier row.
        partial_scores = np.tile(
            -np.arange(num_candidates).astype(dtype), (len(active_queries), 1)
        )
        for scanned, unread_bounds in steps:
            weights = queries[active_queries].astype(dtype) * num_candidates
            partial_scores += weights @ scanned
            bounds = np.abs(weights) @ unread_bounds
            lower_bounds = partial_scores - bounds
            lower_bounds.partition(num_candidates - k, axis=1)
            bounds += partial_scores
            is_viable = bounds >= lower_bounds[:, [num_candidates - k]]
            is_done = np.count_nonzero(is_viable, axis=1) == k
            if is_done.any():
                query_idx, candidate_idx = np.nonzero(is_viable[is_done])
                yield active_queries[is_done][query_idx], candidate_idx
                active_queries = active_queries[~is_done]
                partial_scores = partial_scores[~is_done]
            if not len(active_queries):
                break


def _scan_sorted_lists(
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """At each scan depth, yield the newly scanned components and upper bounds on the unread components' magnitudes."""
    num_candidates, num_dims = candidates.shape
    sorted_idx = np.argsort(-np.abs(candidates), axis=0)
    dim_idx = np.arange(num_dims)
    is_unread = np.ones(candidates.shape, bool)
    start = 0
    for end in sorted({math.ceil(depth * num_candidates) for depth in _DEPTHS}):
        entries = (sorted_idx[start:end], dim_idx)
        scanned = np.zeros_like(candidates)
        scanned[entries], is_unread[entries] = candidates[entries], False
        yield scanned, is_unread * np.abs(candidates[sorted_idx[end - 1], dim_idx])
        start = end
