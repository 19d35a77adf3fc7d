import numpy as np
import pytest

from furrow.llm.jobs import NEAREST_VECTORS_SQL, nearest_vectors
from furrow.llm.top_k import find_top_candidates, quantize

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        )


def test_query_terminates_early_when_no_remaining_candidate_can_enter_top_k():
    candidates = np.random.default_rng(1).integers(1, 5, (400, 4))
    candidates[[17, 250], 0] = 1000
    (early_queries, top_candidates), *_, (late_queries, _) = find_top_candidates(
        np.array([[0, -1, -1, -1], [1, 0, 0, 0]]), candidates, 2
    )
    assert (early_queries.tolist(), top_candidates.tolist(), late_queries.tolist()) == (
        [1, 1],
        [17, 250],
        [0, 0],
    )
