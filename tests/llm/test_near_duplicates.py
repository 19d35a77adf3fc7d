import itertools
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm.jobs import near_duplicate_groups
from furrow.llm.parity_sketch import Similarity
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words


def compute_shingles(text, shingle_size=5):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, 1))
        if tokens
    }


def brute_force_clusters(texts, shingle_size=5, threshold=Fraction(3, 4)):
    shingle_sets = {
        doc_id: compute_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(ids, 2)
    }:
        if clusters[a] is not clusters[b] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def apply_random_edits(text, num_edits, rng):
    tokens = words(text)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(20)}"
    return " ".join(tokens)


def build_edge_case_corpus():
    """Build a corpus of edge cases for near-duplicate detection.

    Includes pairs on both sides of the similarity threshold and of band boundaries, a chain of overlapping
    documents, a large cluster with outliers, and documents that share a passage.
    """
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for num_shingles in (3, 6, 30, 192, 255, 258, 384, 510, 1500):
        for extra in (0, 1):
            base_words = words(
                generate_text((num_shingles, extra), num_shingles * 4 // 3 + 4 + extra)
            )
            texts += [
                " ".join(base_words),
                "\n".join(base_words[: num_shingles + 4]).upper(),
            ]
    chain_words = words(generate_text("chain", 400))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        apply_random_edits(generate_text("crowd", 120), rng.randint(0, 6), rng)
        for _ in range(150)
    ]
    texts += [
        generate_text("passage", 100) + " " + generate_text(n, rng.randint(5, 60))
        for n in range(80)
    ]
    rng.shuffle(texts)
    return texts


def test_sketch_segment_difference_is_bounded_by_shingle_difference():
    rng = random.Random(2)
    similarity = Similarity(5, Fraction(3, 4))
    for num_edits in range(30):
        pair = [
            generate_text(num_edits, 200),
            apply_random_edits(generate_text(num_edits, 200), num_edits, rng),
        ]
        segments = similarity.segments(np.arange(2), similarity.shingle(pa.array(pair)))
        digests_a, digests_b = (
            set(segments["digest"][segments["doc_id"] == doc_id]) for doc_id in (0, 1)
        )
        assert max(len(digests_a - digests_b), len(digests_b - digests_a)) <= len(
            compute_shingles(pair[0]) ^ compute_shingles(pair[1])
        )
