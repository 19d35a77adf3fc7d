import itertools
import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furrow.llm.jobs import TOKENIZER_FILE, packed_documents
from furrow.llm.packing import best_two_fit
from furrow.llm.tokens import CachingEncoder
from tests.llm.corpus import slow_test_settings

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc in docs:
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc["doc_id"], piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        available_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= available_capacity
        ]
        if len(sequence) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        yield tuple(sorted(sequence, reverse=True))


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [((4, 3, 3), 1), ((4, 3, 3), 1)]


@slow_test_settings
@given(st.lists(st.integers(1, 24), max_size=70))
def test_packing_patterns_match_reference_implementation(lengths):
    patterns = best_two_fit(Counter(lengths), 24)
    assert [pattern for pattern, repeats in patterns for _ in range(repeats)] == list(
        reference_packing(lengths, 24)
    )


def test_packing_plan_size_is_bounded_for_large_piece_counts():
    counts = np.random.default_rng(1).integers(10**7, 10**9, 256)
    assert len(list(best_two_fit(dict(enumerate(counts.tolist(), 1)), 256))) < 4 * 256


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    fragments = [
        *" \n\t\r'sé\u00a0\u0085\u2003\x1c\x7f×1.я日🙂",
        "  ",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(1)
    texts = [
        "".join(fragments[n] for n in rng.integers(len(fragments), size=size % 25))
        for size in range(3000)
    ]
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json)
    for batch in (texts[:1500], texts[1500:], [""], []):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        for text, start, end in zip(batch, offsets[:-1], offsets[1:], strict=True):
            assert (
                ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )
