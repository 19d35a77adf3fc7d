"""Build shingle sets and their parity sketches for the texts within one task.

Each shingle hashes to one of 2**64 bits and flips it. Shingles shared by two sets cancel when their sketches are
XORed, so the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference. The
bound holds under any XOR folding of the sketch, and the similarity join uses two folded forms:

- *Segments* split the sketch into equal hash ranges and XOR the hashes in each. Two sets differ in at most as many
  segments as shingles, so by the pigeonhole principle similar sets match on at least one of any few segments.
- *Bits* fold it into a short bit vector, whose Hamming distance prunes a candidate pair in a few instructions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furrow.llm.frames import run_starts
from furrow.llm.words import extend_hash, hash_strings, split_words

# Size band b holds the sets of up to FIRST_BAND_MAX_SIZE * 2**b shingles that are too large for the previous band.
FIRST_BAND_MAX_SIZE = 256

_SEGMENTS_PER_DIFFERENCE = 1.5
_BITS_PER_SHINGLE = 8

# A non-empty segment of a document's sketch. The document can skip `spare` segments without missing a match.
SEGMENT_DTYPE = np.dtype(
    [("digest", "<u8"), ("doc_id", "<i8"), ("spare", "<i4"), ("band", "u1")]
)


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated, with offsets marking the text boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`."""

    words: int
    threshold: Fraction

    def shingle(self, texts: pa.Array) -> ShingleSets:
        """Lowercase ASCII letters and hash each shingle to 64 bits. A text with too few words is a single shingle."""
        words = split_words(pc.ascii_lower(texts))
        # Pad short texts with a sentinel that no word hashes to, so they need no special handling.
        padding = np.where(
            words.per_text > 0, np.maximum(self.words - words.per_text, 0), 0
        )
        pad_positions = np.repeat(np.cumsum(words.per_text), padding)
        word_hashes = np.insert(
            hash_strings(words.vocabulary)[words.codes], pad_positions, 0
        )
        hashes = np.ones(max(len(word_hashes) - self.words + 1, 0), np.uint64)
        for offset in range(self.words):
            hashes = extend_hash(hashes, word_hashes[offset : offset + len(hashes)])

        lengths = words.per_text + padding
        sizes = np.maximum(lengths - self.words + 1, 0)
        spans = zip((np.cumsum(lengths) - lengths).tolist(), sizes.tolist())
        hashes = np.concatenate(
            [
                hashes[:0],
                *[np.sort(hashes[start : start + size]) for start, size in spans],
            ]
        )
        distinct_idx = run_starts(
            np.repeat(np.arange(len(texts), dtype=np.int32), sizes), hashes
        )
        return ShingleSets(
            hashes[distinct_idx],
            np.searchsorted(distinct_idx, np.r_[0, np.cumsum(sizes)]),
        )

    def segments(self, doc_ids: np.ndarray, sets: ShingleSets) -> np.ndarray:
        """Return each set's non-empty segments for its own size band and every lower band that could hold a match."""
        sizes = np.diff(sets.offsets)
        bands = _size_band(sizes)
        min_bands = _size_band(
            -(-sizes * self.threshold.numerator // self.threshold.denominator)
        )
        results = [np.empty(0, SEGMENT_DTYPE)]
        for band_offset in range((bands - min_bands).max(initial=-1) + 1):
            mask = (bands - band_offset >= min_bands) & (sizes > 0)
            hashes = sets.hashes[np.repeat(mask, sizes)]
            results.append(
                self._segments_in_bands(
                    doc_ids[mask], sizes[mask], (bands - band_offset)[mask], hashes
                )
            )
        return np.concatenate(results)

    def _most_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and any similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _segments_in_bands(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        max_sizes = FIRST_BAND_MAX_SIZE << bands
        num_segments = (
            self._most_difference(max_sizes) * _SEGMENTS_PER_DIFFERENCE + 1
        ).astype(np.uint64)
        doc_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        starts = run_starts(
            doc_idx,
            (hashes >> np.uint64(32)) * np.repeat(num_segments, sizes) >> np.uint64(32),
        )
        num_nonempty = np.bincount(doc_idx[starts], minlength=len(sizes))
        num_spare = (
            num_nonempty - self._most_difference(np.minimum(sizes, max_sizes)) - 1
        )

        doc_records = np.zeros(len(sizes), SEGMENT_DTYPE)
        doc_records["doc_id"], doc_records["spare"], doc_records["band"] = (
            doc_ids,
            np.maximum(num_spare, 0),
            bands,
        )
        doc_records["digest"] = extend_hash(
            np.ones(len(sizes), np.uint64), bands.astype(np.uint64) << np.uint64(1)
        )
        segments = np.repeat(doc_records, num_nonempty)
        segments["digest"] ^= np.bitwise_xor.reduceat(hashes, starts)
        # Sets with too few non-empty segments may match only on empty ones, so also emit the empty digest for them.
        return np.concatenate([segments, doc_records[num_spare < 0]])

    def links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield label pairs spanning each connected component of similar `sets`. Equal labels are already connected.

        The traversal compares each set only with unvisited ones, so a dense cluster costs one comparison per set.
        """
        sizes = np.array([len(hashes) for hashes in sets])
        sketches = _build_parity_sketches(sets, sizes)
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        unvisited = np.argsort(labels, kind="stable")
        while len(unvisited):
            root = labels[unvisited[0]]
            frontier = list(unvisited[labels[unvisited] == root])
            unvisited = unvisited[labels[unvisited] != root]
            while frontier and len(unvisited):
                node, matched = frontier.pop(), set()
                max_diffs = (
                    (sizes[unvisited] + sizes[node])
                    * (denominator - numerator)
                    // (denominator + numerator)
                )
                is_candidate = (
                    np.bitwise_count(sketches[unvisited] ^ sketches[node]).sum(
                        axis=1, dtype=np.int64
                    )
                    <= max_diffs
                )
                for other, max_diff in zip(
                    unvisited[is_candidate], max_diffs[is_candidate]
                ):
                    if (
                        labels[other] not in matched
                        and _symmetric_difference_size(sets[node], sets[other])
                        <= max_diff
                    ):
                        matched.add(labels[other])
                        yield labels[other], root
                if matched:
                    is_connected = np.isin(labels[unvisited], list(matched))
                    frontier.extend(unvisited[is_connected])
                    unvisited = unvisited[~is_connected]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(FIRST_BAND_MAX_SIZE << np.arange(32), sizes)


def _build_parity_sketches(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    width = int(sizes.max()) * _BITS_PER_SHINGLE // 64 + 1
    word, bit = np.divmod(np.concatenate(sets) % np.uint64(64 * width), np.uint64(64))
    sketches = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(
        sketches,
        np.repeat(np.arange(len(sets)) * width, sizes) + word.astype(np.int64),
        1 << bit,
    )
    return sketches.reshape(len(sets), width)


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])
