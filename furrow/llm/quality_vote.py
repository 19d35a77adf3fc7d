"""Score document quality by a k-nearest-neighbour vote of labelled documents in a latent semantic space.

Each text is a bag of terms from three feature groups: hashed words, word shapes and repetition counts. A truncated
singular value decomposition of the labelled texts defines the space (Deerwester et al., "Indexing by Latent Semantic
Analysis"). The search is brute force: every document is compared with every labelled vector, one block at a time.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from furrow.llm.frames import release_memory
from furrow.llm.labelled import LabelledSample, draw_sample, score_column
from furrow.llm.words import (
    WordBatch,
    to_byte_buffers,
    extend_hash,
    hash_strings,
    split_words,
    text_slices,
)

_WORD_TERMS = 1024

# A word's shape combines the character classes it contains with its length bucket. Other bytes count as lowercase.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_LENGTH_CLASSES = (4, 7, 16)
_SHAPE_TERMS = (2 << len(_CHARACTER_CLASSES)) * (len(_LENGTH_CLASSES) + 1)

_REPETITION_TERMS = 3
_TOTAL_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPETITION_TERMS

_BLOCK_ROWS = 256

# Similarities within this tolerance count as ties. It is larger than float32 rounding error.
_TIE_TOLERANCE = 1e-6


class QualityModel(NamedTuple):
    """A k-NN model: word IDF weights (`rarity`), SVD components (`axes`) and labelled unit vectors (`voters`)."""

    rarity: np.ndarray
    axes: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 2500,
    sample_bytes: int = 32 << 20,
    dimensions: int = 48,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a model on a sample of `docs` (`doc_id`, `text`) with `labels` (`doc_id`, `label`), where 1 means good.

    `rows_per_label` and `sample_bytes` limit the sample size, and therefore the size of the broadcast model: about a
    megabyte by default.
    """
    model = _fit(
        draw_sample(docs, labels, rows_per_label, sample_bytes), dimensions, neighbours
    )
    release_memory()
    return model


def with_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or overwrite `output_col` with the similarity-weighted fraction of nearest neighbours labelled good.

    Ties with the k-th neighbour are included. Null and empty texts score 0. Any other text with no similar labelled
    document, such as when there were no labels, scores 0.5. Duplicate rows get the same score.
    """
    return docs.withColumn(
        output_col, score_column(docs.sparkSession, model, _score, "text")
    )


def _fit(sample: LabelledSample, dimensions: int, neighbours: int) -> QualityModel:
    counts = np.zeros((len(sample.texts), _TOTAL_TERMS), np.float32)
    for chunk in text_slices(sample.texts):
        counts[chunk] = _count_terms(sample.texts[chunk])
    idf = 1 + np.log(
        (1 + len(counts)) / (1 + np.count_nonzero(counts[:, :_WORD_TERMS], axis=0)),
        dtype=np.float32,
    )
    features = _weight_terms(counts, idf)
    _, singular_vectors = np.linalg.eigh(features.T @ features)
    axes = np.ascontiguousarray(singular_vectors[:, -dimensions:])
    return QualityModel(
        idf,
        axes,
        _l2_normalize(features @ axes),
        sample.labels.astype(np.float32),
        neighbours,
    )


def embed(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Embed `texts` as unit vectors in the model's latent space. A text without words gets the zero vector."""
    return _l2_normalize(_weight_terms(_count_terms(texts), model.rarity) @ model.axes)


def _score(model: QualityModel, texts: pa.Array) -> np.ndarray:
    embeddings = embed(model, texts)
    scores = np.where(embeddings.any(axis=1), 0.5, 0.0)
    k = min(model.neighbours, len(model.voters))
    for start in range(0, len(embeddings) if k else 0, _BLOCK_ROWS):
        cosines = embeddings[start : start + _BLOCK_ROWS] @ model.voters.T
        kth_cosine = np.partition(cosines, -k, axis=1)[:, [-k]]
        row, neighbour = np.divmod(
            np.flatnonzero(
                cosines >= np.maximum(kth_cosine - _TIE_TOLERANCE, _TIE_TOLERANCE)
            ),
            len(model.voters),
        )
        total_weight = np.bincount(row, cosines[row, neighbour], len(cosines))
        positive_weight = np.bincount(
            row, cosines[row, neighbour] * model.labels[neighbour], len(cosines)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + _BLOCK_ROWS],
            where=total_weight > 0,
        )
    return scores


def _weight_terms(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply square-root scaling and word IDF weights, then L2-normalize each feature group so that none dominates."""
    words, shapes, repetitions = np.split(
        np.sqrt(counts), [_WORD_TERMS, _WORD_TERMS + _SHAPE_TERMS], axis=1
    )
    return np.hstack(
        [_l2_normalize(words * idf), _l2_normalize(shapes), _l2_normalize(repetitions)]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)

    def count(term_ids: np.ndarray, num_terms: int) -> np.ndarray:
        flat_idx = words.owners * num_terms + term_ids.astype(np.int64)[words.codes]
        return np.bincount(flat_idx, minlength=len(texts) * num_terms).reshape(
            len(texts), num_terms
        )

    word_term_ids = hash_strings(pc.ascii_lower(words.vocabulary)) % np.uint64(
        _WORD_TERMS
    )
    feature_groups = [
        count(word_term_ids, _WORD_TERMS),
        count(_word_shape_ids(words.vocabulary), _SHAPE_TERMS),
        _count_repetitions(words),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _word_shape_ids(vocabulary: pa.Array) -> np.ndarray:
    class_bit = np.ones(256, np.int64)
    for position, characters in enumerate(_CHARACTER_CLASSES):
        class_bit[list(characters.encode())] = 2 << position
    word_bytes, offsets = to_byte_buffers(vocabulary)
    class_masks = np.bitwise_or.reduceat(class_bit[word_bytes], offsets[:-1])
    return class_masks * (len(_LENGTH_CLASSES) + 1) + np.searchsorted(
        _LENGTH_CLASSES, np.diff(offsets), "right"
    )


def _count_repetitions(words: WordBatch) -> np.ndarray:
    """Count each text's consecutive duplicate words, words that end a previously seen trigram, and remaining words."""
    codes = words.codes.astype(np.uint64)
    doc_idx = words.owners
    num_docs = len(words.per_text)
    word_repeats = np.bincount(
        doc_idx[1:][(codes[1:] == codes[:-1]) & (doc_idx[1:] == doc_idx[:-1])],
        minlength=num_docs,
    )

    trigrams = np.ones_like(codes[2:])
    for shifted_codes in (codes[:-2], codes[1:-1], codes[2:]):
        trigrams = extend_hash(trigrams, shifted_codes)
    doc_bits = np.uint64(num_docs.bit_length())
    trigrams = doc_idx[2:].astype(np.uint64) << (64 - doc_bits) | trigrams >> doc_bits
    trigrams = np.sort(trigrams[doc_idx[2:] == doc_idx[:-2]])
    duplicate_trigrams = trigrams[1:][trigrams[1:] == trigrams[:-1]]
    trigram_repeats = np.bincount(
        (duplicate_trigrams >> (64 - doc_bits)).astype(np.int64), minlength=num_docs
    )
    return np.stack(
        [
            word_repeats,
            trigram_repeats,
            np.maximum(words.per_text - word_repeats - trigram_repeats, 0),
        ],
        axis=1,
    )
