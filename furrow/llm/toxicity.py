"""Bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification".

A word vector is the sum of its character n-gram embeddings, and a text vector is the mean of its word vectors.
A linear softmax layer, trained jointly with the embeddings, maps that to a probability. An unseen misspelling
shares most of its n-grams with the intended word, so it gets a similar vector.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.llm.labelled import LabelledSample, draw_sample, score_column
from furrow.llm.words import (
    WordBatch,
    to_byte_buffers,
    extend_hash,
    split_words,
    text_slices,
)

_NGRAM_LENGTHS = range(3, 8)
_BUCKET_BITS = 22
_PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|"

# A subword gets an embedding only if its frequency ratio between toxic and clean texts exceeds this.
_MIN_LIFT = 3.0

# Its log-likelihood ratio (LLR) must also be significant at p = 0.001. For samples too small to reach that,
# the threshold falls back to a fraction of the highest LLR.
_MIN_LLR = 5.4
_MIN_LLR_FRACTION = 0.25

# Scale averages to a rate per 100 words, so that a few informative words give features of roughly unit magnitude.
_SCALE = 100.0

_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.5


class ToxicityModel(NamedTuple):
    """The selected hash buckets, their embeddings, and the softmax parameters for the clean and toxic classes."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    passage_words: int


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 4000,
    sample_bytes: int = 32 << 20,
    max_subwords: int = 4096,
    embedding_dim: int = 16,
    epochs: int = 300,
    passage_words: int = 512,
    label_noise: float = 0.01,
) -> ToxicityModel:
    """Train on a sample of `docs` (`doc_id`, `text`) using `labels` (`doc_id`, `label`), where 1 means toxic.

    `rows_per_label` and `sample_bytes` limit the sample size. Up to `max_subwords` of the most informative n-grams
    get embeddings; the rest are zero, so benign words add no noise to the average. `label_noise` is the expected
    fraction of incorrect labels, and limits the influence of clearly mislabelled texts.

    With no labelled texts the model predicts everything as clean; with a single class it always predicts that class.
    """
    if not 0 < label_noise < 0.5:
        raise ValueError("label_noise must lie between 0 and 0.5")
    sample = draw_sample(docs, labels, rows_per_label, sample_bytes)
    buckets, llr = _select_informative_buckets(sample, max_subwords)
    return ToxicityModel(
        buckets,
        *_train(sample, buckets, llr, embedding_dim, epochs, label_noise),
        passage_words,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that `text` is toxic as `output_col`, replacing any column with that name.

    Texts longer than the model's `passage_words` are split into equal passages and get the maximum passage score,
    since averaging over a long document would dilute a toxic section. Null and empty texts map to the zero vector,
    so they score the same as a text with no informative words. Duplicate rows get the same score.
    """
    return docs.withColumn(
        output_col, score_column(docs.sparkSession, model, _score, "text")
    )


def _score(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    # The output layer is linear, so it can be applied to the embeddings before averaging.
    bucket_log_odds = np.zeros(1 << _BUCKET_BITS, np.float32)
    bucket_log_odds[model.buckets] = model.embeddings @ (
        model.weights[:, 1] - model.weights[:, 0]
    )
    word_log_odds = np.zeros(len(words.vocabulary))
    for word_idx, bucket_idx in _hash_subwords(words.vocabulary):
        word_log_odds += np.bincount(
            word_idx, bucket_log_odds[bucket_idx], len(word_log_odds)
        )

    passage_counts = np.maximum(-(-words.per_text // model.passage_words), 1)
    passage_offsets = np.cumsum(passage_counts) - passage_counts
    word_pos = (
        np.arange(len(words.codes))
        - (np.cumsum(words.per_text) - words.per_text)[words.owners]
    )
    passage_idx = (
        passage_offsets[words.owners]
        + word_pos * passage_counts[words.owners] // words.per_text[words.owners]
    )
    sums = np.bincount(passage_idx, word_log_odds[words.codes], passage_counts.sum())
    averages = (
        _SCALE * sums / np.maximum(np.bincount(passage_idx, minlength=len(sums)), 1)
    )
    log_odds = (
        np.maximum.reduceat(averages, passage_offsets) + model.bias[1] - model.bias[0]
    )
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the word index and hash bucket of every n-gram. Spaces mark word boundaries."""
    content, offsets = to_byte_buffers(vocabulary)
    joined = (
        np.insert(content, offsets[1:], ord(" "))
        .tobytes()
        .decode(errors="replace")
        .lower()
    )
    padded = "".join(f" {word.strip(_PUNCTUATION)} " for word in joined.split(" ")[:-1])
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_idx = (np.cumsum(code_points == ord(" ")) - 1) // 2
    hashes = extend_hash(np.ones_like(code_points), code_points)
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes = extend_hash(hashes[:-1], code_points[length - 1 :])
        if length in _NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                word_idx[: len(hashes)] == word_idx[length - 1 :]
            )
            yield word_idx[valid_starts], (
                hashes[valid_starts] >> np.uint64(64 - _BUCKET_BITS)
            ).astype(np.int64)


def _count_distinct_words(
    words: WordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text term frequencies as arrays of text index, word index and count."""
    pairs, counts = np.unique(words.owners << 32 | words.codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _select_informative_buckets(
    sample: LabelledSample, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most significantly overrepresented in toxic texts, and their log-likelihood ratios."""
    bucket_counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for row_slice in text_slices(sample.texts):
        words = split_words(sample.texts[row_slice])
        text_idx, codes, _ = _count_distinct_words(words)
        doc_freq = np.zeros((2, len(words.vocabulary)), np.float32)
        np.add.at(doc_freq, (sample.labels[row_slice][text_idx], codes), 1)
        for word_idx, bucket_idx in _hash_subwords(words.vocabulary):
            for label in (0, 1):
                np.add.at(bucket_counts[label], bucket_idx, doc_freq[label][word_idx])

    totals = bucket_counts.sum(axis=1, dtype=np.float64) + 1
    candidates = np.flatnonzero(
        bucket_counts[1]
        > bucket_counts[0] * np.float32(_MIN_LIFT * totals[1] / totals[0])
    )
    observed = bucket_counts[:, candidates].astype(np.float64)
    expected = np.outer(totals / totals.sum(), observed.sum(axis=0))
    llr = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    selected = np.sort(np.argsort(-llr, kind="stable")[:max_buckets])
    selected = selected[
        llr[selected] > min(_MIN_LLR, _MIN_LLR_FRACTION * llr.max(initial=0))
    ]
    return candidates[selected], llr[selected]


def _build_embedding_bags(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse mean-pooling matrix in COO format: text index, embedding index and weight."""
    bucket_to_embedding = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_embedding[buckets] = np.arange(len(buckets))
    entries = [(np.empty(0, np.int64), np.empty(0))]
    for row_slice in text_slices(texts):
        words = split_words(texts[row_slice])
        text_idx, codes, counts = _count_distinct_words(words)
        term_weights = _SCALE * counts / words.per_text[text_idx]
        for word_idx, bucket_idx in _hash_subwords(words.vocabulary):
            embedding_idx = bucket_to_embedding[bucket_idx]
            word_idx = word_idx[embedding_idx >= 0]
            embedding_idx = embedding_idx[embedding_idx >= 0]
            ngram_counts = np.bincount(word_idx, minlength=len(words.vocabulary))
            term_idx = np.repeat(np.arange(len(codes)), ngram_counts[codes])
            ngram_idx = (
                np.cumsum(ngram_counts)[codes] - np.cumsum(ngram_counts[codes])
            )[term_idx] + np.arange(len(term_idx))
            coords, inverse = np.unique(
                (text_idx[term_idx] + row_slice.start) << 32 | embedding_idx[ngram_idx],
                return_inverse=True,
            )
            entries.append((coords, np.bincount(inverse, term_weights[term_idx])))
    coords, weights = map(np.concatenate, zip(*entries))
    return coords >> 32, coords & 0xFFFFFFFF, weights


def _train(
    sample: LabelledSample,
    buckets: np.ndarray,
    llr: np.ndarray,
    embedding_dim: int,
    epochs: int,
    label_noise: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly train the embeddings, softmax weights and bias with Adam on the cross-entropy loss.

    Each embedding is scaled by a factor that grows with its subword's log-likelihood ratio `llr`. Weight decay is
    then strongest for subwords supported by only a few texts, which could otherwise overfit those texts.
    """
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.001, (len(buckets), embedding_dim))
    weights = rng.normal(0, 0.1, (embedding_dim, 2))
    bias = np.log(np.bincount(sample.labels, minlength=2) + [0.5, 0.01])
    text_idx, embedding_idx, bag_weights = _build_embedding_bags(sample.texts, buckets)
    embedding_scale = np.sqrt(llr / llr.max(initial=0))
    bag_weights = bag_weights * embedding_scale[embedding_idx]
    # Log-likelihood of each observed label given a true class of clean or toxic.
    label_log_likelihood = np.log(np.abs(np.eye(2)[sample.labels] - label_noise))

    def sparse_matmul(
        values: np.ndarray, src_idx: np.ndarray, dst_idx: np.ndarray, num_rows: int
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(dst_idx, bag_weights * column[src_idx], num_rows)
                for column in values.T
            ],
            axis=1,
        )

    parameters = (embeddings, weights, bias)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for epoch in range(1, epochs + 1):
        logits = (
            sparse_matmul(
                embeddings @ weights, embedding_idx, text_idx, len(label_log_likelihood)
            )
            + bias
        )
        errors = _softmax(logits) - _softmax(logits + label_log_likelihood)
        embedding_errors = sparse_matmul(errors, text_idx, embedding_idx, len(buckets))
        gradients = (
            embedding_errors @ weights.T + _WEIGHT_DECAY * embeddings,
            embeddings.T @ embedding_errors + _WEIGHT_DECAY * weights,
            errors.sum(axis=0),
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**epoch)
                / (np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-8)
            )
            param -= (
                _LEARNING_RATE * min(1.0, 2 * (1 - epoch / (epochs + 1))) * direction
            )
    return embeddings * embedding_scale[:, None], weights, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
