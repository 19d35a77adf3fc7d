"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from furrow.llm.frames import release_memory
from furrow.llm.words import binary_array, to_byte_buffers, or_empty, text_slices

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 32 << 20

# Tokenizer batching: the approximate words per string that give the best throughput, and the input bytes per call.
_WORDS_PER_STRING = 64
_BYTES_PER_CALL = 1 << 16


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer never merges across the start of whitespace, so text can safely be split there. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(self._tokenizer)
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the per-text offsets. No special tokens are added."""
        if self._token_bytes is None:
            return self._ask_tokenizer(texts)
        content, offsets = to_byte_buffers(texts)
        is_boundary = _word_ends(content)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = to_byte_buffers(
            self._ids_of(binary_array(content, boundaries))
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        num_cached = (
            len(self._words)
            if self._words.nbytes + self._word_ids.nbytes <= _CACHE_BYTES
            else 0
        )
        # Dictionary encoding preserves first-seen order, so new words come after the cached ones.
        encoded = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids[:num_cached], self._learn(self._words[num_cached:])]
        )
        return self._word_ids.take(encoded.indices[num_cached:])

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize words in concatenated groups, then split the ids back into words using token byte lengths."""
        content, offsets = to_byte_buffers(words)
        is_boundary = ~_word_ends(content)[offsets]
        is_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._ask_tokenizer(
            binary_array(content, offsets[is_boundary]).cast(pa.string())
        )
        return binary_array(
            ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        )

    def _ask_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        for row_slice in text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids += [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(ids), np.cumsum([len(token_ids) for token_ids in ids])


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split into pieces of at most `max_length` tokens.

    Only a document's first piece can be shorter than `max_length`. Returns `doc_id`, `piece`, `start`, `length` and
    `ids` (little-endian uint32). Null text is treated as empty and yields just `eos_id`. Rows are processed
    independently, including those with null or duplicate ids. `tokenizer_file` is read on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so extra tokenizer threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            for row_slice in text_slices(batch["text"], most_rows=len(batch)):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                yield _cut(
                    batch["doc_id"][row_slice],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    max_length,
                )
                release_memory()
        del encoder
        release_memory()

    texts_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(or_empty("text")).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _cut(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(end - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": binary_array(token_ids, np.r_[0, np.cumsum(end - start)]),
        }
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token, or None unless the tokenizer is byte-level and splits on whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocab = tokenizer.get_vocab()
    if not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and vocab.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or re.search("[^!-~]", token.content)
            for token in added_tokens.values()
        )
    ):
        return None
    byte_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    byte_lengths[list(vocab.values())] = list(map(len, vocab))
    return byte_lengths


def _word_ends(content: np.ndarray) -> np.ndarray:
    """Mark offsets where ASCII whitespace follows a one- or two-byte character known not to be whitespace."""
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    ends_visible_char = (content > 0x20) & (content < 0x7F)
    ends_visible_char[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_word_end = np.zeros(len(content) + 1, bool)
    is_word_end[1:-1] = is_space[1:] & ends_visible_char[:-1]
    return is_word_end
