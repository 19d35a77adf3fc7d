"""Split text into words on ASCII whitespace, using Spark expressions or Arrow and NumPy arrays within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from furrow.functions.columns import ColumnOrName
from furrow.llm.frames import release_memory

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit the text a task processes at once, since intermediate arrays are roughly 12x the input size.
SLICE_BYTES = 2 << 20


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: ColumnOrName) -> Column:
    """Return the words of `text` in order, or an empty array if it is null."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


class WordBatch(NamedTuple):
    """Dictionary-encoded words in order, each with a `vocabulary` index (`codes`) and source text index (`owners`)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split like `extract_words` and dictionary-encode, so per-word values can be computed once per distinct word."""
    word_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = word_lists.flatten()
    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        text_idx = text_idx[is_nonempty]
    encoded = words.dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_idx,
        np.bincount(text_idx, minlength=len(texts)),
    )


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, most_rows: int = 2048
) -> Iterator[slice]:
    """Yield consecutive row slices covering `texts`. A text larger than `max_bytes` gets its own slice, unsplit."""
    end_offsets = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_end = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
        )
        end = min(max(max_end, start + 1), start + most_rows)
        yield slice(start, end)
        start = end
    release_memory()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `content` at `offsets`, which are element indices."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * content.itemsize),
        pa.py_buffer(content.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one value to each hashed sequence."""
    mixed = (hashes ^ values) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
