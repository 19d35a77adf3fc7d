"""Draw size-limited training samples of labelled text and score text columns with fitted models."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from furrow.llm.words import or_empty, text_slices
from furrow.session import Intermediates, materialize

# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_TEXT_FRACTION = 1 / 16


class LabelledSample(NamedTuple):
    """Deduplicated, untruncated texts and their binary (0 or 1) labels."""

    texts: pa.Array
    labels: np.ndarray


def draw_sample(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, max_bytes: int
) -> LabelledSample:
    """Sample up to `rows_per_label` texts per label, limited to `max_bytes` in total.

    `labels` has `doc_id` and `label` columns; labels other than 0 and 1 are ignored. Sampling is hash-based, so it
    is independent of partitioning. Texts are deduplicated, keeping the higher label on conflict. Texts larger than
    1/16 of `max_bytes` are excluded.

    IDs are sampled first so that only the selected texts are shuffled. The cumulative size is computed without the
    text column so that no single task holds all the selected texts.
    """
    labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("doc_id").isNotNull()
    )
    negatives, positives = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(rows_per_label)
        for label in (0, 1)
    )
    candidates = (
        docs.select("doc_id", or_empty("text").alias("text"))
        .join(broadcast(negatives.union(positives)), "doc_id")
        .filter(octet_length("text") <= max_bytes * _MAX_TEXT_FRACTION)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"draw": xxhash64("text"), "bytes": octet_length("text")})
    )
    with Intermediates():
        candidates = materialize(candidates)
        cumulative_sizes = candidates.select(
            "draw", F.sum("bytes").over(Window.orderBy("draw")).alias("bytes_so_far")
        )
        hash_cutoff = (
            cumulative_sizes.filter(col("bytes_so_far") <= max_bytes)
            .agg(F.max("draw"))
            .first()[0]
        )
        sample = candidates.filter(col("draw") <= lit(hash_cutoff)).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    return LabelledSample(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_column(
    spark: SparkSession,
    model: tuple,
    score_fn: Callable[..., np.ndarray],
    text_col: str,
) -> Column:
    """Broadcast the fitted `model`'s arrays and return a column scoring `text_col` with `score_fn(model, texts)`."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    model_type = type(model)

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        fitted_model = model_type(*broadcast_model.value)
        scores = np.empty(len(texts))
        for batch_slice in text_slices(texts):
            scores[batch_slice] = score_fn(fitted_model, texts[batch_slice])
        return pa.array(scores)

    return score_batch(text_col)
