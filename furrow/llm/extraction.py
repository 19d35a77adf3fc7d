"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier scores each block independently, and its log-odds become the capacity between the block and the
content or boilerplate terminal. Adjacent blocks and DOM siblings are connected by edges that penalize giving them
different labels. Maximum flow then finds the minimum-cost labelling, which keeps a short line in the middle of an
article and drops a long sentence surrounded by navigation menus.

HTML parsing and maximum flow run per page in Python UDFs. Scoring and text assembly are Spark expressions, and no
shuffle is needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    col,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    right,
    split,
    sqrt,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from furrow.functions.columns import let
from furrow.llm.frames import nest, unnest
from furrow.llm.html_blocks import Block, split_blocks
from furrow.llm.min_cut import find_source_side
from furrow.llm.words import or_empty
from furrow.session import materialize

# Each feature's contribution to the log-odds that a block is content. Hand-tuned; see `fit_extraction_model`.
DEFAULT_WEIGHTS = {
    "bias": -1.5,
    "length": 2.7,
    "ends_sentence": 0.6,
    "link_share": -6.5,
    "is_heading": 0.3,
    "is_headline": 3.5,
    "in_furniture": -15.0,
    "in_article": 4.5,
    "in_content": 0.3,
    "beside_content": -4.0,
    "in_densest": 1.8,
    "beside_densest": -2.4,
}

# Scale capacities to integers so the flow computation is exact.
_CAPACITY_SCALE = 100
_LENGTH_FEATURE_CAP = 400

_ARROW_TYPES = {
    str: pa.string(),
    float: pa.float64(),
    bool: pa.bool_(),
    int: pa.int32(),
}
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {name: _ARROW_TYPES[py_type] for name, py_type in Block.__annotations__.items()}
    )
)


@dataclass(frozen=True)
class ExtractionModel:
    """Classifier `weights` and the cut penalties for adjacent siblings (`adjacent`) and non-adjacent ones (`siblings`)."""

    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    adjacent: float = 1.2
    siblings: float = 0.6


def with_main_text(
    pages: DataFrame, model: ExtractionModel = ExtractionModel()
) -> DataFrame:
    """Parse each page's full `html` and add its main `text` and all its `blocks`, each with `text` and `is_content`.

    Existing `text` and `blocks` columns are replaced. The text contains the content blocks in page order, one per
    line, and is empty if the page is null, empty or has no content. Malformed HTML is parsed on a best-effort basis.
    Duplicate rows get the same text.
    """

    @arrow_udf("array<boolean>")
    def label_blocks(graphs: pa.Array) -> pa.Array:
        return _label_blocks_by_min_cut(graphs)

    def attach_label(block: Column, is_content: Column) -> Column:
        return struct(block["text"].alias("text"), is_content.alias("is_content"))

    df = (
        nest(pages, blocks=_extract_blocks("html"))
        # `explode` forces the graph into its own plan node; Spark cannot plan lambdas between two nested Python UDFs.
        .withColumn("graph", explode(array(_build_flow_graph(col("blocks"), model))))
        .withColumn("blocks", zip_with("blocks", label_blocks("graph"), attach_label))
        .withColumn(
            "text",
            array_join(
                F.filter("blocks", lambda block: block["is_content"])["text"], "\n"
            ),
        )
    )
    return unnest(df, "text", "blocks")


def fit_extraction_model(pages: DataFrame, reg_param: float = 1e-5) -> ExtractionModel:
    """Fit the classifier weights by logistic regression on the `html` of all pages with a non-null `main_text`.

    A block is labelled as content if it matches a line of `main_text`. Both classes must be present, and the training
    pages should cover the target layouts, because a few examples generalize poorly to other layouts.
    """
    train_df = pages.where(isnotnull("main_text")).select(
        _extract_blocks("html").alias("blocks"), "main_text"
    )
    train_df = train_df.withColumns(
        {
            "marked": _has_content_markup(col("blocks")),
            "lines": split("main_text", "\n"),
        }
    )
    features = {
        name: value
        for name, value in _block_features(col("block"), col("marked")).items()
        if name != "bias"
    }
    examples = train_df.withColumn("block", explode("blocks")).select(
        array_to_vector(
            array(*[value.cast("double") for value in features.values()])
        ).alias("features"),
        array_contains("lines", col("block.text")).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=reg_param).fit(materialize(examples))
    return ExtractionModel(
        {
            "bias": model.intercept,
            **dict(zip(features, model.coefficients.toArray().tolist())),
        }
    )


def _extract_blocks(html_col: str) -> Column:
    @arrow_udf(from_arrow_type(_BLOCKS_ARROW_TYPE))
    def parse_blocks(pages: pa.Array) -> pa.Array:
        texts = (page.as_py().decode(errors="replace") for page in pages)
        return pa.array(map(split_blocks, texts), _BLOCKS_ARROW_TYPE, size=len(pages))

    return parse_blocks(or_empty(html_col).cast("binary"))


def _has_content_markup(blocks: Column) -> Column:
    """Check whether a page's markup identifies its main content. If so, blocks outside it are penalized."""

    def is_marked_content(block: Column) -> Column:
        return (
            block["in_article"] | (block["in_content"] & block["in_densest"])
        ) & ~block["in_furniture"]

    return exists(blocks, is_marked_content)


def _block_features(block: Column, has_content_markup: Column) -> dict[str, Column]:
    raw_features = (
        "link_share",
        "is_heading",
        "is_headline",
        "in_furniture",
        "in_article",
        "in_content",
        "in_densest",
    )
    return {
        **{name: block[name] for name in raw_features},
        "bias": lit(1),
        "length": sqrt(least(length(block["text"]) / _LENGTH_FEATURE_CAP, lit(1.0))),
        "ends_sentence": right(block["text"], lit(1)).isin(*'.!?…。！？"”'),
        "beside_content": has_content_markup & ~block["in_content"],
        "beside_densest": ~block["in_densest"],
    }


def _build_flow_graph(blocks: Column, model: ExtractionModel) -> Column:
    """Compute each block's terminal capacity and its edge capacities to the previous block and previous sibling."""

    def build_node(block: Column, has_content_markup: Column) -> Column:
        features = _block_features(block, has_content_markup)
        log_odds = sum(
            features[name].cast("double") * weight
            for name, weight in model.weights.items()
        )
        # Siblings have a tree distance of 2; the capacity to the previous block decays as the distance grows.
        to_previous = model.adjacent / greatest(block["steps"] - 1, lit(1))
        capacities = {
            "leaning": log_odds,
            "to_previous": to_previous,
            "to_sibling": lit(model.siblings),
        }
        scaled = [
            (capacity * _CAPACITY_SCALE).cast("int").alias(name)
            for name, capacity in capacities.items()
        ]
        return struct(*scaled, block["sibling"].alias("sibling"))

    return let(
        _has_content_markup(blocks),
        lambda has_markup: transform(
            blocks, lambda block: build_node(block, has_markup)
        ),
    )


def _label_blocks_by_min_cut(graphs: pa.Array) -> pa.Array:
    terminal_capacities, to_previous, to_sibling, siblings = (
        column.to_numpy().tolist() for column in graphs.flatten().flatten()
    )
    offsets = np.r_[0, np.cumsum(graphs.value_lengths().to_numpy())].tolist()
    labels = []
    for start, end in zip(offsets, offsets[1:]):
        edges = [
            (node - 1, node, to_previous[start + node])
            for node in range(1, end - start)
        ]
        edges += [
            (sibling, node, to_sibling[start + node])
            for node, sibling in enumerate(siblings[start:end])
            if 0 <= sibling < node - 1
        ]
        labels += find_source_side(terminal_capacities[start:end], edges)
    return pa.ListArray.from_arrays(offsets, pa.array(labels, pa.bool_()))
