"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last preserve the input columns. `sf_dir` contains the `documents` and `labels` tables. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrow.llm.frames import nest, unnest
from furrow.llm.jobs import (
    SCORE_THRESHOLD,
    SEQUENCE_TOKENS,
    train_quality_model,
    plan_default_mix,
    tokenize_with_defaults,
)
from furrow.llm.mixing import apply_mix
from furrow.llm.near_duplicates import drop_near_duplicates
from furrow.llm.packing import pack_pieces
from furrow.llm.quality_rules import with_rule_results
from furrow.llm.quality_vote import with_quality
from furrow.llm.tables import read_corpus_table
from furrow.session import Intermediates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    nested_df = nest(docs, text=col("text"), lang=col("lang"))
    return unnest(with_rule_results(nested_df, language="lang").filter("kept"))


def apply_quality_vote(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or whose nearest-neighbour quality score is below the threshold.

    The classifier is trained on the stored table because few negative examples remain after the quality rules.
    """
    scored_df = with_quality(
        nest(docs, text=col("text")), train_quality_model(spark, sf_dir)
    )
    return unnest(scored_df.filter(col("score") >= SCORE_THRESHOLD))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count, preserving document ids."""
    return apply_mix(docs, plan_default_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including upsampled copies, and assign each chunk a position in a training sequence.

    Each chunk includes its token ids, which `furrow.llm.packing.assemble_sequences` concatenates into full sequences.
    """
    return pack_pieces(tokenize_with_defaults(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_vote),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each output in the shared directory for the next stage to read.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Intermediates() as intermediates:
        for _, stage in STAGES:
            docs = intermediates.supersede(stage(spark, docs, sf_dir))
        return intermediates.keep(docs)
