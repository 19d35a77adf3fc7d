"""Jobs that run each corpus operator on a full table. Each takes `(spark, data_dir)` and returns a report DataFrame."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    octet_length,
)

from furrow.llm.capture_index import write_capture_index
from furrow.llm.extraction import with_main_text
from furrow.llm.mixing import cyclic_weights, plan_mix
from furrow.llm.near_duplicates import cluster_near_duplicates
from furrow.llm.packing import pack_pieces
from furrow.llm.quality_rules import BASE_RULES, with_rule_results
from furrow.llm.quality_vote import QualityModel, fit_quality, with_quality
from furrow.llm.sharding import write_shards
from furrow.llm.tables import Fold, read_corpus_table
from furrow.llm.tokens import tokenize_into_pieces
from furrow.llm.top_k import quantize, top_k
from furrow.llm.toxicity import fit_toxicity, with_toxicity
from furrow.llm.warc import read_archives, write_archives
from furrow.llm.words import or_empty
from furrow.session import new_checkpoint_path

TOXICITY_TEST_FOLD = Fold(parts=5, remainder=0)
QUALITY_TEST_FOLD = Fold(parts=3, remainder=1)
SCORE_THRESHOLD = 0.5

SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# DuckDB reference query for `nearest_vectors`. Not intended to scale.
NEAREST_VECTORS_SQL = (Path(__file__).parent / "sql" / "nearest_vectors.sql").read_text(
    encoding="utf-8"
)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the capture index."""
    output_dir = output_dir or new_checkpoint_path(spark)
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{output_dir}/archives"
    )
    index = write_capture_index(
        read_archives(spark, f"{output_dir}/archives"), f"{output_dir}/index"
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "position", "visit")


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = 16,
    strategy: str = "bytes",
) -> DataFrame:
    """Write all documents to shards clustered by source, language and length, and return the shard assignments."""
    documents = read_corpus_table(spark, data_dir, "documents")
    corpus = write_shards(
        documents,
        output_dir or new_checkpoint_path(spark),
        SHARD_DIMENSIONS,
        num_shards,
        law=strategy,
    )
    return corpus.read().select(
        "doc_id",
        (octet_length(or_empty("text")).cast("long") + 1).alias("size"),
        crc32(or_empty("text")).alias("text_crc32"),
        lit(strategy).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Run a top-k search over the quantized embeddings for each vector whose ID is a multiple of `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with the test fold held out, then score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    train_labels = TOXICITY_TEST_FOLD.labels_outside(
        read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    return _select_predictions(
        with_toxicity(documents, fit_toxicity(documents, train_labels)),
        TOXICITY_TEST_FOLD,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix with the default source weights and report the sampled word count per document."""
    plan = plan_default_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics and evaluate the default quality rules. `base_failed` covers only the base rules."""
    results = with_rule_results(
        read_corpus_table(spark, data_dir, "documents"), language="lang"
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    failed_rules = array_join("broken_rules", ",").alias("broken_rules")
    return results.select(
        "doc_id",
        *[f"measures.{name}" for name in metric_names],
        base_failed,
        "kept",
        failed_rules,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its connected component of near-duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents, pack them into sequences, and return the position of each piece."""
    pieces = tokenize_with_defaults(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the voting-based quality model with the test fold held out, then score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        with_quality(documents, train_quality_model(spark, data_dir)), QUALITY_TEST_FOLD
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the stored documents and labels, excluding the test fold."""
    train_labels = QUALITY_TEST_FOLD.labels_outside(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    return fit_quality(read_corpus_table(spark, data_dir, "documents"), train_labels)


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix that allocates the total word count by `SOURCE_WEIGHTS`, with at most three copies per document."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize_with_defaults(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces with token `ids` and their checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _select_predictions(scored_docs: DataFrame, test_fold: Fold) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        test_fold.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
