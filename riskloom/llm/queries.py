"""Queries that run each corpus operator on a data directory and return one narrow row per input.

The directory contains Parquet tables `documents`, `embeddings`, `pages`, `benchmark` and `labels`.
"""

import os
from collections.abc import Sequence
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from riskloom.errors import MissingInputError
from riskloom.llm.columns import text_or_empty
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.embedding_dedup import label_similar_vectors
from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.mixing import plan_mixture
from riskloom.llm.near_dedup import label_near_duplicates
from riskloom.llm.sharding import assign_shards
from riskloom.llm.substring_dedup import remove_repeated_words
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity
from riskloom.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 24
FOLDS = 5

# Equivalent DuckDB queries that compute the same results by enumerating every window.
BENCHMARK_CONTAMINATION_SQL, REPEATED_WORD_REMOVAL_SQL = (
    (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    for name in ("benchmark_contamination", "repeated_word_removal")
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine similarity >= 0.95) and connected component."""
    labelled_df = label_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return labelled_df.select("vec_id", "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether it is kept."""
    labelled_df = label_near_duplicates(read_table(spark, data_dir, "documents"))
    return labelled_df.select("doc_id", col("group_id").alias("class_id"), "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mixture the same size as the corpus."""
    plan_df = plan_mixture(read_table(spark, data_dir, "documents"), rotating_weights)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word sequences found in earlier documents."""
    deduped_df = remove_repeated_words(read_table(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 2,048-token context window.

    By default, the tokenizer is loaded from the local directory given by `TOKENIZER_DIR`.
    """
    if not tokenizer_path:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                "Name a tokenizer file, or set TOKENIZER_DIR to its folder."
            )
        tokenizer_path = (
            f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
        )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    # Compute the checksum first so the text does not need to be shuffled.
    checksum = crc32(text_or_empty("text")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    return assign_shards(docs, SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "n_bytes", "n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold (20%)."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = toxicity_model(docs, read_table(spark, data_dir, "labels")).apply(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out(), "score", predicted, "threshold", "rejected"
    )


def toxicity_model(docs: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, excluding the held-out labels so they remain valid for evaluation."""
    return fit_toxicity(docs, labels_df.filter(~_is_held_out()))


def rotating_weights(sources: Sequence[str | None]) -> list[int]:
    """Assign the cyclic weights 1, 2, 3, 1, 2, ... to the sources in order."""
    return [1 + index % 3 for index in range(len(sources))]


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(0).alias("held_out")
