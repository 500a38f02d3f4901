"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillbook.llm.batches import prepare_session
from tillbook.llm.decontamination import flag_contamination
from tillbook.llm.labels import in_fold
from tillbook.llm.language import fit_languages, identify_language
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.packing import pack_texts
from tillbook.llm.quality_classifier import fit_quality_classifier, score_quality
from tillbook.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.sources.inputs import input_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    prepare_session(spark)
    return spark.read.parquet(input_path(data_dir, table_name))


def default_tokenizer_path() -> Path:
    """Return the path to the production tokenizer under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_rules(docs, _read_training_labels(spark, data_dir, "quality"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = ("base_failed", "kept", "quality_probability")
    return apply_quality_rules(docs, model).select("doc_id", *count_cols, *result_cols)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report which item matched."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _with_held_out(score_toxicity(docs, model))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and matched sentence IDs."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "license", "licenses", "sentence_ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return their placements."""
    return pack_texts(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions = identify_language(docs, fit_languages(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the 512-token limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a SHA-256 of the remainder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_size = docs.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("long")
    )
    return remove_repeated_passages(docs_with_size).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    forest = fit_quality_classifier(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return _with_held_out(score_quality(docs, forest))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~in_fold(0, 5))
    return labels.select("doc_id", col(label_col).alias("label"))


def _with_held_out(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )
