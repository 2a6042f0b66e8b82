"""Ready-made runs of the corpus operators over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgate.llm import (
    decontaminate,
    fingerprints,
    hard_negatives,
    language,
    near_duplicates,
    odd_sketches,
    quality,
    repeated_text,
    secret_scan,
    subwords,
    surrogates,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each document stands in the benchmark."""
    return decontaminate.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def subword_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw two segmentations of every document for subword regularisation."""
    return subwords.encode_samples(_table(spark, tables_dir, "documents"), tokenizer_file())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and digest what is left."""
    return repeated_text.repeated_text_report(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find credentials in every document, also encoded ones."""
    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))


def private_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace personal data in every document; the key comes from SURROGATE_KEY if set."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(documents, os.environ.get("SURROGATE_KEY", "corpus"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and see how an edit moves the fingerprint."""
    return fingerprints.fingerprint_report(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language."""
    return language.identify_languages(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that are near-duplicates of each other."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality."""
    return quality.score_quality(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hard negatives for every hundredth embedding.

    A seventh of the labels is moved on by one first, as if they were mislabelled: negatives that
    look like positives are then not rare.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(
        _table(spark, tables_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings to four uncorrelated components."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").cast("long"))


def sketched_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 percent of their three-word shingles; mark the one to keep."""
    return odd_sketches.sketched_duplicates(_table(spark, tables_dir, "documents"))
