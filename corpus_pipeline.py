"""Prepare a corpus of documents for training: filter, deduplicate, clean, encode.

Every stage takes (spark, docs, tables_dir) and returns the documents it leaves, with the same
columns; the last returns the encoded corpus. ``run`` writes each stage's result as
Parquet to the shared work folder and goes on from there, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgate.llm.decontaminate import mark_contamination
from trustgate.llm.near_duplicates import near_duplicate_groups
from trustgate.llm.quality import THRESHOLD, quality_score, train
from trustgate.llm.queries import tokenizer_file
from trustgate.llm.secret_scan import redact_secrets
from trustgate.llm.subwords import encode_samples
from trustgate.session import new_work_dir, ship_package


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the least doc_id, of each group of near-duplicates.

    Rows that repeat both doc_id and text count as one document.
    """
    extra = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth stands in the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = mark_contamination(docs, benchmark, "_benchmark")
    return found.where("not _benchmark.contaminated").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials, also encoded ones, by a mark; n_chars follows the new text."""
    ship_package(spark)
    cleaned = docs.withColumn("text", redact_secrets(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, in two segmentations each."""
    return encode_samples(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents of a folder of tables; return the encoded corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
