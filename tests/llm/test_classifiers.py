"""Held-out accuracy of the learned corpus operators, and their results on odd rows."""

import os

from pyspark.sql import functions as F

from trustgate.llm import language, queries


def _odd(spark):
    return spark.createDataFrame(
        [(1, None, "en", 7), (1, None, "en", 7), (None, "12 345", None, 8), (2, "", "fr", 9),
         (7, "word " * 40_000, "en", 1)], "doc_id long, text string, lang string, score int")


def test_languages(spark, sf001):
    found = queries.document_languages(spark, sf001)
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    odd = language.identify_languages(_odd(spark)).collect()
    assert len(odd) == 5 and sum(r.lang_pred == "und" for r in odd) == 4


def _auc(found, labels, label):
    rows = found.where("held_out").join(labels, "doc_id").select("score", label).collect()
    good = [r[0] for r in rows if r[1] == 1]
    bad = [r[0] for r in rows if r[1] == 0]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
