"""Learned views of the gate's history: weekday revenue baselines and waiver likelihood.

Both learn from aggregated or evidence tables with Spark's own aggregates and
MLlib, so training and scoring are distributed like every other operator.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A day is anomalous when its robust z-score against its weekday's median
# and median absolute deviation exceeds this bound (Iglewicz and Hoaglin).
ANOMALY_Z = 3.5
_MAD_SCALE = 0.6745
# When more than half the days are equal (MAD = 0), the mean absolute deviation
# scaled to the same units stands in.
_MEAN_AD_SCALE = 1.253314

FEATURES = ["log_amount", "negative_amount", "blank_order_ref", "unusual_order_ref",
            "whole_amount", "runs_seen", "waived_before"]


def weekday_baseline(daily: DataFrame, value: str = "paid_amount") -> DataFrame:
    """Flag days whose ``value`` departs from the usual value of their weekday.

    The baseline is the weekday's median and median absolute deviation,
    which a few anomalous days cannot drag along.
    """
    days = daily.withColumn("weekday", F.date_format("day", "E")) \
        .withColumn("_dow", F.dayofweek("day"))
    med = days.groupBy("_dow").agg(F.median(value).alias("expected"))
    dev = (days.join(med, "_dow")
           .withColumn("_absdev", F.abs(F.col(value) - F.col("expected"))))
    mad = dev.groupBy("_dow").agg(F.median("_absdev").alias("mad"),
                                  F.avg("_absdev").alias("_mean_ad"))
    scored = dev.join(mad, "_dow")
    diff = F.col(value) - F.col("expected")
    z = (F.when(F.col("mad") > 0, F.lit(_MAD_SCALE) * diff / F.col("mad"))
         .when(F.col("_mean_ad") > 0, diff / (F.lit(_MEAN_AD_SCALE) * F.col("_mean_ad"))))
    return scored.select(
        "day", "weekday", value, *[c for c in daily.columns if c not in ("day", value)],
        F.col("expected").cast("decimal(28,6)").alias("expected_amount"),
        F.col("mad").cast("decimal(28,6)").alias("mad"),
        z.cast("double").alias("robust_z"),
        F.coalesce(F.abs(z) > F.lit(ANOMALY_Z), F.lit(False)).alias("anomaly"))


def mismatch_features(rows: DataFrame, recurrence: DataFrame,
                      on: tuple[str, ...] = ("mismatch_type", "key")) -> DataFrame:
    """Numeric features of mismatch rows, parsed from their details and history.

    ``recurrence`` holds (mismatch_type, key, runs_seen, waived_before): in how
    many earlier committed runs the key was a mismatch, and whether it was
    waived in one of them.
    """
    amount = F.regexp_extract("details", r"amount=([^,]*)$", 1).try_cast("double")
    order_ref = F.regexp_extract("details", r"^order_id=(.*), amount=", 1)
    j = rows.join(recurrence, list(on), "left")
    return j.select(
        "*",
        F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))).alias("log_amount"),
        (F.coalesce(amount, F.lit(0.0)) < 0).cast("double").alias("negative_amount"),
        (order_ref == "").cast("double").alias("blank_order_ref"),
        (~order_ref.rlike(r"^O\d+$")).cast("double").alias("unusual_order_ref"),
        (F.coalesce(amount, F.lit(0.5)) == F.floor(F.coalesce(amount, F.lit(0.5))))
        .cast("double").alias("whole_amount"),
        F.coalesce(F.col("runs_seen"), F.lit(0)).cast("double").alias("runs_seen_f"),
        F.coalesce(F.col("waived_before"), F.lit(0)).cast("double").alias("waived_before_f"),
    ).drop("runs_seen", "waived_before").withColumnRenamed("runs_seen_f", "runs_seen") \
        .withColumnRenamed("waived_before_f", "waived_before")


def key_recurrence(history: DataFrame) -> DataFrame:
    """Runs per (mismatch_type, key) in the evidence history, and any waiver among them."""
    return (history.groupBy("mismatch_type", "key")
            .agg(F.count_distinct("run_id").alias("runs_seen"),
                 F.max(F.coalesce("suppressed", F.lit(False)).cast("int")).alias("waived_before")))


def prior_recurrence(history: DataFrame) -> DataFrame:
    """Per evidence row: earlier runs of its key, and whether one of them waived it.

    Only runs before the row's own run count, so training never sees its label.
    Each key's window holds one row per run that reported it.
    """
    per_run = (history.groupBy("mismatch_type", "key", "run_id")
               .agg(F.min("run_ts").alias("_ts"),
                    F.max(F.coalesce("suppressed", F.lit(False)).cast("int")).alias("_waived")))
    w = (Window.partitionBy("mismatch_type", "key").orderBy("_ts", "run_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    return per_run.select("mismatch_type", "key", "run_id",
                          F.count(F.lit(1)).over(w).alias("runs_seen"),
                          F.coalesce(F.max("_waived").over(w), F.lit(0)).alias("waived_before"))


def train_waiver_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression of ``label`` (1 = suppressed) on the mismatch features."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.01, standardization=True),
    ])
    return pipeline.fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``score``: the modelled probability of being waived."""
    out = model.transform(rows)
    return out.withColumn("score", vector_to_array("probability")[1]) \
        .drop("features", "rawPrediction", "probability", "prediction")
