"""Queries that learn from history: revenue anomalies and waiver likelihood.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgate.operators import audit, models
from trustgate.plans.drop_reports import batch
from trustgate.sources.tables import Tables
from trustgate.streaming.jobs import counted_payments, daily_revenue, first_delivery


def paid_revenue_by_day(payments_raw: DataFrame) -> DataFrame:
    """Daily paid revenue across drops, each payment counted once (first delivery)."""
    once = counted_payments(payments_raw).groupBy("payment_id").agg(first_delivery().alias("line"))
    return daily_revenue(once.select("line.*"))


def daily_revenue_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily paid revenue against its weekday's usual level, anomalies flagged."""
    daily = paid_revenue_by_day(Tables(spark, tables_dir).payments_raw)
    return models.weekday_baseline(daily, "paid_amount")


def waiver_training_rows(tables: Tables) -> DataFrame:
    """Committed mismatch evidence with a recorded suppression decision.

    Rows written before suppression was recorded carry no decision and are
    left out rather than read as 'not waived'.
    """
    history = audit.committed_only(tables.mismatch_history, tables.run_ledger)
    labelled = history.where(F.col("suppressed").isNotNull()) \
        .withColumn("label", F.col("suppressed").cast("double"))
    return models.mismatch_features(labelled, models.prior_recurrence(history),
                                    on=("mismatch_type", "key", "run_id"))


def waiver_likelihood_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each current active mismatch by how likely it is to be waived."""
    t = Tables(spark, tables_dir)
    training = waiver_training_rows(t)
    model = models.train_waiver_model(training)
    history = audit.committed_only(t.mismatch_history, t.run_ledger)
    active = batch(spark, tables_dir).waived.where(~F.col("suppressed")) \
        .select("data_dir", "mismatch_type", "key", "details")
    scored = models.score(model, models.mismatch_features(active, models.key_recurrence(history)))
    return scored.select("data_dir", "mismatch_type", "key", "details", "score")
