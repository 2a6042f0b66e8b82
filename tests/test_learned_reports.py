"""Revenue anomalies against a brute-force baseline; waiver model on held-out rows."""

import datetime as dt
import statistics
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from trustgate.operators import models
from trustgate.plans import model_reports as M
from trustgate.sources.tables import MISMATCH_HISTORY


def test_weekday_baseline_matches_brute_force(spark):
    start = dt.date(2026, 1, 5)   # a Monday
    values = [100 + (i % 7) * 10 for i in range(70)]
    values[23] = 5000             # one spike
    rows = [(start + dt.timedelta(days=i), Decimal(v), 1) for i, v in enumerate(values)]
    daily = spark.createDataFrame(rows, "day date, paid_amount decimal(28,6), paid_count bigint")
    out = {r.day: r for r in models.weekday_baseline(daily).collect()}
    for dow in range(7):
        days = [d for d, v, _ in rows if d.weekday() == dow]
        vals = [float(v) for d, v, _ in rows if d.weekday() == dow]
        med = statistics.median(vals)
        mad = statistics.median(abs(v - med) for v in vals)
        mean_ad = statistics.mean(abs(v - med) for v in vals)
        for d, v in zip(days, vals):
            assert float(out[d].expected_amount) == med
            if mad > 0:
                z = 0.6745 * (v - med) / mad
            else:
                z = (v - med) / (1.253314 * mean_ad) if mean_ad > 0 else 0
            flagged = abs(z) > models.ANOMALY_Z
            assert out[d].anomaly == flagged
    assert out[start + dt.timedelta(days=23)].anomaly


def test_anomaly_report_covers_every_revenue_day(spark, sf001):
    out = M.daily_revenue_anomaly(spark, sf001)
    days = M.paid_revenue_by_day(M.Tables(spark, sf001).payments_raw)
    assert out.count() == days.count()
    assert out.select("day").distinct().count() == out.count()


def test_waiver_model_learns_held_out_pattern(spark):
    # made-up evidence for the test: keys waived once stay waived in later runs
    t0 = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(300):
        waived = k % 3 == 0
        for run in range(3):
            rows.append((f"run{run}", "payment_order_missing", f"P{k:05d}",
                         f"order_id=O{k}, amount={10 + k % 50}.00",
                         t0 + dt.timedelta(days=run), waived, None, None))
    history = spark.createDataFrame(rows, MISMATCH_HISTORY)
    labelled = models.mismatch_features(
        history.withColumn("label", F.col("suppressed").cast("double")),
        models.prior_recurrence(history), on=("mismatch_type", "key", "run_id"))
    labelled = labelled.where(F.col("run_id") != "run0")
    held_out = F.pmod(F.xxhash64("key"), F.lit(5)) == 0
    model = models.train_waiver_model(labelled.where(~held_out))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(
        model.transform(labelled.where(held_out)))
    assert auc > 0.95


def test_waiver_scores_cover_active_mismatches(spark, sf001):
    from trustgate.plans.drop_reports import batch
    scored = M.waiver_likelihood_model(spark, sf001)
    active = batch(spark, sf001).waived.where("not suppressed")
    assert scored.count() == active.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
