"""Close a whole period from one large export of orders and payments.

Unlike the gate, which refuses a drop with a fatal defect, closing a period sets unusable lines aside
and reconciles the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgate.functions import rules as R
from trustgate.operators import reconcile, staging
from trustgate.session import new_work_dir
from trustgate.sources import delivery

SET_ASIDE, MART = "set_aside", "fact_revenue_daily"


def unusable(time: str) -> Column:
    """Why a line can't be used: 'timestamp', 'amount' or NULL."""
    return (F.when(R.parse_instant(time).isNull(), "timestamp")
            .when(R.is_malformed_amount("amount"), "amount"))


def latest_lines(lines: DataFrame, key: str, time: str) -> DataFrame:
    """One line per key: that of the latest instant, then the greatest status and amount as received."""
    rest = [c for c in lines.columns if c not in (key, time, "status", "amount")]
    best = F.max(F.struct(R.parse_instant(time).alias("instant"), "status", "amount", time, *rest)).alias("line")
    return lines.groupBy(key).agg(best).select(key, "line.*").drop("instant")


def close_period(spark: SparkSession, folder: str, export: str) -> DataFrame:
    """Reconcile the daily totals of an export, a folder with an orders.csv and a payments.csv.

    Each of the two may be a folder of part files, as Spark writes large tables.
    Lines without their key are dropped. Lines with an unreadable time or a malformed amount are written as
    received to ``<folder>/set_aside/<table>``, each with its reason. Of the others the latest line per
    key counts. The period's daily revenue goes to ``<folder>/fact_revenue_daily`` even if metrics fail.
    Returns two metric rows per day, payments against orders.
    """
    files = delivery.landed_files(spark, export)
    drops = sorted({file.data_dir for file in files})
    orders, payments, failed = delivery.read_delivery(spark, export, files, drops)
    problem = failed.first()
    if problem or not drops:
        raise ValueError(f"the export cannot be used: {problem.reason if problem else delivery.MISSING_FILE}")
    usable = {}
    for table, lines, key, time in (("orders", orders, "order_id", "order_ts"),
                                    ("payments", payments, "payment_id", "paid_ts")):
        lines = staging.drop_blank_keys(lines.drop("data_dir", "ingested_at"), key).withColumn("reason", unusable(time))
        # Written once, so that the files are parsed once.
        work = new_work_dir(spark, f"period-{table}")
        lines.write.parquet(work)
        lines = spark.read.schema(lines.schema).parquet(work)
        lines.where("reason is not null").write.parquet(os.path.join(folder, SET_ASIDE, table))
        usable[table] = latest_lines(lines.where("reason is null").drop("reason"), key, time).withColumn(
            "data_dir", F.lit("period"))
    revenue = reconcile.daily_totals(staging.type_payments(usable["payments"]), "paid_ts")
    mart = os.path.join(folder, MART)
    revenue.drop("data_dir").write.parquet(mart)
    paid = spark.read.schema(revenue.drop("data_dir").schema).parquet(mart).withColumn("data_dir", F.lit("period"))
    ordered = reconcile.daily_totals(staging.type_orders(usable["orders"]), "order_ts")
    return reconcile.compare_daily(reconcile.align_daily(paid, ordered)).drop("data_dir")
