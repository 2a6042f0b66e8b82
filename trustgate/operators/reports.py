"""Readable report lines built from the metric summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustgate.functions import rules as R
from trustgate.operators.reconcile import AMOUNT_METRIC


def failing_metric_lines(summary: DataFrame) -> DataFrame:
    """``<metric> <day>: payments=<a> orders=<b> delta=<d>[ delta_pct=<p>]`` per failure.

    Numbered per drop by day, the amount metric before the count metric. The
    summary holds at most two rows per day, so each drop's window stays small.
    """
    failing = summary.where(~F.col("passed"))
    base = F.concat(F.col("metric_name"), F.lit(" "), F.date_format("metric_date", "yyyy-MM-dd"),
                    F.lit(": payments="), R.plain_number("system_a_value"),
                    F.lit(" orders="), R.plain_number("system_b_value"),
                    F.lit(" delta="), R.plain_number("delta"))
    message = F.when(F.col("metric_name") == AMOUNT_METRIC,
                     F.concat(base, F.lit(" delta_pct="), R.plain_number("delta_pct"))
                     ).otherwise(base)
    metric_rank = F.when(F.col("metric_name") == AMOUNT_METRIC, 0).otherwise(1)
    w = Window.partitionBy("data_dir").orderBy("metric_date", metric_rank)
    return failing.select("data_dir", F.row_number().over(w).cast("int").alias("position"),
                          message.alias("message"))
