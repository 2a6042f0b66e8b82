"""Constraints of the staging layer and the fatal defects they imply.

A constraint violation makes a drop unprocessable (its run ends in ERROR),
unlike a data check, which is recorded and fails the verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.functions import rules as R

# Fatal defects in the order they are reported; the first that applies wins.
FATAL_REASONS = ("timestamp", "order_not_null", "order_amount",
                 "payment_key", "payment_not_null", "payment_amount")

ORDER_NOT_NULL = ("customer_id", "order_ts", "status")
PAYMENT_NOT_NULL = ("order_id", "paid_ts", "status")


def key_violations(df: DataFrame, keys: Sequence[str], line_columns: Sequence[str]) -> DataFrame:
    """Keys occurring on two or more rows, with their line and distinct-line counts.

    ``line_columns`` are the columns that make two lines the same line.
    Aggregation is partial per task, so a hot key never concentrates raw rows.
    """
    per_line = (df.groupBy(*keys, *[c for c in line_columns if c not in keys])
                  .agg(F.count(F.lit(1)).alias("_n")))
    return (per_line.groupBy(*keys)
                    .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
                    .where(F.col("lines") > 1))


def null_counts(df: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Long table (group..., column_name, null_rows) counting NULLs per column.

    One aggregate pass computes every column's count; '' is not NULL.
    """
    counts = df.groupBy(*group).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                      for c in columns])
    return counts.select(*group, F.inline(pairs))


def all_drops(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Every data_dir found in either raw table, once."""
    return orders_raw.select("data_dir").union(payments_raw.select("data_dir")).distinct()


def order_line_defects(orders_raw: DataFrame) -> DataFrame:
    """Per drop: order lines with an unreadable timestamp (blank keys included)."""
    return (orders_raw.groupBy("data_dir")
            .agg(F.count_if(R.is_bad_instant("order_ts")).alias("ts_orders")))


def kept_order_defects(kept_orders: DataFrame) -> DataFrame:
    """Per drop: kept order versions with a NULL required column or a malformed amount."""
    return kept_orders.groupBy("data_dir").agg(
        F.count_if(F.greatest(*[F.col(c).isNull() for c in ORDER_NOT_NULL]))
         .alias("order_not_null"),
        F.count_if(R.is_malformed_amount("amount")).alias("order_amount"))


def payment_defects(payments_raw: DataFrame) -> DataFrame:
    """Per drop: every payment defect from one two-level aggregate.

    The first level groups by (drop, payment_id), which also counts repeated
    ids; blank ids form one group per drop, but partial aggregation reduces it
    to a row per task. The second level sums per drop.
    """
    keyed = ~R.is_blank("payment_id")
    per_id = (payments_raw.groupBy("data_dir", "payment_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(R.is_bad_instant("paid_ts")).alias("_ts"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in PAYMENT_NOT_NULL])).alias("_nn"),
        F.count_if(R.is_malformed_amount("amount")).alias("_amt")))
    return per_id.groupBy("data_dir").agg(
        F.sum("_ts").alias("ts_payments"),
        F.sum(F.when(keyed & (F.col("_lines") > 1), F.col("_lines"))).alias("payment_key"),
        F.sum(F.when(keyed, F.col("_nn"))).alias("payment_not_null"),
        F.sum(F.when(keyed, F.col("_amt"))).alias("payment_amount"))


def combine_defects(order_lines: DataFrame, payments: DataFrame, kept: DataFrame) -> DataFrame:
    """Per drop, the number of lines with each fatal defect (0 when none).

    The drop list is the union of the two raw tables' per-drop aggregates.
    """
    counts = order_lines.join(payments, "data_dir", "full").join(kept, "data_dir", "left")
    zero = F.lit(0).cast("bigint")
    return counts.select(
        "data_dir",
        (F.coalesce("ts_orders", zero) + F.coalesce("ts_payments", zero)).alias("timestamp"),
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in FATAL_REASONS[1:]])


def fatal_defect_counts(orders_raw: DataFrame, payments_raw: DataFrame,
                        kept_orders: DataFrame) -> DataFrame:
    """Per drop, the number of lines with each fatal defect (0 when none)."""
    return combine_defects(order_line_defects(orders_raw), payment_defects(payments_raw),
                           kept_order_defects(kept_orders))


def first_reason(counts: DataFrame) -> DataFrame:
    """One row per drop: the first fatal ``reason`` and its ``bad_lines``, or NULLs."""
    reason = F.lit(None).cast("string")
    lines = F.lit(None).cast("bigint")
    for name in reversed(FATAL_REASONS):
        reason = F.when(F.col(name) > 0, F.lit(name)).otherwise(reason)
        lines = F.when(F.col(name) > 0, F.col(name)).otherwise(lines)
    return counts.select("data_dir", reason.alias("reason"), lines.alias("bad_lines"))


def drop_status(orders_raw: DataFrame, payments_raw: DataFrame,
                kept_orders: DataFrame) -> DataFrame:
    """One row per drop: the first fatal ``reason`` and its ``bad_lines``, or NULLs."""
    return first_reason(fatal_defect_counts(orders_raw, payments_raw, kept_orders))
