"""Profiles of raw landing data: defects, parse errors, versions and late lines.

These reports explain why drops fail or what staging silently removes. Each is
one or two grouped aggregates keyed by drop and value, partial-aggregated per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustgate.functions import rules as R
from trustgate.operators.constraints import null_counts
from trustgate.operators.staging import drop_blank_keys

ORDER_LINE = ["customer_id", "order_ts", "status", "amount"]
PAYMENT_LINE = ["order_id", "paid_ts", "status", "amount"]
HOUR_MICROS = 3_600_000_000


def _zero():
    return F.lit(0).cast("bigint")


def _sources(orders_raw: DataFrame, payments_raw: DataFrame, o_cols: list[Column],
             p_cols: list[Column]) -> DataFrame:
    """Both raw tables as one long table with a ``source`` column."""
    o = orders_raw.select(F.lit("orders").alias("source"), *o_cols)
    p = payments_raw.select(F.lit("payments").alias("source"), *p_cols)
    return o.unionByName(p)


def status_mapping(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Distinct raw statuses per source, their normalised form and acceptance."""
    lines = _sources(drop_blank_keys(orders_raw, "order_id"),
                     drop_blank_keys(payments_raw, "payment_id"),
                     [F.col("status").alias("raw_status")], [F.col("status").alias("raw_status")])
    counts = lines.groupBy("source", "raw_status").agg(F.count(F.lit(1)).alias("lines"))
    status = R.normalise_status("raw_status")
    accepted = (F.when(F.col("source") == "orders", status.isin(*R.ACCEPTED_ORDER_STATUS))
                .otherwise(status.isin(*R.ACCEPTED_PAYMENT_STATUS)))
    return counts.select("source", "raw_status", status.alias("status"),
                         accepted.alias("accepted"), "lines")


def timestamp_errors(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Distinct invalid timestamp texts per drop and source, with line counts."""
    lines = _sources(orders_raw, payments_raw,
                     ["data_dir", F.col("order_ts").alias("value")],
                     ["data_dir", F.col("paid_ts").alias("value")])
    return (lines.where(R.is_bad_instant("value"))
            .groupBy("data_dir", "source", "value").agg(F.count(F.lit(1)).alias("lines")))


def amount_errors(orders_raw: DataFrame, payments_raw: DataFrame,
                  kept_orders: DataFrame) -> DataFrame:
    """Malformed amount texts per drop and source, and whether staging keeps one.

    For orders only the kept version matters; any payment line is kept.
    """
    lines = _sources(drop_blank_keys(orders_raw, "order_id"),
                     drop_blank_keys(payments_raw, "payment_id"),
                     ["data_dir", F.col("amount").alias("value")],
                     ["data_dir", F.col("amount").alias("value")])
    bad = (lines.where(R.is_malformed_amount("value"))
           .groupBy("data_dir", "source", "value").agg(F.count(F.lit(1)).alias("lines")))
    kept_bad = (kept_orders.where(R.is_malformed_amount("amount"))
                .select("data_dir", F.lit("orders").alias("source"),
                        F.col("amount").alias("value")).distinct()
                .withColumn("_kept", F.lit(True)))
    return (bad.join(kept_bad, ["data_dir", "source", "value"], "left")
            .select("data_dir", "source", "value", "lines",
                    ((F.col("source") == "payments") | F.col("_kept").isNotNull())
                    .alias("fatal")))


def blank_keys(orders_raw: DataFrame, payments_raw: DataFrame, drops: DataFrame) -> DataFrame:
    """Lines per drop and source whose key is NULL, '' or kept."""
    lines = _sources(orders_raw, payments_raw, ["data_dir", F.col("order_id").alias("k")],
                     ["data_dir", F.col("payment_id").alias("k")])
    counts = lines.groupBy("data_dir", "source").agg(
        F.count_if(F.col("k").isNull()).alias("null_keys"),
        F.count_if(F.col("k") == "").alias("empty_keys"),
        F.count_if(~R.is_blank("k")).alias("kept_lines"))
    grid = drops.select("data_dir", F.explode(F.array(F.lit("orders"), F.lit("payments")))
                        .alias("source"))
    return (grid.join(counts, ["data_dir", "source"], "left")
            .select("data_dir", "source",
                    *[F.coalesce(c, _zero()).alias(c) for c in ("null_keys", "empty_keys",
                                                             "kept_lines")]))


def staged_null_counts(kept_orders: DataFrame, payments_raw: DataFrame,
                       drops: DataFrame) -> DataFrame:
    """NULLs per not-null staging column, before the constraint is enforced.

    Every drop gets a row per (source, column), zero included.
    """
    o_cols = ["customer_id", "order_ts", "status"]
    p_cols = ["order_id", "paid_ts", "status"]
    counts = (null_counts(kept_orders, ["data_dir"], o_cols).withColumn("source", F.lit("orders"))
              .unionByName(null_counts(drop_blank_keys(payments_raw, "payment_id"), ["data_dir"],
                                       p_cols).withColumn("source", F.lit("payments"))))
    cells = F.array(*[F.struct(F.lit("orders").alias("source"), F.lit(c).alias("column_name"))
                      for c in o_cols],
                    *[F.struct(F.lit("payments").alias("source"), F.lit(c).alias("column_name"))
                      for c in p_cols])
    grid = drops.select("data_dir", F.inline(cells))
    return (grid.join(counts, ["data_dir", "source", "column_name"], "left")
            .select("data_dir", "source", "column_name",
                    F.coalesce("null_rows", _zero()).alias("null_rows")))


def late_arrivals(orders_raw: DataFrame, payments_raw: DataFrame,
                  late_hours: int = 48) -> DataFrame:
    """Lines landed more than ``late_hours`` after their event instant."""
    lines = _sources(orders_raw, payments_raw,
                     ["data_dir", "ingested_at", R.parse_instant("order_ts").alias("event")],
                     ["data_dir", "ingested_at", R.parse_instant("paid_ts").alias("event")])
    lag = F.unix_micros("ingested_at") - F.unix_micros("event")
    return (lines.where(F.col("event").isNotNull())
            .groupBy("data_dir", "source")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(lag > F.lit(late_hours * HOUR_MICROS)).alias("late_lines"),
                 F.floor(F.max(lag) / F.lit(HOUR_MICROS)).cast("bigint").alias("max_lag_hours")))


def local_day_shift(orders: DataFrame, payments: DataFrame, drops: DataFrame) -> DataFrame:
    """Staged PAID rows whose local written date differs from their UTC date."""
    def side(df: DataFrame, name: str, ts: str) -> DataFrame:
        shifted = F.substring(F.col(f"{ts}_text"), 1, 10) != F.date_format(R.utc_date(ts),
                                                                          "yyyy-MM-dd")
        return (df.where(F.col("status") == F.lit(R.PAID))
                .groupBy("data_dir").agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.count_if(shifted).alias("shifted_rows"),
                    F.sum(F.when(shifted, F.col("amount"))).alias("shifted_amount"))
                .withColumn("side", F.lit(name)))
    counts = side(orders, "orders", "order_ts").unionByName(side(payments, "payments", "paid_ts"))
    grid = drops.select("data_dir", F.explode(F.array(F.lit("orders"), F.lit("payments")))
                        .alias("side"))
    return (grid.join(counts, ["data_dir", "side"], "left")
            .select("data_dir", "side", F.coalesce("rows", _zero()).alias("rows"),
                    F.coalesce("shifted_rows", _zero()).alias("shifted_rows"),
                    F.coalesce("shifted_amount", F.lit(0)).cast(R.MONEY_SUM)
                    .alias("shifted_amount")))


def order_versions(orders_raw: DataFrame, kept_orders: DataFrame) -> DataFrame:
    """Orders with several lines in a drop: line and version counts, status change."""
    lines = drop_blank_keys(orders_raw, "order_id")
    norm = R.normalise_status("status")
    per_key = (lines.groupBy("data_dir", "order_id")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_distinct(F.struct(*ORDER_LINE)).alias("versions"),
                    F.min(norm).alias("_least"), F.max(norm).alias("_greatest"),
                    F.max(F.col("status").isNull()).alias("_has_null"))
               .where(F.col("lines") >= 2))
    kept = kept_orders.select("data_dir", "order_id", norm.alias("kept_status"))
    return (per_key.join(kept, ["data_dir", "order_id"])
            .select("data_dir", "order_id", "lines", "versions", "kept_status",
                    (F.col("_least").isNotNull() & ((F.col("_least") != F.col("_greatest")) | F.col("_has_null")))
                    .alias("status_changed")))


def redelivered(payments_raw: DataFrame) -> DataFrame:
    """Payment ids landed in two or more drops, and whether all copies agree."""
    lines = drop_blank_keys(payments_raw, "payment_id")
    return (lines.groupBy("payment_id")
            .agg(F.count_distinct("data_dir").alias("drops"),
                 F.min("data_dir").alias("first_drop"), F.max("data_dir").alias("last_drop"),
                 (F.count_distinct(F.struct(*PAYMENT_LINE)) == 1).alias("identical"))
            .where(F.col("drops") >= 2))
