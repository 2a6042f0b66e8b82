"""Staging: drop blank keys, keep the latest version of each order, type columns.

The staging layer is keyed by ``data_dir`` (the landing drop) plus the entity
key, so every drop is staged independently inside one distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustgate.functions import rules as R


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key is NULL or ''. Whitespace-only keys stay."""
    return df.where(~R.is_blank(key))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under the total ``order``.

    ``row_number() == 1`` is planned as a WindowGroupLimit, which keeps only one
    candidate per key in each map task before the shuffle; a hot key therefore
    sends at most one row per task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def latest_order_versions(orders_raw: DataFrame) -> DataFrame:
    """One raw line per (data_dir, order_id): the latest version by order time.

    Columns stay the raw text. An unreadable ``order_ts`` ranks like NULL.
    The version order is a struct compared field by field, where NULL ranks
    lowest: a NULL instant first (its flag is true), then the latest instant,
    the greatest status, amount, customer_id, ingested_at and timestamp text.
    The maximum is a partial aggregate, so each task forwards one candidate
    per key however often the key repeats.
    """
    inst = R.parse_instant("order_ts")
    rank = F.struct(inst.isNull().alias("_null_instant"), inst.alias("_instant"), "status",
                    "amount", "customer_id", "ingested_at", "order_ts")
    kept = (drop_blank_keys(orders_raw, "order_id")
            .groupBy("data_dir", "order_id").agg(F.max(rank).alias("_v")))
    return kept.select("data_dir", "order_id", "_v.customer_id", "_v.order_ts", "_v.status",
                       "_v.amount", "_v.ingested_at")


def per_drop(drops: DataFrame) -> DataFrame:
    """Mark a table of at most one row per drop for broadcasting.

    Its size is bounded by the number of landing drops, not by the data, and a
    broadcast keeps a drop holding a large share of the rows from landing in
    one task of a sort-merge join keyed on data_dir alone.
    """
    return F.broadcast(drops.select("data_dir").distinct())


def without_drops(df: DataFrame, fatal: DataFrame) -> DataFrame:
    """Rows of drops that are not in ``fatal`` (a one-row-per-drop table)."""
    return df.join(per_drop(fatal), "data_dir", "left_anti")


def within_drops(df: DataFrame, drops: DataFrame) -> DataFrame:
    """Rows of the drops listed in ``drops`` (a one-row-per-drop table)."""
    return df.join(per_drop(drops), "data_dir", "left_semi")


def type_orders(kept: DataFrame) -> DataFrame:
    """Typed staged orders from kept versions (blank amount is 0)."""
    return kept.select(
        "data_dir", "order_id", "customer_id",
        R.parse_instant("order_ts").alias("order_ts"),
        R.normalise_status("status").alias("status"),
        R.parse_amount("amount").alias("amount"),
        R.amount_text("amount").alias("amount_text"),
        F.col("order_ts").alias("order_ts_text"))


def type_payments(lines: DataFrame) -> DataFrame:
    """Typed staged payments from raw lines with a non-blank payment_id."""
    return drop_blank_keys(lines, "payment_id").select(
        "data_dir", "payment_id", "order_id",
        R.parse_instant("paid_ts").alias("paid_ts"),
        R.normalise_status("status").alias("status"),
        R.parse_amount("amount").alias("amount"),
        R.amount_text("amount").alias("amount_text"),
        F.col("paid_ts").alias("paid_ts_text"))


STAGED_ORDER_COLUMNS = ["data_dir", "order_id", "customer_id", "order_ts", "status", "amount"]
STAGED_PAYMENT_COLUMNS = ["data_dir", "payment_id", "order_id", "paid_ts", "status", "amount"]
