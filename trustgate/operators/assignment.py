"""Assign payments without an order to orders without a payment, each at most once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Propose for each payment the order of equal amount that it most likely settles.

    Within a drop, pairs of an order and a payment at or after its time are taken by the time between
    them, shortest first (ties: least payment_id, then least order_id), unless either is taken.

    No pairs are formed for this. On a time line of the orders and payments of one amount, the shortest free
    pair is always an order directly followed by a payment, so the assignment is that of matching
    brackets: orders open, payments close. A running count gives each event its depth, and
    at one depth a payment closes the event before it, if that is an order.

    Returns data_dir, payment_id, order_id (the payment's own reference), suggested_order_id and
    lag_seconds, the last two NULL for a payment that no order is left for.
    """
    none = F.lit(None).cast("string")
    opening = orders.select("data_dir", "amount", F.col("order_ts").alias("at"), F.lit(0).alias("closes"),
                            none.alias("payment_id"), none.alias("own"), F.col("order_id").alias("free"))
    closing = payments.select("data_dir", "amount", F.col("paid_ts").alias("at"), F.lit(1).alias("closes"),
                              "payment_id", F.col("order_id").alias("own"), none.alias("free"))
    # Of orders at one instant the least id comes last, so that it is taken first.
    line = Window.partitionBy("data_dir", "amount").orderBy("at", "closes", F.desc("free"), "payment_id")
    events = opening.unionByName(closing).withColumn("place", F.row_number().over(line))
    count = F.sum(1 - 2 * F.col("closes")).over(line.rowsBetween(Window.unboundedPreceding, 0))
    depth = Window.partitionBy("data_dir", "amount", "depth").orderBy("place")
    events = events.withColumn("depth", count + F.col("closes")).select(
        "*", F.lag("free").over(depth).alias("order"), F.lag("at").over(depth).alias("ordered"))
    lag = F.floor((F.unix_micros("at") - F.unix_micros("ordered")) / 1_000_000).cast("bigint")
    return events.where("closes = 1").select(
        "data_dir", "payment_id", F.col("own").alias("order_id"), F.col("order").alias("suggested_order_id"),
        F.when(F.col("order").isNotNull(), lag).alias("lag_seconds"))
