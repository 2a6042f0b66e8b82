"""Row-level and metric reconciliation between payments (side A) and orders (side B).

All operators group or join on ``data_dir`` plus an entity key, so every drop
is reconciled on its own while the work stays spread over the cluster.
Aggregates are taken before joins, which keeps joins at one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustgate.functions import rules as R

PAYMENT_ORDER_MISSING = "payment_order_missing"
AMOUNT_METRIC = "paid_amount_daily"
COUNT_METRIC = "paid_count_daily"


def paid(df: DataFrame) -> DataFrame:
    """Rows in reconciliation scope: status exactly 'PAID' (refunds excluded)."""
    return df.where(F.col("status") == F.lit(R.PAID))


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str], ref: str) -> DataFrame:
    """Rows of ``child`` whose ``ref`` matches no parent key within the same ``keys``.

    A blank reference can never match a staged key, so those rows bypass the
    join: they would otherwise all hash to one hot partition.
    """
    blank = child.where(R.is_blank(ref))
    parent_keys = parent.select(*keys, F.col(ref))
    rest = child.where(~R.is_blank(ref)).join(parent_keys, [*keys, ref], "left_anti")
    return rest.unionByName(blank)


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """PAID staged payments whose order_id equals no staged order of the same drop."""
    return orphans(paid(payments), orders, ["data_dir"], "order_id")


def orphan_causes(orphan_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Say why each orphan payment found no order, and which order it probably meant.

    cause is 'blank' (no reference), 'spelling' (an order of the same drop differs only in case
    or surrounding white space), 'other_drop' (the order is staged in another drop) or
    'unknown'. Blank references bypass the joins, as they would all meet in one task.
    """
    def spelled(c: str) -> Column:
        return F.upper(F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))

    rows = orphan_rows.select("data_dir", "payment_id", "order_id", spelled("order_id").alias("_spelled"))
    no_reference = F.coalesce(F.col("_spelled") == "", F.lit(True))
    near = (orders.groupBy("data_dir", spelled("order_id").alias("_spelled"))
            .agg(F.min("order_id").alias("_near")))
    anywhere = orders.select("order_id", F.lit(True).alias("_elsewhere")).distinct()
    named = (rows.where(~no_reference).join(near, ["data_dir", "_spelled"], "left")
             .join(anywhere, "order_id", "left"))
    cause = (F.when(F.col("_near").isNotNull(), "spelling")
             .when(F.col("_elsewhere"), "other_drop").otherwise("unknown"))
    meant = F.coalesce("_near", F.when(F.col("_elsewhere"), F.col("order_id")))
    columns = ["data_dir", "payment_id", "order_id"]
    return (named.select(*columns, cause.alias("cause"), meant.alias("suggested_order_id"))
            .unionByName(rows.where(no_reference).select(
                *columns, F.lit("blank").alias("cause"),
                F.lit(None).cast("string").alias("suggested_order_id"))))


def revenue_restatements(payments: DataFrame) -> DataFrame:
    """Per day and drop: the paid revenue the drop added, and all that was known by then.

    A payment delivered in several drops counts once, in the least of them.
    """
    first = paid(payments).groupBy("payment_id").agg(
        F.min(F.struct("data_dir", "paid_ts", "amount")).alias("p"))
    added = first.groupBy(R.utc_date("p.paid_ts").alias("day"), F.col("p.data_dir").alias("data_dir")).agg(
        F.sum("p.amount").cast(R.MONEY_SUM).alias("added_amount"), F.count(F.lit(1)).alias("added_count"))
    # At most one row per drop and day is left to sum up.
    so_far = Window.partitionBy("day").orderBy("data_dir")
    return added.select("*", F.sum("added_amount").over(so_far).cast(R.MONEY_SUM).alias("known_amount"),
                        F.sum("added_count").over(so_far).alias("known_count")) \
        .select("day", "data_dir", "added_amount", "added_count", "known_amount", "known_count")


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """PAID staged orders that no PAID payment of the same drop refers to."""
    refs = (paid(payments).where(~R.is_blank("order_id"))
            .select("data_dir", "order_id").distinct())
    return paid(orders).join(refs, ["data_dir", "order_id"], "left_anti")


def mismatch_records(orphan_rows: DataFrame) -> DataFrame:
    """Typed mismatch rows: ``order_id=<id>, amount=<raw amount text>`` details.

    The amount and payment amount are carried along for downstream reports.
    """
    return orphan_rows.select(
        "data_dir",
        F.lit(PAYMENT_ORDER_MISSING).alias("mismatch_type"),
        F.col("payment_id").alias("key"),
        F.concat(F.lit("order_id="), F.col("order_id"),
                 F.lit(", amount="), F.col("amount_text")).alias("details"),
        F.col("amount"))


def daily_totals(df: DataFrame, ts: str) -> DataFrame:
    """Sum and count of PAID rows per drop and UTC day of ``ts``."""
    return (paid(df).groupBy("data_dir", R.utc_date(ts).alias("day"))
            .agg(F.sum("amount").cast(R.MONEY_SUM).alias("paid_amount"),
                 F.count(F.lit(1)).alias("paid_count")))


def daily_paid_totals(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Both sides' daily totals in one long table with a ``side`` column."""
    a = daily_totals(payments, "paid_ts").withColumn("side", F.lit("payments"))
    b = daily_totals(orders, "order_ts").withColumn("side", F.lit("orders"))
    cols = ["data_dir", "side", "day", "paid_amount", "paid_count"]
    return a.select(cols).unionByName(b.select(cols))


def align_daily(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join two daily totals on the union of their days; a missing side is 0."""
    zero_amt = F.lit(0).cast(R.MONEY_SUM)
    zero_cnt = F.lit(0).cast("bigint")
    j = (a.select("data_dir", "day", F.col("paid_amount").alias("a_amount"),
                  F.col("paid_count").alias("a_count"))
         .join(b.select("data_dir", "day", F.col("paid_amount").alias("b_amount"),
                        F.col("paid_count").alias("b_count")),
               ["data_dir", "day"], "full"))
    return j.select("data_dir", "day",
                    F.coalesce("a_amount", zero_amt).alias("a_amount"),
                    F.coalesce("b_amount", zero_amt).alias("b_amount"),
                    F.coalesce("a_count", zero_cnt).alias("a_count"),
                    F.coalesce("b_count", zero_cnt).alias("b_count"))


def amount_passes(a: Column, b: Column, tolerance: Column) -> Column:
    """Relative tolerance decided exactly: a zero baseline always passes.

    ``|a - b| <= tol * |b|`` avoids deciding on a rounded ratio, which would
    let 100000000.01 against 100000000 pass at tolerance 0.
    """
    return F.when(b == 0, F.lit(True)).otherwise(F.abs(a - b) <= tolerance * F.abs(b))


def tolerance_lit(tolerance: Decimal | float | str) -> Column:
    """The tolerance as a literal; one that its type can't hold exactly is an error."""
    exact = Decimal(str(tolerance))
    if exact != round(exact, R.TOLERANCE.scale):
        raise ValueError(f"tolerance {tolerance} has more than {R.TOLERANCE.scale} decimals")
    return F.lit(f"{exact:f}").cast(R.TOLERANCE)


def compare_daily(aligned: DataFrame, tolerance: Decimal | float | str = Decimal("0")) -> DataFrame:
    """Two metric rows per aligned day: amount within tolerance, count exactly."""
    tol = tolerance_lit(tolerance)
    a, b = F.col("a_amount"), F.col("b_amount")
    delta = (a - b).cast(R.MONEY_DELTA)
    ratio = F.when(b == 0, F.lit(0).cast(R.RATIO)).otherwise(
        (delta / b).cast(R.RATIO))
    amount_row = F.struct(
        F.lit(AMOUNT_METRIC).alias("metric_name"),
        a.cast(R.MONEY_SUM).alias("system_a_value"),
        b.cast(R.MONEY_SUM).alias("system_b_value"),
        delta.alias("delta"), ratio.alias("delta_pct"),
        amount_passes(a, b, tol).alias("passed"))
    ac, bc = F.col("a_count"), F.col("b_count")
    count_row = F.struct(
        F.lit(COUNT_METRIC).alias("metric_name"),
        ac.cast(R.MONEY_SUM).alias("system_a_value"),
        bc.cast(R.MONEY_SUM).alias("system_b_value"),
        (ac - bc).cast(R.MONEY_DELTA).alias("delta"),
        F.lit(None).cast(R.RATIO).alias("delta_pct"),
        (ac == bc).alias("passed"))
    return aligned.select("data_dir", F.col("day").alias("metric_date"),
                          F.inline(F.array(amount_row, count_row)))


def tolerance_sweep(aligned: DataFrame, drops: DataFrame,
                    tolerances: Sequence[str]) -> DataFrame:
    """Failing amount days per drop at each tolerance (0 when none fail)."""
    tols = F.array(*[tolerance_lit(t) for t in tolerances])
    grid = drops.select("data_dir", F.explode(tols).alias("tolerance"))
    per_day = aligned.select("data_dir", "a_amount", "b_amount",
                             F.explode(tols).alias("tolerance"))
    failing = (per_day.where(~amount_passes(F.col("a_amount"), F.col("b_amount"),
                                            F.col("tolerance")))
               .groupBy("data_dir", "tolerance").agg(F.count(F.lit(1)).alias("failing_amount_days")))
    return (grid.join(failing, ["data_dir", "tolerance"], "left")
            .select("data_dir", "tolerance",
                    F.coalesce("failing_amount_days", F.lit(0).cast("bigint"))
                    .alias("failing_amount_days")))


def failing_metric_tally(summary: DataFrame, drops: DataFrame) -> DataFrame:
    """Failing (day, metric) rows per drop; 0 for drops where nothing fails."""
    failing = (summary.groupBy("data_dir")
               .agg(F.count_if(~F.col("passed")).alias("failing")))
    return (drops.join(failing, "data_dir", "left")
            .select("data_dir", F.coalesce("failing", F.lit(0).cast("bigint")).alias("failing")))


def mismatch_tally(waived: DataFrame, drops: DataFrame) -> DataFrame:
    """Active and suppressed mismatch counts per drop; 0 and 0 on none."""
    counts = waived.groupBy("data_dir").agg(
        F.count_if(~F.col("suppressed")).alias("active"),
        F.count_if(F.col("suppressed")).alias("suppressed"))
    zero = F.lit(0).cast("bigint")
    return (drops.join(counts, "data_dir", "left")
            .select("data_dir", F.coalesce("active", zero).alias("active"),
                    F.coalesce("suppressed", zero).alias("suppressed")))


def recon_verdict(tally: DataFrame, failing: DataFrame) -> DataFrame:
    """Reconciliation passes when no mismatch is active and no metric fails."""
    return (tally.join(failing, "data_dir")
            .select("data_dir", "active", "failing",
                    ((F.col("active") == 0) & (F.col("failing") == 0)).alias("recon_ok")))


def drift_root_cause(summary: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Split each failing daily amount's delta into orphan, not-paid-order and other parts.

    PAID payments are summed per (drop, order, day) before meeting the orders,
    so an order id with many payments joins as a single row per day.
    """
    zero = F.lit(0).cast(R.MONEY_SUM)
    per_order_day = (paid(payments)
                     .groupBy("data_dir", "order_id", R.utc_date("paid_ts").alias("day"))
                     .agg(F.sum("amount").alias("_amount")))
    order_status = orders.select("data_dir", "order_id", F.col("status").alias("order_status"))
    matched = (per_order_day.where(~R.is_blank("order_id"))
               .join(order_status, ["data_dir", "order_id"], "left"))
    blank = (per_order_day.where(R.is_blank("order_id"))
             .withColumn("order_status", F.lit(None).cast("string")))
    parts = (matched.unionByName(blank)
             .groupBy("data_dir", "day")
             .agg(F.sum(F.when(F.col("order_status").isNull(), F.col("_amount")))
                  .cast(R.MONEY_SUM).alias("orphan_amount"),
                  F.sum(F.when(F.col("order_status") != F.lit(R.PAID), F.col("_amount")))
                  .cast(R.MONEY_SUM).alias("not_paid_order_amount")))
    failing = (summary.where((F.col("metric_name") == AMOUNT_METRIC) & ~F.col("passed"))
               .select("data_dir", F.col("metric_date").alias("day"), "delta"))
    j = failing.join(parts, ["data_dir", "day"], "left")
    orphan = F.coalesce("orphan_amount", zero)
    not_paid = F.coalesce("not_paid_order_amount", zero)
    return j.select("data_dir", "day", "delta", orphan.alias("orphan_amount"),
                    not_paid.alias("not_paid_order_amount"),
                    (F.col("delta") - orphan - not_paid).cast("decimal(30,6)").alias("other_amount"))


def order_payment_match_detail(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify every paid order id and paid payment reference of a drop."""
    pays = (paid(payments).groupBy("data_dir", "order_id")
            .agg(F.sum("amount").cast(R.MONEY_SUM).alias("paid_amount"),
                 F.count(F.lit(1)).alias("payments"),
                 F.min(R.utc_date("paid_ts")).alias("first_day"),
                 F.max(R.utc_date("paid_ts")).alias("last_day")))
    ords = orders.select("data_dir", "order_id", "status", "amount",
                         R.utc_date("order_ts").alias("order_day"))
    j = (ords.join(pays, ["data_dir", "order_id"], "full")
         .where((F.col("status") == F.lit(R.PAID)) | F.col("payments").isNotNull()))
    is_paid = F.col("status") == F.lit(R.PAID)
    cls = (F.when(F.col("status").isNull(), F.lit("orphan_payment"))
           .when(~is_paid, F.lit("order_not_paid"))
           .when(F.col("payments").isNull(), F.lit("missing_payment"))
           .when(F.col("amount").cast(R.MONEY_SUM) != F.col("paid_amount"), F.lit("amount_diff"))
           .when((F.col("first_day") != F.col("order_day")) |
                 (F.col("last_day") != F.col("order_day")), F.lit("day_diff"))
           .otherwise(F.lit("matched")))
    return j.select("data_dir", "order_id",
                    F.when(is_paid, F.col("amount")).alias("order_amount"),
                    "paid_amount",
                    F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"),
                    cls.alias("class"))


def customer_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid amounts per customer: PAID orders against the PAID payments of those orders.

    Payments are summed per order before the join and orders are summed per
    customer with partial aggregation, so a customer holding a large share of
    all orders never gathers its raw rows in one task.
    """
    per_order = (paid(payments).where(~R.is_blank("order_id"))
                 .groupBy("data_dir", "order_id")
                 .agg(F.sum("amount").cast(R.MONEY_SUM).alias("_paid")))
    zero = F.lit(0).cast(R.MONEY_SUM)
    j = paid(orders).join(per_order, ["data_dir", "order_id"], "left")
    agg = (j.groupBy("data_dir", "customer_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("amount").cast(R.MONEY_SUM).alias("order_amount"),
                F.coalesce(F.sum("_paid"), zero).cast(R.MONEY_SUM).alias("paid_amount")))
    delta = (F.col("paid_amount") - F.col("order_amount")).cast(R.MONEY_DELTA)
    return agg.select("data_dir", "customer_id", "orders", "order_amount", "paid_amount",
                      delta.alias("delta"), (delta == 0).alias("passed"))


def excess_refunds(payments: DataFrame) -> DataFrame:
    """Orders whose refunds exceed what was paid for them, over the payments of all drops.

    A payment delivered in several drops with the same status counts once, as first
    delivered. Refund amounts are negative. Payments that name no order are left out.
    """
    once = payments.groupBy("payment_id", "status").agg(
        F.min(F.struct("data_dir", "order_id", "amount")).alias("p")).select("status", "p.*")
    amount = F.col("amount").cast("decimal(18,6)")
    zero = F.lit(0).cast("decimal(28,6)")
    sums = once.where("order_id <> ''").groupBy("order_id").agg(
        F.count_if(F.col("status") == "REFUND").alias("refunds"),
        F.coalesce(F.sum(F.when(F.col("status") == "PAID", amount)), zero).alias("paid_amount"),
        F.sum(F.when(F.col("status") == "REFUND", -amount)).cast("decimal(28,6)").alias("refund_amount"))
    return sums.where("refunds > 0 and refund_amount > paid_amount").withColumn(
        "excess_amount", (F.col("refund_amount") - F.col("paid_amount")).cast("decimal(29,6)"))
