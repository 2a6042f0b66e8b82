"""Data checks: recorded with their evidence and failing the verdict, never aborting.

Each check is one aggregate per drop, so a suite of checks costs one pass per
table, and every drop gets a row even when it has no rows to check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustgate.functions import rules as R
from trustgate.operators.declared_checks import accepted, not_blank, run_checks, unique

UNIQUE_ORDER_ID = "orders_clean_order_id_unique"
ORDER_STATUS_ACCEPTED = "orders_status_accepted"
PAYMENT_STATUS_ACCEPTED = "payments_status_accepted"
PAYMENT_ORDER_NOT_BLANK = "payments_order_id_not_null"
SUITE = (UNIQUE_ORDER_ID, ORDER_STATUS_ACCEPTED, PAYMENT_STATUS_ACCEPTED, PAYMENT_ORDER_NOT_BLANK)


def _zero():
    return F.lit(0).cast("bigint")


def _per_drop(drops: DataFrame, counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return drops.join(counts, "data_dir", "left").select(
        "data_dir", *[F.coalesce(c, _zero()).alias(c) for c in columns])


def uniqueness(df: DataFrame, drops: DataFrame, column: str) -> DataFrame:
    """Per drop: total rows, exact distinct ``column`` values, pass when equal."""
    counts = df.groupBy("data_dir").agg(F.count(F.lit(1)).alias("total"),
                                        F.count_distinct(column).alias("distinct_ids"))
    out = _per_drop(drops, counts, ["total", "distinct_ids"])
    return out.select("data_dir", "total", "distinct_ids",
                      (F.col("total") == F.col("distinct_ids")).alias("passed"),
                      F.format_string("total=%d, distinct=%d", "total", "distinct_ids")
                      .alias("details"))


def bad_row_check(df: DataFrame, drops: DataFrame, test_name: str, bad: Column) -> DataFrame:
    """Per drop: rows matching ``bad``; passes at 0, details ``bad_rows=<n>``."""
    counts = df.groupBy("data_dir").agg(F.count_if(bad).alias("bad_rows"))
    return _finish_bad_rows(_per_drop(drops, counts, ["bad_rows"]), test_name)


def _finish_bad_rows(per_drop: DataFrame, test_name: str) -> DataFrame:
    return per_drop.select("data_dir", F.lit(test_name).alias("test_name"), "bad_rows",
                           (F.col("bad_rows") == 0).alias("passed"),
                           F.format_string("bad_rows=%d", "bad_rows").alias("details"))


def not_accepted(c: str, accepted: Sequence[str]) -> Column:
    """Values outside ``accepted``; NULL is never counted as bad."""
    return ~F.col(c).isin(*accepted)


def accepted_status_checks(orders: DataFrame, payments: DataFrame, drops: DataFrame) -> DataFrame:
    """Accepted-status checks of both staged tables, two rows per drop."""
    o = bad_row_check(orders, drops, ORDER_STATUS_ACCEPTED,
                      not_accepted("status", R.ACCEPTED_ORDER_STATUS))
    p = bad_row_check(payments, drops, PAYMENT_STATUS_ACCEPTED,
                      not_accepted("status", R.ACCEPTED_PAYMENT_STATUS))
    return o.unionByName(p)


def blank_order_ref_check(payments: DataFrame, drops: DataFrame) -> DataFrame:
    """Staged payments whose order_id is NULL or '' (whitespace is not blank)."""
    return bad_row_check(payments, drops, PAYMENT_ORDER_NOT_BLANK, R.is_blank("order_id"))


GATE_CHECKS = [
    unique("orders", "order_id", name=UNIQUE_ORDER_ID),
    accepted("orders", "status", R.ACCEPTED_ORDER_STATUS, name=ORDER_STATUS_ACCEPTED),
    accepted("payments", "status", R.ACCEPTED_PAYMENT_STATUS, name=PAYMENT_STATUS_ACCEPTED),
    not_blank("payments", "order_id", name=PAYMENT_ORDER_NOT_BLANK),
]


def quality_check_suite(orders: DataFrame, payments: DataFrame, drops: DataFrame) -> DataFrame:
    """All four checks for every drop: one aggregate pass per staged table.

    No check short-circuits another; each drop gets exactly four rows.
    """
    found = run_checks({"orders": orders, "payments": payments}, GATE_CHECKS, drops.select("data_dir"))
    return found.select("data_dir", "test_name", "passed", "details")


def tests_ok(suite: DataFrame, drops: DataFrame) -> DataFrame:
    """True per drop when no check fails (a drop without check rows passes)."""
    failing = suite.groupBy("data_dir").agg(F.count_if(~F.col("passed")).alias("_failing"))
    return (drops.join(failing, "data_dir", "left")
            .select("data_dir", (F.coalesce("_failing", _zero()) == 0).alias("tests_ok")))
