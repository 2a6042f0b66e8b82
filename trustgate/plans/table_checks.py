"""The declared checks of the gate's incoming and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trustgate.functions import rules as R
from trustgate.operators.declared_checks import accepted, known, not_blank, run_checks, unique
from trustgate.plans import gate
from trustgate.session import new_work_dir
from trustgate.sources.tables import SCHEMAS, read_table

TABLE_CHECKS = [
    unique("run_ledger", "run_id", "event"),
    unique("exception_requests", "mismatch_type", "key"),
    accepted("run_ledger", "status", ("RUNNING", "SUCCESS", "FAIL", "ERROR")),
    accepted("orders_raw", "status", R.ACCEPTED_ORDER_STATUS),
    not_blank("orders_raw", "order_id"),
    not_blank("payments_raw", "order_id"),
    known("payments_raw", "order_id", "orders_raw", "order_id"),
    known("mismatch_history", "run_id", "run_ledger", "run_id"),
]


def declared_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all declared table checks and append their results to the check history."""
    names = {name for check in TABLE_CHECKS for name in (check.table, check.other[0])} & set(SCHEMAS)
    found = run_checks({name: read_table(spark, tables_dir, name) for name in names}, TABLE_CHECKS)
    return gate.record_checks(found, new_work_dir(spark, "table-checks"))
