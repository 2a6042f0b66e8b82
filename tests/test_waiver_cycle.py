"""From a failed gate run through a waiver to a suppressed mismatch, and reports on what runs stored."""

import datetime as dt
from decimal import Decimal

from helpers import  batch, orders, payments
from trustgate.operators import audit, reconcile
from trustgate.plans import gate
from trustgate.sources.tables import MISMATCH_HISTORY, RUN_LEDGER


def _at(day):
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def _rows(spark, schema, rows):
    """Rows from dicts; columns not named are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_changes_compare_the_two_latest_committed_runs(spark):
    runs = [("r1", 1, "FAIL"), ("r2", 2, "FAIL"), ("r3", 3, "ERROR"), ("r4", 4, "SUCCESS")]
    ledger = _rows(spark, RUN_LEDGER, [
        {"run_id": r, "event": e, "event_ts": _at(d), "data_dir": "d", "status": s if e == "finish" else "RUNNING"}
        for r, d, s in runs for e in ("start", "finish")])
    found = [("r1", "old", False), ("r2", "gone", None), ("r2", "waived", False), ("r2", "waived", True),
             ("r3", "failed", False), ("r4", "waived", True), ("r4", "new", False), ("r4", "new", False)]
    history = _rows(spark, MISMATCH_HISTORY, [
        {"run_id": r, "mismatch_type": "m", "key": k, "details": "", "run_ts": _at(1), "suppressed": s}
        for r, k, s in found])
    got = {r.key: (r.previous_run_id, r.current_run_id, r.previous_state, r.current_state)
           for r in audit.mismatch_changes(history, ledger).collect()}
    assert got == {"gone": ("r2", "r4", "active", "absent"), "waived": ("r2", "r4", "active", "suppressed"),
                   "new": ("r2", "r4", "absent", "active")}


def test_orphan_causes(spark):
    time = "2026-01-01T10:00:00Z"
    here = batch(spark, [("Ab1", "C", time, "PAID", "1"), ("AB1", "C", time, "PAID", "1")],
                 [(f"P{i}", ref, time, "PAID", "1") for i, ref in
                  enumerate(["", " \u00a0", "\u00a0ab1 ", "O7", "o7", "AB1"])])
    there = orders(spark, [("O7", "C", time, "PAID", "1")], "landing/u").select("data_dir", "order_id")
    staged = here.orders.select("data_dir", "order_id").union(there)
    got = {r.payment_id: (r.cause, r.suggested_order_id)
           for r in reconcile.orphan_causes(here.orphans, staged).collect()}
    assert got == {"P0": ("blank", None), "P1": ("blank", None), "P2": ("spelling", "AB1"),
                   "P3": ("other_drop", "O7"), "P4": ("unknown", None)}


def test_revenue_restatements(spark):
    rows = [("d1", "P1", _at(1), "PAID", 10), ("d2", "P1", _at(1), "PAID", 10), ("d2", "P2", _at(1), "PAID", 5),
            ("d2", "P3", _at(2), "PAID", 7), ("d3", "P4", _at(1), "REFUND", -3), ("d3", "P5", _at(1), "PAID", 1)]
    staged = spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows],
                                   "data_dir string, payment_id string, paid_ts timestamp, status string, "
                                   "amount decimal(18,6)")
    got = sorted((r.day.day, r.data_dir, int(r.added_amount), r.added_count, int(r.known_amount), r.known_count)
                 for r in reconcile.revenue_restatements(staged).collect())
    assert got == [(1, "d1", 10, 1, 10, 1), (1, "d2", 5, 1, 15, 2), (1, "d3", 1, 1, 16, 3), (2, "d2", 7, 1, 7, 1)]
