"""Excess refunds and waiver churn against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from trustgate.operators import reconcile, waivers


def _at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_excess_refunds(spark):
    rows = [("d1", "P1", "O1", "PAID", "10"), ("d2", "R1", "O1", "REFUND", "-10"),      # equal: no excess
            ("d1", "P2", "O2", "PAID", "10"), ("d2", "P2", "O2", "PAID", "10"),         # delivered twice
            ("d2", "R2", "O2", "REFUND", "-15"), ("d1", "R3", "O3", "REFUND", "-1"),
            ("d1", "R4", "", "REFUND", "-9"), ("d1", "P5", "O5", "PENDING", "3")]
    payments = spark.createDataFrame(
        [(*r[:4], Decimal(r[4])) for r in rows],
        "data_dir string, payment_id string, order_id string, status string, amount decimal(18,6)")
    found = {r.order_id: (r.refunds, int(r.paid_amount), int(r.excess_amount))
             for r in reconcile.excess_refunds(payments).collect()}
    assert found == {"O2": (1, 10, 5), "O3": (1, 0, 1)}


def test_renewals_count_for_the_ticket_held_before(spark):
    current = spark.createDataFrame(
        [("m", "k", _at(5), "T1", "r", _at(1))], "mismatch_type string, key string, expires_at timestamp, "
        "ticket_id string, reason string, created_ts timestamp")
    requests = spark.createDataFrame(
        [(_at(2), "m", "k", _at(9), "T2", "r"), (_at(2), "m", "k", _at(9), "T2", "r"),
         (_at(3), "m", "k", _at(7), "T2", "r"), (_at(4), "m", "k", _at(8), "T3", "r"),
         (_at(4), "m", "new", _at(8), "T3", "r")], "requested_at timestamp, mismatch_type string, key string, "
        "expires_at timestamp, ticket_id string, reason string")
    found = {r.ticket_id: r.renewals for r in waivers.renewals_by_ticket(current, requests).collect()}
    assert found == {"T1": 1, "T2": 1}


def test_suppressed_hours(spark):
    history = spark.createDataFrame(
        [("r1", "m", "k", True, "T", _at(9)), ("r1", "m", "k", True, "T", _at(9)),
         ("r2", "m", "k", True, "T", _at(2, 6)), ("r2", "m", "j", False, None, None)],
        "run_id string, mismatch_type string, key string, suppressed boolean, exception_ticket_id string, "
        "exception_expires_at timestamp")
    runs = spark.createDataFrame([("r1", "d", _at(1)), ("r2", "d", _at(2))],
                                 "run_id string, data_dir string, started timestamp")
    row = waivers.suppression_by_ticket(history, runs, _at(20)).first()
    assert (row.ticket_id, row.suppressed_mismatches, row.suppressed_hours) == ("T", 1, 30.0)
