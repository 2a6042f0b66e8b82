"""The gate's documented scenarios and the edge cases of its rules, on small rows."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import (BROKEN_ORDERS, BROKEN_PAYMENTS, GOOD_ORDERS, GOOD_PAYMENTS, batch)

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)


def verdict(b):
    rows = b.gate_result.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_consistent_data_succeeds(spark):
    b = batch(spark, GOOD_ORDERS, GOOD_PAYMENTS)
    v = verdict(b)
    assert v["status"] == "SUCCESS" and v["tests_ok"] and v["recon_ok"]
    assert (v["mismatch_count"], v["suppressed_mismatch_count"], v["failing_metric_count"]) == (0, 0, 0)
    assert b.stage_orders.count() == 5 and b.stage_payments.count() == 4
    details = sorted(r.details for r in b.check_suite.collect())
    assert details == ["bad_rows=0"] * 3 + ["total=5, distinct=5"]


def test_broken_data_fails_on_one_amount(spark):
    b = batch(spark, BROKEN_ORDERS, BROKEN_PAYMENTS)
    v = verdict(b)
    assert v["status"] == "FAIL" and v["tests_ok"] and not v["recon_ok"]
    assert (v["mismatch_count"], v["suppressed_mismatch_count"], v["failing_metric_count"]) == (1, 0, 1)
    m = b.mismatches.collect()[0]
    assert (m.mismatch_type, m.key, m.details) == (
        "payment_order_missing", "P9004", "order_id=O9999, amount=50")
    failing = b.summary.where("not passed").collect()[0]
    assert str(failing.metric_date) == "2025-12-29"
    assert failing.system_a_value == Decimal("350") and failing.system_b_value == Decimal("300")
    assert failing.delta == Decimal("50") and failing.delta_pct == Decimal("0.166666667")
    mart = {str(r.day): (r.paid_amount, r.paid_count) for r in b.revenue_mart.collect()}
    assert mart == {"2025-12-28": (Decimal("300"), 2), "2025-12-29": (Decimal("350"), 2)}


def test_waiver_suppresses_but_metric_still_fails(spark):
    live = [("payment_order_missing", "P9004", dt.datetime(2026, 1, 8, tzinfo=UTC), "DQ-1")]
    b = batch(spark, BROKEN_ORDERS, BROKEN_PAYMENTS, live, as_of=AS_OF)
    v = verdict(b)
    assert v["status"] == "FAIL"
    assert (v["mismatch_count"], v["suppressed_mismatch_count"], v["failing_metric_count"]) == (0, 1, 1)
    w = b.waived.collect()[0]
    assert w.suppressed and w.exception_ticket_id == "DQ-1"


def test_waiver_and_tolerance_make_success(spark):
    live = [("payment_order_missing", "P9004", dt.datetime(2026, 1, 8, tzinfo=UTC), "DQ-1")]
    b = batch(spark, BROKEN_ORDERS, BROKEN_PAYMENTS, live, as_of=AS_OF, tolerance=Decimal("0.17"))
    assert verdict(b)["status"] == "SUCCESS"


@pytest.mark.parametrize("expiry,kind,suppressed", [
    (AS_OF, "payment_order_missing", False),                       # expires exactly at as_of
    (AS_OF + dt.timedelta(microseconds=1), "payment_order_missing", True),
    (AS_OF + dt.timedelta(days=7), "order_payment_missing", False),  # right key, other type
])
def test_waiver_liveness_and_type(spark, expiry, kind, suppressed):
    b = batch(spark, BROKEN_ORDERS, BROKEN_PAYMENTS, [(kind, "P9004", expiry, "DQ-2")], as_of=AS_OF)
    assert b.waived.collect()[0].suppressed is suppressed


def test_null_timestamp_wins_dedup_and_is_fatal(spark):
    orders = [("O1", "C1", "2025-12-28T10:00:00Z", "PAID", "10"),
              ("O1", "C1", None, "PAID", "10")]
    b = batch(spark, orders, [])
    assert b.kept_orders.collect()[0].order_ts is None
    v = verdict(b)
    assert v["status"] == "ERROR" and v["error_reason"] == "order_not_null"


def test_later_version_survives_even_if_cancelled(spark):
    orders = [("O1", "C1", "2025-12-28T10:00:00Z", "PAID", "10"),
              ("O1", "C1", "2025-12-28T11:00:00Z", "CANCELLED", "10")]
    b = batch(spark, orders, [])
    assert [r.status for r in b.stage_orders.collect()] == ["CANCELLED"]


def test_bad_amount_matters_only_on_kept_version(spark):
    superseded = [("O1", "C1", "2025-12-28T10:00:00Z", "PAID", "abc"),
                  ("O1", "C1", "2025-12-28T11:00:00Z", "PAID", "10")]
    assert verdict(batch(spark, superseded, []))["status"] == "FAIL"   # unpaid order, not ERROR
    kept = [("O1", "C1", "2025-12-28T10:00:00Z", "PAID", "10"),
            ("O1", "C1", "2025-12-28T11:00:00Z", "PAID", " ")]
    v = verdict(batch(spark, kept, []))
    assert v["status"] == "ERROR" and v["error_reason"] == "order_amount"


def test_any_bad_timestamp_is_fatal(spark):
    orders = [("", "C1", "2025-12-30T25:00:00Z", "PAID", "10")]   # even on a dropped line
    v = verdict(batch(spark, orders, []))
    assert v["status"] == "ERROR" and v["error_reason"] == "timestamp"


def test_duplicate_payment_is_fatal(spark):
    pays = [("P1", "O1", "2025-12-28T10:00:00Z", "PAID", "10"),
            ("P1", "O1", "2025-12-28T10:00:00Z", "PAID", "10")]
    v = verdict(batch(spark, [], pays))
    assert v["status"] == "ERROR" and v["error_reason"] == "payment_key"


def test_blank_payment_order_fails_check_and_is_orphan(spark):
    orders = [("O1", "C1", "2025-12-28T10:00:00Z", "PAID", "10")]
    pays = [("P1", "O1", "2025-12-28T10:00:00Z", "paid", "10"),
            ("P2", "", "2025-12-28T10:00:00Z", "PAID", "5")]
    b = batch(spark, orders, pays)
    v = verdict(b)
    assert v["status"] == "FAIL" and not v["tests_ok"] and v["mismatch_count"] == 1


def test_zero_baseline_passes_amount(spark):
    orders = [("O1", "C1", "2025-12-28T10:00:00Z", "PAID", "")]
    pays = [("P1", "O1", "2025-12-28T10:05:00Z", "PAID", "500")]
    assert verdict(batch(spark, orders, pays))["status"] == "SUCCESS"


def test_ratio_rounding_never_hides_drift(spark):
    orders = [("O1", "C1", "2025-12-28T10:00:00Z", "PAID", "100000000")]
    pays = [("P1", "O1", "2025-12-28T10:05:00Z", "PAID", "100000000.01")]
    b = batch(spark, orders, pays)
    row = b.summary.where("metric_name = 'paid_amount_daily'").collect()[0]
    assert row.delta_pct == Decimal("0") and row.passed is False


def test_tolerance_bound_is_inclusive(spark):
    orders = [("O1", "C1", "2025-12-28T10:00:00Z", "PAID", "100")]
    pays = [("P1", "O1", "2025-12-28T10:05:00Z", "PAID", "105")]
    b = batch(spark, orders, pays, tolerance=Decimal("0.05"))
    assert b.summary.where("not passed").count() == 0


def test_local_morning_counts_on_previous_utc_day(spark):
    orders = [("O1", "C1", "2025-12-28T05:00:00+07:00", "PAID", "10")]
    b = batch(spark, orders, [])
    assert str(b.side_b.collect()[0].day) == "2025-12-27"


def test_empty_drop_succeeds(spark):
    from helpers import orders as o, payments as p, waivers as w
    from trustgate.plans.batch import DropBatch
    b = DropBatch(o(spark, []), p(spark, []), w(spark, []))
    assert b.gate_result.count() == 0
