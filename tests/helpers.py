"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime as dt

from trustgate.plans.batch import DropBatch
from trustgate.sources.tables import ORDERS_RAW, PAYMENTS_RAW, RECON_EXCEPTIONS

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
LANDED = dt.datetime(2026, 1, 2, 3, 0, tzinfo=dt.timezone.utc)


def orders(spark, rows, data_dir="landing/t"):
    """rows: (order_id, customer_id, order_ts, status, amount)."""
    return spark.createDataFrame([(*r, data_dir, LANDED) for r in rows], ORDERS_RAW)


def payments(spark, rows, data_dir="landing/t"):
    """rows: (payment_id, order_id, paid_ts, status, amount)."""
    return spark.createDataFrame([(*r, data_dir, LANDED) for r in rows], PAYMENTS_RAW)


def waivers(spark, rows):
    """rows: (mismatch_type, key, expires_at, ticket_id)."""
    created = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(m, k, e, t, "test waiver", created) for m, k, e, t in rows],
                                 RECON_EXCEPTIONS)


def batch(spark, order_rows, payment_rows, waiver_rows=(), as_of=AS_OF, **kw):
    return DropBatch(orders(spark, order_rows), payments(spark, payment_rows),
                     waivers(spark, list(waiver_rows)), as_of=as_of, **kw)


# The two small datasets of the gate's documented scenarios: a consistent one
# and one with a duplicated order, a blank amount and an orphan payment.
GOOD_ORDERS = [
    ("O1001", "C001", "2025-12-28T10:00:00+07:00", "PAID", "100"),
    ("O1002", "C002", "2025-12-28T11:00:00+07:00", "PAID", "200"),
    ("O1003", "C001", "2025-12-29T09:00:00+07:00", "CANCELLED", "150"),
    ("O1004", "C003", "2025-12-29T12:00:00+07:00", "PAID", "300"),
    ("O1005", "C004", "2025-12-29T13:00:00+07:00", "CANCELLED", "0"),
]
GOOD_PAYMENTS = [
    ("P9001", "O1001", "2025-12-28T10:05:00+07:00", "PAID", "100"),
    ("P9002", "O1002", "2025-12-28T11:10:00+07:00", "PAID", "200"),
    ("P9003", "O1004", "2025-12-29T12:05:00+07:00", "PAID", "300"),
    ("P9005", "O1003", "2025-12-29T09:30:00+07:00", "REFUND", "-150"),
]
BROKEN_ORDERS = GOOD_ORDERS[:4] + [
    ("O1004", "C003", "2025-12-29T12:00:00+07:00", "PAID", "300"),
    ("O1005", "C004", "2025-12-29T13:00:00+07:00", "PAID", ""),
]
BROKEN_PAYMENTS = GOOD_PAYMENTS[:3] + [
    ("P9004", "O9999", "2025-12-29T15:00:00+07:00", "PAID", "50"),
    GOOD_PAYMENTS[3],
]
