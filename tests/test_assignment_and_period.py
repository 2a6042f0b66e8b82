"""Payments assigned to unpaid orders, and a period closed from one export; rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from helpers import BROKEN_ORDERS, BROKEN_PAYMENTS
from trustgate.operators.assignment import assign_payments
from trustgate.plans.period import close_period
from trustgate.sources.landing import ORDER_COLUMNS, PAYMENT_COLUMNS

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("seed", range(3))
def test_assignment_equals_taking_the_shortest_pairs(spark, seed):
    draw = random.Random(seed)

    def events(name, count):
        return [(draw.choice("de"), f"{name}{i:03}", Decimal(draw.choice([0, 0, 5, 7])), draw.randrange(60)) for i in range(count)]
    orders, payments = events("O", 120), events("P", 90)
    pairs = sorted((p[3] - o[3], p[1], o[1]) for o in orders for p in payments if o[0] == p[0] and o[2] == p[2] and o[3] <= p[3])
    taken, expected = set(), {p[1]: (None, None) for p in payments}
    for lag, payment, order in pairs:
        if not {payment, order} & taken:
            taken |= {payment, order}
            expected[payment] = order, lag

    def frame(rows, key, time, *more):
        return spark.createDataFrame([(d, k, a, START + dt.timedelta(seconds=at), *more) for d, k, a, at in rows],
                                     f"data_dir string, {key} string, amount decimal(18,6), {time} timestamp"
                                     + ", order_id string" * len(more))
    found = assign_payments(frame(payments, "payment_id", "paid_ts", "?"), frame(orders, "order_id", "order_ts")).collect()
    assert {r.payment_id: (r.suggested_order_id, r.lag_seconds) for r in found} == expected and len(found) == 90


def test_close_period(spark, tmp_path):
    export, closed = tmp_path / "export", tmp_path / "closed"
    export.mkdir()
    orders = [*BROKEN_ORDERS, ("O7", '"C\n7"', "", "PAID", "5"), ("O8", "C", "2025-12-28T10:00:00Z", "PAID", "x"),
              ("", "C", "", "PAID", "1"), ("O1001", "C001", "2025-12-28T11:00:00+07:00", "PAID", "90")]
    for name, header, rows in (("orders", ORDER_COLUMNS, orders), ("payments", PAYMENT_COLUMNS, BROKEN_PAYMENTS * 2)):
        (export / f"{name}.csv").write_text("\n".join(",".join(r) for r in [header, *rows]) + "\n")
    found = {(str(r.metric_date), r.metric_name): (int(r.system_a_value), int(r.system_b_value), r.passed)
             for r in close_period(spark, str(closed), str(export)).collect()}
    paid = {}
    for payment in BROKEN_PAYMENTS:
        if payment[3] == "PAID":
            day = str(dt.datetime.fromisoformat(payment[2]).astimezone(dt.timezone.utc).date())
            paid[day] = paid.get(day, 0) + int(payment[4])
    assert {day: found[day, "paid_amount_daily"][0] for day in paid} == paid
    assert found["2025-12-28", "paid_amount_daily"] == (paid["2025-12-28"], 290, paid["2025-12-28"] == 290)
    aside = spark.read.parquet(str(closed / "set_aside" / "orders")).collect()
    assert {(r.order_id, r.customer_id, r.reason) for r in aside} == {("O7", "C\n7", "timestamp"), ("O8", "C", "amount")}
    assert spark.read.parquet(str(closed / "fact_revenue_daily")).count() == len(paid)
    (export / "payments.csv").unlink()
    with pytest.raises(ValueError, match="missing_file"):
        close_period(spark, str(tmp_path / "again"), str(export))


def test_an_export_may_consist_of_part_files(spark, tmp_path):
    export = tmp_path / "export"
    for name, header, rows in (("orders", ORDER_COLUMNS, BROKEN_ORDERS), ("payments", PAYMENT_COLUMNS, BROKEN_PAYMENTS)):
        frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in header))
        frame.repartition(3).write.option("header", "true").csv(str(export / f"{name}.csv"))
    found = {(r.metric_name, str(r.metric_date)): int(r.system_a_value)
             for r in close_period(spark, str(tmp_path / "closed"), str(export)).collect()}
    assert found["paid_count_daily", "2025-12-28"] == 2
