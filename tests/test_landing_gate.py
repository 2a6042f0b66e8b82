"""The gate end to end from CSV landing files, and the command line's exit codes."""

import csv
import io

import pytest

from helpers import BROKEN_ORDERS, BROKEN_PAYMENTS, GOOD_ORDERS, GOOD_PAYMENTS, waivers
from trustgate.__main__ import main
from trustgate.plans import gate
from trustgate.sources.landing import ORDER_COLUMNS, PAYMENT_COLUMNS


def _csv(header, rows, trailing_blank=False):
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    return out.getvalue() + ("\n" if trailing_blank else "")


def _landing(tmp_path, drops):
    for drop, (orders, payments, blank) in drops.items():
        for table, header, rows in (("orders", ORDER_COLUMNS, orders),
                                    ("payments", PAYMENT_COLUMNS, payments)):
            folder = tmp_path / "landing" / table / f"data_dir={drop}"
            folder.mkdir(parents=True)
            (folder / f"{table}.csv").write_text(_csv(header, rows, blank and table == "orders"),
                                                  encoding="utf-8")
    return str(tmp_path / "landing")


def test_documented_scenarios_from_files(spark, tmp_path):
    root = _landing(tmp_path, {"good": (GOOD_ORDERS, GOOD_PAYMENTS, True),
                               "broken": (BROKEN_ORDERS, BROKEN_PAYMENTS, False),
                               "empty": ([], [], False)})
    job = gate.run_gate_from_landing(spark, str(tmp_path / "wh"), root, waivers(spark, []))
    got = {r.data_dir: r for r in job.result().collect()}
    assert (got["good"].status, got["good"].failing_metric_count) == ("SUCCESS", 0)
    assert (got["broken"].status, got["broken"].mismatch_count,
            got["broken"].failing_metric_count) == ("FAIL", 1, 1)
    # header-only files: a drop with four passing checks, no metrics, an empty mart
    assert (got["empty"].status, got["empty"].failing_metric_count) == ("SUCCESS", 0)
    checks = spark.read.parquet(str(tmp_path / "wh" / "quality" / "test_results"))
    assert checks.count() == 12
    staged = spark.read.parquet(str(tmp_path / "wh" / "staging" / "orders_clean"))
    assert staged.where("data_dir = 'good'").count() == 5     # the blank line is skipped


@pytest.mark.parametrize("drops,code", [
    ({"good": (GOOD_ORDERS, GOOD_PAYMENTS, False)}, 0),
    ({"broken": (BROKEN_ORDERS, BROKEN_PAYMENTS, False)}, 1),
])
def test_command_line_exit_codes(spark, tmp_path, sf001, drops, code):
    root = _landing(tmp_path, drops)
    args = ["gate", "--landing", root, "--tables", sf001, "--warehouse", str(tmp_path / "wh")]
    assert main(args) == code


def test_ledger_counts_match_run_evidence(spark, tmp_path):
    root = _landing(tmp_path, {"broken": (BROKEN_ORDERS, BROKEN_PAYMENTS, False)})
    wh = str(tmp_path / "wh")
    job = gate.run_gate_from_landing(spark, wh, root, waivers(spark, []))
    run_id = job.runs.collect()[0].run_id
    evidence = gate.run_evidence(spark, wh, run_id)
    assert evidence["checks"].count() == 4
    assert evidence["metrics"].where("not passed").count() == 1
    assert evidence["mismatches"].count() == 1
    plan = evidence["metrics"]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_id" in plan
    assert gate.committed_evidence(spark, wh, "mismatches").count() == 1


def test_one_bad_file_fails_only_its_drop_and_ragged_rows_are_read(spark, tmp_path):
    root = _landing(tmp_path, {"good": (GOOD_ORDERS, GOOD_PAYMENTS, False),
                               "bad": (GOOD_ORDERS, GOOD_PAYMENTS, False)})
    bad = tmp_path / "landing" / "payments" / "data_dir=bad" / "payments.csv"
    bad.write_text("\n".join(line.rpartition(",")[0] for line in bad.read_text().splitlines()))
    good = tmp_path / "landing" / "orders" / "data_dir=good" / "orders.csv"
    good.write_text(good.read_text() + "O1,C1,2025-12-29T13:00:00+07:00,CANCELLED\n"
                    "O2,C1,2025-12-29T13:00:00+07:00,CANCELLED,5,extra\n")
    job = gate.run_gate_from_landing(spark, str(tmp_path / "wh"), root, waivers(spark, []))
    got = {r.data_dir: (r.status, r.error_reason) for r in job.result().collect()}
    assert got == {"good": ("SUCCESS", None), "bad": ("ERROR", "missing_column")}
    raw = gate.current_snapshot(spark, str(tmp_path / "wh"), gate.RAW_ORDERS)
    assert {r.order_id: r.amount for r in raw.where("customer_id = 'C1'").collect()} == {
        "O1": None, "O2": "5"}


def test_plain_dataset_folders(spark, tmp_path):
    good, broken = tmp_path / "sets" / "feeds" / "good day", tmp_path / "sets" / "broken"
    for folder, order_rows, payment_rows in ((good, GOOD_ORDERS, GOOD_PAYMENTS),
                                             (broken, BROKEN_ORDERS, BROKEN_PAYMENTS)):
        folder.mkdir(parents=True)
        (folder / "orders.csv").write_text(_csv(ORDER_COLUMNS, order_rows))
        # one field too many: left out, while an empty field stays empty
        (folder / "payments.csv").write_text(_csv(PAYMENT_COLUMNS, [(*r, "x") for r in payment_rows]))
    (broken / "payments.csv").write_text((broken / "payments.csv").read_text().replace("O1002", ""))
    root = str(tmp_path / "sets")
    job = gate.run_gate_from_landing(spark, str(tmp_path / "wh"), root, waivers(spark, []))
    assert {r.data_dir: (r.status, r.mismatch_count) for r in job.result().collect()} == {
        "feeds/good day": ("SUCCESS", 0), "broken": ("FAIL", 2)}
    single = gate.run_gate_from_landing(spark, str(tmp_path / "wh2"), str(good), waivers(spark, []))
    assert [(r.data_dir, r.status) for r in single.result().collect()] == [("good day", "SUCCESS")]
