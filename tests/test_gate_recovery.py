"""Gate runs that fail keep earlier outputs current and are recorded in the ledger."""

import shutil

import pytest
from pyspark.sql import functions as F

from helpers import GOOD_ORDERS, GOOD_PAYMENTS, orders, payments, waivers
from trustgate.operators import audit
from trustgate.operators.ordering import global_position
from trustgate.plans import drop_reports, gate
from trustgate.sources.tables import RUN_LEDGER


def _job(spark, wh, order_rows, payment_rows):
    return gate.GateJob(spark, wh, orders(spark, order_rows), payments(spark, payment_rows),
                        waivers(spark, []))


def test_error_run_keeps_previous_snapshot(spark, tmp_path):
    wh = str(tmp_path / "wh")
    assert _job(spark, wh, GOOD_ORDERS, GOOD_PAYMENTS).run().collect()[0].status == "SUCCESS"
    duplicated = GOOD_PAYMENTS + [GOOD_PAYMENTS[0]]          # a repeated payment id is fatal
    second = _job(spark, wh, GOOD_ORDERS[:2], duplicated).run().collect()[0]
    assert (second.status, second.error_reason) == ("ERROR", "payment_key")
    staged = spark.read.parquet(str(tmp_path / "wh" / "staging" / "orders_clean"))
    assert staged.count() == 5                                # the first run's snapshot
    ledger = spark.read.schema(RUN_LEDGER).parquet(str(tmp_path / "wh" / "audit" / "run_ledger"))
    runs = {r.status for r in audit.run_view(ledger).collect()}
    assert runs == {"SUCCESS", "ERROR"}
    assert gate.committed_evidence(spark, wh, "checks").select("run_id").distinct().count() == 1


def test_unexpected_failure_is_recorded_as_error(spark, tmp_path):
    wh = str(tmp_path / "wh")
    job = _job(spark, wh, GOOD_ORDERS, GOOD_PAYMENTS)

    def broken():
        raise RuntimeError("storage unavailable")   # made-up failure for the test
    job._process = broken
    with pytest.raises(RuntimeError):
        job.run()
    ledger = spark.read.schema(RUN_LEDGER).parquet(str(tmp_path / "wh" / "audit" / "run_ledger"))
    finish = ledger.where(F.col("event") == "finish").collect()
    assert [(r.status, r.tests_ok) for r in finish] == [("ERROR", None)]
    assert "storage unavailable" in finish[0].error_message


def test_rerun_without_payments_sees_only_its_own_rows(spark, tmp_path):
    wh = str(tmp_path / "wh")
    assert _job(spark, wh, GOOD_ORDERS, GOOD_PAYMENTS).run().collect()[0].status == "SUCCESS"
    second = _job(spark, wh, GOOD_ORDERS, []).run().collect()[0]
    assert (second.status, second.failing_metric_count) == ("FAIL", 4)
    assert gate.current_snapshot(spark, wh, gate.PAYMENTS_CLEAN).count() == 0
    assert gate.current_snapshot(spark, wh, gate.MART).count() == 0
    assert gate.current_snapshot(spark, wh, gate.ORDERS_CLEAN).count() == 5


def test_failure_while_writing_evidence_keeps_the_earlier_snapshot(spark, tmp_path, monkeypatch):
    wh = str(tmp_path / "wh")
    _job(spark, wh, GOOD_ORDERS, GOOD_PAYMENTS).run()

    def broken(*_):
        raise RuntimeError("storage unavailable " + "x" * 5000)   # made-up failure for the test
    monkeypatch.setattr(gate, "_append_evidence", broken)
    with pytest.raises(RuntimeError):
        _job(spark, wh, GOOD_ORDERS[:1], GOOD_PAYMENTS[:1]).run()
    assert gate.current_snapshot(spark, wh, gate.ORDERS_CLEAN).count() == 5
    ledger = spark.read.schema(RUN_LEDGER).parquet(str(tmp_path / "wh" / "audit" / "run_ledger"))
    assert ledger.where("status = 'ERROR'").first().error_message.endswith("x" * 5000)


def test_reports_see_replaced_table_files(spark, tmp_path):
    tables = tmp_path / "tables"

    def replace(rows, name):
        new = tmp_path / name
        orders(spark, rows).write.parquet(str(new / "orders_raw.parquet"))
        payments(spark, []).write.parquet(str(new / "payments_raw.parquet"))
        waivers(spark, []).write.parquet(str(new / "recon_exceptions.parquet"))
        shutil.copytree(new, tables, dirs_exist_ok=True)
    replace(GOOD_ORDERS[:2], "first")
    assert drop_reports.latest_order_version(spark, str(tables)).count() == 2
    replace(GOOD_ORDERS[2:], "second")                        # lands beside the first files
    spark.catalog.refreshByPath(str(tables))
    assert drop_reports.latest_order_version(spark, str(tables)).count() == 5


def test_positions_are_complete_with_columns_outside_the_order(spark, tmp_path):
    rows = spark.range(200_000).select((F.col("id") % 1000).alias("k"), F.rand(1).alias("other"))
    path = str(tmp_path / "positions")
    global_position(rows, [F.col("k")]).write.parquet(path)
    found = spark.read.parquet(path).agg(F.countDistinct("position"), F.min("position"), F.max("position"))
    assert tuple(found.first()) == (200_000, 1, 200_000)
