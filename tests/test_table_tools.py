"""Declared checks and table differences, compared with brute force on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import GOOD_ORDERS, GOOD_PAYMENTS, batch, orders
from trustgate.operators import profiling, staging
from trustgate.operators.checks import SUITE
from trustgate.operators.declared_checks import accepted, known, not_blank, run_checks, unique
from trustgate.operators.waivers import contributions, merge_contributions, validate_waivers
from trustgate.plans import gate, table_checks
from trustgate.sources.tables import EXCEPTION_REQUESTS, RECON_EXCEPTIONS


def test_declared_checks_of_a_new_table(spark):
    rows = [("a", 1, "x"), ("a", 1, "X"), ("b", None, ""), (None, 2, None), ("b", 2, "x")]
    tables = {"t": spark.createDataFrame(rows, "k string, n int, s string"),
              "u": spark.createDataFrame([("a",), ("a",), (None,)], "id string"),
              "none": spark.createDataFrame([], "k string")}
    checks = [unique("t", "k", "n"), accepted("t", "s", ["x"]), not_blank("t", "s"), known("t", "k", "u", "id"),
              unique("none", "k"), not_blank("none", "k"), known("none", "k", "u", "id")]
    found = {(r.check_type, r.table_name, r.column_names): (r.passed, r.details) for r in run_checks(tables, checks).collect()}
    assert found == {
        ("unique", "t", "k,n"): (False, "total=5, distinct=2"), ("accepted", "t", "s"): (False, "bad_rows=2"),
        ("not_blank", "t", "s"): (False, "bad_rows=2"), ("known", "t", "k"): (False, "bad_rows=2"),
        ("unique", "none", "k"): (True, "total=0, distinct=0"), ("not_blank", "none", "k"): (True, "bad_rows=0"),
        ("known", "none", "k"): (True, "bad_rows=0")}
    groups = spark.createDataFrame([("a",), ("z",)], "k string")
    split = run_checks({**tables}, [known("t", "s", "u", "id"), not_blank("t", "s")], groups)
    assert sorted((r.k, r.check_type, r.details) for r in split.collect()) == [
        ("a", "known", "bad_rows=2"), ("a", "not_blank", "bad_rows=0"),
        ("z", "known", "bad_rows=0"), ("z", "not_blank", "bad_rows=0")]


def test_gate_checks_are_one_configuration(spark):
    suite = batch(spark, GOOD_ORDERS, [*GOOD_PAYMENTS, ("P1", "", "2026-01-01T00:00:00Z", "odd", "1")]).check_suite
    assert {r.test_name: r.details for r in suite.collect()} == dict(zip(
        SUITE, ("total=5, distinct=5", "bad_rows=0", "bad_rows=1", "bad_rows=1"), strict=True))


def test_declared_results_enter_the_check_history(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(table_checks, "new_work_dir", lambda *_: str(tmp_path / "wh"))
    found = table_checks.declared_check_suite(spark, sf001)
    history = gate.StoredHistory(spark, str(tmp_path / "wh")).check_history.collect()
    assert {(r.test_name, r.details) for r in history} == {
        (f"{r.check_type} {r.table_name} {r.column_names}", r.details) for r in found.collect()}
    assert len({r.run_id for r in history}) == 1 and len(history) == len(table_checks.TABLE_CHECKS)


def _at(day):
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def _requests(spark, rows):
    return spark.createDataFrame([(_at(day), "m", key, _at(expires), ticket, "r", by)
                                  for day, key, expires, ticket, by in rows], EXCEPTION_REQUESTS)


def test_interleaved_publishers_keep_all_requests(spark, tmp_path, monkeypatch):
    wh = str(tmp_path / "wh")
    current = spark.createDataFrame([("m", "old", _at(5), "T0", "r", _at(1)), ("m", "kept", _at(5), "T0", "r", _at(1))],
                                    RECON_EXCEPTIONS)
    first = _requests(spark, [(9, "old", 20, "T1", "ann"), (3, "new", 20, "T1", "ann")])
    second = _requests(spark, [(8, "old", 30, "T2", "bob"), (4, "new", 30, "T2", "bob"), (2, "own", 30, "T2", "bob")])
    looked = gate.newest_waivers

    def interrupted(*args):
        """The second publisher does all its work while the first one is about to write."""
        monkeypatch.setattr(gate, "newest_waivers", looked)
        before = looked(*args)
        gate.publish_waivers(spark, wh, current, second)
        return before

    monkeypatch.setattr(gate, "newest_waivers", interrupted)
    gate.publish_waivers(spark, wh, current, first)
    expected = {("old", "T1", 1, "ann"), ("kept", "T0", 1, None), ("new", "T2", 3, "bob"), ("own", "T2", 2, "bob")}

    def published():
        rows = gate.published_waivers(spark, wh).withColumn("day", F.dayofmonth("created_ts")).collect()
        assert len(rows) == 4
        return {(r.key, r.ticket_id, r.day, r.published_by) for r in rows}
    assert published() == expected
    gate.publish_waivers(spark, wh, gate.newest_waivers(spark, wh), second)       # again: changes nothing
    assert published() == expected
    assert "published_by" not in gate.newest_waivers(spark, wh).columns


def test_publishers_read_only_their_own_requests(spark, tmp_path, monkeypatch):
    """However many analysts publish, the whole waiver table is read the same number of times."""
    current = spark.createDataFrame([("m", "k0", _at(5), "T0", "r", _at(1))], RECON_EXCEPTIONS)
    current.write.parquet(str(tmp_path / "recon_exceptions.parquet"))
    _requests(spark, [(2, f"k{i}", 20, "T1", by) for i, by in enumerate(["ann", "", "bob", "cy"])]).write.parquet(
        str(tmp_path / "exception_requests.parquet"))
    reads, merged = [], gate.published_waivers
    monkeypatch.setattr(gate, "published_waivers", lambda *args: reads.append(args) or merged(*args))
    rows = gate.concurrent_waiver_publish(spark, str(tmp_path)).collect()
    assert {(r.key, r.published_by, r.created_ts.day) for r in rows} == {
        ("k0", "ann", 1), ("k1", "", 2), ("k2", "bob", 2), ("k3", "cy", 2)}
    assert len(reads) == 3


def test_invalid_waivers_are_reported_by_row(spark):
    rows = [("m", "twice", _at(5), "T", "r", _at(1)), ("m", "twice", _at(5), None, None, _at(1)),
            ("m", None, _at(5), "T", "r", _at(1)), ("m", "fine", _at(5), "T", "r", _at(1))]
    found = validate_waivers(spark.createDataFrame(rows, RECON_EXCEPTIONS)).collect()
    assert sorted((str(r.key), r.problem) for r in found) == [
        ("None", "null_value"), ("twice", "duplicate_key"), ("twice", "null_value")]


def test_a_renewed_waiver_keeps_its_creation_time(spark):
    current = spark.createDataFrame([("m", "k", _at(5), "T0", "r", _at(2))], RECON_EXCEPTIONS)
    rows = merge_contributions(contributions(current, _requests(spark, [(9, "k", 20, "T1", "ann"), (1, "k", 9, "T2", "bob")])))
    row, = rows.collect()
    assert (row.ticket_id, row.created_ts.day, row.expires_at.day, row.published_by) == ("T1", 2, 20, "ann")


def test_order_versions_need_one_distinct_count(spark):
    """Lines are not multiplied to count versions, and a missing status differs from any text; made-up lines."""
    rows = [("a", "c", "2026-01-01T00:00:00Z", "PAID", "1"), ("a", "c", "2026-01-01T01:00:00Z", None, "1"),
            ("b", "c", "2026-01-01T00:00:00Z", None, "1"), ("b", "c", "2026-01-01T01:00:00Z", None, "1"),
            ("d", "c", "2026-01-01T00:00:00Z", "paid", "1"), ("d", "c", "2026-01-01T01:00:00Z", "PAID", "1"),
            ("e", "c", "2026-01-01T00:00:00Z", "PAID", "1"), ("e", "c", "2026-01-01T01:00:00Z", "CANCELLED", "1"),
            ("f", "c", "2026-01-01T00:00:00Z", "PAID", "1")]
    lines = orders(spark, rows)
    found = profiling.order_versions(lines, staging.latest_order_versions(lines))
    assert {r.order_id: (r.lines, r.versions, r.status_changed) for r in found.collect()} == {
        "a": (2, 2, True), "b": (2, 2, False), "d": (2, 2, False), "e": (2, 2, True)}
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
