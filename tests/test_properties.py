"""Properties of staging and reconciliation that hold for any input."""


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import batch, orders
from trustgate.functions.rules import parse_instant
from trustgate.operators.ordering import global_position, top_n_per_group
from trustgate.operators.staging import latest_order_versions

ids = st.sampled_from(["O1", "O2", "O3", "o1", "O1 ", "   "])
stamps = st.one_of(st.none(), st.sampled_from(
    ["2025-12-28T10:00:00Z", "2025-12-28T17:00:00+07:00", "2025-12-28T11:00:00Z"]))
statuses = st.one_of(st.none(), st.sampled_from(["PAID", "paid", "CANCELLED", ""]))
amounts = st.one_of(st.none(), st.sampled_from(["", "1", "1.0", "2"]))
lines = st.lists(st.tuples(ids, st.sampled_from(["C1", "C2", None]), stamps, statuses, amounts),
                 max_size=12)


@settings(max_examples=15, deadline=None)
@given(lines)
def test_dedup_is_idempotent_and_partition_independent(spark, rows):
    raw = orders(spark, rows)
    kept = sorted(map(tuple, latest_order_versions(raw).collect()), key=repr)
    shuffled = sorted(map(tuple, latest_order_versions(raw.repartition(5)).collect()), key=repr)
    assert kept == shuffled
    again = latest_order_versions(latest_order_versions(raw))
    assert sorted(map(tuple, again.collect()), key=repr) == kept
    assert len(kept) == len({(r[0], r[1]) for r in kept})


def test_table_reconciles_with_itself(spark):
    rows = [(f"O{i}", "C1", f"2025-12-{10 + i % 5}T10:00:00Z", "PAID", str(i)) for i in range(20)]
    pays = [(f"P{i}", o, ts, s, a) for i, (o, _, ts, s, a) in enumerate(rows)]
    b = batch(spark, rows, pays)
    assert b.summary.where("not passed").count() == 0
    assert b.orphans.count() == 0


def test_raising_tolerance_never_adds_failures(spark, sf001):
    from trustgate.plans.drop_reports import tolerance_sweep
    rows = tolerance_sweep(spark, sf001).collect()
    by_drop = {}
    for r in rows:
        by_drop.setdefault(r.data_dir, []).append((r.tolerance, r.failing_amount_days))
    for sweep in by_drop.values():
        counts = [c for _, c in sorted(sweep)]
        assert counts == sorted(counts, reverse=True)


def test_active_plus_suppressed_equals_orphans(spark, sf001):
    from trustgate.plans.drop_reports import batch as drops
    b = drops(spark, sf001)
    tally = b.mismatch_tally.select(F.sum(F.col("active") + F.col("suppressed"))).collect()[0][0]
    assert tally == b.orphans.count()


def test_global_position_matches_sorted_order(spark):
    data = [(i % 7, f"k{(i * 37) % 101:03d}", i) for i in range(500)]
    df = spark.createDataFrame(data, "a int, b string, c int")
    got = global_position(df, [F.col("a").desc(), F.col("b"), F.col("c")], partitions=6) \
        .orderBy("position").collect()
    want = sorted(data, key=lambda r: (-r[0], r[1], r[2]))
    assert [r.position for r in got] == list(range(1, 501))
    assert [(r.a, r.b, r.c) for r in got] == want


def test_top_n_per_group_keeps_first_n(spark):
    df = spark.createDataFrame([("d1", f"k{i:02d}") for i in range(30)] + [("d2", "k1")],
                               "data_dir string, key string")
    top = top_n_per_group(df, ["data_dir"], [F.col("key")], 20).collect()
    d1 = sorted((r.position, r.key) for r in top if r.data_dir == "d1")
    assert d1 == [(i + 1, f"k{i:02d}") for i in range(20)]
    assert [(r.position, r.key) for r in top if r.data_dir == "d2"] == [(1, "k1")]


def test_global_position_spreads_identical_rows(spark):
    rows = [(1, "same")] * 3000 + [(0, "first"), (2, "last")]
    df = spark.createDataFrame(rows, "a int, b string")
    out = global_position(df, [F.col("a"), F.col("b")], partitions=6)
    sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 3000          # the copies are split up
    got = sorted((r.position, r.a) for r in out.collect())
    assert [p for p, _ in got] == list(range(1, 3003))
    assert got[0][1] == 0 and got[-1][1] == 2


def test_instants_need_the_exact_shape_and_a_possible_time(spark):
    good = {"2024-02-29T23:59:59.1234567+07:00": "2024-02-29 16:59:59.123456", "0001-01-01T00:00:00Z": "0001-01-01 00:00:00",
            "2026-01-01T00:00:00-18:00": "2026-01-01 18:00:00"}
    bad = ["2023-02-29T00:00:00Z", "2026-01-01T24:00:00Z", "2026-01-01T00:00:60Z", "2026-01-01T00:00:00+18:01", "",
           "2026-01-01T00:00:00", "2026-01-01T00:00:00Z\n", " 2026-01-01T00:00:00Z", "2026-01-01", "2026-01-01 00:00:00Z"]
    rows = spark.createDataFrame([(text,) for text in [*good, *bad]], "t string")
    found = {r.t: r.at for r in rows.select("t", parse_instant("t").cast("string").alias("at")).collect()}
    assert found == good | dict.fromkeys(bad)
