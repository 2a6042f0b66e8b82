"""Incomplete, damaged, unchanged and oddly quoted files in a landing folder."""

import struct

import pytest
from pyspark.sql import functions as F

from helpers import BROKEN_ORDERS, BROKEN_PAYMENTS, GOOD_ORDERS, GOOD_PAYMENTS, waivers
from trustgate.plans import gate
from trustgate.sources import delivery, landing
from trustgate.sources.landing import ORDER_COLUMNS, PAYMENT_COLUMNS


def _write(folder, name, header, rows):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(",".join(row) for row in [header, *rows]) + "\n", encoding="utf-8")


def _dataset(root, name, orders=GOOD_ORDERS, payments=GOOD_PAYMENTS):
    _write(root / name, "orders.csv", ORDER_COLUMNS, orders)
    _write(root / name, "payments.csv", PAYMENT_COLUMNS, payments)
    return root / name


def _run(spark, tmp_path, root, **options):
    job = gate.run_gate_from_landing(spark, str(tmp_path / "wh"), str(root), waivers(spark, []), **options)
    return {r.data_dir: (r.status, r.error_reason) for r in job.result().collect()}


def _verdicts(spark, tmp_path):
    rows = gate.latest_verdicts(spark, str(tmp_path / "wh")).collect()
    return {r.data_dir: (r.status, r.error_reason) for r in rows}


def test_missing_and_unreadable_files_fail_only_their_drop(spark, tmp_path):
    root = tmp_path / "sets"
    _dataset(root, "good")
    (_dataset(root, "no payments") / "payments.csv").unlink()
    (_dataset(root, "no orders", payments=[]) / "orders.csv").unlink()
    latin = _dataset(root, "latin") / "orders.csv"
    latin.write_bytes(latin.read_bytes() + b"\xff\n")
    torn = _dataset(root, "torn") / "payments.csv"   # its checksum file, made up here, doesn't fit
    (torn.parent / ".payments.csv.crc").write_bytes(b"crc\0" + struct.pack(">ii", 512, 1))
    expected = {"good": ("SUCCESS", None), "no payments": ("ERROR", "missing_file"),
                "no orders": ("ERROR", "missing_file"), "latin": ("ERROR", "unreadable_file"),
                "torn": ("ERROR", "unreadable_file")}
    assert _run(spark, tmp_path, root) == expected
    staged = gate.current_snapshot(spark, str(tmp_path / "wh"), gate.ORDERS_CLEAN)
    assert [r.data_dir for r in staged.select("data_dir").distinct().collect()] == ["good"]


def test_a_folder_without_files_is_an_error(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert _run(spark, tmp_path, tmp_path / "empty") == {"empty": ("ERROR", "missing_file")}


def test_only_changed_drops_run_again(spark, tmp_path):
    root, wh = tmp_path / "sets", str(tmp_path / "wh")
    _dataset(root, "same")
    _dataset(root, "corrected", BROKEN_ORDERS, BROKEN_PAYMENTS)
    _dataset(root, "still bad", payments=[*GOOD_PAYMENTS, GOOD_PAYMENTS[0]])
    quoted = [("O1", '"C\n1"', "2026-01-01T00:00:00Z", "PAID", "1"), ("O2", '"C\n2"', "2026-01-01T00:00:00Z", "PAID", "1")]
    _dataset(root, "quoted", quoted, [])
    (_dataset(root, "late") / "payments.csv").unlink()
    first = _run(spark, tmp_path, root, only_changed=True)
    assert {d: s for d, (s, _) in first.items()} == {"same": "SUCCESS", "corrected": "FAIL", "still bad": "ERROR",
                                                   "quoted": "FAIL", "late": "ERROR"}
    _dataset(root, "same", GOOD_ORDERS[::-1], GOOD_PAYMENTS[::-1])
    _dataset(root, "quoted", quoted[::-1], [])
    _dataset(root, "corrected")
    _dataset(root, "late")
    evidence = gate.committed_evidence(spark, wh, "checks").count()
    assert _run(spark, tmp_path, root, only_changed=True) == {"corrected": ("SUCCESS", None), "late": ("SUCCESS", None)}
    assert _verdicts(spark, tmp_path) == {
        "same": ("SUCCESS", None), "quoted": ("FAIL", None), "still bad": ("ERROR", "payment_key"),
        "corrected": ("SUCCESS", None), "late": ("SUCCESS", None)}
    assert gate.committed_evidence(spark, wh, "checks").count() == evidence + 8
    assert _run(spark, tmp_path, root, only_changed=True) == {}


def test_snapshots_of_drops_named_like_numbers(spark, tmp_path):
    root, wh = tmp_path / "sets", str(tmp_path / "wh")
    for number, name in enumerate(("007", "7", "1e3"), 1):
        _dataset(root, name, GOOD_ORDERS[:number], [])
    for _ in range(3):
        _run(spark, tmp_path, root)
    rows = gate.current_snapshot(spark, wh, gate.ORDERS_CLEAN).groupBy("data_dir").count().collect()
    assert {r.data_dir: r["count"] for r in rows} == {"007": 1, "7": 2, "1e3": 3}
    kept = list((tmp_path / "wh" / gate.ORDERS_CLEAN).glob("job_id=*/data_dir=*"))
    assert len(kept) == 3                                      # earlier snapshots are gone
    assert gate.committed_evidence(spark, wh, "checks").count() == 36   # and all evidence stays


@pytest.mark.parametrize("size,partitions", [(200, 1), (60_000, 4)])
def test_files_without_line_breaks_in_quotes_are_split(spark, tmp_path, size, partitions):
    rows = [(f"O{i}", '"C, ""x"""', "2026-01-01T00:00:00Z", "PAID", "") for i in range(size)]
    folder = _dataset(tmp_path / "sets", "d", rows, [("P1", '"O\n1"', "2026-01-01T00:00:00Z", "PAID", "1")])
    root = str(tmp_path / "sets")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        files = delivery.landed_files(spark, root)
        assert {(f.table, f.readable, f.splittable) for f in files} == {("orders", True, True), ("payments", True, False)}
        orders, payments, failed = delivery.read_delivery(spark, root, files, ["d"])
        assert orders.rdd.getNumPartitions() >= partitions and failed.count() == 0
        whole = landing.read_by_header(spark, root, "orders", {str(folder / "orders.csv"): ORDER_COLUMNS}, ORDER_COLUMNS)
        assert whole.rdd.getNumPartitions() == 1
        assert orders.select(ORDER_COLUMNS).exceptAll(whole.select(ORDER_COLUMNS)).count() == 0
        assert orders.count() == whole.count() == size
        assert payments.first().order_id == "O\n1"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_landed_lines_are_parsed_once(spark, tmp_path):
    _dataset(tmp_path / "sets", "good")
    job = gate.run_gate_from_landing(spark, str(tmp_path / "wh"), str(tmp_path / "sets"), waivers(spark, []))
    for lines in (job.batch.orders_raw, job.batch.payments_raw):
        assert lines.count() and all(name.endswith(".parquet") for name in lines.inputFiles())


def test_digests_add_up_whole_numbers(spark, tmp_path):
    """A file's hashes are summed without decimals and still give their exact sum."""
    lines = [f"O{i},C,2026-01-01T00:00:00Z,PAID,1" for i in range(50)] + [" \t", "\x00", " \u0085"]
    (tmp_path / "orders.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (_, _, _, records, count, total), = delivery._line_report(spark, [str(tmp_path / "orders.csv")]).values()
    hashes = spark.createDataFrame([(line,) for line in lines], "line string").select(F.xxhash64("line")).collect()
    assert (records, count, total) == (2, len(lines), sum(row[0] for row in hashes))
    high, _ = delivery._hash_sums(F.col("id"))
    assert dict(spark.range(3).agg(high.alias("high")).dtypes) == {"high": "bigint"}
