"""The trust gate job: ingest, stage, check, reconcile, build the mart and audit.

One job runs every drop of its input at once; each drop gets its own run id.
Layout below the warehouse folder:

- ``raw/orders_raw``, ``raw/payments_raw``, ``staging/orders_clean``,
  ``staging/payments_clean``, ``marts/fact_revenue_daily``: snapshots
  partitioned by ``job_id`` and ``data_dir``. A job only adds its own; a drop's current
  snapshot is that of its newest committed run (``current_snapshot``), so a
  run that fails or stops leaves the earlier one current.
- ``quality/test_results``, ``quality/recon_summary``,
  ``quality/recon_row_mismatches``: evidence appended per run, partitioned by
  ``job_id`` and ``run_id``.
- ``audit/run_ledger``: append-only start and finish events. Start events are
  written before any work and finish events last, so a stopped job leaves
  its runs RUNNING and their evidence hidden from committed-run views.
  A finish event also keeps a digest of the drop's lines, so that a later job can
  leave out drops that did not change.
- ``quality/recon_exceptions/version=<n>``: what each publisher contributed to the waiver table.

Snapshots that a later committed run replaced are removed, if this process wrote them.
``superseded_snapshots`` lists those left by earlier processes.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustgate.functions import rules as R
from trustgate.operators import audit, constraints, waivers
from trustgate.operators.staging import within_drops
from trustgate.plans.batch import DEFAULT_TOLERANCE, REPORT_AS_OF, DropBatch
from trustgate.session import new_work_dir
from trustgate.sources import delivery, landing
from trustgate.sources.files import names_in, remove
from trustgate.sources.tables import RUN_LEDGER, SCHEMAS, Tables

LEDGER = "audit/run_ledger"
RAW_ORDERS, RAW_PAYMENTS = "raw/orders_raw", "raw/payments_raw"
ORDERS_CLEAN, PAYMENTS_CLEAN = "staging/orders_clean", "staging/payments_clean"
MART = "marts/fact_revenue_daily"
CHECKS, METRICS, MISMATCHES = ("quality/test_results", "quality/recon_summary",
                               "quality/recon_row_mismatches")
WAIVERS = "quality/recon_exceptions"

# Columns of the snapshot tables; read back as declared, so that a drop named 007 stays text.
_PARTITIONS = "data_dir string, job_id string"
SNAPSHOT_SCHEMAS = {
    RAW_ORDERS: "order_id string, customer_id string, order_ts timestamp, status string, amount string, "
                "ingested_at timestamp",
    RAW_PAYMENTS: "payment_id string, order_id string, paid_ts timestamp, status string, amount string, "
                  "ingested_at timestamp",
    ORDERS_CLEAN: "order_id string, customer_id string, order_ts timestamp, status string, "
                  "amount decimal(18,6), amount_text string, order_ts_text string",
    PAYMENTS_CLEAN: "payment_id string, order_id string, paid_ts timestamp, status string, "
                    "amount decimal(18,6), amount_text string, paid_ts_text string",
    MART: "day date, paid_amount decimal(28,6), paid_count bigint",
}
LEDGER_SCHEMA = T.StructType([*RUN_LEDGER.fields, T.StructField("input_digest", T.StringType())])
WAIVER_SCHEMA = T.StructType([*SCHEMAS["recon_exceptions"].fields,
                              T.StructField("requested_at", T.TimestampType()),
                              T.StructField("published_by", T.StringType())])
_written_jobs: set[str] = set()  # jobs whose snapshots this process wrote

EVIDENCE_SCHEMAS = {CHECKS: SCHEMAS["check_history"], METRICS: SCHEMAS["metric_history"],
                    MISMATCHES: SCHEMAS["mismatch_history"]}

GATE_COLUMNS = ["data_dir", "status", "tests_ok", "recon_ok", "mismatch_count",
                "suppressed_mismatch_count", "failing_metric_count", "error_reason"]


def _path(warehouse: str, table: str) -> str:
    return os.path.join(warehouse, table)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _ts(value: dt.datetime):
    return F.lit(value.isoformat()).cast("timestamp")


def _run_ids(drops: DataFrame, job_id: str) -> DataFrame:
    """A UUID-shaped run id per drop, derived from the job id and the drop."""
    return drops.select("data_dir", _run_id(F.lit(job_id)).alias("run_id"))


def _run_id(job_id: Column) -> Column:
    h = F.md5(F.concat(job_id, F.lit("/"), F.col("data_dir")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _ledger_events(runs: DataFrame, event: str, at: dt.datetime, git_sha: str | None,
                   outcome: DataFrame | None = None) -> DataFrame:
    """Ledger rows for ``runs``; ``outcome`` supplies finish fields per data_dir."""
    base = runs.select("run_id", F.lit(event).alias("event"), _ts(at).alias("event_ts"),
                       "data_dir", F.lit(git_sha).cast("string").alias("git_sha"))
    if outcome is None:
        rows = base.withColumn("status", F.lit("RUNNING"))
    else:
        rows = base.join(outcome, "data_dir")
    for field in LEDGER_SCHEMA.fields:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def _read(spark: SparkSession, warehouse: str, table: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(_path(warehouse, table))


def _read_evidence(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    schema = T.StructType([*EVIDENCE_SCHEMAS[table].fields, T.StructField("job_id", T.StringType())])
    return _read(spark, warehouse, table, schema)


def _write_snapshot(df: DataFrame, warehouse: str, table: str, job_id: str,
                    sort: list[str] | None = None) -> DataFrame:
    """Write a job's snapshot of its drops and return it; earlier jobs' stay as they are.

    Rows are gathered by drop before the write, large drops in several tasks, so the
    number of files follows the data. The snapshot is read back with the written
    schema, so a job without rows still reads an empty table with the right columns.
    """
    path = _path(warehouse, f"{table}/job_id={job_id}")
    df = (df.repartition("data_dir").sortWithinPartitions("data_dir", *sort) if sort
          else df.hint("rebalance", "data_dir"))
    _written_jobs.add(job_id)
    df.write.mode("error").partitionBy("data_dir").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _newest_runs(ledger: DataFrame, *statuses: str) -> DataFrame:
    """The run of each drop that finished last with one of ``statuses``: data_dir, run_id."""
    return (ledger.where((F.col("event") == "finish") & F.col("status").isin(*statuses)).groupBy("data_dir")
            .agg(F.max_by("run_id", F.struct("event_ts", "run_id")).alias("run_id")))


def current_snapshot(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Rows of a snapshot table as the newest committed run of each drop left them."""
    newest = _newest_runs(_read(spark, warehouse, LEDGER, RUN_LEDGER), *audit.COMMITTED)
    rows = _read(spark, warehouse, table, f"{SNAPSHOT_SCHEMAS[table]}, {_PARTITIONS}")
    return (rows.withColumn("run_id", _run_id(F.col("job_id")))
            .join(newest.select("run_id"), "run_id", "left_semi").drop("run_id", "job_id"))


def superseded_snapshots(spark: SparkSession, warehouse: str) -> DataFrame:
    """Snapshot folders that no reader needs: (path, job_id).

    Those are of finished runs that failed or that a later committed run of the same drop replaced.
    """
    found = []
    for table in SNAPSHOT_SCHEMAS:
        for job in names_in(spark, _path(warehouse, table)):
            folder = _path(warehouse, f"{table}/{job}")
            found += [(os.path.join(folder, name), job.removeprefix("job_id="), unquote(name.removeprefix("data_dir=")))
                      for name in names_in(spark, folder) if name.startswith("data_dir=")]
    ledger = _read(spark, warehouse, LEDGER, RUN_LEDGER)
    finished = ledger.where("event = 'finish'").select("run_id").distinct()
    newest = _newest_runs(ledger, *audit.COMMITTED).select("run_id")
    return (spark.createDataFrame(found, "path string, job_id string, data_dir string")
            .withColumn("run_id", _run_id(F.col("job_id")))
            .join(finished, "run_id", "left_semi").join(newest, "run_id", "left_anti").select("path", "job_id"))


def remove_superseded(spark: SparkSession, warehouse: str) -> None:
    """Remove the superseded snapshots that this process wrote itself."""
    if _written_jobs:
        mine = F.col("job_id").isin(*_written_jobs)
        for row in superseded_snapshots(spark, warehouse).where(mine).collect():
            remove(spark, row.path)


def latest_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The verdict of each drop's newest finished run, whichever job ran it."""
    ledger = _read(spark, warehouse, LEDGER, LEDGER_SCHEMA)
    newest = _newest_runs(ledger, *audit.COMMITTED, "ERROR").select("run_id")
    return ledger.where("event = 'finish'").join(newest, "run_id", "left_semi").select(
        *GATE_COLUMNS[:-1], F.col("error_message").alias("error_reason"), "run_id", "input_digest")


def _append_evidence(df: DataFrame, warehouse: str, table: str, job_id: str):
    # Rows are gathered by run, so that the number of files follows runs and data, not tasks.
    (df.withColumn("job_id", F.lit(job_id)).hint("rebalance", "run_id").write.mode("append")
       .partitionBy("job_id", "run_id").parquet(_path(warehouse, table)))


def _together(*writes):
    """Run independent write jobs concurrently; Spark schedules their tasks together."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]


class GateJob:
    """One execution of the gate over a batch of drops, writing below ``warehouse``."""

    def __init__(self, spark: SparkSession, warehouse: str, orders_raw: DataFrame,
                 payments_raw: DataFrame, waiver_table: DataFrame,
                 as_of: dt.datetime | None = None, tolerance: Decimal = DEFAULT_TOLERANCE,
                 git_sha: str | None = None, unreadable: DataFrame | None = None,
                 known_drops: DataFrame | None = None):
        """``as_of`` is the instant at which waivers must be live, by default the start of the job.
        ``unreadable`` lists drops already known to be unprocessable
        (data_dir, reason, bad_lines), such as files missing a required column;
        their reason takes precedence over the defects found in the lines.
        ``known_drops``, if given, lists all drops, also those without lines."""
        self.drops = known_drops
        self.unreadable = unreadable
        self.spark = spark
        self.warehouse = warehouse
        self.job_id = uuid.uuid4().hex
        self.git_sha = git_sha
        self.batch = DropBatch(orders_raw, payments_raw, waiver_table, as_of, tolerance,
                               known_drops)
        self.digests: DataFrame | None = None
        self.work = _path(warehouse, f"_work/{self.job_id}")

    def _materialise(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result and read it back, cutting its lineage."""
        path = os.path.join(self.work, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def start(self) -> DataFrame:
        """Record a RUNNING start event per drop before any work; return the run ids."""
        drops = self.batch.drops if self.drops is None else self.drops
        runs = self._materialise(_run_ids(drops, self.job_id), "runs")
        self.started = _now()
        self.run_ts = self.started
        _ledger_events(runs, "start", self.started, self.git_sha) \
            .write.mode("append").parquet(_path(self.warehouse, LEDGER))
        self.runs = runs
        return runs

    def run(self, load=None) -> DataFrame:
        """Run the gate. ``load(job)`` may supply the input once start events are recorded."""
        runs = self.start()
        try:
            if load:
                load(self)
            outcome = self._process()
        except Exception as exc:  # the run could not be processed: record ERROR
            message = f"{type(exc).__name__}: {exc}"
            outcome = runs.select("data_dir", F.lit("ERROR").alias("status"),
                                  F.lit(message).alias("error_message"))
            self._finish(outcome)
            raise
        self._finish(outcome)
        remove_superseded(self.spark, self.warehouse)
        return self.result()

    def _finish(self, outcome: DataFrame) -> None:
        if self.digests is not None:
            outcome = outcome.join(self.digests, "data_dir", "left")
        _ledger_events(self.runs, "finish", _now(), self.git_sha, outcome) \
            .write.mode("append").parquet(_path(self.warehouse, LEDGER))

    def _process(self) -> DataFrame:
        wh = self.warehouse
        # The dedup result feeds both the constraint check and staging: write it once,
        # while the defect counts that do not depend on it run alongside.
        src = self.batch
        kept, order_lines, pay_defects = _together(
            lambda: self._materialise(src.kept_orders, "kept_orders"),
            lambda: self._materialise(constraints.order_line_defects(src.orders_raw),
                                      "order_line_defects"),
            lambda: self._materialise(constraints.payment_defects(src.payments_raw),
                                      "payment_defects"))
        found = constraints.first_reason(constraints.combine_defects(
            order_lines, pay_defects, constraints.kept_order_defects(kept)))
        if self.batch.known_drops is not None:
            found = found.join(self.batch.known_drops.select("data_dir"), "data_dir", "full")
        if self.unreadable is not None:
            known = self.unreadable.select(
                "data_dir", F.col("reason").alias("_r"), F.col("bad_lines").alias("_n"))
            found = (found.join(known, "data_dir", "full")
                     .select("data_dir", F.coalesce("_r", "reason").alias("reason"),
                             F.when(F.col("_r").isNotNull(), F.col("_n"))
                              .otherwise(F.col("bad_lines")).alias("bad_lines")))
        status = self._materialise(found, "drop_status")
        b = src.with_kept_orders(kept, status)
        fatal = status.where(F.col("reason").isNotNull())
        ok = status.where(F.col("reason").isNull()).select("data_dir")

        # Raw and staging snapshots of processable drops only, written concurrently.
        raw_o = within_drops(b.orders_raw, ok) \
            .withColumn("order_ts", R.parse_instant("order_ts"))
        raw_p = within_drops(b.payments_raw, ok) \
            .withColumn("paid_ts", R.parse_instant("paid_ts"))
        staged_o = within_drops(b.orders, ok)
        staged_p = within_drops(b.payments, ok)
        _, _, orders, payments = _together(
            lambda: _write_snapshot(raw_o, wh, RAW_ORDERS, self.job_id),
            lambda: _write_snapshot(raw_p, wh, RAW_PAYMENTS, self.job_id),
            lambda: _write_snapshot(staged_o, wh, ORDERS_CLEAN, self.job_id),
            lambda: _write_snapshot(staged_p, wh, PAYMENTS_CLEAN, self.job_id))

        # Continue from the written snapshots of this job's drops.
        staged = b.with_staging(within_drops(orders, ok),
                                within_drops(payments, ok), status)
        stamp = self.runs.withColumn("run_ts", _ts(self.run_ts))

        def evidence(df: DataFrame) -> DataFrame:
            return df.join(stamp, "data_dir").drop("data_dir")
        _together(
            lambda: _append_evidence(evidence(staged.check_suite), wh, CHECKS, self.job_id),
            lambda: _append_evidence(evidence(staged.summary), wh, METRICS, self.job_id),
            lambda: _append_evidence(evidence(staged.waived.drop("amount")), wh, MISMATCHES, self.job_id),
            lambda: _write_snapshot(staged.revenue_mart, wh, MART, self.job_id, ["day"]))
        return self._outcome(ok, fatal)

    def _outcome(self, ok: DataFrame, fatal: DataFrame) -> DataFrame:
        """Verdict fields per drop, derived from the evidence as written."""
        mine = self.runs.select("run_id", "data_dir")
        checks = (self._evidence(CHECKS).groupBy("run_id")
                  .agg(F.count_if(~F.col("passed")).alias("_failed_checks")))
        mism = (self._evidence(MISMATCHES).groupBy("run_id")
                .agg(F.count_if(~F.col("suppressed")).alias("mismatch_count"),
                     F.count_if(F.col("suppressed")).alias("suppressed_mismatch_count")))
        metrics = (self._evidence(METRICS).groupBy("run_id")
                   .agg(F.count_if(~F.col("passed")).alias("failing_metric_count")))
        zero = F.lit(0).cast("bigint")
        j = (ok.join(mine, "data_dir").join(checks, "run_id", "left")
             .join(mism, "run_id", "left").join(metrics, "run_id", "left"))
        tests_ok = F.coalesce("_failed_checks", zero) == 0
        active = F.coalesce("mismatch_count", zero)
        failing = F.coalesce("failing_metric_count", zero)
        recon_ok = (active == 0) & (failing == 0)
        done = j.select("data_dir",
                        F.when(tests_ok & recon_ok, "SUCCESS").otherwise("FAIL").alias("status"),
                        tests_ok.alias("tests_ok"), recon_ok.alias("recon_ok"),
                        active.alias("mismatch_count"), failing.alias("failing_metric_count"),
                        F.coalesce("suppressed_mismatch_count", zero)
                        .alias("suppressed_mismatch_count"))
        errors = fatal.select("data_dir", F.lit("ERROR").alias("status"),
                              F.col("reason").alias("error_message"))
        return self._materialise(done.unionByName(errors, allowMissingColumns=True), "outcome")

    def _evidence(self, table: str) -> DataFrame:
        return (_read_evidence(self.spark, self.warehouse, table)
                .where(F.col("job_id") == self.job_id).drop("job_id"))

    def result(self) -> DataFrame:
        """This job's verdict rows, read back from the ledger's finish events."""
        finish = (_read(self.spark, self.warehouse, LEDGER, RUN_LEDGER)
                  .where(F.col("event") == "finish")
                  .join(self.runs.select("run_id"), "run_id", "left_semi"))
        return finish.select("data_dir", "status", "tests_ok", "recon_ok", "mismatch_count",
                             "suppressed_mismatch_count", "failing_metric_count",
                             F.col("error_message").alias("error_reason"))


class StoredHistory(Tables):
    """A warehouse's own ledger, evidence and newest waivers, for the history reports."""

    _STORED = {"run_ledger": LEDGER, "check_history": CHECKS, "metric_history": METRICS,
               "mismatch_history": MISMATCHES}

    def __getattr__(self, name: str) -> DataFrame:
        if name == "recon_exceptions":
            found = newest_waivers(self.spark, self.root)
        elif name in self._STORED and names_in(self.spark, _path(self.root, self._STORED[name])):
            found = _read(self.spark, self.root, self._STORED[name], SCHEMAS[name])
        elif name in SCHEMAS:
            found = None
        else:
            raise AttributeError(name)
        return self.spark.createDataFrame([], SCHEMAS[name]) if found is None else found


def published_waivers(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The waiver table that all publishers together made, with ``published_by``; None before the first."""
    root = _path(warehouse, WAIVERS)
    # What a publisher writes shows all at once, by its _SUCCESS file.
    versions = [path for name in names_in(spark, root)
                if "_SUCCESS" in names_in(spark, path := os.path.join(root, name))]
    if not versions:
        return None
    return waivers.merge_contributions(spark.read.schema(WAIVER_SCHEMA).parquet(*versions))


def newest_waivers(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The waiver table as published in a warehouse; None before the first time."""
    published = published_waivers(spark, warehouse)
    return None if published is None else published.drop("published_by")


def run_gate(spark: SparkSession, warehouse: str, tables: Tables,
             waiver_table: DataFrame | None = None, **kw) -> GateJob:
    """Run the gate on a folder's tables.

    Waivers come from ``waiver_table``, else from the newest version published in the
    warehouse, else from the tables.
    """
    if waiver_table is None:
        waiver_table = newest_waivers(spark, warehouse)
    job = GateJob(spark, warehouse, tables.orders_raw, tables.payments_raw,
                  tables.recon_exceptions if waiver_table is None else waiver_table, **kw)
    job.run()
    return job


def run_gate_from_landing(spark: SparkSession, warehouse: str, landing_root: str,
                          waiver_table: DataFrame, empty_field_is_null: bool = False,
                          only_changed: bool = False, **kw) -> GateJob:
    """Run the gate on the CSV drops or plain dataset folders below ``landing_root``.

    Columns are bound by header name. A drop ends as ERROR without staging, while the others go on, if it
    lacks one of its files ('missing_file'), has one that cannot be read or is not UTF-8
    ('unreadable_file'), or lacks a required column in a file with data lines ('missing_column').

    With ``only_changed``, drops whose lines are those of their last finished run (in any order) are
    left out: they keep its verdict, even ERROR. Run all drops after a change of waivers or tolerance.
    """
    names = landing.drop_names(spark, landing_root)
    files, digests = [], {}

    def look() -> None:
        files.extend(delivery.landed_files(spark, landing_root))
        digests.update(delivery.drop_digests(spark, landing_root, files))

    if only_changed:
        look()
        if names_in(spark, _path(warehouse, LEDGER)):
            known = {row.data_dir: row.input_digest for row in
                     latest_verdicts(spark, warehouse).select("data_dir", "input_digest").collect()}
            names = [n for n in names if digests.get(n) is None or digests[n] != known.get(n)]
    job = GateJob(spark, warehouse, None, None, waiver_table,
                  known_drops=spark.createDataFrame([(n,) for n in names], "data_dir string"), **kw)
    if not names and only_changed:
        job.runs = spark.createDataFrame([], "data_dir string, run_id string")
        return job

    def load(job: GateJob) -> None:
        if not files:
            look()
        chosen = set(names)
        orders, payments, job.unreadable = delivery.read_delivery(
            spark, landing_root, [f for f in files if f.data_dir in chosen], names, empty_field_is_null)
        # Many steps read these lines: parse the files once.
        job.batch.orders_raw, job.batch.payments_raw = _together(
            lambda: job._materialise(orders, "landed_orders"),
            lambda: job._materialise(payments, "landed_payments"))
        job.digests = spark.createDataFrame([(n, digests.get(n)) for n in names],
                                            "data_dir string, input_digest string")
    job.run(load)
    return job


def publish_waivers(spark: SparkSession, warehouse: str, current: DataFrame,
                    requests: DataFrame) -> DataFrame:
    """Add waiver requests to a warehouse's waiver table; return the table that follows.

    ``current`` is the table in force before the first publication. Any number of publishers may do this
    at the same time: each adds a version of its own, and readers merge all complete versions, in
    which the latest request decides. The outcome of ``current`` and ``requests`` is validated
    first (one row per key, no NULL); an invalid one raises and writes nothing.
    """
    _raise_if_invalid(waivers.upsert_waivers(current, requests))
    known = newest_waivers(spark, warehouse) is not None
    _add_waiver_version(warehouse, waivers.contributions(None if known else current, requests))
    return newest_waivers(spark, warehouse)


def publish_requests(warehouse: str, requests: DataFrame) -> None:
    """``publish_waivers`` where a waiver table is already published: it reads nothing but the requests."""
    _raise_if_invalid(waivers.merge_contributions(waivers.contributions(None, requests)).drop("published_by"))
    _add_waiver_version(warehouse, waivers.contributions(None, requests))


def _raise_if_invalid(outcome: DataFrame) -> None:
    problems = waivers.validate_waivers(outcome)
    count = problems.count()
    if count:
        raise ValueError(f"{count} rows would break the waiver table's key or not-null rules, "
                         f"such as {problems.first()}")


def _add_waiver_version(warehouse: str, rows: DataFrame) -> None:
    version = f"{_now().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    rows.select(WAIVER_SCHEMA.names).write.mode("error").parquet(_path(warehouse, f"{WAIVERS}/version={version}"))


# -- queries -------------------------------------------------------------------

def gate_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gate once per drop and return one verdict row per drop."""
    job = run_gate(spark, new_work_dir(spark, "gate"), Tables(spark, tables_dir), as_of=REPORT_AS_OF)
    return job.result()


def gate_rerun_with_waivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the waiver requests, publish the new waiver version, and re-run the gate."""
    t = Tables(spark, tables_dir)
    warehouse = new_work_dir(spark, "gate")
    new_waivers = publish_waivers(spark, warehouse, t.recon_exceptions, t.exception_requests)
    return run_gate(spark, warehouse, t, waiver_table=new_waivers, as_of=REPORT_AS_OF).result()


def waiver_cycle_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gate, publish the requested waivers, run it again, and report what they changed.

    Both runs add to one warehouse; the report reads only that warehouse's stored history.
    """
    t = Tables(spark, tables_dir)
    warehouse = new_work_dir(spark, "waiver-cycle")
    run_gate(spark, warehouse, t, as_of=REPORT_AS_OF)
    publish_waivers(spark, warehouse, t.recon_exceptions, t.exception_requests)
    run_gate(spark, warehouse, t, as_of=REPORT_AS_OF)
    stored = StoredHistory(spark, warehouse)
    return audit.waiver_outcome(stored.mismatch_history, stored.run_ledger)


def concurrent_waiver_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let every analyst publish their own waiver requests at the same time; return the merged table."""
    t = Tables(spark, tables_dir)
    warehouse = new_work_dir(spark, "waivers")
    publish_waivers(spark, warehouse, t.recon_exceptions, t.exception_requests.limit(0))
    # Files by analyst: each publisher reads only their own requests.
    folder = _path(warehouse, "_work/requests")
    analyst = F.md5(F.coalesce("requested_by", F.lit("")))
    (t.exception_requests.withColumn("analyst", analyst).hint("rebalance", "analyst")
     .write.partitionBy("analyst").parquet(folder))
    schema = T.StructType([*SCHEMAS["exception_requests"].fields, T.StructField("analyst", T.StringType())])
    requests = spark.read.schema(schema).parquet(folder)

    def publish(name: str | None) -> None:
        own = (F.col("analyst") == F.md5(F.lit(name or ""))) & F.col("requested_by").eqNullSafe(name)
        publish_requests(warehouse, requests.where(own).drop("analyst"))

    analysts = [row[0] for row in requests.select("requested_by").distinct().collect()]  # people, not data
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(publish, analysts))
    return published_waivers(spark, warehouse)


def staging_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staging snapshots of processable drops; report counts or the fatal reason."""
    t = Tables(spark, tables_dir)
    wh = new_work_dir(spark, "staging")
    b = DropBatch.from_tables(t)
    status = b.drop_status
    job_id = uuid.uuid4().hex
    ok = status.where(F.col("reason").isNull()).select("data_dir")
    o = (_write_snapshot(within_drops(b.stage_orders, ok), wh, ORDERS_CLEAN, job_id)
         .groupBy("data_dir").agg(F.count(F.lit(1)).alias("staged_orders")))
    p = (_write_snapshot(within_drops(b.stage_payments, ok), wh, PAYMENTS_CLEAN, job_id)
         .groupBy("data_dir").agg(F.count(F.lit(1)).alias("staged_payments")))
    zero = F.lit(0).cast("bigint")
    return (status.join(o, "data_dir", "left").join(p, "data_dir", "left")
            .select("data_dir", F.coalesce("staged_orders", zero).alias("staged_orders"),
                    F.coalesce("staged_payments", zero).alias("staged_payments"),
                    F.col("reason").isNull().alias("ok"), "reason"))


def revenue_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily revenue mart of processable drops, ordered by day; return it."""
    wh = new_work_dir(spark, "mart")
    b = DropBatch.from_tables(Tables(spark, tables_dir), as_of=REPORT_AS_OF)
    mart = _write_snapshot(b.revenue_mart, wh, MART, uuid.uuid4().hex, ["day"])
    return mart.select("data_dir", "day", "paid_amount", "paid_count")


def committed_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Runs of the warehouse's ledger that committed (SUCCESS or FAIL)."""
    return audit.committed_runs(_read(spark, warehouse, LEDGER, RUN_LEDGER))


def run_evidence(spark: SparkSession, warehouse: str, run_id: str) -> dict[str, DataFrame]:
    """One run's check results, metric rows and mismatches from a gate warehouse.

    Evidence is partitioned by run id, so each read touches only that run's files.
    """
    return {name: _read_evidence(spark, warehouse, table)
            .where(F.col("run_id") == F.lit(run_id)).drop("job_id")
            for name, table in (("checks", CHECKS), ("metrics", METRICS),
                                ("mismatches", MISMATCHES))}


def committed_evidence(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Evidence of committed runs only: runs that errored or never finished stay hidden."""
    path = {"checks": CHECKS, "metrics": METRICS, "mismatches": MISMATCHES}[table]
    ledger = _read(spark, warehouse, LEDGER, RUN_LEDGER)
    return audit.committed_only(_read_evidence(spark, warehouse, path).drop("job_id"), ledger)


# -- reports that also record their rows in the run-stamped history --------------

def _recorded(spark: SparkSession, tables_dir: str, name: str, table: str,
              rows_of, columns: list[str]) -> DataFrame:
    """Compute a per-drop result, append it to ``table`` stamped with one run id per
    drop and one run_ts, and return the rows as written (with their drop)."""
    b = DropBatch.from_tables(Tables(spark, tables_dir), as_of=REPORT_AS_OF)
    wh = new_work_dir(spark, name)
    job_id = uuid.uuid4().hex
    runs = _run_ids(b.drop_status, job_id)
    path = os.path.join(wh, "_work", "runs")
    runs.write.mode("overwrite").parquet(path)
    runs = spark.read.parquet(path)
    stamped = rows_of(b).join(runs.withColumn("run_ts", _ts(_now())), "data_dir") \
        .drop("data_dir")
    _append_evidence(stamped, wh, table, job_id)
    written = _read_evidence(spark, wh, table).join(runs, "run_id")
    return written.select("data_dir", *columns)


def record_checks(found: DataFrame, warehouse: str) -> DataFrame:
    """Append results of ``run_checks`` to a warehouse's check history as one run; return them."""
    spark, job_id = found.sparkSession, uuid.uuid4().hex
    path = _path(warehouse, f"_work/{job_id}/checks")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path).drop("test_name")
    name = F.concat_ws(" ", "check_type", "table_name", "column_names")
    _append_evidence(found.select(F.lit(str(uuid.UUID(job_id))).alias("run_id"), name.alias("test_name"), "passed",
                                  "details", _ts(_now()).alias("run_ts")), warehouse, CHECKS, job_id)
    return found


def recon_summary_recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metric comparison, appended to the metric history with run id and run_ts."""
    return _recorded(spark, tables_dir, "recon-summary", METRICS, lambda b: b.summary,
                     ["metric_date", "metric_name", "system_a_value", "system_b_value",
                      "delta", "delta_pct", "passed"])


def check_suite_recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four checks per drop, appended to the check history with run id and run_ts."""
    return _recorded(spark, tables_dir, "check-suite", CHECKS, lambda b: b.check_suite,
                     ["test_name", "passed", "details"])


def waiver_application_recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waived mismatches, appended to the mismatch history with run id and run_ts."""
    return _recorded(spark, tables_dir, "waivers-applied", MISMATCHES,
                     lambda b: b.waived.drop("amount"),
                     ["mismatch_type", "key", "details", "suppressed", "exception_ticket_id",
                      "exception_expires_at"])


def waiver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge waiver requests, validate the result and write it as a new waiver version."""
    t = Tables(spark, tables_dir)
    return publish_waivers(spark, new_work_dir(spark, "waivers"), t.recon_exceptions,
                           t.exception_requests)
