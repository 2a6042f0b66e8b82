"""A batch of landing drops and every dataset the gate derives from it.

``DropBatch`` wires the operators together lazily: each property is a
DataFrame plan built on first use, so a report that needs only staging never
plans the reconciliation. All drops of the batch are processed together,
each keyed by its ``data_dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.operators import checks, constraints, reconcile, staging, waivers
from trustgate.session import checkpointed, new_work_dir
from trustgate.sources.tables import Tables

# Reports over stored tables judge waivers at the end of the period that the tables cover.
REPORT_AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)
DEFAULT_TOLERANCE = Decimal("0")


class DropBatch:
    """Derived datasets of a set of drops given their raw order and payment lines."""

    def __init__(self, orders_raw: DataFrame, payments_raw: DataFrame,
                 waiver_table: DataFrame | None = None,
                 as_of: datetime | None = None, tolerance: Decimal = DEFAULT_TOLERANCE,
                 known_drops: DataFrame | None = None):
        """``as_of`` is the instant at which waivers must be live, by default now.
        ``known_drops`` lists drops that exist even without lines (header-only files)."""
        self.known_drops = known_drops
        self.orders_raw = orders_raw
        self.payments_raw = payments_raw
        self.waiver_table = waiver_table
        self.as_of = as_of or datetime.now(timezone.utc)
        self.tolerance = tolerance

    @classmethod
    def from_tables(cls, tables: Tables, with_waivers: bool = True, **kw) -> "DropBatch":
        return cls(tables.orders_raw, tables.payments_raw,
                   tables.recon_exceptions if with_waivers else None, **kw)

    def with_staging(self, orders: DataFrame, payments: DataFrame,
                     drop_status: DataFrame) -> "DropBatch":
        """A copy of this batch that continues from already staged tables."""
        other = DropBatch(self.orders_raw, self.payments_raw, self.waiver_table, self.as_of,
                          self.tolerance, self.known_drops)
        other.__dict__.update(orders=orders, payments=payments, drop_status=drop_status)
        return other

    def with_kept_orders(self, kept_orders: DataFrame,
                         drop_status: DataFrame | None = None) -> "DropBatch":
        """A copy of this batch whose kept versions (and drop status) are already computed."""
        other = DropBatch(self.orders_raw, self.payments_raw, self.waiver_table, self.as_of,
                          self.tolerance, self.known_drops)
        other.__dict__.update(kept_orders=kept_orders, shared_orders=kept_orders)
        if drop_status is not None:
            other.__dict__.update(drop_status=drop_status)
        return other

    # -- drops and their fatal defects -------------------------------------
    @cached_property
    def drops(self) -> DataFrame:
        drops = constraints.all_drops(self.orders_raw, self.payments_raw)
        if self.known_drops is not None:
            drops = drops.union(self.known_drops.select("data_dir")).distinct()
        return drops

    @cached_property
    def kept_orders(self) -> DataFrame:
        """Latest raw version of each order per drop (raw text columns).

        A plan, for results that read it once; it reads only the columns and rows they need.
        """
        return staging.latest_order_versions(self.orders_raw)

    @cached_property
    def shared_orders(self) -> DataFrame:
        """``kept_orders``, written once as Parquet with the columns that staging needs.

        Both the constraint check and staging consume it, and Spark does not share the
        dedup shuffle between two consumers. Each batch writes its own, so new input is always seen.
        """
        spark = self.orders_raw.sparkSession
        path = new_work_dir(spark, "kept-orders")
        kept = self.kept_orders.drop("ingested_at")
        kept.write.parquet(path)
        return spark.read.schema(kept.schema).parquet(path)

    @cached_property
    def drop_status(self) -> DataFrame:
        """One row per drop with its fatal reason; tiny, written once for its many consumers."""
        status = constraints.drop_status(self.orders_raw, self.payments_raw, self.shared_orders)
        if self.known_drops is not None:
            status = status.join(self.known_drops.select("data_dir"), "data_dir", "full")
        return checkpointed(status)

    @cached_property
    def fatal(self) -> DataFrame:
        return self.drop_status.where(F.col("reason").isNotNull())

    @cached_property
    def ok_drops(self) -> DataFrame:
        return self.drop_status.where(F.col("reason").isNull()).select("data_dir")

    # -- staging -------------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        """Staged orders of processable drops, plus the raw amount text."""
        return staging.type_orders(staging.without_drops(self.shared_orders, self.fatal))

    @cached_property
    def payments(self) -> DataFrame:
        """Staged payments of processable drops, plus the raw amount text."""
        return staging.type_payments(staging.without_drops(self.payments_raw, self.fatal))

    @property
    def stage_orders(self) -> DataFrame:
        return self.orders.select(*staging.STAGED_ORDER_COLUMNS)

    @property
    def stage_payments(self) -> DataFrame:
        return self.payments.select(*staging.STAGED_PAYMENT_COLUMNS)

    # -- checks --------------------------------------------------------------
    @cached_property
    def check_suite(self) -> DataFrame:
        """Four check rows per drop; failures included."""
        return checks.quality_check_suite(self.orders, self.payments, self.ok_drops)

    # -- reconciliation ------------------------------------------------------
    @cached_property
    def orphans(self) -> DataFrame:
        return reconcile.orphan_payments(self.payments, self.orders)

    @cached_property
    def mismatches(self) -> DataFrame:
        return reconcile.mismatch_records(self.orphans)

    @cached_property
    def waived(self) -> DataFrame:
        if self.waiver_table is None:
            raise ValueError("this batch has no waiver table")
        return waivers.apply_waivers(self.mismatches, self.waiver_table, self.as_of)

    @cached_property
    def side_a(self) -> DataFrame:
        return reconcile.daily_totals(self.payments, "paid_ts")

    @cached_property
    def side_b(self) -> DataFrame:
        return reconcile.daily_totals(self.orders, "order_ts")

    @cached_property
    def aligned(self) -> DataFrame:
        return reconcile.align_daily(self.side_a, self.side_b)

    @cached_property
    def summary(self) -> DataFrame:
        return reconcile.compare_daily(self.aligned, self.tolerance)

    @cached_property
    def mismatch_tally(self) -> DataFrame:
        """One row per drop; written once, as verdicts read it more than once."""
        return checkpointed(reconcile.mismatch_tally(self.waived, self.ok_drops))

    @cached_property
    def failing_tally(self) -> DataFrame:
        """One row per drop; written once, as verdicts read it more than once."""
        return checkpointed(reconcile.failing_metric_tally(self.summary, self.ok_drops))

    @cached_property
    def recon_verdict(self) -> DataFrame:
        return reconcile.recon_verdict(self.mismatch_tally, self.failing_tally)

    @cached_property
    def run_verdict(self) -> DataFrame:
        """tests_ok, recon_ok, status and the three counts per processable drop."""
        t = checks.tests_ok(self.check_suite, self.ok_drops)
        r = self.recon_verdict.join(
            self.mismatch_tally.select("data_dir", F.col("suppressed")), "data_dir")
        j = t.join(r, "data_dir")
        return j.select(
            "data_dir", "tests_ok", "recon_ok",
            F.when(F.col("tests_ok") & F.col("recon_ok"), F.lit("SUCCESS"))
             .otherwise(F.lit("FAIL")).alias("status"),
            F.col("active").alias("mismatch_count"),
            F.col("suppressed").alias("suppressed_mismatch_count"),
            F.col("failing").alias("failing_metric_count"))

    @cached_property
    def gate_result(self) -> DataFrame:
        """One verdict row per drop: SUCCESS / FAIL, or ERROR with its reason."""
        v = self.run_verdict
        fatal = self.fatal.select(
            "data_dir", F.lit("ERROR").alias("status"),
            F.lit(None).cast("boolean").alias("tests_ok"),
            F.lit(None).cast("boolean").alias("recon_ok"),
            F.lit(None).cast("bigint").alias("mismatch_count"),
            F.lit(None).cast("bigint").alias("suppressed_mismatch_count"),
            F.lit(None).cast("bigint").alias("failing_metric_count"),
            F.col("reason").alias("error_reason"))
        ok = v.select("data_dir", "status", "tests_ok", "recon_ok", "mismatch_count",
                      "suppressed_mismatch_count", "failing_metric_count",
                      F.lit(None).cast("string").alias("error_reason"))
        return ok.unionByName(fatal)

    @cached_property
    def revenue_mart(self) -> DataFrame:
        """Daily paid revenue from staged payments; orphans count, waived or not."""
        return self.side_a
