"""Per-drop gate queries over a folder of input tables.

Each function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
``<name>.parquet`` input tables, and returns a lazy DataFrame. They run the
standard gate configuration (as_of 2026-04-01T00:00:00Z, tolerance 0) on every
landing drop at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgate.operators import assignment, checks, constraints, profiling, reconcile, waivers
from trustgate.plans.batch import REPORT_AS_OF, DropBatch
from trustgate.sources.tables import Tables

SWEEP_TOLERANCES = ("0", "0.01", "0.05", "0.17")


def batch(spark: SparkSession, tables_dir: str) -> DropBatch:
    return DropBatch.from_tables(Tables(spark, tables_dir), as_of=REPORT_AS_OF)


# -- raw layer profiles --------------------------------------------------------

def drop_error_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops that cannot be processed, with the first fatal defect and its line count."""
    b = batch(spark, tables_dir)
    return constraints.drop_status(b.orders_raw, b.payments_raw, b.kept_orders).where("reason is not null")


def timestamp_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw timestamp texts that are not ISO 8601 instants, per drop and source."""
    t = Tables(spark, tables_dir)
    return profiling.timestamp_errors(t.orders_raw, t.payments_raw)


def amount_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed amount texts and whether one reaches staging (making the drop fatal)."""
    b = batch(spark, tables_dir)
    return profiling.amount_errors(b.orders_raw, b.payments_raw, b.kept_orders)


def blank_key_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines dropped because their key is NULL or ''."""
    b = batch(spark, tables_dir)
    return profiling.blank_keys(b.orders_raw, b.payments_raw, b.drops)


def status_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How raw status texts normalise and whether they are accepted."""
    t = Tables(spark, tables_dir)
    return profiling.status_mapping(t.orders_raw, t.payments_raw)


def payment_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment ids repeated within a drop (a staging primary-key violation)."""
    t = Tables(spark, tables_dir)
    lines = t.payments_raw.where(F.col("payment_id").isNotNull() & (F.col("payment_id") != ""))
    return constraints.key_violations(lines, ["data_dir", "payment_id"], profiling.PAYMENT_LINE)


def staged_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in columns staging declares not null, counted before enforcement."""
    b = batch(spark, tables_dir)
    return profiling.staged_null_counts(b.kept_orders, b.payments_raw, b.drops)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landed more than two days after their event time."""
    t = Tables(spark, tables_dir)
    return profiling.late_arrivals(t.orders_raw, t.payments_raw)


def order_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders landing in several versions within a drop, and status changes among them."""
    b = batch(spark, tables_dir)
    return profiling.order_versions(b.orders_raw, b.kept_orders)


def redelivered_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments landed in more than one drop."""
    return profiling.redelivered(Tables(spark, tables_dir).payments_raw)


# -- staging -------------------------------------------------------------------

def latest_order_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every order per drop, as raw text."""
    return batch(spark, tables_dir).kept_orders


def stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated orders of every processable drop."""
    return batch(spark, tables_dir).stage_orders


def stage_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments of every processable drop (no deduplication)."""
    return batch(spark, tables_dir).stage_payments


# -- checks ----------------------------------------------------------------------

def uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id uniqueness on staged orders and on raw order lines."""
    b = batch(spark, tables_dir)
    raw = b.orders_raw.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    staged = checks.uniqueness(b.orders, b.ok_drops, "order_id").withColumn(
        "input", F.lit("staged"))
    raw_c = checks.uniqueness(raw, b.ok_drops, "order_id").withColumn("input", F.lit("raw"))
    cols = ["data_dir", "input", "total", "distinct_ids", "passed", "details"]
    return staged.select(cols).unionByName(raw_c.select(cols))


def accepted_status_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged statuses outside the accepted set of each table."""
    b = batch(spark, tables_dir)
    return checks.accepted_status_checks(b.orders, b.payments, b.ok_drops)


def blank_order_ref_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payments that name no order."""
    b = batch(spark, tables_dir)
    return checks.blank_order_ref_check(b.payments, b.ok_drops)


def quality_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four data checks for every processable drop."""
    return batch(spark, tables_dir).check_suite


# -- reconciliation ----------------------------------------------------------------

def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PAID payments whose order is not staged in the same drop."""
    return batch(spark, tables_dir).orphans.select(
        "data_dir", "payment_id", "order_id", "paid_ts", "amount")


def orphan_cause_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each orphan payment found no order, with the order it probably meant."""
    b = batch(spark, tables_dir)
    return reconcile.orphan_causes(b.orphans, b.orders)


def orphan_payment_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unpaid order that each orphan payment most likely settles."""
    b = batch(spark, tables_dir)
    return assignment.assign_payments(b.orphans, reconcile.unpaid_orders(b.orders, b.payments))


def revenue_restatement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's paid revenue was restated as later drops arrived."""
    return reconcile.revenue_restatements(batch(spark, tables_dir).stage_payments)


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PAID orders that no PAID payment of the same drop refers to."""
    b = batch(spark, tables_dir)
    return reconcile.unpaid_orders(b.orders, b.payments).select(
        "data_dir", "order_id", "customer_id", "order_ts", "amount")


def mismatch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan payments as typed row-mismatch records."""
    return batch(spark, tables_dir).mismatches.drop("amount")


def waiver_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatches flagged as suppressed where a live waiver covers them."""
    return batch(spark, tables_dir).waived.select(
        "data_dir", "mismatch_type", "key", "details", "suppressed",
        "exception_ticket_id", "exception_expires_at")


def daily_paid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid totals per UTC day on both sides, in long form."""
    b = batch(spark, tables_dir)
    return reconcile.daily_paid_totals(b.payments, b.orders)


def daily_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' daily totals aligned on the union of their days."""
    return batch(spark, tables_dir).aligned


def recon_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily amount and count comparison, two metric rows per day."""
    return batch(spark, tables_dir).summary


def tolerance_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing amount days per drop at several tolerances."""
    b = batch(spark, tables_dir)
    return reconcile.tolerance_sweep(b.aligned, b.ok_drops, SWEEP_TOLERANCES)


def zero_baseline_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where orders total zero but payments do not (the amount metric passes them)."""
    a = batch(spark, tables_dir).aligned
    return (a.where((F.col("b_amount") == 0) & (F.col("a_amount") != 0))
            .select("data_dir", "day", "a_amount", "a_count", "b_count",
                    (F.col("a_count") == F.col("b_count")).alias("count_passed")))


def mismatch_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and suppressed mismatches per drop."""
    return batch(spark, tables_dir).mismatch_tally


def failing_metric_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing metric rows per drop."""
    return batch(spark, tables_dir).failing_tally


def recon_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether reconciliation passes per drop."""
    return batch(spark, tables_dir).recon_verdict


def run_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SUCCESS or FAIL per processable drop from checks and reconciliation."""
    return batch(spark, tables_dir).run_verdict.select("data_dir", "tests_ok", "recon_ok",
                                                       "status")


def drift_root_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing daily amounts split into orphan, not-paid-order and other drift."""
    b = batch(spark, tables_dir)
    return reconcile.drift_root_cause(b.summary, b.payments, b.orders)


def order_payment_match_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paid order id and paid payment reference classified by how they match."""
    b = batch(spark, tables_dir)
    return reconcile.order_payment_match_detail(b.orders, b.payments)


def customer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid amounts reconciled per customer."""
    b = batch(spark, tables_dir)
    return reconcile.customer_reconciliation(b.orders, b.payments)


def local_day_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid rows whose UTC day differs from the local day the source wrote."""
    b = batch(spark, tables_dir)
    return profiling.local_day_shift(b.orders, b.payments, b.ok_drops)


def revenue_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily paid revenue per processable drop."""
    return batch(spark, tables_dir).revenue_mart


# -- waivers -------------------------------------------------------------------------

def stale_waivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waivers that match no current mismatch in any drop."""
    b = batch(spark, tables_dir)
    return waivers.stale_waivers(b.waiver_table, b.mismatches, b.as_of)


def waiver_coverage_by_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppressed mismatches, drops and amounts per waiver ticket."""
    return waivers.coverage_by_ticket(batch(spark, tables_dir).waived)


def waiver_expiry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live waivers expiring within fourteen days."""
    b = batch(spark, tables_dir)
    return waivers.expiring_soon(b.waiver_table, b.as_of, 14)


def expired_waiver_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active mismatches whose waiver has expired."""
    b = batch(spark, tables_dir)
    return waivers.expired_waiver_mismatches(b.waived, b.waiver_table, b.as_of)


def waiver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The waiver table after merging the submitted requests."""
    t = Tables(spark, tables_dir)
    return waivers.upsert_waivers(t.recon_exceptions, t.exception_requests)


def active_mismatch_sample(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` active mismatches of each drop by type, then key."""
    from trustgate.operators.ordering import top_n_per_group
    active = batch(spark, tables_dir).waived.where(~F.col("suppressed"))
    top = top_n_per_group(active, ["data_dir"], [F.col("mismatch_type"), F.col("key")], n)
    return top.select("data_dir", F.col("position").cast("int").alias("position"),
                      "mismatch_type", "key", "details")


def failing_metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable line per failing metric, numbered per drop by day then metric."""
    from trustgate.operators.reports import failing_metric_lines
    return failing_metric_lines(batch(spark, tables_dir).summary)


def refund_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders refunded for more than was paid, across all drops."""
    return reconcile.excess_refunds(batch(spark, tables_dir).stage_payments)
