"""Waivers: known mismatches suppressed with a ticket until they expire.

A waiver never removes a mismatch; it flags it as suppressed so it stops
failing the verdict while staying in the evidence.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WAIVER_KEY = ["mismatch_type", "key"]
MICROS_PER_HOUR = 3_600_000_000


def instant(as_of: datetime | str) -> Column:
    """A fixed evaluation instant; one value serves a whole run."""
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("timestamp")


def one_per_key(waivers: DataFrame) -> DataFrame:
    """One waiver per (mismatch_type, key): the one expiring last.

    Guards the join below from multiplying mismatches when a key repeats.
    """
    best = F.max(F.struct("expires_at", "ticket_id", "reason", "created_ts")).alias("_w")
    return waivers.groupBy(*WAIVER_KEY).agg(best).select(*WAIVER_KEY, "_w.*")


def apply_waivers(mismatches: DataFrame, waivers: DataFrame, as_of: datetime | str) -> DataFrame:
    """Flag mismatches covered by a live waiver (expires_at strictly after as_of)."""
    live = one_per_key(waivers.where(F.col("expires_at") > instant(as_of)))
    j = mismatches.join(live.select(*WAIVER_KEY,
                                    F.col("ticket_id").alias("exception_ticket_id"),
                                    F.col("expires_at").alias("exception_expires_at")),
                        WAIVER_KEY, "left")
    return j.withColumn("suppressed", F.col("exception_ticket_id").isNotNull())


def contributions(current: DataFrame | None, requests: DataFrame) -> DataFrame:
    """What waivers in force and requests say about each waiver, for ``merge_contributions``.

    Waivers in force have no ``requested_at``, so any request outweighs them.
    """
    by = F.col("requested_by") if "requested_by" in requests.columns else F.lit(None).cast("string")
    last = F.max(F.struct("requested_at", "expires_at", "ticket_id", "reason", by.alias("published_by")))
    asked = requests.groupBy(*WAIVER_KEY).agg(last.alias("_last"), F.min("requested_at").alias("created_ts")) \
        .select(*WAIVER_KEY, "_last.*", "created_ts")
    if current is None:
        return asked
    return asked.unionByName(one_per_key(current).select(
        *WAIVER_KEY, F.lit(None).cast("timestamp").alias("requested_at"), "expires_at", "ticket_id", "reason",
        F.lit(None).cast("string").alias("published_by"), "created_ts"))


def merge_contributions(rows: DataFrame) -> DataFrame:
    """The waiver table that follows from contributions, plus ``published_by``.

    The last request (ties: greatest expiry, ticket, reason) gives expiry, ticket and reason. A waiver
    keeps its ``created_ts``; a new one takes its first request's time. The result is
    the same in whatever order and however often the contributions were made.
    """
    last = F.max(F.struct("requested_at", "expires_at", "ticket_id", "reason", "published_by"))
    in_force = F.when(F.col("requested_at").isNull(), F.col("created_ts"))
    merged = rows.groupBy(*WAIVER_KEY).agg(
        last.alias("_last"), F.coalesce(F.min(in_force), F.min("created_ts")).alias("created_ts"))
    return merged.select(*WAIVER_KEY, "_last.expires_at", "_last.ticket_id", "_last.reason", "created_ts",
                         "_last.published_by")


def upsert_waivers(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge waiver requests into the waiver table."""
    return merge_contributions(contributions(current, requests)).drop("published_by")


def validate_waivers(waivers: DataFrame) -> DataFrame:
    """Rows breaking the waiver table's key or not-null rules (empty when valid)."""
    repeated = (F.count(F.lit(1)) > 1).cast("int")
    gaps = F.count_if(F.greatest(*[F.col(c).isNull() for c in waivers.columns])).cast("int")
    found = waivers.groupBy(*WAIVER_KEY).agg(repeated.alias("_repeated"), gaps.alias("_gaps"))
    return found.select(*WAIVER_KEY, F.explode(F.concat(
        F.array_repeat(F.lit("duplicate_key"), F.col("_repeated")),
        F.array_repeat(F.lit("null_value"), F.col("_gaps")))).alias("problem"))


def stale_waivers(waivers: DataFrame, mismatches: DataFrame, as_of: datetime | str) -> DataFrame:
    """Waivers whose (mismatch_type, key) matches no current mismatch in any drop."""
    current = mismatches.select(*WAIVER_KEY).distinct()
    return (waivers.join(current, WAIVER_KEY, "left_anti")
            .select(*WAIVER_KEY, "ticket_id", "expires_at",
                    (F.col("expires_at") > instant(as_of)).alias("live")))


def coverage_by_ticket(waived: DataFrame) -> DataFrame:
    """Per ticket: suppressed mismatches, drops touched and their payment amount."""
    return (waived.where(F.col("suppressed"))
            .groupBy(F.col("exception_ticket_id").alias("ticket_id"))
            .agg(F.count(F.lit(1)).alias("suppressed_rows"),
                 F.count_distinct("data_dir").alias("drops"),
                 F.sum("amount").cast("decimal(28,6)").alias("amount")))


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_HOUR)) \
        .cast("bigint")


def expiring_soon(waivers: DataFrame, as_of: datetime | str, days: int = 14) -> DataFrame:
    """Live waivers expiring within ``days`` of as_of, with hours left."""
    t = instant(as_of)
    return (waivers.where((F.col("expires_at") > t) &
                          (F.col("expires_at") <= t + F.make_dt_interval(F.lit(days))))
            .select(*WAIVER_KEY, "ticket_id", "expires_at",
                    hours_between(F.col("expires_at"), t).alias("hours_left")))


def expired_waiver_mismatches(waived: DataFrame, waivers: DataFrame,
                              as_of: datetime | str) -> DataFrame:
    """Active mismatches whose waiver has expired (expires_at <= as_of)."""
    t = instant(as_of)
    expired = one_per_key(waivers.where(F.col("expires_at") <= t))
    return (waived.where(~F.col("suppressed"))
            .join(expired.select(*WAIVER_KEY, "ticket_id", "expires_at"), WAIVER_KEY)
            .select("data_dir", *WAIVER_KEY, "ticket_id", "expires_at",
                    hours_between(t, F.col("expires_at")).alias("expired_hours")))


def renewals_by_ticket(current: DataFrame, requests: DataFrame) -> DataFrame:
    """Per ticket: how often a request extended a waiver that the ticket held.

    Requests apply to each key in the order of ``upsert_waivers``; one extends the waiver
    if it expires later than the one in force just before.
    """
    steps = (one_per_key(current).select(*WAIVER_KEY, F.lit(None).cast("timestamp").alias("requested_at"),
                                         "expires_at", "ticket_id", "reason")
             .unionByName(requests.select(*WAIVER_KEY, "requested_at", "expires_at", "ticket_id", "reason")))
    order = Window.partitionBy(*WAIVER_KEY).orderBy(
        F.asc_nulls_first("requested_at"), "expires_at", "ticket_id", "reason")
    return (steps.select(F.lag("ticket_id").over(order).alias("ticket_id"),
                         (F.col("expires_at") > F.lag("expires_at").over(order)).alias("renewed"))
            .where("renewed").groupBy("ticket_id").agg(F.count("*").alias("renewals")))


def suppression_by_ticket(history: DataFrame, runs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per ticket: distinct mismatches kept suppressed, and for how many hours in all.

    ``history`` is the evidence of committed runs, ``runs`` their (run_id, data_dir, started).
    A suppression lasts until its waiver expires, the drop's next run starts, or ``as_of``.
    """
    starts = runs.select("data_dir", "started").distinct().withColumn(
        "next", F.lead("started").over(Window.partitionBy("data_dir").orderBy("started")))
    held = history.where("suppressed and exception_ticket_id is not null").join(
        runs.join(starts, ["data_dir", "started"]), "run_id")
    until = F.least("exception_expires_at", "next", instant(as_of))
    micros = F.greatest(F.lit(0), F.unix_micros(until) - F.unix_micros("started"))
    once = held.groupBy("run_id", *WAIVER_KEY, F.col("exception_ticket_id").alias("ticket_id")).agg(
        F.max(micros).alias("micros"))
    return once.groupBy("ticket_id").agg(
        F.count_distinct(*WAIVER_KEY).alias("suppressed_mismatches"),
        (F.sum("micros") / F.lit(float(MICROS_PER_HOUR))).alias("suppressed_hours"))
