"""Audit trail: the run ledger, committed-run views and evidence history reports.

The ledger is an append-only log of start and finish events. A run is
committed once a SUCCESS or FAIL finish event exists; evidence written by
runs that errored or never finished stays hidden behind a semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMMITTED = ("SUCCESS", "FAIL")
FINISH_FIELDS = ["status", "tests_ok", "recon_ok", "mismatch_count", "failing_metric_count",
                 "suppressed_mismatch_count", "error_message"]
# Columns added to the mismatch history after it was first written, with defaults.
MISMATCH_DEFAULTS = {"suppressed": False}


def run_view(ledger: DataFrame) -> DataFrame:
    """Fold start and finish events into one audit row per run.

    Repeated events count once: the earliest start and the latest finish win.
    A run without a finish event is RUNNING with NULL outcome fields.
    """
    starts = (ledger.where(F.col("event") == "start").groupBy("run_id")
              .agg(F.min(F.struct("event_ts", "data_dir", "git_sha")).alias("_s")))
    finishes = (ledger.where(F.col("event") == "finish").groupBy("run_id")
                .agg(F.max(F.struct("event_ts", *FINISH_FIELDS, "data_dir", "git_sha"))
                     .alias("_f")))
    j = starts.join(finishes, "run_id", "full")
    return j.select(
        "run_id",
        F.coalesce("_s.data_dir", "_f.data_dir").alias("data_dir"),
        F.coalesce("_s.git_sha", "_f.git_sha").alias("git_sha"),
        F.col("_s.event_ts").alias("started_ts"),
        F.col("_f.event_ts").alias("finished_ts"),
        F.coalesce("_f.status", F.lit("RUNNING")).alias("status"),
        *[F.col(f"_f.{c}").alias(c) for c in FINISH_FIELDS[1:]])


def committed_runs(ledger: DataFrame) -> DataFrame:
    """Run ids with a SUCCESS or FAIL finish event, once each."""
    return (ledger.where((F.col("event") == "finish") & F.col("status").isin(*COMMITTED))
            .select("run_id").distinct())


def conform(history: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Read old evidence under the current schema: NULL added columns take defaults."""
    return history.fillna(defaults)


def committed_only(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Evidence rows of committed runs only (repeats kept)."""
    return history.join(committed_runs(ledger), "run_id", "left_semi")


def restart_recovery(ledger: DataFrame) -> DataFrame:
    """Per drop: the latest run and its state, the current committed run, rerun need."""
    runs = run_view(ledger)
    key = F.struct("started_ts", "run_id", "status")
    committed = F.when(F.col("status").isin(*COMMITTED), key)
    agg = runs.groupBy("data_dir").agg(F.max(key).alias("_latest"),
                                       F.max(committed).alias("_current"))
    return agg.select("data_dir",
                      F.col("_latest.run_id").alias("latest_run_id"),
                      F.col("_latest.status").alias("latest_state"),
                      F.col("_current.run_id").alias("current_run_id"),
                      F.col("_current.status").alias("current_status"),
                      F.col("_latest.status").isin("RUNNING", "ERROR").alias("needs_rerun"))


def evidence_consistency(runs: DataFrame, mismatches: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare each committed run's recorded counts with the evidence it wrote."""
    m = mismatches.groupBy("run_id").agg(
        F.count_if(~F.coalesce("suppressed", F.lit(False))).alias("evidence_active"),
        F.count_if(F.coalesce("suppressed", F.lit(False))).alias("evidence_suppressed"))
    k = metrics.groupBy("run_id").agg(F.count_if(~F.col("passed")).alias("evidence_failing"))
    zero = F.lit(0).cast("bigint")
    j = (runs.where(F.col("status").isin(*COMMITTED))
         .join(m, "run_id", "left").join(k, "run_id", "left"))
    ea, ef, es = (F.coalesce(c, zero) for c in ("evidence_active", "evidence_failing",
                                                "evidence_suppressed"))
    consistent = (F.coalesce(F.col("mismatch_count") == ea, F.lit(False))
                  & F.coalesce(F.col("failing_metric_count") == ef, F.lit(False))
                  & (F.col("suppressed_mismatch_count").isNull()
                     | (F.col("suppressed_mismatch_count") == es)))
    return j.select("run_id", F.col("mismatch_count").alias("ledger_active"),
                    ea.alias("evidence_active"),
                    F.col("failing_metric_count").alias("ledger_failing"),
                    ef.alias("evidence_failing"),
                    F.col("suppressed_mismatch_count").alias("ledger_suppressed"),
                    es.alias("evidence_suppressed"), consistent.alias("consistent"))


def metric_flips(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily metrics seen in several committed runs of a drop, and verdict changes."""
    j = metrics.join(runs.select("run_id", "data_dir"), "run_id")
    agg = (j.groupBy("data_dir", "metric_date", "metric_name")
           .agg(F.count_distinct("run_id").alias("runs"),
                F.count_distinct(F.when(F.col("passed"), F.col("run_id"))).alias("passed_runs"),
                F.count_distinct(F.when(~F.col("passed"), F.col("run_id"))).alias("_failed_runs"),
                F.max(F.struct("run_ts", "run_id", "passed")).alias("_last"))
           .where(F.col("runs") >= 2))
    return agg.select("data_dir", "metric_date", "metric_name", "runs", "passed_runs",
                      ((F.col("passed_runs") > 0) & (F.col("_failed_runs") > 0)).alias("flipped"),
                      F.col("_last.passed").alias("last_passed"))


def mismatch_changes(mismatches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare the mismatches of each drop's latest committed run with those of the run before.

    One row per drop, mismatch_type and key found in either run, with its state in both:
    'active', 'suppressed' or 'absent'. Of runs that started together the greater run_id
    is the later. Drops with fewer than two committed runs have no rows.
    """
    runs = (ledger.groupBy("run_id")
            .agg(F.min("event_ts").alias("started"), F.min("data_dir").alias("data_dir"))
            .join(committed_runs(ledger), "run_id"))
    newest = Window.partitionBy("data_dir").orderBy(F.desc_nulls_last("started"), F.desc("run_id"))
    pairs = (runs.withColumn("_age", F.row_number().over(newest)).where("_age <= 2")
             .groupBy("data_dir").agg(F.max_by("run_id", "_age").alias("previous_run_id"),
                                      F.min_by("run_id", "_age").alias("current_run_id"))
             .where("previous_run_id <> current_run_id"))
    sides = pairs.select("*", F.explode(F.array("previous_run_id", "current_run_id")).alias("run_id"))
    active = ~F.coalesce("suppressed", F.lit(False))

    def state(run: str):
        mine = F.col("run_id") == F.col(run)
        return (F.when(F.count_if(mine & active) > 0, "active")
                .when(F.count_if(mine) > 0, "suppressed").otherwise("absent"))
    return (mismatches.select("run_id", "mismatch_type", "key", "suppressed").join(sides, "run_id")
            .groupBy("data_dir", "mismatch_type", "key", "previous_run_id", "current_run_id")
            .agg(state("previous_run_id").alias("previous_state"),
                 state("current_run_id").alias("current_state")))


def waiver_outcome(mismatches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per drop: its first and last run's status, and what became of its mismatches between
    its last two runs. Counts are NULL where the last run ended as ERROR."""
    runs = run_view(ledger).groupBy("data_dir").agg(
        F.min_by("status", F.struct("started_ts", "run_id")).alias("first_status"),
        F.max_by("status", F.struct("started_ts", "run_id")).alias("last_status"))
    before, after = F.col("previous_state"), F.col("current_state")
    moves = {"newly_suppressed": ("active", "suppressed"), "reactivated": ("suppressed", "active"),
             "still_active": ("active", "active")}
    changes = mismatch_changes(mismatches, ledger).groupBy("data_dir").agg(
        *[F.count_if((before == a) & (after == b)).alias(name) for name, (a, b) in moves.items()])
    zero = F.lit(0).cast("bigint")
    return runs.join(changes, "data_dir", "left").select(
        "data_dir", "first_status", "last_status",
        *[F.when(F.col("last_status") != "ERROR", F.coalesce(name, zero)).alias(name) for name in moves])


def recurring_keys(mismatches: DataFrame, min_runs: int = 3) -> DataFrame:
    """Mismatch keys seen in at least ``min_runs`` distinct runs."""
    return (mismatches.groupBy("mismatch_type", "key")
            .agg(F.count_distinct("run_id").alias("runs"),
                 F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"),
                 F.bool_or("suppressed").alias("ever_suppressed"))
            .where(F.col("runs") >= min_runs))
