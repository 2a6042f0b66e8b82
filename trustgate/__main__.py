"""Command line: run the trust gate over a folder of input tables.

    python -m trustgate gate --tables DIR [--warehouse DIR] [--as-of ISO] [--tolerance X]
    python -m trustgate gate --landing DIR --tables DIR ...   (CSV drops; waivers from DIR)
    python -m trustgate report NAME (--tables DIR | --warehouse DIR) [--limit N]
    python -m trustgate waive --tables DIR --warehouse DIR

``gate`` prints one verdict line per drop and exits 0 when every drop
succeeded, 1 when any failed its checks or reconciliation, and 2 when any
could not be processed. ``report`` shows the first rows of a named query; with
``--warehouse`` history reports read what earlier gate runs stored there. ``waive``
publishes the waivers that the tables request; later runs in that warehouse use them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from decimal import Decimal

from trustgate.plans import drop_insights, drop_reports, gate, history_reports, model_reports
from trustgate.session import build_session, new_work_dir
from trustgate.sources.tables import Tables

REPORT_MODULES = (drop_reports, drop_insights, history_reports, model_reports)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trustgate")
    sub = parser.add_subparsers(dest="command", required=True)
    g = sub.add_parser("gate", help="run the gate once per landing drop")
    g.add_argument("--tables", required=True)
    g.add_argument("--landing", help="folder of CSV drops or of plain datasets")
    g.add_argument("--only-changed", action="store_true",
                   help="with --landing: leave out drops whose lines did not change since their last run")
    g.add_argument("--warehouse")
    g.add_argument("--as-of", help="instant at which waivers must be live (default: now)")
    g.add_argument("--tolerance", default="0")
    g.add_argument("--git-sha")
    g.add_argument("--master")
    r = sub.add_parser("report", help="show a report")
    r.add_argument("name")
    source = r.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--warehouse")
    r.add_argument("--limit", type=int, default=20)
    r.add_argument("--master")
    w = sub.add_parser("waive", help="publish requested waivers")
    w.add_argument("--tables", required=True)
    w.add_argument("--warehouse", required=True)
    w.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session("trustgate", master=args.master)
    if args.command == "report":
        source = args.tables or gate.StoredHistory(spark, args.warehouse)
        _report(args.name)(spark, source).show(args.limit, truncate=False)
        return 0
    tables = Tables(spark, args.tables)
    warehouse = args.warehouse or new_work_dir(spark, "gate")
    waivers = gate.newest_waivers(spark, warehouse)
    if waivers is None:
        waivers = tables.recon_exceptions
    if args.command == "waive":
        gate.publish_waivers(spark, warehouse, waivers, tables.exception_requests)
        return 0
    as_of = (dt.datetime.fromisoformat(args.as_of) if args.as_of
             else dt.datetime.now(dt.timezone.utc))
    options = dict(as_of=as_of,
                   tolerance=Decimal(args.tolerance), git_sha=args.git_sha)
    if args.landing:
        job = gate.run_gate_from_landing(spark, warehouse, args.landing, waivers,
                                         only_changed=args.only_changed, **options)
    else:
        job = gate.run_gate(spark, warehouse, tables, waivers, **options)
    # One verdict row per drop: bounded by the number of drops, not by the data.
    verdicts = job.result().orderBy("data_dir").collect()
    print(f"{'drop':<32} {'verdict':<8} {'active':>8} {'waived':>8} {'metrics':>8}  reason")
    for v in verdicts:
        counts = (v.mismatch_count, v.suppressed_mismatch_count, v.failing_metric_count)
        print(f"{v.data_dir:<32} {v.status:<8} " + " ".join(f"{'-' if n is None else n:>8}" for n in counts)
              + f"  {v.error_reason or ''}")
    print(f"written to {warehouse}")
    statuses = {v.status for v in verdicts}
    return 2 if "ERROR" in statuses else 1 if "FAIL" in statuses else 0


if __name__ == "__main__":
    sys.exit(main())
