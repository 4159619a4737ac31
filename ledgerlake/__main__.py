"""Command-line runs: ``python -m ledgerlake COMMAND --source DIR --lake DIR``.

Whole runs:

* ``refresh``  the gated run from delivered feeds to marts; exits with status 1 when the
  quality gate fails (after writing the audit record and the Bronze tables)
* ``batch``    Bronze, Silver and Gold without a gate

Single stages, for schedulers that start each as a task of its own:

* ``bronze``, ``silver``, ``gold``, ``reporting``  build one layer from the one before
* ``gate``     check the stored Silver tables and the delivered quotes, write the audit
  record, and exit with status 1 when a rule failed
* ``export``   write each Gold table as ``<table>.csv`` into the folder ``--out``
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from ledgerlake.operators import quality
from ledgerlake.plans import gold, pipeline
from ledgerlake.session import build_session
from ledgerlake.sources.export import export_tables
from ledgerlake.sources.feeds import read_dq_rules, read_feed, read_market_data
from ledgerlake.sources.schemas import FEEDS
from ledgerlake.sources.store import TableStore

COMMANDS = ("refresh", "batch", "bronze", "silver", "gold", "reporting", "gate", "export")
NEED_SOURCE = ("refresh", "batch", "bronze", "gate")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("--source", help=f"folder with <table>.parquet feeds and dq_rules; needed by {', '.join(NEED_SOURCE)}")
    parser.add_argument("--lake", required=True, help="root folder of the versioned lake")
    parser.add_argument("--audit", help="folder for quality audit records (default <lake>/_quality)")
    parser.add_argument("--out", help="folder for exported CSV files")
    parser.add_argument("--run-ts", help="run time, ISO 8601 (default now, UTC)")
    parser.add_argument("--master", help="Spark master URL when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.command in NEED_SOURCE and not args.source:
        parser.error(f"{args.command} needs --source")
    if args.command == "export" and not args.out:
        parser.error("export needs --out")

    run_ts = datetime.fromisoformat(args.run_ts) if args.run_ts else datetime.now(timezone.utc)
    audit_dir = args.audit or f"{args.lake.rstrip('/')}/_quality"
    spark = build_session("ledgerlake", master=args.master)
    spark.sparkContext.setLogLevel("ERROR")
    store = TableStore(spark, args.lake)
    feeds = {f: read_feed(spark, args.source, f) for f in FEEDS} if args.source else {}
    sources = {f: f"{f}.parquet" for f in FEEDS}

    if args.command == "batch":
        report = pipeline.batch_script_run(spark, feeds, store, run_ts, sources)
    elif args.command == "bronze":
        report = pipeline.stage_report(spark, pipeline.bronze_stage(spark, feeds, store, run_ts, sources), "bronze_")
    elif args.command == "silver":
        report = pipeline.stage_report(spark, pipeline.silver_stage(store), "silver_")
    elif args.command == "gold":
        report = pipeline.stage_report(spark, pipeline.gold_stage(store, run_ts), "gold_")
    elif args.command == "reporting":
        report = pipeline.build_reporting_layer(spark, store).models
    elif args.command == "export":
        report = export_tables({name: store.read(f"gold_{name}") for name in gold.GOLD_TABLES}, args.out)
    else:
        rules = quality.rules_from_dataframe(read_dq_rules(spark, args.source))
        quotes = {"market_data": read_market_data(spark, args.source)}
        if args.command == "gate":
            tables = {**quotes, **{f: store.read(f"silver_{f}") for f in FEEDS}}
            audit_path = quality.write_audit_record(quality.evaluate_rules(spark, tables, rules, run_ts), run_ts, audit_dir)
            results = quality.recorded_results(spark, audit_path)
            report = quality.gate_verdict(results)
            passed = report.first()["overall_pass"]
        else:
            rules = [r for r in rules if r.table_name in FEEDS]
            outcome = pipeline.gated_refresh_run(
                spark, feeds, rules, store, audit_dir, run_ts, extra_tables=quotes, sources=sources
            )
            report, results, passed, audit_path = outcome.report, outcome.results, outcome.passed, outcome.audit_path
        if not passed:
            report.show(truncate=False)
            results.where("NOT passed").show(results.count(), truncate=False)
            print(f"quality gate failed; audit record {audit_path}", file=sys.stderr)
            return 1
    report.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
