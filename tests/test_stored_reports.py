"""Files and tables that other tools wait for: exports, audit records, alerts and commands."""

import os
import time
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql.utils import AnalysisException

from ledgerlake.__main__ import main
from ledgerlake.operators import quality
from ledgerlake.plans import pipeline
from ledgerlake.plans.schedule import RunPolicy, scheduled_refresh
from ledgerlake.sources.export import export_csv
from ledgerlake.sources.store import TableStore
from tests.rows import worked_feeds

RUN = datetime(2026, 12, 1, 6, 0, tzinfo=timezone.utc)
RULES = [quality.Rule(1, "policies", "not_null", "policy_id")]


def test_second_export_replaces_the_first_file(spark, scratch):
    rows = spark.createDataFrame([(1, " a,b "), (2, None)], "id int, name string")
    export_csv(rows, scratch, "t")
    report = export_csv(rows.where("id = 1"), scratch, "t").first()
    with open(f"{scratch}/t.csv", encoding="utf-8") as file:
        assert file.read() == 'id,name\n1," a,b "\n'
    assert (report["file_name"], report["header"], report["data_lines"]) == ("t.csv", "id,name", 1)
    assert [name for name in os.listdir(scratch) if not name.startswith(".")] == ["t.csv"]


def test_an_empty_table_exports_its_header(spark, scratch):
    assert export_csv(spark.range(0), scratch, "t").first()["data_lines"] == 0
    with open(f"{scratch}/t.csv", encoding="utf-8") as file:
        assert file.read().strip() == "id"


def test_audit_record_is_one_file_and_holds_the_results(spark, scratch):
    results = quality.evaluate_rules(spark, {"policies": worked_feeds(spark)["policies"]}, RULES, RUN)
    path = quality.write_audit_record(results, RUN, scratch)
    assert os.path.isfile(path) and path.endswith("/dq_run_20261201_060000.json")
    assert quality.recorded_results(spark, path).collect() == results.collect()


def test_no_rules_pass_the_gate(spark, scratch):
    path = quality.write_audit_record(quality.evaluate_rules(spark, {}, [], RUN), RUN, scratch)
    verdict = quality.gate_verdict(quality.recorded_results(spark, path)).first()
    assert (verdict["overall_pass"], verdict["rules"], verdict["failed_rules"]) == (True, 0, 0)


def test_the_checked_silver_files_are_the_published_ones(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/lake")
    checked = {}
    evaluate = pipeline.evaluate_rules

    def noting(spark, tables, *rest):
        checked.update({name: df.inputFiles() for name, df in tables.items()})
        return evaluate(spark, tables, *rest)

    monkeypatch.setattr(pipeline, "evaluate_rules", noting)
    assert pipeline.gated_refresh_run(spark, worked_feeds(spark), RULES, store, f"{scratch}/audit", RUN).passed
    assert set(checked) == {"policies", "claims", "trades"}
    assert all(files and store.read(f"silver_{name}").inputFiles() == files for name, files in checked.items())
    assert store.read("model_test_results").count() == 29


def test_a_rejected_plan_is_not_retried(spark):
    calls = []

    def stage():
        calls.append(1)
        spark.range(1).select("missing")

    with pytest.raises(AnalysisException):
        pipeline.with_retries(stage)
    assert len(calls) == 1


def test_a_late_run_alerts_while_it_still_runs(spark, scratch):
    alerts = []

    def slow():
        until = time.monotonic() + 20
        while not alerts and time.monotonic() < until:
            time.sleep(0.01)
        return SimpleNamespace(passed=bool(alerts), audit_path="none")

    policy = RunPolicy(time_limit=timedelta(milliseconds=50))
    report = scheduled_refresh(spark, slow, f"{scratch}/runs", RUN, policy, lambda status, _: alerts.append(status))
    assert alerts == ["late"]
    assert {r["attempt"]: r["status"] for r in report.collect()} == {0: "late", 1: "succeeded"}


def test_stage_commands_and_a_gate_that_fails(spark, scratch, data_dir):
    places = ["--source", os.path.join(data_dir, "sf0.001"), "--lake", f"{scratch}/lake"]
    for stage in ("bronze", "silver", "gold"):
        assert main([stage, *places]) == 0
    # The delivered rules include some that delivered data cannot pass.
    assert main(["gate", *places, "--run-ts", "2026-12-01T06:00:00+00:00"]) == 1
    assert os.path.isfile(f"{scratch}/lake/_quality/dq_run_20261201_060000.json")
    assert main(["export", *places[2:], "--out", f"{scratch}/out"]) == 0
    assert {"claims_summary.csv", "daily_pnl.csv", "policy_portfolio.csv"} <= set(os.listdir(f"{scratch}/out"))
