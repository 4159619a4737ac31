from datetime import datetime, timezone

from pyspark.sql import functions as F

from ledgerlake.operators.quality import Rule, read_audit_records
from ledgerlake.plans import pipeline
from ledgerlake.sources.store import TableStore
from tests.plans import plan_text
from tests.rows import worked_feeds

RUN = datetime(2026, 12, 1, 6, 0, tzinfo=timezone.utc)

PASSING = [Rule(1, "policies", "not_null", "policy_id"), Rule(2, "claims", "not_null", "claim_id")]
FAILING = PASSING + [Rule(3, "trades", "allowed_values", "trade_type", allowed_values=("BUY", "SELL"))]


def test_failed_gate_publishes_nothing_past_bronze_and_still_audits(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    feeds = worked_feeds(spark)
    first = pipeline.gated_refresh_run(spark, feeds, PASSING, store, f"{scratch}/audit", RUN)
    assert first.passed
    silver_version = store.current_version("silver_policies")
    later = datetime(2026, 12, 2, 6, 0, tzinfo=timezone.utc)
    second = pipeline.gated_refresh_run(spark, feeds, FAILING, store, f"{scratch}/audit", later)
    assert not second.passed
    stages = {r["stage"] for r in second.report.collect()}
    assert stages == {"bronze", "gate"}
    assert store.current_version("silver_policies") == silver_version
    audits = {r["file_name"]: r["overall_pass"] for r in read_audit_records(spark, f"{scratch}/audit").collect()}
    assert audits == {"dq_run_20261201_060000.json": True, "dq_run_20261202_060000.json": False}


def test_passing_gate_publishes_every_layer(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    outcome = pipeline.gated_refresh_run(spark, worked_feeds(spark), PASSING, store, f"{scratch}/audit", RUN)
    report = {(r["stage"], r["table_name"]): r["rows"] for r in outcome.report.collect()}
    assert report[("silver", "policies")] == 3
    assert report[("gold", "claims_summary")] == 4
    assert report[("intermediate", "int_claims_enriched")] == 5
    assert report[("mart", "mart_loss_ratio")] == 3
    assert report[("gate", "rules")] == 0
    # Only the starter table's not-null test fails on clean data.
    assert report[("tests", "model_tests")] == 2


def test_model_suite_reports_error_for_missing_column(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    pipeline.batch_script_run(spark, worked_feeds(spark), store, RUN)
    tests = {(r["model"], r["column_name"], r["test"]): r for r in pipeline.build_reporting_layer(spark, store).tests.collect()}
    assert len(tests) == 29
    assert tests[("mart_loss_ratio", "total_net_pnl", "not_null")]["status"] == "error"
    assert tests[("mart_loss_ratio", "total_net_pnl", "not_null")]["failures"] is None
    assert tests[("starter_table", "id", "not_null")]["status"] == "fail"
    assert tests[("starter_view", "id", "unique")]["status"] == "pass"


def test_rerun_is_idempotent(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    out = pipeline.rerun_idempotent(spark, worked_feeds(spark), store, RUN).collect()
    assert len(out) == 9
    assert all(r["identical"] and r["rows_first"] == r["rows_rerun"] for r in out)


def test_versions_are_compared_row_by_row_without_moving_rows(spark, scratch):
    store = TableStore(spark, scratch)
    kinds = "a string, b string, x double"
    versions = [
        [("p", None, 0.0), ("p", None, 0.0), ("q", "r", float("nan"))],
        [("q", "r", float("nan")), ("p", None, -0.0), ("p", None, 0.0)],  # equal, in another order
        [("p", None, 0.0), ("q", "r", float("nan")), ("q", "r", float("nan"))],  # the same rows, not as often
        [(None, "p", 0.0), (None, "p", 0.0), ("q", "r", float("nan"))],  # the NULL stands elsewhere
        [("p", None, 0.0), ("p", None, 0.0)],
        [],
        [],
    ]
    for rows in versions:
        store.write("t", spark.createDataFrame(rows, kinds))
    result = lambda a, b: tuple(pipeline.compare_versions(store, "t", a, b).first())
    assert result(0, 1) == ("t", 3, 3, True)
    assert result(0, 2) == result(0, 3) == ("t", 3, 3, False)
    assert result(0, 4) == ("t", 3, 2, False) and result(5, 0) == ("t", 0, 3, False)
    assert result(5, 6) == ("t", 0, 0, True)
    assert "hashpartitioning" not in plan_text(pipeline.compare_versions(store, "t", 0, 1))


def test_batch_run_reads_first_silver_version(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    feeds = worked_feeds(spark)
    pipeline.batch_script_run(spark, feeds, store, RUN)
    smaller = dict(feeds, policies=feeds["policies"].where(F.col("policy_id") != "a"))
    report = {(r["step"], r["table_name"]): r["rows"] for r in pipeline.batch_script_run(spark, smaller, store, RUN).collect()}
    assert report[("silver", "policies")] == 2
    assert report[("history", "silver_policies_v0")] == 3


def test_retries_rerun_a_failed_stage():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("stopped")
        return "done"

    assert pipeline.with_retries(flaky, retries=2) == "done" and len(calls) == 3


def test_scheduled_refresh_retries_errors_but_not_gate_failures(spark, scratch):
    from datetime import timedelta

    from ledgerlake.plans.schedule import RunPolicy, scheduled_refresh

    store = TableStore(spark, f"{scratch}/lake")
    feeds = worked_feeds(spark)
    calls, alerts = [], []

    def flaky_refresh():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("executor lost")
        return pipeline.gated_refresh_run(spark, feeds, PASSING, store, f"{scratch}/audit", RUN)

    policy = RunPolicy(retries=2, retry_delay=timedelta(0))
    report = scheduled_refresh(spark, flaky_refresh, f"{scratch}/runs", RUN, policy, lambda s, d: alerts.append(s))
    statuses = [(r["attempt"], r["status"]) for r in report.orderBy("attempt").collect()]
    assert statuses == [(0, "succeeded"), (1, "error"), (2, "succeeded")] and alerts == []
    marker = spark.read.json(f"{scratch}/runs/run_20261201_060000/*").collect()
    assert [m["status"] for m in marker] == ["succeeded"]

    def failing_gate():
        return pipeline.gated_refresh_run(spark, feeds, FAILING, store, f"{scratch}/audit", RUN)

    report = scheduled_refresh(spark, failing_gate, f"{scratch}/runs", RUN, policy, lambda s, d: alerts.append(s))
    statuses = [(r["attempt"], r["status"]) for r in report.orderBy("attempt").collect()]
    assert statuses == [(0, "failed"), (1, "gate_failed")] and alerts == ["failed"]
