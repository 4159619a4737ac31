"""Shapes of the physical plans the jobs produce."""

import os

from ledgerlake.plans import jobs
from tests.plans import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_no_python_in_core_plans(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.silver_rejected_rows, jobs.orphan_claims, jobs.dq_run_suite, jobs.bronze_null_profile, jobs.mart_loss_ratio_single_portfolio):
        text = plan_text(job(spark, folder))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_trade_filters_reach_the_scan(spark, data_dir):
    from ledgerlake.plans.gold import daily_pnl

    df = daily_pnl(jobs.cleaned_feed(spark, os.path.join(data_dir, "sf0.001"), "trades"))
    text = plan_text(df)
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for f in ("IsNotNull(trade_id)", "GreaterThan(quantity,0)", "GreaterThan(price,0.0)"):
        assert f in pushed
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    # Columns the job never uses are not read.
    for unused in ("currency", "trader_id", "settlement_date"):
        assert unused not in schema


def test_claims_are_aggregated_before_the_policy_join(spark, data_dir):
    from ledgerlake.plans.gold import claims_summary

    folder = os.path.join(data_dir, "sf0.001")
    df = claims_summary(jobs.cleaned_feed(spark, folder, "claims"), jobs.cleaned_feed(spark, folder, "policies"))
    text = plan_text(df, "simple")
    join_at = text.index("Join")
    assert "partial_count" in text[join_at:], "claims must be partially aggregated below the join"
