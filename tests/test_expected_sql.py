"""Every catalog job with expected-result SQL returns what the SQL computes."""

import os

import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.expected_sql import EXPECTED_SQL
from tests.compare import diff_rows, duckdb_rows

CORE = [
    "silver_policies",
    "silver_claims",
    "silver_trades",
    "silver_rejected_rows",
    "gold_claims_summary",
    "gold_daily_pnl",
    "gold_policy_portfolio",
    "orphan_claims",
    "int_claims_enriched",
    "mart_loss_ratio",
    "mart_loss_ratio_single_portfolio",
    "mart_trading_summary",
    "category_variants",
    "date_parse_failures",
]


def check(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    cols, rows = duckdb_rows(EXPECTED_SQL[name], folder)
    problems = diff_rows(df.columns, df.collect(), cols, rows, abs_tol=1e-6)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, data_dir, name):
    check(spark, name, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("name", CORE)
def test_job_matches_expected_sql_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables")
    check(spark, name, folder)


def test_daily_pnl_is_sorted(spark, data_dir):
    rows = jobs.gold_daily_pnl(spark, os.path.join(data_dir, "sf0.001")).collect()
    keys = [(r["trade_date"] is not None, r["trade_date"], r["desk_id"] is not None, r["desk_id"] or "") for r in rows]
    assert keys == sorted(keys)


def test_marts_are_sorted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lr = [r["avg_loss_ratio"] for r in jobs.mart_loss_ratio(spark, folder).collect()]
    assert lr == sorted(lr, reverse=True)
    ts = [r["total_net_pnl"] for r in jobs.mart_trading_summary(spark, folder).collect()]
    assert ts == sorted(ts, reverse=True)


def test_approx_customers_within_tolerance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {(r["policy_type"], r["status"]): r["unique_customers"] for r in jobs.gold_policy_portfolio(spark, folder).collect()}
    approx = {(r["policy_type"], r["status"]): r["approx_unique_customers"] for r in jobs.approx_unique_customers(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        allowed = 2 if n < 20 else 0.1 * n
        assert abs(approx[key] - n) <= allowed, key
