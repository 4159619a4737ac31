from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import gold, reporting
from ledgerlake.plans.bronze import BRONZE_BUILDERS
from ledgerlake.plans.silver import SILVER_BUILDERS, rejected_rows
from tests.rows import worked_feeds

RUN = datetime(2026, 12, 1, 6, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def layers(spark):
    feeds = worked_feeds(spark)
    bronze = {k: BRONZE_BUILDERS[k](v, RUN, f"{k}.csv") for k, v in feeds.items()}
    silver = {k: SILVER_BUILDERS[k](v) for k, v in bronze.items()}
    cs = gold.claims_summary(silver["claims"], silver["policies"], RUN)
    pnl = gold.daily_pnl(silver["trades"], RUN)
    pf = gold.policy_portfolio(silver["policies"], RUN)
    stg_c = reporting.stg_claims_summary(cs)
    stg_p = reporting.stg_policy_portfolio(pf)
    stg_pnl = reporting.stg_daily_pnl(pnl)
    return dict(bronze=bronze, silver=silver, cs=cs, pnl=pnl, pf=pf, stg_c=stg_c, stg_p=stg_p, stg_pnl=stg_pnl)


def test_bronze_keeps_every_row_and_stamps_audit_columns(layers):
    b = layers["bronze"]["policies"]
    assert b.count() == 7
    stamps = b.select("_ingested_at", "_source_file").distinct().collect()
    assert len(stamps) == 1 and stamps[0]["_source_file"] == "policies.csv"


def test_silver_policies_dedups_before_validating(layers):
    rows = {r["policy_id"]: r for r in layers["silver"]["policies"].collect()}
    assert set(rows) == {"a", "b", "d"}
    assert rows["a"]["policy_type"] == "HEALTH" and rows["a"]["premium_amount"] == 1000.0
    assert rows["d"]["created_at"] is None


def test_silver_claims_and_trades_counts(layers):
    claims = layers["silver"]["claims"]
    assert claims.count() == 5
    flags = {r["claim_id"]: (r["claim_amount_flag"], r["claim_amount"]) for r in claims.collect()}
    assert flags["3"] == ("MISSING", 0.0)
    assert layers["silver"]["trades"].count() == 6


def test_rejected_rows_account_for_every_removed_row(layers):
    got = {(r["table_name"], r["reason"]): r["rows"] for r in rejected_rows(*layers["bronze"].values()).collect()}
    assert got == {
        ("policies", "superseded"): 2,
        ("policies", "null_policy_id"): 1,
        ("policies", "premium_not_positive"): 1,
        ("claims", "null_policy_id"): 1,
        ("trades", "quantity_not_positive"): 1,
    }


def test_gold_claims_summary(layers):
    got = {(r["policy_type"], r["status"]): r for r in layers["cs"].collect()}
    assert len(got) == 4
    assert got[("HEALTH", "OPEN")]["loss_ratio"] == 0.8
    closed = got[("HEALTH", "CLOSED")]
    assert (closed["total_claims"], closed["avg_claim_amount"], closed["total_premium_collected"], closed["loss_ratio"]) == (2, 500.0, 2000.0, 0.5)
    assert got[(None, "OPEN")]["loss_ratio"] is None
    assert got[("HOME", "OPEN")]["loss_ratio"] == 0.4999
    assert layers["cs"].agg(F.sum("total_claims")).first()[0] == 5


def test_policy_portfolio_and_staging(layers):
    assert layers["pf"].count() == 3
    assert layers["stg_c"].count() == 3


def test_mart_loss_ratio_repeats_claims_per_policy_status(layers):
    enriched = reporting.int_claims_enriched(layers["stg_c"], layers["stg_p"])
    assert enriched.count() == 5
    mart = reporting.mart_loss_ratio(enriched).collect()
    got = {(r["policy_type"], r["risk_tier"]): tuple(r)[2:] for r in mart}
    assert got == {
        ("HEALTH", "HIGH"): (2, 2, 2, 1600.0, 2000.0, 0.8, 1.0, 1000.0),
        ("HEALTH", "MEDIUM"): (2, 2, 4, 2000.0, 4000.0, 0.5, 2.0, 1000.0),
        ("HOME", "LOW"): (1, 1, 1, 99.98, 200.0, 0.4999, 1.0, 200.0),
    }
    assert [r["avg_loss_ratio"] for r in mart] == sorted([r["avg_loss_ratio"] for r in mart], reverse=True)


def test_single_portfolio_mart_matches_staged_claim_totals(layers):
    mart = reporting.mart_loss_ratio_single_portfolio(layers["stg_c"], layers["stg_p"])
    assert mart.agg(F.sum("total_claims")).first()[0] == layers["stg_c"].agg(F.sum("total_claims")).first()[0]


def test_daily_pnl_and_trading_mart(layers):
    pnl = layers["pnl"].collect()
    assert len(pnl) == 4
    keys = [(r["trade_date"], r["desk_id"]) for r in pnl]
    assert keys == sorted(keys)
    mart = reporting.mart_trading_summary(layers["stg_pnl"]).collect()
    got = {(r["desk_id"], r["instrument"]): tuple(r)[2:] for r in mart}
    assert got == {
        ("D1", "AAPL"): (2, 3, 16, 30.0, 15.0, 50.0, -20.0, "PROFITABLE"),
        ("D2", "AAPL"): (1, 1, 3, 0.0, 0.0, 0.0, 0.0, "FLAT"),
        ("D3", "MSFT"): (1, 1, 2, -10.0, -10.0, -10.0, -10.0, "LOSS"),
    }
    assert [r["total_net_pnl"] for r in mart] == [30.0, 0.0, -10.0]


def test_dedup_is_idempotent_and_partitioning_independent(layers):
    silver = layers["silver"]["policies"]
    bronze = layers["bronze"]["policies"]
    again = SILVER_BUILDERS["policies"](bronze.repartition(5))
    assert sorted(silver.collect()) == sorted(again.collect())
