"""Reporting layer built from the Gold tables.

Staging views tidy each Gold table (drop unknown keys, rename, round); the intermediate
view pairs claim groups with the portfolio of their policy type; the marts aggregate
those into loss-ratio and trading summaries. All are DataFrame functions; the
publication (views or stored tables) is done by :func:`build_reporting_layer`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import (
    exact_sum,
    performance_tier,
    risk_tier,
    round_half_up,
    safe_ratio,
)
from ledgerlake.functions.numeric import RATIO_SCALE


def stg_claims_summary(claims_summary: DataFrame) -> DataFrame:
    """Known policy types only; status -> claim_status; money to 2 places; ratio NULL -> 0."""
    return claims_summary.where(F.col("policy_type").isNotNull()).select(
        "policy_type",
        F.col("status").alias("claim_status"),
        "total_claims",
        round_half_up("total_claim_amount", 2).alias("total_claim_amount"),
        round_half_up("avg_claim_amount", 2).alias("avg_claim_amount"),
        round_half_up("total_premium_collected", 2).alias("total_premium_collected"),
        round_half_up(F.coalesce(F.col("loss_ratio"), F.lit(0.0)), 4).alias("loss_ratio"),
        F.col("_created_at").alias("loaded_at"),
    )


def stg_daily_pnl(daily_pnl: DataFrame) -> DataFrame:
    """Rows with a trade date; net P&L to 2 places; _created_at -> loaded_at."""
    return daily_pnl.where(F.col("trade_date").isNotNull()).select(
        "trade_date",
        "desk_id",
        "instrument",
        round_half_up("net_pnl", 2).alias("net_pnl"),
        "total_trades",
        "total_volume",
        F.col("_created_at").alias("loaded_at"),
    )


def stg_policy_portfolio(policy_portfolio: DataFrame) -> DataFrame:
    """Known policy types only; status -> policy_status; premiums to 2 places."""
    return policy_portfolio.where(F.col("policy_type").isNotNull()).select(
        "policy_type",
        F.col("status").alias("policy_status"),
        "total_policies",
        round_half_up("total_premium", 2).alias("total_premium"),
        round_half_up("avg_premium", 2).alias("avg_premium"),
        "unique_customers",
        F.col("_created_at").alias("loaded_at"),
    )


def single_portfolio_per_type(stg_portfolio: DataFrame) -> DataFrame:
    """The staged portfolio reduced to one row per policy type (all statuses summed)."""
    total_premium = exact_sum("total_premium")
    policies = F.sum("total_policies")
    return stg_portfolio.groupBy("policy_type").agg(
        policies.alias("total_policies"),
        F.sum("unique_customers").alias("unique_customers"),
        round_half_up(F.when(policies != 0, total_premium / policies), 2).alias("avg_premium"),
    )


def int_claims_enriched(stg_claims: DataFrame, stg_portfolio: DataFrame) -> DataFrame:
    """Each staged claim group paired with every portfolio row of its policy type.

    A claim group repeats once per policy status of its type (a group with no portfolio
    row appears once, with NULL portfolio columns). Both inputs are aggregates keyed by
    category values. No broadcast is forced: adaptive execution measures the
    materialised portfolio side at run time and broadcasts it when it is below the
    broadcast threshold, keeping a shuffle join for anything larger.
    """
    p = stg_portfolio.select("policy_type", "total_policies", "unique_customers", "avg_premium")
    paired = stg_claims.join(p, "policy_type", "left")
    return paired.select(
        "policy_type",
        "claim_status",
        "total_claims",
        "total_claim_amount",
        "avg_claim_amount",
        "total_premium_collected",
        "loss_ratio",
        "total_policies",
        "unique_customers",
        "avg_premium",
        safe_ratio("total_claims", "total_policies", 4).alias("claims_per_policy"),
        risk_tier("loss_ratio").alias("risk_tier"),
    )


def _mean(col: str, scale: int) -> F.Column:
    # Unweighted mean over non-NULL values, summed exactly.
    return exact_sum(col, scale) / F.count(col)


def mart_loss_ratio(enriched: DataFrame) -> DataFrame:
    """Totals and unweighted means of enriched claim groups per (policy_type, risk_tier)."""
    return (
        enriched.groupBy("policy_type", "risk_tier")
        .agg(
            F.sum("total_policies").alias("total_policies"),
            F.sum("unique_customers").alias("total_customers"),
            F.sum("total_claims").alias("total_claims"),
            round_half_up(exact_sum("total_claim_amount"), 2).alias("total_claims_value"),
            round_half_up(exact_sum("total_premium_collected"), 2).alias("total_premiums"),
            round_half_up(_mean("loss_ratio", RATIO_SCALE), 4).alias("avg_loss_ratio"),
            round_half_up(_mean("claims_per_policy", RATIO_SCALE), 4).alias("avg_claims_per_policy"),
            round_half_up(_mean("avg_premium", 2), 2).alias("avg_premium"),
        )
        .orderBy(F.col("avg_loss_ratio").desc_nulls_last())
    )


def mart_loss_ratio_single_portfolio(stg_claims: DataFrame, stg_portfolio: DataFrame) -> DataFrame:
    """The loss-ratio mart with each claim group paired with at most one portfolio row."""
    return mart_loss_ratio(int_claims_enriched(stg_claims, single_portfolio_per_type(stg_portfolio)))


def mart_trading_summary(stg_pnl: DataFrame) -> DataFrame:
    """Per desk and instrument: days, trades, volume, and total/mean/best/worst daily P&L.

    The performance tier tests the exact sum of the 2-place daily values, so a desk whose
    days cancel out is FLAT rather than a float residue away from it.
    """
    total = exact_sum("net_pnl", 2)
    return (
        stg_pnl.groupBy("desk_id", "instrument")
        .agg(
            F.count_distinct("trade_date").alias("trading_days"),
            F.sum("total_trades").alias("total_trades"),
            F.sum("total_volume").alias("total_volume"),
            round_half_up(total, 2).alias("total_net_pnl"),
            round_half_up(total / F.count("net_pnl"), 2).alias("avg_daily_pnl"),
            round_half_up(F.max("net_pnl"), 2).alias("best_day_pnl"),
            round_half_up(F.min("net_pnl"), 2).alias("worst_day_pnl"),
            performance_tier(total).alias("performance_tier"),
        )
        .orderBy(F.col("total_net_pnl").desc_nulls_last())
    )


def starter_models(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The scaffold pair: a table of ids 1 and NULL, and a view of it keeping id = 1.

    The NULL id makes the table's not-null model test fail, which keeps the test suite's
    failure path exercised on every run.
    """
    one = spark.range(1).select(F.lit(1).alias("id"))
    missing = spark.range(1).select(F.lit(None).alias("id"))
    # A bag union: the untyped NULL side takes the integer type of the other side.
    table = one.unionByName(missing)
    view = table.where(F.col("id") == 1)
    return table, view
