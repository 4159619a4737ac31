"""Gold: business totals built from Silver.

* ``claims_summary``   claims per policy type and claim status, with premium collected
                      and loss ratio; claims whose policy is unknown stay, under NULL type;
* ``daily_pnl``        settled trades per UTC trade date, desk and instrument;
* ``policy_portfolio`` policies per type and status with premium totals and customers.

Money is summed exactly (see :mod:`ledgerlake.functions.numeric`), so totals are the
same under any partitioning and a zero total is exactly zero.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (
    combine_exact_sum_parts,
    exact_sum,
    exact_sum_parts,
    safe_ratio,
    signed_trade_value,
    utc_date,
)
from ledgerlake.sources.audit import run_ts_literal


def claims_summary(silver_claims: DataFrame, silver_policies: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Claims by (policy_type, status) with amounts, premium collected and loss ratio.

    Each claim takes the type and premium of the Silver policy with the identical id, so
    a policy's premium counts once per claim and policies without claims add nothing.

    Plan: claims are first reduced to one row per (policy_id, status), with partial
    aggregation before the shuffle. A policy holding a large share of all claims thus
    reaches the join as at most a handful of rows, the join with the one-row-per-policy
    Silver table is skew-free, and the premium of such a group is ``premium x claims``.
    """
    per_policy = silver_claims.groupBy("policy_id", "status").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count("claim_amount").alias("n_amounts"),
        *exact_sum_parts("claim_amount", prefix="amt"),
    )
    premiums = silver_policies.select("policy_id", "policy_type", "premium_amount")
    joined = per_policy.join(premiums, "policy_id", "left")
    premium = F.col("premium_amount")
    n = F.col("n_claims")
    summary = joined.groupBy("policy_type", "status").agg(
        F.sum(n).alias("total_claims"),
        F.sum("n_amounts").alias("n_amounts"),
        F.sum("amt_dec").alias("amt_dec"),
        F.sum("amt_rest").alias("amt_rest"),
        *exact_sum_parts(premium, prefix="prem", weight=n),
    )
    total_amount = combine_exact_sum_parts("amt_dec", "amt_rest")
    total_premium = combine_exact_sum_parts("prem_dec", "prem_rest")
    return summary.select(
        "policy_type",
        "status",
        F.col("total_claims").cast("long").alias("total_claims"),
        total_amount.alias("total_claim_amount"),
        (total_amount / F.col("n_amounts")).alias("avg_claim_amount"),
        total_premium.alias("total_premium_collected"),
        safe_ratio(total_amount, total_premium, 4).alias("loss_ratio"),
        run_ts_literal(run_ts).alias("_created_at"),
    )


def daily_pnl(silver_trades: DataFrame, run_ts: datetime | None = None, *, sort: bool = True) -> DataFrame:
    """Net cash flow, trade count and volume of SETTLED trades per UTC day, desk, instrument.

    BUY counts minus its value, SELL plus, any other type 0 (but is counted). Ordered by
    trade_date then desk_id, NULL first, when ``sort`` is set.
    """
    out = (
        silver_trades.where(F.col("status") == "SETTLED")
        .withColumns(
            {
                "trade_date": utc_date("trade_timestamp"),
                "_flow": signed_trade_value("trade_type", "trade_value"),
            }
        )
        .groupBy("trade_date", "desk_id", "instrument")
        .agg(
            exact_sum("_flow").alias("net_pnl"),
            F.count(F.lit(1)).alias("total_trades"),
            F.sum("quantity").cast("long").alias("total_volume"),
        )
        .withColumn("_created_at", run_ts_literal(run_ts))
    )
    if sort:
        out = out.orderBy(F.col("trade_date").asc_nulls_first(), F.col("desk_id").asc_nulls_first())
    return out


def policy_portfolio(silver_policies: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Policies per (policy_type, status): count, premium total and mean, distinct customers."""
    total_premium = exact_sum("premium_amount")
    return (
        silver_policies.groupBy("policy_type", "status")
        .agg(
            F.count(F.lit(1)).alias("total_policies"),
            total_premium.alias("total_premium"),
            (total_premium / F.count("premium_amount")).alias("avg_premium"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .withColumn("_created_at", run_ts_literal(run_ts))
    )


def approx_policy_portfolio(silver_policies: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Policies per (policy_type, status) with a HyperLogLog++ distinct-customer estimate.

    For very large books the exact distinct count needs a shuffle keyed by customer; the
    sketch merges fixed-size registers instead. The default relative standard deviation
    of 1% keeps every group well within 10% of the exact count.
    """
    return silver_policies.groupBy("policy_type", "status").agg(
        F.count(F.lit(1)).alias("total_policies"),
        F.approx_count_distinct("customer_id", rsd=relative_sd).alias("approx_unique_customers"),
    )


def orphan_claims(silver_claims: DataFrame, silver_policies: DataFrame) -> DataFrame:
    """Silver claims whose policy_id matches no Silver policy_id exactly.

    One anti-join; adaptive execution splits the partition of a policy with very many claims.
    """
    return silver_claims.join(silver_policies.select("policy_id"), "policy_id", "left_anti").select(
        "claim_id", "policy_id", "status", "claim_amount"
    )


GOLD_TABLES = ("claims_summary", "daily_pnl", "policy_portfolio")
