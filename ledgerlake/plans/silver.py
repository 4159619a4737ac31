"""Silver: cleaned, typed and normalised entity rows.

* policies: newest version per policy first, then validation, parsing, normalising
  (validating first would let an older valid version resurface when the newest one
  is invalid; the policy must vanish instead);
* claims: ids required, missing amounts flagged then zero-filled; copies stay;
* trades: id and positive quantity and price required; trade value added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import flag_missing, normalize_category, parse_date, parse_timestamp, trade_value
from ledgerlake.operators.dedup import latest_per_key

#: Order deciding which delivered version of a policy is the newest.
POLICY_VERSION_ORDER = (
    "created_at",
    "customer_id",
    "policy_type",
    "start_date",
    "end_date",
    "premium_amount",
    "currency",
    "status",
    "agent_id",
)

POLICY_COLUMNS = (
    "policy_id", "customer_id", "policy_type", "start_date", "end_date", "premium_amount",
    "currency", "status", "agent_id", "created_at", "_ingested_at", "_source_file",
)
CLAIM_COLUMNS = (
    "claim_id", "policy_id", "claim_date", "claim_amount", "currency", "status", "description",
    "handler_id", "created_at", "_ingested_at", "_source_file", "claim_amount_flag",
)
TRADE_COLUMNS = (
    "trade_id", "instrument", "trade_type", "quantity", "price", "currency", "trader_id", "desk_id",
    "trade_timestamp", "settlement_date", "status", "_ingested_at", "_source_file", "trade_value",
)


def latest_policy_versions(bronze: DataFrame) -> DataFrame:
    """The winning delivered version per policy_id, raw and unvalidated (NULL ids included)."""
    return latest_per_key(bronze, "policy_id", POLICY_VERSION_ORDER)


def is_valid_policy() -> Column:
    """Whether a policy row has an id and a premium above 0 (NULL for a NULL premium, true for NaN)."""
    return F.col("policy_id").isNotNull() & (F.col("premium_amount") > 0)


def valid_policy(df: DataFrame) -> DataFrame:
    """Keep kept versions that have an id and a premium above 0 (NULL fails, NaN passes)."""
    return df.where(is_valid_policy())


def type_policies(df: DataFrame) -> DataFrame:
    """Parse dates and times and normalise the category columns of policy rows."""
    return df.withColumns(
        {
            "start_date": parse_date("start_date"),
            "end_date": parse_date("end_date"),
            "created_at": parse_timestamp("created_at"),
            "policy_type": normalize_category("policy_type"),
            "status": normalize_category("status"),
        }
    )


def silver_policies(bronze: DataFrame) -> DataFrame:
    """One row per surviving policy: newest version, then validated, parsed, normalised."""
    return type_policies(valid_policy(latest_policy_versions(bronze))).select(
        *[c for c in POLICY_COLUMNS if c in bronze.columns]
    )


def silver_claims(bronze: DataFrame) -> DataFrame:
    """Claims with ids; amounts flagged and zero-filled; dates parsed; status normalised."""
    out = (
        bronze.where(F.col("claim_id").isNotNull() & F.col("policy_id").isNotNull())
        .withColumn("claim_amount_flag", flag_missing("claim_amount"))
        .withColumns(
            {
                "claim_amount": F.coalesce(F.col("claim_amount"), F.lit(0.0)),
                "claim_date": parse_date("claim_date"),
                "created_at": parse_timestamp("created_at"),
                "status": normalize_category("status"),
            }
        )
    )
    return out.select(*[c for c in CLAIM_COLUMNS if c in out.columns])


def silver_trades(bronze: DataFrame) -> DataFrame:
    """Trades with an id and positive quantity and price; times parsed; value added."""
    out = bronze.where(
        F.col("trade_id").isNotNull() & (F.col("quantity") > 0) & (F.col("price") > 0)
    ).withColumns(
        {
            "trade_timestamp": parse_timestamp("trade_timestamp"),
            "settlement_date": parse_date("settlement_date"),
            "trade_value": trade_value("quantity", "price"),
            "trade_type": normalize_category("trade_type"),
            "status": normalize_category("status"),
        }
    )
    return out.select(*[c for c in TRADE_COLUMNS if c in out.columns])


SILVER_BUILDERS = {
    "policies": silver_policies,
    "claims": silver_claims,
    "trades": silver_trades,
}


def rejected_rows(bronze_policies: DataFrame, bronze_claims: DataFrame, bronze_trades: DataFrame) -> DataFrame:
    """Rows removed by cleaning, per table and first applicable reason.

    Reasons: policies superseded (not the kept version, copies of it included),
    null_policy_id, premium_not_positive; claims null_claim_id, null_policy_id; trades
    null_trade_id, quantity_not_positive, price_not_positive. Only reasons with at
    least one row appear, so Bronze rows = Silver rows + the rows reported here.
    Every count is an aggregate over one scan per table; no removed row is materialised.
    """
    order = F.struct(*[F.col(c) for c in POLICY_VERSION_ORDER])
    per_policy = bronze_policies.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(order).alias("_latest")
    )
    premium_ok = F.coalesce(F.col("_latest.premium_amount") > 0, F.lit(False))
    policies = per_policy.agg(
        (F.sum("copies") - F.count(F.lit(1))).alias("a"),
        F.count_if(F.col("policy_id").isNull()).alias("b"),
        F.count_if(F.col("policy_id").isNotNull() & ~premium_ok).alias("c"),
    ).select(
        F.lit("policies").alias("table_name"),
        F.inline(
            F.array(
                F.struct(F.lit("superseded").alias("reason"), F.col("a").alias("rows")),
                F.struct(F.lit("null_policy_id").alias("reason"), F.col("b").alias("rows")),
                F.struct(F.lit("premium_not_positive").alias("reason"), F.col("c").alias("rows")),
            )
        ),
    )
    claim_id_null = F.col("claim_id").isNull()
    claims = bronze_claims.agg(
        F.count_if(claim_id_null).alias("a"),
        F.count_if(~claim_id_null & F.col("policy_id").isNull()).alias("b"),
    ).select(
        F.lit("claims").alias("table_name"),
        F.inline(
            F.array(
                F.struct(F.lit("null_claim_id").alias("reason"), F.col("a").alias("rows")),
                F.struct(F.lit("null_policy_id").alias("reason"), F.col("b").alias("rows")),
            )
        ),
    )
    has_id = F.col("trade_id").isNotNull()
    qty_ok = F.coalesce(F.col("quantity") > 0, F.lit(False))
    price_ok = F.coalesce(F.col("price") > 0, F.lit(False))
    trades = bronze_trades.agg(
        F.count_if(~has_id).alias("a"),
        F.count_if(has_id & ~qty_ok).alias("b"),
        F.count_if(has_id & qty_ok & ~price_ok).alias("c"),
    ).select(
        F.lit("trades").alias("table_name"),
        F.inline(
            F.array(
                F.struct(F.lit("null_trade_id").alias("reason"), F.col("a").alias("rows")),
                F.struct(F.lit("quantity_not_positive").alias("reason"), F.col("b").alias("rows")),
                F.struct(F.lit("price_not_positive").alias("reason"), F.col("c").alias("rows")),
            )
        ),
    )
    return policies.unionByName(claims).unionByName(trades).where(F.col("rows") > 0)
