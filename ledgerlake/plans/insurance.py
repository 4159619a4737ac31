"""Policies and claims over time: versions, cover on the day of loss, earned premium, and reserves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import exact_running_sum, exact_sum, parse_timestamp, safe_ratio, utc_date
from ledgerlake.operators.timeline import DAY, instant, start_of_day, with_state
from ledgerlake.plans.silver import POLICY_VERSION_ORDER, type_policies

#: Earlier than any date that can be written with four digits of year.
BEFORE_ALL = -1_000_000 * DAY


def policy_history(bronze: DataFrame) -> DataFrame:
    """Every version of every policy with the span of time in which it was valid.

    A version begins at its created_at and ends where the policy's next one begins. Of rows with one policy_id and
    created_at, the one that would win in Silver is kept; versions with an invalid premium stay. Rows without a
    policy_id or a valid created_at are left out.

    Copies vanish before any sorting; what a window then sorts is at most one row per second and policy.
    """
    dated = bronze.where(F.col("policy_id").isNotNull() & parse_timestamp("created_at").isNotNull())
    order = [c for c in POLICY_VERSION_ORDER if c != "created_at"]
    versions = dated.groupBy("policy_id", "created_at").agg(F.max(F.struct(*order)).alias("_row")).select("policy_id", "created_at", "_row.*")
    in_turn = Window.partitionBy("policy_id").orderBy("valid_from")
    spans = type_policies(versions).withColumnRenamed("created_at", "valid_from")
    spans = spans.withColumns({"version": F.row_number().over(in_turn), "valid_to": F.lead("valid_from").over(in_turn)})
    return spans.withColumn("is_current", F.col("valid_to").isNull()).select(
        "policy_id", "version", "valid_from", "valid_to", "is_current", "customer_id", "policy_type",
        "start_date", "end_date", "premium_amount", "currency", "status", "agent_id",
    )


def claims_cover_check(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Each Silver claim with the policy version in force on the day of loss, and whether that version covers it.

    verdict is the first that applies: unknown_policy, no_claim_date, outside_cover, cancelled, covered.
    """
    asked = claims.select("claim_id", "policy_id", "claim_date", "claim_amount")
    versions = history.select("policy_id", "version", "status", "start_date", "end_date", "valid_from")
    # A policy's first version is found for all earlier times too, which tells known policies from unknown ones.
    since = F.when(F.col("version") == 1, BEFORE_ALL).otherwise(instant("valid_from"))
    # Claims without a date are spread over days after that time and before all real dates.
    undated = F.lit(BEFORE_ALL) + F.pmod(F.xxhash64("claim_id"), F.lit(1000)) * 7 * DAY
    day_end = start_of_day("claim_date") + (DAY - 1)
    found = with_state(asked, versions, key="policy_id", at=F.coalesce(day_end, undated), since=since, lane=7 * DAY, name="_version")
    then = F.col("_version")
    in_force = instant(then["valid_from"]) <= day_end
    covered = in_force & (F.col("claim_date") >= then["start_date"]) & (F.col("claim_date") < then["end_date"])
    verdict = (
        F.when(then.isNull(), "unknown_policy")
        .when(F.col("claim_date").isNull(), "no_claim_date")
        .when(~F.coalesce(covered, F.lit(False)), "outside_cover")
        .when(then["status"] == "CANCELLED", "cancelled")
        .otherwise("covered")
    )
    return found.select(
        *asked.columns,
        F.when(in_force, then["version"]).alias("version"),
        F.when(in_force, then["status"]).alias("policy_status"),
        verdict.alias("verdict"),
    )


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


def monthly_earned_loss_ratio(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims of each month against the premium that its days of cover earned, per policy type.

    A policy earns its premium evenly from start_date up to, not including, end_date, claims or not. Policies that
    cover no day, and claims without a date, stand under month NULL, so that premiums and claims add up to Silver's.
    """
    start, end, days = F.col("start_date"), F.col("end_date"), F.datediff("end_date", "start_date")
    none = F.array(F.lit(None).cast("date"))
    months = F.when(days > 0, F.sequence(_month(start), _month(F.date_sub(end, 1)), F.expr("interval 1 month"))).otherwise(none)
    covered = policies.select("policy_type", "premium_amount", "start_date", "end_date", F.explode(months).alias("month"))
    share = F.datediff(F.least(end, F.add_months("month", 1)), F.greatest(start, F.col("month"))) / days
    earned = covered.withColumn("earned", F.col("premium_amount") * F.when(F.col("month").isNotNull(), share).otherwise(1.0))
    earned = earned.groupBy("policy_type", "month").agg(F.count(F.lit(1)).alias("policies"), exact_sum("earned").alias("earned_premium"))

    # Claims are reduced to a row per policy and month before they meet their policies.
    incurred = claims.groupBy("policy_id", _month(F.col("claim_date")).alias("month")).agg(F.count(F.lit(1)).alias("claims"), exact_sum("claim_amount").alias("incurred"))
    incurred = incurred.join(policies.select("policy_id", "policy_type"), "policy_id", "left")
    incurred = incurred.groupBy("policy_type", "month").agg(F.sum("claims").alias("claims"), exact_sum("incurred").alias("incurred"))
    both = earned.unionByName(incurred, allowMissingColumns=True).groupBy("policy_type", "month")
    zero = F.lit(0).cast("long")
    out = both.agg(*[F.coalesce(F.sum(c), z).alias(c) for c, z in {"policies": zero, "earned_premium": F.lit(0.0), "claims": zero, "incurred": F.lit(0.0)}.items()])
    return out.withColumn("loss_ratio", safe_ratio("incurred", "earned_premium"))


def claims_reserve_estimate(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """The cost of claims that have happened but aren't filed yet, per policy type and month of loss (chain ladder).

    A claim's lag is the number of months from its loss to its filing. For each type and lag, the growth of the
    months that are old enough to show it is taken as that of the younger ones too. All work after the first
    aggregation is on a row per type, month and lag.
    """
    number = lambda date: F.year(date) * 12 + F.month(date) - 1
    dated = claims.where("claim_date is not null and created_at is not null")
    month, filed = number(F.col("claim_date")), number(utc_date("created_at"))
    cells = dated.groupBy("policy_id", month.alias("m"), filed.alias("filed")).agg(F.count(F.lit(1)).alias("claims"), exact_sum("claim_amount").alias("amount"))
    cells = cells.join(policies.select("policy_id", "policy_type"), "policy_id", "left")
    lag = F.greatest(F.col("filed") - F.col("m"), F.lit(0)).alias("lag")
    cells = cells.groupBy("policy_type", "m", lag).agg(F.sum("claims").alias("claims"), exact_sum("amount").alias("amount"), F.max(F.greatest("m", "filed")).alias("newest"))
    last = cells.agg(F.max("newest")).scalar()

    reported = cells.groupBy("policy_type", "m").agg(F.sum("claims").alias("claims"), exact_sum("amount").alias("reported")).withColumn("age", last - F.col("m"))
    empty = reported.select("policy_type", "m", F.explode(F.sequence(F.lit(0), "age")).alias("lag"))
    grid = cells.select("policy_type", "m", "lag", "amount").unionByName(empty, allowMissingColumns=True)
    grid = grid.groupBy("policy_type", "m", "lag").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    by_lag = Window.partitionBy("policy_type", "m").orderBy("lag")
    grown = grid.withColumn("sum", exact_running_sum("amount", by_lag)).withColumn("next", F.lead("sum").over(by_lag)).where("next is not null")
    factors = grown.groupBy("policy_type", "lag").agg(exact_sum("next").alias("next"), exact_sum("sum").alias("sum"))
    factors = factors.withColumn("factor", F.when(F.col("sum") != 0, F.col("next") / F.col("sum")).otherwise(1.0))
    onwards = Window.partitionBy("policy_type").orderBy(F.desc("lag")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = factors.select(F.col("policy_type").alias("type"), "lag", F.product("factor").over(onwards).alias("growth"))

    out = reported.join(growth, F.col("policy_type").eqNullSafe(F.col("type")) & (F.col("age") == F.col("lag")), "left")
    out = out.withColumn("ultimate", F.col("reported") * F.coalesce("growth", F.lit(1.0)))
    first_day = F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("claim_month")
    return out.select("policy_type", first_day, "claims", "reported", "ultimate", (F.col("ultimate") - F.col("reported")).alias("reserve"))
