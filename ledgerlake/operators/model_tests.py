"""Model tests of the reporting layer: queries that return offending rows.

A test passes when it returns no row. Three kinds exist:

* ``unique``          each non-NULL value occurring more than once, with its count
                      (NULLs are ignored, unlike the ``unique`` quality rule);
* ``not_null``        one row per NULL;
* ``accepted_values`` each distinct non-NULL value outside the list, with its count,
                      so failures count values, not rows.

:func:`run_model_tests` evaluates a whole suite with one aggregation per model for the
not-null and accepted-values tests and a grouped count for each unique test, and keeps
going after failures; a test on a missing column is reported as an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """unique_field, n_records for each non-NULL value found in two or more rows."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.cast("string").alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """One row (column ``value``) for every row whose column is NULL."""
    c = F.col(column)
    return df.where(c.isNull()).select(c.cast("string").alias("value"))


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """value_field, n_records for each distinct non-NULL value outside ``values``."""
    c = F.col(column).cast("string")
    outside = ~c.isin(list(values)) if values else F.lit(True)
    return (
        df.where(c.isNotNull() & outside)
        .groupBy(c.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def test_verdict(violations: DataFrame) -> DataFrame:
    """failures (violation rows), should_warn, should_error (both: failures != 0)."""
    failures = F.count(F.lit(1))
    return violations.agg(failures.alias("failures")).select(
        "failures", (F.col("failures") != 0).alias("should_warn"), (F.col("failures") != 0).alias("should_error")
    )


@dataclass(frozen=True)
class ModelTest:
    model: str
    column: str
    test: str
    values: tuple[str, ...] | None = None


def _not_null(model: str, *columns: str) -> list[ModelTest]:
    return [ModelTest(model, c, "not_null") for c in columns]


# The configured tests of the reporting layer: not-null columns per model, accepted
# value lists, and uniqueness of the starter models' id.
REPORTING_TESTS: tuple[ModelTest, ...] = (
    *_not_null("stg_claims_summary", "policy_type", "claim_status", "total_claim_amount", "loss_ratio"),
    ModelTest("stg_claims_summary", "claim_status", "accepted_values", ("OPEN", "IN REVIEW", "APPROVED", "REJECTED", "CLOSED")),
    *_not_null("stg_policy_portfolio", "policy_type", "policy_status", "total_policies", "unique_customers"),
    ModelTest("stg_policy_portfolio", "policy_status", "accepted_values", ("ACTIVE", "EXPIRED", "CANCELLED")),
    *_not_null("stg_daily_pnl", "trade_date", "desk_id", "instrument", "net_pnl"),
    *_not_null("mart_loss_ratio", "policy_type", "risk_tier", "total_policies", "avg_loss_ratio", "total_net_pnl"),
    ModelTest("mart_loss_ratio", "risk_tier", "accepted_values", ("HIGH", "MEDIUM", "LOW")),
    *_not_null("mart_trading_summary", "desk_id", "instrument", "total_net_pnl", "performance_tier"),
    ModelTest("mart_trading_summary", "performance_tier", "accepted_values", ("PROFITABLE", "FLAT", "LOSS")),
    ModelTest("starter_table", "id", "unique"),
    ModelTest("starter_table", "id", "not_null"),
    ModelTest("starter_view", "id", "unique"),
    ModelTest("starter_view", "id", "not_null"),
)

SUITE_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("column_name", StringType()),
        StructField("test", StringType()),
        StructField("failures", LongType()),
        StructField("status", StringType()),
    ]
)


def _row(t: ModelTest, failures) -> F.Column:
    f = (F.lit(None) if failures is None else failures).cast("long")
    status = F.lit("error") if failures is None else F.when(f == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return F.struct(
        F.lit(t.model).alias("model"),
        F.lit(t.column).alias("column_name"),
        F.lit(t.test).alias("test"),
        f.alias("failures"),
        status.alias("status"),
    )


def run_model_tests(
    spark: SparkSession, models: Mapping[str, DataFrame], tests: Sequence[ModelTest] = REPORTING_TESTS
) -> DataFrame:
    """One row per test: model, column_name, test, failures, status (pass, fail or error)."""
    parts: list[DataFrame] = []
    errors = []
    by_model: dict[str, list[ModelTest]] = {}
    for t in tests:
        df = models.get(t.model)
        if df is None or t.column not in df.columns or t.test not in ("unique", "not_null", "accepted_values"):
            errors.append(_row(t, None))
        else:
            by_model.setdefault(t.model, []).append(t)
    for model, model_tests in by_model.items():
        df = models[model]
        aggregated = [t for t in model_tests if t.test != "unique"]
        if aggregated:
            exprs = []
            for i, t in enumerate(aggregated):
                c = F.col(t.column)
                if t.test == "not_null":
                    exprs.append(F.count_if(c.isNull()).alias(f"_t{i}"))
                else:
                    s = c.cast("string")
                    outside = ~s.isin(list(t.values or ())) if t.values else F.lit(True)
                    exprs.append(F.count_distinct(F.when(s.isNotNull() & outside, s)).alias(f"_t{i}"))
            row = df.agg(*exprs)
            parts.append(row.select(F.inline(F.array(*[_row(t, F.col(f"_t{i}")) for i, t in enumerate(aggregated)]))))
        for t in model_tests:
            if t.test == "unique":
                failures = unique_violations(df, t.column).agg(F.count(F.lit(1)).alias("_f"))
                parts.append(failures.select(F.inline(F.array(_row(t, F.col("_f"))))))
    if errors:
        parts.append(spark.range(1).select(F.inline(F.array(*errors))))
    if not parts:
        return spark.createDataFrame([], SUITE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
