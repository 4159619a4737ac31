"""Configurable data-quality rules, evaluated with one aggregation per table.

A rule is plain data: ``(rule_id, table_name, check_type, column_name, threshold,
min_value, min_rows, max_rows, allowed_values)``. Rules may come from a DataFrame (for
example a rules table), from mappings such as parsed YAML, or from code.

Check types:

* ``not_null`` / ``null_rate``  share of rows where the column is NULL;
* ``min_value``                 share of rows strictly below ``min_value`` (NULL, equal
                                values and NaN pass);
* ``allowed_values``            share of non-NULL rows whose value equals no listed value
                                exactly (case, spaces and tabs count);
* ``row_count``                 row count within ``[min_rows, max_rows]``, threshold ignored;
* ``unique``                    rows minus distinct values (NULL counting as one value)
                                must be 0, threshold ignored.

A rate is failing rows / all rows (0 on an empty table); a rule passes when the
unrounded rate is at most its threshold; reported rates are rounded to 4 places.
An unknown check type, a missing table or a missing column is a failed result, never
an exception, so one bad rule cannot hide the others.

All rules on one table become the aggregate expressions of a single ``agg``: each
table is scanned once however many rules it has, and only one row per table comes
out of the aggregation before the results are unpivoted into one row per rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerlake.functions.sqltext import ident, literal
from ledgerlake.sources.audit import as_utc, run_ts_literal
from ledgerlake.sources.single_file import write_single_file

KNOWN_CHECKS = ("not_null", "null_rate", "min_value", "row_count", "unique", "allowed_values")

RESULT_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("table_name", StringType()),
        StructField("check", StringType()),
        StructField("column", StringType()),
        StructField("passed", BooleanType()),
        StructField("null_rate", DoubleType()),
        StructField("fail_rate", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("row_count", LongType()),
        StructField("min_rows", LongType()),
        StructField("max_rows", LongType()),
        StructField("detail", StringType()),
        StructField("run_ts", TimestampType()),
    ]
)

_AUDIT_SCHEMA = StructType(
    [
        StructField("run_ts", TimestampType()),
        StructField("overall_pass", BooleanType()),
        StructField("results", ArrayType(RESULT_SCHEMA)),
    ]
)


@dataclass(frozen=True)
class Rule:
    """One configured quality rule."""

    rule_id: int
    table_name: str
    check_type: str
    column_name: str | None = None
    threshold: float = 0.0
    min_value: float | None = None
    min_rows: int | None = None
    max_rows: int | None = None
    allowed_values: tuple[str, ...] | None = None

    @classmethod
    def from_mapping(cls, m: Mapping) -> "Rule":
        values = m.get("allowed_values")
        return cls(
            rule_id=int(m["rule_id"]),
            table_name=str(m["table_name"]),
            check_type=str(m["check_type"]),
            column_name=m.get("column_name"),
            threshold=float(m["threshold"]) if m.get("threshold") is not None else 0.0,
            min_value=None if m.get("min_value") is None else float(m["min_value"]),
            min_rows=None if m.get("min_rows") is None else int(m["min_rows"]),
            max_rows=None if m.get("max_rows") is None else int(m["max_rows"]),
            allowed_values=None if values is None else tuple(values),
        )


def rules_from_dataframe(rules: DataFrame) -> list[Rule]:
    """Rules from a rules table. Rule sets are configuration, a few rows, so they are
    brought to the driver to build the aggregate expressions."""
    return [Rule.from_mapping(r.asDict()) for r in rules.orderBy("rule_id").collect()]


def rules_from_mappings(items: Iterable[Mapping]) -> list[Rule]:
    """Rules from plain mappings, such as the output of a YAML or JSON loader."""
    return [Rule.from_mapping(m) for m in items]


# The standard rule sets of Silver policies, claims and trades, numbered 1..n per table:
# (check_type, column, threshold, extra parameters).
_STANDARD_RULES = {
    "policies": [
        ("not_null", "policy_id", 0.0, {}),
        ("not_null", "customer_id", 0.0, {}),
        ("not_null", "premium_amount", 0.0, {}),
        ("null_rate", "agent_id", 0.05, {}),
        ("min_value", "premium_amount", 0.0, {"min_value": 0.0}),
        ("row_count", None, 0.0, {"rows": True}),
        ("unique", "policy_id", 0.0, {}),
        ("allowed_values", "status", 0.0, {"allowed_values": ("ACTIVE", "EXPIRED", "CANCELLED")}),
    ],
    "claims": [
        ("not_null", "claim_id", 0.0, {}),
        ("not_null", "policy_id", 0.0, {}),
        ("null_rate", "claim_amount", 0.15, {}),
        ("min_value", "claim_amount", 0.0, {"min_value": 0.0}),
        ("row_count", None, 0.0, {"rows": True}),
        ("allowed_values", "status", 0.0, {"allowed_values": ("OPEN", "IN REVIEW", "APPROVED", "REJECTED", "CLOSED")}),
    ],
    "trades": [
        ("not_null", "trade_id", 0.0, {}),
        ("not_null", "instrument", 0.0, {}),
        ("min_value", "price", 0.0, {"min_value": 0.0}),
        ("min_value", "quantity", 0.0, {"min_value": 0.0}),
        ("row_count", None, 0.0, {"rows": True}),
        ("allowed_values", "trade_type", 0.0, {"allowed_values": ("BUY", "SELL")}),
    ],
}

#: Default row bounds of the standard rule sets (sized for a small demo delivery).
DEFAULT_ROW_BOUNDS = {"policies": (400, 600), "claims": (250, 350), "trades": (800, 1100)}


def standard_rules(table_name: str, min_rows: int | None = None, max_rows: int | None = None) -> list[Rule]:
    """The standard rule set of one Silver table, numbered from 1; row bounds are parameters."""
    lo, hi = DEFAULT_ROW_BOUNDS[table_name]
    lo = lo if min_rows is None else min_rows
    hi = hi if max_rows is None else max_rows
    out = []
    for i, (check, column, threshold, extra) in enumerate(_STANDARD_RULES[table_name], start=1):
        out.append(
            Rule(
                rule_id=i,
                table_name=table_name,
                check_type=check,
                column_name=column,
                threshold=threshold,
                min_value=extra.get("min_value"),
                min_rows=lo if extra.get("rows") else None,
                max_rows=hi if extra.get("rows") else None,
                allowed_values=extra.get("allowed_values"),
            )
        )
    return out


# -- metric expressions ------------------------------------------------------------------
def _failing_sql(rule: Rule) -> str | None:
    """SQL aggregate counting the rule's failing rows (distinct values for ``unique``)."""
    c = ident(rule.column_name) if rule.column_name else None
    if rule.check_type in ("not_null", "null_rate"):
        return f"count_if({c} IS NULL)"
    if rule.check_type == "min_value":
        return f"count_if({c} < {literal(rule.min_value)})"
    if rule.check_type == "allowed_values":
        values = list(rule.allowed_values or ())
        outside = f"NOT ({c} IN ({', '.join(literal(v) for v in values)}))" if values else "TRUE"
        return f"count_if({c} IS NOT NULL AND {outside})"
    if rule.check_type == "unique":
        # A struct is never NULL, so a NULL value counts as one distinct value.
        return f"count(DISTINCT struct({c}))"
    return None


def _run_ts_sql(run_ts: datetime | None) -> str:
    return "current_timestamp()" if run_ts is None else literal(run_ts)


def _result_sql(
    rule: Rule,
    run_ts: datetime | None,
    *,
    passed: str,
    detail: str,
    null_rate: str | None = None,
    fail_rate: str | None = None,
    row_count: str | None = None,
) -> str:
    def typed(sql: str | None, dtype: str) -> str:
        return f"CAST({'NULL' if sql is None else sql} AS {dtype})"

    fields = [
        ("rule_id", typed(literal(rule.rule_id), "BIGINT")),
        ("table_name", typed(literal(rule.table_name), "STRING")),
        ("check", typed(literal(rule.check_type), "STRING")),
        ("column", typed(literal(rule.column_name), "STRING")),
        ("passed", typed(passed, "BOOLEAN")),
        ("null_rate", typed(null_rate, "DOUBLE")),
        ("fail_rate", typed(fail_rate, "DOUBLE")),
        ("threshold", typed(literal(float(rule.threshold)), "DOUBLE")),
        ("row_count", typed(row_count, "BIGINT")),
        ("min_rows", typed(literal(rule.min_rows), "BIGINT")),
        ("max_rows", typed(literal(rule.max_rows), "BIGINT")),
        ("detail", typed(detail, "STRING")),
        ("run_ts", typed(_run_ts_sql(run_ts), "TIMESTAMP")),
    ]
    return "named_struct(" + ", ".join(f"'{name}', {sql}" for name, sql in fields) + ")"


def _failed_sql(rule: Rule, run_ts: datetime | None, why: str) -> str:
    return _result_sql(rule, run_ts, passed="FALSE", detail=literal(why))


def _rule_result_sql(rule: Rule, run_ts: datetime | None, metric: str | None) -> str:
    """The result struct of one rule over the aggregated row (``_total`` and ``metric``)."""
    total = "_total"
    thr = literal(float(rule.threshold))
    rate = f"(CASE WHEN {total} > 0 THEN CAST({metric} AS DOUBLE) / {total} ELSE CAST(0 AS DOUBLE) END)"
    check = rule.check_type
    if check in ("not_null", "null_rate"):
        detail = f"format_string('nulls: %d of %d rows', {metric}, {total})"
        if check == "null_rate":
            detail = f"format_string('share of nulls: %.1f%% (%d of %d rows)', round({rate} * 100, 1), {metric}, {total})"
        return _result_sql(rule, run_ts, passed=f"{rate} <= {thr}", null_rate=f"round({rate}, 4)", detail=detail)
    if check == "min_value":
        detail = f"format_string('values under %s: %d', {literal(str(rule.min_value))}, {metric})"
        return _result_sql(rule, run_ts, passed=f"{rate} <= {thr}", fail_rate=f"round({rate}, 4)", detail=detail)
    if check == "allowed_values":
        detail = f"format_string('values outside the list: %d', {metric})"
        return _result_sql(rule, run_ts, passed=f"{rate} <= {thr}", fail_rate=f"round({rate}, 4)", detail=detail)
    if check == "row_count":
        lo, hi = literal(rule.min_rows), literal(rule.max_rows)
        detail = f"format_string('rows: %d, wanted %s to %s', {total}, CAST({lo} AS STRING), CAST({hi} AS STRING))"
        return _result_sql(
            rule,
            run_ts,
            passed=f"coalesce({total} >= {lo} AND {total} <= {hi}, FALSE)",
            row_count=total,
            detail=detail,
        )
    if check == "unique":
        dup = f"({total} - {metric})"
        return _result_sql(rule, run_ts, passed=f"{dup} = 0", detail=f"format_string('repeated values: %d', {dup})")
    return _failed_sql(rule, run_ts, "Unknown check type")


def _needs_column(rule: Rule) -> bool:
    return rule.check_type in KNOWN_CHECKS and rule.check_type != "row_count"


def _wrong_type(rule: Rule, df: DataFrame) -> str | None:
    """The type of the rule's column if its check can't compare values of that type."""
    if rule.check_type not in ("min_value", "allowed_values"):
        return None
    kind = df.schema[rule.column_name].dataType
    return None if isinstance(kind, NumericType if rule.check_type == "min_value" else StringType) else kind.simpleString()


def evaluate_rules(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    run_ts: datetime | None = None,
) -> DataFrame:
    """One result row per rule (schema :data:`RESULT_SCHEMA`), one scan per table."""
    parts: list[DataFrame] = []
    static: list[str] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        df = tables.get(rule.table_name)
        if rule.check_type not in KNOWN_CHECKS:
            static.append(_failed_sql(rule, run_ts, "Unknown check type"))
        elif df is None:
            static.append(_failed_sql(rule, run_ts, f"Unknown table {rule.table_name}"))
        elif _needs_column(rule) and rule.column_name is None:
            static.append(_failed_sql(rule, run_ts, "Column not given"))
        elif _needs_column(rule) and rule.column_name not in df.columns:
            static.append(_failed_sql(rule, run_ts, f"Column {rule.column_name} not found"))
        elif (kind := _wrong_type(rule, df)) is not None:
            static.append(_failed_sql(rule, run_ts, f"{rule.check_type} can't judge column {rule.column_name} of type {kind}"))
        else:
            by_table.setdefault(rule.table_name, []).append(rule)
    for table_name, table_rules in by_table.items():
        metrics = ["count(1) AS _total"]
        structs = []
        for rule in table_rules:
            failing = _failing_sql(rule)
            if failing is not None:
                metrics.append(f"{failing} AS _m{rule.rule_id}")
            structs.append(_rule_result_sql(rule, run_ts, f"_m{rule.rule_id}" if failing else None))
        row = tables[table_name].agg(*[F.expr(m) for m in metrics])
        parts.append(row.selectExpr(f"inline(array({', '.join(structs)}))"))
    if static:
        parts.append(spark.range(1).selectExpr(f"inline(array({', '.join(static)}))"))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select([F.col(f.name).cast(f.dataType) for f in RESULT_SCHEMA.fields])


# -- single checks -----------------------------------------------------------------------
def _rate(total: Column, failing: Column) -> Column:
    return F.when(total > 0, failing.cast("double") / total).otherwise(F.lit(0.0))


def _single(df: DataFrame, failing: Column, threshold: float) -> DataFrame:
    row = df.agg(F.count(F.lit(1)).alias("total_rows"), failing.alias("failing_rows"))
    rate = _rate(F.col("total_rows"), F.col("failing_rows"))
    return row.select(
        "total_rows",
        "failing_rows",
        F.round(rate, 4).alias("rate"),
        (rate <= F.lit(float(threshold))).alias("passed"),
    )


def check_not_null(df: DataFrame, column: str, threshold: float = 0.0) -> DataFrame:
    """total_rows, failing_rows (NULLs), rate, passed."""
    return _single(df, F.count_if(F.col(column).isNull()), threshold)


def check_null_rate(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """total_rows, failing_rows (NULLs), rate, percent (1 place), passed."""
    row = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col(column).isNull()).alias("failing_rows"))
    rate = _rate(F.col("total_rows"), F.col("failing_rows"))
    return row.select(
        "total_rows",
        "failing_rows",
        F.round(rate, 4).alias("rate"),
        F.round(rate * 100, 1).alias("percent"),
        (rate <= F.lit(float(threshold))).alias("passed"),
    )


def check_min_value(df: DataFrame, column: str, min_value: float, threshold: float = 0.0) -> DataFrame:
    """total_rows, failing_rows (strictly below the minimum), rate, passed."""
    return _single(df, F.count_if(F.col(column) < F.lit(min_value)), threshold)


def check_allowed_values(df: DataFrame, column: str, values: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """total_rows, failing_rows (non-NULL values outside the list), rate, passed."""
    c = F.col(column)
    outside = ~c.isin(list(values)) if values else F.lit(True)
    return _single(df, F.count_if(c.isNotNull() & outside), threshold)


def check_row_count(df: DataFrame, min_rows: int, max_rows: int) -> DataFrame:
    """total_rows, min_rows, max_rows, passed (bounds inclusive)."""
    lo = F.lit(min_rows).cast("long")
    hi = F.lit(max_rows).cast("long")
    return df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows",
        lo.alias("min_rows"),
        hi.alias("max_rows"),
        ((F.col("total_rows") >= lo) & (F.col("total_rows") <= hi)).alias("passed"),
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """total_rows, distinct_values (NULL counted as one), duplicates, passed."""
    row = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct(F.col(column))).alias("distinct_values"),
    )
    dup = F.col("total_rows") - F.col("distinct_values")
    return row.select("total_rows", "distinct_values", dup.alias("duplicates"), (dup == 0).alias("passed"))


# -- gate and audit ----------------------------------------------------------------------
class QualityGateFailed(RuntimeError):
    """Raised when at least one quality rule failed; later stages must not run."""


def gate_verdict(results: DataFrame) -> DataFrame:
    """One row: overall_pass (every rule passed; an empty rule set passes), rules, failed_rules."""
    ok = F.coalesce(F.col("passed"), F.lit(False))
    return results.agg(
        F.coalesce(F.bool_and(ok), F.lit(True)).alias("overall_pass"),
        F.count(F.lit(1)).alias("rules"),
        F.count_if(~ok).alias("failed_rules"),
    )


def enforce_gate(verdict: DataFrame) -> None:
    """Raise :class:`QualityGateFailed` unless the verdict row says every rule passed."""
    row = verdict.collect()[0]
    if not row["overall_pass"]:
        raise QualityGateFailed(f"{row['failed_rules']} of {row['rules']} quality rules failed")


def audit_file_name(run_ts: datetime) -> str:
    """``dq_run_<yyyyMMdd_HHmmss>.json``, the run's second in UTC."""
    return f"dq_run_{as_utc(run_ts).strftime('%Y%m%d_%H%M%S')}.json"


def write_audit_record(results: DataFrame, run_ts: datetime, audit_dir: str) -> str:
    """Write one JSON audit document for a quality run, on pass and on failure alike.

    The document holds run_ts, overall_pass and every result ordered by rule id, in the
    file ``dq_run_<yyyyMMdd_HHmmss>.json`` named after the run's second; a second run
    within that second replaces it. Only the rule results (one row per configured rule)
    are gathered into the single document row. Returns the file's path.
    """
    path = f"{audit_dir.rstrip('/')}/{audit_file_name(run_ts)}"
    ok = F.coalesce(F.col("passed"), F.lit(False))
    doc = results.agg(
        F.coalesce(F.bool_and(ok), F.lit(True)).alias("overall_pass"),
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in results.columns]))).alias("results"),
    ).select(run_ts_literal(run_ts).alias("run_ts"), "overall_pass", "results")
    write_single_file(doc, path, "json")
    return path


def recorded_results(spark: SparkSession, audit_path: str) -> DataFrame:
    """The rule results that an audit record holds, without evaluating any rule again."""
    return spark.read.schema(_AUDIT_SCHEMA).json(audit_path).select(F.inline("results"))


def read_audit_records(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Audit records in a folder: file_name, run_ts, overall_pass, results (their count)."""
    return spark.read.schema(_AUDIT_SCHEMA).json(f"{audit_dir.rstrip('/')}/dq_run_*.json").select(
        F.col("_metadata.file_name").alias("file_name"), "run_ts", "overall_pass", F.size("results").cast("long").alias("results")
    )
