"""Whole-pipeline runs over a versioned lake.

Stages read their inputs from the lake (or, for Bronze, from the delivered feeds),
write their outputs as new table versions, and report rows written. Because every
write replaces a table through :class:`~ledgerlake.sources.store.TableStore`, rerunning
a stage, or retrying one that stopped half-way, leaves the same contents as one clean
run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.operators.model_tests import run_model_tests
from ledgerlake.operators.quality import (
    Rule,
    evaluate_rules,
    gate_verdict,
    recorded_results,
    write_audit_record,
)
from ledgerlake.plans import gold, reporting
from ledgerlake.plans.bronze import BRONZE_BUILDERS
from ledgerlake.plans.silver import SILVER_BUILDERS
from ledgerlake.sources.csv_feed import land_feed_files, list_feed_files
from ledgerlake.sources.schemas import FEEDS
from ledgerlake.sources.store import PendingWrites, TableStore, WriteResult

log = logging.getLogger(__name__)
T = TypeVar("T")

REPORT_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("rows", LongType())]
)


def with_retries(stage: Callable[[], T], retries: int = 2, name: str = "stage") -> T:
    """Run ``stage``; on failure run it again, up to ``retries`` more times.

    Safe because stages only replace tables: an attempt that stopped mid-write left an
    uncommitted version that readers never see. A plan that Spark rejects (a missing
    column, say) would be rejected again, so it fails at once.
    """
    attempt = 0
    while True:
        try:
            return stage()
        except AnalysisException:
            raise
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            log.warning("%s failed; retry %d of %d", name, attempt, retries, exc_info=True)


def rows_report(spark: SparkSession, results: list[tuple[str, int]], schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """A small DataFrame of (name, rows) pairs gathered from write observations."""
    return spark.createDataFrame(results, schema)


# -- stages ------------------------------------------------------------------------------
def bronze_stage(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    store: TableStore,
    run_ts: datetime | None,
    sources: Mapping[str, str] | None = None,
) -> list[WriteResult]:
    """Land policies, claims and trades as ``bronze_<feed>``, replacing earlier contents."""
    landed = {
        f"bronze_{feed}": BRONZE_BUILDERS[feed](feeds[feed], run_ts, (sources or {}).get(feed, feed)) for feed in FEEDS
    }
    return store.write_many(landed)


def prepare_silver(store: TableStore) -> PendingWrites:
    """Clean the stored Bronze tables and write ``silver_<feed>`` without publishing them."""
    return store.prepare({f"silver_{feed}": SILVER_BUILDERS[feed](store.read(f"bronze_{feed}")) for feed in FEEDS})


def silver_stage(store: TableStore) -> list[WriteResult]:
    """Clean the stored Bronze tables and publish ``silver_<feed>``."""
    return store.commit(prepare_silver(store))


def gold_frames(read: Callable[[str], DataFrame], run_ts: datetime | None) -> dict[str, DataFrame]:
    """The Gold tables, not yet stored, from the Silver tables that ``read`` gives by name."""
    claims = read("silver_claims")
    policies = read("silver_policies")
    trades = read("silver_trades")
    return {
        "claims_summary": gold.claims_summary(claims, policies, run_ts),
        "daily_pnl": gold.daily_pnl(trades, run_ts, sort=False),
        "policy_portfolio": gold.policy_portfolio(policies, run_ts),
    }


def gold_stage(store: TableStore, run_ts: datetime | None) -> list[WriteResult]:
    """Build the three Gold tables from stored Silver and write ``gold_<table>``."""
    frames = gold_frames(store.read, run_ts)
    return store.write_many({f"gold_{name}": frames[name] for name in gold.GOLD_TABLES})


def stage_report(spark: SparkSession, results: list[WriteResult], prefix: str) -> DataFrame:
    return rows_report(spark, [(r.table_name.removeprefix(prefix), r.rows) for r in results])


# -- reporting layer ---------------------------------------------------------------------
@dataclass
class ReportingLayer:
    models: DataFrame  # model, kind, rows
    tests: DataFrame  # model, column_name, test, failures, status
    frames: dict[str, DataFrame]


MODEL_KINDS = (
    ("stg_claims_summary", "view"),
    ("stg_daily_pnl", "view"),
    ("stg_policy_portfolio", "view"),
    ("int_claims_enriched", "view"),
    ("mart_loss_ratio", "table"),
    ("mart_trading_summary", "table"),
    ("starter_table", "table"),
    ("starter_view", "view"),
)


def build_reporting_layer(spark: SparkSession, store: TableStore, publish_views: bool = True) -> ReportingLayer:
    """Publish staging and intermediate views, store the marts and starter table, run tests.

    Views are session temporary views named after their models; marts are rebuilt in
    full as new table versions and exposed as views over the stored table. The model
    tests run last; their results are stored as ``model_test_results`` and returned in
    ``tests``. Test failures are never raised.
    """
    stg_claims = reporting.stg_claims_summary(store.read("gold_claims_summary"))
    stg_pnl = reporting.stg_daily_pnl(store.read("gold_daily_pnl"))
    stg_portfolio = reporting.stg_policy_portfolio(store.read("gold_policy_portfolio"))
    enriched = reporting.int_claims_enriched(stg_claims, stg_portfolio)
    starter_table, _ = reporting.starter_models(spark)
    stored = {
        "mart_loss_ratio": reporting.mart_loss_ratio(enriched),
        "mart_trading_summary": reporting.mart_trading_summary(stg_pnl),
        "starter_table": starter_table,
    }
    written = {r.table_name: r for r in store.write_many(stored)}
    starter_stored = store.read("starter_table")
    frames = {
        "stg_claims_summary": stg_claims,
        "stg_daily_pnl": stg_pnl,
        "stg_policy_portfolio": stg_portfolio,
        "int_claims_enriched": enriched,
        "mart_loss_ratio": store.read("mart_loss_ratio").orderBy(F.col("avg_loss_ratio").desc_nulls_last()),
        "mart_trading_summary": store.read("mart_trading_summary").orderBy(F.col("total_net_pnl").desc_nulls_last()),
        "starter_table": starter_stored,
        "starter_view": starter_stored.where(F.col("id") == 1),
    }
    if publish_views:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
    counted = None
    for name, kind in MODEL_KINDS:
        if name in written:
            part = spark.range(1).select(F.lit(name).alias("model"), F.lit(kind).alias("kind"), F.lit(written[name].rows).cast("long").alias("rows"))
        else:
            part = frames[name].agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("model"), F.lit(kind).alias("kind"), "rows"
            )
        counted = part if counted is None else counted.unionByName(part)
    store.write("model_test_results", run_model_tests(spark, frames))
    return ReportingLayer(models=counted, tests=store.read("model_test_results"), frames=frames)


# -- whole runs --------------------------------------------------------------------------
STEP_SCHEMA = StructType(
    [StructField("step", StringType()), StructField("table_name", StringType()), StructField("rows", LongType())]
)


def batch_script_run(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    store: TableStore,
    run_ts: datetime | None,
    sources: Mapping[str, str] | None = None,
    retries: int = 2,
) -> DataFrame:
    """Bronze, Silver and Gold in order without a gate, then Silver policies at version 0.

    Returns (step, table_name, rows) per table written plus (history, silver_policies_v0,
    rows of the first Silver policies version ever written to this lake).
    """
    rows: list[tuple[str, str, int]] = []
    for r in with_retries(lambda: bronze_stage(spark, feeds, store, run_ts, sources), retries, "bronze"):
        rows.append(("bronze", r.table_name.removeprefix("bronze_"), r.rows))
    for r in with_retries(lambda: silver_stage(store), retries, "silver"):
        rows.append(("silver", r.table_name.removeprefix("silver_"), r.rows))
    for r in with_retries(lambda: gold_stage(store, run_ts), retries, "gold"):
        rows.append(("gold", r.table_name.removeprefix("gold_"), r.rows))
    report = spark.createDataFrame(rows, STEP_SCHEMA)
    history = store.read("silver_policies", version=0).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("history").alias("step"), F.lit("silver_policies_v0").alias("table_name"), "rows"
    )
    return report.unionByName(history)


STAGE_SCHEMA = StructType(
    [StructField("stage", StringType()), StructField("table_name", StringType()), StructField("rows", LongType())]
)


@dataclass
class RefreshOutcome:
    """Report of a gated refresh; ``passed`` is False when the quality gate stopped it."""

    report: DataFrame
    passed: bool
    results: DataFrame
    audit_path: str


def gated_refresh_run(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    rules: list[Rule],
    store: TableStore,
    audit_dir: str,
    run_ts: datetime,
    extra_tables: Mapping[str, DataFrame] | None = None,
    sources: Mapping[str, str] | None = None,
    retries: int = 2,
) -> RefreshOutcome:
    """Raw feeds to marts, publishing nothing past Bronze unless this run's Silver passes.

    Order: land Bronze; write this run's Silver without publishing it; evaluate the
    rules on the written files (``extra_tables`` supplies tables such as quotes as
    delivered); write the audit record and take the verdict from it; then, only if every
    rule passed, publish those same Silver files, Gold and the reporting layer and run
    the model tests (which never gate). On failure the report holds the Bronze and gate
    rows only and previously published tables stay as they were.
    """
    rows: list[tuple[str, str, int]] = []
    for r in with_retries(lambda: bronze_stage(spark, feeds, store, run_ts, sources), retries, "bronze"):
        rows.append(("bronze", r.table_name.removeprefix("bronze_"), r.rows))
    silver = with_retries(lambda: prepare_silver(store), retries, "silver")
    checked = {**(extra_tables or {}), **{feed: silver.frames[f"silver_{feed}"] for feed in FEEDS}}
    audit_path = write_audit_record(evaluate_rules(spark, checked, rules, run_ts), run_ts, audit_dir)
    results = recorded_results(spark, audit_path)
    verdict = gate_verdict(results).collect()[0]
    rows.append(("gate", "rules", int(verdict["failed_rules"])))
    passed = bool(verdict["overall_pass"])
    if passed:
        for r in store.commit(silver):
            rows.append(("silver", r.table_name.removeprefix("silver_"), r.rows))
        for r in with_retries(lambda: gold_stage(store, run_ts), retries, "gold"):
            rows.append(("gold", r.table_name.removeprefix("gold_"), r.rows))
        layer = build_reporting_layer(spark, store)
        stages = {
            "stg_claims_summary": "staging",
            "stg_daily_pnl": "staging",
            "stg_policy_portfolio": "staging",
            "int_claims_enriched": "intermediate",
            "mart_loss_ratio": "mart",
            "mart_trading_summary": "mart",
        }
        for m in layer.models.collect():
            if m["model"] in stages:
                rows.append((stages[m["model"]], m["model"], int(m["rows"])))
        failing = layer.tests.agg(F.count_if(F.col("status") != "pass").alias("n")).collect()[0]["n"]
        rows.append(("tests", "model_tests", int(failing)))
    return RefreshOutcome(spark.createDataFrame(rows, STAGE_SCHEMA), passed, results, audit_path)


LAKE_TABLES = (
    "bronze_policies", "bronze_claims", "bronze_trades",
    "silver_policies", "silver_claims", "silver_trades",
    "gold_claims_summary", "gold_daily_pnl", "gold_policy_portfolio",
)


def _row_digest(columns: list[str]) -> list[Column]:
    """128 bits of a row as four signed 32-bit numbers; equal rows (NaN equals NaN, 0.0 equals -0.0) have equal ones."""
    # Spark's hash passes over NULLs, so where they stand is hashed as well.
    row = [*(F.col(c) for c in columns), *(F.col(c).isNull() for c in columns)]
    hashes = [F.xxhash64(F.lit(seed), *row) for seed in (1, 2)]
    return [half for h in hashes for half in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]


def compare_versions(store: TableStore, table_name: str, first: int, second: int) -> DataFrame:
    """One row: table_name, rows_first, rows_rerun, identical (equal as multisets of rows).

    Every row of both versions is read, but none is shuffled: the digests of one version's rows are added up and
    those of the other's taken away, copy by copy. Equal contents always leave zero; contents that differ would do so
    with a chance of 2**-128.
    """
    a = store.read(table_name, first).withColumn("_side", F.lit(1))
    b = store.read(table_name, second).withColumn("_side", F.lit(-1))
    digest = _row_digest([c for c in a.columns if c != "_side"])
    left = [F.coalesce(F.sum(F.col("_side") * part), F.lit(0)) for part in digest]
    return a.unionByName(b).agg(
        F.count_if(F.col("_side") == 1).alias("rows_first"),
        F.count_if(F.col("_side") == -1).alias("rows_rerun"),
        F.array(*left).alias("_left"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows_first",
        "rows_rerun",
        ((F.col("rows_first") == F.col("rows_rerun")) & F.forall("_left", lambda x: x == 0)).alias("identical"),
    )


def rerun_idempotent(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    store: TableStore,
    run_ts: datetime,
    sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the ungated refresh twice with the same inputs and compare every lake table."""
    batch_script_run(spark, feeds, store, run_ts, sources)
    first = {t: store.current_version(t) for t in LAKE_TABLES}
    batch_script_run(spark, feeds, store, run_ts, sources)
    second = {t: store.current_version(t) for t in LAKE_TABLES}
    out = None
    for t in LAKE_TABLES:
        part = compare_versions(store, t, first[t], second[t])
        out = part if out is None else out.unionByName(part)
    return out


# -- landing -----------------------------------------------------------------------------
FILE_REPORT_SCHEMA = StructType(
    [StructField("feed", StringType()), StructField("file_path", StringType()), StructField("rows", LongType())]
)


def files_report(spark: SparkSession, landing_root: str, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """feed, file_path, rows: Bronze rows per delivered file, 0 for files without data rows."""
    out = None
    for feed, df in bronze.items():
        counts = df.groupBy(F.col("_source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))
        files = list_feed_files(spark, landing_root, feed)
        part = files.join(counts, "file_path", "left").select(
            F.lit(feed).alias("feed"), "file_path", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def landing_ingest(
    spark: SparkSession, landing_root: str, store: TableStore, run_ts: datetime | None
) -> DataFrame:
    """Land every delivered file of the three feeds into ``bronze_<feed>`` (replacing it)
    and report Bronze rows per file."""
    store.write_many({f"bronze_{feed}": land_feed_files(spark, landing_root, feed, run_ts) for feed in FEEDS})
    return files_report(spark, landing_root, {feed: store.read(f"bronze_{feed}") for feed in FEEDS})
