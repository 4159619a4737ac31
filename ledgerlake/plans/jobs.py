"""Ready-to-run jobs over a folder of delivered source tables.

Each job takes a session and a source folder holding ``policies``, ``claims``,
``trades``, ``market_data`` and ``dq_rules`` as Parquet datasets
(``<folder>/<name>.parquet``) and returns the job's result as a DataFrame. Jobs that
publish tables write them to a new lake folder under the session's shared work folder
(see :func:`ledgerlake.session.fresh_folder`) and return what they wrote, read back.

All jobs stamp :data:`RUN_TS` as their run time so that reruns are reproducible; the
underlying functions in :mod:`ledgerlake.plans` take the run time as a parameter.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import model_tests, profile, quality
from ledgerlake.plans import gold, insurance, landing, market, pipeline, reporting, trading
from ledgerlake.plans.bronze import BRONZE_BUILDERS
from ledgerlake.plans.schedule import RunPolicy, scheduled_refresh
from ledgerlake.plans.silver import SILVER_BUILDERS, rejected_rows
from ledgerlake.session import fresh_folder
from ledgerlake.sources.export import export_tables, load_seed
from ledgerlake.sources.feeds import read_dq_rules, read_feed, read_market_data, read_table
from ledgerlake.sources.schemas import FEEDS
from ledgerlake.sources.store import TableStore

#: Run time stamped by the catalog jobs (``_ingested_at``, ``_created_at``, ``run_ts``).
RUN_TS = datetime(2026, 12, 1, 6, 0, 0, tzinfo=timezone.utc)


def source_label(feed: str) -> str:
    """The ``_source_file`` text of a feed read from a source folder."""
    return f"{feed}.parquet"


def _feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {feed: read_feed(spark, source_dir, feed) for feed in FEEDS}


def _sources() -> dict[str, str]:
    return {feed: source_label(feed) for feed in FEEDS}


def landed_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """A feed as landed in Bronze (not stored), stamped with the catalog run time."""
    return BRONZE_BUILDERS[feed](read_feed(spark, source_dir, feed), RUN_TS, source_label(feed))


def cleaned_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """A feed cleaned to Silver (not stored)."""
    return SILVER_BUILDERS[feed](landed_feed(spark, source_dir, feed))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_folder(spark, label), fresh=True)


def _publish(spark: SparkSession, label: str, table_name: str, df: DataFrame) -> DataFrame:
    store = _store(spark, label)
    store.write(table_name, df)
    return store.read(table_name)


# -- Bronze ------------------------------------------------------------------------------
def bronze_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy feed landed unchanged with _ingested_at and _source_file; stored as Bronze."""
    return _publish(spark, "bronze", "bronze_policies", landed_feed(spark, source_dir, "policies"))


def bronze_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim feed landed unchanged with _ingested_at and _source_file; stored as Bronze."""
    return _publish(spark, "bronze", "bronze_claims", landed_feed(spark, source_dir, "claims"))


def bronze_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade feed landed unchanged with _ingested_at and _source_file; stored as Bronze."""
    return _publish(spark, "bronze", "bronze_trades", landed_feed(spark, source_dir, "trades"))


def bronze_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all three feeds; one row per table with the rows written."""
    store = _store(spark, "bronze-stage")
    written = pipeline.bronze_stage(spark, _feeds(spark, source_dir), store, RUN_TS, _sources())
    return pipeline.stage_report(spark, written, "bronze_")


def landing_quarantine_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines landed by their headers' column names; returns those set aside, with reasons."""
    return landing.quarantine_ingest(read_table(spark, source_dir, "feed_lines"), _store(spark, "quarantine"), RUN_TS)


# -- Silver ------------------------------------------------------------------------------
def silver_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest valid version per policy, parsed and normalised; stored as Silver."""
    return _publish(spark, "silver", "silver_policies", cleaned_feed(spark, source_dir, "policies"))


def silver_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims with ids, amounts flagged and zero-filled, parsed; stored as Silver."""
    return _publish(spark, "silver", "silver_claims", cleaned_feed(spark, source_dir, "claims"))


def silver_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trades, parsed, with trade value; stored as Silver."""
    return _publish(spark, "silver", "silver_trades", cleaned_feed(spark, source_dir, "trades"))


def silver_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land Bronze, then clean and publish all three Silver tables; rows written per table."""
    store = _store(spark, "silver-stage")
    pipeline.bronze_stage(spark, _feeds(spark, source_dir), store, RUN_TS, _sources())
    return pipeline.stage_report(spark, pipeline.silver_stage(store), "silver_")


def silver_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that cleaning removes, per table and first applicable reason."""
    return rejected_rows(*[landed_feed(spark, source_dir, f) for f in FEEDS])


# -- Gold --------------------------------------------------------------------------------
def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    if name == "claims_summary":
        return gold.claims_summary(
            cleaned_feed(spark, source_dir, "claims"), cleaned_feed(spark, source_dir, "policies"), RUN_TS
        )
    if name == "daily_pnl":
        return gold.daily_pnl(cleaned_feed(spark, source_dir, "trades"), RUN_TS, sort=False)
    return gold.policy_portfolio(cleaned_feed(spark, source_dir, "policies"), RUN_TS)


def gold_claims_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per policy type and status with premium collected and loss ratio; stored."""
    return _publish(spark, "gold", "gold_claims_summary", _gold(spark, source_dir, "claims_summary"))


def gold_daily_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled-trade net cash flow per UTC day, desk and instrument; stored, sorted."""
    stored = _publish(spark, "gold", "gold_daily_pnl", _gold(spark, source_dir, "daily_pnl"))
    return stored.orderBy(F.col("trade_date").asc_nulls_first(), F.col("desk_id").asc_nulls_first())


def gold_policy_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies per type and status with premium totals and distinct customers; stored."""
    return _publish(spark, "gold", "gold_policy_portfolio", _gold(spark, source_dir, "policy_portfolio"))


def gold_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and clean, then build and publish the three Gold tables; rows written per table."""
    store = _store(spark, "gold-stage")
    pipeline.bronze_stage(spark, _feeds(spark, source_dir), store, RUN_TS, _sources())
    pipeline.silver_stage(store)
    return pipeline.stage_report(spark, pipeline.gold_stage(store, RUN_TS), "gold_")


def orphan_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver claims whose policy id matches no Silver policy."""
    return gold.orphan_claims(cleaned_feed(spark, source_dir, "claims"), cleaned_feed(spark, source_dir, "policies"))


def approx_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy portfolio with a sketch-based distinct customer estimate per group."""
    return gold.approx_policy_portfolio(cleaned_feed(spark, source_dir, "policies"))


# -- markets, positions and policies over time -------------------------------------------
def _quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.silver_quotes(read_market_data(spark, source_dir))


def market_data_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quote bars through Bronze and Silver to daily prices per instrument; all three stored."""
    feed = read_market_data(spark, source_dir)
    return market.refresh_market_data(feed, _store(spark, "market"), RUN_TS, source_label("market_data"))


def trade_quote_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Silver trade against the market quote in force when it was made."""
    return trading.trade_quote_check(cleaned_feed(spark, source_dir, "trades"), _quotes(spark, source_dir))


def desk_positions_valued(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every desk's open positions at market prices, day by day."""
    return trading.desk_positions_valued(cleaned_feed(spark, source_dir, "trades"), market.daily_prices(_quotes(spark, source_dir)))


def realised_trading_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gains realised by closing positions, first in first out, per day, desk and instrument."""
    return trading.realised_gains(cleaned_feed(spark, source_dir, "trades"))


def policy_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every policy with its span of validity."""
    return insurance.policy_history(landed_feed(spark, source_dir, "policies"))


def claims_cover_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Silver claim against the policy version in force on the day of loss."""
    return insurance.claims_cover_check(cleaned_feed(spark, source_dir, "claims"), policy_history(spark, source_dir))


def monthly_earned_loss_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims against earned premium per policy type and month."""
    return insurance.monthly_earned_loss_ratio(cleaned_feed(spark, source_dir, "policies"), cleaned_feed(spark, source_dir, "claims"))


def claims_reserve_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated cost of claims that aren't filed yet, per policy type and month of loss."""
    return insurance.claims_reserve_estimate(cleaned_feed(spark, source_dir, "claims"), cleaned_feed(spark, source_dir, "policies"))


# -- reporting layer ---------------------------------------------------------------------
def _stg(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    if name == "stg_claims_summary":
        return reporting.stg_claims_summary(_gold(spark, source_dir, "claims_summary"))
    if name == "stg_daily_pnl":
        return reporting.stg_daily_pnl(_gold(spark, source_dir, "daily_pnl"))
    return reporting.stg_policy_portfolio(_gold(spark, source_dir, "policy_portfolio"))


def _view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return spark.table(name)


def stg_claims_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the claims summary, published as ``stg_claims_summary``."""
    return _view(spark, "stg_claims_summary", _stg(spark, source_dir, "stg_claims_summary"))


def stg_daily_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of daily P&L, published as ``stg_daily_pnl``."""
    return _view(spark, "stg_daily_pnl", _stg(spark, source_dir, "stg_daily_pnl"))


def stg_policy_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the policy portfolio, published as ``stg_policy_portfolio``."""
    return _view(spark, "stg_policy_portfolio", _stg(spark, source_dir, "stg_policy_portfolio"))


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.int_claims_enriched(
        _stg(spark, source_dir, "stg_claims_summary"), _stg(spark, source_dir, "stg_policy_portfolio")
    )


def int_claims_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim groups paired with their type's portfolio rows, published as a view."""
    return _view(spark, "int_claims_enriched", _enriched(spark, source_dir))


def mart_loss_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss-ratio mart per policy type and risk tier; stored, highest mean ratio first."""
    stored = _publish(spark, "mart", "mart_loss_ratio", reporting.mart_loss_ratio(_enriched(spark, source_dir)))
    return stored.orderBy(F.col("avg_loss_ratio").desc_nulls_last())


def mart_loss_ratio_single_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss-ratio mart with one portfolio row per policy type, so totals match Silver."""
    return reporting.mart_loss_ratio_single_portfolio(
        _stg(spark, source_dir, "stg_claims_summary"), _stg(spark, source_dir, "stg_policy_portfolio")
    )


def mart_trading_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trading mart per desk and instrument; stored, highest total first."""
    stg = _stg(spark, source_dir, "stg_daily_pnl")
    stored = _publish(spark, "mart", "mart_trading_summary", reporting.mart_trading_summary(stg))
    return stored.orderBy(F.col("total_net_pnl").desc_nulls_last())


def _lake_with_gold(spark: SparkSession, source_dir: str, label: str) -> TableStore:
    store = _store(spark, label)
    pipeline.bronze_stage(spark, _feeds(spark, source_dir), store, RUN_TS, _sources())
    pipeline.silver_stage(store)
    pipeline.gold_stage(store, RUN_TS)
    return store


def sql_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lake to Gold, then publish the reporting layer; one row per model."""
    store = _lake_with_gold(spark, source_dir, "sql-layer")
    return pipeline.build_reporting_layer(spark, store).models


def test_model_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The configured model tests over the published reporting layer; one row per test."""
    store = _lake_with_gold(spark, source_dir, "model-tests")
    return pipeline.build_reporting_layer(spark, store).tests


# -- whole runs --------------------------------------------------------------------------
def _rules(spark: SparkSession, source_dir: str) -> list[quality.Rule]:
    return quality.rules_from_dataframe(read_dq_rules(spark, source_dir))


def gated_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feeds to marts behind the quality gate on this run's Silver.

    Returns the run report; when the gate fails it holds only Bronze and gate rows.
    (The command-line entry point exits with an error in that case.)
    """
    root = fresh_folder(spark, "refresh")
    rules = [r for r in _rules(spark, source_dir) if r.table_name in FEEDS]
    outcome = pipeline.gated_refresh_run(
        spark,
        _feeds(spark, source_dir),
        rules,
        TableStore(spark, f"{root}/lake", fresh=True),
        f"{root}/quality",
        RUN_TS,
        extra_tables={"market_data": read_market_data(spark, source_dir)},
        sources=_sources(),
    )
    return outcome.report


def scheduled_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gated refresh operated as the daily run: retries on errors, time limit,
    alert on failure, completion marker. One row per attempt plus the final status."""
    root = fresh_folder(spark, "daily")
    rules = [r for r in _rules(spark, source_dir) if r.table_name in FEEDS]
    feeds = _feeds(spark, source_dir)
    store = TableStore(spark, f"{root}/lake", fresh=True)
    market = read_market_data(spark, source_dir)

    def refresh() -> pipeline.RefreshOutcome:
        return pipeline.gated_refresh_run(
            spark, feeds, rules, store, f"{root}/quality", RUN_TS,
            extra_tables={"market_data": market}, sources=_sources(),
        )

    return scheduled_refresh(spark, refresh, f"{root}/runs", RUN_TS, RunPolicy(retry_delay=timedelta(seconds=5)))


def batch_script_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, Silver, Gold without a gate, then Silver policies read at version 0."""
    store = _store(spark, "batch")
    return pipeline.batch_script_run(spark, _feeds(spark, source_dir), store, RUN_TS, _sources())


def stage_rerun_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ungated refresh twice and compare all nine lake tables between runs."""
    store = _store(spark, "rerun")
    return pipeline.rerun_idempotent(spark, _feeds(spark, source_dir), store, RUN_TS, _sources())


def gold_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the three Gold tables as single headed CSV files; one row per file."""
    store = _lake_with_gold(spark, source_dir, "export")
    folder = fresh_folder(spark, "seeds")
    return export_tables({name: store.read(f"gold_{name}") for name in gold.GOLD_TABLES}, folder)


def seed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export Gold claims summary to CSV, then load it back with inferred column types."""
    folder = fresh_folder(spark, "seeds")
    export_tables({"claims_summary": gold_claims_summary(spark, source_dir)}, folder).collect()
    return load_seed(spark, f"{folder}/claims_summary.csv")


# -- quality -----------------------------------------------------------------------------
def _checked_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    tables = {feed: cleaned_feed(spark, source_dir, feed) for feed in FEEDS}
    tables["market_data"] = read_market_data(spark, source_dir)
    return tables


def dq_run_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every configured rule on Silver tables and delivered quotes; one result per rule."""
    return quality.evaluate_rules(spark, _checked_tables(spark, source_dir), _rules(spark, source_dir), RUN_TS)


def _suite(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    tables = {feed: cleaned_feed(spark, source_dir, feed)}
    return quality.evaluate_rules(spark, tables, quality.standard_rules(feed), RUN_TS)


def dq_suite_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight standard policy rules on Silver policies."""
    return _suite(spark, source_dir, "policies")


def dq_suite_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six standard claim rules on Silver claims."""
    return _suite(spark, source_dir, "claims")


def dq_suite_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six standard trade rules on Silver trades."""
    return _suite(spark, source_dir, "trades")


def dq_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict over all configured rules, taken from the audit record once it is written.

    The verdict row is returned on pass and on failure; the ``gate`` command ends with an
    error instead when a rule failed.
    """
    record = quality.write_audit_record(dq_run_suite(spark, source_dir), RUN_TS, fresh_folder(spark, "quality"))
    return quality.gate_verdict(quality.recorded_results(spark, record))


def dq_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the audit record of a quality run and read the folder's records back."""
    folder = fresh_folder(spark, "quality")
    quality.write_audit_record(dq_run_suite(spark, source_dir), RUN_TS, folder)
    return quality.read_audit_records(spark, folder)


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL share of Silver policies' customer_id against threshold 0."""
    return quality.check_not_null(cleaned_feed(spark, source_dir, "policies"), "customer_id", 0.0)


def dq_null_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL share of landed claim amounts against a tolerated 15%."""
    return quality.check_null_rate(read_feed(spark, source_dir, "claims"), "claim_amount", 0.15)


def dq_min_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of Silver claims with a negative amount, against threshold 0."""
    return quality.check_min_value(cleaned_feed(spark, source_dir, "claims"), "claim_amount", 0.0, 0.0)


def dq_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trades row count within the standard trade rule's bounds."""
    lo, hi = quality.DEFAULT_ROW_BOUNDS["trades"]
    return quality.check_row_count(cleaned_feed(spark, source_dir, "trades"), lo, hi)


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness of policy_id on the landed policy feed (NULL counted as a value)."""
    return quality.check_unique(read_feed(spark, source_dir, "policies"), "policy_id")


def dq_allowed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of Silver trades whose type is neither BUY nor SELL, against threshold 0."""
    return quality.check_allowed_values(cleaned_feed(spark, source_dir, "trades"), "trade_type", ["BUY", "SELL"], 0.0)


# -- model tests -------------------------------------------------------------------------
CLAIM_STATUSES = ("OPEN", "IN REVIEW", "APPROVED", "REJECTED", "CLOSED")


def test_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated policy ids of the landed policy feed, with their counts."""
    return model_tests.unique_violations(read_feed(spark, source_dir, "policies"), "policy_id")


def test_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per landed claim without an amount."""
    return model_tests.not_null_violations(read_feed(spark, source_dir, "claims"), "claim_amount")


def test_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver claim statuses outside the accepted list, with their counts."""
    return model_tests.accepted_values_violations(cleaned_feed(spark, source_dir, "claims"), "status", CLAIM_STATUSES)


def test_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count and flags of the accepted-status test on Silver claims."""
    return model_tests.test_verdict(test_accepted_values(spark, source_dir))


# -- profiles ----------------------------------------------------------------------------
def bronze_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts and rates of every column of the three landed feeds."""
    return profile.null_profile(_feeds(spark, source_dir))


def date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date and time texts of the landed feeds that cleaning will turn into NULL."""
    return profile.date_parse_failures(_feeds(spark, source_dir))


def category_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category spellings of the landed feeds with their normalised form and counts."""
    return profile.category_variants(_feeds(spark, source_dir))


def quote_bar_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-instrument integrity profile of the delivered quote bars."""
    return profile.quote_bar_anomalies(read_market_data(spark, source_dir))
