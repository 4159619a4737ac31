"""Bronze: land each feed unchanged, plus ingestion time and source path.

Nothing is dropped, deduplicated, trimmed or parsed at this layer; repeated rows,
NULL ids and malformed text all stay so that later layers can account for them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame

from ledgerlake.sources.audit import with_audit_columns
from ledgerlake.sources.feeds import conform
from ledgerlake.sources.schemas import CLAIM_SCHEMA, POLICY_SCHEMA, TRADE_SCHEMA


def land(feed: DataFrame, schema, run_ts: datetime | None, source: str | Column) -> DataFrame:
    """The feed in its declared schema with ``_ingested_at`` and ``_source_file`` appended."""
    return with_audit_columns(conform(feed, schema), run_ts, source)


def bronze_policies(feed: DataFrame, run_ts: datetime | None, source: str | Column) -> DataFrame:
    return land(feed, POLICY_SCHEMA, run_ts, source)


def bronze_claims(feed: DataFrame, run_ts: datetime | None, source: str | Column) -> DataFrame:
    return land(feed, CLAIM_SCHEMA, run_ts, source)


def bronze_trades(feed: DataFrame, run_ts: datetime | None, source: str | Column) -> DataFrame:
    return land(feed, TRADE_SCHEMA, run_ts, source)


BRONZE_BUILDERS = {
    "policies": bronze_policies,
    "claims": bronze_claims,
    "trades": bronze_trades,
}
