"""Audit columns stamped on landed rows, and run-time literals."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_utc(run_ts: datetime) -> datetime:
    """A run time as an aware UTC datetime; naive values are taken to be UTC."""
    if run_ts.tzinfo is None:
        return run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc)


def run_ts_literal(run_ts: datetime | None) -> Column:
    """The run's instant as a ``TimestampType`` literal; ``None`` means the query start."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(as_utc(run_ts)).cast("timestamp")


def with_audit_columns(df: DataFrame, run_ts: datetime | None, source: str | Column) -> DataFrame:
    """Append ``_ingested_at`` (the run time) and ``_source_file`` (what was read).

    ``source`` is either a literal text, the same on every row, or a column such as the
    row's own file path when one feed spans many files.
    """
    src = source if isinstance(source, Column) else F.lit(source)
    return df.withColumns({"_ingested_at": run_ts_literal(run_ts), "_source_file": src.cast("string")})
