"""Profiles of landed feeds: NULL rates, unparseable dates, category spellings.

Each profile scans each feed once: all columns of a feed are measured in one ``agg``
(or, for spellings, unpivoted with ``stack`` into one grouped count), then unpivoted
into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import is_exact_date, is_exact_timestamp, normalize_category

#: Date and time columns of each feed, as (column, kind).
DATE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "policies": (("start_date", "date"), ("end_date", "date"), ("created_at", "timestamp")),
    "claims": (("claim_date", "date"), ("created_at", "timestamp")),
    "trades": (("trade_timestamp", "timestamp"), ("settlement_date", "date")),
}

#: Category columns of each feed that cleaning normalises.
CATEGORY_COLUMNS: dict[str, tuple[str, ...]] = {
    "policies": ("policy_type", "status"),
    "claims": ("status",),
    "trades": ("trade_type", "status"),
}


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, total_rows, null_rows, null_rate (4 places; 0 when empty)."""
    parts = []
    for table, df in feeds.items():
        cols = list(df.columns)
        row = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        cells = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(cols)
        ]
        parts.append(
            row.select(F.lit(table).alias("table_name"), F.col("_total").alias("total_rows"), F.inline(F.array(*cells)))
        )
    total = F.col("total_rows")
    return _union(parts).select(
        "table_name",
        "column_name",
        "total_rows",
        "null_rows",
        F.round(F.when(total > 0, F.col("null_rows") / total).otherwise(F.lit(0.0)), 4).alias("null_rate"),
    )


def date_parse_failures(feeds: Mapping[str, DataFrame], columns=DATE_COLUMNS) -> DataFrame:
    """table_name, column_name, total_rows, null_rows, unparseable_rows (non-NULL, not exact)."""
    parts = []
    for table, df in feeds.items():
        specs = columns.get(table, ())
        if not specs:
            continue
        exprs = [F.count(F.lit(1)).alias("_total")]
        cells = []
        for i, (c, kind) in enumerate(specs):
            ok = is_exact_date(c) if kind == "date" else is_exact_timestamp(c)
            exprs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            exprs.append(F.count_if(F.col(c).isNotNull() & ~ok).alias(f"_u{i}"))
            cells.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_n{i}").alias("null_rows"),
                    F.col(f"_u{i}").alias("unparseable_rows"),
                )
            )
        parts.append(
            df.agg(*exprs).select(
                F.lit(table).alias("table_name"), F.col("_total").alias("total_rows"), F.inline(F.array(*cells))
            )
        )
    return _union(parts).select("table_name", "column_name", "total_rows", "null_rows", "unparseable_rows")


def category_variants(feeds: Mapping[str, DataFrame], columns=CATEGORY_COLUMNS) -> DataFrame:
    """table_name, column_name, raw_value, normalised_value, rows: each raw spelling's count.

    The columns of one feed are unpivoted and counted in a single grouped aggregate, so
    each feed is scanned once and partially aggregated before its shuffle.
    """
    parts = []
    for table, df in feeds.items():
        cols = columns.get(table, ())
        if not cols:
            continue
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
        long = df.select(F.inline(cells))
        counted = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(table).alias("table_name"), "*"))
    return _union(parts).select(
        "table_name",
        "column_name",
        "raw_value",
        normalize_category("raw_value").alias("normalised_value"),
        "rows",
    )


def quote_bar_anomalies(quotes: DataFrame) -> DataFrame:
    """Integrity of intraday quote bars per instrument, as delivered.

    One row per instrument (NULL included): bars; open_outside_range and close_outside_range,
    bars whose open or close lies outside [low, high]; inverted_range, high below low;
    missing_price, any of open, high, low, close NULL; non_positive_volume, volume NULL or
    not above 0; repeated_bars, rows beyond the first of each identical bar; bad_timestamp,
    bar times that are missing or not exact ``yyyy-MM-dd HH:mm:ss``. Comparisons with a NULL price do
    not count as outside. Repeated bars are counted from a per-bar grouping that is
    partially aggregated before its shuffle.
    """
    prices = ("open", "high", "low", "close")
    low, high = F.col("low"), F.col("high")

    def outside(c: str):
        return F.coalesce((F.col(c) < low) | (F.col(c) > high), F.lit(False))

    per_bar = quotes.groupBy(*quotes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_bar.groupBy("instrument").agg(
        F.sum("_copies").alias("bars"),
        F.sum(F.when(outside("open"), F.col("_copies")).otherwise(0)).alias("open_outside_range"),
        F.sum(F.when(outside("close"), F.col("_copies")).otherwise(0)).alias("close_outside_range"),
        F.sum(F.when(F.coalesce(high < low, F.lit(False)), F.col("_copies")).otherwise(0)).alias("inverted_range"),
        F.sum(
            F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in prices]) == 1, F.col("_copies")).otherwise(0)
        ).alias("missing_price"),
        F.sum(F.when(~F.coalesce(F.col("volume") > 0, F.lit(False)), F.col("_copies")).otherwise(0)).alias(
            "non_positive_volume"
        ),
        F.sum(F.col("_copies") - 1).alias("repeated_bars"),
        F.sum(F.when(~F.coalesce(is_exact_timestamp("timestamp"), F.lit(False)), F.col("_copies")).otherwise(0)).alias(
            "bad_timestamp"
        ),
    ).select(
        "instrument",
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "bars", "open_outside_range", "close_outside_range", "inverted_range", "missing_price",
                "non_positive_volume", "repeated_bars", "bad_timestamp",
            )
        ],
    )
