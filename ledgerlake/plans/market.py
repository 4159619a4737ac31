"""Quote bars from delivery to daily prices.

* Bronze keeps the delivered bars unchanged;
* Silver holds one valid bar per instrument and time, so bars delivered twice change nothing;
* Gold holds each instrument's prices per UTC day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import parse_timestamp, utc_date
from ledgerlake.sources.audit import with_audit_columns
from ledgerlake.sources.store import TableStore

PRICES = ("close", "open", "high", "low", "volume")
BRONZE, SILVER, GOLD = "bronze_market_data", "silver_market_data", "gold_daily_prices"


def silver_quotes(bronze: DataFrame) -> DataFrame:
    """One bar per instrument and exact time. Prices and volumes that aren't above 0 (or are NaN) become NULL; among
    bars of one time the greatest by close, open, high, low and volume stays, NULL below all."""
    timed = bronze.withColumn("timestamp", parse_timestamp("timestamp")).where("instrument is not null and timestamp is not null")
    valid = {c: F.when((F.col(c) > 0) & ~F.isnan(F.col(c).cast("double")), F.col(c)) for c in PRICES}
    best = timed.withColumns(valid).groupBy("instrument", "timestamp").agg(F.max(F.struct(*PRICES)).alias("_bar"))
    return best.select("instrument", "timestamp", "_bar.open", "_bar.high", "_bar.low", "_bar.close", "_bar.volume")


def daily_prices(silver: DataFrame) -> DataFrame:
    """First open, last close, range and volume per instrument and UTC day; a value is NULL if all of its day's are."""
    return (
        silver.groupBy(utc_date("timestamp").alias("quote_date"), "instrument")
        .agg(
            F.min_by("open", F.when(F.col("open").isNotNull(), F.col("timestamp"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(F.col("close").isNotNull(), F.col("timestamp"))).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
    )


def refresh_market_data(feed: DataFrame, store: TableStore, run_ts: datetime | None, source: str) -> DataFrame:
    """Replace the stored Bronze, Silver and Gold tables of the quote feed; returns Gold. Each table is built from the
    stored one before it, and all three become visible together."""
    bronze = store.prepare({BRONZE: with_audit_columns(feed, run_ts, source)})
    silver = store.prepare({SILVER: silver_quotes(bronze.frames[BRONZE])})
    prices = store.prepare({GOLD: daily_prices(silver.frames[SILVER])})
    store.commit(bronze, silver, prices)
    return store.read(GOLD)
