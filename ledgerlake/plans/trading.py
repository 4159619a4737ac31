"""Trades against the market: execution quality, open positions at market value, and realised gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import exact_running_sum, exact_sum, utc_date
from ledgerlake.operators.timeline import DAY, SECOND, instant, start_of_day, with_running_totals, with_state
from ledgerlake.plans.gold import daily_pnl

#: Units of one instrument that are matched in one group at most; larger orders are split at these borders.
UNITS = 1_000_000


def trade_quote_check(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each Silver trade with the newest quote that has a close, at or before its time.

    deviation is the price's relative distance from that close; outside_range tells whether the price lies beyond
    the bar's low or high (NULL sets no bound, a NaN price is above all). Trades without a quote stay, with NULLs.
    """
    asked = trades.select("trade_id", "instrument", "desk_id", "trade_timestamp", "price")
    bars = quotes.where("close is not null").select("instrument", "timestamp", "low", "high", "close")
    found = with_state(asked, bars, key="instrument", at=instant("trade_timestamp"), since=instant("timestamp"), lane=3600 * SECOND, name="_quote")
    price, quote = F.col("price"), F.col("_quote")
    beyond = F.coalesce(price < quote["low"], F.lit(False)) | F.coalesce(price > quote["high"], F.lit(False))
    return found.select(
        *asked.columns,
        quote["timestamp"].alias("quote_time"),
        quote["close"].alias("quote_close"),
        ((price - quote["close"]) / quote["close"]).alias("deviation"),
        F.when(quote.isNotNull(), beyond).alias("outside_range"),
    )


def _settled(trades: DataFrame) -> DataFrame:
    return trades.where((F.col("status") == "SETTLED") & F.col("trade_timestamp").isNotNull())


def desk_positions_valued(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Each desk's position per instrument at market value, on every day on which anything was traded.

    A pair's rows start with its first trade. A day without a close takes the newest earlier one. total_pnl is all
    cash so far plus the position's value, day_pnl its change since the pair's previous row.

    Trades are first reduced to a row per day and pair, so windows hold at most one row a day.
    """
    settled = _settled(trades)
    moved = F.when(F.col("trade_type") == "BUY", F.col("quantity")).when(F.col("trade_type") == "SELL", -F.col("quantity")).otherwise(0)
    day = utc_date("trade_timestamp").alias("trade_date")
    pair = ["desk_id", "instrument"]
    moves = settled.groupBy(day, *pair).agg(F.sum(moved.cast("long")).alias("moved"))
    flows = daily_pnl(settled, sort=False).select("trade_date", *pair, "net_pnl")
    days = settled.select(day).distinct().agg(F.array_sort(F.collect_list("trade_date"))).scalar()
    first = moves.groupBy(*pair).agg(F.min("trade_date").alias("first"))
    calendar = first.select(*pair, "first", F.explode(days).alias("trade_date")).where("trade_date >= first").drop("first")

    rows = moves.unionByName(flows, allowMissingColumns=True).unionByName(calendar, allowMissingColumns=True)
    by_day = rows.groupBy("trade_date", *pair).agg(F.coalesce(F.sum("moved"), F.lit(0)).alias("moved"), F.sum("net_pnl").alias("flow"))
    in_turn = Window.partitionBy(*pair).orderBy("trade_date")
    held = by_day.select("trade_date", *pair, F.sum("moved").over(in_turn).alias("position"), exact_running_sum("flow", in_turn).alias("cash"))

    closes = prices.where("close is not null").select("instrument", "quote_date", "close")
    valued = with_state(held, closes, key="instrument", at=start_of_day("trade_date"), since=start_of_day("quote_date"), lane=32 * DAY, name="_price")
    valued = valued.withColumn("close_price", F.col("_price.close"))
    valued = valued.withColumn("market_value", F.when(F.col("position") == 0, 0.0).otherwise(F.col("position") * F.col("close_price")))
    valued = valued.withColumn("total_pnl", F.col("cash") + F.col("market_value"))
    change = F.when(F.row_number().over(in_turn) == 1, F.col("total_pnl")).otherwise(F.col("total_pnl") - F.lag("total_pnl").over(in_turn))
    return valued.select("trade_date", *pair, "position", "cash", "close_price", "market_value", "total_pnl", change.alias("day_pnl"))


def realised_gains(trades: DataFrame) -> DataFrame:
    """What each desk gained by closing positions, first in, first out, per day of closing and instrument.

    The nth unit sold closes the nth unit bought, whichever came first. Every trade covers a range on a line of
    units, found by running totals. The line is cut into groups of `UNITS`; where either side's price changes in a
    group, a new stretch begins, and each stretch gains the difference of the two prices for each of its units.
    """
    pair = ["desk_id", "instrument"]
    sides = _settled(trades).where(F.col("trade_type").isin("BUY", "SELL"))
    sides = sides.select(*pair, (F.col("trade_type") == "BUY").alias("bought"), "trade_timestamp", "trade_id", "price", F.col("quantity").cast("long").alias("quantity"))
    placed = with_running_totals(sides, {"start": "quantity"}, keys=[*pair, "bought"], at=instant("trade_timestamp"), order=["trade_id", "price", "quantity"], lane=3600 * SECOND)

    end = F.col("start") + F.col("quantity")
    group = F.explode(F.sequence(F.floor(F.col("start") / UNITS), F.floor((end - 1) / UNITS)))
    parts = placed.withColumn("end", end).withColumn("group", group)
    parts = parts.withColumns({"start": F.greatest("start", F.col("group") * UNITS), "end": F.least("end", (F.col("group") + 1) * UNITS)})
    trade = F.struct("price", "trade_timestamp", "end")
    events = parts.select(*pair, "group", "start", F.when(F.col("bought"), trade).alias("buy"), F.when(~F.col("bought"), trade).alias("sale"))
    in_turn = Window.partitionBy(*pair, "group").orderBy("start")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_sides = events.select(*pair, "start", F.lead("start").over(in_turn).alias("next"), F.last("buy", True).over(so_far).alias("buy"), F.last("sale", True).over(so_far).alias("sale"))
    # A stretch ends where the next begins or where one side has no more units.
    units = F.least("next", "buy.end", "sale.end") - F.col("start")
    closed = open_sides.where("buy is not null and sale is not null").withColumn("units", units).where("units > 0")
    closed = closed.withColumn("gain", F.col("units") * (F.col("sale.price") - F.col("buy.price")))
    close_date = utc_date(F.greatest("buy.trade_timestamp", "sale.trade_timestamp")).alias("close_date")
    return closed.groupBy(close_date, *pair).agg(F.sum("units").alias("closed_quantity"), exact_sum("gain", 4).alias("realised_gain"))
