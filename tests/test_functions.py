import math
from datetime import date, datetime

from pyspark.sql import functions as F

from ledgerlake.functions import (
    exact_sum,
    normalize_category,
    parse_date,
    parse_timestamp,
    performance_tier,
    risk_tier,
    round_half_up,
    safe_ratio,
    signed_trade_value,
    trade_value,
    utc_date,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_date_accepts_only_exact_real_days(spark):
    texts = ["2026-01-15", "2026-02-30", "2026-2-3", "", None, "31/12/2025", "2026-01-15T10:00:00", " 2026-01-15", "2024-02-29"]
    got = [r[0] for r in one_col(spark, texts, "t string").select(parse_date("t")).collect()]
    assert got == [date(2026, 1, 15), None, None, None, None, None, None, None, date(2024, 2, 29)]


def test_parse_timestamp_is_utc_whatever_the_session_zone(spark):
    texts = ["2026-01-15 10:00:00", "2026-01-15 10:00", "2026-01-15T10:00:00", "2026-01-15 24:00:00", "garbage", None]
    df = one_col(spark, texts, "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = [r[0] for r in df.select(F.unix_seconds(parse_timestamp("t"))).collect()]
        days = [r[0] for r in df.select(utc_date(parse_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert seconds == [int(datetime(2026, 1, 15, 10).timestamp()), None, None, None, None, None]
    assert days == [date(2026, 1, 15), None, None, None, None, None]


def test_normalize_strips_plain_spaces_only(spark):
    texts = [" motor ", "HEALTH", "Travel\t", "Travel ", " in review ", "IN  REVIEW", None]
    got = [r[0] for r in one_col(spark, texts, "t string").select(normalize_category("t")).collect()]
    assert got == ["MOTOR", "HEALTH", "TRAVEL\t", "TRAVEL ", "IN REVIEW", "IN  REVIEW", None]


def test_rounding_is_half_away_from_zero_on_decimal_text(spark):
    df = one_col(spark, [1.005, -2.5, 0.125, 2.675, float("nan"), None], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got[:4] == [1.01, -2.5, 0.13, 2.68]
    assert math.isnan(got[4]) and got[5] is None


def test_safe_ratio_and_trade_value(spark):
    df = spark.createDataFrame([(1, 3), (5, 0), (2, None), (8, 10)], "a long, b long")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [0.3333, None, None, 0.8]
    tv = spark.createDataFrame([(2, 1.0125), (3, 1.005), (7, 12.3456)], "q int, p double").select(trade_value("q", "p"))
    # 3 x 1.005 is 3.0149999... as a double, so it rounds down.
    assert [r[0] for r in tv.collect()] == [2.03, 3.01, 86.42]


def test_exact_sum_is_exact_and_spreads_nan(spark):
    # 0.1 + 0.2 - 0.3 is not 0 in floating point; the exact sum is.
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", -0.3), ("b", 1.0), ("b", float("nan")), ("c", None)], "k string, v double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got["a"] == 0.0
    assert math.isnan(got["b"])
    assert got["c"] is None


def test_exact_sum_is_the_same_under_any_partitioning(spark):
    values = [(i % 7, (i * 37 % 1000) / 100.0 - 3.33) for i in range(2000)]
    df = spark.createDataFrame(values, "k int, v double")
    a = sorted(df.repartition(1).groupBy("k").agg(exact_sum("v").alias("s")).collect())
    b = sorted(df.repartition(13, "v").groupBy("k").agg(exact_sum("v").alias("s")).collect())
    assert a == b


def test_tiers_and_signed_value(spark):
    df = spark.createDataFrame([(0.8,), (0.7999,), (0.5,), (0.4999,), (None,), (float("nan"),)], "r double")
    assert [r[0] for r in df.select(risk_tier("r")).collect()] == ["HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW", "HIGH"]
    perf = df.select(performance_tier(F.col("r") - F.lit(0.5))).collect()
    assert [r[0] for r in perf] == ["PROFITABLE", "PROFITABLE", "FLAT", "LOSS", "LOSS", "PROFITABLE"]
    flows = spark.createDataFrame([("BUY", 10.0), ("SELL", 10.0), ("HOLD", 10.0), (None, 10.0)], "t string, v double")
    assert [r[0] for r in flows.select(signed_trade_value("t", "v")).collect()] == [-10.0, 10.0, 0.0, 0.0]


def test_exact_sum_drops_no_value(spark):
    rows = [("large", 2e18), ("large", 100.0), ("huge", 1e37), ("huge", 1.0), ("nan", float("nan")), ("nan", 1.0), ("none", None)]
    rows += [("fine", 0.004)] * 1000 + [("money", 0.1)] * 10
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(exact_sum("v").alias("s")).collect()}
    assert got["large"] == 2e18 + 100 and got["huge"] == 1e37 and got["none"] is None
    assert abs(got["fine"] - 4.0) < 1e-9 and got["money"] == 1.0
    assert got["nan"] != got["nan"]
