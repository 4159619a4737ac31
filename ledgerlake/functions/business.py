"""Business rules expressed as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag_missing(col: Column | str) -> Column:
    """``MISSING`` where the value is NULL, else ``OK``; computed before any fill."""
    return F.when(_c(col).isNull(), F.lit("MISSING")).otherwise(F.lit("OK"))


def signed_trade_value(trade_type: Column | str, value: Column | str) -> Column:
    """Cash flow of one trade: minus the value for BUY, plus for SELL, 0 for anything else."""
    t = _c(trade_type)
    v = _c(value)
    return F.when(t == "BUY", -v).when(t == "SELL", v).otherwise(F.lit(0.0))


def risk_tier(loss_ratio: Column | str) -> Column:
    """HIGH at a loss ratio of 0.8 or more, MEDIUM at 0.5 or more, else LOW (NULL too).

    NaN compares above every number in Spark, so a NaN ratio is HIGH.
    """
    r = _c(loss_ratio)
    return F.when(r >= 0.8, F.lit("HIGH")).when(r >= 0.5, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def performance_tier(total: Column | str) -> Column:
    """PROFITABLE above 0, FLAT at exactly 0, else LOSS (NULL included; NaN is PROFITABLE)."""
    t = _c(total)
    return F.when(t > 0, F.lit("PROFITABLE")).when(t == 0, F.lit("FLAT")).otherwise(F.lit("LOSS"))
