"""Column expressions shared by all jobs. Each returns a ``Column`` built from
``pyspark.sql.functions`` only, so it stays inside whole-stage code generation."""

from ledgerlake.functions.text import normalize_category
from ledgerlake.functions.parsing import parse_date, parse_timestamp, utc_date, is_exact_date, is_exact_timestamp
from ledgerlake.functions.numeric import (
    round_half_up,
    safe_ratio,
    trade_value,
    exact_sum,
    exact_running_sum,
    exact_sum_parts,
    combine_exact_sum_parts,
    is_non_finite,
)
from ledgerlake.functions.business import flag_missing, signed_trade_value, risk_tier, performance_tier

__all__ = [
    "normalize_category",
    "parse_date",
    "parse_timestamp",
    "utc_date",
    "is_exact_date",
    "is_exact_timestamp",
    "round_half_up",
    "safe_ratio",
    "trade_value",
    "exact_sum",
    "exact_running_sum",
    "exact_sum_parts",
    "combine_exact_sum_parts",
    "is_non_finite",
    "flag_missing",
    "signed_trade_value",
    "risk_tier",
    "performance_tier",
]
