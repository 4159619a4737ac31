"""Rounding, division and exact summation of money columns.

Floating-point sums depend on the order rows meet in, which changes with partitioning,
so two runs of the same job can disagree in the last place. Money arrives with a fixed
number of decimal places, so the sums here are taken as ``DECIMAL`` (exact and
associative, hence identical under any partitioning or partial aggregation) and
converted back to ``DOUBLE``. Non-finite inputs (NaN, infinities) cannot be decimals;
when a group holds one, the plain double sum is returned so that NaN spreads to the
group exactly as IEEE arithmetic prescribes.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import WindowSpec

#: Default decimal scale for money (cents) and for 4-place ratios and prices.
MONEY_SCALE = 2
RATIO_SCALE = 4
_PRECISION = 38
#: Larger values aren't summed as decimals, so that 10**11 of them can't overflow the sum.
_LARGEST = 1e25


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: Column | str, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal text (``1.005`` -> ``1.01``)."""
    return F.round(_c(col), places)


def safe_ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """True (fractional) division rounded to ``places``; NULL when the divisor is 0 or NULL."""
    num = _c(numerator).cast("double")
    den = _c(denominator).cast("double")
    return F.round(F.when(den != 0, num / den), places)


def trade_value(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times price, rounded half away from zero to 2 places for each trade."""
    return F.round(_c(quantity).cast("double") * _c(price), 2)


def is_non_finite(col: Column | str) -> Column:
    """True for NaN and +/- infinity; False for finite numbers and NULL."""
    c = _c(col).cast("double")
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))


def exact_parts(col: Column | str, scale: int = MONEY_SCALE) -> tuple[Column, Column]:
    """A value as an exact decimal and a double rest. The rest is 0 for money that fits the decimal; else it
    holds what the decimal can't: finer fractions, very large values, NaN and infinities."""
    c = _c(col)
    dec = F.when(F.abs(c) <= _LARGEST, c.try_cast(DecimalType(_PRECISION, scale)))
    return dec, c.cast("double") - F.coalesce(dec.cast("double"), F.lit(0.0))


def exact_sum_parts(col: Column | str, scale: int = MONEY_SCALE, prefix: str = "s", weight: Column | None = None) -> list[Column]:
    """Partial aggregates for an exact sum, each value counted ``weight`` times: decimal sum and sum of rests.

    Use these when a sum is pre-aggregated at a finer grain and re-aggregated later,
    then finish with :func:`combine_exact_sum_parts`.
    """
    dec, rest = exact_parts(col, scale)
    if weight is not None:
        dec, rest = dec * weight, rest * weight
    return [F.sum(dec).alias(f"{prefix}_dec"), F.sum(rest).alias(f"{prefix}_rest")]


def combine_exact_sum_parts(dec: Column | str, rest: Column | str) -> Column:
    """Final double value from partial aggregates (either raw parts or their sums)."""
    return F.coalesce(_c(dec).cast("double"), F.lit(0.0)) + _c(rest)


def exact_sum(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Aggregate: sum that is exact for values of at most ``scale`` places and drops none.

    NULLs are skipped; an all-NULL (or empty) group gives NULL; a group holding NaN or
    an infinity gives the IEEE double sum.
    """
    dec, rest = exact_parts(col, scale)
    return combine_exact_sum_parts(F.sum(dec), F.sum(rest))


def exact_running_sum(col: Column | str, window: WindowSpec, scale: int = MONEY_SCALE) -> Column:
    """:func:`exact_sum` of all rows up to the current one in an ordered window."""
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dec, rest = exact_parts(col, scale)
    return combine_exact_sum_parts(F.sum(dec).over(so_far), F.sum(rest).over(so_far))
