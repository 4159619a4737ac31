"""Strict date and time parsing.

Feeds carry dates as ``yyyy-MM-dd`` and instants as ``yyyy-MM-dd HH:mm:ss`` in UTC.
Only the exact shape of a real calendar day or time parses; anything else
(``2026-2-3``, ``2026-02-30``, ISO ``T`` form, missing seconds, empty text) becomes
NULL instead of failing the job. Results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_exact_date(col: Column | str) -> Column:
    """True when the text is a real day written exactly as ``yyyy-MM-dd``; NULL for NULL."""
    c = _c(col)
    return c.rlike(DATE_SHAPE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def is_exact_timestamp(col: Column | str) -> Column:
    """True when the text is a valid ``yyyy-MM-dd HH:mm:ss`` instant; NULL for NULL."""
    c = _c(col)
    return c.rlike(TIMESTAMP_SHAPE) & _utc_instant(c).isNotNull()


def _utc_instant(c: Column) -> Column:
    # The explicit zero offset pins the text to UTC whatever the session zone is.
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def parse_date(col: Column | str) -> Column:
    """``DateType`` from exact ``yyyy-MM-dd`` text of a real day, else NULL."""
    c = _c(col)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp(col: Column | str) -> Column:
    """``TimestampType`` from exact ``yyyy-MM-dd HH:mm:ss`` text read as UTC, else NULL."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_SHAPE), _utc_instant(c))


def utc_date(col: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    c = _c(col)
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
