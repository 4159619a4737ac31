"""Quoting helpers for building Spark SQL expression text.

Jobs that generate many similar expressions (one per configured rule or test) build
them as SQL text and parse each with a single ``F.expr`` call, which is much cheaper
to construct than an equivalent tree of ``Column`` calls.
"""

from __future__ import annotations

from datetime import datetime

from ledgerlake.sources.audit import as_utc


def ident(name: str) -> str:
    """A column name as a back-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A Python value as a typed Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"CAST({value} AS BIGINT)"
    if isinstance(value, float):
        if value != value:
            return "CAST('NaN' AS DOUBLE)"
        if value in (float("inf"), float("-inf")):
            return f"CAST('{'-' if value < 0 else ''}Infinity' AS DOUBLE)"
        return f"CAST({value!r} AS DOUBLE)"
    if isinstance(value, datetime):
        micros = round(as_utc(value).timestamp() * 1_000_000)
        return f"timestamp_micros({micros})"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def typed_null(sql_type: str) -> str:
    return f"CAST(NULL AS {sql_type})"
