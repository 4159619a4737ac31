"""Keep the newest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """One row per ``key`` value (NULL keys form one group): the greatest row by ``order_by``.

    Rows compare on ``order_by`` in turn, descending, NULL below every value and NaN above
    every number; strings compare by code point. The remaining columns break any ties
    left, so the result is deterministic even among exact copies.

    This is an arg-max aggregate (``max`` over a struct) rather than a ranking window:
    the partial aggregate runs before the shuffle, so a key holding a large share of the
    rows is reduced to one row per input partition on the map side and no single task
    ever sorts the whole hot group.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    winner = F.max(F.struct(*[F.col(c) for c in [*order_by, *rest]])).alias("_latest")
    return df.groupBy(key).agg(winner).select(key, "_latest.*").select(*df.columns)
