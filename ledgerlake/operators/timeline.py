"""Windows over long timelines: the state in force at a moment, and running totals.

An ordinary window puts all rows of a key into one task. Here each key's timeline is cut into lanes of equal length
and every lane is a window of its own, so that one instrument or policy may hold a large share of all rows. What a
lane needs from before it began comes from a small table with a row per key and lane, and enters the lane as one
more row; no join is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND, DAY = 1_000_000, 86_400_000_000


def instant(col: Column | str) -> Column:
    """A timestamp as microseconds since 1970 (UTC)."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def start_of_day(col: Column | str) -> Column:
    """The first microsecond of a date (UTC)."""
    return F.unix_date(F.col(col) if isinstance(col, str) else col).cast("long") * DAY


def with_state(rows: DataFrame, states: DataFrame, *, key: str, at: Column, since: Column, lane: int, name: str = "state") -> DataFrame:
    """`rows` with the newest row of `states` that has the same `key` and began at or before the row's own time.

    `at` (over `rows`) and `since` (over `states`) are microseconds; `lane` is the length of a lane. The state comes
    as a struct column `name` of the columns of `states`, NULL where there is none, where the key is NULL or where
    the time is. All rows stay, repeated ones included. No two states of a key may begin at the same time.
    """
    lane_of = lambda time: F.floor(time / F.lit(lane)).cast("long")
    # The key moves once with each row, outside the structs, and enters them again at the end.
    packed = lambda df: F.struct(*[F.col(f"`{c}`") for c in df.columns if c != key])
    unpacked = lambda df, struct: [F.col("_key" if c == key else f"{struct}.`{c}`").alias(c) for c in df.columns]
    # Rows without a time have no state; a hash spreads them over tasks.
    asked = rows.select(F.col(key).alias("_key"), at.alias("_at"), packed(rows).alias("_row"))
    asked = asked.withColumn("_lane", F.coalesce(lane_of(F.col("_at")), F.pmod(F.xxhash64("_row"), F.lit(4096))))
    known = states.select(F.col(key).alias("_key"), since.alias("_at"), packed(states).alias("_state"))
    known = known.where("_key is not null and _at is not null").withColumn("_lane", lane_of(F.col("_at")))

    stops = known.groupBy("_key", "_lane").agg(F.max("_at").alias("_at"), F.max_by("_state", "_at").alias("_state"))
    visited = rows.select(F.col(key).alias("_key"), lane_of(at).alias("_lane")).where("_key is not null and _lane is not null").distinct()
    earlier = Window.partitionBy("_key").orderBy("_lane", F.col("_state").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = stops.withColumn("_lane", F.col("_lane") + 1).unionByName(visited, allowMissingColumns=True)
    before = before.select("_key", "_lane", F.last("_at", True).over(earlier).alias("_at"), F.last("_state", True).over(earlier).alias("_before"), "_state")
    carried = before.where("_state is null and _before is not null").select("_key", "_lane", "_at", F.col("_before").alias("_state"))

    events = carried.unionByName(known).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_lane").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_state", F.last("_state", True).over(so_far)).where("_row is not null")
    state = F.when(F.col("_at").isNotNull() & F.col("_state").isNotNull(), F.struct(*unpacked(states, "_state")))
    return found.select(*unpacked(rows, "_row"), state.alias(name))


def with_running_totals(
    rows: DataFrame, totals: Mapping[str, str], *, keys: Sequence[str], at: Column, order: Sequence[str] = (), lane: int, combine: Callable[[str], Column] = F.sum
) -> DataFrame:
    """`rows` with totals over the earlier rows of the same keys (NULL keys being equal), 0 where there are none.

    `totals` names a column of whole numbers for each new column. Rows are ordered by `at` (a whole number), then by
    the columns `order`; equal rows in any order. `combine` is an aggregate that may be taken in steps.
    """
    laned = rows.withColumns({"_at": at, "_lane": F.coalesce(F.floor(at / F.lit(lane)).cast("long"), F.lit(-(1 << 62)))})
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    by_lane = earlier(Window.partitionBy(*keys).orderBy("_lane"))
    own = laned.groupBy(*keys, "_lane").agg(*[combine(value).alias(value) for value in set(totals.values())])
    opening = own.select(*keys, "_lane", *[combine(value).over(by_lane).alias(value) for value in set(totals.values())], F.lit(True).alias("_opens"))
    events = laned.withColumn("_opens", F.lit(False)).unionByName(opening, allowMissingColumns=True)
    so_far = earlier(Window.partitionBy(*keys, "_lane").orderBy(F.desc("_opens"), "_at", *order))
    found = events.withColumns({name: F.coalesce(combine(value).over(so_far), F.lit(0)) for name, value in totals.items()})
    return found.where("not _opens").select(*rows.columns, *totals)
