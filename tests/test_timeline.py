"""States in force and running totals over long timelines, against plain Python; all rows are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.timeline import with_running_totals, with_state
from tests.plans import plan_text


@pytest.mark.parametrize("lane", [1, 7, 1000])
def test_newest_earlier_state_in_any_lane(spark, lane):
    rng = random.Random(lane)
    keys = ["a", "a", "a", "b", None]
    states = sorted({(k, rng.randrange(-50, 200)) for k in keys * 12}, key=str)
    rows = [(i, rng.choice([*keys, "c"]), rng.choice([None, *range(-60, 260)])) for i in range(300)]
    rows += rows[:5]
    got = with_state(
        spark.createDataFrame(rows, "id int, key string, at long"),
        spark.createDataFrame([(k, t, None if t % 3 else f"{k}{t}") for k, t in states], "key string, since long, name string"),
        key="key", at=F.col("at"), since=F.col("since"), lane=lane,
    )
    assert got.columns == ["id", "key", "at", "state"]

    def newest(key, at):
        fits = [t for k, t in states if k == key and k is not None and at is not None and t <= at]
        return max(fits, default=None)

    expected = sorted(((i, k, t, newest(k, t)) for i, k, t in rows), key=str)
    found = got.collect()
    assert sorted(((r.id, r.key, r.at, r.state and r.state.since) for r in found), key=str) == expected
    assert all(r.state is None or r.state.name == (None if r.state.since % 3 else f"{r.key}{r.state.since}") for r in found)


def test_keys_move_once_with_each_row(spark):
    rows, states = spark.createDataFrame([(1, "a", 5)], "id int, key string, at long"), spark.createDataFrame([("a", 1)], "key string, since long")
    found = with_state(rows, states, key="key", at=F.col("at"), since=F.col("since"), lane=10)
    moved = plan_text(found, "simple").split("Exchange", 1)[1]
    assert "struct(id, " in moved and not re.search(r"struct\([^)]*\bkey, ", moved)
    assert found.first().state.asDict() == {"key": "a", "since": 1}


def test_tables_of_keys_only(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    found = with_state(keys, keys.where("key = 'b'").distinct(), key="key", at=F.lit(5), since=F.lit(5), lane=10)
    assert sorted(((r.key, r.state and r.state.key) for r in found.collect()), key=str) == [("a", None), ("b", "b"), ("b", "b"), (None, None)]


@pytest.mark.parametrize("lane", [1, 10, 1000])
def test_running_total_over_lanes(spark, lane):
    rng = random.Random(5)
    rows = [(rng.choice(["a", None]), rng.randrange(-40, 60), i, rng.randrange(1, 9)) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, at long, id int, n long")
    got = with_running_totals(df, {"before": "n"}, keys=["key"], at=F.col("at"), order=["id"], lane=lane)
    expected = {r[2]: sum(n for k, at, i, n in rows if k == r[0] and (at, i) < (r[1], r[2])) for r in rows}
    assert {r.id: r.before for r in got.collect()} == expected


def test_no_rows_and_no_states(spark):
    rows, states = spark.createDataFrame([("a", 1)], "key string, at long"), spark.createDataFrame([], "key string, since long")
    args = dict(key="key", at=F.col("at"), since=F.col("since"), lane=10)
    assert [r.state for r in with_state(rows, states, **args).collect()] == [None]
    assert with_state(rows.limit(0), states, **args).count() == 0
