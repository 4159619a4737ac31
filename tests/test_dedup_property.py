"""The newest-version dedup against a brute-force Python version on random rows."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.operators.dedup import latest_per_key

KEYS = st.sampled_from(["p1", "p2", "p3", None])
TEXT = st.sampled_from(["2026-01-01 10:00:00", "2026-01-02 10:00:00", "garbage", "", None])
AMOUNT = st.sampled_from([0.0, 1.5, 100.0, -3.0, float("nan"), None])
ROWS = st.lists(st.tuples(KEYS, TEXT, st.sampled_from(["a", "B", None]), AMOUNT), min_size=0, max_size=12)


def _rank(value):
    # Descending order with NULL below everything and NaN above every number.
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value)


def brute_force(rows):
    best = {}
    for row in rows:
        key = row[0]
        rank = tuple(_rank(v) for v in row[1:])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    return {k: v[1] for k, v in best.items()}


def _same(a, b):
    return all((x is None and y is None) or x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y)) for x, y in zip(a, b))


@settings(max_examples=15, deadline=None)
@given(rows=ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, created string, c string, amount double")
    got = {r["k"]: tuple(r) for r in latest_per_key(df, "k", ["created", "c", "amount"]).collect()}
    expected = brute_force(rows)
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert _same(got[key], row), (key, got[key], row)
