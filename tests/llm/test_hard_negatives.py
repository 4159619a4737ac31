"""Hard negatives against plain Python integers; all vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int, tree string"


def plain(rows, k=5):
    usable = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, *_ in rows if i is not None and l is not None and v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, own, label in usable:
        if anchor % 3:
            continue
        score = {i: sum(a * b for a, b in zip(own, v, strict=True)) for i, v, _ in usable}
        order = sorted(((i, l) for i, _, l in usable if i != anchor), key=lambda r: (-score[r[0]], r[0]))
        for positive in [i for i, l in order if l == label][:k]:
            fits = [i for i, l in order if l != label and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            found |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:k], 1)}
    return found


@pytest.mark.parametrize("size", [1e-3, 1.0, 1e5])
@pytest.mark.parametrize("tree", [512, 3])
def test_equals_a_search_through_all_rows(spark, monkeypatch, size, tree):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    if tree == 3:
        monkeypatch.setattr(hard_negatives, "SLICE", 7)
        monkeypatch.setattr(hard_negatives, "BLOCK", 20)
        monkeypatch.setattr(hard_negatives, "VISITORS", 4)
    rng = random.Random(8)
    rows = [(i, [size * rng.gauss(1, 1) for _ in range(4)], rng.randrange(3), 1, "t") for i in range(80)]
    rows += [(80 + i, rows[i][1], rows[i + 1][2], 1, "t") for i in range(20)]  # ties
    rows += [(200, None, 1, 1, "t"), (201, [1.0, None, 1.0, 1.0], 1, 1, "t"), (203, [math.nan] * 4, 1, 1, "t"), (204, [1.0] * 4, None, 1, "t"), (None, [1.0] * 4, 1, 1, "t"), (207, [1.0], 1, 1, "t")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain(rows)


def test_without_rows_or_anchors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 1, 1, "t")], SCHEMA)
    assert hard_negatives.hard_negatives(df, F.col("vec_id") == 0).count() == 0
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
