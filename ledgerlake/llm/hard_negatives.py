"""Hard negatives: rows of another label that score nearly as high at an anchor as its positives do.

Anchors of one label are joined to spanning trees of short edges. Where the score x.p of a row at the parent anchor is
known, x.a at the child lies within |a - p| * |x| of it. Only rows whose bounds overlap the wanted window of scores are
scored at the child, exactly; the others pass their bounds on to the next anchors.

Anchors and rows meet in blocks: every tree visits every block of rows once per search, for positives and then for
negatives, and hands on its best few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.inner_products import Rows, lengths, matrix, usable, usual_size, whole
from ledgerlake.llm.stored import stored

#: Anchors of a tree, anchors that visit a block of rows together, rows of a block, and rows bounded at once.
TREE, VISITORS, BLOCK, SLICE = 512, 16_384, 16_384, 4096
NODE = "tree long, place int, parent int, edge double, id long, label long, vector array<long>"


def spanning_tree(anchors: pa.Table) -> pa.Table:
    """The anchors of one group in an order in which each follows its parent, the nearest anchor before it."""
    vectors = matrix(anchors["vector"]).astype(float)
    count = len(vectors)
    away, near = np.full(count, np.inf), np.full(count, -1)
    order, place = [0], np.zeros(count, np.int64)
    waiting = np.ones(count, bool)
    waiting[0] = False
    while len(order) < count:
        step = lengths(vectors - vectors[order[-1]])
        closer = waiting & (step < away)
        away[closer], near[closer] = step[closer], order[-1]
        following = int(np.where(waiting, away, np.inf).argmin()) if np.isfinite(away[waiting]).any() else int(np.flatnonzero(waiting)[0])
        place[following] = len(order)
        order.append(following)
        waiting[following] = False
    away[0] = 0.0
    parent = np.where(near[order] < 0, -1, place[near[order]])
    taken = anchors.take(pa.array(order))
    columns = [taken["tree"], pa.array(np.arange(count, dtype=np.int32)), pa.array(parent.astype(np.int32)), pa.array(away[order]), taken["id"], taken["label"], taken["vector"]]
    return pa.table(columns, ["tree", "place", "parent", "edge", "id", "label", "vector"])


Wanted = Callable[[int, int, Rows], tuple[np.ndarray, int, int]]


def overlapping(parent: np.ndarray, edge: np.ndarray, vectors: np.ndarray, rows: Rows, wanted: Wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, places, scores) of the rows that may be wanted at each anchor of a tree.

    `wanted` tells for an anchor, its parent and the rows which rows count and between which scores they are wanted.
    """
    low, high = np.empty((2, len(parent), len(rows.lengths)))
    for anchor, above in enumerate(parent):
        counts, least, most = wanted(anchor, above, rows)
        if above < 0:
            some, places = slice(None), np.arange(len(rows.lengths))
        else:
            reach = edge[anchor] * rows.lengths * (1 + 1e-9) + 1
            low[anchor], high[anchor] = low[above] - reach, high[above] + reach
            some = places = np.flatnonzero(counts & (high[anchor] >= least) & (low[anchor] <= most))
        scores = rows.scores(vectors[anchor], some)
        # Doubles hold large scores only nearly.
        low[anchor, some], high[anchor, some] = scores - np.abs(scores) * 1e-15, scores + np.abs(scores) * 1e-15
        fits = counts[places] & (scores >= least) & (scores <= most)
        yield anchor, places[fits], scores[fits]


def _visits(trees: pa.Table, block: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, Rows]]:
    """Each tree with each slice of the block's rows: (anchors, ids, labels, rows)."""
    if not len(trees) or not len(block):
        return
    ids, labels, vectors = block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])
    trees = trees.sort_by([("tree", "ascending"), ("place", "ascending")])
    ends = np.flatnonzero(trees["place"].to_numpy() == 0).tolist() + [len(trees)]
    for at in range(0, len(ids), SLICE):
        rows = Rows(vectors[at : at + SLICE])
        for first, last in zip(ends[:-1], ends[1:], strict=True):
            yield trees.slice(first, last - first), ids[at : at + SLICE], labels[at : at + SLICE], rows


def _table(found: list[tuple], names: str) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * len(names.split())
    return pa.table([pa.array(c) for c in columns], names.split())


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))


def positives(trees: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """(anchor, id, score) of the k best rows of the anchors' own labels in each slice of a block."""
    found = []
    for tree, ids, labels, rows in _visits(trees, block):
        own, label, vectors = tree["id"].to_numpy(), tree["label"].to_numpy(), matrix(tree["vector"])
        best: dict[int, np.ndarray] = {}

        def wanted(anchor: int, above: int, rows: Rows) -> tuple[np.ndarray, int, int]:
            counts, least = (labels == label[anchor]) & (ids != own[anchor]), -(1 << 63)
            if above >= 0:  # the parent's best rows tell what the anchor's must reach
                known = best[above][counts[best[above]]]
                if len(known) >= k:
                    least = int(np.sort(rows.scores(vectors[anchor], known))[-k])
            return counts, least, (1 << 63) - 1

        for anchor, places, scores in overlapping(tree["parent"].to_numpy(), tree["edge"].to_numpy(), vectors, rows, wanted):
            first = _first(ids[places], scores, k + 1)  # one more, as the next anchor may be among them
            best[anchor] = places[first]
            first = first[:k]
            found.append((np.full(len(first), own[anchor]), ids[places[first]], scores[first]))
    return _table(found, "anchor_id id score")


def negatives(trees: pa.Table, block: pa.Table, k: int, percent: int) -> pa.Table:
    """(anchor, positive, positive_score, id, score) of the k best rows of other labels in each slice of a block, among
    those that reach `percent` of the positive's score and don't pass it."""
    found = []
    for tree, ids, labels, rows in _visits(trees, block):
        own, label = tree["id"].to_numpy(), tree["label"].to_numpy()
        near = [[(p["id"], p["score"], -(-percent * p["score"] // 100)) for p in ps or [] if p["score"] >= 0] for ps in tree["positives"].to_pylist()]

        def wanted(anchor: int, above: int, rows: Rows) -> tuple[np.ndarray, int, int]:
            counts = (labels != label[anchor]) & (ids != own[anchor])
            return counts, min((p[2] for p in near[anchor]), default=1), max((p[1] for p in near[anchor]), default=0)

        for anchor, places, scores in overlapping(tree["parent"].to_numpy(), tree["edge"].to_numpy(), matrix(tree["vector"]), rows, wanted):
            order = np.lexsort((ids[places], -scores))
            id, score = ids[places][order], scores[order]
            for positive, most, least in near[anchor]:
                start = np.searchsorted(-score, -most)
                some = slice(start, min(start + k, np.searchsorted(-score, -least, "right")))
                n = len(id[some])
                found.append((np.full(n, own[anchor]), np.full(n, positive), np.full(n, most), id[some], score[some]))
    return _table(found, "anchor_id positive_id positive_score id score")


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(df: DataFrame, anchors: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label", *, k: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row on which `anchors` holds.

    An anchor's positives are the k other rows of its label with the highest scores, its negatives for each of them the
    k rows of other labels with the highest scores from `percent` of the positive's up to that itself; fewer, if there
    are fewer. Scores are inner products of floor(scale * x); ties go to the smaller id.

    Rows with a null id or label or an unusable vector take no part, nor do vectors that are not as long as most. Rows
    that share an id are never each other's positives or negatives, and only the greatest of them is an anchor.
    """
    spark = df.sparkSession
    fits = usable(F.col(vector)) & F.col(id).isNotNull() & F.col(label).isNotNull()
    rows = df.where(fits).select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("asks"), whole(F.col(vector), scale).alias("vector"))
    size = usual_size(rows)
    rows = rows.where(F.size("vector") == size)
    asked = rows.where("asks").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("_a")).select("id", "_a.*")
    labels = asked.groupBy("label").agg(F.ceil(F.count("*") / TREE).alias("parts"))
    grouped = asked.join(labels, "label").withColumn("tree", F.xxhash64("label", F.pmod(F.xxhash64("id"), "parts")))
    trees = stored(grouped.select("tree", "id", "label", "vector").groupBy("tree").applyInArrow(spanning_tree, NODE))
    groups, blocks = trees.count() // VISITORS + 1, rows.count() // BLOCK + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["block", "group"]
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    candidates = rows.select("id", "label", "vector", block).withColumn("group", each(groups)).groupBy(*key)

    def search(trees: DataFrame, visit: Callable[[pa.Table, pa.Table], pa.Table], kinds: str) -> DataFrame:
        visitors = trees.withColumn("group", F.pmod(F.xxhash64("tree"), F.lit(groups)).cast("int")).withColumn("block", each(blocks))
        return visitors.groupBy(*key).cogroup(candidates).applyInArrow(visit, kinds)

    near = _ranked(search(trees, lambda t, b: positives(t, b, k), "anchor_id long, id long, score long"), ["anchor_id"], k)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    kinds = "anchor_id long, positive_id long, positive_score long, id long, score long"
    found = search(stored(trees.join(near, "id", "left")), lambda t, b: negatives(t, b, k, percent), kinds)
    ranked = _ranked(found, ["anchor_id", "positive_id"], k)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
