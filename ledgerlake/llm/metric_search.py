"""Exact search for the vectors with the highest inner products, over a paged metric tree.

Vectors get one more coordinate that makes them equally long; the highest inner product is then the least
distance. Each vector belongs to the page of its nearest routing vector, and keeps its distance to it. A query
first searches the page that its bound ranks best. Its tenth distance there rules out every page whose covering
radius is too small to reach that near and, within a page, every vector whose kept distance differs too much
from the query's own (triangle inequality). Only the rest are compared, with exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.inner_products import Rows, matrix, usable, whole
from ledgerlake.llm.sampling import bounded_sample
from ledgerlake.llm.stored import stored

#: Rows of a page, and queries that visit it in one task; larger groups are split.
PAGE_ROWS, BLOCK_QUERIES = 50_000, 20_000


def slack(longest: float) -> float:
    """Room for rounding when distances are compared, given the largest squared length; scores themselves are exact."""
    return 1e-3 + 1e-6 * longest**0.5


def squared_length(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))


class Routing:
    """The tree's upper level: at most `most` routing vectors with their covering radii and page counts."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors, self.longest = vectors, longest  # longest: the largest squared length
        self.lift = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
        self.radius, self.pages = np.zeros(len(vectors)), np.zeros(len(vectors), np.int64)

    def distances(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """From each vector to each routing vector; queries aren't lifted."""
        lift = np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0)) if lifted else np.zeros(len(vectors))
        square = (vectors**2).sum(1)[:, None] + lift[:, None] ** 2 + self.longest - 2 * (vectors @ self.vectors.T + lift[:, None] * self.lift)
        return np.sqrt(np.maximum(square, 0))


def visit(queries: pa.Table, page: pa.Table, longest: float, k: int) -> pa.Table:
    """Each query's k best vectors of a page, as far as they may beat its bound."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(page):
        away = page["away"].to_numpy()
        order = np.argsort(away)
        away, ids, vectors = away[order], page["id"].to_numpy()[order], Rows(matrix(page["vector"])[order])
        wanted, room = matrix(queries["target"]), slack(longest)
        length = (wanted.astype(float) ** 2).sum(1)
        for query, own, route, reach, square in zip(wanted, queries["query_id"].to_pylist(), queries["route"].to_numpy(), queries["reach"].to_numpy(), length, strict=True):
            first, last = np.searchsorted(away, [route - reach - room, route + reach + room])
            near = ids[first:last]
            score = vectors.scores(query, slice(first, last))
            fits = (near != own) & (square + longest - 2.0 * score <= (reach + room) ** 2)
            near, score = near[fits], score[fits]
            if len(score) > k:
                least = np.partition(score, len(score) - k)[len(score) - k]
                near, score = near[score >= least], score[score >= least]
            best = np.lexsort((near, -score))[:k]
            found.append((np.full(len(best), own), near[best], score[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "id", "score"])


def top_k(df: DataFrame, queries: Column, id: str = "vec_id", vector: str = "embedding", *, k: int = 10, scale: int = 1024, most: int = 128) -> DataFrame:
    """(query_id, rank, id, score) of the k highest integer inner products for each row on which `queries`
    holds, against all other rows; ties go to the smaller id. With fewer rows, all are returned.

    Rows with a null id or an unusable vector take no part, nor do vectors that are not as long as most. Rows
    that share an id count as one another's own. `most` bounds the routing vectors, a sample chosen by hash.
    """
    spark = df.sparkSession
    rows = df.where(usable(F.col(vector)) & F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"), whole(F.col(vector), scale).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.max(squared_length("vector")).alias("longest"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    if usual is None or usual["n"] == 0:
        return spark.createDataFrame([], f"query_id long, rank int, {id} long, score long")
    rows, longest = rows.where(F.size("vector") == usual["n"]), float(usual["longest"])
    routing = Routing(np.array([r[0] for r in bounded_sample(rows.select("vector").distinct(), most).collect()], float).reshape(-1, usual["n"]), longest)

    @F.arrow_udf("struct<page:int,away:double>")
    def home(vectors: pa.Array) -> pa.Array:
        away = routing.distances(matrix(vectors).astype(float), lifted=True)
        page = away.argmin(1)
        return pa.StructArray.from_arrays([pa.array(page.astype(np.int32)), pa.array(away[np.arange(len(page)), page])], ["page", "away"])

    placed = stored(rows.withColumn("_home", home("vector")).select("id", "asks", "vector", "_home.*"))
    for r in placed.groupBy("page").agg(F.max("away").alias("radius"), F.count("*").alias("rows")).collect():  # at most `most` rows
        routing.radius[r["page"]], routing.pages[r["page"]] = r["radius"], -(-r["rows"] // PAGE_ROWS)
    cells = F.element_at(F.lit(routing.pages.tolist()), F.col("page") + 1)
    pages = placed.select("page", F.pmod(F.xxhash64("id"), cells).alias("cell"), "id", "vector", "away")
    asked = placed.where("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("target")).distinct()
    blocks = asked.count() // BLOCK_QUERIES + 1

    def routes(first: bool):
        """The pages that a query visits, with its distance to their routing vectors: the most promising one
        at first, then all others within reach."""

        def choose(vectors: pa.Array, reach: pa.Array) -> pa.Array:
            away = routing.distances(matrix(vectors).astype(float), lifted=False)
            bound = np.where(routing.pages > 0, np.maximum(away - routing.radius, 0), np.inf)
            best = (bound + 1e-6 * away).argmin(1)
            out = []
            for i, near in enumerate(reach.to_numpy(zero_copy_only=False)):
                chosen = [best[i]] if first else np.flatnonzero((bound[i] <= near + slack(longest)) & np.isfinite(bound[i]) & (np.arange(len(bound[i])) != best[i]))
                out.append([{"page": int(p), "route": float(away[i, p])} for p in chosen])
            return pa.array(out, pa.list_(pa.struct([("page", pa.int32()), ("route", pa.float64())])))

        return F.arrow_udf(choose, "array<struct<page:int,route:double>>")

    def search(asked: DataFrame, first: bool) -> DataFrame:
        visits = asked.withColumn("_to", F.explode(routes(first)("target", "reach"))).select("query_id", "target", "reach", "_to.*")
        visits = visits.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), cells - 1))).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        copies = pages.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        key = ["page", "cell", "block"]
        return visits.groupBy(*key).cogroup(copies.groupBy(*key)).applyInArrow(lambda q, p: visit(q, p, longest, k), "query_id long, id long, score long")

    near = stored(search(asked.withColumn("reach", F.lit(float("inf"))), first=True))
    # The k-th best so far, as a distance; without k results any distance may count.
    kth = _best(near, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("_score"))
    bounded = asked.join(kth, "query_id", "left").withColumn("reach", F.when(F.col("_score").isNull(), float("inf")).otherwise(F.sqrt(F.greatest(squared_length("target") + longest - 2.0 * F.col("_score"), F.lit(0.0))))).drop("_score")
    return _best(near.unionByName(search(bounded, first=False)), k).select("query_id", "rank", F.col("id").alias(id), "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
