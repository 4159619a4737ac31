"""The trie of all conversations' prefixes: what each shared beginning saves if it is processed once.

A prefix is known by two 64-bit sums (exclusive or) of the hashes of its turns, each tagged with its depth; such sums
can be taken in steps, so that even a very long conversation is spread over tasks. A node is a distinct prefix, and
every node is reached through its least member.

Totals over subtrees are rolled up by depth bands. Each node first adds to its ancestors within its band of `BAND`
levels only. The bands' top nodes form a smaller trie, which is completed the same way, and their totals then go to the
ancestors in the band above. Rounds grow with the logarithm of the depth, copies of a node with the height of a band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored
from ledgerlake.operators.timeline import with_running_totals

BAND = 32
#: Turns of one conversation that are numbered in one group; ids whose digest text is built in one piece.
LANE, BLOCK = 1024, 4096
KEY = ("k1", "k2")


def numbered_turns(df: DataFrame) -> DataFrame:
    """(conv_id, place, x1, x2, size): each conversation's turns from 1 on, with hashes of role and text and the text's
    code points. Turns are ordered by `turn`, null first; equal ones by role, by their texts' first 32 characters and by
    hash. A null role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "x1"), (2, "x2"))]
    turns = df.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("begins"), *hashed, F.length(text).alias("size"), F.lit(1).alias("one"))
    order = ["role", "begins", "x1", "x2"]
    placed = with_running_totals(turns, {"place": "one"}, keys=["conv_id"], at=F.col("turn"), order=order, lane=LANE)
    return placed.select("conv_id", (F.col("place") + 1).alias("place"), "x1", "x2", "size")


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, size, k1, k2, p1, p2): the key of each prefix and of the one before it."""
    tagged = turns.withColumns({x: F.when(F.col("depth") > 0, F.xxhash64("depth", x)).otherwise(0) for x in ("x1", "x2")})
    before = with_running_totals(tagged, {"p1": "x1", "p2": "x2"}, keys=["conv_id"], at=F.col("depth"), lane=LANE, combine=F.bit_xor)
    return before.select("conv_id", "depth", "size", *[F.col(f"p{i}").bitwiseXOR(F.col(f"x{i}")).alias(f"k{i}") for i in (1, 2)], "p1", "p2")


def subtree_sums(nodes: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """(k1, k2, leaves, saved) summed over each node's subtree, itself included.

    `nodes` holds conv_id, depth, leaves and saved; `paths` the keys of each conversation's prefixes by band.
    """
    band = F.floor(F.col("depth") / BAND).alias("band")
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    within = nodes.withColumn("band", band).join(paths, ["conv_id", "band"])
    above = F.inline(F.slice("keys", 1, (F.col("depth") % BAND + 1).cast("int")))
    within = within.select(above, "leaves", "saved").groupBy(*KEY).agg(*sums)
    if deepest < BAND:
        return within
    within = stored(within)
    tops = nodes.where(F.col("depth") % BAND == 0).drop("leaves", "saved").join(within, [*KEY]).withColumn("depth", band)
    steps = F.array_sort(F.collect_list(F.struct("band", F.col("keys")[0].alias("key"))))
    higher = paths.groupBy("conv_id", F.floor(F.col("band") / BAND).alias("up")).agg(F.transform(steps, lambda s: s["key"]).alias("keys"))
    complete = subtree_sums(tops, higher.withColumnRenamed("up", "band"), deepest // BAND)
    lower = tops.where("depth > 0").select("conv_id", (F.col("depth") - 1).alias("band"), *KEY).join(complete, [*KEY]).drop(*KEY)
    upwards = lower.join(paths, ["conv_id", "band"]).select(F.inline("keys"), "leaves", "saved")
    return within.unionByName(upwards).groupBy(*KEY).agg(*sums)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(k1, k2, ends_sha256) of runs of rows with one key. Only the running digest is held, however long a run is."""
    now, digest = None, None
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*(batch[c].to_pylist() for c in ("k1", "k2", "ids")), strict=True):
            if (k1, k2) == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (k1, k2), hashlib.sha256()
            digest.update(ids)
        yield pa.record_batch([pa.array([r[i] for r in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["k1", "k2", "ends_sha256"])
    if now:
        yield pa.record_batch([[now[0]], [now[1]], [digest.hexdigest()]], ["k1", "k2", "ends_sha256"])


def end_digests(reached: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256) of the conversations that end at each node: their ids, ascending and comma-joined."""
    last = reached.groupBy("conv_id").agg(*[F.max_by(k, "depth").alias(k) for k in KEY])
    block = F.floor(F.col("conv_id") / BLOCK).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = last.groupBy(*KEY, block).agg(ids.cast("binary").alias("ids"))
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "block").mapInArrow(_digests, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one on.

    `turns` holds conv_id, depth (0 for an empty turn that each conversation has, then 1 on), x1, x2 and size. conv_id
    is the least member; n_convs counts members, n_children and n_leaves nodes; saved_tokens is what the subtree saves
    when each node's last turn is processed once; ends_sha256 digests the ids of the conversations that end here.
    Without conversations there are no rows.
    """
    reached = stored(prefixes(turns))
    deepest = reached.agg(F.max("depth")).first()[0] or 0
    nodes = stored(reached.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("p1").alias("p1"), F.max("p2").alias("p2")))
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, [*KEY], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select("conv_id", "depth", *KEY, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    steps = F.array_sort(F.collect_list(F.struct("depth", *KEY)))
    paths = reached.groupBy("conv_id", F.floor(F.col("depth") / BAND).alias("band")).agg(F.transform(steps, lambda s: F.struct(s["k1"].alias("k1"), s["k2"].alias("k2"))).alias("keys"))
    sums = subtree_sums(own, paths, deepest)
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(sums, [*KEY]).join(end_digests(reached), [*KEY], "left").join(parents, ["p1", "p2"], "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return out.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )


def conversation_trie(df: DataFrame) -> DataFrame:
    """The trie (see `prefix_trie`) of conversations given as rows of conv_id, turn, role and text."""
    turn = F.struct(F.col("place").alias("depth"), "x1", "x2", "size")
    empty = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("x1"), F.lit(0).cast("long").alias("x2"), F.lit(0).alias("size"))
    return prefix_trie(numbered_turns(df).select("conv_id", F.inline(F.when(F.col("place") == 1, F.array(empty, turn)).otherwise(F.array(turn)))))
