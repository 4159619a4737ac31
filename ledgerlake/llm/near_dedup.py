"""Near-duplicate groups by one-permutation MinHash.

Each text becomes the set of its five-word shingles. One hash of each shingle fills the bins of a signature;
empty bins borrow from others by a fixed random rule (optimal densification). Texts that agree on all bins of a
band share a bucket. First, only stars become candidates: every text with the bucket's first and with one chosen
by chance, another in each bucket. Where a bucket's texts are not all linked by then, all pairs across its groups
are compared by small sketches that rule out a link for certain. Candidates are confirmed on full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import bytebuf
from ledgerlake.llm.components import components
from ledgerlake.llm.stored import stored

WORDS = 5
#: At a similarity of 0.85, two texts agree in no band with a chance of about (1 - 0.85**5)**26 < 1e-6; at 0.8, < 4e-5.
BANDS, ROWS = 26, 5
BINS = BANDS * ROWS
#: Bins that an empty bin tries in turn.
DETOURS = np.random.default_rng(20).integers(0, BINS, (64, BINS))
#: 64-bit words of a sketch.
SKETCH = 32
#: Larger buckets are compared in blocks of about twice as many texts.
BLOCK = 512
#: Texts whose sets are held at once.
SLICE = 512
#: So many pairs are sent to every task, which saves moving the texts.
FEW = 50_000
_STEPS = bytebuf.mix(np.arange(1, 1 + max(WORDS, ROWS), dtype=np.uint64)) | np.uint64(1)
_BAND_SEEDS = bytebuf.mix(np.arange(100, 100 + BANDS, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending. Words are lower-cased (A to Z) and split at white
    space; a text of fewer than five words is one shingle, and one without words has none."""
    sets: list[np.ndarray] = []
    for first, last, data, offsets in bytebuf.blocks(texts):
        data = bytebuf.LOWER[data]
        start, end, row = bytebuf.words(data, offsets)
        word = bytebuf.span_hashes(data, start, end)
        windows = max(len(word) - WORDS + 1, 0)
        shingles = np.zeros(windows, np.uint64)
        for k in range(WORDS):
            shingles += word[k : k + windows] * _STEPS[k]
        shingles = bytebuf.mix(shingles)
        edges = np.searchsorted(row, np.arange(last - first + 1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a >= WORDS:
                sets.append(np.unique(shingles[a : b - WORDS + 1]))
            else:
                sets.append(bytebuf.mix(np.array([(word[a:b] * _STEPS[: b - a]).sum() + np.uint64(b - a)], np.uint64)) if b > a else shingles[:0])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash in each bin of a non-empty ascending set, with empty bins filled from others."""
    bins = (((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    source = np.full(BINS, -1)
    source[bins[first]] = first
    empty = np.flatnonzero(source < 0)
    full = source.copy()
    for detour in DETOURS:
        if not len(empty):
            break
        full[empty] = source[detour[empty]]
        empty = empty[full[empty] < 0]
    full[empty] = 0  # after 64 tries: the least hash of all
    return shingles[full]


def identity(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([shingles.sum(), np.bitwise_xor.reduce(bytebuf.mix(shingles + np.uint64(len(shingles))))], np.uint64).tobytes()


def sketch(shingles: np.ndarray) -> bytes:
    """Bits that tell how many shingles are odd or even in number at each of 2048 places. Two sets differ in at least
    as many shingles as their sketches do in bits."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _sliced(texts: pa.Array, body) -> pa.Array:
    """body(texts), a few texts at a time, so that one batch's sets aren't all held at once."""
    out = pa.concat_arrays([body(shingle_sets(texts.slice(at, SLICE))) for at in range(0, max(len(texts), 1), SLICE)])
    bytebuf.give_back()
    return out


def _described(sets: list[np.ndarray]) -> pa.Array:
    signatures = np.array([signature(s) for s in sets if len(s)], np.uint64).reshape(-1, BANDS, ROWS)
    keys = bytebuf.mix((signatures * _STEPS[:ROWS]).sum(2, dtype=np.uint64) + _BAND_SEEDS).view(np.int64)
    offsets = np.cumsum([0, *(BANDS if len(s) else 0 for s in sets)]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([identity(s) if len(s) else None for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
            pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
        ],
        ["n_shingles", "node", "bands", "sketch"],
    )


def _listed(sets: list[np.ndarray]) -> pa.Array:
    offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
    shingles = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
    return pa.StructArray.from_arrays([pa.array([identity(s) if len(s) else None for s in sets], pa.binary()), pa.ListArray.from_arrays(offsets, shingles)], ["node", "shingles"])


def _describe(texts: pa.Array) -> pa.Array:
    return _sliced(texts, _described)


def _sets(texts: pa.Array) -> pa.Array:
    return _sliced(texts, _listed)


def _of_nodes(nodes: DataFrame, described: DataFrame, column: str) -> DataFrame:
    """`nodes` with a wide column of one of their texts each, which is fetched without sorting or grouping it."""
    return described.select("place", column).join(nodes.hint("shuffle_hash"), "place")


def _shared_buckets(nodes: DataFrame, described: DataFrame) -> DataFrame:
    """(bucket, vertex, size) of the vertices in buckets of two or more, with the bucket's centres."""
    buckets = _of_nodes(nodes, described, "bands").select("vertex", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    chance = F.xxhash64("vertex", "bucket")
    centres = buckets.groupBy("bucket").agg(F.min("vertex").alias("first"), F.min(F.struct(chance.alias("place"), "vertex", "size")).alias("any"), F.min(F.struct("vertex", "size"))["size"].alias("first_size"), F.count("*").alias("n")).where("n > 1")
    return buckets.join(centres, "bucket")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of vertices that share a bucket with one of them as a centre, and whose sizes allow a link."""
    ends = F.array(F.struct(F.col("first").alias("vertex"), F.col("first_size").alias("size")), F.struct(F.col("any.vertex").alias("vertex"), F.col("any.size").alias("size")))
    pairs = shared.select("vertex", "size", F.inline(F.array_distinct(ends)).alias("centre", "centre_size"))
    close = 100 * F.least("size", "centre_size") >= percent * F.greatest("size", "centre_size")
    return pairs.where((F.col("vertex") != F.col("centre")) & close).select(F.least("vertex", "centre").alias("a"), F.greatest("vertex", "centre").alias("b")).distinct()


def _pairs_across(table: pa.Table, percent: int) -> pa.Table:
    """Pairs (a, b) of rows of one block whose groups differ and whose sizes and sketches allow a link."""
    block, own, group, size = (table[c].to_numpy() for c in ("block", "own", "group", "size"))
    bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH)
    order = np.argsort(block, kind="stable")
    edges = np.flatnonzero(np.diff(block[order], prepend=block[order[0]] - 1, append=block[order[-1]] + 1))
    found = [np.zeros((2, 0), np.int64)]
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        rows = order[first:last]
        halves = own[rows].min() != own[rows].max()  # pairs within a half meet in a block of their own
        for k, row in enumerate(rows[:-1]):
            rest = rows[k + 1 :]
            fits = (group[rest] != group[row]) & (100 * np.minimum(size[rest], size[row]) >= percent * np.maximum(size[rest], size[row]))
            rest = rest[fits & (own[rest] != own[row])] if halves else rest[fits]
            differ = np.bitwise_count(bits[rest] ^ bits[row]).sum(1, dtype=np.int64)
            rest = rest[(100 + percent) * differ <= (100 - percent) * (size[rest] + size[row])]
            found.append(np.stack([np.full(len(rest), row), rest]))
    a, b = np.concatenate(found, 1)
    vertex = table["vertex"].combine_chunks()
    ends = [pa.StructArray.from_arrays(vertex.take(pa.array(rows)).flatten(), ["first", "node"]) for rows in (a, b)]
    return pa.table(ends, ["x", "y"])


def _candidates_across(shared: DataFrame, sketches: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of vertices that share a bucket, aren't connected yet and can be linked."""
    group = F.xxhash64(F.coalesce("root", "vertex")).alias("group")
    members = shared.select("bucket", "vertex", "size").join(roots, "vertex", "left").select("bucket", "vertex", "size", group)
    left = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    halves = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.join(left.select("bucket", halves.alias("parts")), "bucket").withColumn("own", F.pmod(F.xxhash64("vertex"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    rows = dealt.select("vertex", "size", "group", "own", block.alias("block")).join(sketches.select("vertex", "sketch"), "vertex")
    shards = 4 * int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = sketches.schema["vertex"].dataType.simpleString()
    pairs = rows.groupBy(F.pmod("block", F.lit(shards))).applyInArrow(lambda table: _pairs_across(table, percent), f"x {kind}, y {kind}")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _confirmed(df: DataFrame, id: str, text: str, pairs: DataFrame, percent: int, few: bool = False) -> DataFrame:
    """The pairs that are linked by their full sets, which are taken from one text each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().select("vertex", "vertex.first")
    read = df.select(F.coalesce(F.col(id), F.lit((1 << 63) - 1)).alias("first"), F.col(text).alias("text"))
    sets = read.join(F.broadcast(wanted) if few else wanted.hint("shuffle_hash"), "first").select("vertex", F.arrow_udf(_sets, "struct<node:binary,shingles:array<long>>")("text").alias("_s")).where("_s.node = vertex.node")
    sets = sets.groupBy("vertex").agg(F.any_value("_s.shingles").alias("shingles"))
    left, right = (sets.select(F.col("vertex").alias(v), F.col("shingles").alias(f"of_{v}")) for v in "ab")
    both = pairs.join(right, "b").join(left, "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    links = both.select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), shared.alias("n"))
    return links.where(100 * F.col("n") >= percent * (F.col("n_a") + F.col("n_b") - F.col("n"))).select("a", "b")


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", *, percent: int = 85) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of `df`.

    Texts are linked where 100 * shared shingles >= percent * all shingles of the two; component_id is the least
    id that links reach, and only the document of that id is kept. A text without words stands alone. Rows with
    a null id take part; one that reaches no id has a null component and is kept. `percent` is 80 or more.

    Equal sets are one vertex from the start, so copies cost nothing further. Intermediate tables go to the
    session's checkpoint folder.
    """
    described = stored(df.select(F.col(id).alias("id"), F.arrow_udf(_describe, "struct<n_shingles:long,node:binary,bands:array<long>,sketch:binary>")(text).alias("_d")).select("id", "_d.*", F.monotonically_increasing_id().alias("place")))
    texts = described.where(F.col("node").isNotNull())
    firsts = stored(texts.groupBy("node").agg(F.min("id").alias("first"), F.min("n_shingles").alias("n_shingles"), F.min("place").alias("place")))
    nodes = firsts.withColumn("vertex", F.struct(F.coalesce("first", F.lit((1 << 63) - 1)).alias("first"), "node"))
    shared = stored(_shared_buckets(nodes, described))
    roots = stored(components(_confirmed(df, id, text, stored(_candidates(shared, percent)), percent)))
    across = stored(_candidates_across(shared, _of_nodes(nodes, described, "sketch"), roots, percent))
    count = across.count()
    if count:
        root_of = lambda v: roots.select(F.col("vertex").alias(v), F.col("root").alias(f"root_{v}"))
        links = _confirmed(df, id, text, across, percent, few=count <= FEW).join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
        ends = links.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
        joined = components(ends).select(F.col("vertex").alias("old"), F.col("root").alias("new"))
        both = roots.join(joined, F.col("root") == F.col("old"), "full")
        roots = both.select(F.coalesce("vertex", "old").alias("vertex"), F.coalesce("new", "root").alias("root"))
    roots = roots.select("vertex.node", F.col("root.first").alias("root"))
    groups = firsts.select("node", "first").join(roots, "node", "left").select(F.col("node").alias("of"), F.least("root", "first").alias("component_id"))
    found = described.join(groups, F.col("node") == F.col("of"), "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
