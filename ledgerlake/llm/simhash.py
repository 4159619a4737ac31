"""Near-duplicate groups by 64-bit SimHash fingerprints.

Each bit of a fingerprint is what most of a text's four-word shingles have at that place of their hash. Two fingerprints
that differ in at most `BITS` bits have at least `SHARED` of their eight bytes in common, byte by byte. The index holds
every fingerprint under triples of its bytes, chosen so that any four common bytes contain one of the triples. Within a
posting list, pairs with fewer than `SHARED` common bytes are dropped and the others are verified bit by bit. Of a list's
links, only enough are handed on to keep together what they connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.stored import stored

WORDS, SEED = 4, 42
BITS, SHARED = 4, 4
#: Fingerprints of a posting list that one task compares; longer lists are dealt in pairs of parts.
PART = 65_536
#: One fingerprint in `SAMPLE` shows which lists are long. That only decides how they are dealt.
SAMPLE = 64
#: Lists of up to so many fingerprints are compared side by side.
SHORT = 8


def byte_triples() -> list[tuple[int, ...]]:
    """Triples of the places 0 to 7, one of which is in every set of four (Turán's construction over three classes)."""
    kind = [0, 0, 0, 1, 1, 1, 2, 2]
    chosen = []
    for triple in combinations(range(8), 3):
        n = [sum(kind[p] == c for p in triple) for c in range(3)]
        if 3 in n or any(n[c] == 2 and n[(c + 1) % 3] == 1 for c in range(3)):
            chosen.append(triple)
    return chosen


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a UTF-8 text: words are lower-cased (A to Z) and split at ASCII white space. A text of fewer
    than four words is one shingle; without words the fingerprint is zero."""
    words = (text or b"").lower().split()
    if len(words) <= WORDS:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[: -WORDS] + 1])
    digest, votes, count = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(starts)
    for at in range(0, count, 1 << 14):
        spans = zip(starts[at : at + (1 << 14)].tolist(), ends[at + WORDS - 1 : at + WORDS - 1 + (1 << 14)].tolist(), strict=True)
        hashes = np.array([digest(data[a:b], SEED) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count).view(np.uint64)[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(t) for t in texts.cast(pa.large_binary()).to_pylist()], np.uint64).view(np.int64))


def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints are linked: enough bytes in common, then few enough bits that differ."""
    differ = np.atleast_1d(a ^ b).view(np.uint64)  # signs would count as bits of their own
    common = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    close = common >= SHARED
    close[close] = np.bitwise_count(differ[close]) <= BITS
    return close


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the links among different fingerprints connect. Each one found is compared with those
    not reached yet, so a crowd of close ones is soon done."""
    links, waiting = [], prints
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            here = reached.pop()
            near = linked(waiting, here)
            links += [(int(here), int(there)) for there in waiting[near]]
            reached += list(waiting[near])
            waiting = waiting[~near]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) links within each run of rows of one list; runs may go on in the next batch."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def found(last: bool) -> pa.RecordBatch:
        nonlocal held
        list_, print_ = (np.concatenate(c) for c in zip(*held, strict=True))
        done = len(list_) if last else int(np.searchsorted(list_ == list_[-1], True))
        held = [(list_[done:], print_[done:])]
        list_, print_ = list_[:done], print_[:done]
        start = np.flatnonzero(np.diff(list_, prepend=list_[:1] - 1)) if done else np.zeros(0, np.int64)
        size = np.diff(np.append(start, done))
        ends = [np.zeros((2, 0), np.int64)]
        short = np.repeat(size <= SHORT, size)
        for step in range(1, SHORT):
            at = np.flatnonzero(short[:-step] & (list_[step:] == list_[:-step])) if done > step else []
            if not len(at):
                break
            at = at[linked(print_[at], print_[at + step])]
            ends.append(np.stack([print_[at], print_[at + step]]))
        for first, n in zip(start[size > SHORT], size[size > SHORT], strict=True):
            ends.append(np.array(spanning_links(print_[first : first + n]), np.int64).reshape(-1, 2).T)
        a, b = np.concatenate(ends, 1)
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        lists = batch["list"].to_numpy()
        fresh = not held or not len(held[-1][0]) or lists[-1] != held[-1][0][-1]
        held.append((lists, batch["print"].to_numpy()))
        if fresh:  # a long list is only joined once it has ended
            yield found(False)
    if held:
        yield found(True)


def links(prints: DataFrame) -> DataFrame:
    """(a, b) links among the different fingerprints in `print`, enough to connect all that belong together."""
    masks = [sum(0xFF << 8 * place for place in triple) for triple in byte_triples()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
    sample = prints.where(F.pmod(F.xxhash64("print"), F.lit(SAMPLE)) == 0).select(lists.alias("list"))
    parts = F.ceil(F.col("count") * SAMPLE / PART).cast("int").alias("parts")
    long = sample.groupBy("list").count().where(F.col("count") * SAMPLE > PART).select("list", parts)
    dealt = prints.select("print", lists.alias("list")).join(long, "list", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("print"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.when(F.col("parts") == 1, F.col("list")).otherwise(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")))
    rows = dealt.select(pair.alias("list"), "print").repartition("list").sortWithinPartitions("list")
    return rows.mapInArrow(_links, "a long, b long").distinct()


def simhash_groups(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for each row of `df`; the fingerprint has 16 hexadecimal digits.

    Texts are linked where their fingerprints differ in at most four bits; component_id is the least id that links reach,
    NULL if they reach none. A null text counts as empty, and all texts without words share fingerprint zero.
    """
    described = stored(df.select(F.col(id).alias("id"), F.arrow_udf(_fingerprints, "long")(text).alias("print")))
    firsts = described.groupBy("print").agg(F.min("id").alias("first"))
    roots = components(links(firsts.select("print")))
    joined = firsts.join(roots, F.col("print") == F.col("vertex"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = joined.join(joined.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    digits = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return described.join(groups, "print").select(F.col("id").alias(id), digits, "component_id")
