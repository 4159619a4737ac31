"""Packing of tokenised documents into as few training sequences as possible.

Only the histogram of lengths decides how sequences are filled, so the plan is made on one machine whatever the
number of documents. Patterns of two and three lengths that fill a sequence exactly get repeat counts by
non-negative least squares against the histogram; what rounding leaves over is packed best-fit, largest first.
Spark then numbers the pieces of each length and gives each its place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import bytebuf
from ledgerlake.llm.stored import stored

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
#: How a triple splits the space beside its first piece.
SPLITS = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.9)
#: Pieces of one length that are numbered together.
CELL_ROWS = 200_000


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32 of its little-endian 32-bit ids). Only documents over the capacity are cut;
    all pieces but the first are full."""
    first = len(ids) % capacity or capacity
    bounds = [0, *range(min(first, len(ids)), len(ids) + 1, capacity)]
    return [(k, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes())) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]


def pieces_of(texts: pa.Array, ids: Callable[[str], np.ndarray], capacity: int, end: int) -> pa.Array:
    """The pieces of each text, as PIECES. Texts leave Arrow's memory one at a time, as a batch can hold many MB."""
    pieces = [cut(np.append(ids(text.as_py() or ""), end), capacity) for text in texts]
    ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
    piece, *others = np.array([row for own in pieces for row in own], np.int64).reshape(-1, 4).T
    rows = pa.StructArray.from_arrays([pa.array(piece.astype(np.int32)), *map(pa.array, others)], ["piece", "start", "length", "ids_crc32"])
    return pa.ListArray.from_arrays(pa.array(ends), rows)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats of the patterns (rows of lengths, 0 for no piece) whose pieces come nearest to
    `counts` by length, in least squares."""
    width = len(counts)
    used = lambda x: sum(np.bincount(column, x, width) for column in patterns.T)
    live = np.arange(width) > 0
    x = look = np.zeros(len(patterns))
    speed, slots = 1.0, patterns.shape[1]
    step = 1 / (slots * np.max(used(np.ones(len(patterns)))[1:], initial=1.0))
    for _ in range(steps):
        gap = (used(look) - counts) * live
        new = np.maximum(look - step * gap[patterns].sum(1), 0)
        next_speed = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        look, x, speed = new + (speed - 1) / next_speed * (new - x), new, next_speed
    return x


def exact_patterns(capacity: int, present: np.ndarray) -> np.ndarray:
    """Pairs and triples of present lengths that fill a sequence."""
    a = np.arange(1, capacity)
    pairs = np.stack([a, capacity - a, np.zeros_like(a)], 1)[a >= capacity - a]
    rest = capacity - a
    triples = [np.stack([a, b := np.round(rest * s).astype(int), rest - b], 1) for s in SPLITS]
    every = np.unique(np.sort(np.concatenate([pairs, *triples]), 1), axis=0)
    return every[np.all((every == 0) | present[every], 1) & (np.sum(every > 0, 1) > 1)]


@dataclass(frozen=True)
class Plan:
    """Runs of places, ordered by length and then by `first`: the pieces number first, first + 1, ... of that
    length go to sequences `sequence`, `sequence` + 1, ... at the same offset."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def plan(counts: np.ndarray) -> Plan:
    """How to pack counts[n] pieces of each length n into sequences of capacity len(counts) - 1."""
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    chosen: list[tuple[list[int], int]] = [([capacity], int(left[capacity]))]
    left[capacity] = 0
    patterns = exact_patterns(capacity, left > 0)
    repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 1e-6).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] <= 0:
            break
        _take(left, [int(n) for n in patterns[k][::-1] if n], int(repeats[k]), chosen)
    while (largest := np.flatnonzero(left)).size:
        filled, space, have = [], capacity, left.copy()
        here = int(largest[-1])
        while here:
            filled.append(here)
            have[here] -= 1
            space -= here
            fitting = np.flatnonzero(have[: space + 1])
            here = int(fitting[-1]) if fitting.size else 0
        _take(left, filled, int(left.max()), chosen)
    runs, given, at = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in chosen:
        for n, offset in zip(lengths, np.cumsum([0, *lengths[:-1]]), strict=True):
            runs.append((n, given[n], at, offset))
            given[n] += times
        at += times
    table = np.array(sorted(r for r, keep in zip(runs, (t for ls, t in chosen for _ in ls), strict=True) if keep), np.int64).reshape(-1, 4)
    return Plan(*table.T, at)


def _take(left: np.ndarray, lengths: list[int], most: int, chosen: list[tuple[list[int], int]]) -> None:
    """Use a pattern as often as the pieces left allow, at most `most` times."""
    kinds, need = np.unique(lengths, return_counts=True)
    times = min(most, int(np.min(left[kinds] // need)))
    if times:
        left[kinds] -= times * need
        chosen.append((lengths, times))


def pack(df: DataFrame, encode: Callable[[], Callable[[str], np.ndarray]], text: str = "text", *, capacity: int = 2048, end: int = 0) -> DataFrame:
    """One row for each piece of each document: the columns of `df` but its text, and piece, start, length,
    ids_crc32, sequence_id and offset (which replace columns of those names).

    `encode()` is called once in each task and gives the function from text to ids. Each document ends with
    the id `end`; a null or empty text is that id alone. No piece is dropped and every sequence is gapless.
    The pieces are kept in the session's checkpoint folder, as the plan needs their lengths first.
    """

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        found = pieces_of(texts, encode(), capacity, end)
        bytebuf.give_back()
        return found

    others = [c for c in df.columns if c not in (text, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")]
    rows = stored(df.select(*[F.col(f"`{c}`") for c in others], F.explode(pieces(F.col(text))).alias("_p")).select(*[F.col(f"`{c}`") for c in others], "_p.*"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in rows.groupBy("length").count().collect():  # one row for each length up to the capacity
        counts[row["length"]] = row["count"]
    made = plan(counts)
    # The pieces of a length are numbered cell by cell, so that no task gets all of a frequent length.
    cells = int(counts.max()) // CELL_ROWS + 1
    key = F.xxhash64(*[F.col(f"`{c}`") for c in others], "piece", "ids_crc32")
    rows = rows.withColumn("_key", key).withColumn("_cell", F.pmod("_key", F.lit(cells)))
    before = rows.groupBy("length", "_cell").count().withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_cell")) - F.col("count")).drop("count")
    place = F.row_number().over(Window.partitionBy("length", "_cell").orderBy("_key")) - 1
    numbered = rows.withColumn("_place", place).join(before, ["length", "_cell"]).withColumn("_place", F.col("_place") + F.col("_before"))
    # Length and number in one value, which orders the runs.
    span = int(counts.max()) + 1
    starts = made.length * span + made.first

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def places(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        value = lengths.to_numpy(zero_copy_only=False) * span + numbers.to_numpy(zero_copy_only=False)
        run = np.searchsorted(starts, value, "right") - 1
        return pa.StructArray.from_arrays([pa.array(made.sequence[run] + value - starts[run]), pa.array(made.offset[run])], ["sequence_id", "offset"])

    found = numbered.withColumn("_at", places("length", "_place"))
    return found.select(*[F.col(f"`{c}`") for c in others], "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset")
