"""Removal of passages that earlier documents already hold, to the byte.

A window is a string of `SIZE` bytes. It goes where an earlier document has the same window. Every window has an
anchor, the least hash of the shorter strings in it, so equal windows have equal anchors. Three steps follow:

1. Anchors that only one document has rule out most of the text.
2. What is left is cut into segments of neighbouring windows with one anchor, and dealt into shards by anchor.
   Each shard sorts its suffixes in numpy (Larsson and Sadakane's refinement: ranks by 8 bytes are doubled until
   they tell windows apart) and finds each window's earliest document. Where very many documents share an anchor,
   single windows are dealt by their own hash instead, so that no shard gets them all.
3. Windows with an earlier document are put together to the spans that a text loses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import bytebuf

SIZE, ANCHOR = 50, 20
#: An anchor that so many texts of one batch share is known to be shared; further texts needn't meet at it.
KNOWN = 8
#: Anchors of one text in `SAMPLE` are counted; the `MOST` commonest that `HEAVY` of these texts share are heavy.
#: Any further anchor is in at most one of `MOST` texts.
SAMPLE, HEAVY, MOST = 16, 8, 10_000
#: Text that one task compares; eight shards go to a partition.
PART_BYTES = 64 << 20
#: Texts that are held uncompressed at once.
SLICE = 4096


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, start, windows) of each run of neighbouring windows with one anchor, in a block of texts."""
    least = bytebuf.running_min(bytebuf.window_hashes(data, ANCHOR), SIZE - ANCHOR + 1)
    count = len(least)
    if not count:
        return (np.zeros(0, np.int64),) * 4
    inside = np.zeros(len(data) + 1, np.int32)
    np.add.at(inside, offsets[:-1], 1)
    np.add.at(inside, np.maximum(offsets[:-1], offsets[1:] - SIZE + 1), -1)
    inside = np.cumsum(inside)[:count] > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new)
    total = np.concatenate([[0], np.cumsum(inside)])
    windows = total[np.append(start[1:], count)] - total[start] if len(start) else start
    # 48 bits are enough to tell anchors apart, and smaller to move.
    return (least[start] >> np.uint64(16)).astype(np.int64), np.searchsorted(offsets, start, "right") - 1, start, windows


def packed(values: np.ndarray) -> bytes:
    """64-bit integers byte plane by byte plane: planes of zeros or of sorted values take little room when moved."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def squeezed(data: bytes) -> bytes:
    """Compressed for the way to another task: segments repeat much of one another, which Spark's own codec can't use."""
    return zstandard.ZstdCompressor(level=3).compress(data) if data else b""


def restored(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data) if data else b""


def pressed(texts: pa.Array) -> pa.Array:
    """Each text compressed on its own, as Spark's own codec hardly shortens prose on its way to another task."""
    press = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
    made = pa.array([press(t.as_buffer()) if t.is_valid else None for t in texts.cast(pa.binary())], pa.binary())
    bytebuf.give_back()
    return made


def unpressed(texts: pa.Array) -> pa.Array:
    restore = zstandard.ZstdDecompressor().decompress
    return pa.array([restore(t.as_buffer()) if t.is_valid else None for t in texts], pa.binary()).cast(pa.string())


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of so many rows at most. Memory that one slice took is given back before the next, as
    idle Python workers would keep it."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
            bytebuf.give_back()


def _ended(body: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What `body` makes of the batches. It ends before its rows go on, so that its working arrays can be given back."""
    made = list(body(batches))
    bytebuf.give_back()
    yield from made


def _by_slices(body: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches, rows):
        yield from _ended(body, iter([part]))


def _anchors_of_rows(texts: pa.Array, row_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (anchor, row id) pairs of up to 65,536 texts, ascending. Row ids are below 65,536."""
    pairs = [np.zeros(0, np.uint64)]
    for first, _, data, offsets in bytebuf.blocks(texts):
        anchor, row, _, _ = anchor_runs(data, offsets)
        # An anchor has 48 bits, which leaves 16 for the row: one number sorts faster than two and takes half the room.
        pairs.append(np.unique(anchor.astype(np.uint64) << np.uint64(16) | row_ids[row + first].astype(np.uint64)))
    pairs = np.concatenate(pairs)
    pairs.sort()
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    return (pairs >> np.uint64(16)).astype(np.int64), (pairs & np.uint64(0xFFFF)).astype(np.uint16)


def _anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """(bucket, anchors, ids) with each text's anchors, packed; equal anchors meet in one bucket. An anchor known
    to be shared is marked by a negative value, and its further texts go to buckets by their id."""
    for batch in batches:
        ids, row_ids = np.unique(batch["id"].to_numpy(zero_copy_only=False), return_inverse=True)
        anchor, id = _anchors_of_rows(batch["text"], row_ids)
        id = ids[id]
        head = np.flatnonzero(np.diff(anchor, prepend=-1))
        size = np.diff(np.append(head, len(anchor)))
        known = np.repeat(size > KNOWN, size)
        known[head] = False
        known[head[size > 1] + 1] = False
        bucket = (np.where(known, id, anchor) % buckets).astype(np.int32)
        anchor = np.where(known, -1 - anchor, anchor)
        order = np.lexsort((anchor, bucket))
        anchor, id = anchor[order], id[order]
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        # Steps between ascending values take less room than the values.
        rows = [(k, squeezed(packed(np.diff(anchor[a:b], prepend=0))), squeezed(packed(id[a:b]))) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["bucket", "anchors", "ids"])


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, n): how many texts of a batch have each anchor."""
    for batch in batches:
        anchor, _ = _anchors_of_rows(batch["text"], np.arange(len(batch)))
        head = np.flatnonzero(np.diff(anchor, prepend=-1))
        yield pa.record_batch([pa.array(anchor[head]), pa.array(np.diff(np.append(head, len(anchor))))], ["anchor", "n"])


def heavy_anchors(numbered: DataFrame) -> np.ndarray:
    """Anchors that very many documents share, ascending. They only decide how windows are dealt, so a sample of the
    texts is enough to find them."""
    sample = numbered.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0)
    counts = sample.mapInArrow(lambda b: _by_slices(_anchor_counts, b), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= HEAVY)
    return np.sort(np.array([r["anchor"] for r in counts.orderBy(F.desc("n"), "anchor").limit(MOST).collect()], np.int64))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, anchor) rows of a partition's anchors that two or more documents have. A text's own anchors are told apart by
    their last 32 bits, and rows in order of ids take less room when moved."""
    parts = [(np.cumsum(unpacked(restored(a))), unpacked(restored(i))) for b in batches for a, i in zip(b["anchors"].to_pylist(), b["ids"].to_pylist(), strict=True)]
    if not parts:
        return
    anchor, id = (np.concatenate(column) for column in zip(*parts, strict=True))
    del parts
    order = np.argsort(anchor)
    anchor, id = anchor[order], id[order]
    head = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1))
    least, most = np.minimum.reduceat(id, head), np.maximum.reduceat(id, head)
    keep = np.repeat(least < most, np.diff(np.append(head, len(anchor)))) | (anchor < 0)
    anchor, id = anchor[keep], id[keep]
    anchor = np.where(anchor < 0, -1 - anchor, anchor).astype(np.int32)
    order = np.argsort(id, kind="stable")
    yield pa.record_batch([pa.array(id[order]), pa.array(anchor[order])], ["id", "anchor"])


def _first_of_each(look: np.ndarray, id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which segments repeat an equal one (by hash) of an earlier document, and which are the ones to go on with:
    all of each kind that its earliest document holds, as a document that isn't here may be earlier still."""
    order = np.lexsort((id, look))
    same = np.zeros(len(order), bool)
    same[1:] = look[order][1:] == look[order][:-1]
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    repeat = np.zeros(len(order), bool)
    repeat[order] = id[order] > id[order][head]
    return repeat, ~repeat


def _pack_columns(*columns: np.ndarray) -> bytes:
    return packed(np.concatenate([c.astype(np.int64) for c in columns]))


def _joined(gone: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each run of neighbouring windows of one segment among those marked, and the runs' lengths."""
    gone = np.flatnonzero(gone)
    new = np.ones(len(gone), bool)
    new[1:] = (np.diff(gone) != 1) | (owner[gone][1:] != owner[gone][:-1])
    first = np.flatnonzero(new)
    return gone[first], np.diff(np.append(first, len(gone)))


def _dealt(shard: np.ndarray, shards: int, *columns: np.ndarray) -> list[bytes]:
    """The columns' rows, packed by shard."""
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    columns = [c[order] for c in columns]
    return [_pack_columns(*(c[a:b] for c in columns)) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _segments(batches: Iterator[pa.RecordBatch], shards: int, heavy: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(shard, runs, bytes, done, single, over) of the runs with shared anchors, packed by shard: id, text hash, start and
    windows of each run, and the segments themselves. Of equal segments in a block, only the earliest document's
    goes on; the others are repeats already and come as `done`. Segments with heavy anchors come as `single` windows
    (hash, id, text hash, start), each in the shard of its own hash; those that repeat already come as `over`."""
    for batch in batches:
        if batch["anchors"].null_count == len(batch):
            continue
        counts = batch["id"].is_valid().to_numpy(zero_copy_only=False)  # a text without an id takes no part
        ids = batch["id"].fill_null(0).to_numpy(zero_copy_only=False)
        sigs, lists = (batch[c].to_numpy(zero_copy_only=False) for c in ("sig", "anchors"))
        for first, last, data, offsets in bytebuf.blocks(unpressed(batch["text"]), 1 << 20):
            own = [a for a in lists[first:last] if a is not None]
            if not own:
                continue
            anchor, row, start, windows = anchor_runs(data, offsets)
            known, short = np.unique(np.concatenate(own).astype(np.int32)), anchor.astype(np.int32)
            at = np.minimum(np.searchsorted(known, short), len(known) - 1)
            hit = (known[at] == short) & counts[row + first]
            anchor, row, start, windows = anchor[hit], row[hit], start[hit], windows[hit]
            id, sig = ids[row + first].astype(np.int64), sigs[row + first].astype(np.uint32)
            repeat, onward = _first_of_each(bytebuf.span_hashes(data, start, start + windows + SIZE - 1), id)
            local = start - offsets[row]
            apart = np.flatnonzero(onward & np.isin(anchor, heavy))
            onward[apart] = False
            owner = np.repeat(apart, windows[apart])
            shift = np.arange(len(owner)) - np.repeat(np.cumsum(windows[apart]) - windows[apart], windows[apart])
            look = bytebuf.span_hashes(data, start[owner] + shift, start[owner] + shift + SIZE) if len(owner) else np.zeros(0, np.uint64)
            again, on = _first_of_each(look, id[owner])
            run, length = _joined(again, owner)
            over = _dealt(row[owner[run]] % shards, shards, id[owner[run]], sig[owner[run]], local[owner[run]] + shift[run], length)
            look, owner, shift = look[on], owner[on], shift[on]
            single = _dealt((look % np.uint64(shards)).astype(np.int64), shards, look, id[owner], sig[owner], local[owner] + shift)
            shard = np.where(repeat, row, anchor) % shards
            order = np.argsort(shard, kind="stable")
            order = order[(repeat | onward)[order]]
            ends = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = []
            for k in range(shards):
                if ends[k] == ends[k + 1] and not single[k] and not over[k]:
                    continue
                some = order[ends[k] : ends[k + 1]]
                done, some = some[repeat[some]], some[~repeat[some]]
                length = windows[some] + SIZE - 1
                take = np.repeat(start[some] - np.cumsum(length) + length, length) + np.arange(length.sum())
                fields = [_pack_columns(id[s], sig[s], local[s], windows[s]) for s in (some, done)]
                rows.append((k, *map(squeezed, (fields[0], data[take].tobytes(), fields[1], single[k], over[k]))))
            names = {"shard": pa.int32()} | dict.fromkeys(("runs", "bytes", "done", "single", "over"), pa.binary())
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(names.values())], [*names])


def window_ranks(data: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The rank of the suffix at each place, by its first `size` (16 or more) bytes: equal for equal windows.

    Suffixes are sorted by eight bytes first. Each further round sorts only those that still share a rank, by
    the rank of the suffix that starts where their known part ends, which doubles what is known.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(key)
    slots, values = np.arange(n), key[order]
    rank, known = np.zeros(n + 1, np.int64), 8
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = values[1:] != values[:-1]
        head = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order] = head + 1
        alone = new & np.append(new[1:], True)
        if known == size or alone.all():
            return rank[:n]
        slots, order = slots[~alone], order[~alone]
        step = min(known, size - known)
        values = rank[order] * (n + 2) + rank[np.minimum(order + step, n)]
        by = np.argsort(values)
        order, values, known = order[by], values[by], known + step


def _earliest(table: pa.Table) -> pa.Table:
    """(id, sig, start, windows) of the runs of windows that an earlier document has, within one shard."""

    def runs(column: str) -> np.ndarray:
        parts = [unpacked(restored(b)).reshape(4, -1) for b in table[column].to_pylist()]
        return np.concatenate([np.zeros((4, 0), np.int64), *parts], 1)

    look, id, sig, start = runs("single")
    repeat, _ = _first_of_each(look, id)
    found = [runs("done"), runs("over"), np.stack([id, sig, start, np.ones_like(id)])[:, repeat]]
    id, sig, start, windows = runs("runs")
    data = np.frombuffer(b"".join(map(restored, table["bytes"].to_pylist())), np.uint8)
    length = windows + SIZE - 1
    begin = np.cumsum(length) - length
    repeat, onward = _first_of_each(bytebuf.span_hashes(data, begin, begin + length), id)
    found.append(np.stack([id, sig, start, windows])[:, repeat])
    id, sig, start, windows, length, begin = (c[onward] for c in (id, sig, start, windows, length, begin))
    if len(id):
        data = data[np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())]
        begin = np.cumsum(length) - length
        owner = np.repeat(np.arange(len(id)), windows)
        shift = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        rank = window_ranks(data)[begin[owner] + shift]
        order = np.argsort(rank)
        head = np.flatnonzero(np.diff(rank[order], prepend=-1))
        least = np.empty(len(rank), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(id[owner][order], head), np.diff(np.append(head, len(rank))))
        run, length = _joined(least < id[owner], owner)
        found.append(np.stack([id[owner[run]], sig[owner[run]], start[owner[run]] + shift[run], length]))
    id, sig, start, windows = np.concatenate(found, 1)
    small = [c.astype(np.uint32).view(np.int32) for c in (sig, start, windows)]
    return pa.table([pa.array(c) for c in (id, *small)], ["id", "sig", "start", "windows"])


def _repeats(table: pa.Table) -> pa.Table:
    found = _earliest(table)
    bytebuf.give_back()
    return found


def cut(texts: pa.Array, sig: pa.Array, runs: pa.Array, readable: bool = False) -> pa.Array:
    """(n_bytes, n_removed, n_spans, kept) of each compressed text without the bytes under its runs of windows; only runs that name
    the text's own hash count. If `readable`, what is kept is text, or null for a null text."""
    columns = pa.record_batch([texts, sig, runs], ["texts", "sig", "runs"])
    parts = [_cut(unpressed(part["texts"]), part["sig"], part["runs"], readable) for part in _slices(iter([columns]), SLICE)]
    return pa.concat_arrays(parts or [_cut(unpressed(texts), sig, runs, readable)])


def _cut(texts: pa.Array, sig: pa.Array, runs: pa.Array, readable: bool) -> pa.Array:
    listed = pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False)
    found = runs.flatten()
    text_of = np.repeat(np.arange(len(texts)), listed)
    named, start, windows = (found.field(name).to_numpy(zero_copy_only=False) for name in ("sig", "start", "windows"))
    own = named == sig.to_numpy(zero_copy_only=False)[text_of]
    text_of, start, windows = text_of[own], start[own].astype(np.int64), windows[own]
    size, removed, spans = np.zeros((3, len(texts)), np.int64)
    kept = []
    for first, last, data, offsets in bytebuf.blocks(texts):
        here = slice(*np.searchsorted(text_of, [first, last]))
        begin = offsets[text_of[here] - first] + start[here]
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + windows[here] + SIZE - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        row = np.repeat(np.arange(first, last), np.diff(offsets))
        size[first:last] = np.diff(offsets)
        removed += np.bincount(row[gone], minlength=len(texts))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
        spans += np.bincount(row[opens], minlength=len(texts))
        kept.append(data[~gone])
    ends = np.concatenate([[0], np.cumsum(size - removed)])
    left = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate([np.zeros(0, np.uint8), *kept]))])
    left = left.cast(pa.binary())
    if readable:
        left = pa.array([str(t.as_buffer(), "utf-8", "ignore") if there else None for t, there in zip(left, texts.is_valid().to_pylist(), strict=True)], pa.string())
    return pa.StructArray.from_arrays([pa.array(size), pa.array(removed), pa.array(spans), left], ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", *, readable: bool = False) -> DataFrame:
    """`df` with n_bytes, n_removed, n_spans and `kept`, the bytes left of each text; they replace columns of those
    names.

    A byte goes if some string of 50 bytes around it also starts in a document with a smaller id. Texts are
    judged as they came, not by what is left of them. Rows that share an id are never earlier than one another.
    A row with a null id loses nothing and is no earlier document. A null text counts as empty.

    If `readable`, `kept` is text: a character cut in two goes as a whole, and a null text stays null. Drop columns
    that you don't need before the call, not after it, else Spark moves the texts twice.
    """
    others = [c for c in df.columns if c not in (text, "n_bytes", "n_removed", "n_spans", "kept")]
    name = lambda c: F.col(f"`{c}`")
    # Both joins below take these same columns, so that Spark moves the texts once and reads them twice.
    rows = df.select(*[name(c).alias(f"_{i}") for i, c in enumerate(others)], name(id).cast("long").alias("id"), F.arrow_udf(pressed, "binary")(name(text)).alias("text"), F.hash(name(text)).alias("sig"))
    size = df.agg(F.sum(F.octet_length(name(text)))).first()[0] or 0
    partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    numbered = df.select(name(id).cast("long").alias("id"), name(text).alias("text")).where("id is not null")
    anchors = numbered.mapInArrow(lambda b: _by_slices(lambda part: _anchors(part, 4 * partitions), b), "bucket int, anchors binary, ids binary").repartition(partitions, "bucket")
    lists = anchors.mapInArrow(lambda b: _ended(_shared, b), "id long, anchor int").repartition(partitions, "id").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    heavy = heavy_anchors(numbered)
    kinds = "shard int, runs binary, bytes binary, done binary, single binary, over binary"
    segments = rows.join(lists, "id", "left").mapInArrow(lambda b: _by_slices(lambda part: _segments(part, 8 * partitions, heavy), b, SLICE), kinds)
    runs = segments.repartition(partitions, "shard").groupBy("shard").applyInArrow(_repeats, "id long, sig int, start int, windows int")
    # Few rows of an id meet before they are moved, so lists are made afterwards: single rows take less room.
    gone = runs.repartition(partitions, "id").groupBy("id").agg(F.collect_list(F.struct("sig", "start", "windows")).alias("runs"))
    left = F.arrow_udf(lambda *columns: cut(*columns, readable), f"struct<n_bytes:long,n_removed:long,n_spans:long,kept:{'string' if readable else 'binary'}>")
    found = rows.join(gone, "id", "left").withColumn("_cut", left("text", "sig", "runs"))
    return found.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(others)], F.arrow_udf(unpressed, "string")("text").alias(text), "_cut.*")
