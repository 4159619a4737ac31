"""What the hashing of texts leaves in a Python worker, which stays for later tasks."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerlake.llm import bytebuf, packing, secrets


def test_hashes_of_a_long_text_leave_little_memory(monkeypatch):
    monkeypatch.setattr(bytebuf, "_powers", {})
    data = np.tile(np.arange(100, dtype=np.uint8), 40_000)
    start = np.array([0, 100, 3_999_900, 1])
    tracemalloc.start()
    try:
        hashes = bytebuf.span_hashes(data, start, start + 99)
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert hashes[0] == hashes[1] == hashes[2] != hashes[3]
    assert kept < 20 << 20


def peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_packing_holds_one_text_of_a_batch_at_a_time():
    texts = pa.array(["x" * (1 << 20)] * 40 + [None])
    found = []
    assert peak(lambda: found.append(packing.pieces_of(texts, lambda text: np.full(len(text) >> 19, 7), 2, 0))) < 8 << 20
    assert [len(pieces) for pieces in found[0]] == [2] * 40 + [1]
    assert [[p["length"].as_py() for p in pieces] for pieces in found[0]][39:] == [[1, 2], [1]]


def test_masking_holds_only_texts_with_secrets():
    secret = "password=abcdefgh12"  # made up for the test
    texts = pa.array(["clean " * (1 << 17)] * 40 + [f"a {secret} b", None])
    found = []
    assert peak(lambda: found.append(secrets.masked_texts(texts, "[secret]"))) < 8 << 20
    assert found[0].to_pylist() == [None] * 40 + ["a [secret] b", None]
