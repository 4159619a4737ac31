"""SimHash groups against plain Python; all texts are made up for the tests."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from ledgerlake.llm import simhash


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """{fingerprint: least fingerprint that it reaches}"""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (a ^ b).bit_count() <= 4 and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_every_four_common_bytes_hold_a_triple():
    triples = [set(t) for t in simhash.byte_triples()]
    assert len(triples) == 20 and all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


@pytest.mark.parametrize("part, sample, short", [(65_536, 64, 8), (4, 1, 2)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part, sample, short):
    for name, value in {"PART": part, "SAMPLE": sample, "SHORT": short}.items():
        monkeypatch.setattr(simhash, name, value)
    rng = random.Random(4)
    words = [f"Wört{i}" for i in range(300)]
    long = [rng.choice(words) for _ in range(400)]
    texts = [None, "", " \t\x0b", "one two", "ONE  two", "é É a b c", "x" * 100_000, " ".join(long * 60)]
    for _ in range(40):  # a crowd of near copies
        copy = list(long)
        copy[rng.randrange(400)] = "changed"
        texts.append("\n".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 12))) for _ in range(40)]
    rows = [(i + 5, t, "x") for i, t in enumerate(texts)] + [(3, texts[-1], "x"), (None, "alone without an id", "x")]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    root = plain_components(sorted(set(prints.values())))
    least = {i: min((j for j in prints if j is not None and root[prints[j]] == root[p]), default=None) for i, p in prints.items()}
    got = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}


def test_no_documents(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
