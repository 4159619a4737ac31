"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small made-up rows."""

import base64
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, html_text, metric_search, near_dedup, packing, quality_rules, queries, repeated_text, secrets, toxicity, weak_quality
from tests.plans import plan_text

WORDS = [a + b for a in "the and for ren tor mal sil ved".split() for b in ("", "a", "on", "est", "ing", "ly", "é", "der")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark):
    """Made-up texts with copies, near copies, shared passages, nulls, empty and repeated rows."""
    base, passage = prose(1, 120), prose(2, 30)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), prose(3, 90) + " " + passage, passage + "\n" + prose(4, 400), None, "", "   ", "one two", "One  TWO", "é" * 70, "é" * 70]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, base, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def test_near_duplicates_match_brute_force(spark):
    df = documents(spark)
    sets = {}
    for row in df.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").lower())
        sets[row["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    linked = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    ids = sorted(i for i in sets if i is not None)
    want = {i: min([i, *(j for j in ids if linked(sets[i], sets[j]))]) for i in ids}
    got = near_dedup.near_duplicates(df).collect()
    assert len(got) == df.count()
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in got)
    assert near_dedup.near_duplicates(df.limit(0)).count() == 0


def test_links_between_texts_that_are_no_centre(spark):
    """Two texts resemble each other, but none of the many others that share all their buckets."""
    base = prose(1, 300).split()

    def changed(seed, n):
        words, rng = list(base), random.Random(seed)
        for place in rng.sample(range(5, 295, 6), n):
            words[place] = f"x{seed}"
        return " ".join(words)

    texts = [changed(i, 7) for i in range(400)] + [changed(400, 2), changed(401, 2)]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: min(i, 400) for i in range(402)}


def test_one_of_two_texts_alike_by_four_fifths_stays(spark):
    words = prose(1, 120).split()
    near = [*words[:40], "changed", *words[41:80], "changed", *words[81:]]  # 106 of 126 shingles are shared
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, prose(2, 120))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in queries.keep_one_of_each_group(df).collect()) == [1, 3]


def test_repeats_match_brute_force(spark):
    df = documents(spark)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in df.collect()]
    first = {}
    for i, data in rows:
        for p in range(len(data) - 49 if i is not None else 0):
            first[data[p : p + 50]] = min(i, first.get(data[p : p + 50], i))
    want = []
    for i, data in rows:
        gone = {q for p in range(len(data) - 49 if i is not None else 0) if first[data[p : p + 50]] < i for q in range(p, p + 50)}
        want.append((str(i), len(gone), bytes(b for p, b in enumerate(data) if p not in gone)))
    got = repeated_text.remove_repeats(df).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"], bytes(r["kept"])) for r in got) == sorted(want)
    assert repeated_text.remove_repeats(df.limit(0)).count() == 0


def test_all_copies_within_a_later_document_go(spark):
    passage = prose(2, 30)
    texts = [passage, *(" ".join([prose(10 * i, 20), passage, prose(10 * i + 1, 20), passage, prose(10 * i + 2, 20)]) for i in range(1, 7))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7, "doc_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that documents stay apart
    try:
        removed = {r["doc_id"]: r["n_removed"] for r in repeated_text.remove_repeats(df).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert removed[0] == 0
    assert all(removed[i] >= 2 * len(passage.encode()) for i in range(1, 7))


def test_documents_are_cut_as_text_and_moved_once(spark):
    passage = "é" + prose(3, 20)
    # The second text has the passage without its first byte: U+0129 ends in the same byte as "é".
    rows = [(1, "en", passage, 9), (2, "en", "ĩ" + passage[1:] + " and more", 9), (3, None, None, None), (4, "en", "short", 5)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, n_chars long")
    with_joins = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in with_joins}
    for k, v in with_joins.items():
        spark.conf.set(k, v)
    try:
        cut = queries.cut_repeats(df)
        plan = plan_text(cut, "simple")
        got = {r["doc_id"]: (r["lang"], r["text"], r["n_chars"]) for r in cut.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {1: ("en", passage, len(passage)), 2: ("en", " and more", 9), 3: (None, None, None), 4: ("en", "short", 5)}
    assert plan.count("ReusedExchange") == 1
    assert plan.count("ArrowEvalPython") == 2, "texts are compressed in one Python step and cut in one more"


def test_a_passage_in_very_many_documents_is_spread(spark):
    passage = prose(2, 12)
    rows = [(i, f"{prose(1000 + i, 12)} {passage} {prose(5000 + i, 12)}") for i in range(400)]
    df = spark.createDataFrame(rows, "id long, text string")
    heavy = repeated_text.heavy_anchors(df)
    batch = pa.record_batch({"id": [i for i, _ in rows], "text": repeated_text.pressed(pa.array([t for _, t in rows])), "sig": pa.array([0] * 400, pa.int32()), "anchors": [heavy.tolist()] * 400})
    sizes = Counter()
    for out in repeated_text._segments(iter([batch]), 32, heavy):
        for row in out.to_pylist():
            sizes[row["shard"]] += len(row["runs"]) + len(row["bytes"]) + len(row["single"])
    assert len(sizes) == 32 and max(sizes.values()) < 2 * sum(sizes.values()) / 32
    removed = [r["n_removed"] for r in repeated_text.remove_repeats(df, "id").orderBy("id").collect()]
    assert removed[0] == 0 and min(removed[1:]) >= len(passage.encode())


def test_window_ranks_tell_windows_apart():
    data = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint8)
    data[2000:2200] = data[100:300]
    ranks = repeated_text.window_ranks(data)[:-50]
    windows = [data[i : i + 50].tobytes() for i in range(len(ranks))]
    order = np.argsort(ranks, kind="stable")
    assert [windows[i] for i in order] == sorted(windows)
    assert len(set(ranks.tolist())) == len(set(windows))


def test_secrets_are_confirmed_by_structure():
    encode = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    # Made-up credentials: a token with a header, and a key of nested DER items.
    token = ".".join([encode(json.dumps({"alg": "HS256"}).encode()), encode(b'{"sub":"made up"}'), "c2ln"])
    key = bytes([0x30, 41, 2, 1, 1, 4, 32, *range(32), 0xA0, 2, 5, 0])
    text = f"é password = 'longenough1' token:short {token} {base64.b64encode(key).decode()} {'ab' * 20} AKIA{'X' * 12}"
    found = secrets.spans(text)
    assert [k for k, _, _ in found] == ["assign", "token", "key", "hex", "access"]
    assert text[found[0][1] : found[0][2]] == "password = 'longenough1"
    assert [k for k, _, _ in secrets.spans(base64.b64encode(bytes(range(60))).decode())] == []
    assert secrets.spans(None) == secrets.spans("") == []


def test_keys_with_escaped_line_breaks_are_found():
    # A made-up key of nested DER items, as a JSON file and as source code hold it.
    key = base64.b64encode(bytes([0x30, 41, 2, 1, 1, 4, 32, *range(32), 0xA0, 2, 5, 0])).decode()
    lines = ["-----BEGIN EC PRIVATE KEY-----", key[:30], key[30:], "-----END EC PRIVATE KEY-----"]
    for text in ("\n".join(lines), json.dumps({"k": "\n".join(lines)}), json.dumps(json.dumps("\r\n".join(lines))), '\\n" +\n  "'.join(lines)):
        ((kind, start, end),) = secrets.spans(text)
        assert kind == "key" and text[start:end].startswith(lines[0]) and text[start:end].endswith(lines[-1])
    assert secrets.spans("\\n".join([lines[0], "bm90IGEga2V5", lines[-1]])) == []


def test_redaction_leaves_the_rest(spark):
    df = spark.createDataFrame([("a secret=abcdefghi b",), (None,), ("clean",)], "text string")
    assert [r["text"] for r in secrets.redact(df).collect()] == ["a [secret] b", None, "clean"]


def test_toxicity_ignores_group_names(spark):
    rng = random.Random(5)
    rows = [(prose(i, 20) + (" rotten" if i % 4 == 0 else "") + (" muslim" if rng.random() < (0.5 if i % 4 == 0 else 0.1) else ""), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int"))
    test = spark.createDataFrame([(prose(900, 20) + " rotten",), (prose(901, 20) + " muslim",), (prose(901, 20),), (None,)], "text string")
    bad, named, plain, none = (r["toxicity"] for r in toxicity.score(test, model).collect())
    assert bad > 0.5 > 0.2 > named and abs(named - plain) < 0.1 and 0 <= none <= 1
    empty = toxicity.train(test.withColumn("toxic", F.lit(1)).limit(0))
    assert toxicity.score(test, empty).count() == 4


def test_measures_match_brute_force(spark):
    texts = [prose(1, 12) + "\n" + prose(1, 12) + "\n\n" + prose(2, 9), "a b c d e f g h " * 4, "#x |", " \n ", "", None, prose(3, 300)]
    df = quality_rules.measure(spark.createDataFrame([(t, "h") for t in texts], "text string, source string"))
    for row in df.collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip()]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
    assert quality_rules.judge(df).count() == len(texts)
    assert quality_rules.judge(df.limit(0)).count() == 0


def test_ids_decode_to_the_same_bytes(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no rank files")
    ranks = bpe.rank_file("byte_bpe_multi_50k.tiktoken")
    texts = [prose(1, 50), "<|endoftext|> it's  \n\n x", "", None, "日本語 🎈" * 20]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = bpe.decode(bpe.encode(df, ranks), ranks).collect()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)
    assert bpe.round_trip(df, ranks).collect() == rows
    assert bpe.round_trip(df.limit(0), ranks).count() == 0
    with open(ranks, "rb") as file:
        encoder = bpe.encoding(file.read())
    long = prose(7, 2000)
    assert bpe.encode_text(encoder, long, 500).tolist() == encoder.encode_ordinary(long)


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [float("nan")] * 6), (None, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)) for i, v in rows[:301]}
    want = []
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    got = metric_search.top_k(df, F.col("vec_id") % 50 == 0, most=8)
    assert sorted(map(tuple, got.collect())) == want
    assert metric_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_main_text_leaves_out_the_frame():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class='ad'>Buy, now.</div>"
        "<article><h1>Title &amp; more</h1><p>First,<br> text.<p>Second   text, longer.</article><div id='comments'><p>Nice, I say.</p></div><footer>F</footer>"
    )
    assert html_text.main_text(page) == "Title & more\n\nFirst, text.\n\nSecond text, longer."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p class=") == ""


def test_main_text_outside_of_article_teasers():
    body = [f"{prose(i, 40)}, {prose(i + 50, 20)}." for i in range(6)]
    teasers = "".join(f"<article><h3>Teaser {i}</h3><p>Read on, soon.</p></article>" for i in range(4))
    page = f"<body><div><div>{''.join(f'<p>{p}</p>' for p in body)}</div></div><section>{teasers}</section></body>"
    assert html_text.main_text(page) == "\n\n".join(body)


@pytest.mark.parametrize("wrapper", ["<form action='/'>", "<div class='page has-sidebar'>", "<div id='share'>"])
def test_wrappers_of_the_body_are_not_boilerplate(wrapper):
    tag = wrapper[1:].split()[0]
    body = [f"{prose(i, 40)}, {prose(i + 50, 20)}." for i in range(3)]
    text = "".join(f"<p>{p}</p>" for p in body)
    menu = "<nav><a href='/'>Home</a></nav><select><option>One</select>"
    for inner in (f"<article>{text}</article>", f"<div>{text}</div>"):
        page = f"<body>{wrapper}{menu}{inner}<button>Send</button></{tag}><footer>Imprint</footer></body>"
        assert html_text.main_text(page) == "\n\n".join(body)
    assert html_text.main_text(f"<body><article>{text}</article>{wrapper}<p>Short.</p></{tag}></body>") == "\n\n".join(body)


def test_packing_is_gapless_and_tight(spark):
    df = spark.createDataFrame([(i, "x" * n if n else None) for i, n in enumerate([0, 3, 9, 19, 20, 45, 5, 5, 14, 1] * 8)], "doc_id long, text string")
    rows = packing.pack(df, lambda: lambda text: np.full(len(text), 7), capacity=20).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    total = sum(r["length"] for r in rows)
    assert total == sum(len(r["text"] or "") + 1 for r in df.collect())
    assert max(ends.values()) <= 20 and len(ends) <= -(-total // 20) + 2
    assert packing.pack(df.limit(0), lambda: lambda text: np.zeros(0, int)).count() == 0


def test_quality_is_learned_without_labels(spark):
    good = [" ".join(w + (" of the" if k % 5 == 0 else "") for k, w in enumerate(prose(i, 60).split())) + "." for i in range(150)]
    bad = [" ".join(w + "%%%" for w in prose(i, 60).split()) for i in range(200, 240)]
    df = spark.createDataFrame([*((t, 1) for t in good), *((t, 0) for t in bad), (None, 1), ("", 1)], "text string, label int")
    rows = weak_quality.score(df, weak_quality.train(df)).collect()
    assert all((r["quality"] >= 0.3) == bool(r["label"]) for r in rows)
    assert weak_quality.score(df, weak_quality.train(df.limit(0))).count() == df.count()
