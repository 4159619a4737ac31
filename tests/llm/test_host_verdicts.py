"""Verdicts on whole hosts, over made-up texts."""

from ledgerlake.llm import quality_rules

CLEAN = " ".join(f"word{i}" for i in range(30))
TWICE = f"{CLEAN}\nsame line\nsame line"  # passes the base rules, not the strict ones
SHORT = "too short"


def judged(spark, rows):
    df = spark.createDataFrame([(host, text, "kept as it is") for host, text in rows], "source string, text string, _host string")
    out = quality_rules.judge(quality_rules.measure(df)).collect()
    assert len(out) == len(rows) and {r["_host"] for r in out} == {"kept as it is"}
    return {(r["source"], r["text"]): r["kept"] for r in out}


def test_a_bad_host_loses_texts_that_pass_the_base_rules(spark):
    rows = [(f"good{i}", text) for i in range(10) for text in [CLEAN] * 37 + [SHORT] * 2 + [TWICE]]
    rows += [("bad", text) for text in [SHORT] * 40 + [TWICE] * 15 + [CLEAN] * 5]
    rows += [("small", text) for text in (SHORT, SHORT, TWICE)] + [(None, CLEAN), (None, None)]
    kept = judged(spark, rows)
    assert kept["bad", CLEAN] and not kept["bad", TWICE]
    assert kept["good1", TWICE] and kept["small", TWICE]  # three texts can fail by chance
    assert kept[None, CLEAN] and not kept[None, None]
    assert not any(value for (_, text), value in kept.items() if text == SHORT)


def test_hosts_that_are_alike_are_all_spared(spark):
    for often in (1, 5, 9):
        rows = [(f"host{i}", text) for i in range(8) for text in [TWICE] * often + [CLEAN] * (10 - often)]
        assert all(judged(spark, rows).values())
