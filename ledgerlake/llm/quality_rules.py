"""Rule-based text quality with verdicts on whole hosts, in DataFrame functions only.

Each text is measured on its own. Texts that fail any rule are then added up by host, and every host's failure
rate is drawn towards the corpus average by a beta prior fitted to all hosts, so that a host with few texts isn't
judged on chance. A host is bad if its rate lies far above the corpus. Its texts need to pass the stricter rules too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def _unused(df: DataFrame) -> str:
    """A column name that `df` doesn't have."""
    return "_" + max(df.columns, key=len, default="")


def _let(value: Column, body) -> Column:
    """body(value), with `value` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _windows(words: Column) -> Column:
    """The hash of each window of eight words, by its first word: hashes of neighbours are joined to those of
    two, four and eight words."""

    def joined(hashes: Column, step: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    full = lambda h: F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))
    eight = lambda one: _let(joined(one, 1), lambda two: _let(joined(two, 2), lambda four: _let(joined(four, 4), full)))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), eight)


def _covered(places: Column) -> Column:
    """Words under windows that start at these places, which ascend."""
    steps = F.zip_with(F.slice(places, 2, F.size(places)), F.slice(places, 1, F.size(places) - 1), lambda b, a: F.least(b - a, F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur twice or more. Only texts with such a window are sorted."""

    def in_repeats(hashes: Column) -> Column:
        def places(pairs: Column) -> Column:
            last = F.size(pairs) - 1
            same = lambda i, j: F.get(pairs, i)["hash"] == F.get(pairs, j)["hash"]
            kept = F.filter(F.sequence(F.lit(0), last), lambda i: F.coalesce((i > 0) & same(i, i - 1), F.lit(False)) | F.coalesce((i < last) & same(i, i + 1), F.lit(False)))
            return _let(F.array_sort(F.transform(kept, lambda i: F.get(pairs, i)["place"])), _covered)

        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(ordered, places)).otherwise(0)

    return _let(_windows(words), in_repeats)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` with these columns, which replace any of the same names; all are 0 for a null or empty text:

    * n_words, word_chars: words and the characters in them
    * n_symbols: characters that running text rarely has
    * n_dup_lines: lines with a word that equal an earlier line
    * n_repeat_words: words in runs of eight that the text holds twice or more
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(value, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    measures = F.struct(
        F.regexp_count(value, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), _repeated_words(w).cast("long").alias("repeated"))).alias("w"),
    )
    name = _unused(df)
    found = F.col(f"`{name}`")
    return df.withColumn(name, measures).withColumns(
        {
            "n_words": found["w"]["n"],
            "word_chars": found["w"]["chars"],
            "n_symbols": found["n_symbols"],
            "n_dup_lines": found["n_dup_lines"],
            "n_repeat_words": found["w"]["repeated"],
        }
    ).drop(name)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text is too short, or repeats itself over more than 30 % of its words."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def strict_failed(n_words: Column, n_symbols: Column, n_dup_lines: Column, n_repeat_words: Column) -> Column:
    """Whether a text has more than one symbol in ten words, or any repeated line or run of words."""
    return (10 * n_symbols > n_words) | (n_dup_lines > 0) | (n_repeat_words > 0)


def host_rates(texts: DataFrame, host: Column, failed: Column, *, excess: float = 4.0) -> DataFrame:
    """(host, n_texts, failure_rate, bad) with rates drawn towards the corpus by an empirical beta prior.

    The prior's mean is the failure rate of all texts; its strength follows from how much more the hosts' rates
    vary than chance alone makes them (method of moments). A host is bad if the odds that its texts fail are more
    than `excess` times those of the corpus, even at the lower bound of what its rate can be by chance. Null hosts form one
    group.
    """
    hosts = texts.groupBy(host.alias("host")).agg(F.count("*").alias("n_texts"), F.sum(failed.cast("int")).alias("n_failed"))
    total = hosts.agg(
        F.sum("n_texts").alias("texts"),
        F.sum("n_failed").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_texts")).alias("squares"),
        F.sum(F.col("n_texts").cast("double") * F.col("n_texts")).alias("sizes"),
    ).first()  # one row of sums
    mean, strength = _prior(**total.asDict()) if total["texts"] else (0.0, 1.0)
    rates = hosts.withColumn("failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_texts") + strength))
    rate, weight = F.col("failure_rate"), F.col("n_texts") + strength
    # Wilson's lower bound at two standard deviations, which holds for few texts too.
    surely = (rate + 2 / weight - 2 * F.sqrt(F.greatest(rate * (1 - rate), F.lit(0.0)) / weight + 1 / (weight * weight))) / (1 + 4 / weight)
    return rates.select("host", "n_texts", "failure_rate", (surely * (1 - mean) > excess * mean * (1 - surely)).alias("bad"))


def _prior(texts: int, failed: int, hosts: int, squares: float, sizes: float) -> tuple[float, float]:
    """Mean failure rate, and the number of texts that the prior is worth."""
    mean = failed / texts
    chance = mean * (1 - mean)
    room = chance * (texts - sizes / texts)
    beyond_chance = squares - texts * mean * mean - (hosts - 1) * chance
    spread = min(max(beyond_chance / room, 0.001), 0.99) if room > 0 else 0.001
    return mean, 1 / spread - 1


def judge(measured: DataFrame, host: str = "source", *, excess: float = 4.0) -> DataFrame:
    """Measured texts with base_failed, host_failure_rate and kept, which replace columns of those names.

    A text is kept if it passes the base rules and, where its host is bad (see `host_rates`), the strict ones too.
    """
    texts = measured.drop("host_failure_rate").withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
    strict = strict_failed(*(F.col(c) for c in ("n_words", "n_symbols", "n_dup_lines", "n_repeat_words")))
    own, name = F.col(f"`{host}`"), _unused(texts)
    rates = host_rates(texts, own, F.col("base_failed") | strict, excess=excess)
    rates = rates.select(F.col("host").alias(name), F.col("failure_rate").alias("host_failure_rate"), F.col("bad").alias(f"{name}_bad"))
    joined = texts.join(rates, own.eqNullSafe(F.col(f"`{name}`")), "left")
    kept = ~F.col("base_failed") & ~(F.coalesce(F.col(f"`{name}_bad`"), F.lit(False)) & strict)
    return joined.withColumn("kept", kept).drop(name, f"{name}_bad")
