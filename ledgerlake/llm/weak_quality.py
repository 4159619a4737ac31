"""A quality classifier learned without labels.

Simple labellers each vote good, bad or nothing on a text. Expectation-maximisation over the counts of vote
patterns estimates how accurate each labeller is and how likely each pattern marks a good text. These
probabilities then train a linear scorer over hashed pieces of text and the votes, which also judges texts
that no labeller speaks on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import bytebuf
from ledgerlake.llm.linear import Rows, fit, sigmoid
from ledgerlake.llm.sampling import bounded_sample

BITS = 15
BAD, GOOD, SILENT = 0, 1, 2
LABELLERS = 6
FEATURES = (1 << BITS) + 3 * LABELLERS
#: Shares of single pieces are small; this brings them to a scale at which weights are moderate.
SCALE = 20.0
#: So many pieces without any signal are added to each text: short texts stay near the average.
PRIOR = 100

#: Frequent function words of English, German, French and Spanish: running text is full of them.
FUNCTION_WORDS = (
    "the of and to in a is that for it as was with be by on not he this are or his from at which but have an had they you were "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei "
    "le la les de des et à en un une du est que qui dans pour pas au sur plus par avec ne se ce sont ou "
    "el los las y una del se con para su al lo como más pero sus o este"
).split()
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\~^=+"))
UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
STOPS = np.isin(np.arange(256), list(b".!?:;,"))
#: Marks that source code is full of, and tables or banners are not.
CODE = np.isin(np.arange(256), list(b"();_"))


def votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of votes for each text. Four labellers vote bad or nothing: on symbols, capitals, exclamation marks and
    words said twice in a row. One votes good or nothing, on the share of function words, and one votes either way: good
    on running text without flaws, bad on lesser degrees of the flaws above. A text needs five words for a good vote and
    20 for a bad one.

    Function words are those of English, German, French and Spanish. Flawless text in other languages gets no vote, and
    nobody minds the symbols of source code; the scorer judges both by their pieces alone."""
    n = len(offsets) - 1
    plain = np.where(STOPS[data], np.uint8(0x20), bytebuf.LOWER[data])
    start, end, row = bytebuf.words(plain, offsets)
    count = np.bincount(row, minlength=n)
    many = np.maximum(count, 1)

    def per_text(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[offsets[1:]] - total[offsets[:-1]]

    hashes = bytebuf.span_hashes(plain, start, end)
    common = np.bincount(row, np.isin(hashes, FUNCTION_HASHES), n) / many
    twice = np.bincount(row[1:], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]), n) / many
    symbols, shouts = per_text(SYMBOLS[data]) / many, per_text(data == 0x21) / many
    capitals = per_text(UPPER[data]) / np.maximum(per_text(LETTER[data]), 1)
    symbols = np.where(per_text(CODE[data]) / many > 0.15, 0, symbols)
    flawed = (twice >= 0.05) | (symbols >= 0.05) | (capitals >= 0.15) | (shouts >= 0.05)
    given = np.stack(
        [
            np.where(symbols > 0.2, BAD, SILENT),
            np.where(capitals > 0.3, BAD, SILENT),
            np.where(shouts > 0.15, BAD, SILENT),
            np.where(twice > 0.15, BAD, SILENT),
            np.where((common > 0.15) & (common < 0.7), GOOD, SILENT),
            np.where(flawed, BAD, np.where(common > 0.1, GOOD, SILENT)),
        ],
        axis=1,
    )
    heard = np.where(given == GOOD, 5, 20) <= count[:, None]
    return np.where(heard, given, SILENT).astype(np.int64)


def _hash_of(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(bytebuf.span_hashes(data, np.array([0]), np.array([len(data)]))[0])


FUNCTION_HASHES = np.unique(np.array([_hash_of(w) for w in FUNCTION_WORDS], np.uint64))


def _patterns(texts: pa.Array) -> pa.Array:
    """Each text's votes as the digits of one number in base 3."""
    out = [np.zeros(0, np.int64)]
    for _, _, data, offsets in bytebuf.blocks(texts):
        given = votes(data, offsets)
        out.append(given @ 3 ** np.arange(LABELLERS))
    bytebuf.give_back()
    return pa.array(np.concatenate(out).astype(np.int32))


def estimate(patterns: np.ndarray, counts: np.ndarray, share: float = 0.5, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(chance that a pattern marks a good text, accuracy of each labeller) from vote patterns and how often
    each occurs. A labeller is right with one chance wherever it speaks, independently of the others given
    the truth; all start as better than a coin, which tells good from bad. `share` is the share of good texts
    assumed before any vote; it stays fixed, else the larger class would swallow labellers that only vote bad."""
    spoke = patterns != SILENT
    side = np.where(spoke, np.where(patterns == GOOD, 1, -1), 0)
    accuracy, good = np.full(patterns.shape[1], 0.8), np.full(len(patterns), share)
    for _ in range(rounds):
        good = sigmoid(np.log(share / (1 - share)) + side @ np.log(accuracy / (1 - accuracy)))
        right = np.where(side > 0, good[:, None], 1 - good[:, None]) * spoke
        accuracy = np.clip((counts @ right + 8) / (counts @ spoke + 10), 0.55, 0.98)
    return good, accuracy


def _pieces(data: np.ndarray) -> np.ndarray:
    """The bucket of each run of four bytes, by its start; a run may cross into the next text's first bytes
    only where the caller cuts it off."""
    wide = data.astype(np.uint32)
    joined = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def _vote_features(given: np.ndarray) -> np.ndarray:
    """The feature of each vote. Those of SILENT are never learned from, so silence says nothing."""
    return (1 << BITS) + 3 * np.arange(LABELLERS) + given


def _profile(texts: pa.Array) -> pa.Array:
    """Each text's features and their values: shares of pieces, and the votes."""
    out = []
    for first, last, data, offsets in bytebuf.blocks(texts):
        given = votes(data, offsets)
        marks, spoken = _vote_features(given), given != SILENT
        for i in range(last - first):
            own = data[offsets[i] : offsets[i + 1]]
            bucket, times = np.unique(_pieces(own), return_counts=True) if len(own) > 3 else (np.zeros(0, int), np.zeros(0))
            share = SCALE * times / (PRIOR + len(own))
            out.append({"index": np.concatenate([bucket, marks[i]]).astype(np.int32), "value": np.concatenate([share, spoken[i]]).astype(np.float32)})
    return pa.array(out, pa.struct([("index", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float
    accuracies: np.ndarray


def train(df: DataFrame, text: str = "text", *, most: int = 1_500) -> Model:
    """Estimate the labellers over all rows (only counts of vote patterns leave Spark, at most 3**6), then
    fit the scorer on at most `most` texts, chosen by their hash, that some labeller speaks on."""
    voted = df.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("votes", F.arrow_udf(_patterns, "int")("text"))
    seen = voted.groupBy("votes").count().toPandas()
    patterns = seen["votes"].to_numpy(np.int64)[:, None] // 3 ** np.arange(LABELLERS) % 3
    good, accuracies = estimate(patterns, seen["count"].to_numpy(float))
    chance = dict(zip(seen["votes"].tolist(), good.tolist(), strict=True))
    silent = 3**LABELLERS - 1
    sample = bounded_sample(df.withColumn("text", F.col(text)).where(F.length("text") > 3), most).select(F.arrow_udf(_patterns, "int")("text").alias("votes"), F.arrow_udf(_profile, "struct<index:array<int>,value:array<float>>")("text").alias("p"))
    found = sample.where(F.col("votes") != silent).select("votes", "p.index", "p.value").toPandas()
    rows = Rows.of([*found["index"]], [*found["value"]])
    target = np.array([chance.get(v, 0.5) for v in found["votes"]])
    weights, bias = fit(rows, target, FEATURES, l2=1e-4, steps=100)
    return Model(weights, bias, accuracies)


def score(df: DataFrame, model: Model, text: str = "text", output: str = "quality") -> DataFrame:
    """`df` with the probability that each whole text is good in column `output` (replacing one of that name).
    Null and empty texts get what silent labellers and the bias give."""
    weights, bias = model.weights.astype(np.float32), model.bias

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), bias)
        for first, last, data, offsets in bytebuf.blocks(texts):
            out[first:last] += weights[_vote_features(votes(data, offsets))].sum(1)
            if len(data) > 3:
                total = np.concatenate([[0.0], np.cumsum(weights[_pieces(data)], dtype=np.float64)])
                begin, end = np.minimum(offsets[:-1], len(total) - 1), np.clip(offsets[1:] - 3, offsets[:-1], len(total) - 1)
                out[first:last] += SCALE * (total[np.maximum(begin, end)] - total[begin]) / (PRIOR + np.diff(offsets))
        bytebuf.give_back()
        return pa.array(sigmoid(out))

    return df.withColumn(output, quality(F.col(text)))
