"""A toxicity classifier that does not hold group names against a text.

A sparse logistic model over hashed words learns from labelled texts. Wherever a labelled text names a group,
the name is swapped for the others of its kind, and training penalises every change of score that follows.
Neutral mentions of a group therefore cost a text nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import bytebuf
from ledgerlake.llm.linear import Rows, fit, sigmoid
from ledgerlake.llm.sampling import bounded_sample

BITS = 20
#: Groups of names that are swapped for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "natives", "locals"),
    ("old", "young", "elderly", "teenage"),
    ("deaf", "blind", "disabled", "autistic"),
)
#: Bytes that are part of a word: letters and digits, and all of UTF-8's longer characters.
_INNER = np.zeros(256, bool)
_INNER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float


def _plain(data: np.ndarray) -> np.ndarray:
    """Lower-cased bytes with a space for all that is no part of a word."""
    return np.where(_INNER[data], bytebuf.LOWER[data], np.uint8(0x20))


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each word."""
    plain = _plain(data)
    start, end, row = bytebuf.words(plain, offsets)
    return row, (bytebuf.span_hashes(plain, start, end) & np.uint64((1 << BITS) - 1)).astype(np.int64)


def bucket_of(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_buckets(data, np.array([0, len(data)]))[1][0])


def _distinct_buckets(texts: pa.Array) -> pa.Array:
    out = []
    for first, last, data, offsets in bytebuf.blocks(texts):
        row, bucket = word_buckets(data, offsets)
        ends = np.searchsorted(row, np.arange(last - first + 1))
        out += [np.unique(bucket[a:b]).astype(np.int32) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array(out, pa.list_(pa.int32()))


def identity_swaps(texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, other term, number of texts) over all swaps of a group name for one that the text lacks."""
    groups = [[bucket_of(t) for t in group] for group in IDENTITY_TERMS]
    counts: dict[tuple[int, int], int] = {}
    known = np.unique([t for group in groups for t in group])
    for text in texts:
        here = set(text[np.isin(text, known)].tolist())
        for group in groups if here else ():
            for a in here.intersection(group):
                for b in set(group) - here:
                    counts[a, b] = counts.get((a, b), 0) + 1
    pairs = np.array([*counts], np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1], np.array([*counts.values()], float)


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    *,
    most: int = 5_000,
    penalty: float = 10.0,
    sparsity: float = 2e-4,
    least: int = 3,
) -> Model:
    """Fit on rows with a label of 0 or 1 (others are ignored).

    At most `most` rows are used, chosen by their hash. `penalty` weighs score changes after a swap of group names. Words in fewer than
    `least` of the texts are left out.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sample: pd.DataFrame = bounded_sample(rows, most).select(F.arrow_udf(_distinct_buckets, "array<int>")("text").alias("words"), "label").toPandas()
    target = sample["label"].to_numpy(float)
    texts = [np.asarray(w, np.int64) for w in sample["words"]]
    a, b, times = identity_swaps(texts)
    common = np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=1 << BITS) >= least
    common[a] = common[b] = True
    place = np.cumsum(common) - 1
    rows_of = Rows.of([place[t[common[t]]] for t in texts])
    ties = place[a], place[b], penalty * times / max(len(texts), 1)
    weights = np.zeros(1 << BITS)
    weights[common], bias = fit(rows_of, target, int(common.sum()), l1=sparsity, tied=ties)
    return Model(weights, bias)


def score(df: DataFrame, model: Model, text: str = "text", output: str = "toxicity") -> DataFrame:
    """`df` with the probability that each whole text is toxic in column `output` (replacing one of that name).
    A null or empty text, like one of unknown words, gets the score that the bias alone gives."""
    used = np.flatnonzero(model.weights)
    weights, bias = model.weights[used].astype(np.float32), model.bias

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        dense = np.zeros(1 << BITS, np.float32)
        dense[used] = weights
        out = np.full(len(texts), bias)
        for first, last, data, offsets in bytebuf.blocks(texts):
            row, bucket = word_buckets(data, offsets)
            known = dense[bucket] != 0
            each = np.unique((row[known] << BITS) | bucket[known])  # a word counts once a text
            out[first:last] += np.bincount(each >> BITS, dense[each & ((1 << BITS) - 1)], last - first)
        return pa.array(sigmoid(out))

    return df.withColumn(output, toxicity(F.col(text)))
