"""Byte-level BPE encoding and decoding of text columns with a local file of token ranks."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How text is split before merging; merges never cross these pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Before a single space between two visible characters, a piece always ends: only white space could run
#: on into it, and the character before is none.
SAFE = re.compile(r"(?<=\S) (?=\S)")


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The encoder for the content of a rank file (base64 token and rank on each line). Texts of `special` tokens
    become their ids wherever they stand."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens=dict(special))


def safe_parts(text: str, most: int) -> Iterator[str]:
    """The text in parts of about `most` characters whose encodings join to that of the whole."""
    start = 0
    while len(text) - start > most and (cut := SAFE.search(text, start + most)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoder: tiktoken.Encoding, text: str | None, most: int = 1 << 16) -> np.ndarray:
    """Token ids; none for a null or empty text. Special tokens are those that the encoder was given."""
    parts = [encoder.encode_to_numpy(part, allowed_special="all") for part in safe_parts(text or "", most)]
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).astype(np.int32)


def _shared(spark: SparkSession, path: str) -> Callable[[], tiktoken.Encoding]:
    """The rank file is read once, here, and sent to the executors (a vocabulary is a few MB at most)."""
    with open(path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    return lambda: encoding(ranks.value)


def rank_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _ids(encoder: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
    rows = [encode_text(encoder, text.as_py()) for text in texts]
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def _raw(encoder: tiktoken.Encoding, ids: pa.Array) -> pa.Array:
    return pa.array([encoder.decode_bytes(row.values.to_pylist()) if row.is_valid else b"" for row in ids], pa.binary())


def encode(df: DataFrame, ranks: str, text: str = "text", output: str = "ids") -> DataFrame:
    """`df` with the token ids of each whole text in array column `output` (replacing one of that name);
    a null text has an empty array. `ranks` is the path of a rank file that this process can open."""
    encoder = _shared(df.sparkSession, ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _ids(encoder(), texts)

    return df.withColumn(output, ids(F.col(text)))


def decode(df: DataFrame, ranks: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """`df` with the raw bytes behind each array of token ids in binary column `output`: exact even where a
    token ends inside a character. Null or no ids give no bytes."""
    encoder = _shared(df.sparkSession, ranks)

    @F.arrow_udf("binary")
    def raw(rows: pa.Array) -> pa.Array:
        return _raw(encoder(), rows)

    return df.withColumn(output, raw(F.col(ids)))


def round_trip(df: DataFrame, ranks: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """What `encode` and then `decode` add to `df`, in one pass that encodes each text once."""
    encoder = _shared(df.sparkSession, ranks)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        e = encoder()
        found = _ids(e, texts)
        return pa.StructArray.from_arrays([found, _raw(e, found)], ["ids", "decoded"])

    return df.withColumn("_both", both(F.col(text))).withColumns({ids: F.col("_both.ids"), decoded: F.col("_both.decoded")}).drop("_both")
