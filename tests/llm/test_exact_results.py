"""Vector search and token ids where rounding or special tokens could mislead; all rows are made up for the tests."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, metric_search, queries


@pytest.mark.parametrize("size", [1e-3, 1.0, 1e5, 1e7])
def test_search_equals_whole_number_arithmetic(spark, size):
    rng = random.Random(1)
    # The product of two of the largest vectors would pass a 64-bit score, so there is only one.
    rows = [(i, [rng.gauss(0, 1) * (size if size < 1e6 or i == 19 else 1.0) for _ in range(8)]) for i in range(120)]
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    expected = set()
    for i in range(0, 120, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], whole[j], strict=True)), j) for j in whole if j != i)
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:10], 1)}
    got = metric_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, most=8)
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_packed_ids_are_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(bpe.rank_file("byte_bpe_50k.json"))
    with open(bpe.rank_file("byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = bpe.encoding(file.read(), queries.END_OF_TEXT)
    for text in ["", "a<|endoftext|>b", "<|endoftext|><|endoftext|>", " <|endoftext|> é\n\n  x", "<|endoftext", "plain  text'll do\t\n 123"]:
        assert np.array_equal(bpe.encode_text(encoder, text), full.encode(text, add_special_tokens=False).ids), text
