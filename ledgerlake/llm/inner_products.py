"""Vectors of whole numbers in Arrow columns, and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as double."""
    return F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, nor holding null, NaN or infinity."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def usual_size(rows: DataFrame, vector: str = "vector") -> int:
    """The number of components that most vectors have; 0 without vectors."""
    sizes = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes["n"] if sizes else 0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix of 64-bit integers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


class Rows:
    """Vectors that are scored against others. Products are taken as doubles where these are exact, else as 64-bit
    integers; a score must fit one of those."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.lengths = vectors, lengths(vectors)
        self.longest = self.lengths.max(initial=0.0)
        self.floats = vectors.astype(float)

    def scores(self, vector: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        length = float(np.sqrt((vector.astype(float) ** 2).sum()))
        if self.longest * length < 1 << 52:
            return (self.floats[rows] @ vector.astype(float)).astype(np.int64)
        return self.vectors[rows] @ vector
