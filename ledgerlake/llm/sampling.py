"""Bounded samples for fitting models on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

CELLS, WIDTH = 1 << 30, 1 << 17


def bounded_sample(df: DataFrame, most: int) -> DataFrame:
    """All rows if there are at most `most`; else that many, chosen by a hash of the row's values, so that the choice
    depends neither on the order nor on the partitioning of rows. Equal rows are neighbours in that choice."""
    values = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, (MapType, VariantType))]
    place = F.pmod(F.xxhash64(*values), F.lit(CELLS))
    # Only rows of the first ranges that hold enough of them are sorted.
    counts = sorted(df.groupBy(F.floor(place / WIDTH).alias("range")).count().collect())
    total = 0
    for last, count in counts:
        total += count
        if total >= most:
            return df.where(place < (last + 1) * WIDTH).orderBy(place).limit(most)
    return df
