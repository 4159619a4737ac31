"""CSV export of Gold tables for the reporting layer, and loading them back as seeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.single_file import write_single_file


def export_csv(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Write ``df`` as the file ``<folder>/<table_name>.csv``, headed and comma-separated.

    NULL is written as an empty field. An earlier file of that name is replaced. The
    result is a single file because its input is a Gold aggregate; the file is read back
    to report (table_name, file_name, header, data_lines).
    """
    path = f"{folder.rstrip('/')}/{table_name}.csv"
    # The CSV writer trims whitespace unless told not to; text must round-trip unchanged.
    write_single_file(df, path, "csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    header = ",".join(df.columns)
    lines = df.sparkSession.read.text(path)
    return lines.agg(
        F.count_if(F.col("value") == header).alias("_h"),
        F.count(F.lit(1)).alias("_n"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(f"{table_name}.csv").alias("file_name"),
        F.when(F.col("_h") >= 1, F.lit(header)).alias("header"),
        (F.col("_n") - F.least(F.col("_h"), F.lit(1))).cast("long").alias("data_lines"),
    )


def export_tables(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Export several tables; one report row per file."""
    out = None
    for name, df in tables.items():
        part = export_csv(df, folder, name)
        out = part if out is None else out.unionByName(part)
    return out


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """Load a headed CSV, inferring each column's type from all of its values.

    Integers that fit 32 bits become int, other numbers double, ISO timestamps timestamp,
    anything else string; empty fields are NULL.
    """
    reader = spark.read.option("header", True)
    inferred = reader.option("inferSchema", True).csv(path).schema
    kinds = {"integer": "int", "long": "double", "double": "double", "decimal": "double", "timestamp": "timestamp"}
    columns = [f"`{f.name}` {kinds.get(f.dataType.typeName(), 'string')}" for f in inferred.fields]
    return reader.option("inferSchema", False).schema(", ".join(columns)).csv(path)
