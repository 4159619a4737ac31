"""Delivered CSV files: reading feeds as they land.

Deliveries arrive as ``<landing root>/landing/<feed>/<yyyy-MM-dd>/<file>.csv``. Each file
starts with a header line whose names are ignored: fields bind to the feed's declared
schema by position, so a file with swapped columns loads swapped. Malformed rows are
kept: a field that is not a valid number of its column's type becomes NULL while the
row's other fields stay, missing trailing fields are NULL, surplus fields are dropped,
empty lines give no row. Double-quoted fields may hold commas, a doubled quote meaning
one quote. Text keeps its spaces and case.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.sources.audit import run_ts_literal
from ledgerlake.sources.schemas import FEED_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}


def feed_glob(landing_root: str, feed: str) -> str:
    """Glob matching every delivered file of a feed under a landing root."""
    return f"{landing_root.rstrip('/')}/landing/{feed}/*/*.csv"


def relative_to(path: Column, root: str) -> Column:
    """A file path column made relative to ``root`` (scheme and root prefix removed)."""
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).strip("/")
    return F.regexp_replace(path, r"^.*?\Q" + bare + r"\E/", "")


def csv_reader(spark: SparkSession, schema: StructType):
    return spark.read.schema(schema).options(**CSV_OPTIONS)


def read_feed_files(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """All delivered files of ``feed`` in its declared schema, plus ``_source_file``.

    ``_source_file`` is each row's own file path relative to the landing root, such as
    ``landing/trades/2026-11-03/trades_000_0001.csv``.
    """
    df = csv_reader(spark, FEED_SCHEMAS[feed]).csv(feed_glob(landing_root, feed))
    return df.withColumn("_source_file", relative_to(F.col("_metadata.file_path"), landing_root))


def list_feed_files(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """One row per delivered file of ``feed`` (column ``file_path``, relative to the root).

    Uses the binary-file source with only the path selected, so file contents are not read.
    """
    files = spark.read.format("binaryFile").load(feed_glob(landing_root, feed)).select("path")
    return files.select(relative_to(F.col("path"), landing_root).alias("file_path"))


def land_feed_files(spark: SparkSession, landing_root: str, feed: str, run_ts: datetime | None) -> DataFrame:
    """Bronze rows of one feed read from its delivered files, stamped with the run time."""
    df = read_feed_files(spark, landing_root, feed)
    cols = [c for c in df.columns if c != "_source_file"]
    return df.select(*cols, run_ts_literal(run_ts).alias("_ingested_at"), "_source_file")
