"""Reading feeds and other source tables that are delivered as Parquet.

A source folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads select the declared columns in declared order with their declared types, so a
feed with extra columns or a different column order still lands in the feed schema,
and Catalyst prunes every column a job does not use at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.sources.schemas import DQ_RULE_SCHEMA, FEED_SCHEMAS, MARKET_DATA_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared names, order and types."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(source_dir, name))


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Read a delivered feed (policies, claims or trades) in its declared schema."""
    return conform(read_table(spark, source_dir, feed), FEED_SCHEMAS[feed])


def read_market_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the intraday quote bars as delivered."""
    return conform(read_table(spark, source_dir, "market_data"), MARKET_DATA_SCHEMA)


def read_dq_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the configured quality rules."""
    return conform(read_table(spark, source_dir, "dq_rules"), DQ_RULE_SCHEMA)
