"""Continuous cleaning of landed claims into Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.bronze import bronze_claims
from ledgerlake.plans.silver import silver_claims
from ledgerlake.sources.schemas import CLAIM_SCHEMA
from ledgerlake.streaming import MAX_FILE_AGE

AUDIT_COLUMNS = ("_ingested_at", "_source_file")


def cleaned_claims(stream: DataFrame, source: str = "stream") -> DataFrame:
    """Silver claims from a stream of delivered claim rows (audit columns dropped).

    Cleaning claims is row-local (no dedup, no aggregate), so the same function as the
    batch job applies to each micro-batch and the appended result equals a full clean.
    """
    return silver_claims(bronze_claims(stream, None, source)).drop(*AUDIT_COLUMNS)


def start_clean_claims(
    spark: SparkSession,
    source_dir: str,
    silver_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet claim deliveries from ``source_dir``, clean them, append to Silver."""
    reader = spark.readStream.schema(CLAIM_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        cleaned_claims(reader.parquet(source_dir))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(silver_path)


def run_clean_claims(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str) -> None:
    """Clean every claim delivered since the last run, then stop."""
    query = start_clean_claims(spark, source_dir, silver_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
