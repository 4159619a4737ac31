"""Continuous landing of delivered feed files into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.sources.csv_feed import CSV_OPTIONS, feed_glob, relative_to
from ledgerlake.sources.schemas import FEED_SCHEMAS
from ledgerlake.streaming import MAX_FILE_AGE


def feed_file_stream(spark: SparkSession, landing_root: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Bronze rows from files newly delivered under the landing root.

    Files are parsed exactly like a batch landing (declared schema by position,
    malformed fields NULL); ``_ingested_at`` is the micro-batch time and
    ``_source_file`` the row's file path relative to the landing root.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("maxFileAge", MAX_FILE_AGE).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(feed_glob(landing_root, feed))
    cols = [c for c in df.columns]
    return df.select(
        *cols,
        F.current_timestamp().alias("_ingested_at"),
        relative_to(F.col("_metadata.file_path"), landing_root).alias("_source_file"),
    )


def start_bronze_ingest(
    spark: SparkSession,
    landing_root: str,
    feed: str,
    bronze_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append newly delivered files of ``feed`` to the Parquet table at ``bronze_path``.

    The file sink and the checkpoint together make each file's rows land exactly once:
    the source records which files were taken in each batch and the sink commits a
    batch's files atomically, so a restart after a stop neither skips nor repeats a file.
    """
    writer = (
        feed_file_stream(spark, landing_root, feed)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(bronze_path)


def run_bronze_ingest(spark: SparkSession, landing_root: str, feed: str, bronze_path: str, checkpoint: str) -> None:
    """Land every file delivered since the last run, then stop."""
    query = start_bronze_ingest(spark, landing_root, feed, bronze_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
