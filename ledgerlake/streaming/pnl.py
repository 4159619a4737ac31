"""Daily P&L kept current while trades stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.bronze import bronze_trades
from ledgerlake.plans.gold import daily_pnl
from ledgerlake.plans.silver import silver_trades
from ledgerlake.sources.schemas import TRADE_SCHEMA
from ledgerlake.sources.store import TableStore
from ledgerlake.streaming import MAX_FILE_AGE

RESULT_TABLE = "daily_pnl_live"


def daily_pnl_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of settled trades per (trade_date, desk_id, instrument).

    No watermark is set on purpose: a late trade must update the row of its own trade
    date however late it arrives, so state is kept for every group. The state is one
    row of partial sums per group, the size of the result table itself.
    """
    cleaned = silver_trades(bronze_trades(stream, None, "stream"))
    return daily_pnl(cleaned, None, sort=False).drop("_created_at")


def start_daily_pnl(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet trade deliveries and publish the whole current P&L after each batch.

    The query runs in complete mode and each batch's result replaces the store table
    ``daily_pnl_live`` as a new version, so a replayed batch after a restart rewrites
    the same contents and readers always see a complete table.
    """
    reader = spark.readStream.schema(TRADE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(RESULT_TABLE, batch)

    writer = (
        daily_pnl_updates(reader.parquet(source_dir))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_daily_pnl(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str) -> None:
    """Fold every trade delivered since the last run into the live P&L, then stop."""
    query = start_daily_pnl(spark, source_dir, store, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
