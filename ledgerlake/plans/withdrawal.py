"""Withdrawal of faulty deliveries from a lake that has already loaded them.

The lake ends up as if the withdrawn files had never been delivered. Claims and trades are cleaned row by row, so
their Silver rows go with the file; policies are cleaned again only for the ids that a withdrawn file names, which
brings back versions that it had superseded. Gold tables are rebuilt from Silver where a feed they use has changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.landing import field_count, fields
from ledgerlake.plans.pipeline import LAKE_TABLES, gold_frames
from ledgerlake.plans.silver import silver_policies
from ledgerlake.sources.schemas import FEED_SCHEMAS, FEEDS
from ledgerlake.sources.store import TableStore

#: The feeds that each Gold table is built from.
GOLD_FEEDS = {
    "claims_summary": {"claims", "policies"},
    "daily_pnl": {"trades"},
    "policy_portfolio": {"policies"},
}


def misnamed_files(lines: DataFrame) -> DataFrame:
    """(file_path) of the files whose first line doesn't name their feed's columns in declared order.

    `lines` holds file_path, line_no and line. Files read by position load such columns misplaced.
    """
    first = lines.groupBy("file_path").agg(F.min_by("line", "line_no").alias("line"))
    misnamed = F.lit(False)
    for feed in FEEDS:
        names = FEED_SCHEMAS[feed].names
        fits = (field_count(F.col("line")) == len(names)) & fields(F.col("line"), len(names)).eqNullSafe(F.array(*map(F.lit, names)))
        misnamed = misnamed | (F.col("file_path").startswith(f"landing/{feed}/") & ~fits)
    return first.where(misnamed).select("file_path")


def withdraw_deliveries(store: TableStore, files: DataFrame, run_ts: datetime | None) -> DataFrame:
    """Remove the rows of `files` (file_path) from the nine lake tables; returns table_name, rows_before, rows_after.

    All changed tables switch to their new versions together. Tables that no withdrawn row reached get no new version,
    so withdrawing the same files again, or none, changes nothing. Gold tables are stamped with `run_ts`.
    """
    files = files.select(F.col("file_path").alias("_source_file")).distinct()
    before = {table: store.rows(table) for table in LAKE_TABLES}
    withdrawn = {feed: store.read(f"bronze_{feed}").join(files, "_source_file", "left_semi") for feed in FEEDS}
    changed = {feed for feed in FEEDS if not withdrawn[feed].isEmpty()}

    def without(table: str) -> DataFrame:
        stored = store.read(table)
        return stored.join(files, "_source_file", "left_anti").select(*stored.columns)

    bronze = store.prepare({f"bronze_{feed}": without(f"bronze_{feed}") for feed in FEEDS if feed in changed})
    cleaned = {f"silver_{feed}": without(f"silver_{feed}") for feed in ("claims", "trades") if feed in changed}
    if "policies" in changed:
        named = withdrawn["policies"].select("policy_id").distinct()
        again = silver_policies(bronze.frames["bronze_policies"].join(named, "policy_id", "left_semi"))
        cleaned["silver_policies"] = store.read("silver_policies").join(named, "policy_id", "left_anti").unionByName(again)
    silver = store.prepare(cleaned)
    totals = gold_frames(lambda table: silver.frames[table] if table in silver.frames else store.read(table), run_ts)
    gold = store.prepare({f"gold_{name}": totals[name] for name, feeds in GOLD_FEEDS.items() if feeds & changed})
    store.commit(bronze, silver, gold)
    report = [(table, before[table], store.rows(table)) for table in LAKE_TABLES]
    return store.spark.createDataFrame(report, "table_name string, rows_before long, rows_after long")
