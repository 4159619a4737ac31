"""Withdrawn deliveries leave no trace in the lake; all rows are made up for the tests."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.plans import pipeline
from ledgerlake.plans.withdrawal import misnamed_files, withdraw_deliveries
from ledgerlake.sources.schemas import FEED_SCHEMAS
from ledgerlake.sources.store import TableStore
from tests.rows import DAY1, DAY2, claim, policy, trade

RUN = datetime(2026, 12, 1, 6, tzinfo=timezone.utc)
GOOD = {
    "policies": [policy("a", "c1", "Health", 100.0, "Active", f"{DAY1} 10:00:00"), policy("b", "c2", "Motor", 50.0, "Active", f"{DAY1} 10:00:00"), policy(None, "c3", "Home", 5.0, "Active", DAY1)],
    "claims": [claim("1", "a", 10.0, "Open"), claim("1", "a", 10.0, "Open"), claim("2", "b", None, "Closed")],
    "trades": [trade("1", "D1", "X", "BUY", 1, 2.0, "Settled", DAY1), trade("2", "D1", "X", "SELL", 1, 3.0, "Settled", DAY2)],
}
BAD = {
    # A newer version of a, an invalid one of b, and a policy of its own.
    "policies": [policy("a", "c9", "Travel", 7.0, "Active", f"{DAY2} 10:00:00"), policy("b", "c2", "Motor", 0.0, "Active", f"{DAY2} 10:00:00"), policy("z", "c9", "Travel", 1.0, "Active", DAY1)],
    "claims": [claim("1", "a", 10.0, "Open"), claim("3", "z", 4.0, "Denied")],
    "trades": [trade("3", "D9", "Y", "BUY", 1, 2.0, "Settled", DAY1)],
}


def lake(spark, folder, *deliveries):
    store = TableStore(spark, folder, fresh=True)
    for feed, schema in FEED_SCHEMAS.items():
        rows = [(*row, name) for name, feeds in deliveries for row in feeds.get(feed, [])]
        landed = spark.createDataFrame(rows, StructType([*schema.fields, StructField("_source_file", StringType())]))
        store.write(f"bronze_{feed}", landed.withColumn("_ingested_at", F.lit(RUN)))
    pipeline.silver_stage(store)
    pipeline.gold_stage(store, RUN)
    return store


def contents(store):
    return {t: sorted(map(str, store.read(t).select(*sorted(store.read(t).columns)).collect())) for t in pipeline.LAKE_TABLES}


@pytest.fixture()
def paths(spark):
    return lambda *names: spark.createDataFrame([(n,) for n in names], "file_path string")


def test_the_lake_is_as_if_the_files_had_never_come(spark, scratch, paths):
    store = lake(spark, f"{scratch}/a", ("good.csv", GOOD), ("bad.csv", BAD))
    expected = contents(lake(spark, f"{scratch}/b", ("good.csv", GOOD)))
    report = {r.table_name: (r.rows_before, r.rows_after) for r in withdraw_deliveries(store, paths("bad.csv", "bad.csv", "unknown.csv"), RUN).collect()}
    assert contents(store) == expected
    assert report["bronze_policies"] == (6, 3) and report["silver_policies"] == (2, 2) and report["gold_daily_pnl"] == (3, 2)
    assert {t: after for t, (_, after) in report.items()} == {t: len(rows) for t, rows in expected.items()}

    versions = {t: store.current_version(t) for t in pipeline.LAKE_TABLES}
    for again in (paths("bad.csv"), paths()):
        assert all(r.rows_before == r.rows_after for r in withdraw_deliveries(store, again, RUN).collect())
    assert versions == {t: store.current_version(t) for t in pipeline.LAKE_TABLES}


def test_only_tables_that_a_file_reached_are_written(spark, scratch, paths):
    store = lake(spark, scratch, ("good.csv", GOOD), ("bad.csv", {"trades": BAD["trades"]}))
    withdraw_deliveries(store, paths("bad.csv"), RUN)
    assert [t for t in pipeline.LAKE_TABLES if store.current_version(t)] == ["bronze_trades", "silver_trades", "gold_daily_pnl"]


def test_files_with_misplaced_columns_are_found(spark):
    names = FEED_SCHEMAS["claims"].names
    headers = {
        "right": ",".join(names), "quoted": ",".join(f'"{n}"' for n in names), "swapped": ",".join([names[1], names[0], *names[2:]]),
        "short": ",".join(names[:-1]), "long": ",".join([*names, "more"]), "renamed": ",".join([*names[:-1], "other"]), "empty": "",
    }
    rows = [(f"landing/claims/{DAY1}/{n}.csv", i, line) for n, h in headers.items() for i, line in enumerate((h, "x"), 1)]
    rows.append((f"landing/other/{DAY1}/a.csv", 1, "x"))
    found = misnamed_files(spark.createDataFrame(rows, "file_path string, line_no long, line string")).collect()
    assert sorted(r.file_path.split("/")[-1][:-4] for r in found) == ["empty", "long", "renamed", "short", "swapped"]
