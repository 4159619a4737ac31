import os

from pyspark.sql import functions as F

from ledgerlake.plans.bronze import bronze_policies, bronze_trades
from ledgerlake.plans.gold import daily_pnl
from ledgerlake.plans.silver import silver_claims, silver_policies, silver_trades
from ledgerlake.sources.csv_feed import read_feed_files
from ledgerlake.sources.schemas import CLAIM_SCHEMA, POLICY_SCHEMA, TRADE_SCHEMA
from ledgerlake.sources.store import TableStore
from ledgerlake.streaming.claims import run_clean_claims
from ledgerlake.streaming.ingest import run_bronze_ingest
from ledgerlake.streaming.merge import SILVER_TABLE, merge_policy_batch
from ledgerlake.streaming.pnl import RESULT_TABLE, run_daily_pnl
from tests.rows import WORKED_CLAIMS, claim, policy, trade

AUDIT = ["_ingested_at", "_source_file"]


def test_streamed_claims_equal_a_batch_clean(spark, scratch):
    waves = [WORKED_CLAIMS[:2], WORKED_CLAIMS[2:] + [claim("7", "a", -5.0, " in review ")], [claim("7", "a", -5.0, " in review ")]]
    everything = [r for w in waves for r in w]
    for rows in waves:
        spark.createDataFrame(rows, CLAIM_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        run_clean_claims(spark, f"{scratch}/in", f"{scratch}/silver", f"{scratch}/ckpt")
    # Running again with nothing new adds nothing.
    run_clean_claims(spark, f"{scratch}/in", f"{scratch}/silver", f"{scratch}/ckpt")
    streamed = spark.read.parquet(f"{scratch}/silver")
    batch = silver_claims(spark.createDataFrame(everything, CLAIM_SCHEMA)).drop(*AUDIT)
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())


def test_live_pnl_updates_earlier_days_with_late_trades(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake")
    waves = [
        [trade("1", "D1", "AAPL", "BUY", 10, 10.0, "Settled", "2026-01-01")],
        [trade("2", "D1", "AAPL", "SELL", 5, 30.0, "Settled", "2026-01-02")],
        # Late trade for the first day, and a copy of trade 2 re-sent.
        [trade("3", "D1", "AAPL", "SELL", 1, 7.5, "Settled", "2026-01-01"),
         trade("2", "D1", "AAPL", "SELL", 5, 30.0, "Settled", "2026-01-02")],
    ]
    for rows in waves:
        spark.createDataFrame(rows, TRADE_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        run_daily_pnl(spark, f"{scratch}/in", store, f"{scratch}/ckpt")
    live = store.read(RESULT_TABLE)
    everything = spark.createDataFrame([r for w in waves for r in w], TRADE_SCHEMA)
    batch = daily_pnl(silver_trades(bronze_trades(everything, None, "x")), None).drop("_created_at")
    assert sorted(live.collect()) == sorted(batch.select(*live.columns).collect())
    day1 = live.where(F.col("trade_date") == "2026-01-01").first()
    assert day1["net_pnl"] == -92.5 and day1["total_trades"] == 2


def test_policy_merge_matches_a_full_clean_in_any_order(spark, scratch):
    deliveries = [
        [policy("p1", "c1", "Motor", 100.0, "Active", "2026-01-01 10:00:00")],
        # The newest version of p1 is invalid: p1 must vanish.
        [policy("p1", "c1", "Motor", 0.0, "Active", "2026-03-01 10:00:00"), policy("p2", "c2", "Home", 50.0, "Active", "2026-03-01 10:00:00")],
        # An older valid version of p1 arrives late and must not restore it.
        [policy("p1", "c1", "Motor", 300.0, "Active", "2026-02-01 10:00:00"), policy(None, "c9", "Life", 10.0, "Active", "2026-02-01 10:00:00")],
    ]
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2]):
        store = TableStore(spark, f"{scratch}/lake-{''.join(map(str, order))}")
        delivered = []
        for i in order:
            delivered += deliveries[i]
            merge_policy_batch(store, spark.createDataFrame(deliveries[i], POLICY_SCHEMA), None, "batch")
            merged = store.read(SILVER_TABLE).drop(*AUDIT)
            full = silver_policies(bronze_policies(spark.createDataFrame(delivered, POLICY_SCHEMA), None, "x")).drop(*AUDIT)
            assert sorted(merged.collect()) == sorted(full.collect())
        assert [r["policy_id"] for r in store.read(SILVER_TABLE).collect()] == ["p2"]


def test_a_policy_merge_writes_its_delivery_and_not_the_whole_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake", fresh=True)
    book = [policy(f"p{i}", "c1", "Motor", 100.0, "Active", "2026-01-01 10:00:00") for i in range(50)]
    deliveries = [
        book,
        [policy("p1", "c2", "Home", 70.0, "Active", "2026-02-01 10:00:00")],
        [policy("p2", "c1", "Motor", None, "Active", "2026-02-02 10:00:00")],
    ]
    written = []
    for rows in deliveries:
        merge_policy_batch(store, spark.createDataFrame(rows, POLICY_SCHEMA), None, "batch")
        path = store.version_path(SILVER_TABLE, store.current_version(SILVER_TABLE))
        written.append(spark.read.parquet(path).count())
    assert written == [50, 1, 1]
    assert [len(os.listdir(f"{scratch}/lake/{t}")) for t in os.listdir(f"{scratch}/lake") if t != "_commits"] == [3]
    # Every merged version stays readable, also through a store that is opened again.
    reopened = TableStore(spark, f"{scratch}/lake")
    assert [reopened.read(SILVER_TABLE, version=v).count() for v in range(3)] == [50, 50, 49]
    assert reopened.rows(SILVER_TABLE) == 49
    assert {r["customer_id"] for r in reopened.read(SILVER_TABLE).where("policy_id = 'p1'").collect()} == {"c2"}


def test_a_policy_merge_rewrites_the_table_once_the_merged_rows_equal_it(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake", fresh=True)
    written = []
    for day in range(1, 7):
        rows = [policy(p, "c1", "Motor", float(day), "Active", f"2026-01-0{day} 10:00:00") for p in ("p1", f"q{day}")]
        merge_policy_batch(store, spark.createDataFrame(rows, POLICY_SCHEMA), None, "batch")
        written.append(spark.read.parquet(store.version_path(SILVER_TABLE, day - 1)).count())
        merged = {r["policy_id"]: r["premium_amount"] for r in store.read(SILVER_TABLE).collect()}
        assert merged == {"p1": float(day)} | {f"q{d}": float(d) for d in range(1, day + 1)}
    assert written == [2, 2, 4, 2, 2, 7]


def test_a_policy_merge_continues_from_earlier_state_and_past_plain_writes(spark, scratch):
    store = TableStore(spark, f"{scratch}/lake", fresh=True)
    earlier = [
        policy("p1", "c1", "Motor", 0.0, "Active", "2026-03-01 10:00:00"),
        policy("p2", "c2", "Home", 50.0, "Active", "2026-03-01 10:00:00"),
    ]
    landed = bronze_policies(spark.createDataFrame(earlier, POLICY_SCHEMA), None, "batch")
    store.write_many({"policy_versions": landed, SILVER_TABLE: silver_policies(landed)})
    late = [policy("p1", "c1", "Motor", 300.0, "Active", "2026-02-01 10:00:00")]
    merge_policy_batch(store, spark.createDataFrame(late, POLICY_SCHEMA), None, "batch")
    assert [r["policy_id"] for r in store.read(SILVER_TABLE).collect()] == ["p2"]
    store.write(SILVER_TABLE, store.read(SILVER_TABLE).limit(0), check_schema=True, strict=True)
    assert store.rows(SILVER_TABLE) == 0
    new = [policy("p3", "c3", "Life", 10.0, "Active", "2026-04-01 10:00:00")]
    merge_policy_batch(store, spark.createDataFrame(new, POLICY_SCHEMA), None, "batch")
    assert sorted(r["policy_id"] for r in store.read(SILVER_TABLE).collect()) == ["p2", "p3"]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


HEADER = "trade_id,instrument,trade_type,quantity,price,currency,trader_id,desk_id,trade_timestamp,settlement_date,status\n"


def test_csv_files_bind_by_position_and_keep_malformed_rows(spark, scratch):
    # Delivery files made up for the test: a quoted comma, a bad number, a short row,
    # a surplus field, an empty line and NaN.
    _write(
        f"{scratch}/landing/trades/2026-11-01/trades_000_0000.csv",
        HEADER
        + 'T1,"AB,C", sell ,10,1.5,USD,TDR-1,DSK-01,2026-11-01 10:00:00,2026-11-03,Settled\n'
        + "T2,XYZ,BUY,n/a,2.0,USD,TDR-1,DSK-01,2026-11-01 10:00:00,2026-11-03,Settled\n"
        + "T3,XYZ,BUY,3\n"
        + "\n"
        + "T4,XYZ,BUY,4,NaN,USD,TDR-1,DSK-01,2026-11-01 10:00:00,2026-11-03,Settled,extra\n",
    )
    rows = {r["trade_id"]: r for r in read_feed_files(spark, scratch, "trades").collect()}
    assert set(rows) == {"T1", "T2", "T3", "T4"}
    assert rows["T1"]["instrument"] == "AB,C" and rows["T1"]["trade_type"] == " sell "
    assert rows["T2"]["quantity"] is None and rows["T2"]["price"] == 2.0
    assert rows["T3"]["quantity"] == 3 and rows["T3"]["price"] is None and rows["T3"]["status"] is None
    assert rows["T4"]["price"] != rows["T4"]["price"] and rows["T4"]["status"] == "Settled"
    assert rows["T1"]["_source_file"] == "landing/trades/2026-11-01/trades_000_0000.csv"


def test_streaming_ingest_takes_each_file_once(spark, scratch):
    line = "T{n},XYZ,BUY,1,2.0,USD,TDR-1,DSK-01,2026-11-01 10:00:00,2026-11-03,Settled\n"
    _write(f"{scratch}/landing/trades/2026-11-01/a.csv", HEADER + line.format(n=1) + line.format(n=2))
    run_bronze_ingest(spark, scratch, "trades", f"{scratch}/bronze", f"{scratch}/ckpt")
    _write(f"{scratch}/landing/trades/2026-11-02/b.csv", HEADER + line.format(n=3))
    run_bronze_ingest(spark, scratch, "trades", f"{scratch}/bronze", f"{scratch}/ckpt")
    run_bronze_ingest(spark, scratch, "trades", f"{scratch}/bronze", f"{scratch}/ckpt")
    counts = {r["_source_file"]: r["count"] for r in spark.read.parquet(f"{scratch}/bronze").groupBy("_source_file").count().collect()}
    assert counts == {"landing/trades/2026-11-01/a.csv": 2, "landing/trades/2026-11-02/b.csv": 1}


def test_a_file_delivered_very_late_is_taken_once(spark, scratch):
    def deliver(rows, age_days=0):
        known = set(os.listdir(f"{scratch}/in")) if os.path.isdir(f"{scratch}/in") else set()
        spark.createDataFrame(rows, CLAIM_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for name in set(os.listdir(f"{scratch}/in")) - known:
            then = os.path.getmtime(f"{scratch}/in/{name}") - age_days * 86400
            os.utime(f"{scratch}/in/{name}", (then, then))

    for age_days in (0, 10):
        deliver([claim(str(age_days), "a", 5.0, "open")], age_days)
        for _ in range(2):
            run_clean_claims(spark, f"{scratch}/in", f"{scratch}/silver", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/silver").count() == 2
