"""Hand-worked examples of the jobs on markets, positions and policies over time; all rows are made up."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import insurance, jobs, landing, market, trading
from ledgerlake.plans.expected_history_sql import EXPECTED_HISTORY_SQL
from ledgerlake.plans.silver import silver_claims, silver_policies, silver_trades
from ledgerlake.session import fresh_folder
from ledgerlake.sources.schemas import CLAIM_SCHEMA, MARKET_DATA_SCHEMA, POLICY_SCHEMA, TRADE_SCHEMA
from ledgerlake.sources.store import TableStore
from tests.compare import diff_rows, duckdb_rows
from tests.plans import plan_text

RUN = datetime(2026, 12, 1, 6, tzinfo=timezone.utc)
NAN = float("nan")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_HISTORY_SQL))
def test_job_matches_expected_sql(spark, data_dir, name, folder):
    source = os.path.join(data_dir, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, source)
    columns, rows = duckdb_rows(EXPECTED_HISTORY_SQL[name], source)
    problems = diff_rows(df.columns, df.collect(), columns, rows, abs_tol=5e-3)
    assert not problems, "\n".join(problems)


def quotes(spark, *rows):
    return spark.createDataFrame(rows, MARKET_DATA_SCHEMA)


def bar(instrument, time, close, open=1.0, high=9.0, low=1.0, volume=5):
    return (instrument, open, high, low, close, volume, time)


def test_daily_prices_take_first_and_last_values_and_ignore_repeated_bars(spark):
    feed = quotes(
        spark,
        bar("X", "2026-09-01 09:00:00", 2.0, open=None),
        bar("X", "2026-09-01 10:00:00", 3.0, open=4.0, high=8.0),
        bar("X", "2026-09-01 10:00:00", 3.0, open=4.0, high=8.0),
        bar("X", "2026-09-01 10:00:00", 2.5, open=7.0, high=20.0),  # loses to the greater close
        bar("X", "2026-09-01 11:00:00", NAN, open=5.0, low=-1.0, volume=0),
        bar("X", "2026-09-02 00:00:00", 6.0),
        bar("X", "2026-9-2 00:00:00", 7.0),
        bar(None, "2026-09-01 09:00:00", 2.0),
    )
    store = TableStore(spark, fresh_folder(spark, "test-market"), fresh=True)
    got = {r.quote_date.day: r for r in market.refresh_market_data(feed, store, RUN, "made-up").collect()}
    assert tuple(got[1])[2:] == (4.0, 9.0, 1.0, 3.0, 10, 3)
    assert tuple(got[2])[2:] == (1.0, 9.0, 1.0, 6.0, 5, 1)
    assert [store.read(t).count() for t in ("bronze_market_data", "silver_market_data")] == [8, 4]
    market.refresh_market_data(feed.union(feed), store, RUN, "made-up")
    assert store.read("gold_daily_prices").exceptAll(store.read("gold_daily_prices", 0)).count() == 0


def trade(tid, time, kind, quantity, price, instrument="X", desk="D", status="Settled"):
    return (tid, instrument, kind, quantity, price, "USD", "T", desk, time, "2026-09-09", status)


def trades(spark, *rows):
    return silver_trades(spark.createDataFrame(rows, TRADE_SCHEMA))


def test_trades_meet_the_quote_in_force(spark):
    bars = market.silver_quotes(quotes(spark, bar("X", "2026-09-01 09:00:00", 4.0), bar("X", "2026-09-01 09:30:00", None), bar("X", "2026-09-01 12:00:00", 5.0, low=None)))
    asked = trades(
        spark,
        trade("early", "2026-09-01 08:59:59", "BUY", 1, 4.0),
        trade("same", "2026-09-01 09:00:00", "BUY", 1, 10.0),
        trade("late", "2026-11-01 09:00:00", "BUY", 1, 0.5),
        trade("between", "2026-09-01 11:59:59", "BUY", 1, 5.0),
        trade("nan", "2026-09-01 11:59:59", "BUY", 1, NAN),
        trade("untimed", "soon", "BUY", 1, 5.0),
        trade("other", "2026-09-01 12:00:00", "BUY", 1, 5.0, instrument="x"),
    )
    got = {r.trade_id: (r.quote_close, r.deviation, r.outside_range) for r in trading.trade_quote_check(asked, bars).collect()}
    assert got.pop("nan")[2] is True
    assert got == {
        "early": (None, None, None),
        "same": (4.0, 1.5, True),
        "late": (5.0, -0.9, False),
        "between": (4.0, 0.25, False),
        "untimed": (None, None, None),
        "other": (None, None, None),
    }


def test_positions_are_valued_on_every_trading_day(spark):
    held = trades(
        spark,
        trade("1", "2026-09-01 09:00:00", "BUY", 10, 2.0),
        trade("2", "2026-09-02 09:00:00", "BUY", 1, 1.0, desk="E", instrument="unquoted"),
        trade("3", "2026-09-04 09:00:00", "SELL", 10, 5.0),
        trade("4", "2026-09-04 10:00:00", "HOLD", 10, 5.0),
        trade("5", "2026-09-05 10:00:00", "BUY", 10, 5.0, status="Open"),
    )
    prices = market.daily_prices(market.silver_quotes(quotes(spark, bar("X", "2026-09-01 20:00:00", 3.0), bar("X", "2026-09-03 20:00:00", 4.0))))
    got = {(r.desk_id, r.trade_date.day): tuple(r)[3:] for r in trading.desk_positions_valued(held, prices).collect()}
    assert got == {
        ("D", 1): (10, -20.0, 3.0, 30.0, 10.0, 10.0),
        ("D", 2): (10, -20.0, 3.0, 30.0, 10.0, 0.0),
        ("D", 4): (0, 30.0, 4.0, 0.0, 30.0, 20.0),
        ("E", 2): (1, -1.0, None, None, None, None),
        ("E", 4): (1, -1.0, None, None, None, None),
    }


def test_gains_close_first_in_first_out_across_unit_groups(spark, monkeypatch):
    monkeypatch.setattr(trading, "UNITS", 4)
    closed = trades(
        spark,
        trade("1", "2026-09-01 09:00:00", "SELL", 3, 10.0),  # a short sale
        trade("2", "2026-09-02 09:00:00", "BUY", 5, 8.0),
        trade("3", "2026-09-03 09:00:00", "BUY", 5, 9.0),
        trade("4", "2026-09-04 09:00:00", "SELL", 6, 10.0),
        trade("5", "2026-09-04 09:00:00", "SELL", 7, 10.0, instrument=None),
    )
    got = {r.close_date.day: (r.closed_quantity, r.realised_gain) for r in trading.realised_gains(closed).collect()}
    assert got == {2: (3, 6.0), 4: (6, 2 * 2.0 + 4 * 1.0)}


def policy(pid, created, premium=365.0, start="2026-01-01", end="2027-01-01", status="Active", kind="Motor"):
    return (pid, "C", kind, start, end, premium, "USD", status, "A", created)


def test_policy_versions_follow_one_another_without_gaps(spark):
    rows = [policy("p", "2026-01-03 00:00:00", 0.0), policy("p", "2026-01-01 00:00:00"), policy("p", "2026-01-01 00:00:00"), policy("p", "x"), policy(None, "2026-01-01 00:00:00"), policy("q", "2026-01-01 00:00:00")]
    history = insurance.policy_history(spark.createDataFrame(rows, POLICY_SCHEMA))
    got = sorted((r.policy_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.premium_amount) for r in history.collect())
    assert got == [("p", 1, 1, 3, False, 365.0), ("p", 2, 3, None, True, 0.0), ("q", 1, 1, None, True, 365.0)]


def claim(cid, pid, day, amount=10.0, filed="2026-03-01"):
    return (cid, pid, day, amount, "USD", "Open", "made-up claim", "H", f"{filed} 09:00:00")


def claims(spark, *rows):
    return silver_claims(spark.createDataFrame(rows, CLAIM_SCHEMA))


def test_claims_meet_the_cover_of_their_day(spark):
    rows = [policy("p", "2026-01-05 10:00:00"), policy("p", "2026-06-01 10:00:00", status="Cancelled")]
    history = insurance.policy_history(spark.createDataFrame(rows, POLICY_SCHEMA))
    asked = claims(spark, *[claim(c, p, d) for c, p, d in [("a", "p", "2026-01-04"), ("b", "p", "2026-01-05"), ("c", "p", "2026-06-01"), ("d", "p", "2027-01-01"), ("e", "p", "soon"), ("f", "P", "2026-02-01")]])
    got = {r.claim_id: (r.version, r.verdict) for r in insurance.claims_cover_check(asked, history).collect()}
    assert got == {"a": (None, "outside_cover"), "b": (1, "covered"), "c": (2, "cancelled"), "d": (2, "outside_cover"), "e": (None, "no_claim_date"), "f": (None, "unknown_policy")}


def test_claims_without_a_version_in_force(spark):
    history = insurance.policy_history(spark.createDataFrame([policy("p", "2026-01-05 10:00:00", status="Cancelled")], POLICY_SCHEMA))
    asked = claims(spark, *[claim(c, p, d) for c, p, d in [("a", "p", None), ("b", "none", None), ("c", "p", "0001-01-01"), ("c", "p", "0001-01-01"), ("d", "p", "9999-12-31")]])
    got = sorted((r.claim_id, r.version, r.policy_status, r.verdict) for r in insurance.claims_cover_check(asked, history).collect())
    early = ("c", None, None, "outside_cover")
    assert got == [("a", None, None, "no_claim_date"), ("b", None, None, "unknown_policy"), early, early, ("d", 1, "CANCELLED", "outside_cover")]
    assert {r.verdict for r in insurance.claims_cover_check(asked, history.limit(0)).collect()} == {"unknown_policy"}
    assert insurance.claims_cover_check(asked.limit(0), history).count() == 0


def test_each_policy_version_is_one_row_of_the_cover_check(spark):
    history = insurance.policy_history(spark.createDataFrame([policy("p", "2026-01-05 10:00:00")], POLICY_SCHEMA))
    assert "Generate" not in plan_text(insurance.claims_cover_check(claims(spark, claim("a", "p", "2026-01-06")), history))


def test_premium_is_earned_by_the_day(spark):
    rows = [policy("p", "2026-01-01 00:00:00", 100.0, "2026-01-30", "2026-03-11"), policy("q", "2026-01-01 00:00:00", 7.0, "2026-01-30", "2026-01-30")]
    policies = silver_policies(spark.createDataFrame(rows, POLICY_SCHEMA))
    lost = claims(spark, claim("a", "p", "2026-02-03", 35.0), claim("b", "p", "2026-05-01"), claim("c", "q", "soon"), claim("d", "none", "2026-02-01"))
    got = {(r.policy_type, r.month): tuple(r)[2:] for r in insurance.monthly_earned_loss_ratio(policies, lost).collect()}
    assert got == {
        ("MOTOR", date(2026, 1, 1)): (1, 5.0, 0, 0.0, 0.0),
        ("MOTOR", date(2026, 2, 1)): (1, 70.0, 1, 35.0, 0.5),
        ("MOTOR", date(2026, 3, 1)): (1, 25.0, 0, 0.0, 0.0),
        ("MOTOR", date(2026, 5, 1)): (0, 0.0, 1, 10.0, None),
        ("MOTOR", None): (1, 7.0, 1, 10.0, round(10 / 7, 4)),
        (None, date(2026, 2, 1)): (0, 0.0, 1, 10.0, None),
    }


def test_reserves_follow_past_filing_delays(spark):
    policies = silver_policies(spark.createDataFrame([policy("p", "2026-01-01 00:00:00")], POLICY_SCHEMA))
    # January: 100 at once, 50 a month later, 30 after two. February: 200 and 100. March: 60 so far.
    filed = [("2026-01-05", 100.0, "2026-01-09"), ("2026-01-05", 50.0, "2026-02-09"), ("2026-01-05", 30.0, "2026-03-09")]
    filed += [("2026-02-05", 200.0, "2026-01-09"), ("2026-02-05", 100.0, "2026-03-09"), ("2026-03-05", 60.0, "2026-03-09")]
    lost = claims(spark, *[claim(str(i), "p", d, a, f) for i, (d, a, f) in enumerate(filed)])
    got = {r.claim_month.month: (r.claims, r.reported, r.ultimate, r.reserve) for r in insurance.claims_reserve_estimate(lost, policies).collect()}
    assert got[1] == (3, 180.0, 180.0, 0.0)
    assert got[2] == pytest.approx((2, 300.0, 360.0, 60.0))
    assert got[3] == pytest.approx((1, 60.0, 60 * 1.5 * 1.2, 60 * 1.5 * 1.2 - 60))


def test_lines_land_by_name_or_are_set_aside(spark):
    names = TRADE_SCHEMA.names
    good = dict(zip(names, ["1", "X", "BUY", "5", "NaN", "USD", "T", '"a, ""b"""', "2026-09-01 09:00:00", "", "Open"], strict=True))
    turned = names[::-1]
    files = {
        "a": [",".join(turned), ",".join(good[n] for n in turned), "", "1,2", ",".join(good[n] for n in turned) + ",more"],
        "b": [",".join(names), *[",".join((good | change).values()) for change in ({"quantity": "5.5"}, {"price": '"1,2"'}, {"price": "1e3", "quantity": ""})]],
        "c": [",".join(names[:-1]) + ",desk_id", ",".join(good.values())],
    }
    rows = [(f"landing/trades/2026-09-01/{f}.csv", i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
    store = TableStore(spark, fresh_folder(spark, "test-quarantine"), fresh=True)
    aside = landing.quarantine_ingest(spark.createDataFrame(rows, "file_path string, line_no long, line string"), store, RUN)
    got = {(r.file_path[-5], r.line_no): r.reason for r in aside.collect()}
    assert got == {("a", 4): "too_few_fields", ("a", 5): "too_many_fields", ("b", 2): "bad_number", ("b", 3): "bad_number", ("c", 2): "bad_header"}
    landed = {r._source_file[-5]: r for r in store.read("bronze_trades").collect()}
    assert landed["a"].desk_id == 'a, "b"' and landed["a"].quantity == 5 and landed["a"].settlement_date is None
    assert landed["b"].price == 1000.0 and landed["b"].quantity is None
    assert store.read("bronze_claims").count() == 0
    assert aside.where(F.col("line").isNull()).count() == 0
