"""Small hand-built feeds for tests. All rows are made up for the tests."""

from ledgerlake.sources.schemas import CLAIM_SCHEMA, POLICY_SCHEMA, TRADE_SCHEMA

DAY1 = "2026-01-01"
DAY2 = "2026-01-02"


def policy(pid, cust, ptype, premium, status, created, start=DAY1):
    return (pid, cust, ptype, start, "2027-01-01", premium, "USD", status, "AGT-001", created)


def claim(cid, pid, amount, status):
    return (cid, pid, DAY1, amount, "USD", status, "made-up claim", "HND-001", f"{DAY1} 09:30:00")


def trade(tid, desk, instrument, ttype, qty, price, status, day):
    return (tid, instrument, ttype, qty, price, "USD", "TDR-001", desk, f"{day} 10:00:00", day, status)


WORKED_POLICIES = [
    policy("a", "c1", "Health", 100.0, "Expired", f"{DAY1} 10:00:00"),
    policy("a", "c1", " health ", 1000.0, "Active", f"{DAY2} 10:00:00"),
    policy("b", "c1", "Health", 1000.0, "Expired", f"{DAY1} 10:00:00"),
    policy("c", "c2", "Motor", 500.0, "Active", f"{DAY1} 10:00:00"),
    policy("c", "c2", "Motor", 0.0, "Active", f"{DAY2} 10:00:00"),
    policy(None, "c3", "Home", 100.0, "Active", f"{DAY1} 10:00:00"),
    policy("d", "c3", "Home", 200.0, "Active", "garbage"),
]

WORKED_CLAIMS = [
    claim("1", "a", 800.0, "Open"),
    claim("2", "b", 1000.0, "Closed"),
    claim("3", "b", None, "Closed"),
    claim("4", "c", 50.0, "Open"),
    claim("5", "d", 99.98, "Open"),
    claim("6", None, 10.0, "Open"),
]

WORKED_TRADES = [
    trade("1", "D1", "AAPL", "BUY", 10, 10.0, "Settled", DAY1),
    trade("2", "D1", "AAPL", " sell ", 5, 30.0, "Settled", DAY1),
    trade("3", "D1", "AAPL", "BUY", 1, 20.0, "Settled", DAY2),
    trade("4", "D2", "AAPL", "HOLD", 3, 10.0, "Settled", DAY1),
    trade("5", "D3", "MSFT", "BUY", 2, 5.0, "Settled", DAY1),
    trade("6", "D1", "AAPL", "SELL", 9, 9.0, "Pending", DAY1),
    trade("7", "D1", "AAPL", "SELL", 0, 9.0, "Settled", DAY1),
]


def worked_feeds(spark):
    return {
        "policies": spark.createDataFrame(WORKED_POLICIES, POLICY_SCHEMA),
        "claims": spark.createDataFrame(WORKED_CLAIMS, CLAIM_SCHEMA),
        "trades": spark.createDataFrame(WORKED_TRADES, TRADE_SCHEMA),
    }
