"""Profiles and orphan claims on small made-up feeds, with answers worked out by hand."""

from ledgerlake.operators import profile
from ledgerlake.plans import gold
from ledgerlake.plans.bronze import bronze_claims, bronze_policies
from ledgerlake.plans.silver import silver_claims, silver_policies
from tests.rows import worked_feeds


def test_null_shares(spark):
    got = {(r["table_name"], r["column_name"]): r for r in profile.null_profile(worked_feeds(spark)).collect()}
    amount, policy = got["claims", "claim_amount"], got["policies", "policy_id"]
    assert (amount["total_rows"], amount["null_rows"], amount["null_rate"]) == (6, 1, 0.1667)
    assert (policy["total_rows"], policy["null_rows"], policy["null_rate"]) == (7, 1, 0.1429)
    assert sum(r["null_rows"] for r in got.values()) == 3


def test_unparseable_times(spark):
    got = profile.date_parse_failures(worked_feeds(spark)).where("unparseable_rows > 0").collect()
    assert [tuple(r) for r in got] == [("policies", "created_at", 7, 0, 1)]


def test_spellings(spark):
    got = profile.category_variants(worked_feeds(spark)).where("column_name = 'policy_type'").collect()
    assert {(r["raw_value"], r["normalised_value"], r["rows"]) for r in got} == {
        ("Health", "HEALTH", 2), (" health ", "HEALTH", 1), ("Motor", "MOTOR", 2), ("Home", "HOME", 2),
    }


def test_claims_of_a_withdrawn_policy_are_orphans(spark):
    feeds = worked_feeds(spark)
    claims = silver_claims(bronze_claims(feeds["claims"], None, "made up"))
    policies = silver_policies(bronze_policies(feeds["policies"], None, "made up"))
    # The newest version of policy c is invalid, so c is no longer in Silver; claim 6 names no policy.
    got = gold.orphan_claims(claims, policies).where("policy_id IS NOT NULL").collect()
    assert [tuple(r) for r in got] == [("4", "c", "OPEN", 50.0)]


def test_quote_bars(spark):
    bars = [
        ("A", "2026-01-01 09:00:00", 10.0, 11.0, 9.0, 10.5, 100),
        ("A", "2026-01-01 09:00:00", 10.0, 11.0, 9.0, 10.5, 100),
        ("A", "2026-01-01 09:05:00", 12.0, 11.0, 9.0, 8.0, 0),
        ("A", "5 past", 10.0, 9.0, 11.0, None, 5),
        (None, None, None, None, None, None, None),
    ]
    columns = "instrument string, timestamp string, open double, high double, low double, close double, volume long"
    got = {r[0]: tuple(r)[1:] for r in profile.quote_bar_anomalies(spark.createDataFrame(bars, columns)).collect()}
    # bars, open outside, close outside, inverted, missing price, no volume, repeated, bad time
    assert got == {"A": (4, 2, 1, 1, 1, 1, 1, 1), None: (1, 0, 0, 0, 1, 1, 0, 1)}
