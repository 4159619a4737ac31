import re
from datetime import datetime, timezone

import pytest

from ledgerlake.operators import model_tests, quality
from ledgerlake.operators.quality import Rule
from tests.plans import plan_text

RUN = datetime(2026, 12, 1, 6, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def ones(spark):
    return spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "v int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "v int")


def test_single_checks_on_repeated_values(ones):
    assert tuple(quality.check_not_null(ones, "v", 0.4).first()) == (5, 2, 0.4, True)
    assert tuple(quality.check_not_null(ones, "v", 0.39).first()) == (5, 2, 0.4, False)
    assert tuple(quality.check_min_value(ones, "v", 1).first()) == (5, 0, 0.0, True)
    assert tuple(quality.check_unique(ones, "v").first()) == (5, 2, 3, False)
    string_ones = ones.selectExpr("CAST(v AS STRING) AS v")
    assert tuple(quality.check_allowed_values(string_ones, "v", ["2"]).first()) == (5, 3, 0.6, False)
    assert tuple(quality.check_null_rate(ones, "v", 0.5).first()) == (5, 2, 0.4, 40.0, True)


def test_model_tests_count_values_not_rows(ones):
    s = ones.selectExpr("CAST(v AS STRING) AS v")
    assert [tuple(r) for r in model_tests.unique_violations(s, "v").collect()] == [("1", 3)]
    assert [tuple(r) for r in model_tests.accepted_values_violations(s, "v", ["2"]).collect()] == [("1", 3)]
    assert model_tests.not_null_violations(s, "v").count() == 2
    verdict = model_tests.test_verdict(model_tests.unique_violations(s, "v")).first()
    assert tuple(verdict) == (1, True, True)


def test_empty_table_passes_everything_but_a_positive_row_minimum(empty):
    assert quality.check_not_null(empty, "v").first()["passed"]
    assert quality.check_min_value(empty, "v", 0).first()["passed"]
    assert quality.check_unique(empty, "v").first()["passed"]
    assert not quality.check_row_count(empty, 1, 10).first()["passed"]
    assert quality.check_row_count(empty, 0, 10).first()["passed"]


def test_suite_continues_after_failures_and_flags_unknown_checks(spark, ones):
    rules = [
        Rule(1, "t", "not_null", "v", 0.0),
        Rule(2, "t", "freshness", "v", 0.0),
        Rule(3, "t", "row_count", None, 0.0, min_rows=1, max_rows=5),
        Rule(4, "missing", "not_null", "v", 0.0),
        Rule(5, "t", "not_null", "nope", 0.0),
        Rule(6, "t", "unique", "v", 0.0),
        Rule(7, "t", "null_rate", "v", 0.5),
        Rule(8, "t", "not_null", None, 0.0),
    ]
    out = {r["rule_id"]: r for r in quality.evaluate_rules(spark, {"t": ones}, rules, RUN).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6, 7, 8}
    assert out[8]["passed"] is False and out[8]["detail"] == "Column not given"
    assert not out[1]["passed"] and out[1]["null_rate"] == 0.4
    assert not out[2]["passed"] and out[2]["detail"] == "Unknown check type"
    assert out[3]["passed"] and out[3]["row_count"] == 5
    assert not out[4]["passed"] and not out[5]["passed"]
    assert not out[6]["passed"]
    assert out[7]["passed"] and out[7]["detail"] == "share of nulls: 40.0% (2 of 5 rows)"
    verdict = quality.gate_verdict(quality.evaluate_rules(spark, {"t": ones}, rules, RUN)).first()
    assert tuple(verdict) == (False, 8, 6)

    with pytest.raises(quality.QualityGateFailed):
        quality.enforce_gate(quality.gate_verdict(quality.evaluate_rules(spark, {"t": ones}, rules, RUN)))


def test_empty_rule_set_passes_the_gate(spark):
    verdict = quality.gate_verdict(quality.evaluate_rules(spark, {}, [], RUN)).first()
    assert tuple(verdict) == (True, 0, 0)


def test_rules_scan_each_table_once(spark, scratch):
    path = f"{scratch}/t"
    spark.range(100).selectExpr("id", "CAST(id % 3 AS STRING) AS s").write.parquet(path)
    t = spark.read.parquet(path)
    rules = [
        Rule(1, "t", "not_null", "id"),
        Rule(2, "t", "min_value", "id", min_value=0.0),
        Rule(3, "t", "allowed_values", "s", allowed_values=("0", "1")),
        Rule(4, "t", "row_count", None, min_rows=1, max_rows=1000),
    ]
    plan = plan_text(quality.evaluate_rules(spark, {"t": t}, rules, RUN))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1


def test_rules_from_mappings_accepts_plain_config():
    rules = quality.rules_from_mappings(
        [{"rule_id": 1, "table_name": "claims", "check_type": "allowed_values", "column_name": "status",
          "threshold": 0, "allowed_values": ["OPEN", "CLOSED"]}]
    )
    assert rules[0].allowed_values == ("OPEN", "CLOSED") and rules[0].threshold == 0.0


def test_audit_record_round_trip(spark, ones, scratch):
    rules = [Rule(1, "t", "not_null", "v"), Rule(2, "t", "row_count", None, min_rows=0, max_rows=9)]
    results = quality.evaluate_rules(spark, {"t": ones}, rules, RUN)
    quality.write_audit_record(results, RUN, scratch)
    quality.write_audit_record(results, RUN, scratch)
    got = quality.read_audit_records(spark, scratch).collect()
    assert len(got) == 1
    assert got[0]["file_name"] == "dq_run_20261201_060000.json"
    assert got[0]["overall_pass"] is False and got[0]["results"] == 2
