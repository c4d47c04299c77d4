"""Failures are reported, leave targets unchanged, and never pass for results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from verilake.operators import checks as C
from verilake.plans import etl, scenarios
from verilake.streaming import order_stream


def rule(sql: str) -> etl.BusinessRule:
    return etl.BusinessRule(rule_id="r", rule_name="r", source_tables=("src",), target_table="t",
                            transformation_sql=sql, target_schema="k bigint, v decimal(4,2)")


def load(spark, scratch, sql, name):
    src = spark.createDataFrame([(1, Decimal("1.50")), (2, Decimal("123.00"))], "k bigint, v decimal(5,2)")
    return lambda: etl.run_rule_guarded(spark, rule(sql), {"src": src}, f"{scratch}/t", f"{scratch}/{name}", name, f"{scratch}/audit")


def verdicts(spark, *states):
    return lambda: spark.createDataFrame([("r", s) for s in states], "rule_name string, status string")


def test_load_then_validate_reports_every_outcome(spark, scratch):
    good = scenarios.load_and_validate(spark, load(spark, scratch, "SELECT k, v FROM src", "one"), verdicts(spark, "PASS", "FAIL"))
    assert [(r.stage, r.status, r.records_written, r.tests_passed, r.tests_failed) for r in good.collect()] == [
        ("LOAD", "COMPLETED", 1, None, None), ("VALIDATION", "COMPLETED", None, 1, 1)]
    assert [r.k for r in spark.read.parquet(f"{scratch}/one/rejects").collect()] == [2]

    broken = scenarios.load_and_validate(spark, load(spark, scratch, "SELECT nothing FROM src", "two"), verdicts(spark, "PASS"))
    first, second = broken.collect()
    assert (first.status, second.status) == ("FAILED", "SKIPPED") and "nothing" in first.error_message
    assert [r.k for r in spark.read.parquet(f"{scratch}/t").collect()] == [1]
    assert sorted(r.status for r in spark.read.parquet(f"{scratch}/audit").collect()) == ["FAILED", "SUCCESS"]

    skipped = scenarios.load_and_validate(spark, None, verdicts(spark, "ERROR"))
    assert [(r.status, r.tests_errors) for r in skipped.collect()] == [("SKIPPED", None), ("COMPLETED", 1)]


def test_no_scenario_query_stops_the_others(spark):
    src = spark.createDataFrame([(1,), (2,)], "k int")
    stored = spark.createDataFrame([
        ("same names", "SELECT a.k, b.k FROM src a JOIN src b ON a.k = b.k"), ("broken", "SELECT FROM nowhere"),
        ("fails late", "SELECT raise_error('no') FROM src"), ("empty", "SELECT * FROM src WHERE k > 5")],
        "scenario_id string, test_query string")
    got = {r.scenario_id: (r.violation_count, r.status) for r in scenarios.validation_query(spark, stored, {"src": src}).collect()}
    assert got == {"same names": (2, "FAIL"), "broken": (None, "ERROR"), "fails late": (None, "ERROR"), "empty": (0, "PASS")}


def test_a_stream_cut_short_is_a_failed_run(spark, scratch):
    schema = "order_id bigint, total_amount decimal(12,2), discount_amount decimal(10,2)"
    for i in range(3):
        spark.createDataFrame([(i, Decimal(1), Decimal(0))], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    run = order_stream.micro_batch_load(
        spark, f"{scratch}/src", spark.createDataFrame([], schema).schema, f"{scratch}/t", f"{scratch}/c", f"{scratch}/a",
        order_stream.with_net_amount, timeout_seconds=0.01)
    assert run["status"] == "FAILED" and "input left" in run["error"]


@pytest.mark.parametrize("fee, passes", [("0.12", True), ("0.11", False)])
def test_fees_are_compared_as_decimals(spark, fee, passes):
    mart = spark.createDataFrame([(Decimal("4.60"), Decimal(fee))], "net_amount decimal(15,2), transaction_fees decimal(15,2)")
    holds = C.formula_holds("transaction_fees", F.round(F.col("net_amount") * F.lit(Decimal("0.025")), 2), 0)
    assert mart.select(holds.alias("ok")).first().ok is passes
