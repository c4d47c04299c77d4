"""Mart check suites catch defects planted in otherwise correct marts."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from verilake.jobs import marts
from verilake.plans import suites


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return marts.load(spark, f"{data_root}/sf0.001", marts.MART_SOURCES)


def verdicts(report):
    return {r.check_id: (r.violations, r.passed) for r in report.collect()}


def suite(name, mart, sources):
    return verdicts(suites.run_check_suite(name, mart, sources, marts.AS_OF))


def test_customer_summary_suite_finds_planted_defects(spark, sources):
    mart = suites.MARTS["customer_summary"][0](sources, marts.AS_OF)
    clean = suite("customer_summary", mart, sources)
    assert all(passed for _, passed in clean.values())
    first = mart.orderBy("customer_id").limit(1)
    # Planted: a repeated customer, a wrong average and a wrong segment on one row.
    broken = mart.unionByName(first).withColumn(
        "average_order_value", F.when(F.col("customer_id") == first.first().customer_id,
                                      F.col("average_order_value") + 1).otherwise(F.col("average_order_value"))
    ).withColumn("customer_segment", F.when(F.col("customer_id") == first.first().customer_id, F.lit("Gold"))
                 .otherwise(F.col("customer_segment")))
    found = suite("customer_summary", broken, sources)
    assert not found["R1.1"][1] and not found["R1.3"][1] and not found["R1.5"][1] and not found["R1.6"][1]
    assert found["R1.4"][1] and found["R1.7"][1]


def test_daily_suite_finds_a_missing_day_and_a_wrong_total(spark, sources):
    mart = suites.MARTS["daily_sales_summary"][0](sources, marts.AS_OF)
    clean = suite("daily_sales_summary", mart, sources)
    assert clean["R3.1"][1] and clean["R3.2"][1] and clean["R3.4"][1] and clean["R3.7"][1]
    assert not clean["R3.3"][1]
    day = mart.where(F.col("total_orders") > 0).orderBy("sales_date").first().sales_date
    broken = mart.withColumn("total_customers", F.when(F.col("sales_date") == day, F.col("total_customers") + 1)
                             .otherwise(F.col("total_customers")))
    found = suite("daily_sales_summary", broken.unionByName(broken.where(F.col("sales_date") == day)), sources)
    assert not found["R3.2"][1] and not found["R3.7"][1] and not found["R3.1"][1]


def test_category_suite_finds_shares_that_do_not_add_up(spark, sources):
    mart = suites.MARTS["category_performance"][0](sources, marts.AS_OF)
    assert all(passed for _, passed in suite("category_performance", mart, sources).values())
    broken = mart.withColumn("market_share_percent", F.col("market_share_percent") + 1)
    found = suite("category_performance", broken, sources)
    assert not found["R8.2"][1] and found["R8.1"][1]


# Defects planted in every row of a mart, as SQL by column. With all rows repeated, each check of the suite has to fail.
DEFECTS = {
    "product_performance": {"total_revenue": "total_revenue + 1000", "total_units_sold": "0", "revenue_rank": "revenue_rank * 2",
                            "product_id": "-1", "performance_score": "101", "stock_turnover_rate": "-1"},
    "monthly_sales_summary": {"total_revenue": "total_revenue + 1", "growth_rate": "growth_rate + 7", "top_product_id": "-1",
                              "total_orders": "0", "total_customers": "CAST(NULL AS BIGINT)"},
    "financial_reconciliation": {"total_amount": "-1", "gateway_success_rate": "gateway_success_rate + 1",
                                 "transaction_fees": "transaction_fees + 1"},
    "inventory_status": {"stock_status": "'None'", "product_id": "-1", "current_stock": "-5", "needs_reorder": "false",
                         "total_value": "total_value + 1"},
    "customer_orders_fact": {"order_year": "order_year + 1", "net_amount": "net_amount + 1", "customer_id": "-1", "product_id": "-1",
                             "order_status": "'cancelled'"},
}


@pytest.mark.parametrize("name", DEFECTS)
def test_every_check_of_a_suite_finds_its_defect(sources, name):
    mart = suites.MARTS[name][0](sources, marts.AS_OF)
    # The tables hold stock that no movement explains and lines of unknown products, so two checks fail on sound marts too.
    assert {check for check, (_, passed) in suite(name, mart, sources).items() if not passed} <= {"R6.1", "R7.5"}
    broken = mart.withColumns({column: F.expr(defect) for column, defect in DEFECTS[name].items()})
    found = suite(name, broken.unionByName(broken), sources)
    assert [check for check, (_, passed) in found.items() if passed] == []


def test_date_bounds_of_suites_reach_the_scan(spark, sources, capsys):
    for name, column in (("daily_sales_summary", "order_date"), ("financial_reconciliation", "transaction_date")):
        mart = suites.MARTS[name][0](sources, marts.AS_OF)
        suites.run_check_suite(name, mart, sources, marts.AS_OF).explain(mode="formatted")
        assert f"LessThan({column}," in capsys.readouterr().out


def test_every_suite_reports_its_checks(spark, sources):
    report = suites.all_check_suites(sources, marts.AS_OF)
    counts = {r.suite: r.n for r in report.groupBy("suite").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"customer_summary": 7, "product_performance": 8, "daily_sales_summary": 7,
                      "monthly_sales_summary": 6, "financial_reconciliation": 6, "inventory_status": 6,
                      "customer_orders_fact": 6, "category_performance": 6}
    assert report.select("check_id").distinct().count() == 52
