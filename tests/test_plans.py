"""Plan shape: filters reach the scan, top-k is partial, Python runs only where asked."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from verilake.jobs import checks, history, loads, marts, tables, validation
from verilake.operators.loads import rows_after
from verilake.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_equality_filters_reach_the_scan(spark, folder):
    plan = plan_text(tables.scan_orders_filtered(spark, folder))
    assert "EqualTo(order_status,delivered)" in plan and "EqualTo(payment_method,paypal)" in plan
    assert "notes" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_report_window_is_a_pushed_timestamp_range(spark, folder):
    mart, _ = marts.build_mart(spark, folder, "financial_reconciliation")
    plan = plan_text(mart)
    assert "GreaterThanOrEqual(transaction_date,2024-01-01T00:00)" in plan
    assert "LessThan(transaction_date,2025-01-01T00:00)" in plan


def test_incremental_high_water_mark_is_pushed(spark, folder):
    orders = read_table(spark, folder, "shop_orders")
    plan = plan_text(rows_after(orders, "updated_at", dt.datetime(2024, 12, 15)))
    assert "GreaterThan(updated_at,2024-12-15T00:00)" in plan


def test_newest_per_rule_limits_before_the_shuffle(spark, folder):
    plan = plan_text(history.history_retention(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_combine_map_side(spark, folder):
    for df in (marts.build_mart(spark, folder, "customer_summary")[0], history.job_runs(spark, folder),
               checks.check_foreign_keys(spark, folder)):
        assert "partial_" in plan_text(df)


def test_order_lines_reach_order_grain_before_joining(spark, folder):
    plan = plan_text(marts.build_mart(spark, folder, "customer_summary")[0])
    assert "partial_sum(quantity" in plan


@pytest.mark.parametrize("job", [marts.mart_check_suites, validation.compare_tables, history.job_runs,
                                 checks.check_domains, tables.top_customers])
def test_no_python_in_the_plan(spark, folder, job):
    plan = plan_text(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_user_function_runs_as_arrow_batches(spark, folder):
    plan = plan_text(loads.map_order_batches(spark, folder))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan
