"""Each job against its reference SQL in DuckDB, over the small and the odd tables."""

from __future__ import annotations

import pytest

from frame_compare import assert_same, duck_views
from verilake.jobs import checks, derived, history, loads, marts, tables, validation
from verilake.operators.validation import profile_table as profile_operator

# (job, reference SQL) pairs: the job's result must equal the SQL's, as a multiset.
CASES = {
    "scan_orders_filtered": (tables.scan_orders_filtered, tables.SCAN_ORDERS_FILTERED_SQL),
    "count_orders": (tables.count_orders, tables.COUNT_ORDERS_SQL),
    "preview_orders": (tables.preview_orders, tables.PREVIEW_ORDERS_SQL),
    "table_census": (tables.table_census, tables.TABLE_CENSUS_SQL),
    "parameterised_order_query": (tables.parameterised_order_query, tables.PARAMETERISED_ORDER_QUERY_SQL),
    "sales_by_month": (tables.sales_by_month, tables.SALES_BY_MONTH_SQL),
    "top_customers": (tables.top_customers, tables.TOP_CUSTOMERS_SQL),
    "top_products": (tables.top_products, tables.TOP_PRODUCTS_SQL),
    "customer_summary": (marts.customer_summary_mart, marts.CUSTOMER_SUMMARY_SQL),
    "product_performance": (marts.product_performance_mart, marts.PRODUCT_PERFORMANCE_SQL),
    "daily_sales_summary": (marts.daily_sales_summary_mart, marts.DAILY_SALES_SUMMARY_SQL),
    "monthly_sales_summary": (marts.monthly_sales_summary_mart, marts.MONTHLY_SALES_SUMMARY_SQL),
    "financial_reconciliation": (marts.financial_reconciliation_mart, marts.FINANCIAL_RECONCILIATION_SQL),
    "inventory_status": (marts.inventory_status_mart, marts.INVENTORY_STATUS_SQL),
    "customer_orders_fact": (marts.customer_orders_fact_mart, marts.CUSTOMER_ORDERS_FACT_SQL),
    "category_performance": (marts.category_performance_mart, marts.CATEGORY_PERFORMANCE_SQL),
    "category_share_total": (marts.check_category_share_total, marts.CHECK_CATEGORY_SHARE_TOTAL_SQL),
    "expand_order_items": (derived.expand_order_items, derived.EXPAND_ORDER_ITEMS_SQL),
    "derive_transactions": (derived.derive_transactions, derived.DERIVE_TRANSACTIONS_SQL),
    "derive_inventory_movements": (derived.derive_inventory_movements, derived.DERIVE_INVENTORY_MOVEMENTS_SQL),
    "count_mismatch": (validation.count_mismatch, validation.COUNT_MISMATCH_SQL),
    "high_null_columns": (validation.high_null_columns, validation.HIGH_NULL_COLUMNS_SQL),
    "duplicate_rows": (validation.duplicate_rows, validation.DUPLICATE_ROWS_SQL),
    "type_mismatch": (validation.type_mismatch, validation.TYPE_MISMATCH_SQL),
    "compare_tables": (validation.compare_tables, validation.COMPARE_TABLES_SQL),
    "validate_loaded_orders": (validation.validate_loaded_orders, validation.VALIDATE_LOADED_ORDERS_SQL),
    "validation_summary": (validation.validation_summary, validation.VALIDATION_SUMMARY_SQL),
    "sigma_outliers": (validation.sigma_outliers, validation.SIGMA_OUTLIERS_SQL),
    "empty_result": (validation.empty_result, validation.EMPTY_RESULT_SQL),
    "check_assertions": (validation.check_assertions, validation.CHECK_ASSERTIONS_SQL),
    "profile_table": (validation.profile_table, validation.PROFILE_TABLE_SQL),
    "profile_drift": (validation.profile_drift, validation.PROFILE_DRIFT_SQL),
    "transform_guard_report": (validation.transform_guard_report, validation.TRANSFORM_GUARD_REPORT_SQL),
    "order_load_diff": (validation.order_load_diff, validation.ORDER_LOAD_DIFF_SQL),
    "check_sum_by_month": (checks.check_sum_by_month, checks.CHECK_SUM_BY_MONTH_SQL),
    "check_required_columns": (checks.check_required_columns, checks.CHECK_REQUIRED_COLUMNS_SQL),
    "check_line_total_formula": (checks.check_line_total_formula, checks.CHECK_LINE_TOTAL_FORMULA_SQL),
    "check_foreign_keys": (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    "check_unique_keys": (checks.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL),
    "check_domains": (checks.check_domains, checks.CHECK_DOMAINS_SQL),
    "check_order_day_gaps": (checks.check_order_day_gaps, checks.CHECK_ORDER_DAY_GAPS_SQL),
    "check_stock_ledger": (checks.check_stock_ledger, checks.CHECK_STOCK_LEDGER_SQL),
    "check_one_to_one_load": (checks.check_one_to_one_load, checks.CHECK_ONE_TO_ONE_LOAD_SQL),
    "order_payment_reconciliation": (checks.order_payment_reconciliation, checks.ORDER_PAYMENT_RECONCILIATION_SQL),
    "late_recorded_orders": (checks.late_recorded_orders, checks.LATE_RECORDED_ORDERS_SQL),
    "event_arrival_lag": (history.event_arrival_lag, history.EVENT_ARRIVAL_LAG_SQL),
    "map_customer_orders": (loads.map_customer_orders, loads.MAP_CUSTOMER_ORDERS_SQL),
    "order_history_load": (loads.order_history_load, loads.ORDER_HISTORY_LOAD_SQL),
    "copy_shop_database": (loads.copy_shop_database, loads.COPY_SHOP_DATABASE_SQL),
    "quarantine_order_load": (loads.quarantine_order_load, loads.QUARANTINE_ORDER_LOAD_SQL),
    "expire_run_records": (history.expire_run_records, history.EXPIRE_RUN_RECORDS_SQL),
    "job_runs": (history.job_runs, history.JOB_RUNS_SQL),
    "etl_metrics_summary": (history.etl_metrics_summary, history.ETL_METRICS_SUMMARY_SQL),
    "test_metrics_summary": (history.test_metrics_summary, history.TEST_METRICS_SUMMARY_SQL),
    "throughput_check": (history.throughput_check, history.THROUGHPUT_CHECK_SQL),
    "history_retention": (history.history_retention, history.HISTORY_RETENTION_SQL),
    "latest_quality_score": (history.latest_quality_score, history.LATEST_QUALITY_SCORE_SQL),
    "search_jobs": (history.search_jobs, history.SEARCH_JOBS_SQL),
    "workflow_status": (history.workflow_status, history.WORKFLOW_STATUS_SQL),
    "order_rollup_load": (loads.order_rollup_load, loads.ORDER_ROLLUP_LOAD_SQL),
    "run_rule_sql": (loads.run_rule_sql, loads.RUN_RULE_SQL_SQL),
    "conform_customers": (loads.conform_customers_to_target, loads.CONFORM_CUSTOMERS_TO_TARGET_SQL),
    "map_order_batches": (loads.map_order_batches, loads.MAP_ORDER_BATCHES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck.sql(sql).to_arrow_table())


def test_scenario_queries_count_what_duckdb_returns(spark, folder, duck):
    got = {r.scenario_id: (r.violation_count, r.status) for r in validation.validation_query(spark, folder).collect()}
    scenarios = duck.sql("SELECT scenario_id, test_query FROM test_scenarios WHERE test_query IS NOT NULL").fetchall()
    assert len(got) == len(scenarios)
    for scenario_id, query in scenarios:
        n = duck.sql(f"SELECT count(*) FROM ({query})").fetchall()[0][0]
        assert got[scenario_id] == (n, "PASS" if n == 0 else "FAIL")


def test_approximate_profile_stays_within_its_bounds(spark, data_root):
    from pyspark.sql import functions as F
    items = spark.read.parquet(f"{data_root}/sf0.01/order_items.parquet")
    exact = {r.column_name: r for r in profile_operator(items).collect()}
    approx = {r.column_name: r for r in validation.approx_profile_table(spark, f"{data_root}/sf0.01").collect()}
    assert set(approx) == set(exact)
    for name, row in approx.items():
        assert abs(row.distinct_count - exact[name].distinct_count) <= 0.05 * exact[name].distinct_count
        if row.median is not None:
            values = items.where(F.col(name).isNotNull()).select(F.col(name).cast("double").alias("x"))
            n = values.count()
            below = values.where(F.col("x") < row.median).count()
            at_most = values.where(F.col("x") <= row.median).count()
            middle = (n - 1) / 2
            assert below - 0.01 * n <= middle <= at_most + 0.01 * n
