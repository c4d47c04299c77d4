"""Thresholds, ties and null rules on small tables built in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from verilake.functions.digest import checksum_agg
from verilake.operators import checks as C
from verilake.operators import history as H
from verilake.operators import loads as L
from verilake.operators import marts as M
from verilake.operators import validation as V
from verilake.plans import scenarios as S

D = Decimal
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def ids(spark, n):
    return spark.range(n).toDF("id")


def test_count_mismatch_tolerance(spark):
    assert V.count_mismatch(ids(spark, 100), ids(spark, 95)).count() == 0
    [row] = V.count_mismatch(ids(spark, 100), ids(spark, 94)).collect()
    assert (row.type, row.severity, row.expected, row.actual, row.affected_rows) == (
        "COUNT_MISMATCH", "HIGH", "100", "94", 6)
    assert row.percentage == pytest.approx(6.0)
    [empty] = V.count_mismatch(ids(spark, 0), ids(spark, 1)).collect()
    assert empty.percentage == pytest.approx(100.0)


def test_high_nulls_count_nan_and_need_more_than_half(spark):
    half = spark.createDataFrame([(float(i) if i >= 5 else None,) for i in range(10)], "x double")
    assert V.high_null_columns(half).count() == 0
    six = spark.createDataFrame([(None,), (float("nan"),)] + [(float("nan") if i < 4 else 1.0,) for i in range(8)],
                                "x double")
    [row] = V.high_null_columns(six).collect()
    assert (row.column_name, row.affected_rows, row.percentage) == ("x", 6, 60.0)
    assert V.high_null_columns(spark.createDataFrame([], "x double")).count() == 0


def test_empty_text_is_not_null(spark):
    df = spark.createDataFrame([("",), ("",), (None,)], "s string")
    assert V.high_null_columns(df).count() == 0


def test_duplicates_with_nulls_compare_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "k int, v string")
    [row] = V.duplicate_rows(df).collect()
    assert (row.affected_rows, row.percentage) == (2, 50.0)
    differing = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    assert V.duplicate_rows(differing).count() == 0


def test_sigma_outliers_boundary(spark):
    nine = spark.createDataFrame([(100.0,)] + [(0.0,)] * 9, "x double")
    assert V.sigma_outliers(nine).count() == 0
    ten = spark.createDataFrame([(100.0,)] + [(0.0,)] * 10, "x double")
    [row] = V.sigma_outliers(ten).collect()
    assert (row.column_name, row.affected_rows) == ("x", 1)
    constant = spark.createDataFrame([(5,)] * 10, "x int")
    assert V.sigma_outliers(constant).count() == 0


def test_booleans_are_not_numeric(spark):
    df = spark.createDataFrame([(True,)] + [(False,)] * 20, "b boolean")
    assert V.sigma_outliers(df).count() == 0


def test_empty_result(spark):
    assert V.empty_result(ids(spark, 0)).count() == 1
    assert V.empty_result(ids(spark, 3)).count() == 0


def test_type_mismatch_uses_declared_types(spark):
    source = spark.createDataFrame([(1, D("1.50"), "x")], "a bigint, b decimal(8,2), only_here string")
    target = spark.createDataFrame([(None, "1.50")], "a bigint, b string")
    [row] = V.type_mismatch(source, target).collect()
    assert (row.column_name, row.expected, row.actual) == ("b", "decimal(8,2)", "string")
    assert V.type_mismatch(source, target.limit(0)).count() == 0


def test_profile_median_std_and_empty(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    [row] = V.profile_table(df).collect()
    assert row.median == 2.5 and row.std == pytest.approx(1.29, abs=0.005)
    assert (row.null_count, row.distinct_count, row.row_count, row.column_count) == (1, 4, 5, 1)
    [one] = V.profile_table(spark.createDataFrame([(7.0,)], "x double")).collect()
    assert one.std == 0.0
    [empty] = V.profile_table(spark.createDataFrame([], "x int, s string")).collect()
    assert empty.column_name == "EMPTY_DATASET" and empty.row_count is None


def test_approximate_profile_is_close(spark):
    df = spark.range(20000).selectExpr("id % 5000 AS x")
    exact = {r.column_name: r for r in V.profile_table(df).collect()}
    approx = {r.column_name: r for r in V.profile_table(df, approximate=True).collect()}
    assert abs(approx["x"].distinct_count - exact["x"].distinct_count) <= 0.05 * exact["x"].distinct_count
    assert abs(approx["x"].median - exact["x"].median) <= 0.01 * 5000


def test_checksum_laws(spark):
    rows = [(1, "a", None), (2, "b", "c"), (3, "", "d")]
    schema = "k int, s string, t string"
    base = checksum_agg(spark.createDataFrame(rows, schema)).first().checksum
    shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(3)
    assert checksum_agg(shuffled).first().checksum == base
    twice = spark.createDataFrame(rows + rows[:1], schema)
    assert checksum_agg(twice).first().checksum != base
    moved = spark.createDataFrame([(1, None, "a"), (2, "b", "c"), (3, "", "d")], schema)
    assert checksum_agg(moved).first().checksum != base
    split = spark.createDataFrame([(1, "a", None), (2, "bc", ""), (3, "", "d")], schema)
    assert checksum_agg(split).first().checksum != base
    empty_vs_null = spark.createDataFrame([(1, "a", ""), (2, "b", "c"), (3, "", "d")], schema)
    assert checksum_agg(empty_vs_null).first().checksum != base


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, email string, "
                                       "status string, is_deleted boolean")


ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_date timestamp_ntz, order_status string, "
                "total_amount decimal(12,2), payment_method string, discount_amount decimal(10,2), "
                "tax_amount decimal(10,2), shipping_cost decimal(8,2)")


def _orders(spark, rows):
    full = [r + (None,) * (9 - len(r)) for r in rows]
    return spark.createDataFrame(full, ORDER_SCHEMA)


def _items(spark, rows):
    return spark.createDataFrame(rows, "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
                                       "unit_price decimal(10,2), line_total decimal(12,2), "
                                       "discount_amount decimal(10,2)")


def test_customer_segments_and_payment_ties(spark):
    customers = _customers(spark, [(i, "A", "B", None, "active", False) for i in range(1, 5)]
                           + [(5, "C", None, None, "Active", False), (6, "D", "E", None, "active", None)])
    spends = {1: "999.99", 2: "1000.00", 3: "5000.00", 4: "5000.01", 5: "10.00", 6: "10.00"}
    orders = _orders(spark, [(c * 10, c, T0, "delivered", D(v), "paypal") for c, v in spends.items()]
                     + [(11, 1, T0, "cancelled", None, "bank_transfer")])
    out = {r.customer_id: r for r in M.customer_summary(customers, orders, _items(spark, [])).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert [out[i].customer_segment for i in (1, 2, 3, 4)] == ["New", "Regular", "Regular", "VIP"]
    assert out[1].preferred_payment_method == "bank_transfer"
    assert out[1].total_orders == 2 and out[1].total_cancelled_orders == 1
    assert out[1].average_order_value == D("500.00")
    assert out[1].total_items_purchased == 0


def test_daily_summary_fills_missing_days(spark):
    orders = _orders(spark, [(1, 7, dt.datetime(2024, 1, 1, 9), "delivered", D("10.00")),
                             (2, 7, dt.datetime(2024, 1, 3, 9), "cancelled", D("5.00")),
                             (3, None, None, "delivered", D("1.00"))])
    rows = M.daily_sales_summary(orders, _items(spark, []), dt.date(2024, 1, 4)).orderBy("sales_date").collect()
    assert [r.sales_date.day for r in rows] == [1, 2, 3, 4]
    assert rows[1].total_orders == 0 and rows[1].average_order_value == D("0.00")
    assert [r.new_customers for r in rows] == [1, 0, 0, 0]


def test_monthly_growth_after_missing_month(spark):
    orders = _orders(spark, [(1, 1, dt.datetime(2024, 1, 5), "delivered", D("100.00")),
                             (2, 1, dt.datetime(2024, 3, 5), "delivered", D("150.00")),
                             (3, 2, dt.datetime(2024, 4, 5), "delivered", D("300.00"))])
    products = spark.createDataFrame([], "product_id bigint, product_name string, category string")
    rows = {r.year_month: r for r in M.monthly_sales_summary(orders, _items(spark, []), products).collect()}
    assert rows["2024-03"].growth_rate == D("0.00")
    assert rows["2024-04"].growth_rate == D("100.00")
    assert rows["2024-04"].new_customers == 1 and rows["2024-03"].new_customers == 0


PRODUCT_SCHEMA = ("product_id bigint, product_name string, category string, stock_quantity int, "
                  "reorder_level int, unit_price decimal(10,2)")


def test_inventory_status_thresholds(spark):
    products = spark.createDataFrame([(i, f"p{i}", "c", s, 10, D("2.00")) for i, s in
                                      enumerate([0, 10, 29, 30, None], start=1)], PRODUCT_SCHEMA)
    movements = spark.createDataFrame([], "product_id bigint, movement_type string, quantity int, "
                                          "movement_date timestamp_ntz")
    rows = {r.product_id: r for r in M.inventory_status(products, movements, dt.date(2024, 12, 31)).collect()}
    assert [rows[i].stock_status for i in range(1, 6)] == ["Out of Stock", "Low Stock", "Adequate", "Overstock", None]
    assert rows[5].needs_reorder is None and rows[1].total_outbound == 0


def test_days_of_stock(spark):
    products = spark.createDataFrame([(1, "p", "c", 30, 5, D("1.00"))], PRODUCT_SCHEMA)
    movements = spark.createDataFrame([(1, "outbound", -10, dt.datetime(2024, 12, 22)),
                                       (1, "outbound", -10, dt.datetime(2024, 12, 30))],
                                      "product_id bigint, movement_type string, quantity int, movement_date timestamp_ntz")
    [row] = M.inventory_status(products, movements, dt.date(2024, 12, 31)).collect()
    assert row.total_outbound == 20 and row.days_of_stock == D("15.00")


def test_ledger_balances_with_adjustments(spark):
    products = spark.createDataFrame([(1, 5), (2, 3)], "product_id bigint, stock_quantity int")
    movements = spark.createDataFrame([(1, 10), (1, -4), (1, -1), (3, 2), (None, 9)], "product_id bigint, quantity int")
    rows = {r.product_id: r for r in C.stock_ledger(products, movements).collect()}
    assert rows[1].balanced and not rows[2].balanced and rows[3].stock is None and not rows[3].balanced
    assert sorted(rows) == [1, 2, 3]


def test_pooled_throughput(spark):
    runs = spark.createDataFrame([("a", "r", "SUCCESS", 100, 1.0, T0), ("b", "r", "FAILED", 100, 9.0, T0)],
                                 "job_id string, rule_name string, status string, records_processed bigint, "
                                 "duration_seconds double, end_time timestamp_ntz")
    rows = {r.rule_name: r for r in H.etl_metrics_summary(runs).collect()}
    assert rows["r"].avg_records_per_second == 20.0 and rows[None].success_rate == 50.0


def test_throughput_floor(spark):
    runs = spark.createDataFrame([("a", 1000.0), ("b", 999.0), ("c", None)], "job_id string, records_per_second double")
    assert {r.job_id: r.passed for r in H.throughput_check(runs).collect()} == {"a": True, "b": False, "c": True}


def test_job_runs_pairing(spark):
    schema = ("event_id bigint, job_id string, event_type string, rule_name string, source_table string, "
              "target_table string, event_time timestamp_ntz, received_at timestamp_ntz, records_processed bigint, "
              "duration_seconds double, success boolean, batch_count int, error_message string")
    ev = [(1, "j1", "start", "r", "s", "t", T0, T0, None, None, None, None, None),
          (2, "j1", "complete", "r", "s", "t", T0 + dt.timedelta(seconds=10), T0, 500, 0.0, True, 1, None),
          (2, "j1", "complete", "r", "s", "t", T0 + dt.timedelta(seconds=10), T0, 500, 0.0, True, 1, None),
          (3, "j2", "start", "r", "s", "t", T0, T0, None, None, None, None, None),
          (4, "j3", "complete", "r", "s", "t", T0, T0, 5, 1.0, False, 1, "boom")]
    rows = {r.job_id: r for r in H.job_runs(spark.createDataFrame(ev, schema)).collect()}
    assert sorted(rows) == ["j1", "j2"]
    assert rows["j1"].status == "SUCCESS" and rows["j1"].records_per_second == 0.0
    assert rows["j2"].status == "RUNNING" and rows["j2"].records_per_second is None


def test_rollup_keeps_one_row_per_customer(spark):
    orders = _orders(spark, [(i, 7, T0, "delivered", D("1.00")) for i in range(1, 50)]
                     + [(99, None, T0, "delivered", D("5.00")), (100, 8, None, "pending", None)]).repartition(7)
    rows = {r.customer_id: r for r in L.order_rollup(orders).collect()}
    assert sorted(rows) == [7, 8]
    assert rows[7].order_count == 49 and rows[7].total_spent == D("49.00")
    assert rows[8].total_spent == D("0.00") and rows[8].last_order_date is None


def test_guard_report(spark):
    src = ids(spark, 3)
    [ok] = L.guard_report(src, spark.createDataFrame([(1, "a")], "a int, b string")).collect()
    assert ok.status == "OK"
    [warn] = L.guard_report(src, spark.createDataFrame([(1, None), (2, None)], "a int, b string")).collect()
    assert warn.status == "WARNING" and warn.null_columns == ["b"]
    [err] = L.guard_report(src, spark.createDataFrame([], "a int")).collect()
    assert err.status == "ERROR" and err.rows_in == 3 and err.null_columns == []


def test_text_limits_count_characters(spark):
    # Made-up names for the test; the second one has multi-byte characters.
    df = spark.createDataFrame([(1, "ab", "x"), (2, "ééé", "y"), (3, None, "zz")], "id int, a string, b string")
    out = {r.id: r.too_long for r in L.flag_text_limits(df, {"a": 2, "b": 1}).collect()}
    assert out == {1: [], 2: ["a"], 3: ["b"]}


def test_conform_rejects_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(1, "12.345"), (2, "1e9"), (3, None)], "k int, v string")
    schema = spark.createDataFrame([], "k bigint, v decimal(6,2), extra string").schema
    rows = {r.k: r for r in L.conform_to_schema(df, schema, {"extra": "x"}).collect()}
    assert rows[1].v == D("12.35") and rows[1].rejected_columns == []
    assert rows[2].rejected_columns == ["v"]
    assert rows[3].rejected_columns == [] and rows[3].extra == "x"


def test_assertion_rules(spark):
    # Made-up scenarios for the test.
    scen = spark.createDataFrame(
        [("s1", "src", "tgt", ["No NULL values", "All records loaded", "Schema match", "No duplicates",
                               "No errors", "Runtime ok"])],
        "scenario_id string, source_table string, target_table string, assertions array<string>")
    source = spark.createDataFrame([(1, "a")], "k int, v string")
    target = spark.createDataFrame([(1, None), (1, None)], "k int, v string")
    facts = S.facts_for_pairs(spark, scen, {"src": source, "tgt": target})
    verdicts = [r.verdict for r in V.check_assertions(scen, facts, S.PAIR).orderBy("position").collect()]
    assert verdicts == ["FAILED", "PASSED", "PASSED", "FAILED", "PASSED", "UNCHECKED"]


def _scenarios(spark, rows):
    return spark.createDataFrame(rows, "scenario_id string, rule_name string, scenario_name string, "
                                       "expected_output string, expected_count bigint, test_query string, "
                                       "assertions array<string>, source_table string, target_table string")


def test_scenario_verdicts(spark):
    source = spark.createDataFrame([(i, "a") for i in range(20)], "k int, v string")
    target = spark.createDataFrame([(i, "a") for i in range(20)] + [(0, "a")], "k int, v string")
    scen = _scenarios(spark, [
        ("low", "r", "repeats", "rows", None, None, ["runs"], "src", "tgt"),
        ("missing", "r", "x", "rows", 5, None, ["All records"], "src", "nope"),
        ("badsql", "r", "x", "rows", None, "SELECT * FROM no_such_table", ["No errors"], "src", "tgt")])
    out = {r.scenario_id: r for r in S.run_scenarios(spark, scen, {"src": source, "tgt": target}).collect()}
    assert out["low"].status == "FAIL" and out["low"].findings == 1 and out["low"].assertions_unchecked == 1
    assert out["low"].expected_count == 20
    assert out["missing"].status == "ERROR" and out["missing"].assertions_failed == 1
    assert out["missing"].expected_count == 5
    assert out["badsql"].status == "ERROR" and out["badsql"].findings == 0
    summary = {r.rule_name: r for r in S.validation_summary(S.run_scenarios(
        spark, scen, {"src": source, "tgt": target})).collect()}
    assert summary[None].total_tests == 3 and summary[None].errors == 2 and summary[None].pass_rate == 0.0


def test_empty_scenarios_skip_their_findings(spark):
    source = spark.createDataFrame([(1,)], "k int")
    target = spark.createDataFrame([], "k int")
    scen = _scenarios(spark, [
        ("e", "r", "Empty source", "empty result expected", 0, None, ["Job finishes cleanly"], "src", "tgt"),
        ("n", "r", "normal", "rows", 1, None, ["Job finishes cleanly"], "src", "tgt")])
    out = {r.scenario_id: r for r in S.run_scenarios(spark, scen, {"src": source, "tgt": target}).collect()}
    assert out["e"].findings == 0 and out["e"].status == "PASS"
    assert out["n"].findings == 2 and out["n"].status == "FAIL"


def test_foreign_keys_nulls_pass(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k bigint")
    parent = spark.createDataFrame([(1,), (1,)], "k bigint")
    [row] = C.check_foreign_key(child, "k", parent, "k", "fk").collect()
    assert (row.checked_rows, row.violations, row.passed) == (4, 2, False)


def test_unique_key_counts_null_parts(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 1), (2, 2)], "a int, b int")
    [row] = C.check_unique_key(df, ["a", "b"], "u").collect()
    assert row.violations == 1


def test_no_gaps(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5),), (dt.datetime(2024, 1, 1, 9),),
                                (dt.datetime(2024, 1, 4),), (None,)], "d timestamp_ntz")
    [row] = C.check_no_gaps(df, "d", "g").collect()
    assert (row.checked_rows, row.violations) == (2, 2)


def test_one_to_one(spark):
    src = spark.createDataFrame([(1,), (2,), (3,)], "k bigint")
    tgt = spark.createDataFrame([(1,), (1,), (3,), (4,)], "k bigint")
    [row] = C.one_to_one(src, tgt, "k").collect()
    assert (row.checked_rows, row.missing, row.multiple, row.extra, row.passed) == (3, 1, 1, 1, False)


def test_share_total_slack(spark):
    df = spark.createDataFrame([(D("33.33"),), (D("33.33"),), (D("33.33"),)], "s decimal(5,2)")
    [row] = C.share_total(df, "s").collect()
    assert row.share_total == D("99.99") and row.passed
    off = spark.createDataFrame([(D("50.00"),), (D("49.98"),)], "s decimal(5,2)")
    assert not C.share_total(off, "s").first().passed


def test_latest_quality_score_ties_to_larger_id(spark):
    scores = spark.createDataFrame([(1, "t", T0, 50.0), (2, "t", T0, float("nan")), (3, "u", T0, None)],
                                   "score_id bigint, table_name string, scored_at timestamp_ntz, quality_score double")
    rows = {r.table_name: r for r in H.latest_quality_score(scores, T0 + dt.timedelta(hours=1)).collect()}
    assert rows["t"].score_id == 2 and rows["t"].is_current
    assert not H.latest_quality_score(scores, T0 + dt.timedelta(days=2)).first().is_current


def test_history_retention_keeps_newest(spark):
    runs = spark.createDataFrame([(f"j{i:03d}", "big", "SUCCESS", T0 + dt.timedelta(minutes=i)) for i in range(150)]
                                 + [("x", "small", "RUNNING", None)],
                                 "job_id string, rule_name string, status string, end_time timestamp_ntz")
    tests = spark.createDataFrame([(1, "big", T0), (1, "big", T0)], "run_id bigint, rule_name string, run_time timestamp_ntz")
    out = H.history_retention(runs, tests, keep_loads=100, keep_tests=50).collect()
    loads = [r for r in out if r.kind == "load"]
    assert len(loads) == 100 and min(r.position for r in loads) == 1
    assert {r.record_id for r in loads if r.position == 1} == {"j149"}
    assert [r.record_id for r in out if r.kind == "test"] == ["1"]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_brute_force(spark, seed):
    import numpy as np
    rng = np.random.default_rng(seed)
    n = 30_000 + seed
    values = rng.normal(100, 30, n).round(2)
    values[: n // 3] = 42.0
    rng.shuffle(values)
    ints = rng.integers(-5, 5, n)
    rows = [(float(v), int(k)) for v, k in zip(values, ints)] + [(float("nan"), None), (None, None)]
    df = spark.createDataFrame(rows, "x double, k int").repartition(5)
    got = {r.pos: r.median for r in V.exact_medians(V.value_counts(df), [0, 1]).collect()}
    assert got[0] == pytest.approx(float(np.median(values)))
    assert got[1] == pytest.approx(float(np.median(ints)))


@pytest.mark.parametrize("values, median", [
    ([5, 1, 9, 3, 7, 7], 6.0), ([4], 4.0), ([2, 2, 2], 2.0), ([-1.7e308, 1.7e308, 0.5], 0.5),
    ([float("-inf"), 1, 2, float("inf")], 1.5), ([1, float("inf"), float("inf")], float("inf")),
    ([2.0 ** n for n in range(-40, 41)], 1.0)])
def test_exact_median_of_few_or_spread_values(spark, values, median):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    assert [row.median for row in V.exact_medians(V.value_counts(df), [0]).collect()] == [median]


def test_values_too_wide_for_the_target_are_rejected_not_fatal(spark):
    orders = _orders(spark, [(1, 1, dt.datetime(2024, 1, 5), "delivered", D("0.01")),
                             (2, 1, dt.datetime(2024, 2, 5), "delivered", D("100000.00"))])
    products = spark.createDataFrame([], "product_id bigint, product_name string, category string")
    mart = M.monthly_sales_summary(orders, _items(spark, []), products)
    schema = spark.createDataFrame([], M.TARGET_SCHEMAS["monthly_sales_summary"]).schema
    accepted, rejected = L.split_rejects(L.conform_to_schema(mart, schema), "rejected_columns")
    assert [r.year_month for r in accepted.collect()] == ["2024-01"]
    assert [(r.year_month, r.rejected_columns) for r in rejected.collect()] == [("2024-02", ["growth_rate"])]
    assert accepted.schema.simpleString() == schema.simpleString()


def test_scenario_queries_count_rows_and_isolate_run_time_failures(spark):
    source = spark.createDataFrame([(i, "a") for i in range(5)], "k int, v string")
    scen = _scenarios(spark, [
        ("ok", "r", "x", "rows", None, "SELECT * FROM src WHERE k > 2", ["No errors"], "src", "src"),
        ("none", "r", "x", "rows", None, "SELECT * FROM src WHERE k > 99", ["No errors"], "src", "src"),
        ("boom", "r", "x", "rows", None, "SELECT raise_error('made up failure') FROM src", ["No errors"], "src", "src"),
        ("bad", "r", "x", "rows", None, "SELECT nope FROM src", ["No errors"], "src", "src")])
    out = {r.scenario_id: (r.violation_count, r.status) for r in S.validation_query(spark, scen, {"src": source}).collect()}
    assert out == {"ok": (2, "FAIL"), "none": (0, "PASS"), "boom": (None, "ERROR"), "bad": (None, "ERROR")}


def test_bound_parameters_cannot_change_the_query(spark):
    from verilake.sources.tables import sql_query
    df = spark.createDataFrame([(1, "cancelled"), (2, "x' OR '1'='1")], "id int, status string")
    sql = "SELECT id FROM params_demo WHERE status = :status"
    # Made-up injection text for the test: it must match only the row holding exactly that text.
    hit = sql_query(spark, sql, {"status": "x' OR '1'='1"}, views={"params_demo": df}).collect()
    assert [r.id for r in hit] == [2]
    assert sql_query(spark, sql, {"status": "nothing"}, views={"params_demo": df}).count() == 0


def test_execution_evidence_samples_in_order_with_nulls(spark):
    import json
    source = spark.createDataFrame([(3, "c"), (1, None), (2, "b"), (2, "a")], "order_id int, v string")
    empty = spark.createDataFrame([], "order_id int, v string")
    rows = {r.side: r for r in V.execution_evidence({"source": ("s", source), "target": ("t", empty)},
                                                    order_key="order_id", n=3).collect()}
    src = rows["source"]
    assert src.row_count == 4 and src.checksum != "N/A"
    assert [json.loads(x) for x in src.sample_rows] == [{"order_id": 1, "v": None}, {"order_id": 2, "v": "a"},
                                                       {"order_id": 2, "v": "b"}]
    assert rows["target"].row_count == 0 and rows["target"].checksum == "N/A" and rows["target"].sample_rows == []
    shuffled = spark.createDataFrame(list(reversed(source.collect())), source.schema).repartition(3)
    again = V.execution_evidence({"source": ("s", shuffled)}, order_key="order_id", n=3).first()
    assert again.checksum == src.checksum and again.sample_rows == src.sample_rows
