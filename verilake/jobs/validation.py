"""Validation jobs: shop_orders (source) against orders_loaded (its warehouse copy)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.functions.columns import ntz

from verilake.jobs.common import load, spark_type_sql
from verilake.jobs.loads import order_rollup_load
from verilake.operators import checks as C
from verilake.operators import loads, validation as V
from verilake.plans import scenarios as S
from verilake.sources.tables import read_table

PAIR_TABLES = ("shop_orders", "orders_loaded")
SCENARIO_TABLES = ("test_scenarios", "shop_orders", "orders_loaded", "customers")


def _pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = load(spark, folder, PAIR_TABLES)
    return t["shop_orders"], t["orders_loaded"]


def count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of shop_orders and orders_loaded differ by more than 5%."""
    source, target = _pair(spark, folder)
    return V.count_mismatch(source, target, tolerance=0.05)


def high_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """shop_orders columns more than half null."""
    return V.high_null_columns(read_table(spark, folder, "shop_orders"), threshold=50)


def type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of both order tables whose declared types differ."""
    source, target = _pair(spark, folder)
    return V.type_mismatch(source, target)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row copies in orders_loaded beyond the first."""
    return V.duplicate_rows(read_table(spark, folder, "orders_loaded"))


def sigma_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric orders_loaded columns with values beyond three standard deviations."""
    return V.sigma_outliers(read_table(spark, folder, "orders_loaded"), k=3)


# Rows loaded after this time form the (empty) target of the emptiness check.
EMPTY_CHECK_AFTER = dt.datetime(2025, 1, 1)


def empty_result(spark: SparkSession, folder: str) -> DataFrame:
    """Flags the (empty) set of warehouse rows loaded after the check time."""
    loaded = read_table(spark, folder, "orders_loaded")
    return V.empty_result(loaded.where(F.col("loaded_at") > ntz(EMPTY_CHECK_AFTER)))


def compare_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All findings for shop_orders against orders_loaded in one report."""
    source, target = _pair(spark, folder)
    return V.compare_tables(source, target)


def validate_order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The customer roll-up against its orders: counted by customer, so fewer rows than orders are no finding."""
    orders = read_table(spark, folder, "shop_orders")
    return V.compare_tables(orders, order_rollup_load(spark, folder), grain=["customer_id"])


def check_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every free-text assertion of every stored scenario."""
    t = load(spark, folder, SCENARIO_TABLES)
    return S.assertion_verdicts(spark, t["test_scenarios"], t)


def validate_loaded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict per stored scenario over shop_orders and its warehouse copy."""
    t = load(spark, folder, SCENARIO_TABLES)
    return S.run_scenarios(spark, t["test_scenarios"], t)


def scenario_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored scenario's verdict over shop_orders and its warehouse copy, with the findings, assertions, profile and rows it rests on."""
    t = load(spark, folder, SCENARIO_TABLES)
    return S.scenario_reports(spark, t["test_scenarios"], t)


def validation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each scenario's own SQL, with the rows it returns counted as violations."""
    t = load(spark, folder, SCENARIO_TABLES)
    return S.validation_query(spark, t["test_scenarios"], t)


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario verdicts summarised per rule and overall."""
    return S.validation_summary(validate_loaded_orders(spark, folder))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """An exact profile of every shop_orders column."""
    return V.profile_table(read_table(spark, folder, "shop_orders"))


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The exact profiles of shop_orders and its warehouse copy, side by side per shared column."""
    source, target = _pair(spark, folder)
    return V.profile_drift(source, target)


def approx_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """A bounded-memory profile of every order_items column (sketched distinct counts and medians)."""
    return V.profile_table(read_table(spark, folder, "order_items"), approximate=True)


def execution_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, checksum and an ordered sample of each side of the order comparison."""
    source, target = _pair(spark, folder)
    return V.execution_evidence({"source": ("shop_orders", source), "target": ("orders_loaded", target)},
                                order_key="order_id", n=10)


def transform_guard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The guard's verdict on orders_loaded as the result of loading shop_orders."""
    source, target = _pair(spark, folder)
    return loads.guard_report(source, target)


# Columns compared between an order and its warehouse copy, in report order.
DIFF_COLUMNS = ("customer_id", "order_date", "order_status", "total_amount", "discount_amount",
                "tax_amount", "shipping_cost", "payment_method")


def order_load_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Orders missing from, extra in, or changed in the warehouse copy, with the changed columns."""
    source, target = _pair(spark, folder)
    reduced = C.latest_versions(target.dropDuplicates(), "order_id", "updated_at", loads.greatest_first(loads.LOADED_ORDER_TIES))
    return C.keyed_diff(source, reduced, "order_id", DIFF_COLUMNS, {"shipping_cost": "decimal(38,18)"})


# shop_orders' columns and their Spark types, in schema order.
SHOP_ORDER_COLUMNS = (
    ("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "timestamp_ntz"),
    ("order_status", "string"), ("total_amount", "decimal(12,2)"), ("discount_amount", "decimal(10,2)"),
    ("tax_amount", "decimal(10,2)"), ("shipping_cost", "decimal(8,2)"), ("payment_method", "string"),
    ("shipping_address", "string"), ("billing_address", "string"), ("notes", "string"),
    ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"))
# orders_loaded's columns, in schema order, and which of them are numeric.
LOADED_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status", "total_amount",
                        "discount_amount", "tax_amount", "shipping_cost", "payment_method", "updated_at",
                        "loaded_at", "load_batch_id")
LOADED_NUMERIC_COLUMNS = ("order_id", "customer_id", "total_amount", "discount_amount", "tax_amount",
                          "load_batch_id")

FINDING_SELECT = ("type, severity, column_name, expected, actual, CAST(affected_rows AS BIGINT) AS affected_rows, "
                  "CAST(percentage AS DOUBLE) AS percentage, CAST(mean AS DOUBLE) AS mean, CAST(std AS DOUBLE) AS std")

COUNT_MISMATCH_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM shop_orders) AS s, (SELECT count(*) FROM orders_loaded) AS t)
SELECT {FINDING_SELECT} FROM (
  SELECT 'COUNT_MISMATCH' AS type, 'HIGH' AS severity, NULL::VARCHAR AS column_name, CAST(s AS VARCHAR) AS expected,
         CAST(t AS VARCHAR) AS actual, abs(s - t) AS affected_rows, abs(s - t) / greatest(s, 1) * 100.0 AS percentage,
         NULL AS mean, NULL AS std
  FROM c WHERE abs(s - t) > 0.05 * s)
"""

HIGH_NULL_COLUMNS_SQL = f"""
SELECT {FINDING_SELECT} FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT {i} AS pos, 'HIGH_NULL_PERCENTAGE' AS type, 'MEDIUM' AS severity, '{c}' AS column_name, "
    f"NULL::VARCHAR AS expected, NULL::VARCHAR AS actual, count(*) FILTER (WHERE \"{c}\" IS NULL) AS affected_rows, "
    f"round(count(*) FILTER (WHERE \"{c}\" IS NULL) * 100.0 / count(*), 2) AS percentage, NULL AS mean, NULL AS std, "
    f"count(*) AS n FROM shop_orders"
    for i, (c, _) in enumerate(SHOP_ORDER_COLUMNS)) + """
) WHERE n > 0 AND affected_rows * 100.0 / n > 50 ORDER BY pos
"""

DUPLICATE_ROWS_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM orders_loaded) AS n,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_loaded)) AS d)
SELECT {FINDING_SELECT} FROM (
  SELECT 'DUPLICATES_FOUND' AS type, 'LOW' AS severity, NULL::VARCHAR AS column_name, NULL::VARCHAR AS expected,
         NULL::VARCHAR AS actual, n - d AS affected_rows, round((n - d) * 100.0 / n, 2) AS percentage,
         NULL AS mean, NULL AS std
  FROM c WHERE n > 0 AND n - d > 0)
"""

SIGMA_OUTLIERS_SQL = f"""
WITH stats AS (SELECT count(*) AS n, """ + ", ".join(
    f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}" for c in LOADED_NUMERIC_COLUMNS
) + """ FROM orders_loaded),
flags AS (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE abs(CAST(o.{c} AS DOUBLE) - m_{c}) > 3 * s_{c}) AS o_{c}" for c in LOADED_NUMERIC_COLUMNS
) + f""" FROM orders_loaded o, stats)
SELECT {FINDING_SELECT} FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT {i} AS pos, 'OUTLIERS_DETECTED' AS type, 'LOW' AS severity, '{c}' AS column_name, NULL::VARCHAR AS expected, "
    f"NULL::VARCHAR AS actual, o_{c} AS affected_rows, round(o_{c} * 100.0 / n, 2) AS percentage, round(m_{c}, 2) AS mean, "
    f"round(s_{c}, 2) AS std FROM stats, flags WHERE s_{c} > 0 AND o_{c} > 0"
    for i, c in enumerate(LOADED_NUMERIC_COLUMNS)) + """
) ORDER BY pos
"""

EMPTY_RESULT_SQL = f"""
SELECT {FINDING_SELECT} FROM (
  SELECT 'EMPTY_RESULT' AS type, 'HIGH' AS severity, NULL::VARCHAR AS column_name, NULL::VARCHAR AS expected,
         NULL::VARCHAR AS actual, 0 AS affected_rows, NULL AS percentage, NULL AS mean, NULL AS std
  WHERE NOT EXISTS (SELECT 1 FROM orders_loaded WHERE loaded_at > TIMESTAMP '2025-01-01 00:00:00'))
"""

# orders_loaded's columns and their Spark types, in schema order.
LOADED_ORDER_TYPES = (
    ("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "timestamp_ntz"), ("order_status", "string"),
    ("total_amount", "decimal(12,2)"), ("discount_amount", "decimal(10,2)"), ("tax_amount", "decimal(10,2)"),
    ("shipping_cost", "string"), ("payment_method", "string"), ("updated_at", "timestamp_ntz"),
    ("loaded_at", "timestamp_ntz"), ("load_batch_id", "bigint"))


def profile_sql(table: str, columns: tuple[tuple[str, str], ...]) -> str:
    """DuckDB reference SQL for the exact profile of ``table`` with the given columns."""
    def numeric(t: str) -> bool:
        return t in ("bigint", "int", "double") or t.startswith("decimal")
    parts = "\nUNION ALL\n".join(
        f"  SELECT {i} AS pos, '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
        f"count(DISTINCT \"{c}\") AS distinct_count, "
        + (f"min(CAST(\"{c}\" AS DOUBLE)) AS \"min\", max(CAST(\"{c}\" AS DOUBLE)) AS \"max\", "
           f"avg(CAST(\"{c}\" AS DOUBLE)) AS mean, quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.5) AS median, "
           f"CASE WHEN count(\"{c}\") = 1 THEN 0.0 ELSE stddev_samp(CAST(\"{c}\" AS DOUBLE)) END AS std"
           if numeric(t) else
           "NULL::DOUBLE AS \"min\", NULL::DOUBLE AS \"max\", NULL::DOUBLE AS mean, NULL::DOUBLE AS median, "
           "NULL::DOUBLE AS std")
        + f" FROM {table}" for i, (c, t) in enumerate(columns))
    return f"""
WITH n AS (SELECT count(*) AS rows FROM {table})
SELECT column_name, data_type, rows AS row_count, {len(columns)} AS column_count, null_count,
       round(null_count * 100.0 / rows, 2) AS null_percentage, distinct_count, "min", "max", mean, median, std
FROM n, (
{parts}
) p WHERE rows > 0 ORDER BY pos
"""


PROFILE_TABLE_SQL = profile_sql("shop_orders", SHOP_ORDER_COLUMNS)

PROFILE_DRIFT_SQL = f"""
WITH s AS ({profile_sql("shop_orders", SHOP_ORDER_COLUMNS)}),
t AS ({profile_sql("orders_loaded", LOADED_ORDER_TYPES)})
SELECT s.column_name, s.data_type AS source_data_type, t.data_type AS target_data_type,
       s.null_percentage AS source_null_percentage, t.null_percentage AS target_null_percentage,
       round(t.null_percentage - s.null_percentage, 2) AS null_percentage_change,
       s.distinct_count AS source_distinct_count, t.distinct_count AS target_distinct_count,
       t.distinct_count - s.distinct_count AS distinct_count_change,
       s.mean AS source_mean, t.mean AS target_mean,
       round(CASE WHEN s.mean <> 0 THEN (t.mean - s.mean) / abs(s.mean) * 100 END, 2) AS mean_change_percent,
       s.median AS source_median, t.median AS target_median
FROM s JOIN t USING (column_name)
"""

_ASSERTION_CASE = """
CASE WHEN lower(assertion) LIKE '%no null%' OR lower(assertion) LIKE '%not null%'
          THEN CASE WHEN f.no_nulls THEN 'PASSED' ELSE 'FAILED' END
     WHEN lower(assertion) LIKE '%all records%' THEN CASE WHEN f.has_rows THEN 'PASSED' ELSE 'FAILED' END
     WHEN lower(assertion) LIKE '%data types match%' OR lower(assertion) LIKE '%schema match%'
          THEN CASE WHEN f.types_match THEN 'PASSED' ELSE 'FAILED' END
     WHEN lower(assertion) LIKE '%no duplicates%' THEN CASE WHEN f.no_duplicates THEN 'PASSED' ELSE 'FAILED' END
     WHEN lower(assertion) LIKE '%no errors%' THEN 'PASSED'
     ELSE 'UNCHECKED' END"""

PAIR_FACTS_SQL = """
SELECT (SELECT count(*) FROM orders_loaded) > 0 AS has_rows,
       (SELECT count(*) FROM orders_loaded WHERE """ + " OR ".join(f"{c} IS NULL" for c in LOADED_ORDER_COLUMNS) + """) = 0
         AS no_nulls,
       (SELECT count(*) FROM information_schema.columns a JOIN information_schema.columns b
          ON a.column_name = b.column_name
        WHERE a.table_name = 'shop_orders' AND b.table_name = 'orders_loaded' AND a.data_type <> b.data_type) = 0
         AS types_match,
       (SELECT count(*) FROM orders_loaded) = (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_loaded))
         AS no_duplicates
"""

CHECK_ASSERTIONS_SQL = f"""
WITH f AS ({PAIR_FACTS_SQL}),
a AS (SELECT scenario_id, unnest(assertions) AS assertion, unnest(generate_series(1, len(assertions))) AS position
      FROM test_scenarios)
SELECT scenario_id, CAST(position AS INTEGER) AS position, assertion, {_ASSERTION_CASE} AS verdict FROM a, f
"""

ORDER_LOAD_DIFF_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (
                            PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST,
                            load_batch_id DESC NULLS LAST, """ + ", ".join(f"{c} DESC NULLS LAST" for c in DIFF_COLUMNS) + """) AS rn
                          FROM (SELECT DISTINCT * FROM orders_loaded)) WHERE rn = 1),
j AS (SELECT s.order_id AS sid, t.order_id AS tid, coalesce(s.order_id, t.order_id) AS order_id,
             list_filter([""" + ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM " + ("TRY_CAST(t.shipping_cost AS DECIMAL(38,18))" if c == "shipping_cost" else f"t.{c}")
    + f" THEN '{c}' END" for c in DIFF_COLUMNS) + """], lambda x: x IS NOT NULL) AS changed
      FROM shop_orders s FULL OUTER JOIN t ON s.order_id = t.order_id)
SELECT order_id, CASE WHEN tid IS NULL THEN 'missing' WHEN sid IS NULL THEN 'extra' ELSE 'changed' END AS diff_type,
       CASE WHEN sid IS NULL OR tid IS NULL THEN []::VARCHAR[] ELSE changed END AS changed_columns
FROM j WHERE tid IS NULL OR sid IS NULL OR len(changed) > 0
"""

TRANSFORM_GUARD_REPORT_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM shop_orders) AS rows_in, count(*) AS rows_out, """ + ", ".join(
    f"count({c}) AS v_{c}" for c in LOADED_ORDER_COLUMNS) + """ FROM orders_loaded),
l AS (SELECT rows_in, rows_out, list_filter([""" + ", ".join(
    f"CASE WHEN rows_out > 0 AND v_{c} = 0 THEN '{c}' END" for c in LOADED_ORDER_COLUMNS) + """], lambda x: x IS NOT NULL)
        AS null_columns FROM c)
SELECT rows_in::BIGINT AS rows_in, rows_out::BIGINT AS rows_out, null_columns,
       CASE WHEN rows_out = 0 THEN 'ERROR' WHEN len(null_columns) > 0 THEN 'WARNING' ELSE 'OK' END AS status
FROM l
"""


TYPE_MISMATCH_SQL = f"""
WITH s AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns WHERE table_name = 'shop_orders'),
t AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'orders_loaded'),
n AS (SELECT (SELECT count(*) FROM shop_orders) AS sn, (SELECT count(*) FROM orders_loaded) AS tn)
SELECT {FINDING_SELECT} FROM (
  SELECT 'DATATYPE_MISMATCH' AS type, 'MEDIUM' AS severity, s.column_name, {spark_type_sql('s.data_type')} AS expected,
         {spark_type_sql('t.data_type')} AS actual, NULL AS affected_rows, NULL AS percentage, NULL AS mean, NULL AS std
  FROM s JOIN t USING (column_name), n WHERE s.data_type <> t.data_type AND sn > 0 AND tn > 0)
"""


def _high_null_sql(table: str, columns: tuple[str, ...]) -> str:
    return f"SELECT {FINDING_SELECT} FROM (\n" + "\nUNION ALL\n".join(
        f"  SELECT {i} AS pos, 'HIGH_NULL_PERCENTAGE' AS type, 'MEDIUM' AS severity, '{c}' AS column_name, "
        f"NULL::VARCHAR AS expected, NULL::VARCHAR AS actual, count(*) FILTER (WHERE \"{c}\" IS NULL) AS affected_rows, "
        f"round(count(*) FILTER (WHERE \"{c}\" IS NULL) * 100.0 / count(*), 2) AS percentage, NULL AS mean, "
        f"NULL AS std, count(*) AS n FROM {table}"
        for i, c in enumerate(columns)) + "\n) WHERE n > 0 AND affected_rows * 100.0 / n > 50"


COMPARE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (
        COUNT_MISMATCH_SQL, _high_null_sql("orders_loaded", LOADED_ORDER_COLUMNS), TYPE_MISMATCH_SQL,
        DUPLICATE_ROWS_SQL, SIGMA_OUTLIERS_SQL,
        EMPTY_RESULT_SQL.replace("WHERE loaded_at > TIMESTAMP '2025-01-01 00:00:00'", "")))

VALIDATE_LOADED_ORDERS_SQL = f"""
WITH f AS (SELECT count(*) AS all_f, count(*) FILTER (WHERE type = 'COUNT_MISMATCH') AS cm,
                  count(*) FILTER (WHERE type = 'EMPTY_RESULT') AS em FROM ({COMPARE_TABLES_SQL})),
v AS ({CHECK_ASSERTIONS_SQL}),
tally AS (SELECT scenario_id, count(*) FILTER (WHERE verdict = 'PASSED') AS p, count(*) FILTER (WHERE verdict = 'FAILED') AS x,
                 count(*) FILTER (WHERE verdict = 'UNCHECKED') AS u FROM v GROUP BY scenario_id),
n AS (SELECT (SELECT count(*) FROM shop_orders) AS sn, (SELECT count(*) FROM orders_loaded) AS tn),
s AS (SELECT sc.*, sc.source_table NOT IN ('shop_orders', 'orders_loaded', 'customers')
                   OR sc.target_table NOT IN ('shop_orders', 'orders_loaded', 'customers') AS broken,
             f.all_f - CASE WHEN lower(sc.expected_output) LIKE '%empty%' THEN f.cm ELSE 0 END
                     - CASE WHEN lower(sc.scenario_name) LIKE '%empty%' THEN f.em ELSE 0 END AS findings
      FROM test_scenarios sc, f)
SELECT s.scenario_id, s.rule_name,
       CASE WHEN broken THEN 'ERROR' WHEN findings > 0 OR coalesce(t.x, 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN broken THEN 0 ELSE findings END::BIGINT AS findings,
       CASE WHEN broken THEN 0 ELSE coalesce(t.p, 0) END::INTEGER AS assertions_passed,
       CASE WHEN broken THEN len(s.assertions) ELSE coalesce(t.x, 0) END::INTEGER AS assertions_failed,
       CASE WHEN broken THEN 0 ELSE coalesce(t.u, 0) END::INTEGER AS assertions_unchecked,
       CASE WHEN broken THEN 0 ELSE n.sn END::BIGINT AS source_rows, CASE WHEN broken THEN 0 ELSE n.tn END::BIGINT AS target_rows,
       coalesce(s.expected_count, CASE WHEN broken THEN 0 ELSE n.sn END)::BIGINT AS expected_count
FROM s LEFT JOIN tally t USING (scenario_id), n
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT rule_name, count(*)::BIGINT AS total_tests, count(*) FILTER (WHERE status = 'PASS')::BIGINT AS passed,
       count(*) FILTER (WHERE status = 'FAIL')::BIGINT AS failed, count(*) FILTER (WHERE status = 'ERROR')::BIGINT AS errors,
       CAST(CAST((2 * CAST(count(*) FILTER (WHERE status = 'PASS') AS HUGEINT) * 10000 + count(*)) // (2 * count(*))
            AS DECIMAL(38,0)) * 0.01 AS DOUBLE) AS pass_rate
FROM ({VALIDATE_LOADED_ORDERS_SQL}) GROUP BY ROLLUP (rule_name)
"""
