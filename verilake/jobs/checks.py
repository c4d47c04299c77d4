"""Reconciliation check jobs over the shop tables and the warehouse copy of orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.functions.columns import ntz

from verilake.jobs.common import load
from verilake.operators import checks as C

# The warehouse copy holds orders last updated before this time.
LOAD_SCOPE_END = dt.datetime(2024, 12, 15)

ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "bank_transfer", "gift_card")
TXN_STATUSES = ("success", "failed", "pending", "reversed")


def in_load_scope(orders: DataFrame) -> DataFrame:
    """Orders the warehouse copy is meant to hold: last updated before the load's cut-off."""
    return orders.where(F.col("updated_at") < ntz(LOAD_SCOPE_END))


def check_sum_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals per order month: in-scope shop_orders amounts against orders_loaded, repeats included."""
    t = load(spark, folder, ["shop_orders", "orders_loaded"])
    month = F.date_format("order_date", "yyyy-MM")
    return C.check_sum_by(in_load_scope(t["shop_orders"]), t["orders_loaded"], month, "total_amount", "month")


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required shop_orders columns (customer, date, amount, status) are filled."""
    orders = load(spark, folder, ["shop_orders"])["shop_orders"]
    return C.check_not_null(orders, ["customer_id", "order_date", "total_amount", "order_status"])


def check_line_total_formula(spark: SparkSession, folder: str) -> DataFrame:
    """order_items.line_total equals unit_price * quantity, null-safely, with no tolerance."""
    items = load(spark, folder, ["order_items"])["order_items"]
    return C.check_formula(items, "line_total_formula", "line_total", F.col("unit_price") * F.col("quantity"))


# Child key, parent table and parent key of each relation.
FOREIGN_KEYS = {
    "orders.customer": ("shop_orders", "customer_id", "customers", "customer_id"),
    "items.order": ("order_items", "order_id", "shop_orders", "order_id"),
    "items.product": ("order_items", "product_id", "products", "product_id"),
    "payments.order": ("payment_txns", "order_id", "shop_orders", "order_id"),
    "movements.product": ("inventory_movements", "product_id", "products", "product_id"),
}


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, payments and stock movements point at existing parents; null keys pass."""
    t = load(spark, folder, ["shop_orders", "customers", "order_items", "products", "payment_txns",
                             "inventory_movements"])
    return C.union_checks([C.check_foreign_key(t[child], ck, t[parent], pk, check_id)
                           for check_id, (child, ck, parent, pk) in FOREIGN_KEYS.items()])


UNIQUE_KEYS = {
    "orders_loaded:order_id": ("orders_loaded", ["order_id"]),
    "orders_loaded:order_id,updated_at": ("orders_loaded", ["order_id", "updated_at"]),
    "shop_orders:order_id": ("shop_orders", ["order_id"]),
}


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Simple and composite keys of the order tables are unique (null key parts count as values)."""
    t = load(spark, folder, ["orders_loaded", "shop_orders"])
    return C.union_checks([C.check_unique_key(t[table], keys, check_id)
                           for check_id, (table, keys) in UNIQUE_KEYS.items()])


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses, payment methods and transaction statuses lie in their exact sets; amounts and quantities in range."""
    t = load(spark, folder, ["shop_orders", "order_items", "payment_txns"])
    return C.union_checks([
        C.check_domain(t["shop_orders"], {
            "order_status_set": F.col("order_status").isin(*ORDER_STATUSES),
            "payment_method_set": F.col("payment_method").isin(*PAYMENT_METHODS),
            "total_amount_nonnegative": F.col("total_amount") >= 0}),
        C.check_domain(t["order_items"], {"quantity_positive": F.col("quantity") >= 1}),
        C.check_domain(t["payment_txns"], {"txn_status_set": F.col("status").isin(*TXN_STATUSES)}),
    ])


def check_order_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Order dates form an unbroken run of calendar days."""
    return C.check_no_gaps(load(spark, folder, ["shop_orders"])["shop_orders"], "order_date", "order_day_gaps")


def check_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: the signed sum of all stock movements against the recorded stock."""
    t = load(spark, folder, ["products", "inventory_movements"])
    return C.stock_ledger(t["products"], t["inventory_movements"])


def check_one_to_one_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each in-scope order has exactly one row in the warehouse copy, and nothing else was added."""
    t = load(spark, folder, ["shop_orders", "orders_loaded"])
    return C.one_to_one(in_load_scope(t["shop_orders"]), t["orders_loaded"], "order_id")


def _check_row(check_id: str, violations: str, checked: str, table: str) -> str:
    return (f"SELECT '{check_id}' AS check_id, CAST({checked} AS BIGINT) AS checked_rows, "
            f"CAST({violations} AS BIGINT) AS violations, {violations} = 0 AS passed FROM {table}")


CHECK_SUM_BY_MONTH_SQL = """
WITH s AS (SELECT strftime(order_date, '%Y-%m') AS month, coalesce(sum(total_amount), 0) AS total FROM shop_orders
           WHERE updated_at < TIMESTAMP '2024-12-15 00:00:00' GROUP BY 1),
t AS (SELECT strftime(order_date, '%Y-%m') AS month, coalesce(sum(total_amount), 0) AS total FROM orders_loaded GROUP BY 1)
SELECT coalesce(s.month, t.month) AS month, CAST(coalesce(s.total, 0) AS DECIMAL(22,2)) AS source_total,
       CAST(coalesce(t.total, 0) AS DECIMAL(22,2)) AS target_total,
       CAST(coalesce(t.total, 0) - coalesce(s.total, 0) AS DECIMAL(23,2)) AS difference,
       coalesce(t.total, 0) - coalesce(s.total, 0) = 0 AS passed
FROM s FULL OUTER JOIN t ON s.month IS NOT DISTINCT FROM t.month
"""

CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    _check_row(f"not_null:{c}", f"count(*) FILTER (WHERE {c} IS NULL)", "count(*)", "shop_orders")
    for c in ("customer_id", "order_date", "total_amount", "order_status"))

CHECK_LINE_TOTAL_FORMULA_SQL = _check_row(
    "line_total_formula", "count(*) FILTER (WHERE line_total IS DISTINCT FROM unit_price * quantity)",
    "count(*)", "order_items")

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _check_row(cid, f"count(*) FILTER (WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {parent}))",
               "count(*)", child)
    for cid, (child, ck, parent, pk) in FOREIGN_KEYS.items())

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{cid}' AS check_id, (SELECT count(*) FROM {table})::BIGINT AS checked_rows, count(*)::BIGINT AS violations, "
    f"count(*) = 0 AS passed FROM (SELECT {', '.join(keys)} FROM {table} GROUP BY ALL HAVING count(*) > 1)"
    for cid, (table, keys) in UNIQUE_KEYS.items())


def _in_list(values: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


CHECK_DOMAINS_SQL = "\nUNION ALL\n".join([
    _check_row("order_status_set", f"count(*) FILTER (WHERE order_status NOT IN {_in_list(ORDER_STATUSES)})",
               "count(*)", "shop_orders"),
    _check_row("payment_method_set", f"count(*) FILTER (WHERE payment_method NOT IN {_in_list(PAYMENT_METHODS)})",
               "count(*)", "shop_orders"),
    _check_row("total_amount_nonnegative", "count(*) FILTER (WHERE total_amount < 0)", "count(*)", "shop_orders"),
    _check_row("quantity_positive", "count(*) FILTER (WHERE quantity < 1)", "count(*)", "order_items"),
    _check_row("txn_status_set", f"count(*) FILTER (WHERE status NOT IN {_in_list(TXN_STATUSES)})",
               "count(*)", "payment_txns"),
])

CHECK_ORDER_DAY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT CAST(order_date AS DATE) AS day FROM shop_orders WHERE order_date IS NOT NULL),
a AS (SELECT count(*) AS n, coalesce(max(day) - min(day) + 1 - count(*), 0) AS missing FROM d)
SELECT 'order_day_gaps' AS check_id, n::BIGINT AS checked_rows, missing::BIGINT AS violations, missing = 0 AS passed FROM a
"""

CHECK_STOCK_LEDGER_SQL = """
WITH b AS (SELECT product_id, sum(quantity) AS bal FROM inventory_movements WHERE product_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(p.product_id, b.product_id) AS product_id, coalesce(b.bal, 0) AS movement_balance,
             p.stock_quantity AS stock
      FROM products p FULL OUTER JOIN b ON p.product_id = b.product_id)
SELECT product_id, movement_balance::BIGINT AS movement_balance, stock::INTEGER AS stock,
       coalesce(stock = movement_balance, false) AS balanced FROM j
"""

CHECK_ONE_TO_ONE_LOAD_SQL = """
WITH s AS (SELECT order_id FROM shop_orders WHERE updated_at < TIMESTAMP '2024-12-15 00:00:00'),
t AS (SELECT order_id, count(*) AS n FROM orders_loaded GROUP BY 1),
ids AS (SELECT DISTINCT order_id FROM s)
SELECT *, (missing = 0 AND multiple = 0 AND extra = 0) AS passed FROM (
  SELECT (SELECT count(*) FROM s)::BIGINT AS checked_rows,
         (SELECT count(*) FROM ids WHERE order_id NOT IN (SELECT order_id FROM t))::BIGINT AS missing,
         (SELECT count(*) FROM ids JOIN t USING (order_id) WHERE t.n > 1)::BIGINT AS multiple,
         (SELECT count(*) FROM t WHERE order_id NOT IN (SELECT order_id FROM ids))::BIGINT AS extra)
"""


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's collected payments against what it should have collected."""
    t = load(spark, folder, ["shop_orders", "payment_txns"])
    return C.payment_reconciliation(t["shop_orders"], t["payment_txns"])


def late_recorded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of order date: orders recorded more than a day after they were placed,
    the rows a time-based incremental load can miss."""
    orders = load(spark, folder, ["shop_orders"])["shop_orders"]
    return C.late_arrivals(orders, "order_date", "created_at", F.date_format("order_date", "yyyy-MM"), "month")


ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, count(*) AS n,
                  coalesce(sum(amount) FILTER (WHERE status = 'success' AND transaction_type = 'payment'), 0) AS paid,
                  coalesce(sum(amount) FILTER (WHERE status = 'success' AND transaction_type = 'refund'), 0) AS refunded,
                  coalesce(sum(amount) FILTER (WHERE status = 'success' AND transaction_type = 'adjustment'), 0) AS adjusted
           FROM payment_txns WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT o.order_id, o.order_status, o.total_amount, coalesce(l.n, 0) AS n, coalesce(l.paid, 0) AS paid,
             coalesce(l.refunded, 0) AS refunded, coalesce(l.adjusted, 0) AS adjusted,
             coalesce(l.paid, 0) - coalesce(l.refunded, 0) + coalesce(l.adjusted, 0) AS collected,
             CASE WHEN o.order_status = 'cancelled' THEN 0 ELSE coalesce(o.total_amount, 0) END AS expected
      FROM shop_orders o LEFT JOIN l USING (order_id))
SELECT order_id, order_status, total_amount, n::BIGINT AS ledger_rows, CAST(paid AS DECIMAL(22,2)) AS paid_amount,
       CAST(refunded AS DECIMAL(22,2)) AS refunded_amount, CAST(adjusted AS DECIMAL(22,2)) AS adjusted_amount,
       CAST(collected AS DECIMAL(23,2)) AS net_collected, CAST(expected AS DECIMAL(22,2)) AS expected_collection,
       CAST(collected - expected AS DECIMAL(24,2)) AS difference, collected = expected AS reconciled
FROM j
"""

LATE_RECORDED_ORDERS_SQL = """
WITH d AS (SELECT strftime(order_date, '%Y-%m') AS month,
                  (epoch_us(created_at) - epoch_us(order_date)) / 3600000000.0 AS h FROM shop_orders)
SELECT month, count(*)::BIGINT AS rows, count(*) FILTER (WHERE h > 24)::BIGINT AS late_rows,
       CAST(CAST(((2 * CAST(count(*) FILTER (WHERE h > 24) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)))
            AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS late_share_percent,
       round(max(h), 2) AS max_delay_hours
FROM d GROUP BY month
"""
