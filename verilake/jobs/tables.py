"""Table jobs over the shop tables: scans, counts, previews, SQL, census, checksums and
the small sales reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from verilake.operators import derived
from verilake.sources import tables as T
from verilake.jobs.common import load, spark_type_sql


def scan_orders_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered PayPal orders, four columns, by order id."""
    orders = T.read_table(spark, folder, "shop_orders")
    return T.scan_table(orders, columns=["order_id", "customer_id", "order_date", "total_amount"],
                        filters={"order_status": "delivered", "payment_method": "paypal"}, order_by="order_id")


SCAN_ORDERS_FILTERED_SQL = """
SELECT order_id, customer_id, order_date, total_amount FROM shop_orders
WHERE order_status = 'delivered' AND payment_method = 'paypal' ORDER BY order_id
"""


# The named filter sets counted over shop_orders.
ORDER_COUNT_FILTERS = {
    "all": None,
    "delivered": {"order_status": "delivered"},
    "paypal_delivered": {"order_status": "delivered", "payment_method": "paypal"},
    "null_status": {"order_status": None},
}


def count_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of shop_orders under each named filter set, in one scan."""
    return T.count_rows_by_filter(T.read_table(spark, folder, "shop_orders"), ORDER_COUNT_FILTERS)


COUNT_ORDERS_SQL = """
SELECT 'all' AS filter_name, count(*)::BIGINT AS row_count FROM shop_orders
UNION ALL SELECT 'delivered', count(*) FILTER (WHERE order_status = 'delivered') FROM shop_orders
UNION ALL SELECT 'paypal_delivered', count(*) FILTER (WHERE order_status = 'delivered' AND payment_method = 'paypal') FROM shop_orders
UNION ALL SELECT 'null_status', 0::BIGINT
"""


def preview_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 orders with the smallest ids."""
    return T.preview_table(T.read_table(spark, folder, "shop_orders"), limit=100, order_by="order_id")


PREVIEW_ORDERS_SQL = "SELECT * FROM shop_orders ORDER BY order_id LIMIT 100"


def parameterised_order_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled orders of at least 500.00, with both values bound as parameters."""
    return T.sql_query(
        spark,
        "SELECT order_id, customer_id, total_amount FROM shop_orders "
        "WHERE order_status = :status AND total_amount >= :min_amount",
        params={"status": "cancelled", "min_amount": Decimal("500.00")},
        views={"shop_orders": T.read_table(spark, folder, "shop_orders")})


PARAMETERISED_ORDER_QUERY_SQL = """
SELECT order_id, customer_id, total_amount FROM shop_orders
WHERE order_status = 'cancelled' AND total_amount >= 500.00
"""


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop table with its row count and its columns' positions and types."""
    return T.table_census(spark, load(spark, folder, T.SHOP_TABLES))


def order_table_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of shop_orders and orders_loaded over the columns both copies share."""
    tables = load(spark, folder, ["shop_orders", "orders_loaded"])
    return T.table_checksums(tables, ["order_id", "customer_id", "order_date", "order_status", "total_amount"])


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and revenue per calendar month, newest first."""
    return derived.sales_by_month(T.read_table(spark, folder, "shop_orders"))


SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*)::BIGINT AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1 DESC
"""


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten active, undeleted customers who spent the most."""
    t = load(spark, folder, ["customers", "shop_orders"])
    return derived.top_customers(t["customers"], t["shop_orders"], k=10)


TOP_CUSTOMERS_SQL = """
WITH spend AS (
  SELECT customer_id, count(*)::BIGINT AS order_count,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_spent
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
ranked AS (
  SELECT row_number() OVER (ORDER BY s.total_spent DESC, c.customer_id) AS rank, c.customer_id,
         c.first_name, c.last_name, s.order_count, s.total_spent
  FROM customers c JOIN spend s USING (customer_id)
  WHERE c.status = 'active' AND c.is_deleted = false)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, first_name, last_name, order_count, total_spent
FROM ranked WHERE rank <= 10
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue from delivered orders."""
    t = load(spark, folder, ["products", "order_items", "shop_orders"])
    return derived.top_products(t["products"], t["order_items"], t["shop_orders"], k=10)


TOP_PRODUCTS_SQL = """
WITH sales AS (
  SELECT i.product_id, CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(sum(i.line_total), 0) AS DECIMAL(22,2)) AS revenue
  FROM order_items i WHERE i.product_id IS NOT NULL
    AND i.order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
  GROUP BY i.product_id),
ranked AS (SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, * FROM sales)
SELECT CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, r.units_sold, r.revenue
FROM ranked r LEFT JOIN products p USING (product_id) WHERE r.rank <= 10
"""


def _census_sql() -> str:
    counts = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in T.SHOP_TABLES)
    names = ", ".join(f"'{t}'" for t in T.SHOP_TABLES)
    return f"""
WITH c AS (SELECT table_name, column_name, ordinal_position, data_type FROM information_schema.columns
           WHERE table_name IN ({names})),
n AS ({counts})
SELECT c.table_name, n.row_count, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
       {spark_type_sql('c.data_type')} AS data_type
FROM c JOIN n USING (table_name)
"""


TABLE_CENSUS_SQL = _census_sql()
