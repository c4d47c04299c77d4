"""Mart jobs: build a mart from the shop tables, run its check suite and write the
suite's report, conform the rows to the mart's target schema, write the target
table and return it.

Targets and reports are written under the session's shared work folder
(``spark.checkpoint.dir``), one folder per run, so reruns never overwrite each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.jobs.common import cents_sql, load, run_folder
from verilake.operators import checks
from verilake.operators import marts as M
from verilake.operators.loads import conform_to_schema, split_rejects
from verilake.plans import suites
from verilake.plans.records import RunHistory

# The report date of the date-bound marts.
AS_OF = dt.date(2024, 12, 31)

MART_SOURCES = ("customers", "products", "shop_orders", "order_items", "payment_txns", "inventory_movements")


def build_mart(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The named mart over the shop tables in ``folder``, with the sources it was built from."""
    sources = load(spark, folder, MART_SOURCES)
    return suites.MARTS[name][0](sources, AS_OF), sources


def store_mart(spark: SparkSession, folder: str, name: str, accept_rejects: bool = False) -> tuple[DataFrame, str]:
    """Build, conform and write one mart; return the target and this run's folder.

    Rows with a value that doesn't fit its column are written apart, with the columns' names.
    They fail the job, as the mart would lack them, unless ``accept_rejects`` is set.

    The conformed mart is computed once into a staged copy; accepted and rejected rows
    are split from that copy.
    """
    mart, _sources = build_mart(spark, folder, name)
    _run_id, root = run_folder(spark, f"mart_{name}")
    target_schema = spark.createDataFrame([], M.TARGET_SCHEMAS[name]).schema
    conform_to_schema(mart, target_schema, reason="rejected_columns").write.parquet(f"{root}/staged")
    staged = spark.read.parquet(f"{root}/staged")
    accepted, rejected = split_rejects(staged, "rejected_columns")
    accepted.write.parquet(f"{root}/{name}")
    rejected.write.parquet(f"{root}/{name}_rejects")
    missing = spark.read.parquet(f"{root}/{name}_rejects").count()
    if missing and not accept_rejects:
        raise ValueError(f"{missing} rows of {name} don't fit its columns; see {root}/{name}_rejects")
    return spark.read.parquet(f"{root}/{name}"), root


def check_mart(spark: SparkSession, folder: str, name: str, target: DataFrame, root: str) -> DataFrame:
    """Run the mart's suite over its written rows and write the report into the run's folder; return the report."""
    report = suites.run_check_suite(name, target, load(spark, folder, MART_SOURCES), AS_OF)
    report.withColumn("run_id", F.lit(root.rsplit("/", 1)[-1])).write.parquet(f"{root}/check_report")
    return spark.read.parquet(f"{root}/check_report")


def publish_mart(spark: SparkSession, folder: str, name: str, accept_rejects: bool = False) -> DataFrame:
    """Build, conform and write one mart, then check what was written; return the target."""
    target, root = store_mart(spark, folder, name, accept_rejects)
    check_mart(spark, folder, name, target, root)
    return target


def refresh_marts(spark: SparkSession, folder: str, events_path: str, tests_path: str) -> DataFrame:
    """Rebuild and check every mart, and record each load and each suite run in the run history.

    ``events_path`` and ``tests_path`` are the load events and the test runs, which this appends to.
    A load or suite that fails is recorded as failed, and the others go on. Returns one row per
    mart, read back from the histories: the load's status and rows, the suite's counts, and how
    many finished loads and test runs the histories hold for it.
    """
    history = RunHistory(spark, events_path, tests_path)
    for name in suites.MARTS:
        def rebuild() -> tuple[int, tuple[DataFrame, str]]:
            stored = store_mart(spark, folder, name)
            return stored[0].count(), stored
        stored = history.record_load(name, ",".join(MART_SOURCES), name, rebuild)
        if stored is not None:
            history.record_suite(name, lambda: check_mart(spark, folder, name, *stored), lambda: suites.checks_apart(
                name, stored[0], load(spark, folder, MART_SOURCES), AS_OF))
    return history.report()


def customer_summary_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per active, undeleted customer with orders: totals, dates, items, payment habit and segment."""
    return publish_mart(spark, folder, "customer_summary")


def product_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per active product with sales: units, revenue, orders, turnover, ranks, best month and score."""
    return publish_mart(spark, folder, "product_performance")


def daily_sales_summary_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One row per calendar day up to the report date, with the day's order figures."""
    return publish_mart(spark, folder, "daily_sales_summary")


def monthly_sales_summary_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per month with orders: figures, top product and category, and growth over the previous month."""
    return publish_mart(spark, folder, "monthly_sales_summary")


def financial_reconciliation_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and payment gateway over the last twelve months: counts, amounts, refunds, fees, success rate."""
    return publish_mart(spark, folder, "financial_reconciliation")


def inventory_status_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: stock, movement totals and dates, days of stock, value, reorder flag and status."""
    return publish_mart(spark, folder, "inventory_status")


def customer_orders_fact_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per line of a shipped or delivered order of a known customer."""
    return publish_mart(spark, folder, "customer_orders_fact")


def category_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per category with sales: product counts, sales, rank, market share and top product."""
    return publish_mart(spark, folder, "category_performance")


def check_category_share_total(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the category market shares add up to 100 within rounding slack."""
    mart, _ = build_mart(spark, folder, "category_performance")
    return checks.share_total(mart, "market_share_percent")


def mart_check_suites(spark: SparkSession, folder: str) -> DataFrame:
    """All eight marts' suites (52 checks) as one report. Each mart is written once to
    the run folder first, so the report's many checks read it instead of rebuilding it."""
    sources = load(spark, folder, MART_SOURCES)
    _run_id, root = run_folder(spark, "mart_check_suites")
    written = {}
    for name, (build, _suite) in suites.MARTS.items():
        build(sources, AS_OF).write.parquet(f"{root}/{name}")
        written[name] = spark.read.parquet(f"{root}/{name}")
    return suites.all_check_suites(sources, AS_OF, written)


def _cents(col: str) -> str:
    return f"CAST(({col}) * 100 AS HUGEINT)"


CUSTOMER_SUMMARY_SQL = f"""
WITH items AS (SELECT order_id, coalesce(sum(quantity), 0) AS items FROM order_items GROUP BY order_id),
o AS (SELECT o.*, coalesce(i.items, 0) AS items FROM shop_orders o LEFT JOIN items i USING (order_id)
      WHERE o.customer_id IS NOT NULL),
pay AS (SELECT customer_id, payment_method,
               row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) AS rn
        FROM o WHERE payment_method IS NOT NULL GROUP BY customer_id, payment_method),
agg AS (SELECT customer_id, count(*) AS total_orders, coalesce(sum(total_amount), 0) AS total_amount,
               min(order_date) AS first_order_date, max(order_date) AS last_order_date, sum(items) AS items,
               count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled
        FROM o GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email,
       a.total_orders::BIGINT AS total_orders, CAST(a.total_amount AS DECIMAL(15,2)) AS total_amount,
       CAST({cents_sql(_cents('a.total_amount'), 'a.total_orders')} AS DECIMAL(12,2)) AS average_order_value,
       a.first_order_date, a.last_order_date, a.items::BIGINT AS total_items_purchased,
       CAST(a.total_amount AS DECIMAL(15,2)) AS customer_lifetime_value,
       p.payment_method AS preferred_payment_method, a.cancelled::BIGINT AS total_cancelled_orders, c.status,
       CASE WHEN a.total_amount > 5000 THEN 'VIP' WHEN a.total_amount >= 1000 THEN 'Regular' ELSE 'New' END
         AS customer_segment
FROM customers c JOIN agg a USING (customer_id)
LEFT JOIN pay p ON p.customer_id = c.customer_id AND p.rn = 1
WHERE c.status = 'active' AND c.is_deleted = false
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH lines AS (SELECT i.product_id, i.order_id, i.quantity, i.line_total, o.order_date
               FROM order_items i LEFT JOIN shop_orders o USING (order_id) WHERE i.product_id IS NOT NULL),
pp AS (SELECT product_id, coalesce(sum(quantity), 0) AS units, coalesce(sum(line_total), 0) AS revenue,
              count(DISTINCT order_id) AS orders, max(order_date) AS last_sale
       FROM lines GROUP BY product_id),
pm AS (SELECT product_id, strftime(order_date, '%Y-%m') AS month, coalesce(sum(line_total), 0) AS revenue
       FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2),
best AS (SELECT product_id, month FROM (
           SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY revenue DESC, month) AS rn FROM pm)
         WHERE rn = 1),
base AS (SELECT p.product_id, p.product_name, p.category, p.brand, pp.units, pp.revenue, pp.orders,
                p.stock_quantity, pp.last_sale, b.month AS best_month, p.is_active
         FROM products p JOIN pp USING (product_id) LEFT JOIN best b USING (product_id)
         WHERE p.is_active = true),
mx AS (SELECT {_cents('max(revenue)')} AS mr, CAST(max(units) AS HUGEINT) AS mu FROM base)
SELECT product_id, product_name, category, brand, units::BIGINT AS total_units_sold,
       CAST(revenue AS DECIMAL(15,2)) AS total_revenue,
       CAST(CASE WHEN units <> 0 THEN {cents_sql(_cents('revenue'), 'units')} END AS DECIMAL(10,2)) AS average_sale_price,
       orders::BIGINT AS total_orders, stock_quantity AS current_stock,
       CAST(CASE WHEN stock_quantity > 0 THEN {cents_sql('CAST(units AS HUGEINT) * 100', 'stock_quantity')} END
            AS DECIMAL(8,2)) AS stock_turnover_rate,
       CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank,
       last_sale AS last_sale_date, best_month AS best_selling_month,
       CAST(CASE WHEN mr <> 0 AND mu <> 0 THEN
            {cents_sql(f"5000 * {_cents('revenue')} * mu + 5000 * CAST(units AS HUGEINT) * mr", 'mr * mu')}
            END AS DECIMAL(5,2)) AS performance_score,
       is_active
FROM base, mx
"""

DAILY_SALES_SUMMARY_SQL = f"""
WITH d AS (SELECT *, CAST(order_date AS DATE) AS sales_date FROM shop_orders WHERE order_date IS NOT NULL),
r AS (SELECT * FROM d WHERE sales_date <= DATE '2024-12-31'),
items AS (SELECT order_id, coalesce(sum(quantity), 0) AS items FROM order_items GROUP BY order_id),
daily AS (SELECT sales_date, count(*) AS n, coalesce(sum(total_amount), 0) AS revenue,
                 coalesce(sum(i.items), 0) AS items, count(DISTINCT customer_id) AS customers,
                 count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled,
                 count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
                 coalesce(sum(discount_amount), 0) AS disc, coalesce(sum(tax_amount), 0) AS tax,
                 coalesce(sum(shipping_cost), 0) AS ship
          FROM r LEFT JOIN items i USING (order_id) GROUP BY sales_date),
firsts AS (SELECT first_day AS sales_date, count(*) AS new_customers FROM (
             SELECT customer_id, min(sales_date) AS first_day FROM d WHERE customer_id IS NOT NULL
             GROUP BY customer_id) GROUP BY 1),
m AS (SELECT min(sales_date) AS s FROM r),
cal AS (SELECT CAST(unnest(generate_series(s, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS sales_date
        FROM m WHERE s IS NOT NULL)
SELECT cal.sales_date, coalesce(n, 0)::BIGINT AS total_orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(15,2)) AS total_revenue,
       coalesce(items, 0)::BIGINT AS total_items_sold, coalesce(customers, 0)::BIGINT AS total_customers,
       coalesce(new_customers, 0)::BIGINT AS new_customers, coalesce(cancelled, 0)::BIGINT AS cancelled_orders,
       coalesce(delivered, 0)::BIGINT AS successful_orders,
       CAST(coalesce({cents_sql(_cents('revenue'), 'n')}, 0) AS DECIMAL(12,2)) AS average_order_value,
       CAST(coalesce(disc, 0) AS DECIMAL(12,2)) AS total_discount_given,
       CAST(coalesce(tax, 0) AS DECIMAL(12,2)) AS total_tax_collected,
       CAST(coalesce(ship, 0) AS DECIMAL(10,2)) AS total_shipping_cost
FROM cal LEFT JOIN daily USING (sales_date) LEFT JOIN firsts USING (sales_date)
"""

MONTHLY_SALES_SUMMARY_SQL = f"""
WITH d AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM shop_orders
           WHERE order_date IS NOT NULL),
items AS (SELECT order_id, coalesce(sum(quantity), 0) AS items FROM order_items GROUP BY order_id),
monthly AS (SELECT m, count(*) AS n, coalesce(sum(total_amount), 0) AS revenue,
                   count(DISTINCT customer_id) AS customers, coalesce(sum(i.items), 0) AS items
            FROM d LEFT JOIN items i USING (order_id) GROUP BY m),
newc AS (SELECT fm AS m, count(*) AS new_customers FROM (
           SELECT customer_id, min(m) AS fm FROM d WHERE customer_id IS NOT NULL GROUP BY 1) GROUP BY 1),
lines AS (SELECT l.product_id, l.line_total, d.m FROM order_items l JOIN d USING (order_id)
          WHERE l.product_id IS NOT NULL),
prod AS (SELECT m, product_id, coalesce(sum(line_total), 0) AS rev FROM lines GROUP BY 1, 2),
topp AS (SELECT m, product_id FROM (
           SELECT *, row_number() OVER (PARTITION BY m ORDER BY rev DESC, product_id) AS rn FROM prod) WHERE rn = 1),
cat AS (SELECT m, category, sum(rev) AS rev FROM prod JOIN products USING (product_id)
        WHERE category IS NOT NULL GROUP BY 1, 2),
topc AS (SELECT m, category FROM (
           SELECT *, row_number() OVER (PARTITION BY m ORDER BY rev DESC, category) AS rn FROM cat) WHERE rn = 1)
SELECT strftime(x.m, '%Y-%m') AS year_month, CAST(year(x.m) AS INTEGER) AS year,
       CAST(month(x.m) AS INTEGER) AS month, x.n::BIGINT AS total_orders,
       CAST(x.revenue AS DECIMAL(15,2)) AS total_revenue, x.customers::BIGINT AS total_customers,
       coalesce(nc.new_customers, 0)::BIGINT AS new_customers,
       CAST({cents_sql(_cents('x.revenue'), 'x.n')} AS DECIMAL(12,2)) AS average_order_value,
       x.items::BIGINT AS total_items_sold, tp.product_id AS top_product_id, p.product_name AS top_product_name,
       tc.category AS top_category,
       CAST(CASE WHEN prev.revenue IS NULL OR prev.revenue = 0 THEN 0 ELSE
            {cents_sql(f"({_cents('x.revenue')} - {_cents('prev.revenue')}) * 10000", _cents('prev.revenue'))}
            END AS DECIMAL(8,2)) AS growth_rate
FROM monthly x LEFT JOIN newc nc USING (m) LEFT JOIN topp tp USING (m)
LEFT JOIN products p ON p.product_id = tp.product_id LEFT JOIN topc tc USING (m)
LEFT JOIN monthly prev ON prev.m = CAST(x.m - INTERVAL 1 MONTH AS DATE)
"""

FINANCIAL_RECONCILIATION_SQL = f"""
WITH g AS (SELECT CAST(transaction_date AS DATE) AS reconciliation_date, payment_gateway, count(*) AS n,
                  count(*) FILTER (WHERE status = 'success') AS ok, count(*) FILTER (WHERE status = 'failed') AS bad,
                  coalesce(sum(amount), 0) AS total, coalesce(sum(amount) FILTER (WHERE transaction_type = 'refund'), 0) AS refunds
           FROM payment_txns
           WHERE CAST(transaction_date AS DATE) > DATE '2023-12-31' AND CAST(transaction_date AS DATE) <= DATE '2024-12-31'
             AND payment_gateway IS NOT NULL
           GROUP BY 1, 2)
SELECT reconciliation_date, payment_gateway, n::BIGINT AS total_transactions, ok::BIGINT AS successful_transactions,
       bad::BIGINT AS failed_transactions, CAST(total AS DECIMAL(15,2)) AS total_amount,
       CAST(refunds AS DECIMAL(15,2)) AS total_refunds, CAST(total - refunds AS DECIMAL(15,2)) AS net_amount,
       CAST({cents_sql(_cents('total - refunds') + ' * 25', '1000')} AS DECIMAL(12,2)) AS transaction_fees,
       CAST({cents_sql('CAST(ok AS HUGEINT) * 10000', 'n')} AS DECIMAL(5,2)) AS gateway_success_rate
FROM g
"""

INVENTORY_STATUS_SQL = f"""
WITH mv AS (SELECT product_id,
                   coalesce(sum(quantity) FILTER (WHERE movement_type = 'inbound'), 0) AS inbound,
                   coalesce(sum(quantity) FILTER (WHERE movement_type = 'outbound'), 0) AS outbound,
                   max(movement_date) FILTER (WHERE movement_type = 'inbound') AS last_in,
                   max(movement_date) FILTER (WHERE movement_type = 'outbound') AS last_out,
                   min(movement_date) FILTER (WHERE movement_type = 'outbound') AS first_out
            FROM inventory_movements GROUP BY product_id),
j AS (SELECT p.*, coalesce(mv.inbound, 0) AS inbound, -coalesce(mv.outbound, 0) AS out_units,
             mv.last_in, mv.last_out, (DATE '2024-12-31' - CAST(mv.first_out AS DATE)) + 1 AS days
      FROM products p LEFT JOIN mv USING (product_id))
SELECT product_id, product_name, category, stock_quantity AS current_stock, inbound::BIGINT AS total_inbound,
       out_units::BIGINT AS total_outbound, reorder_level,
       CAST(CASE WHEN out_units > 0 AND days > 0 THEN
            {cents_sql('CAST(stock_quantity AS HUGEINT) * days * 100', 'out_units')} END AS DECIMAL(12,2)) AS days_of_stock,
       CAST(stock_quantity * unit_price AS DECIMAL(15,2)) AS total_value,
       last_in AS last_inbound_date, last_out AS last_outbound_date,
       stock_quantity <= reorder_level AS needs_reorder,
       CASE WHEN stock_quantity IS NULL THEN NULL WHEN stock_quantity <= 0 THEN 'Out of Stock'
            WHEN reorder_level IS NULL THEN NULL WHEN stock_quantity <= reorder_level THEN 'Low Stock'
            WHEN stock_quantity < 3 * reorder_level THEN 'Adequate' ELSE 'Overstock' END AS stock_status
FROM j
"""

CUSTOMER_ORDERS_FACT_SQL = f"""
WITH kept AS (SELECT order_id, customer_id, order_date, order_status, payment_method, tax_amount AS order_tax
              FROM shop_orders WHERE order_status IN ('delivered', 'shipped')
                AND customer_id IN (SELECT customer_id FROM customers)),
j AS (SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.discount_amount, i.line_total,
             k.customer_id, k.order_date, k.order_status, k.payment_method, k.order_tax,
             sum(i.line_total) OVER (PARTITION BY i.order_id) AS order_total
      FROM order_items i JOIN kept k USING (order_id))
SELECT order_item_id AS fact_id, order_id, customer_id, product_id, CAST(order_date AS DATE) AS order_date,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter, quantity, unit_price, discount_amount,
       CAST(CASE WHEN order_total <> 0 THEN
            {cents_sql(f"{_cents('order_tax')} * {_cents('line_total')}", _cents('order_total'))} END
            AS DECIMAL(10,2)) AS tax_amount,
       line_total, CAST(line_total - discount_amount AS DECIMAL(13,2)) AS net_amount, order_status, payment_method
FROM j
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH cat AS (SELECT * FROM products WHERE category IS NOT NULL),
ps AS (SELECT category, count(*) AS total_products, count(*) FILTER (WHERE is_active) AS active_products,
              sum(unit_price) AS price_sum, count(unit_price) AS price_n FROM cat GROUP BY category),
lines AS (SELECT i.order_id, i.quantity, i.line_total, i.product_id, c.category
          FROM order_items i JOIN cat c USING (product_id)),
sales AS (SELECT category, coalesce(sum(quantity), 0) AS units, coalesce(sum(line_total), 0) AS revenue,
                 count(DISTINCT order_id) AS orders FROM lines GROUP BY category),
pr AS (SELECT category, product_id,
              row_number() OVER (PARTITION BY category ORDER BY coalesce(sum(line_total), 0) DESC, product_id) AS rn
       FROM lines GROUP BY 1, 2),
tot AS (SELECT {_cents('sum(revenue)')} AS g FROM sales)
SELECT s.category, ps.total_products::BIGINT AS total_products, ps.active_products::BIGINT AS active_products,
       s.units::BIGINT AS total_units_sold, CAST(s.revenue AS DECIMAL(15,2)) AS total_revenue,
       CAST({cents_sql(_cents('ps.price_sum'), 'ps.price_n')} AS DECIMAL(10,2)) AS average_product_price,
       s.orders::BIGINT AS total_orders, CAST(dense_rank() OVER (ORDER BY s.revenue DESC) AS INTEGER) AS revenue_rank,
       CAST({cents_sql(_cents('s.revenue') + ' * 10000', 'tot.g')} AS DECIMAL(5,2)) AS market_share_percent,
       pr.product_id AS top_product_id, c.product_name AS top_product_name
FROM sales s JOIN ps USING (category) JOIN pr ON pr.category = s.category AND pr.rn = 1
LEFT JOIN cat c ON c.product_id = pr.product_id, tot
"""

CHECK_CATEGORY_SHARE_TOTAL_SQL = f"""
WITH mart AS ({CATEGORY_PERFORMANCE_SQL})
SELECT count(*)::BIGINT AS categories, CAST(coalesce(sum(market_share_percent), 0) AS DECIMAL(15,2)) AS share_total,
       abs(coalesce(sum(market_share_percent), 0) - 100) <= 0.005 * count(*) AS passed
FROM mart
"""
