"""Load jobs that write new tables under the session's shared work folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.jobs.common import load, run_folder
from verilake.operators import loads as L
from verilake.plans.etl import BusinessRule, run_etl, run_rule
from verilake.sources.files import staged
from verilake.sources.layers import LayeredTable, changed_rows


def order_rollup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Roll shop orders up per customer into a new target, guarded and audited; returns
    the rows this run appended. A run that failed and was rolled back raises."""
    run_id, root = run_folder(spark, "order_rollup_load")
    orders = load(spark, folder, ["shop_orders"])["shop_orders"]
    outcome = run_etl(spark, orders, L.order_rollup, f"{root}/customer_order_rollup", f"{root}/work",
                      run_id, f"{root}/audit", source_name="shop_orders", target_name="customer_order_rollup")
    if outcome.status != "SUCCESS":
        raise RuntimeError(f"the roll-up load failed and was rolled back: {outcome.error}")
    return outcome.rows


# The customer roll-up as a business rule: SQL over shop_orders into a typed target.
CUSTOMER_ROLLUP_RULE = BusinessRule(
    rule_id="customer_order_totals",
    rule_name="customer order totals",
    source_tables=("shop_orders",),
    target_table="customer_order_totals",
    transformation_sql=("SELECT customer_id, COUNT(order_id) AS order_count, SUM(total_amount) AS total_spent "
                        "FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"),
    target_schema="customer_id bigint, order_count bigint, total_spent decimal(15,2)",
    description="Orders and spend per customer")


def run_rule_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer-totals rule's SQL over shop_orders, conform it to the target schema and write it."""
    run_id, root = run_folder(spark, "run_rule_sql")
    tables = load(spark, folder, CUSTOMER_ROLLUP_RULE.source_tables)
    target, _rejects = run_rule(spark, CUSTOMER_ROLLUP_RULE, tables, f"{root}/{CUSTOMER_ROLLUP_RULE.target_table}",
                                f"{root}/{CUSTOMER_ROLLUP_RULE.target_table}_rejects")
    return target


# Text limits of the customer target, in characters, in column order.
CUSTOMER_TEXT_LIMITS = {
    "first_name": 100, "last_name": 100, "email": 200, "phone": 20, "address": 255,
    "city": 100, "state": 50, "zip_code": 10, "country": 50, "status": 20,
}


def conform_customers_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Flag customers whose text exceeds the target's limits; write the accepted rows to
    the target and keep the rejected ones apart with their reasons. Returns every
    customer row with its (possibly empty) list of over-long columns."""
    run_id, root = run_folder(spark, "conform_customers")
    customers = load(spark, folder, ["customers"])["customers"]
    flagged = L.flag_text_limits(customers, CUSTOMER_TEXT_LIMITS, "too_long")
    flagged.write.parquet(f"{root}/flagged")
    staged = spark.read.parquet(f"{root}/flagged")
    staged.where(F.size("too_long") == 0).drop("too_long").write.parquet(f"{root}/customers_target")
    staged.where(F.size("too_long") > 0).write.parquet(f"{root}/customers_rejected")
    accepted = spark.read.parquet(f"{root}/customers_target").withColumn(
        "too_long", F.array().cast("array<string>"))
    return accepted.unionByName(spark.read.parquet(f"{root}/customers_rejected"))


ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "bank_transfer", "gift_card")


def quarantine_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders with row-level checks: good rows go to the target, the others to a quarantine
    table with the rules they break. Returns every order with its standardised texts and broken rules."""
    _run_id, root = run_folder(spark, "quarantine_order_load")
    tables = load(spark, folder, ["shop_orders", "customers"])
    known = tables["customers"].select(F.col("customer_id").alias("_known")).distinct()
    orders = (tables["shop_orders"].withColumn("order_status", L.standard_code("order_status"))
              .withColumn("payment_method", L.standard_code("payment_method"))
              .join(known, F.col("customer_id") == F.col("_known"), "left"))
    judged = orders.withColumn("broken_rules", L.broken_rules({
        **{f"not_null:{column}": F.col(column).isNotNull()
           for column in ("customer_id", "order_date", "total_amount", "order_status")},
        "orders.customer": F.col("customer_id").isNull() | F.col("_known").isNotNull(),
        "order_status_set": F.col("order_status").isin(*ORDER_STATUSES),
        "payment_method_set": F.col("payment_method").isin(*PAYMENT_METHODS),
        "total_amount_nonnegative": F.col("total_amount") >= 0,
    })).drop("_known")
    judged.write.parquet(f"{root}/judged")
    accepted, rejected = L.split_rejects(spark.read.parquet(f"{root}/judged"), "broken_rules")
    accepted.write.parquet(f"{root}/orders")
    rejected.write.parquet(f"{root}/orders_quarantine")
    columns = ["order_id", "order_status", "payment_method", "broken_rules"]
    good = spark.read.parquet(f"{root}/orders").withColumn("broken_rules", F.array().cast("array<string>"))
    return good.select(*columns).union(spark.read.parquet(f"{root}/orders_quarantine").select(*columns))


def map_order_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The row-local net amount and payment key, applied batch by batch."""
    orders = load(spark, folder, ["shop_orders"])["shop_orders"].select(
        "order_id", "total_amount", "discount_amount", "payment_method")
    return L.map_batches(orders, L.order_net_and_payment_key, L.ORDER_NET_SCHEMA)


def map_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders numbered by date, with the days between them and the amount spent so far."""
    orders = load(spark, folder, ["shop_orders"])["shop_orders"].select("customer_id", "order_id", "order_date", "total_amount")
    return L.map_groups(orders, ["customer_id"], L.order_sequence, L.ORDER_SEQUENCE_SCHEMA)


def order_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """A table of every known version of each order with the time it was valid, from the shop and its warehouse copy."""
    _run_id, root = run_folder(spark, "order_history_load")
    tables = load(spark, folder, ["shop_orders", "orders_loaded"])
    return load_order_history(tables["shop_orders"], tables["orders_loaded"], LayeredTable(spark, f"{root}/order_history", ORDER_VERSION))


ORDER_VERSION = ["order_id", "valid_from"]


def load_order_history(orders: DataFrame, loaded: DataFrame, history: LayeredTable) -> DataFrame:
    """Bring the history up to date with all versions in both tables, and return it.

    Where both hold a version, the shop's row counts: it is taken as loaded last. Only versions that are new, or end
    now, are written.
    """
    shop = L.as_loaded_orders(orders, dt.datetime.max.replace(microsecond=0), 0)
    versions = L.latest_versions(loaded.unionByName(shop), ["order_id", "updated_at"], "updated_at", L.LOADED_ORDER_TIES)
    found = L.version_history(versions.drop("loaded_at", "load_batch_id"), ["order_id"], "updated_at")
    if history.commits():
        found = changed_rows(staged(found, "order_history"), history.read(), ORDER_VERSION).select(*found.columns)
    history.add(found)
    return history.read()


SHOP_TABLES = ("customers", "products", "shop_orders", "order_items", "payment_txns", "inventory_movements")
SHOP_KEYS = (L.ForeignKey("shop_orders", "customer_id", "customers"), L.ForeignKey("order_items", "order_id", "shop_orders"),
             L.ForeignKey("payment_txns", "order_id", "shop_orders"), L.ForeignKey("order_items", "product_id", "products"),
             L.ForeignKey("inventory_movements", "product_id", "products"))


def copy_shop_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load all shop tables into a warehouse where every foreign key holds; return the rows kept out, with their broken keys.

    A row whose parent is kept out is kept out too.
    """
    _run_id, root = run_folder(spark, "copy_shop_database")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{root}/judged/{name}")
        return spark.read.parquet(f"{root}/judged/{name}")

    for name, rows in L.with_broken_keys(load(spark, folder, SHOP_TABLES), SHOP_KEYS, stored).items():
        accepted, rejected = L.split_rejects(rows, "broken_keys")
        accepted.write.parquet(f"{root}/{name}")
        rejected.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("long").alias("row_id"), "broken_keys").write.mode(
            "append").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


MAP_CUSTOMER_ORDERS_SQL = """
SELECT customer_id, order_id, CAST(row_number() OVER w AS INTEGER) AS order_number,
       CAST(CAST(order_date AS DATE) - lag(CAST(order_date AS DATE)) OVER w AS INTEGER) AS days_since_previous,
       CAST(sum(coalesce(total_amount, 0)) OVER w AS DECIMAL(22,2)) AS running_total
FROM shop_orders WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
"""

ORDER_HISTORY_LOAD_SQL = f"""
WITH versions AS (
  SELECT order_id, customer_id, order_date, order_status, total_amount, discount_amount, tax_amount,
         CAST(CAST(shipping_cost AS DECIMAL(38,2)) AS VARCHAR) AS shipping_cost, payment_method, updated_at,
         NULL::TIMESTAMP AS loaded_at, NULL::BIGINT AS load_batch_id, 1 AS shop FROM shop_orders
  UNION ALL BY NAME SELECT *, 0 AS shop FROM orders_loaded),
single AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY shop DESC,
  {", ".join(f"{column} DESC NULLS LAST" for column in L.LOADED_ORDER_TIES)}) = 1)
SELECT order_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       customer_id, order_date, order_status, total_amount, discount_amount, tax_amount, shipping_cost, payment_method
FROM single WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
"""

COPY_SHOP_DATABASE_SQL = """
WITH o AS (SELECT order_id, customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) AS broken FROM shop_orders),
good AS (SELECT order_id FROM o WHERE NOT broken),
q AS (
  SELECT 'shop_orders' AS table_name, order_id AS row_id, ['customer_id'] AS broken_keys FROM o WHERE broken
  UNION ALL SELECT 'order_items', order_item_id, list_filter([
    CASE WHEN order_id NOT IN (SELECT order_id FROM good) THEN 'order_id' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'product_id' END], lambda x: x IS NOT NULL) FROM order_items
  UNION ALL SELECT 'payment_txns', transaction_id, ['order_id'] FROM payment_txns WHERE order_id NOT IN (SELECT order_id FROM good)
  UNION ALL SELECT 'inventory_movements', movement_id, ['product_id'] FROM inventory_movements
            WHERE product_id NOT IN (SELECT product_id FROM products))
SELECT * FROM q WHERE len(broken_keys) > 0
"""

QUARANTINE_ORDER_LOAD_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_date, total_amount, replace(lower(trim(order_status, ' ')), ' ', '_') AS order_status,
                  replace(lower(trim(payment_method, ' ')), ' ', '_') AS payment_method FROM shop_orders)
SELECT order_id, order_status, payment_method, list_filter([
         CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN order_date IS NULL THEN 'not_null:order_date' END,
         CASE WHEN total_amount IS NULL THEN 'not_null:total_amount' END, CASE WHEN order_status IS NULL THEN 'not_null:order_status' END,
         CASE WHEN customer_id IS NOT NULL AND NOT EXISTS (FROM customers c WHERE c.customer_id = o.customer_id) THEN 'orders.customer' END,
         CASE WHEN order_status NOT IN {ORDER_STATUSES} THEN 'order_status_set' END,
         CASE WHEN payment_method NOT IN {PAYMENT_METHODS} THEN 'payment_method_set' END,
         CASE WHEN total_amount < 0 THEN 'total_amount_nonnegative' END], lambda x: x IS NOT NULL) AS broken_rules
FROM o
"""

MAP_ORDER_BATCHES_SQL = """
SELECT order_id, CAST(total_amount - discount_amount AS DECIMAL(13,2)) AS net_amount,
       replace(lower(trim(payment_method)), ' ', '_') AS payment_key FROM shop_orders
"""

ORDER_ROLLUP_LOAD_SQL = """
SELECT customer_id, count(order_id)::BIGINT AS order_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_spent,
       max(order_date) AS last_order_date
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RUN_RULE_SQL_SQL = """
SELECT customer_id, count(order_id)::BIGINT AS order_count, CAST(sum(total_amount) AS DECIMAL(15,2)) AS total_spent
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CONFORM_CUSTOMERS_TO_TARGET_SQL = """
SELECT *, list_filter([""" + ", ".join(
    f"CASE WHEN length({c}) > {n} THEN '{c}' END" for c, n in CUSTOMER_TEXT_LIMITS.items()) + """],
    lambda x: x IS NOT NULL) AS too_long FROM customers
"""
