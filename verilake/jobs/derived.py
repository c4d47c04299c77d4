"""Jobs that derive stand-in order lines, payments and stock movements from orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from verilake.jobs.common import load
from verilake.operators import derived as D

# Receipts of the derived stock movements are dated back from this time.
MOVEMENTS_AS_OF = dt.datetime(2024, 12, 31)


def expand_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Three stand-in lines per order, each pricing the product at a computed catalogue position."""
    t = load(spark, folder, ["shop_orders", "products"])
    return D.expand_order_items(t["shop_orders"], t["products"], lines=3)


def derive_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in payment ledger: one transaction per order, an hour after it."""
    return D.derive_transactions(load(spark, folder, ["shop_orders"])["shop_orders"])


def derive_inventory_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in stock movements: outbound per shipped or delivered line, three receipts per product."""
    t = load(spark, folder, ["shop_orders", "order_items", "products"])
    return D.derive_inventory_movements(t["shop_orders"], t["order_items"], t["products"], MOVEMENTS_AS_OF)


EXPAND_ORDER_ITEMS_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY product_id) AS position, product_id, unit_price FROM products),
n AS (SELECT count(*) AS cnt FROM products),
f AS (SELECT o.order_id, l.line_number, ((o.order_id * l.line_number) % n.cnt) + 1 AS position
      FROM shop_orders o, (SELECT unnest([1, 2, 3]) AS line_number) l, n)
SELECT CAST(f.order_id * 100 + f.line_number AS BIGINT) AS order_item_id, f.order_id,
       CAST(f.line_number AS INTEGER) AS line_number, p.product_id,
       CAST(f.line_number % 5 + 1 AS INTEGER) AS quantity, p.unit_price,
       CAST(p.unit_price * (f.line_number % 5 + 1) AS DECIMAL(12,2)) AS line_total,
       CAST(CASE WHEN p.unit_price IS NULL THEN NULL
                 WHEN f.line_number = 1 AND f.order_id % 10 = 0 THEN round(p.unit_price * 0.1, 2)
                 ELSE 0 END AS DECIMAL(10,2)) AS discount_amount
FROM f JOIN p USING (position)
"""

DERIVE_TRANSACTIONS_SQL = """
SELECT order_id AS transaction_id, order_id, order_date + INTERVAL 1 HOUR AS transaction_date,
       CASE WHEN order_status = 'cancelled' THEN 'refund' ELSE 'payment' END AS transaction_type,
       total_amount AS amount,
       CASE order_id % 3 WHEN 0 THEN 'PayNimbus' WHEN 1 THEN 'CardHarbor' ELSE 'SwiftRemit' END AS payment_gateway,
       'TXN-' || CASE WHEN length(CAST(order_id AS VARCHAR)) >= 10 THEN CAST(order_id AS VARCHAR)
                      ELSE lpad(CAST(order_id AS VARCHAR), 10, '0') END AS transaction_reference,
       CASE WHEN order_status = 'cancelled' THEN 'reversed' WHEN order_id % 50 = 0 THEN 'failed' ELSE 'success' END
         AS status
FROM shop_orders
"""

DERIVE_INVENTORY_MOVEMENTS_SQL = """
SELECT i.order_item_id AS movement_id, i.product_id, 'outbound' AS movement_type, CAST(-i.quantity AS INTEGER) AS quantity,
       i.order_id AS reference_id, o.order_date AS movement_date
FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.order_status IN ('shipped', 'delivered')
UNION ALL
SELECT -(p.product_id * 3 + r.i) AS movement_id, p.product_id, 'inbound', CAST(50 + r.i AS INTEGER),
       CAST(r.i AS BIGINT), TIMESTAMP '2024-12-31 00:00:00' - r.i * INTERVAL 1 DAY
FROM products p, (SELECT unnest([1, 2, 3]) AS i) r
"""
