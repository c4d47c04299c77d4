"""Stand-in tables derived from orders (lines, payments, stock movements) and small reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verilake.functions.columns import ntz, one_row, with_scalars
from verilake.functions.ranking import with_positions

# The three payment gateways of the derived ledger, by order_id mod 3 (0, 1, 2).
GATEWAYS = ("PayNimbus", "CardHarbor", "SwiftRemit")


def expand_order_items(orders: DataFrame, products: DataFrame, lines: int = 3) -> DataFrame:
    """Fan each order out to ``lines`` numbered lines and price each line.

    Line i of order o takes the product at position ``(o * i) mod P + 1`` of the
    catalogue sorted by product_id, where P is the catalogue size; quantity is
    ``i mod 5 + 1``; line 1 of every tenth order gets a discount of 10% of one unit.
    """
    positioned = with_positions(products.select("product_id", "unit_price"), ["product_id"])
    size = one_row(products.agg(F.count(F.lit(1)).alias("_p")))
    fanned = (with_scalars(orders.select("order_id", F.explode(F.sequence(F.lit(1), F.lit(lines)))
                                         .alias("line_number")), size)
              .withColumn("position", F.pmod(F.col("order_id") * F.col("line_number"), F.col("_p")) + 1))
    price = F.col("unit_price")
    quantity = (F.col("line_number") % 5 + 1).cast("int")
    discounted = (F.col("line_number") == 1) & (F.pmod(F.col("order_id"), F.lit(10)) == 0)
    discount = F.when(price.isNull(), F.lit(None)).when(
        discounted, F.round(price * F.lit(Decimal("0.1")), 2)).otherwise(F.lit(Decimal("0.00")))
    return (fanned.join(positioned, "position")
            .select(
                (F.col("order_id") * 100 + F.col("line_number")).cast("bigint").alias("order_item_id"),
                F.col("order_id").cast("bigint"), F.col("line_number").cast("int"),
                F.col("product_id").cast("bigint"), quantity.alias("quantity"),
                price.cast("decimal(10,2)").alias("unit_price"),
                (price * quantity).cast("decimal(12,2)").alias("line_total"),
                discount.cast("decimal(10,2)").alias("discount_amount")))


def derive_transactions(orders: DataFrame) -> DataFrame:
    """One ledger row per order an hour after it: a reversed refund when cancelled,
    otherwise a payment that fails for every fiftieth order id."""
    cancelled = F.coalesce(F.col("order_status") == "cancelled", F.lit(False))
    oid = F.col("order_id")
    digits = oid.cast("string")
    gateway = (F.when(F.pmod(oid, F.lit(3)) == 0, GATEWAYS[0])
               .when(F.pmod(oid, F.lit(3)) == 1, GATEWAYS[1]).otherwise(GATEWAYS[2]))
    return orders.select(
        oid.cast("bigint").alias("transaction_id"), oid.cast("bigint").alias("order_id"),
        (F.col("order_date") + F.expr("INTERVAL 1 HOUR")).alias("transaction_date"),
        F.when(cancelled, "refund").otherwise("payment").alias("transaction_type"),
        F.col("total_amount").cast("decimal(12,2)").alias("amount"),
        gateway.alias("payment_gateway"),
        F.concat(F.lit("TXN-"), F.when(F.length(digits) >= 10, digits)
                 .otherwise(F.lpad(digits, 10, "0"))).alias("transaction_reference"),
        F.when(cancelled, "reversed").when(F.pmod(oid, F.lit(50)) == 0, "failed")
        .otherwise("success").alias("status"))


def derive_inventory_movements(orders: DataFrame, items: DataFrame, products: DataFrame,
                               as_of: dt.datetime) -> DataFrame:
    """An outbound row per line of a shipped or delivered order, dated with the order,
    plus inbound receipts of 51, 52 and 53 units per product, 1, 2 and 3 days before ``as_of``."""
    shipped = orders.where(F.col("order_status").isin("shipped", "delivered")).select("order_id", "order_date")
    outbound = items.select("order_item_id", "order_id", "product_id", "quantity").join(shipped, "order_id").select(
        F.col("order_item_id").cast("bigint").alias("movement_id"),
        F.col("product_id").cast("bigint"), F.lit("outbound").alias("movement_type"),
        (-F.col("quantity")).cast("int").alias("quantity"),
        F.col("order_id").cast("bigint").alias("reference_id"),
        F.col("order_date").cast("timestamp_ntz").alias("movement_date"))
    receipt = F.explode(F.sequence(F.lit(1), F.lit(3))).alias("i")
    inbound = products.select("product_id", receipt).select(
        (-(F.col("product_id") * 3 + F.col("i"))).cast("bigint").alias("movement_id"),
        F.col("product_id").cast("bigint"), F.lit("inbound").alias("movement_type"),
        (F.lit(50) + F.col("i")).cast("int").alias("quantity"),
        F.col("i").cast("bigint").alias("reference_id"),
        (ntz(as_of) - F.make_dt_interval(F.col("i"))).cast("timestamp_ntz")
        .alias("movement_date"))
    return outbound.unionByName(inbound)


def _active_customers(customers: DataFrame) -> DataFrame:
    return customers.where((F.col("status") == "active") & (F.col("is_deleted") == F.lit(False)))


def _ranked_top(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The top ``k`` rows by measure descending, key ascending, with a 1-based rank.
    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject)."""
    top = df.orderBy(F.desc(measure), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(measure), F.asc(key))).cast("int"))


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` active, undeleted customers with orders who spent the most."""
    spend = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_spent")))
    rows = _active_customers(customers).select("customer_id", "first_name", "last_name").join(spend, "customer_id")
    return _ranked_top(rows, "total_spent", "customer_id", k).select(
        "rank", F.col("customer_id").cast("bigint"), "first_name", "last_name",
        F.col("order_count").cast("bigint"), "total_spent")


def top_products(products: DataFrame, items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue from delivered orders."""
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id")
    sales = (items.where(F.col("product_id").isNotNull())
             .select("order_id", "product_id", "quantity", "line_total")
             .join(delivered, "order_id", "left_semi")
             .groupBy("product_id").agg(
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"),
                 F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(22,2)").alias("revenue")))
    top = _ranked_top(sales, "revenue", "product_id", k)
    return (top.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("rank", F.col("product_id").cast("bigint"), "product_name", "units_sold", "revenue"))


def sales_by_month(orders: DataFrame) -> DataFrame:
    """Order count and revenue per calendar month (first day of the month), newest first."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(F.trunc(F.col("order_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
            .orderBy(F.desc("month")))
