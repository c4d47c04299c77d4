"""The shop's marts, built from the source tables with joins, aggregates and windows.

Shared rules:
* Every order counts as revenue, cancelled ones included; only the fact table and the
  stock movements look at order status.
* "Items" means the sum of quantity, 0 for an order without lines.
* Order lines are reduced to order grain before they meet orders, so a join never
  multiplies order amounts.
* Ratios are computed in decimal and rounded half-up to two places.
* Ties for "top" or "best" go to the smallest key.
* Ranks over a whole table are computed by range partitioning, never by a window
  without a partition key, so no task ranks the whole catalogue.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verilake.functions.columns import one_row, percent, ratio, with_scalars
from verilake.functions.ranking import with_dense_rank
from verilake.sources.files import staged



# Money and ratio columns stay this wide inside the marts; narrowing to a target's
# declared types is the job of ``conform_to_schema``, which rejects values that do not
# fit instead of failing the whole job.
WIDE = "decimal(38,2)"

# Each mart's target schema (its table definition), in column order.
TARGET_SCHEMAS = {
    "customer_summary": (
        "customer_id bigint, full_name string, email string, total_orders bigint, total_amount decimal(15,2), "
        "average_order_value decimal(12,2), first_order_date timestamp_ntz, last_order_date timestamp_ntz, "
        "total_items_purchased bigint, customer_lifetime_value decimal(15,2), preferred_payment_method string, "
        "total_cancelled_orders bigint, status string, customer_segment string"),
    "product_performance": (
        "product_id bigint, product_name string, category string, brand string, total_units_sold bigint, "
        "total_revenue decimal(15,2), average_sale_price decimal(10,2), total_orders bigint, current_stock int, "
        "stock_turnover_rate decimal(8,2), revenue_rank int, category_rank int, last_sale_date timestamp_ntz, "
        "best_selling_month string, performance_score decimal(5,2), is_active boolean"),
    "daily_sales_summary": (
        "sales_date date, total_orders bigint, total_revenue decimal(15,2), total_items_sold bigint, "
        "total_customers bigint, new_customers bigint, cancelled_orders bigint, successful_orders bigint, "
        "average_order_value decimal(12,2), total_discount_given decimal(12,2), total_tax_collected decimal(12,2), "
        "total_shipping_cost decimal(10,2)"),
    "monthly_sales_summary": (
        "year_month string, year int, month int, total_orders bigint, total_revenue decimal(15,2), "
        "total_customers bigint, new_customers bigint, average_order_value decimal(12,2), total_items_sold bigint, "
        "top_product_id bigint, top_product_name string, top_category string, growth_rate decimal(8,2)"),
    "financial_reconciliation": (
        "reconciliation_date date, payment_gateway string, total_transactions bigint, "
        "successful_transactions bigint, failed_transactions bigint, total_amount decimal(15,2), "
        "total_refunds decimal(15,2), net_amount decimal(15,2), transaction_fees decimal(12,2), "
        "gateway_success_rate decimal(5,2)"),
    "inventory_status": (
        "product_id bigint, product_name string, category string, current_stock int, total_inbound bigint, "
        "total_outbound bigint, reorder_level int, days_of_stock decimal(12,2), total_value decimal(15,2), "
        "last_inbound_date timestamp_ntz, last_outbound_date timestamp_ntz, needs_reorder boolean, "
        "stock_status string"),
    "customer_orders_fact": (
        "fact_id bigint, order_id bigint, customer_id bigint, product_id bigint, order_date date, order_year int, "
        "order_month int, order_quarter int, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), "
        "tax_amount decimal(10,2), line_total decimal(12,2), net_amount decimal(13,2), order_status string, "
        "payment_method string"),
    "category_performance": (
        "category string, total_products bigint, active_products bigint, total_units_sold bigint, "
        "total_revenue decimal(15,2), average_product_price decimal(10,2), total_orders bigint, revenue_rank int, "
        "market_share_percent decimal(5,2), top_product_id bigint, top_product_name string"),
}


def _zero() -> F.Column:
    """0.00 as a wide decimal."""
    return F.lit(0).cast(WIDE)


def _sum0(col) -> F.Column:
    """Sum ignoring nulls, 0 when nothing is left."""
    return F.coalesce(F.sum(col), F.lit(0))


def items_per_order(items: DataFrame) -> DataFrame:
    """(order_id, items): the summed non-null quantity of each order's lines."""
    return items.groupBy("order_id").agg(_sum0("quantity").cast("bigint").alias("items"))


def _top_by_revenue(df: DataFrame, group: list[str], key: str, revenue: str) -> DataFrame:
    """Per group, the key with the highest revenue; ties go to the smallest key."""
    rank_key = F.struct((-F.col(revenue)).alias("r"), F.col(key).alias("k"))
    return df.groupBy(*group).agg(F.min_by(F.col(key), rank_key).alias(key))


def customer_summary(customers: DataFrame, orders: DataFrame, items: DataFrame,
                     vip: float = 5000, regular: float = 1000) -> DataFrame:
    """Per active, undeleted customer with at least one order.

    Segment: VIP above ``vip``, Regular from ``regular`` to ``vip`` inclusive, else New.
    The preferred payment method is the most frequent non-null one, ties to the
    smallest text.
    """
    eligible = customers.where((F.col("status") == "active") & (F.col("is_deleted") == F.lit(False)))
    order_rows = (orders.select("order_id", "customer_id", "order_date", "order_status",
                                "total_amount", "payment_method")
                  .where(F.col("customer_id").isNotNull())
                  .join(items_per_order(items), "order_id", "left"))
    per_customer = order_rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_amount"), _zero()).alias("total_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        _sum0("items").alias("total_items_purchased"),
        F.mode("payment_method", True).alias("preferred_payment_method"),
        F.count_if(F.col("order_status") == "cancelled").alias("total_cancelled_orders"),
    )
    total = F.col("total_amount")
    vip_lit, regular_lit = F.lit(Decimal(str(vip))), F.lit(Decimal(str(regular)))
    segment = (F.when(total > vip_lit, "VIP")
               .when((total >= regular_lit) & (total <= vip_lit), "Regular")
               .otherwise("New"))
    return (eligible.select("customer_id", "first_name", "last_name", "email", "status")
            .join(per_customer, "customer_id")
            .select(
                F.col("customer_id").cast("bigint"),
                F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
                "email",
                F.col("total_orders").cast("bigint"),
                total.cast(WIDE).alias("total_amount"),
                ratio(total, F.col("total_orders")).cast(WIDE).alias("average_order_value"),
                "first_order_date", "last_order_date",
                F.col("total_items_purchased").cast("bigint"),
                total.cast(WIDE).alias("customer_lifetime_value"),
                "preferred_payment_method",
                F.col("total_cancelled_orders").cast("bigint"),
                "status",
                segment.alias("customer_segment"),
            ))


def product_performance(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per active product with at least one order line.

    The products' figures are stored before they are ranked, so the lines are read and summed once.
    """
    return ranked_products(staged(product_figures(products, items, orders), "product_performance"))


def product_figures(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """What the product mart needs of each product's lines, before products are compared.

    Lines of orders that do not exist still count towards units, revenue and orders;
    dates come from the orders that exist.
    """
    lines = (items.select("product_id", "order_id", "quantity", "line_total")
             .where(F.col("product_id").isNotNull())
             .join(orders.select("order_id", "order_date"), "order_id", "left"))
    per_product = lines.groupBy("product_id").agg(
        _sum0("quantity").cast("bigint").alias("total_units_sold"),
        F.coalesce(F.sum("line_total"), _zero()).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.max("order_date").alias("last_sale_date"),
    )
    month_revenue = (lines.where(F.col("order_date").isNotNull())
                     .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
                     .agg(F.coalesce(F.sum("line_total"), _zero()).alias("revenue")))
    best_month = month_revenue.groupBy("product_id").agg(
        F.date_format(F.min_by("month", F.struct((-F.col("revenue")).alias("r"), F.col("month").alias("m"))), "yyyy-MM")
        .alias("best_selling_month"))
    active = products.where(F.col("is_active") == F.lit(True)).select(
        "product_id", "product_name", "category", "brand", F.col("stock_quantity").alias("current_stock"), "is_active")
    return active.join(per_product, "product_id").join(best_month, "product_id", "left")


def ranked_products(rows: DataFrame) -> DataFrame:
    """The product mart from the products' figures, which are read several times.

    Ranks are dense, by revenue descending, overall and within the exact category text. The score is
    ``50 * revenue / max revenue + 50 * units / max units`` over all rows.
    """
    maxima = one_row(rows.agg(F.max("total_revenue").alias("max_revenue"), F.max("total_units_sold").alias("max_units")))
    stock = F.col("current_stock")

    def share(part: str, whole: str) -> F.Column:
        return F.try_divide(F.col(part).cast("decimal(24,6)"), F.col(whole).cast("decimal(24,6)"))
    score = F.lit(50) * share("total_revenue", "max_revenue") + F.lit(50) * share("total_units_sold", "max_units")
    ranked = with_dense_rank(with_dense_rank(with_scalars(rows, maxima), "total_revenue", "revenue_rank"),
                             "total_revenue", "category_rank", group="category")
    return (ranked
            .select(
                F.col("product_id").cast("bigint"), "product_name", "category", "brand",
                "total_units_sold",
                F.col("total_revenue").cast(WIDE),
                F.when(F.col("total_units_sold") != 0,
                       ratio(F.col("total_revenue"), F.col("total_units_sold")))
                .cast(WIDE).alias("average_sale_price"),
                F.col("total_orders").cast("bigint"),
                "current_stock",
                F.when(stock > 0, ratio(F.col("total_units_sold").cast("decimal(20,0)"), stock))
                .cast(WIDE).alias("stock_turnover_rate"),
                "revenue_rank", "category_rank",
                "last_sale_date", "best_selling_month",
                F.round(score, 2).cast(WIDE).alias("performance_score"),
                "is_active",
            ))


def daily_sales_summary(orders: DataFrame, items: DataFrame, as_of: dt.date, days: DataFrame | None = None) -> DataFrame:
    """One row per calendar day from the first order to ``as_of``, or for each of ``days`` (sales_date); empty days are zeros.

    Orders without a date or after ``as_of`` are left out. New customers are those
    whose earliest dated order falls on the day.
    """
    as_of_lit = F.lit(as_of).cast("date")
    dated = (orders.where(F.col("order_date").isNotNull())
             .select("order_id", "customer_id", "order_status", "total_amount", "discount_amount",
                     "tax_amount", "shipping_cost", F.to_date("order_date").alias("sales_date")))
    in_range = dated.where(F.col("sales_date") <= as_of_lit)
    daily = (in_range.join(items_per_order(items), "order_id", "left")
             .groupBy("sales_date").agg(
                 F.count(F.lit(1)).alias("total_orders"),
                 F.coalesce(F.sum("total_amount"), _zero()).alias("total_revenue"),
                 _sum0("items").alias("total_items_sold"),
                 F.count_distinct("customer_id").alias("total_customers"),
                 F.count_if(F.col("order_status") == "cancelled").alias("cancelled_orders"),
                 F.count_if(F.col("order_status") == "delivered").alias("successful_orders"),
                 F.coalesce(F.sum("discount_amount"), _zero()).alias("total_discount_given"),
                 F.coalesce(F.sum("tax_amount"), _zero()).alias("total_tax_collected"),
                 F.coalesce(F.sum("shipping_cost"), _zero()).alias("total_shipping_cost"),
             ))
    first_days = (dated.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id").agg(F.min("sales_date").alias("sales_date"))
                  .groupBy("sales_date").agg(F.count(F.lit(1)).alias("new_customers")))
    calendar = days if days is not None else (in_range.agg(F.min("sales_date").alias("start"))
                .where(F.col("start").isNotNull())
                .select(F.explode(F.sequence(F.col("start"), as_of_lit)).alias("sales_date")))
    zero = F.lit(0).cast("bigint")
    return (calendar.join(daily, "sales_date", "left").join(first_days, "sales_date", "left")
            .select(
                "sales_date",
                F.coalesce("total_orders", zero).cast("bigint").alias("total_orders"),
                F.coalesce("total_revenue", _zero()).cast(WIDE).alias("total_revenue"),
                F.coalesce("total_items_sold", zero).cast("bigint").alias("total_items_sold"),
                F.coalesce("total_customers", zero).cast("bigint").alias("total_customers"),
                F.coalesce("new_customers", zero).cast("bigint").alias("new_customers"),
                F.coalesce("cancelled_orders", zero).cast("bigint").alias("cancelled_orders"),
                F.coalesce("successful_orders", zero).cast("bigint").alias("successful_orders"),
                F.coalesce(ratio(F.col("total_revenue"), F.col("total_orders")), _zero())
                .cast(WIDE).alias("average_order_value"),
                F.coalesce("total_discount_given", _zero()).cast(WIDE).alias("total_discount_given"),
                F.coalesce("total_tax_collected", _zero()).cast(WIDE).alias("total_tax_collected"),
                F.coalesce("total_shipping_cost", _zero()).cast(WIDE).alias("total_shipping_cost"),
            ))


def monthly_sales_summary(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per calendar month with orders; growth is against the previous calendar month.

    Growth is 0.00 when that month has no orders or no revenue. The previous month is
    found by a key join on the month, not by a global window.
    """
    dated = (orders.where(F.col("order_date").isNotNull())
             .select("order_id", "customer_id", "total_amount",
                     F.trunc(F.col("order_date"), "month").alias("month_start")))
    lines = (items.select("order_id", "product_id", "quantity", "line_total")
             .join(dated.select("order_id", "month_start"), "order_id"))
    monthly = (dated.join(items_per_order(items), "order_id", "left")
               .groupBy("month_start").agg(
                   F.count(F.lit(1)).alias("total_orders"),
                   F.coalesce(F.sum("total_amount"), _zero()).alias("total_revenue"),
                   F.count_distinct("customer_id").alias("total_customers"),
                   _sum0("items").alias("total_items_sold"),
               ))
    new_customers = (dated.where(F.col("customer_id").isNotNull())
                     .groupBy("customer_id").agg(F.min("month_start").alias("month_start"))
                     .groupBy("month_start").agg(F.count(F.lit(1)).alias("new_customers")))
    product_revenue = (lines.where(F.col("product_id").isNotNull())
                       .groupBy("month_start", "product_id")
                       .agg(F.coalesce(F.sum("line_total"), _zero()).alias("revenue")))
    top_product = (_top_by_revenue(product_revenue, ["month_start"], "product_id", "revenue")
                   .withColumnRenamed("product_id", "top_product_id"))
    category_revenue = (product_revenue
                        .join(products.select("product_id", "category"), "product_id")
                        .where(F.col("category").isNotNull())
                        .groupBy("month_start", "category")
                        .agg(F.sum("revenue").alias("revenue")))
    top_category = (_top_by_revenue(category_revenue, ["month_start"], "category", "revenue")
                    .withColumnRenamed("category", "top_category"))
    previous = monthly.select(F.add_months("month_start", 1).alias("month_start"),
                              F.col("total_revenue").alias("previous_revenue"))
    names = products.select(F.col("product_id").alias("top_product_id"),
                            F.col("product_name").alias("top_product_name"))
    revenue = F.col("total_revenue")
    growth = F.when(F.col("previous_revenue") != 0,
                    ratio((revenue - F.col("previous_revenue")) * F.lit(100), F.col("previous_revenue")))
    return (monthly.join(new_customers, "month_start", "left")
            .join(top_product, "month_start", "left")
            .join(names, "top_product_id", "left")
            .join(top_category, "month_start", "left")
            .join(previous, "month_start", "left")
            .select(
                F.date_format("month_start", "yyyy-MM").alias("year_month"),
                F.year("month_start").alias("year"),
                F.month("month_start").alias("month"),
                F.col("total_orders").cast("bigint"),
                revenue.cast(WIDE).alias("total_revenue"),
                F.col("total_customers").cast("bigint"),
                F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
                ratio(revenue, F.col("total_orders")).cast(WIDE).alias("average_order_value"),
                F.col("total_items_sold").cast("bigint"),
                F.col("top_product_id").cast("bigint"),
                "top_product_name", "top_category",
                F.coalesce(growth, F.lit(0)).cast(WIDE).alias("growth_rate"),
            ))


def financial_reconciliation(txns: DataFrame, as_of: dt.date, fee_rate: float = 0.025) -> DataFrame:
    """Per day and gateway over the twelve months up to ``as_of``.

    The window is ``add_months(as_of, -12) < day <= as_of``, written as bounds on the raw
    timestamp so that parquet skips row groups. Every row counts towards the total;
    refunds are subtracted for the net; the fee is charged on the net.
    """
    start = F.add_months(F.lit(as_of).cast("date"), -12)
    day = F.to_date("transaction_date")
    lower = F.date_add(start, 1).cast("timestamp_ntz")
    upper = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")
    rows = (txns.where((F.col("transaction_date") >= lower) & (F.col("transaction_date") < upper)
                       & F.col("payment_gateway").isNotNull())
            .select(day.alias("reconciliation_date"), "payment_gateway", "status",
                    "transaction_type", "amount"))
    agg = rows.groupBy("reconciliation_date", "payment_gateway").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("status") == "success").alias("successful_transactions"),
        F.count_if(F.col("status") == "failed").alias("failed_transactions"),
        F.coalesce(F.sum("amount"), _zero()).alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "refund", F.col("amount"))), _zero())
        .alias("total_refunds"),
    )
    net = F.col("total_amount") - F.col("total_refunds")
    return agg.select(
        "reconciliation_date", "payment_gateway",
        F.col("total_transactions").cast("bigint"),
        F.col("successful_transactions").cast("bigint"),
        F.col("failed_transactions").cast("bigint"),
        F.col("total_amount").cast(WIDE),
        F.col("total_refunds").cast(WIDE),
        net.cast(WIDE).alias("net_amount"),
        F.round(net.cast(WIDE) * F.lit(Decimal(str(fee_rate))), 2).cast(WIDE).alias("transaction_fees"),
        percent(F.col("successful_transactions"), F.col("total_transactions"))
        .cast(WIDE).alias("gateway_success_rate"),
    )


def inventory_status(products: DataFrame, movements: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product: stock, movement totals and dates, days of stock, value and status.

    Days of stock is stock divided by the average daily outbound units, counted over
    the days from the product's first outbound movement to ``as_of`` inclusive. Status:
    Out of Stock at or below 0, Low Stock up to the reorder level, Adequate below three
    times the level, otherwise Overstock.
    """
    kind = F.col("movement_type")
    per_product = movements.groupBy("product_id").agg(
        _sum0(F.when(kind == "inbound", F.col("quantity"))).alias("inbound"),
        _sum0(F.when(kind == "outbound", F.col("quantity"))).alias("outbound"),
        F.max(F.when(kind == "inbound", F.col("movement_date"))).alias("last_inbound_date"),
        F.max(F.when(kind == "outbound", F.col("movement_date"))).alias("last_outbound_date"),
        F.min(F.when(kind == "outbound", F.col("movement_date"))).alias("first_outbound_date"),
    )
    stock = F.col("stock_quantity")
    level = F.col("reorder_level")
    total_out = -F.col("outbound")
    days = F.datediff(F.lit(as_of).cast("date"), F.to_date("first_outbound_date")) + F.lit(1)
    days_of_stock = F.when((total_out > 0) & (days > 0),
                           ratio(stock.cast("decimal(20,0)") * days, total_out.cast("decimal(20,0)")))
    status = (F.when(stock.isNull(), F.lit(None).cast("string"))
              .when(stock <= 0, "Out of Stock")
              .when(level.isNull(), F.lit(None).cast("string"))
              .when(stock <= level, "Low Stock")
              .when(stock < level * 3, "Adequate")
              .otherwise("Overstock"))
    return (products.select("product_id", "product_name", "category", "stock_quantity",
                            "reorder_level", "unit_price")
            .join(per_product, "product_id", "left")
            .select(
                F.col("product_id").cast("bigint"), "product_name", "category",
                stock.cast("int").alias("current_stock"),
                F.coalesce(F.col("inbound"), F.lit(0)).cast("bigint").alias("total_inbound"),
                F.coalesce(total_out, F.lit(0)).cast("bigint").alias("total_outbound"),
                level.cast("int").alias("reorder_level"),
                days_of_stock.cast(WIDE).alias("days_of_stock"),
                (stock * F.col("unit_price")).cast(WIDE).alias("total_value"),
                "last_inbound_date", "last_outbound_date",
                (stock <= level).alias("needs_reorder"),
                status.alias("stock_status"),
            ))


def customer_orders_fact(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per line of a shipped or delivered order whose customer exists.

    The order's tax is shared among its lines in proportion to line total. The
    share's denominator is a per-order window; the join has already put each order's
    lines in one partition, so the window adds no shuffle.
    """
    known = customers.select("customer_id")
    kept = (orders.where(F.col("order_status").isin("delivered", "shipped"))
            .select("order_id", "customer_id", "order_date", "order_status", "payment_method",
                    F.col("tax_amount").alias("order_tax"))
            .join(known, "customer_id", "left_semi"))
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                         "discount_amount", "line_total")
    joined = lines.join(kept, "order_id")
    order_total = F.sum("line_total").over(Window.partitionBy("order_id"))
    day = F.to_date("order_date")
    tax_share = F.when(F.col("order_total") != 0,
                       ratio(F.col("order_tax") * F.col("line_total"), F.col("order_total")))
    return (joined.withColumn("order_total", order_total)
            .select(
                F.col("order_item_id").cast("bigint").alias("fact_id"),
                F.col("order_id").cast("bigint"), F.col("customer_id").cast("bigint"),
                F.col("product_id").cast("bigint"),
                day.alias("order_date"),
                F.year(day).alias("order_year"), F.month(day).alias("order_month"),
                F.quarter(day).alias("order_quarter"),
                F.col("quantity").cast("int"),
                F.col("unit_price").cast(WIDE),
                F.col("discount_amount").cast(WIDE),
                tax_share.cast(WIDE).alias("tax_amount"),
                F.col("line_total").cast(WIDE),
                (F.col("line_total") - F.col("discount_amount")).cast(WIDE).alias("net_amount"),
                "order_status", "payment_method",
            ))


def category_performance(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per category (exact text) with at least one order line of its products.

    The categories' figures are stored before they are compared.
    """
    return ranked_categories(staged(category_figures(products, items), "category_performance"))


def category_figures(products: DataFrame, items: DataFrame) -> DataFrame:
    """What the category mart needs of each category, before categories are compared.

    Product counts and the average list price come from the products table; sales
    from the lines of the category's products. Lines are summed per product before they meet the
    catalogue, so a product with many lines costs one row there.
    """
    catalogue = products.where(F.col("category").isNotNull()).select(
        "product_id", "category", "product_name", "is_active", "unit_price")
    product_stats = catalogue.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("is_active") == F.lit(True)).alias("active_products"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_count"),
    )
    categories = catalogue.select("product_id", "category")
    product_revenue = items.groupBy("product_id").agg(
        _sum0("quantity").alias("units"), F.coalesce(F.sum("line_total"), _zero()).alias("revenue")).join(categories, "product_id")
    orders = (items.select("product_id", "order_id").join(categories, "product_id")
              .groupBy("category").agg(F.count_distinct("order_id").alias("total_orders")))
    sales = product_revenue.groupBy("category").agg(
        F.sum("units").alias("total_units_sold"), F.sum("revenue").alias("total_revenue")).join(orders, "category")
    top = (_top_by_revenue(product_revenue, ["category"], "product_id", "revenue")
           .withColumnRenamed("product_id", "top_product_id"))
    names = catalogue.select(F.col("product_id").alias("top_product_id"),
                             F.col("product_name").alias("top_product_name"))
    return (sales.join(product_stats, "category").join(top, "category").join(names, "top_product_id", "left")
            .withColumn("average_product_price", ratio(F.col("_price_sum"), F.col("_price_count"))).drop("_price_sum", "_price_count"))


def ranked_categories(rows: DataFrame) -> DataFrame:
    """The category mart from the categories' figures: dense ranks by revenue, and each one's share of all revenue."""
    grand = one_row(rows.agg(F.sum("total_revenue").alias("grand_revenue")))
    return (with_dense_rank(with_scalars(rows, grand), "total_revenue", "revenue_rank")
            .select(
                "category",
                F.col("total_products").cast("bigint"),
                F.col("active_products").cast("bigint"),
                F.col("total_units_sold").cast("bigint"),
                F.col("total_revenue").cast(WIDE),
                F.col("average_product_price").cast(WIDE),
                F.col("total_orders").cast("bigint"),
                "revenue_rank",
                F.when(F.col("grand_revenue") != 0,
                       ratio(F.col("total_revenue") * F.lit(100), F.col("grand_revenue")))
                .cast(WIDE).alias("market_share_percent"),
                F.col("top_product_id").cast("bigint"),
                "top_product_name",
            ))
