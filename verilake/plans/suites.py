"""Each mart's rule-book suite of reconciliation checks, as one report.

A suite compares a mart with the sources it was built from. Checks that compare a
filtered mart with a source apply the mart's own filter to the source first. Two
checks are kept as the rule book states them and are expected to report violations
on real data: daily orders equal delivered plus cancelled ones (other statuses exist),
and movements balance recorded stock (stock is not kept as a movement ledger).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from decimal import Decimal
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verilake.functions.columns import percent, ratio, with_scalars
from verilake.operators import checks as C
from verilake.operators import marts as M

SUITE_COLUMNS = ["suite", "check_id", "description", "checked_rows", "violations", "passed"]


def check_consecutive(df: DataFrame, column: str, check_id: str) -> DataFrame:
    """Integer ranks run 1, 2, ... without gaps: violations are the missing values."""
    agg = df.where(F.col(column).isNotNull()).agg(
        F.count_distinct(column).alias("_d"), F.max(column).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    missing = F.coalesce(F.col("_hi") - F.col("_d"), F.lit(0))
    return C._result(agg, check_id, F.col("_n"), missing)


@dataclass(frozen=True)
class RowCheck:
    """A predicate every row of the mart must satisfy (null passes)."""
    check_id: str
    predicate: Column


def _row(check_id: str, predicate: Column) -> RowCheck:
    return RowCheck(check_id, predicate)


def _formula(check_id: str, column: str, expected: Column, tolerance: float = 0) -> RowCheck:
    return RowCheck(check_id, C.formula_holds(column, expected, tolerance))


# A suite: what each check is about, and the check.
Checks = list[tuple[str, DataFrame | RowCheck]]


def _label(suite: str, mart: DataFrame, described: Checks) -> DataFrame:
    """One report for a suite. All row predicates on the mart are evaluated in a single
    aggregate over it; the other checks (totals, keys, recomputations) keep their own
    plans."""
    rows = [(text, item) for text, item in described if isinstance(item, RowCheck)]
    parts = [df.select(F.lit(suite).alias("suite"), "check_id", F.lit(text).alias("description"),
                       "checked_rows", "violations", "passed")
             for text, df in described if not isinstance(df, RowCheck)]
    if rows:
        fused = C.row_checks(mart, {item.check_id: item.predicate for _, item in rows})
        text = reduce(lambda acc, r: acc.when(F.col("check_id") == r[1].check_id, r[0]),
                      rows[1:], F.when(F.col("check_id") == rows[0][1].check_id, rows[0][0]))
        parts.append(fused.select(F.lit(suite).alias("suite"), "check_id", text.alias("description"),
                                  "checked_rows", "violations", "passed"))
    return reduce(DataFrame.unionByName, parts)


def _until(column: str, last_day: Column) -> Column:
    """Times up to the end of a day, as a bound on the raw timestamp that reaches the scan."""
    return F.col(column) < F.date_add(last_day, 1).cast("timestamp_ntz")


def _active_customers(customers: DataFrame) -> DataFrame:
    return customers.where((F.col("status") == "active") & (F.col("is_deleted") == F.lit(False)))


def customer_summary_suite(mart: DataFrame, src: Mapping[str, DataFrame], as_of: dt.date) -> Checks:
    eligible = _active_customers(src["customers"]).select("customer_id")
    in_scope = src["shop_orders"].join(eligible, "customer_id", "left_semi")
    seg = (F.when(F.col("total_amount") > 5000, "VIP")
           .when(F.col("total_amount") >= 1000, "Regular").otherwise("New"))
    return [
        ("total_amount matches the source orders of included customers",
         C.check_total(in_scope, "total_amount", mart, "total_amount", "R1.1")),
        ("no nulls in total_orders or total_amount",
         _row("R1.2", F.col("total_orders").isNotNull() & F.col("total_amount").isNotNull())),
        ("average_order_value = total_amount / total_orders",
         _formula("R1.3", "average_order_value", ratio(F.col("total_amount"), F.col("total_orders")))),
        ("customer ids exist in customers",
         C.check_foreign_key(mart, "customer_id", src["customers"], "customer_id", "R1.4")),
        ("no duplicate customer ids", C.check_unique_key(mart, ["customer_id"], "R1.5")),
        ("segments follow total_amount", _formula("R1.6", "customer_segment", seg)),
        ("only active, undeleted customers",
         C.check_foreign_key(mart, "customer_id", eligible, "customer_id", "R1.7")),
    ]


def product_performance_suite(mart: DataFrame, src: Mapping[str, DataFrame], as_of: dt.date) -> Checks:
    products = src["products"]
    active_lines = src["order_items"].join(
        products.where(F.col("is_active") == F.lit(True)).select("product_id"), "product_id", "left_semi")
    return [
        ("total_revenue matches the line totals of included products",
         C.check_total(active_lines, "line_total", mart, "total_revenue", "R2.1")),
        ("no product with zero units sold", _row("R2.2", F.col("total_units_sold") != 0)),
        ("average_sale_price = total_revenue / total_units_sold",
         _formula("R2.3", "average_sale_price",
                         F.when(F.col("total_units_sold") != 0,
                                ratio(F.col("total_revenue"), F.col("total_units_sold"))))),
        ("revenue ranks have no gaps", check_consecutive(mart, "revenue_rank", "R2.4")),
        ("product ids exist in products", C.check_foreign_key(mart, "product_id", products, "product_id", "R2.5")),
        ("no duplicate product ids", C.check_unique_key(mart, ["product_id"], "R2.6")),
        ("performance scores lie in 0..100",
         _row("R2.7", F.col("performance_score").between(0, 100))),
        ("stock turnover rates are positive", _row("R2.8", F.col("stock_turnover_rate") > 0)),
    ]


def daily_sales_summary_suite(mart: DataFrame, src: Mapping[str, DataFrame], as_of: dt.date) -> Checks:
    orders = src["shop_orders"].where(_until("order_date", F.lit(as_of)))
    first_day = orders.agg(F.min(F.to_date("order_date")).alias("_first"))
    customers_per_day = (orders.groupBy(F.to_date("order_date").alias("sales_date"))
                         .agg(F.count_distinct("customer_id").alias("total_customers")))
    expected = (mart.select("sales_date").join(customers_per_day, "sales_date", "left")
                .select("sales_date", F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers")))
    in_range = with_scalars(mart, first_day)
    return [
        ("total_revenue matches the order amounts up to the report date",
         C.check_total(orders, "total_amount", mart, "total_revenue", "R3.1")),
        ("each date appears once", C.check_unique_key(mart, ["sales_date"], "R3.2")),
        ("total_orders = successful_orders + cancelled_orders",
         _formula("R3.3", "total_orders", F.col("successful_orders") + F.col("cancelled_orders"))),
        ("average_order_value = total_revenue / total_orders",
         _formula("R3.4", "average_order_value",
                         F.coalesce(ratio(F.col("total_revenue"), F.col("total_orders")), F.lit(0)))),
        ("no nulls in total_orders or total_revenue",
         _row("R3.5", F.col("total_orders").isNotNull() & F.col("total_revenue").isNotNull())),
        ("dates lie between the first order and the report date",
         C.check_domain(in_range, {"R3.6": F.col("sales_date").between(F.col("_first"), F.lit(as_of))})),
        ("total_customers matches the distinct customers of the day",
         C.check_recomputed(mart, expected, ["sales_date"], ["total_customers"], "R3.7")),
    ]


def monthly_sales_summary_suite(mart: DataFrame, src: Mapping[str, DataFrame], as_of: dt.date) -> Checks:
    dated = src["shop_orders"].where(F.col("order_date").isNotNull())
    previous = mart.select(F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 1),
                                         "yyyy-MM").alias("year_month"),
                           F.col("total_revenue").alias("_prev"))
    with_prev = mart.join(previous, "year_month", "left")
    growth = F.coalesce(F.when(F.col("_prev") != 0,
                               ratio((F.col("total_revenue") - F.col("_prev")) * 100, F.col("_prev"))), F.lit(0))
    return [
        ("monthly revenues add up to the dated order amounts",
         C.check_total(dated, "total_amount", mart, "total_revenue", "R4.1")),
        ("each year-month appears once", C.check_unique_key(mart, ["year_month"], "R4.2")),
        ("growth rates follow the previous month's revenue",
         C.check_formula(with_prev, "R4.3", "growth_rate", growth)),
        ("top products exist in products",
         C.check_foreign_key(mart, "top_product_id", src["products"], "product_id", "R4.4")),
        ("every month has an order", _row("R4.5", F.col("total_orders") >= 1)),
        ("no nulls in key metrics",
         _row("R4.6", F.col("total_orders").isNotNull() & F.col("total_revenue").isNotNull()
              & F.col("total_customers").isNotNull())),
    ]


def financial_reconciliation_suite(mart: DataFrame, src: Mapping[str, DataFrame], as_of: dt.date) -> Checks:
    in_scope = src["payment_txns"].where(~_until("transaction_date", F.add_months(F.lit(as_of), -12))
                                         & _until("transaction_date", F.lit(as_of)) & F.col("payment_gateway").isNotNull())
    return [
        ("total_amount matches the transactions of the window",
         C.check_total(in_scope, "amount", mart, "total_amount", "R5.1")),
        ("net_amount = total_amount - total_refunds",
         _formula("R5.2", "net_amount", F.col("total_amount") - F.col("total_refunds"))),
        ("gateway_success_rate = successful / total * 100",
         _formula("R5.3", "gateway_success_rate",
                         percent(F.col("successful_transactions"), F.col("total_transactions")))),
        ("amounts are zero or positive",
         _row("R5.4", (F.col("total_amount") >= 0) & (F.col("total_refunds") >= 0)
                               & (F.col("net_amount") >= 0))),
        ("transaction_fees = 2.5% of net_amount",
         _formula("R5.5", "transaction_fees", F.round(F.col("net_amount") * F.lit(Decimal("0.025")), 2),
                  tolerance=0)),
        ("no duplicate date-gateway pairs",
         C.check_unique_key(mart, ["reconciliation_date", "payment_gateway"], "R5.6")),
    ]


def inventory_status_suite(mart: DataFrame, src: Mapping[str, DataFrame], as_of: dt.date) -> Checks:
    products = src["products"]
    stock, level = F.col("current_stock"), F.col("reorder_level")
    unknown = F.lit(None).cast("string")
    status = (F.when(stock.isNull(), unknown).when(stock <= 0, "Out of Stock").when(level.isNull(), unknown)
              .when(stock <= level, "Low Stock").when(stock < level * 3, "Adequate").otherwise("Overstock"))
    priced = mart.join(products.select("product_id", "unit_price"), "product_id", "left")
    return [
        ("movements balance recorded stock", C.check_ledger_balance(products, src["inventory_movements"], "R6.1")),
        ("stock status follows the thresholds", _formula("R6.2", "stock_status", status)),
        ("product ids exist in products", C.check_foreign_key(mart, "product_id", products, "product_id", "R6.3")),
        ("no negative stock", _row("R6.4", stock >= 0)),
        ("needs_reorder = current_stock <= reorder_level",
         _formula("R6.5", "needs_reorder", stock <= level)),
        ("total_value = current_stock * unit_price",
         C.check_formula(priced, "R6.6", "total_value", (stock * F.col("unit_price")).cast("decimal(15,2)"))),
    ]


def customer_orders_fact_suite(mart: DataFrame, src: Mapping[str, DataFrame], as_of: dt.date) -> Checks:
    kept = (src["shop_orders"].where(F.col("order_status").isin("delivered", "shipped"))
            .join(src["customers"].select("customer_id"), "customer_id", "left_semi").select("order_id"))
    in_scope = src["order_items"].join(kept, "order_id", "left_semi").select(F.col("order_item_id").alias("fact_id"))
    parts_ok = ((F.col("order_year").eqNullSafe(F.year("order_date")))
                & (F.col("order_month").eqNullSafe(F.month("order_date")))
                & (F.col("order_quarter").eqNullSafe(F.quarter("order_date"))))
    return [
        ("each in-scope order line gives exactly one fact row",
         C.check_one_to_one(in_scope, mart, "fact_id", "R7.1")),
        ("year, month and quarter come from order_date", _row("R7.2", parts_ok)),
        ("net_amount = line_total - discount_amount",
         _formula("R7.3", "net_amount", F.col("line_total") - F.col("discount_amount"))),
        ("customer ids exist in customers",
         C.check_foreign_key(mart, "customer_id", src["customers"], "customer_id", "R7.4")),
        ("product ids exist in products",
         C.check_foreign_key(mart, "product_id", src["products"], "product_id", "R7.5")),
        ("only delivered or shipped orders",
         _row("R7.6", F.col("order_status").isin("delivered", "shipped"))),
    ]


def category_performance_suite(mart: DataFrame, src: Mapping[str, DataFrame], as_of: dt.date) -> Checks:
    categorised = src["products"].where(F.col("category").isNotNull()).select("product_id")
    lines = src["order_items"].join(categorised, "product_id", "left_semi")
    return [
        ("category revenues add up to the sales of categorised products",
         C.check_total(lines, "line_total", mart, "total_revenue", "R8.1")),
        ("market shares add up to 100", C.check_share_total(mart, "market_share_percent", "R8.2")),
        ("revenue ranks have no gaps", check_consecutive(mart, "revenue_rank", "R8.3")),
        ("top products exist in products",
         C.check_foreign_key(mart, "top_product_id", src["products"], "product_id", "R8.4")),
        ("active_products <= total_products",
         _row("R8.5", F.col("active_products") <= F.col("total_products"))),
        ("no nulls in key metrics",
         _row("R8.6", F.col("total_revenue").isNotNull() & F.col("total_products").isNotNull()
              & F.col("total_units_sold").isNotNull())),
    ]


MartBuilder = Callable[[Mapping[str, DataFrame], dt.date], DataFrame]

# Each mart: how it is built from the sources, and its suite.
MARTS: dict[str, tuple[MartBuilder, Callable]] = {
    "customer_summary": (lambda s, d: M.customer_summary(s["customers"], s["shop_orders"], s["order_items"]),
                         customer_summary_suite),
    "product_performance": (lambda s, d: M.product_performance(s["products"], s["order_items"], s["shop_orders"]),
                            product_performance_suite),
    "daily_sales_summary": (lambda s, d: M.daily_sales_summary(s["shop_orders"], s["order_items"], d),
                            daily_sales_summary_suite),
    "monthly_sales_summary": (lambda s, d: M.monthly_sales_summary(s["shop_orders"], s["order_items"], s["products"]),
                              monthly_sales_summary_suite),
    "financial_reconciliation": (lambda s, d: M.financial_reconciliation(s["payment_txns"], d),
                                 financial_reconciliation_suite),
    "inventory_status": (lambda s, d: M.inventory_status(s["products"], s["inventory_movements"], d),
                         inventory_status_suite),
    "customer_orders_fact": (lambda s, d: M.customer_orders_fact(s["shop_orders"], s["order_items"], s["customers"]),
                             customer_orders_fact_suite),
    "category_performance": (lambda s, d: M.category_performance(s["products"], s["order_items"]),
                             category_performance_suite),
}


def run_check_suite(name: str, mart: DataFrame, sources: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    return _label(name, mart, MARTS[name][1](mart, sources, as_of))


def checks_apart(name: str, mart: DataFrame, sources: Mapping[str, DataFrame], as_of: dt.date) -> list[DataFrame]:
    """The suite's checks as one report each, to find those that can't run."""
    return [_label(name, mart, [check]) for check in MARTS[name][1](mart, sources, as_of)]


def all_check_suites(sources: Mapping[str, DataFrame], as_of: dt.date,
                     marts: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """All eight suites (52 checks) over marts built from ``sources`` (or given)."""
    built = dict(marts or {})
    parts = []
    for name, (build, _) in MARTS.items():
        mart = built.get(name)
        if mart is None:
            mart = build(sources, as_of)
        parts.append(run_check_suite(name, mart, sources, as_of))
    return reduce(DataFrame.unionByName, parts)
