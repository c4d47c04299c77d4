"""Bringing stored marts up to date from the rows that arrived since they were written.

A refresh works out which keys of a mart the new rows can touch (customers, products, days,
months, orders or categories) and rebuilds only those, from source tables cut down to what they
need. The rebuilt rows are compared with the stored ones, and only rows that differ are written, as
a new layer of the mart's table. So the work follows the new rows, and stored files stay as they are.

Ranks, shares and scores compare a row with all others. The marts of products and categories
keep the figures behind them, so a refresh ranks the stored figures again without reading old order lines.

New rows may be late: an old day or month changes like any other. Sources only gain rows, so no mart
row disappears.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.operators import marts as M
from verilake.plans.suites import MARTS
from verilake.sources.files import in_stored_types, staged
from verilake.sources.layers import LayeredTable, changed_rows

Tables = Mapping[str, DataFrame]

MART_KEYS = {
    "customer_summary": ["customer_id"],
    "product_performance": ["product_id"],
    "daily_sales_summary": ["sales_date"],
    "monthly_sales_summary": ["year_month"],
    "financial_reconciliation": ["reconciliation_date", "payment_gateway"],
    "inventory_status": ["product_id"],
    "customer_orders_fact": ["fact_id"],
    "category_performance": ["category"],
}


def _keys(*parts: DataFrame) -> DataFrame:
    """The distinct non-null values of one-column tables, stored, as a refresh reads them several times."""
    name = parts[0].columns[0]
    return staged(reduce(DataFrame.union, parts).where(F.col(name).isNotNull()).distinct(), f"touched_{name}")


def _of(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` that belong to ``keys``."""
    return df.join(keys, keys.columns, "left_semi")


def _touched_orders(new: Tables) -> DataFrame:
    """Orders that are new or have new lines."""
    return _keys(new["shop_orders"].select("order_id"), new["order_items"].select("order_id"))


def _touched_products(sources: Tables, new: Tables) -> DataFrame:
    """Products that are new, have new lines, or have lines whose order is new."""
    return _keys(new["products"].select("product_id"), new["order_items"].select("product_id"),
                 _of(sources["order_items"], new["shop_orders"].select("order_id")).select("product_id"))


def _customers(sources: Tables, new: Tables, stored: DataFrame, as_of: dt.date) -> DataFrame:
    customers = _keys(new["customers"].select("customer_id"),
                      _of(sources["shop_orders"], _touched_orders(new)).select("customer_id"))
    orders = _of(sources["shop_orders"], customers)
    return M.customer_summary(_of(sources["customers"], customers), orders, _of(sources["order_items"], orders.select("order_id")))


def _with_stored(figures: DataFrame, stored: DataFrame, key: DataFrame) -> DataFrame:
    """Newly computed figures, and those that the mart keeps for all other keys."""
    kept = stored.join(key, key.columns, "left_anti").select(*figures.columns)
    return staged(figures.unionByName(kept), "figures")


def _products(sources: Tables, new: Tables, stored: DataFrame, as_of: dt.date) -> DataFrame:
    products = _touched_products(sources, new)
    lines = _of(sources["order_items"], products)
    figures = M.product_figures(_of(sources["products"], products), lines, _of(sources["shop_orders"], lines.select("order_id")))
    return M.ranked_products(_with_stored(figures, stored, products))


def _categories(sources: Tables, new: Tables, stored: DataFrame, as_of: dt.date) -> DataFrame:
    products = _keys(new["products"].select("product_id"), new["order_items"].select("product_id"))
    categories = _keys(_of(sources["products"], products).select("category"))
    catalogue = _of(sources["products"], categories)
    figures = M.category_figures(catalogue, _of(sources["order_items"], catalogue.select("product_id")))
    return M.ranked_categories(_with_stored(figures, stored, categories))


def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull()).withColumn("sales_date", F.to_date("order_date"))


def _touched_days(sources: Tables, new: Tables) -> DataFrame:
    """Days whose orders changed, and days that lose a new customer to an earlier order that arrived late."""
    orders = _dated(sources["shop_orders"])
    arrived = new["shop_orders"].select("order_id").withColumn("arrived", F.lit(True))
    histories = _of(orders, _keys(new["shop_orders"].select("customer_id"))).join(arrived, "order_id", "left")
    firsts = histories.groupBy("customer_id").agg(
        F.min("sales_date").alias("first"), F.min(F.when(F.col("arrived").isNull(), F.col("sales_date"))).alias("sales_date"))
    return _keys(_of(orders, _touched_orders(new)).select("sales_date"), firsts.where("first < sales_date").select("sales_date"))


def _histories(orders: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` orders and all others of their customers, which tell who was new when."""
    customers = wanted.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return _of(orders, customers).unionByName(wanted.where(F.col("customer_id").isNull()).select(*orders.columns))


def _days(sources: Tables, new: Tables, stored: DataFrame, as_of: dt.date) -> DataFrame:
    last = F.lit(as_of).cast("date")
    orders = _dated(sources["shop_orders"])
    # The calendar grows at its start with a late order, and at its end with the report date.
    first = orders.where(F.col("sales_date") <= last).agg(F.min("sales_date").alias("first"))
    known = stored.agg(F.min("sales_date").alias("low"), F.max("sales_date").alias("high")).first()
    calendar = first.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", last)).alias("sales_date"))
    if known.low is not None:
        calendar = calendar.where((F.col("sales_date") < F.lit(known.low)) | (F.col("sales_date") > F.lit(known.high)))
    days = _keys(_touched_days(sources, new).where(F.col("sales_date") <= last), calendar)
    needed = _histories(sources["shop_orders"], _of(orders, days))
    return M.daily_sales_summary(needed, _of(sources["order_items"], _of(orders, days).select("order_id")), as_of, days)


def _months(sources: Tables, new: Tables, stored: DataFrame, as_of: dt.date) -> DataFrame:
    def month(days: DataFrame) -> DataFrame:
        return days.select(F.trunc("sales_date", "month").alias("month"))

    orders = _dated(sources["shop_orders"]).withColumn("month", F.trunc("sales_date", "month"))
    # A new product gives the months of its older lines a name and a category.
    named = _of(orders, _of(sources["order_items"], new["products"].select("product_id")).select("order_id"))
    changed = _keys(month(_touched_days(sources, new)), named.select("month"))
    # Growth compares a month with the one before.
    shown = _keys(changed, changed.select(F.add_months("month", 1).alias("month")))
    needed = _keys(shown, shown.select(F.add_months("month", -1).alias("month")))
    wanted = _of(orders, needed)
    mart = M.monthly_sales_summary(_histories(sources["shop_orders"], wanted), _of(sources["order_items"], wanted.select("order_id")),
                                   sources["products"])
    return mart.join(shown.select(F.date_format("month", "yyyy-MM").alias("year_month")), "year_month", "left_semi")


def _payments(sources: Tables, new: Tables, stored: DataFrame, as_of: dt.date) -> DataFrame:
    def dated(payments: DataFrame) -> DataFrame:
        return payments.withColumn("day", F.to_date("transaction_date"))

    days = _keys(dated(new["payment_txns"]).select("day"))
    return M.financial_reconciliation(_of(dated(sources["payment_txns"]), days), as_of)


def _stock(sources: Tables, new: Tables, stored: DataFrame, as_of: dt.date) -> DataFrame:
    products = _keys(new["products"].select("product_id"), new["inventory_movements"].select("product_id"))
    return M.inventory_status(_of(sources["products"], products), _of(sources["inventory_movements"], products), as_of)


def _facts(sources: Tables, new: Tables, stored: DataFrame, as_of: dt.date) -> DataFrame:
    joined = _of(sources["shop_orders"], new["customers"].select("customer_id")).select("order_id")
    orders = _keys(_touched_orders(new), joined)
    return M.customer_orders_fact(_of(sources["shop_orders"], orders), _of(sources["order_items"], orders), sources["customers"])


# How to rebuild what new rows touch: from all sources, the new rows, the stored mart and the report date.
REBUILD: dict[str, Callable[[Tables, Tables, DataFrame, dt.date], DataFrame]] = {
    "customer_summary": _customers,
    "product_performance": _products,
    "daily_sales_summary": _days,
    "monthly_sales_summary": _months,
    "financial_reconciliation": _payments,
    "inventory_status": _stock,
    "customer_orders_fact": _facts,
    "category_performance": _categories,
}


def fitting(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    """The rows in the mart's declared types. A value that doesn't fit fails the job that writes them."""
    return in_stored_types(mart, spark.createDataFrame([], M.TARGET_SCHEMAS[name]).schema)


def mart_table(spark: SparkSession, root: str, name: str) -> LayeredTable:
    """The stored mart ``name`` under the folder ``root``."""
    return LayeredTable(spark, f"{root}/{name}", MART_KEYS[name])


def create_marts(spark: SparkSession, sources: Tables, as_of: dt.date, root: str) -> None:
    """Build every mart from ``sources`` and store it under ``root``, ready to be refreshed."""
    for name, (build, _) in MARTS.items():
        mart_table(spark, root, name).create(fitting(spark, build(sources, as_of), name))


def refresh_mart(spark: SparkSession, name: str, sources: Tables, new: Tables, as_of: dt.date, root: str) -> DataFrame:
    """Bring one stored mart up to date; return the rows added or changed as mart, row_key, change and changed_columns."""
    table, keys = mart_table(spark, root, name), MART_KEYS[name]
    stored = table.read()
    rebuilt = fitting(spark, REBUILD[name](sources, new, stored, as_of), name)
    changes = staged(changed_rows(rebuilt, stored, keys), f"{name}_changes")
    table.add(changes.drop("change", "changed_columns"))
    return changes.select(F.lit(name).alias("mart"), F.concat_ws("|", *[F.col(key).cast("string") for key in keys]).alias("row_key"),
                          "change", "changed_columns")


def refresh_marts(spark: SparkSession, sources: Tables, new: Tables, as_of: dt.date, root: str) -> DataFrame:
    """Bring all marts stored under ``root`` up to date.

    ``sources`` are the whole tables and ``new`` their rows that arrived since the marts were last written;
    rows given again do no harm. Returns one row for each mart row that was added or changed. Afterwards
    the marts equal marts built from the whole tables.
    """
    return reduce(DataFrame.unionByName, [refresh_mart(spark, name, sources, new, as_of, root) for name in REBUILD])
