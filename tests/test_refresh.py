"""Layered tables, and marts brought up to date from arriving rows."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from verilake.operators import marts as M
from verilake.plans import mart_refresh
from verilake.plans.suites import MARTS
from verilake.session import work_root
from verilake.sources import files
from verilake.sources.layers import LayeredTable
from verilake.sources.tables import read_table

SCHEMA = "k int, part string, v long"
SOURCES = ("customers", "products", "shop_orders", "order_items", "payment_txns", "inventory_movements")
AS_OF = dt.date(2024, 12, 31)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_newer_layers_replace_rows_and_leave_files_alone(spark, scratch):
    table = LayeredTable(spark, f"{scratch}/t", ["k", "part"])
    table.create(spark.createDataFrame([(1, "a", 1), (1, None, 2), (2, "a", 3)], SCHEMA))
    stored = set(glob.glob(f"{scratch}/t/rows/*/*.parquet"))
    assert table.add(spark.createDataFrame([(1, None, 20), (3, "b", 4)], SCHEMA)) == 2
    assert table.add(spark.createDataFrame([(3, "b", 40)], SCHEMA), label="batch 1") == 1
    want = rows(spark.createDataFrame([(1, "a", 1), (1, None, 20), (2, "a", 3), (3, "b", 40)], SCHEMA))
    assert rows(table.read()) == want and table.greatest("v") == 40
    # A write repeated after a restart, one without rows, and one that died before it was committed change nothing.
    assert table.add(spark.createDataFrame([(3, "b", 99)], SCHEMA), label="batch 1") == 0
    assert table.add(spark.createDataFrame([], SCHEMA)) == 0
    spark.createDataFrame([(9, "z", 9)], SCHEMA).write.parquet(f"{scratch}/t/rows/died")
    assert rows(table.read()) == want and len(table.commits()) == 3
    assert table.compact(most_share=5) is False and table.compact(most_layers=1) is True
    assert rows(table.read()) == want and len(table.commits()) == 1
    assert table.add(spark.createDataFrame([(3, "b", 99)], SCHEMA), label="batch 1") == 0
    assert stored <= set(glob.glob(f"{scratch}/t/rows/*/*.parquet"))


def test_appended_rows_take_the_tables_types(spark, scratch):
    spark.createDataFrame([(1, "a")], "n long, t string").write.parquet(f"{scratch}/t")
    files.append_table(spark.createDataFrame([("b", 2)], "t string, n int"), f"{scratch}/t")
    assert all(spark.read.parquet(file).schema["n"].dataType.simpleString() == "bigint" for file in glob.glob(f"{scratch}/t/*.parquet"))
    spark.createDataFrame([(1,)], "n int").write.parquet(f"{scratch}/narrow")
    with pytest.raises(Exception, match="n can't hold 5000000000"):
        files.append_table(spark.createDataFrame([(5_000_000_000,)], "n long"), f"{scratch}/narrow")
    assert spark.read.parquet(f"{scratch}/narrow").count() == 1


def test_refreshed_marts_equal_rebuilt_ones(spark, data_root, scratch):
    """A tenth of every table's rows arrives late, whatever their dates, so each mart sees old days, customers and products change."""
    sources = {name: read_table(spark, f"{data_root}/sf0.001", name) for name in SOURCES}
    late = {name: F.pmod(F.xxhash64(df.columns[0]), F.lit(10)) == 0 for name, df in sources.items()}
    mart_refresh.create_marts(spark, {name: df.where(~late[name]) for name, df in sources.items()}, AS_OF, scratch)
    before = {name: mart_refresh.mart_table(spark, scratch, name).read() for name in MARTS}
    stored = set(glob.glob(f"{scratch}/*/rows/*/*.parquet"))
    new = {name: df.where(late[name]) for name, df in sources.items()}
    changes = mart_refresh.refresh_marts(spark, sources, new, AS_OF, scratch).toPandas()
    assert stored <= set(glob.glob(f"{scratch}/*/rows/*/*.parquet"))
    for name, (build, _) in MARTS.items():
        mart, keys = mart_refresh.mart_table(spark, scratch, name).read(), mart_refresh.MART_KEYS[name]
        want = mart_refresh.fitting(spark, build(sources, AS_OF), name)
        assert rows(mart) == rows(want), name
        listed = changes[changes.mart == name]
        old, now = ({"|".join(str(row[key]) for key in keys): row for row in df.collect()} for df in (before[name], want))
        assert set(listed.row_key[listed.change == "added"]) == set(now) - set(old), name
        assert {key: list(columns) for key, columns in zip(listed.row_key, listed.changed_columns)} == {
            key: [column for column in mart.columns if key in old and old[key][column] != row[column]]
            for key, row in now.items() if old.get(key) != row}, name
    nothing = {name: df.limit(0) for name, df in sources.items()}
    assert mart_refresh.refresh_marts(spark, sources, nothing, AS_OF, scratch).count() == 0


def test_a_mart_is_written_once_and_only_if_it_fits(spark, scratch):
    table = mart_refresh.mart_table(spark, scratch, "category_performance")
    mart = spark.createDataFrame([("Books", 3)], "category string, total_products int")
    for name, kind in (part.split(" ") for part in M.TARGET_SCHEMAS["category_performance"].split(", ")[2:]):
        mart = mart.withColumn(name, F.lit("7").cast("string" if kind == "string" else "decimal(38,2)"))
    copies = f"{work_root(spark).removeprefix('file:')}/verilake/staged/category_performance/*"
    before = glob.glob(copies)
    table.create(mart_refresh.fitting(spark, mart, "category_performance"))
    assert table.read().first().revenue_rank == 7 and glob.glob(copies) == before
    wrong = mart.withColumn("market_share_percent", F.lit("1000.00").cast("decimal(38,2)"))
    with pytest.raises(Exception, match="market_share_percent can't hold 1000.00"):
        table.create(mart_refresh.fitting(spark, wrong, "category_performance"))
    assert len(table.commits()) == 1 and table.read().count() == 1
