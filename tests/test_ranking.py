"""Distributed positions and dense ranks against a brute-force ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from verilake.functions.ranking import with_dense_rank, with_positions
from verilake.operators.derived import expand_order_items


@pytest.fixture(params=["true", "false"])
def reuse(spark, request):
    """Runs a test with and without the reuse of equal exchanges."""
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_large_tables_with_further_columns_are_numbered_whole(spark, reuse):
    n = 40_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.concat(F.lit("name "), "id").alias("text")).repartition(9)
    rows = with_positions(df, ["k"]).select("k", "position", "text").collect()
    assert all(r.position == r.k + 1 and r.text for r in rows) and len(rows) == n
    ranks = with_dense_rank(df.withColumn("v", F.expr("k div 2")), "v", "rank").select("v", "rank", "text").collect()
    assert all(r.rank == n // 2 - r.v for r in ranks) and len(ranks) == n


def test_order_lines_take_the_product_at_their_position(spark, reuse):
    n = 40_000
    products = spark.range(n).select((F.col("id") * 3 + 5).alias("product_id"), F.lit(2).cast("decimal(10,2)").alias("unit_price"))
    lines = expand_order_items(spark.range(1, 20_001).withColumnRenamed("id", "order_id"), products).collect()
    assert len(lines) == 60_000
    assert all(r.product_id == r.order_id * r.line_number % n * 3 + 5 for r in lines)


def test_positions_are_consecutive_and_ordered(spark):
    keys = random.Random(3).sample(range(100_000), 5_000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    rows = with_positions(df, ["k"]).collect()
    assert sorted(r.position for r in rows) == list(range(1, 5_001))
    assert [r.k for r in sorted(rows, key=lambda r: r.position)] == sorted(keys)


def brute_dense_rank(values, descending=True):
    distinct = sorted({v for v in values if v is not None}, reverse=descending)
    ranks = {v: i + 1 for i, v in enumerate(distinct)}
    if None in values:
        ranks[None] = len(distinct) + 1 if descending else 1
    return ranks


def test_dense_rank_overall_and_within_groups(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 40) if i % 17 else None) for i in range(2_000)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(5)
    overall = {r.id: r.rank for r in with_dense_rank(df, "v", "rank").collect()}
    expected = brute_dense_rank([v for _, _, v in rows])
    assert overall == {i: expected[v] for i, _, v in rows}
    grouped = {r.id: r.rank for r in with_dense_rank(df, "v", "rank", group="g").collect()}
    for g in ("a", "b", None):
        ranks = brute_dense_rank([v for _, gg, v in rows if gg == g])
        assert all(grouped[i] == ranks[v] for i, gg, v in rows if gg == g)
