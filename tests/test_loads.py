"""Writes: append, snapshot and restore, guarded loads with rollback, incremental merges."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from verilake.jobs.loads import load_order_history
from verilake.operators.loads import ForeignKey, as_loaded_orders, map_groups, order_rollup, with_broken_keys
from verilake.plans import etl
from verilake.sources import files
from verilake.sources.layers import LayeredTable

T0 = dt.datetime(2024, 12, 1)
ORDERS = ("order_id bigint, customer_id bigint, order_date timestamp_ntz, order_status string, "
          "total_amount decimal(12,2), discount_amount decimal(10,2), tax_amount decimal(10,2), "
          "shipping_cost decimal(8,2), payment_method string, updated_at timestamp_ntz")


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def order(i, customer=1, updated=T0, amount="10.00", shipping="5.5"):
    return (i, customer, T0, "delivered", Decimal(amount), Decimal("0.00"), Decimal("1.00"),
            None if shipping is None else Decimal(shipping), "paypal", updated)


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_creates_then_appends(spark, scratch):
    target = f"{scratch}/t"
    first = as_loaded_orders(orders(spark, [order(1), order(2, shipping=None)]), T0, 1)
    files.append_table(first, target)
    files.append_table(first, target)
    out = spark.read.parquet(target)
    assert out.count() == 4
    assert {r.shipping_cost for r in out.collect()} == {"5.50", None}


def test_snapshot_then_restore_undoes_an_append(spark, scratch):
    target = f"{scratch}/t"
    base = as_loaded_orders(orders(spark, [order(1), order(1), order(2)]), T0, 1)
    base.write.parquet(target)
    before = multiset(spark.read.parquet(target))
    snap = f"{scratch}/{files.snapshot_name('t', dt.datetime(2024, 1, 2, 3, 4, 5))}"
    assert snap.endswith("t_snapshot_20240102_030405")
    files.snapshot_table(spark, target, snap)
    files.append_table(as_loaded_orders(orders(spark, [order(3)]), T0, 2), target)
    assert spark.read.parquet(target).count() == 4
    assert multiset(files.restore_snapshot(spark, target, snap)) == before
    assert multiset(spark.read.parquet(snap)) == before


def test_failed_load_restores_target_and_audits(spark, scratch):
    target, audit = f"{scratch}/t", f"{scratch}/audit"
    source = orders(spark, [order(1), order(2, customer=2)])
    etl.run_etl(spark, source, order_rollup, target, f"{scratch}/w1", "r1", audit)
    before = multiset(spark.read.parquet(target))

    def fail():
        raise RuntimeError("disk full")
    outcome = etl.run_etl(spark, source, order_rollup, target, f"{scratch}/w2", "r2", audit, fail_after_write=fail)
    assert outcome.status == "FAILED" and "disk full" in outcome.error
    assert multiset(spark.read.parquet(target)) == before
    rows = {r.run_id: r for r in spark.read.parquet(audit).collect()}
    assert rows["r1"].status == "SUCCESS" and rows["r1"].records_processed == 2
    assert rows["r2"].status == "FAILED" and rows["r2"].records_processed == 0


def test_empty_result_fails_the_guard_and_leaves_new_target_empty(spark, scratch):
    target = f"{scratch}/t"
    source = orders(spark, [order(1, customer=None)])
    outcome = etl.run_etl(spark, source, order_rollup, target, f"{scratch}/w", "r", f"{scratch}/a")
    assert outcome.status == "FAILED" and "no rows" in outcome.error
    assert not files.table_exists(spark, target) or spark.read.parquet(target).count() == 0


def test_all_null_column_only_warns(spark, scratch):
    source = orders(spark, [order(1)]).withColumn("order_date", F.lit(None).cast("timestamp_ntz"))
    outcome = etl.run_etl(spark, source, order_rollup, f"{scratch}/t", f"{scratch}/w", "r", f"{scratch}/a")
    assert outcome.status == "SUCCESS" and outcome.warnings == ["column last_order_date is null in every row"]
    assert outcome.rows.count() == 1


def test_incremental_merge_and_rerun(spark, scratch):
    target = f"{scratch}/t"
    old = as_loaded_orders(orders(spark, [order(1), order(1), order(2, amount="20.00")]), T0, 1)
    old.write.parquet(target)
    later = T0 + dt.timedelta(days=2)
    source = orders(spark, [order(1), order(2, updated=later, amount="25.00"), order(3, updated=later)])

    def prepare(rows):
        return as_loaded_orders(rows, later, 2)
    merged = etl.incremental_load(spark, source, target, f"{scratch}/s1", prepare, ["order_id"])
    rows = {r.order_id: r for r in merged.collect()}
    assert sorted(rows) == [1, 2, 3] and merged.count() == 3
    assert rows[2].total_amount == Decimal("25.00") and rows[2].load_batch_id == 2
    assert rows[1].load_batch_id == 1
    again = etl.incremental_load(spark, source, target, f"{scratch}/s2", prepare, ["order_id"])
    assert multiset(again) == multiset(spark.read.parquet(f"{scratch}/s1"))


def test_incremental_into_missing_target_loads_everything(spark, scratch):
    source = orders(spark, [order(1), order(2)])
    merged = etl.incremental_load(spark, source, f"{scratch}/new", f"{scratch}/s", lambda r: as_loaded_orders(r, T0, 1),
                                  ["order_id"])
    assert merged.count() == 2


def test_rule_conforms_and_rejects(spark, scratch):
    rule = etl.BusinessRule("r", "r", ("src",), "tgt", "SELECT k, v FROM src", "k bigint, v decimal(4,2)")
    src = spark.createDataFrame([(1, "1.5"), (2, "12345"), (3, None)], "k int, v string")
    target, rejects = etl.run_rule(spark, rule, {"src": src}, f"{scratch}/t", f"{scratch}/r")
    assert sorted(r.k for r in target.collect()) == [1, 3]
    assert [(r.k, r.rejected_columns) for r in rejects.collect()] == [(2, ["v"])]


def test_snapshot_never_overwrites(spark, scratch):
    target = f"{scratch}/t"
    spark.range(3).write.parquet(target)
    files.snapshot_table(spark, target, f"{scratch}/snap")
    with pytest.raises(Exception):
        files.snapshot_table(spark, target, f"{scratch}/snap")


def test_layered_load_rewrites_no_stored_file(spark, scratch):
    table = LayeredTable(spark, f"{scratch}/t", ["order_id"])

    def load(source, batch, **options):
        return etl.layered_load(source, table, lambda rows: as_loaded_orders(rows, T0, batch), **options)
    assert load(orders(spark, [order(i) for i in range(1, 41)]), 1) == 40
    later, newest = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    before = {file: os.path.getmtime(file) for file in glob.glob(f"{scratch}/t/rows/*/*.parquet")}
    source = orders(spark, [order(1), order(5, updated=newest, amount="99.00"), order(5, updated=later), order(42, updated=newest)])
    assert load(source, 2) == 2
    rows = {r.order_id: r for r in table.read().collect()}
    assert sorted(rows) == [*range(1, 41), 42] and table.read().count() == 41
    assert rows[5].total_amount == Decimal("99.00") and rows[1].load_batch_id == 1
    assert {file: os.path.getmtime(file) for file in before} == before
    # A rerun finds nothing new; an order that arrived late is found by looking back.
    assert load(source, 3) == 0 and len(table.commits()) == 2
    assert load(orders(spark, [order(5, updated=later), order(50, updated=later)]), 4, look_back=dt.timedelta(days=2)) == 1
    assert {r.order_id: r.load_batch_id for r in table.read().collect()}[50] == 4


def test_incremental_without_keys_appends_only_new_rows(spark, scratch):
    target = f"{scratch}/t"
    as_loaded_orders(orders(spark, [order(1), order(2)]), T0, 1).write.parquet(target)
    later = T0 + dt.timedelta(days=1)
    source = orders(spark, [order(1), order(2, updated=later), order(3, updated=later)])
    out = etl.incremental_load(spark, source, target, f"{scratch}/s", lambda r: as_loaded_orders(r, later, 2), None)
    assert sorted(r.order_id for r in out.collect()) == [1, 2, 2, 3]
    again = etl.incremental_load(spark, source, target, f"{scratch}/s2", lambda r: as_loaded_orders(r, later, 3), None)
    assert again.count() == 4


def test_failed_snapshot_still_audits_and_keeps_target(spark, scratch):
    target, audit = f"{scratch}/t", f"{scratch}/a"
    source = orders(spark, [order(1)])
    etl.run_etl(spark, source, order_rollup, target, f"{scratch}/w", "r1", audit)
    before = multiset(spark.read.parquet(target))
    # The same work folder again: its staged copy already exists, so the load fails before writing.
    outcome = etl.run_etl(spark, source, order_rollup, target, f"{scratch}/w", "r2", audit)
    assert outcome.status == "FAILED" and "restore failed" not in outcome.error
    assert multiset(spark.read.parquet(target)) == before
    assert {r.run_id: r.status for r in spark.read.parquet(audit).collect()} == {"r1": "SUCCESS", "r2": "FAILED"}


def test_order_history_adds_only_new_and_ended_versions(spark, scratch):
    history = LayeredTable(spark, f"{scratch}/history", ["order_id", "valid_from"])
    day = [T0 + dt.timedelta(days=n) for n in range(3)]
    loaded = as_loaded_orders(orders(spark, [order(1), order(1), order(2, amount="1.00")]), T0, 1)

    def periods(rows):
        return {(r.order_id, r.valid_from, r.valid_to, r.is_current, r.total_amount) for r in load_order_history(
            orders(spark, rows), loaded, history).collect()}
    ten, one, two = Decimal("10.00"), Decimal("1.00"), Decimal("2.00")
    first = {(1, day[0], day[1], False, ten), (1, day[1], None, True, two), (2, day[0], None, True, ten)}
    assert periods([order(1, updated=day[1], amount="2.00"), order(2)]) == first
    assert periods([order(1, updated=day[1], amount="2.00"), order(2)]) == first and len(history.commits()) == 1
    later = periods([order(1, updated=day[1], amount="2.00"), order(2), order(2, updated=day[2], amount="1.00"), order(3)])
    assert later == first - {(2, day[0], None, True, ten)} | {(2, day[0], day[2], False, ten), (2, day[2], None, True, one),
                                                              (3, day[0], None, True, ten)}


def test_grouped_functions_see_whole_groups(spark):
    rows = spark.createDataFrame([(n % 7 or None, "x", n) for n in range(1000)], "a long, b string, n long").repartition(9)

    def summed(group):
        return pa.table({"a": group["a"][:1], "rows": [len(group)], "total": [pc.sum(group["n"]).as_py()]})
    found = map_groups(rows, ["a", "b"], summed, "a long, rows long, total long")
    assert {tuple(row) for row in found.collect()} == {(a, len(range(a, 1000, 7)), sum(range(a, 1000, 7))) for a in range(1, 7)}


def test_rows_that_depend_on_a_broken_row_are_broken(spark):
    tables = {"parents": spark.createDataFrame([(1, None), (2, 1), (3, 9)], "id long, up long"),
              "children": spark.createDataFrame([(1, 3, 1), (2, 2, 4), (3, 3, 7), (4, None, None)], "id long, parent long, other long"),
              "grand": spark.createDataFrame([(1, 1), (2, 4)], "id long, child long")}
    tables = {"roots": spark.createDataFrame([(1,)], "id long")} | tables
    keys = [ForeignKey("parents", "up", "roots"), ForeignKey("children", "other", "roots"), ForeignKey("children", "parent", "parents"),
            ForeignKey("grand", "child", "children")]
    judged = with_broken_keys(tables, keys, lambda name, rows: rows)
    assert {name: {row.id: row.broken_keys for row in df.collect() if row.broken_keys} for name, df in judged.items()} == {
        "roots": {}, "parents": {3: ["up"]}, "children": {1: ["parent"], 2: ["other"], 3: ["parent", "other"]}, "grand": {1: ["child"]}}
