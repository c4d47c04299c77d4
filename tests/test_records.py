"""Run history, quality scores and look-back loads on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from verilake.operators.history import latest_quality_score
from verilake.operators.loads import order_rollup
from verilake.operators.validation import count_mismatch
from verilake.plans import etl
from verilake.plans.records import RunHistory, record_quality_scores
from verilake.plans.scenarios import load_and_validate

DAY = dt.datetime(2025, 1, 1)
EVENTS = ("event_id long, job_id string, event_type string, rule_name string, source_table string, target_table string, "
          "event_time timestamp_ntz, received_at timestamp_ntz, records_processed long, duration_seconds double, "
          "success boolean, batch_count int, error_message string")
TESTS = "run_id long, rule_name string, run_time timestamp_ntz, total_tests int, passed int, failed int, errors int, duration_seconds double"


def test_history_keeps_good_and_failed_runs(spark, scratch):
    events, tests = f"{scratch}/events", f"{scratch}/tests"
    spark.createDataFrame([], EVENTS).write.parquet(events)
    old = (7, "good", DAY, 3, 3, 0, 0, 1.0)
    spark.createDataFrame([old, old], TESTS).write.parquet(tests)
    history = RunHistory(spark, events, tests)
    checks = spark.createDataFrame([(True,), (False,), (True,)], "passed boolean")
    assert history.record_load("good", "a", "b", lambda: (5, "stored")) == "stored"
    history.record_suite("good", lambda: checks)
    assert history.record_load("bad", "a", "b", lambda: 1 / 0) is None
    history.record_load("unchecked", "a", "b", lambda: (1, "stored"))
    history.record_suite("unchecked", lambda: checks.select("missing"))
    assert sorted(map(tuple, history.report().collect())) == [
        ("bad", "FAILED", 0, None, None, None, None, 1, 0),
        ("good", "SUCCESS", 5, 3, 2, 1, 0, 1, 2),
        ("unchecked", "SUCCESS", 1, 1, 0, 0, 1, 1, 1)]


def test_only_checks_that_cannot_run_count_as_errors(spark, scratch):
    spark.createDataFrame([], EVENTS).write.parquet(f"{scratch}/events")
    spark.createDataFrame([], TESTS).write.parquet(f"{scratch}/tests")
    history = RunHistory(spark, f"{scratch}/events", f"{scratch}/tests")
    good, bad, broken = (spark.range(1).select(F.expr(text).alias("passed")) for text in ("id = 0", "id = 1", "1 / id = 1"))
    history.record_suite("suite", lambda: good.union(bad).union(broken), lambda: [good, bad, broken])
    verdicts = spark.createDataFrame([("PASS",), ("FAIL",), ("FAIL",), ("ERROR",)], "status string")
    assert history.record_scenarios("scenarios", lambda: verdicts).count() == 4
    assert history.record_scenarios("unable", lambda: verdicts.select("missing")) is None
    assert sorted(map(tuple, history.jobs().collect())) == [
        ("scenarios", "test", None, None, 4, 1, 2, 1), ("suite", "test", None, None, 3, 1, 1, 1), ("unable", "test", None, None, 1, 0, 0, 1)]


def test_loads_and_validations_record_themselves(spark, scratch):
    spark.createDataFrame([], EVENTS).write.parquet(f"{scratch}/events")
    spark.createDataFrame([], TESTS).write.parquet(f"{scratch}/tests")
    history = RunHistory(spark, f"{scratch}/events", f"{scratch}/tests")
    source = spark.createDataFrame([(1, 7, None, None)], "order_id long, customer_id long, total_amount int, order_date timestamp_ntz")
    verdicts = spark.createDataFrame([("r", "PASS")], "rule_name string, status string")

    def run(name, rows, validate):
        return [tuple(row) for row in load_and_validate(
            spark, lambda: etl.run_etl(spark, rows, order_rollup, f"{scratch}/{name}", f"{scratch}/{name}_work", name, f"{scratch}/audit",
                                       history=history, rule_name=name), validate, history, f"{name} checked").select("status", "error_message").collect()]
    assert run("good", source, lambda: verdicts) == [("COMPLETED", None)] * 2
    assert [status for status, _ in run("empty", source.limit(0), lambda: verdicts)] == ["FAILED", "SKIPPED"]
    stages = run("unchecked", source, lambda: verdicts.select("missing"))
    assert [status for status, _ in stages] == ["COMPLETED", "FAILED"] and "missing" in stages[1][1]
    assert sorted(map(tuple, history.jobs().collect()), key=str) == [
        ("empty", "load", "FAILED", 0, None, None, None, None), ("good checked", "test", None, None, 1, 1, 0, 0),
        ("good", "load", "SUCCESS", 1, None, None, None, None), ("unchecked checked", "test", None, None, 1, 0, 0, 1),
        ("unchecked", "load", "SUCCESS", 1, None, None, None, None)]


def test_scores_join_the_history(spark, scratch):
    scores = "score_id long, table_name string, scored_at timestamp_ntz, quality_score double, metrics string"
    spark.createDataFrame([(9, "full", DAY, 1.0, None)], scores).write.parquet(f"{scratch}/scores")
    tables = {"full": spark.createDataFrame([(1, "a"), (2, "")], "k int, t string"),
              "worn": spark.createDataFrame([(1, None)] * 2, "k int, t string"), "empty": spark.createDataFrame([], "k int")}
    got = record_quality_scores(spark, tables, f"{scratch}/scores", f"{scratch}/measures", DAY + dt.timedelta(days=1))
    assert {tuple(r) for r in got.collect()} == {("full", 2, 0, 0, 100.0), ("worn", 2, 2, 1, 25.0), ("empty", 0, 0, 0, None)}
    latest = latest_quality_score(spark.read.parquet(f"{scratch}/scores"), DAY + dt.timedelta(days=1)).collect()
    assert {(r.table_name, r.quality_score) for r in latest} == {("full", 100.0), ("worn", 25.0), ("empty", None)}
    assert spark.read.parquet(f"{scratch}/scores").count() == 4


def test_look_back_finds_late_rows_once(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame([(k, DAY + dt.timedelta(days=d), note) for k, d, note in pairs], "k int, updated_at timestamp_ntz, note string")
    rows((1, 10, "old"), (2, 8, "old"), (3, 1, "old")).write.parquet(f"{scratch}/target")
    source = rows((1, 10, "same"), (2, 9, "newer"), (3, 2, "before"), (4, 8, "late"), (5, 11, "new"))
    def load(step, look_back):
        return {(r.k, r.note) for r in etl.incremental_load(spark, source, f"{scratch}/target", f"{scratch}/{step}", lambda r: r, ["k"],
                                                            look_back=look_back).collect()}
    near = {(1, "old"), (2, "newer"), (3, "old"), (4, "late"), (5, "new")}
    assert load(1, dt.timedelta(days=3)) == near
    assert load(2, dt.timedelta(days=3)) == near
    assert load(3, etl.WHOLE_HISTORY) == near - {(3, "old")} | {(3, "before")}


def test_aggregates_are_counted_at_their_own_grain(spark):
    orders = spark.createDataFrame([(i, i % 10 or None, 1, DAY) for i in range(100)],
                                   "order_id long, customer_id long, total_amount int, order_date timestamp_ntz")
    rollup = order_rollup(orders)
    assert count_mismatch(orders, rollup).count() == 1
    assert count_mismatch(orders, rollup, grain=["customer_id"]).count() == 0
