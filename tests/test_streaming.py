"""Streams: micro-batch loads and job runs, including restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from verilake.operators.history import job_runs
from verilake.operators.loads import merge_rollups, order_rollup
from verilake.sources.layers import LayeredTable
from verilake.streaming import job_stream, order_stream, totals_stream

T0 = dt.datetime(2024, 3, 1)
ORDERS = "order_id bigint, total_amount decimal(12,2), discount_amount decimal(10,2), note string"
EVENTS = ("event_id bigint, job_id string, event_type string, rule_name string, source_table string, "
          "target_table string, event_time timestamp_ntz, received_at timestamp_ntz, records_processed bigint, "
          "duration_seconds double, success boolean, batch_count int, error_message string")


def write_file(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_micro_batch_load_resumes_without_repeats(spark, scratch):
    src, tgt, ckpt, audit = (f"{scratch}/{n}" for n in ("src", "tgt", "ckpt", "audit"))
    write_file(spark, [(1, Decimal("10.00"), Decimal("1.00"), "a"), (None, Decimal("1.00"), None, "dropped")],
               ORDERS, src)
    write_file(spark, [(2, Decimal("5.00"), None, "b")], ORDERS, src)
    schema = spark.createDataFrame([], ORDERS).schema
    first = order_stream.micro_batch_load(spark, src, schema, tgt, ckpt, audit, order_stream.with_net_amount)
    assert first["status"] == "SUCCESS"
    assert order_stream.read_target(spark, tgt).count() == 2
    # A restart with nothing new changes nothing; new files are picked up exactly once.
    order_stream.micro_batch_load(spark, src, schema, tgt, ckpt, audit, order_stream.with_net_amount)
    write_file(spark, [(3, Decimal("7.00"), Decimal("2.00"), "c")], ORDERS, src)
    order_stream.micro_batch_load(spark, src, schema, tgt, ckpt, audit, order_stream.with_net_amount)
    out = {r.order_id: r for r in order_stream.read_target(spark, tgt).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].net_amount == Decimal("9.00") and out[2].net_amount is None
    summary = order_stream.load_audit(spark, audit).first()
    assert summary.batches_written == 3 and summary.rows_appended == 3
    runs = spark.read.parquet(f"{audit}_runs").orderBy("finished_at").collect()
    assert [(r.status, r.batches_written, r.rows_appended) for r in runs] == [
        ("SUCCESS", 2, 2), ("SUCCESS", 2, 2), ("SUCCESS", 3, 3)]


def test_failing_batch_stops_and_keeps_earlier_batches(spark, scratch):
    src, tgt, ckpt, audit = (f"{scratch}/{n}" for n in ("src", "tgt", "ckpt", "audit"))
    write_file(spark, [(1, Decimal("1.00"), Decimal("0.00"), "ok")], ORDERS, src)
    write_file(spark, [(2, Decimal("1.00"), Decimal("0.00"), "bad")], ORDERS, src)
    schema = spark.createDataFrame([], ORDERS).schema

    def strict(df):
        return order_stream.with_net_amount(df).withColumn(
            "note", F.when(F.col("note") == "bad", F.raise_error(F.lit("bad row"))).otherwise(F.col("note")))
    run = order_stream.micro_batch_load(spark, src, schema, tgt, ckpt, audit, strict)
    assert run["status"] == "FAILED"
    assert [r.order_id for r in order_stream.read_target(spark, tgt).collect()] == [1]
    # The failed batch died in the middle of its write; a restart replays it once.
    again = order_stream.micro_batch_load(spark, src, schema, tgt, ckpt, audit, order_stream.with_net_amount)
    assert again["status"] == "SUCCESS"
    assert sorted(r.order_id for r in order_stream.read_target(spark, tgt).collect()) == [1, 2]
    assert order_stream.load_audit(spark, audit).first().batches_written == 2


def event(i, job, kind, at, received=None, success=True):
    done = kind == "complete"
    return (i, job, kind, "rule", "s", "t", at, received or at, 100 if done else None, 2.0 if done else None,
            success if done else None, 1 if done else None, None)


def test_job_runs_stream_handles_late_repeated_and_restart(spark, scratch):
    """Events out of order, repeated, without a partner, and a completion 40 days after its start."""
    ev, facts, ckpt = f"{scratch}/events", f"{scratch}/facts", f"{scratch}/ckpt"
    batches = [
        [event(1, "a", "start", T0), event(2, "b", "complete", T0 + dt.timedelta(hours=1))],
        [event(1, "a", "start", T0), event(3, "b", "start", T0, received=T0 + dt.timedelta(days=2, hours=23))],
        [event(5, "c", "start", T0 + dt.timedelta(days=3))],
        [event(6, "d", "complete", T0 + dt.timedelta(days=4))],
        [event(7, "e", "start", T0 + dt.timedelta(days=39)), event(4, "a", "complete", T0 + dt.timedelta(days=40), success=False)],
    ]
    schema = spark.createDataFrame([], EVENTS).schema
    for i, rows in enumerate(batches):
        write_file(spark, rows, EVENTS, ev)
        if i in (1, 4):
            job_stream.maintain_job_runs(spark, ev, schema, facts, ckpt)
    streamed = job_stream.current_runs(spark, facts)
    batch = job_runs(spark.createDataFrame([r for b in batches for r in b], EVENTS))
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())
    status = {r.job_id: r.status for r in streamed.collect()}
    assert status == {"a": "FAILED", "b": "SUCCESS", "c": "RUNNING", "e": "RUNNING"}


def test_rollup_stream_keeps_one_row_per_customer(spark, scratch):
    schema = "order_id bigint, customer_id bigint, total_amount decimal(12,2), order_date timestamp_ntz"
    batches = [[(1, 7, Decimal("10.00"), T0), (2, None, Decimal("1.00"), T0)], [(3, None, None, None)],
               [(4, 7, None, T0 - dt.timedelta(days=1)), (5, 8, None, None)],
               [(6, 7, Decimal("2.50"), T0 + dt.timedelta(days=1)), (7, 8, None, T0)]]
    struct = spark.createDataFrame([], schema).schema
    paths = [f"{scratch}/{name}" for name in ("rollup", "checkpoint")]
    for i, rows in enumerate(batches):
        write_file(spark, rows, schema, f"{scratch}/source")
        if i != 1:
            found = totals_stream.maintain_order_rollup(spark, f"{scratch}/source", struct, *paths)
            want = order_rollup(spark.createDataFrame([row for batch in batches[:i + 1] for row in batch], schema))
            assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    # A run that stopped between writing a batch and noting it in the checkpoint gives the batch again.
    repeat = totals_stream.totals_writer(paths[0], ["customer_id"], order_rollup, merge_rollups, paths[1])
    repeat(spark.createDataFrame(batches[3], schema), 3)
    assert sorted(map(tuple, LayeredTable(spark, paths[0], ["customer_id"]).read().collect())) == sorted(map(tuple, want.collect()))
