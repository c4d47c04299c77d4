"""Micro-batch loads: read a folder of files as a stream, transform and guard each
batch, and append it to a target with exactly-once effect.

Each micro-batch is written to its own folder ``batch_id=<n>`` under the target with
overwrite mode. If the job stops at any point, including in the middle of a write,
Spark replays the unfinished batch from the checkpoint with the same id on restart,
and the replay overwrites that batch's folder instead of adding a second copy.
Readers of the target see the union of all batch folders.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verilake.operators.loads import guard_report
from verilake.session import utc_now
from verilake.streaming.file_stream import StreamError, consume_files

BATCH_AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("null_columns", T.ArrayType(T.StringType())),
    T.StructField("written_at", T.TimestampNTZType()),
])


# One row per run of the stream: totals over all batches written so far.
RUN_AUDIT_SCHEMA = T.StructType([
    T.StructField("finished_at", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("batches_written", T.LongType()), T.StructField("rows_appended", T.LongType()),
    T.StructField("duration_seconds", T.DoubleType()), T.StructField("error_message", T.StringType()),
])


class BatchGuardError(RuntimeError):
    """A micro-batch failed its guard; the stream stops before writing it."""


def batch_writer(target_path: str, audit_path: str, transform: Callable[[DataFrame], DataFrame],
                 allow_empty: bool = True) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function: transform, guard, write the batch folder, then its audit row.
    The batch (at most ``maxFilesPerTrigger`` files) is kept in memory while it is
    written and counted, so its files are read once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            result = batch.transform(transform)
            folder = f"{target_path}/batch_id={batch_id}"
            result.write.mode("overwrite").parquet(folder)
            written = spark.read.parquet(folder)
            report = guard_report(batch, written).first()
            if report["status"] == "ERROR" and not allow_empty and report["rows_in"] > 0:
                raise BatchGuardError(f"batch {batch_id} produced no rows")
            audit = spark.createDataFrame([(batch_id, report["rows_in"], report["rows_out"], report["status"],
                                            list(report["null_columns"]), utc_now())], BATCH_AUDIT_SCHEMA)
            audit.write.mode("overwrite").parquet(f"{audit_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def micro_batch_load(spark: SparkSession, source_path: str, schema: T.StructType, target_path: str,
                     checkpoint_path: str, audit_path: str, transform: Callable[[DataFrame], DataFrame],
                     max_files_per_trigger: int = 1, allow_empty: bool = True,
                     timeout_seconds: float | None = None) -> dict:
    """Consume every file now present under ``source_path`` (trigger ``availableNow``),
    then stop. A failing batch stops the stream; earlier batches stay. A run that
    ``timeout_seconds`` cuts short is a failed one; the next run goes on from there. Each run appends
    an audit row to ``{audit_path}_runs`` with its status and the batches and rows
    written so far, and returns its status, error and duration."""
    started = time.monotonic()
    error = None
    try:
        consume_files(spark, source_path, schema, batch_writer(target_path, audit_path, transform, allow_empty), checkpoint_path,
                      max_files_per_trigger, timeout_seconds)
    except StreamError as exc:
        error = str(exc)
    outcome = {"status": "FAILED" if error else "SUCCESS", "error": error,
               "duration_seconds": time.monotonic() - started}
    totals = load_audit(spark, audit_path).first() if _has_rows(spark, audit_path) else None
    run = spark.createDataFrame([(utc_now(), outcome["status"], totals["batches_written"] if totals else 0,
                                  totals["rows_appended"] if totals else 0, outcome["duration_seconds"], error)],
                                RUN_AUDIT_SCHEMA)
    run.write.mode("append").parquet(f"{audit_path}_runs")
    return outcome


def _has_rows(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(BATCH_AUDIT_SCHEMA).parquet(path).limit(1).count()
        return True
    except Exception:
        return False


def load_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """One row: micro-batches written and total rows appended, from the batch audit rows."""
    audit = spark.read.schema(BATCH_AUDIT_SCHEMA).parquet(audit_path)
    return audit.agg(F.count(F.lit(1)).alias("batches_written"),
                     F.coalesce(F.sum("rows_out"), F.lit(0)).cast("bigint").alias("rows_appended"))


def read_target(spark: SparkSession, target_path: str) -> DataFrame:
    """The target's rows without the batch folder column."""
    return spark.read.parquet(target_path).drop("batch_id")


def with_net_amount(orders: DataFrame) -> DataFrame:
    """Row-local order transform: keep rows with an order id and add the net amount."""
    return (orders.where(F.col("order_id").isNotNull())
            .withColumn("net_amount", (F.col("total_amount") - F.col("discount_amount")).cast("decimal(13,2)")))
