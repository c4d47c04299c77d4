"""Guarded loads with snapshot and rollback, and business-rule runs.

``run_etl`` is the load job: snapshot the target, transform the source, stage the
result, guard it, append it and record an audit row. On any failure the target is
restored from the snapshot (or left empty when the run created it) and the audit
row records the error. The staged result is the exact set of rows the run appended.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.functions.columns import ntz
from pyspark.sql import types as T

from verilake.operators.loads import (as_loaded_orders, conform_to_schema, guard_report, latest_versions, merge_latest,
                                      rows_after, rows_missed, split_rejects)
from verilake.plans.records import RunHistory
from verilake.session import utc_now
from verilake.sources import files
from verilake.sources.layers import LayeredTable

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("source_table", T.StringType()),
    T.StructField("target_table", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("records_processed", T.LongType()), T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("warnings", T.ArrayType(T.StringType())), T.StructField("error_message", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("finished_at", T.TimestampNTZType()),
])


class GuardError(RuntimeError):
    """The transformed result must not be written."""


@dataclass
class LoadOutcome:
    status: str
    rows: DataFrame | None
    audit: DataFrame
    error: str | None = None
    warnings: list[str] = field(default_factory=list)


def write_audit(spark: SparkSession, audit_path: str, row: dict) -> DataFrame:
    audit = spark.createDataFrame([row], AUDIT_SCHEMA)
    files.append_table(audit, audit_path)
    return audit


def run_etl(spark: SparkSession, source: DataFrame, transform: Callable[[DataFrame], DataFrame],
            target_path: str, work_path: str, run_id: str, audit_path: str,
            source_name: str = "source", target_name: str = "target",
            allow_empty: bool = False, fail_after_write: Callable[[], None] | None = None,
            history: RunHistory | None = None, rule_name: str | None = None) -> LoadOutcome:
    """Snapshot, transform, stage, guard, append and audit one load.

    With a ``history`` the load is also recorded there under ``rule_name``, failed or not.

    ``work_path`` is a shared folder for this run's snapshot and staged result.
    ``fail_after_write`` is a hook that runs after the append, so callers can check
    that a late failure still rolls the target back.
    """
    started, clock = utc_now(), time.monotonic()
    complete = history.start_load(rule_name or target_name, source_name, target_name) if history else None
    existed = files.table_exists(spark, target_path)
    snapshot_path = f"{work_path}/{files.snapshot_name(target_name, started)}"
    staged_path = f"{work_path}/staged"
    warnings: list[str] = []
    rows_out = 0
    snapshot_taken = False
    try:
        if existed:
            files.snapshot_table(spark, target_path, snapshot_path)
            snapshot_taken = True
        result = source.transform(transform)
        result.write.mode("errorifexists").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        report = guard_report(source, staged).first()
        rows_out = int(report["rows_out"])
        if report["status"] == "ERROR" and not allow_empty:
            raise GuardError("transformation produced no rows")
        warnings = [f"column {c} is null in every row" for c in report["null_columns"]]
        files.append_table(staged, target_path)
        if fail_after_write is not None:
            fail_after_write()
        status, error, rows = "SUCCESS", None, staged
    except Exception as exc:
        status, error, rows = "FAILED", f"{type(exc).__name__}: {exc}", None
        try:
            if snapshot_taken:
                files.restore_snapshot(spark, target_path, snapshot_path)
            elif not existed and files.table_exists(spark, target_path):
                files.empty_table(spark, target_path, spark.read.parquet(target_path).schema)
        except Exception as restore_exc:
            error += f"; restore failed: {type(restore_exc).__name__}: {restore_exc}"
    audit = write_audit(spark, audit_path, {
        "run_id": run_id, "source_table": source_name, "target_table": target_name, "status": status,
        "records_processed": rows_out if status == "SUCCESS" else 0,
        "duration_seconds": time.monotonic() - clock, "warnings": warnings, "error_message": error,
        "started_at": started, "finished_at": utc_now()})
    if complete:
        complete(rows_out, error)
    return LoadOutcome(status, rows, audit, error, warnings)


@dataclass(frozen=True)
class BusinessRule:
    """A load described as SQL over named source tables into a target schema."""
    rule_id: str
    rule_name: str
    source_tables: tuple[str, ...]
    target_table: str
    transformation_sql: str
    target_schema: str
    validation_sql: str | None = None
    description: str = ""


def run_rule(spark: SparkSession, rule: BusinessRule, tables: Mapping[str, DataFrame],
             target_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Expose the source tables to the rule's SQL under their names, run it, conform the
    result to the target schema and append the accepted rows to the target. Rows whose
    values do not fit go to ``rejects_path`` with the offending columns named.

    Returns (target after the run, rejected rows)."""
    for name in rule.source_tables:
        tables[name].createOrReplaceTempView(name)
    result = spark.sql(rule.transformation_sql)
    schema = spark.createDataFrame([], rule.target_schema).schema
    conformed = files.staged(conform_to_schema(result, schema, reason="rejected_columns"), rule.rule_id)
    accepted, rejected = split_rejects(conformed, "rejected_columns")
    files.append_table(accepted, target_path)
    rejected.write.mode("append").parquet(rejects_path)
    return spark.read.parquet(target_path), spark.read.parquet(rejects_path)


def append_orders_since(spark: SparkSession, orders: DataFrame, target_path: str, since: datetime,
                        loaded_at: datetime, load_batch_id: int) -> DataFrame:
    """Append the orders updated at or after ``since`` to the warehouse copy (created if
    missing) in its columns, and return the target. Appending never merges or removes."""
    new_rows = as_loaded_orders(orders.where(F.col("updated_at") >= ntz(since)), loaded_at, load_batch_id)
    files.append_table(new_rows, target_path)
    return spark.read.parquet(target_path)


# A look-back without a limit.
WHOLE_HISTORY = timedelta.max


def _unloaded_rows(source: DataFrame, target: DataFrame | None, mark: datetime | None, keys: Sequence[str] | None,
                   tracking_column: str, look_back: timedelta | None) -> DataFrame:
    """Source rows after the target's high-water mark, and with ``look_back`` those before it that the target missed."""
    if look_back is None or mark is None:
        return rows_after(source, tracking_column, mark)
    if not keys:
        raise ValueError("a look-back needs keys to tell which rows the target has")
    return rows_missed(source, target, keys, tracking_column, None if look_back == WHOLE_HISTORY else mark - look_back)


def incremental_load(spark: SparkSession, source: DataFrame, target_path: str, staging_path: str,
                     prepare: Callable[[DataFrame], DataFrame], keys: list[str] | None,
                     tracking_column: str = "updated_at", ties: Sequence[str] = (),
                     look_back: timedelta | None = None) -> DataFrame:
    """Bring a keyed target up to date from a source; return the target's rows.

    The high-water mark is the target's greatest tracking value (one scalar read back
    to the driver, so the source filter becomes a literal the parquet scan can use).
    Source rows strictly above it are prepared into the target's columns and merged by
    key, the greatest tracking value winning, and exact repeats collapse. The whole merged
    table is staged and then replaces the target; for large targets see ``layered_load``.

    ``ties`` order the target's versions of a key that share a tracking value.

    With ``look_back`` rows that reached the source late are found too: those up to that long
    before the mark (``WHOLE_HISTORY``: at any time) that the target lacks or holds in an
    earlier version.

    Without ``keys`` there is nothing to merge on: the new rows are appended.
    """
    exists = files.table_exists(spark, target_path)
    target = spark.read.parquet(target_path) if exists else None
    mark = target.agg(F.max(tracking_column)).first()[0] if exists else None
    new_rows = prepare(_unloaded_rows(source, target, mark, keys, tracking_column, look_back))
    if not keys:
        files.append_table(new_rows, target_path)
        return spark.read.parquet(target_path)
    if target is None:
        target = spark.createDataFrame([], new_rows.schema)
    return files.staged_overwrite(merge_latest(target, new_rows, keys, tracking_column, ties), target_path, staging_path)


def layered_load(source: DataFrame, table: LayeredTable, prepare: Callable[[DataFrame], DataFrame],
                 tracking_column: str = "updated_at", ties: Sequence[str] = (), look_back: timedelta | None = None) -> int:
    """``incremental_load`` into a layered table; returns the number of rows it added or replaced.

    The load writes only those rows, whatever the table's size, and a rerun without new source rows writes
    nothing. Layers that have grown to a good part of the table are folded into it afterwards.
    """
    mark = table.greatest(tracking_column)
    target = table.read() if look_back is not None and mark is not None else None
    new_rows = prepare(_unloaded_rows(source, target, mark, table.keys, tracking_column, look_back))
    loaded = table.add(latest_versions(new_rows, table.keys, tracking_column, ties))
    table.compact()
    return loaded


def rule_transform(spark: SparkSession, rule: BusinessRule, tables: Mapping[str, DataFrame],
                   work_path: str) -> Callable[[DataFrame], DataFrame]:
    """The rule as a load transform: its SQL over the source tables (exposed under their
    names), conformed to the target schema. The result is computed once, into
    ``{work_path}/conformed``; rows with values that don't fit go to ``{work_path}/rejects``
    with their reasons, and the others are the transform's result."""
    def transform(_source: DataFrame) -> DataFrame:
        for name in rule.source_tables:
            tables[name].createOrReplaceTempView(name)
        schema = spark.createDataFrame([], rule.target_schema).schema
        conformed = conform_to_schema(spark.sql(rule.transformation_sql), schema, reason="rejected_columns")
        conformed.write.mode("errorifexists").parquet(f"{work_path}/conformed")
        accepted, rejected = split_rejects(spark.read.parquet(f"{work_path}/conformed"), "rejected_columns")
        rejected.write.mode("errorifexists").parquet(f"{work_path}/rejects")
        return accepted
    return transform


def run_rule_guarded(spark: SparkSession, rule: BusinessRule, tables: Mapping[str, DataFrame], target_path: str,
                     work_path: str, run_id: str, audit_path: str, history: RunHistory | None = None) -> LoadOutcome:
    """Run a rule as a guarded load: snapshot, rule SQL, conform, guard, append, audit,
    and restore on failure, which includes SQL that doesn't run. Rejected rows are
    written to ``{work_path}/rejects``."""
    return run_etl(spark, tables[rule.source_tables[0]], rule_transform(spark, rule, tables, work_path), target_path,
                   work_path, run_id, audit_path, source_name=",".join(rule.source_tables),
                   target_name=rule.target_table, history=history, rule_name=rule.rule_name)
