"""Analytics over the load and validation history tables.

Repeated log rows (same event, run or score id) are copies and count once. Per-rule
summaries use ``rollup`` so the overall row comes from the same aggregation; the
overall row has a null rule_name. Throughput is pooled (total rows over total
seconds), never a mean of per-run rates.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verilake.functions.columns import ntz, ratio


def job_runs(events: DataFrame) -> DataFrame:
    """One row per job with a start event: RUNNING until its completion arrives, then
    SUCCESS or FAILED. Completions without a start are dropped.

    A job has at most one distinct start and one distinct completion, and repeated
    events are exact copies, so one grouping by job id with conditional maxima pairs
    them: no de-duplication pass and no join, and map-side partial aggregation folds
    the copies before the shuffle.
    """
    return paired_runs(job_facts(events))


def job_facts(events: DataFrame) -> DataFrame:
    """What some of the events tell of each job: its start's and its completion's columns, null while unknown."""
    is_start = F.col("event_type") == "start"
    is_end = F.col("event_type") == "complete"

    def of(kind: Column, column: str) -> Column:
        return F.max(F.when(kind, F.col(column))).alias(column)
    return events.groupBy("job_id").agg(
        F.max(is_start).alias("started"),
        *[of(is_start, c) for c in ("rule_name", "source_table", "target_table")],
        F.max(F.when(is_start, F.col("event_time"))).alias("start_time"),
        F.max(F.when(is_end, F.col("event_time"))).alias("end_time"),
        *[of(is_end, c) for c in ("records_processed", "duration_seconds", "success", "batch_count")])


def merge_facts(facts: DataFrame) -> DataFrame:
    """Facts from several sets of events as one row per job."""
    return facts.groupBy("job_id").agg(*[F.max(c).alias(c) for c in facts.columns if c != "job_id"])


def paired_runs(facts: DataFrame) -> DataFrame:
    """The runs of all jobs whose start is known."""
    return finish_runs(facts.where("started"))


def finish_runs(paired: DataFrame) -> DataFrame:
    """Status and throughput for starts joined with their (possibly missing) completions."""
    done = F.col("end_time").isNotNull()
    status = (F.when(~done, "RUNNING").when(F.col("success") == F.lit(True), "SUCCESS").otherwise("FAILED"))
    duration = F.col("duration_seconds")
    rate = F.when(~done, F.lit(None)).when(
        duration > 0, F.col("records_processed").cast("double") / duration).otherwise(F.lit(0.0))
    return paired.select(
        "job_id", "rule_name", "source_table", "target_table", "start_time", "end_time",
        status.alias("status"), F.col("records_processed").cast("bigint"),
        duration.cast("double").alias("duration_seconds"), rate.cast("double").alias("records_per_second"),
        F.col("batch_count").cast("int"))


def finished(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status").isin("SUCCESS", "FAILED"))


def _rate(part: Column, whole: Column) -> Column:
    """part / whole * 100, rounded half-up in decimal, as a double."""
    return ratio(part * 100, whole).cast("double")


def etl_metrics_summary(runs: DataFrame) -> DataFrame:
    """Per rule and overall, over finished runs: counts, success rate, rows, seconds,
    pooled rows per second and the last end time."""
    agg = finished(runs).rollup("rule_name").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(F.col("status") == "SUCCESS").alias("successful_jobs"),
        F.count_if(F.col("status") == "FAILED").alias("failed_jobs"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0.0)).cast("double").alias("total_duration"),
        F.max("end_time").alias("last_execution"),
        F.grouping("rule_name").alias("_overall"))
    return agg.select(
        F.when(F.col("_overall") == 0, F.col("rule_name")).alias("rule_name"),
        F.col("total_jobs").cast("bigint"), F.col("successful_jobs").cast("bigint"),
        F.col("failed_jobs").cast("bigint"),
        _rate(F.col("successful_jobs"), F.col("total_jobs")).alias("success_rate"),
        "total_records", "total_duration",
        F.when(F.col("total_duration") > 0,
               F.round(F.col("total_records").cast("double") / F.col("total_duration"), 2))
        .otherwise(F.lit(0.0)).alias("avg_records_per_second"),
        "last_execution")


def distinct_test_runs(test_runs: DataFrame) -> DataFrame:
    return test_runs.dropDuplicates(["run_id"])


def test_metrics_summary(test_runs: DataFrame) -> DataFrame:
    """Per rule and overall: runs, tests, passed, failed, errors, pooled pass rate
    (errors stay in the denominator) and the last run time."""
    agg = distinct_test_runs(test_runs).rollup("rule_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.coalesce(F.sum("total_tests"), F.lit(0)).cast("bigint").alias("total_tests"),
        F.coalesce(F.sum("passed"), F.lit(0)).cast("bigint").alias("total_passed"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("total_failed"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("total_errors"),
        F.max("run_time").alias("last_run"),
        F.grouping("rule_name").alias("_overall"))
    pass_rate = F.when(F.col("total_tests") > 0,
                       _rate(F.col("total_passed"), F.col("total_tests"))).otherwise(F.lit(0.0))
    return agg.select(
        F.when(F.col("_overall") == 0, F.col("rule_name")).alias("rule_name"),
        F.col("total_runs").cast("bigint"), "total_tests", "total_passed", "total_failed", "total_errors",
        pass_rate.alias("pass_rate"), "last_run")


def throughput_check(runs: DataFrame, threshold_rps: float = 1000) -> DataFrame:
    """Fails runs strictly below the floor; runs without a rate pass."""
    return runs.select("job_id", "records_per_second",
                       F.coalesce(F.col("records_per_second") >= F.lit(threshold_rps), F.lit(True)).alias("passed"))


def newest_per_key(df: DataFrame, key: str, order: list[Column], keep: int) -> DataFrame:
    """The ``keep`` newest rows per key with their 1-based position.

    ``row_number() <= keep`` lets Spark insert a per-partition group limit before the
    shuffle, so a rule holding most of the history sends only ``keep`` rows per map
    task instead of all of its rows.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= keep)


def history_retention(runs: DataFrame, test_runs: DataFrame, keep_loads: int = 100,
                      keep_tests: int = 50) -> DataFrame:
    """The newest finished loads and the newest distinct test runs per rule."""
    loads = newest_per_key(finished(runs), "rule_name", [F.desc("end_time"), F.asc("job_id")], keep_loads).select(
        F.lit("load").alias("kind"), "rule_name", F.col("job_id").alias("record_id"),
        F.col("end_time").alias("recorded_at"), F.col("position").cast("int"))
    tests = newest_per_key(distinct_test_runs(test_runs), "rule_name",
                           [F.desc("run_time"), F.asc("run_id")], keep_tests).select(
        F.lit("test").alias("kind"), "rule_name", F.col("run_id").cast("string").alias("record_id"),
        F.col("run_time").alias("recorded_at"), F.col("position").cast("int"))
    return loads.unionByName(tests)


def expire_records(records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The records that have not expired at ``as_of``."""
    return records.where(F.col("expires_at") > ntz(as_of))


def run_records(runs: DataFrame, test_runs: DataFrame, scores: DataFrame, load_life: dt.timedelta = dt.timedelta(days=1),
                test_life: dt.timedelta = dt.timedelta(days=7), score_life: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """One record per load, test run and quality score: kind, record_id, name, when it was recorded and when it expires."""
    def records(df: DataFrame, kind: str, key: str, name: str, at: Column, life: dt.timedelta) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("record_id"), F.col(name).alias("name"),
                         at.alias("recorded_at"), (at + F.lit(life)).alias("expires_at"))
    return (records(runs, "load", "job_id", "rule_name", F.coalesce("end_time", "start_time"), load_life)
            .union(records(distinct_test_runs(test_runs), "test", "run_id", "rule_name", F.col("run_time"), test_life))
            .union(records(scores.dropDuplicates(["score_id"]), "score", "score_id", "table_name", F.col("scored_at"), score_life)))


def quality_measures(name: str, df: DataFrame) -> DataFrame:
    """One row for a table: its rows, null cells, whole-row copies beyond the first, and a score from 0 to 100.

    The score is 100 times the share of filled cells times the share of distinct rows, and null without rows.
    Copies are counted once per group, and their nulls by the group's size, so the table is read and grouped once."""
    nulls = reduce(lambda a, b: a + b, [F.col(f"`{column}`").isNull().cast("long") for column in df.columns])
    groups = df.groupBy(*[F.col(f"`{column}`") for column in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    zero = F.lit(0).cast("bigint")
    found = groups.agg(F.coalesce(F.sum("_copies"), zero).alias("row_count"),
                       F.coalesce(F.sum(nulls * F.col("_copies")), zero).alias("null_cells"),
                       F.coalesce(F.sum(F.col("_copies") - 1), zero).alias("duplicates"))
    rows = F.col("row_count").cast("double")
    score = 100 * (1 - F.col("null_cells") / (rows * len(df.columns))) * (1 - F.col("duplicates") / rows)
    return found.select(F.lit(name).alias("table_name"), "row_count", "null_cells", "duplicates",
                        F.when(F.col("row_count") > 0, score).alias("quality_score"))


def latest_quality_score(scores: DataFrame, as_of: dt.datetime, valid_for: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """The latest score per table (ties to the larger score id) and whether it is still valid."""
    latest = scores.groupBy("table_name").agg(F.max_by(
        F.struct("score_id", "quality_score", "scored_at"),
        F.struct("scored_at", "score_id")).alias("s"))
    cutoff = ntz(as_of - valid_for)
    return latest.select("table_name", F.col("s.score_id").cast("bigint").alias("score_id"),
                         F.col("s.quality_score").alias("quality_score"), F.col("s.scored_at").alias("scored_at"),
                         (F.col("s.scored_at") > cutoff).alias("is_current"))


def search_jobs(log: DataFrame, job_type: str | None = None, user_id: str | None = None,
                status: str | None = None) -> DataFrame:
    """Jobs under optional exact filters, newest first (ties by job id)."""
    out = log
    for column, value in (("job_type", job_type), ("user_id", user_id), ("status", status)):
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    return (out.select("job_id", "job_type", "status", "rule_name", "user_id", "created_at")
            .orderBy(F.desc("created_at"), F.asc("job_id")))


def workflow_status(log: DataFrame) -> DataFrame:
    """Each workflow with the status of the load job and the validation job it names."""
    workflows = log.where(F.col("job_type") == "workflow").select(
        F.col("job_id").alias("workflow_id"), F.col("status").alias("workflow_status"),
        "etl_job_id", "validation_job_id")
    etl = log.select(F.col("job_id").alias("etl_job_id"), F.col("status").alias("etl_status"))
    val = log.select(F.col("job_id").alias("validation_job_id"), F.col("status").alias("validation_status"))
    return (workflows.join(etl, "etl_job_id", "left").join(val, "validation_job_id", "left")
            .select("workflow_id", "workflow_status", "etl_job_id", "etl_status",
                    "validation_job_id", "validation_status"))
