"""Run-history jobs over the load events, job log, test runs and quality scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.operators import history as H
from verilake.operators.checks import late_arrivals
from verilake.jobs.common import run_folder
from verilake.sources.files import staged_overwrite
from verilake.sources.tables import read_table

# Report time of the quality-score check.
SCORE_AS_OF = dt.datetime(2025, 1, 1)
# Time of the records' expiry.
EXPIRY_AS_OF = dt.datetime(2024, 12, 27)


def job_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs paired from their start and completion events, with status and throughput."""
    return H.job_runs(read_table(spark, folder, "etl_job_events"))


def etl_metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Finished loads summarised per rule and overall, with pooled throughput."""
    return H.etl_metrics_summary(job_runs(spark, folder))


def test_metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validation test runs summarised per rule and overall, with the pooled pass rate."""
    return H.test_metrics_summary(read_table(spark, folder, "test_runs"))


def throughput_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs below 1,000 rows per second; runs still going pass."""
    return H.throughput_check(job_runs(spark, folder), threshold_rps=1000)


def history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest finished loads and the 50 newest test runs of every rule."""
    return H.history_retention(job_runs(spark, folder), read_table(spark, folder, "test_runs"),
                               keep_loads=100, keep_tests=50)


def latest_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """The latest quality score per table and whether it is less than a day old."""
    return H.latest_quality_score(read_table(spark, folder, "quality_scores"), SCORE_AS_OF)


def expire_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one record per load, test run and quality score, and remove those that have outlived
    their time: loads and scores after a day, test runs after seven. Returns what is left."""
    _run_id, root = run_folder(spark, "expire_run_records")
    store = f"{root}/records"
    H.run_records(job_runs(spark, folder), read_table(spark, folder, "test_runs"),
                  read_table(spark, folder, "quality_scores")).write.parquet(store)
    return staged_overwrite(H.expire_records(spark.read.parquet(store), EXPIRY_AS_OF), store, f"{root}/live")


def search_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Completed load jobs of one user, newest first."""
    return H.search_jobs(read_table(spark, folder, "job_log"), job_type="etl", status="COMPLETED",
                         user_id="user-0000")


def workflow_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each workflow with the status of its load job and its validation job."""
    return H.workflow_status(read_table(spark, folder, "job_log"))


JOB_RUNS_SQL = """
WITH e AS (SELECT DISTINCT * FROM etl_job_events),
s AS (SELECT job_id, rule_name, source_table, target_table, event_time AS start_time FROM e WHERE event_type = 'start'),
c AS (SELECT job_id, event_time AS end_time, records_processed, duration_seconds, success, batch_count
      FROM e WHERE event_type = 'complete')
SELECT s.job_id, s.rule_name, s.source_table, s.target_table, s.start_time, c.end_time,
       CASE WHEN c.end_time IS NULL THEN 'RUNNING' WHEN c.success THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       c.records_processed::BIGINT AS records_processed, c.duration_seconds::DOUBLE AS duration_seconds,
       CASE WHEN c.end_time IS NULL THEN NULL WHEN c.duration_seconds > 0
            THEN c.records_processed / c.duration_seconds ELSE 0.0 END::DOUBLE AS records_per_second,
       c.batch_count::INTEGER AS batch_count
FROM s LEFT JOIN c USING (job_id)
"""


def _half_up_percent(part: str, whole: str) -> str:
    return (f"CAST(CAST(((2 * CAST({part} AS HUGEINT) * 10000 + {whole}) // (2 * {whole})) AS DECIMAL(38,0)) "
            f"* 0.01 AS DOUBLE)")


ETL_METRICS_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM ({JOB_RUNS_SQL}) WHERE status IN ('SUCCESS', 'FAILED')),
g AS (SELECT rule_name, count(*) AS n, count(*) FILTER (WHERE status = 'SUCCESS') AS ok,
             count(*) FILTER (WHERE status = 'FAILED') AS bad, coalesce(sum(records_processed), 0) AS recs,
             coalesce(sum(duration_seconds), 0.0) AS secs, max(end_time) AS last_execution
      FROM r GROUP BY ROLLUP (rule_name))
SELECT rule_name, n::BIGINT AS total_jobs, ok::BIGINT AS successful_jobs, bad::BIGINT AS failed_jobs,
       {_half_up_percent('ok', 'n')} AS success_rate, recs::BIGINT AS total_records, secs::DOUBLE AS total_duration,
       CASE WHEN secs > 0 THEN round(recs / secs, 2) ELSE 0.0 END::DOUBLE AS avg_records_per_second, last_execution
FROM g WHERE n > 0 OR rule_name IS NULL
"""

TEST_METRICS_SUMMARY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM test_runs),
g AS (SELECT rule_name, count(*) AS runs, coalesce(sum(total_tests), 0) AS tests, coalesce(sum(passed), 0) AS p,
             coalesce(sum(failed), 0) AS f, coalesce(sum(errors), 0) AS e, max(run_time) AS last_run
      FROM t GROUP BY ROLLUP (rule_name))
SELECT rule_name, runs::BIGINT AS total_runs, tests::BIGINT AS total_tests, p::BIGINT AS total_passed,
       f::BIGINT AS total_failed, e::BIGINT AS total_errors,
       CASE WHEN tests > 0 THEN {_half_up_percent('p', 'tests')} ELSE 0.0 END AS pass_rate, last_run
FROM g
"""

EXPIRE_RUN_RECORDS_SQL = f"""
WITH r AS (SELECT 'load' AS kind, job_id AS record_id, rule_name AS name, coalesce(end_time, start_time) AS recorded_at, 1 AS days
           FROM ({JOB_RUNS_SQL})
           UNION ALL SELECT DISTINCT 'test', CAST(run_id AS VARCHAR), rule_name, run_time, 7 FROM test_runs
           UNION ALL SELECT DISTINCT 'score', CAST(score_id AS VARCHAR), table_name, scored_at, 1 FROM quality_scores)
SELECT kind, record_id, name, recorded_at, recorded_at + to_days(CAST(days AS INTEGER)) AS expires_at
FROM r WHERE recorded_at + to_days(CAST(days AS INTEGER)) > TIMESTAMP '2024-12-27 00:00:00'
"""

THROUGHPUT_CHECK_SQL = f"""
SELECT job_id, records_per_second, coalesce(records_per_second >= 1000, true) AS passed FROM ({JOB_RUNS_SQL})
"""

HISTORY_RETENTION_SQL = f"""
WITH l AS (SELECT 'load' AS kind, rule_name, job_id AS record_id, end_time AS recorded_at,
                  row_number() OVER (PARTITION BY rule_name ORDER BY end_time DESC, job_id) AS position
           FROM ({JOB_RUNS_SQL}) WHERE status IN ('SUCCESS', 'FAILED')),
t AS (SELECT 'test' AS kind, rule_name, CAST(run_id AS VARCHAR) AS record_id, run_time AS recorded_at,
             row_number() OVER (PARTITION BY rule_name ORDER BY run_time DESC, run_id) AS position
      FROM (SELECT DISTINCT * FROM test_runs))
SELECT kind, rule_name, record_id, recorded_at, CAST(position AS INTEGER) AS position FROM l WHERE position <= 100
UNION ALL
SELECT kind, rule_name, record_id, recorded_at, CAST(position AS INTEGER) AS position FROM t WHERE position <= 50
"""

LATEST_QUALITY_SCORE_SQL = """
SELECT table_name, score_id, quality_score, scored_at, scored_at > TIMESTAMP '2024-12-31 00:00:00' AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM quality_scores)) WHERE rn = 1
"""

SEARCH_JOBS_SQL = """
SELECT job_id, job_type, status, rule_name, user_id, created_at FROM job_log
WHERE job_type = 'etl' AND status = 'COMPLETED' AND user_id = 'user-0000' ORDER BY created_at DESC, job_id
"""

WORKFLOW_STATUS_SQL = """
SELECT w.job_id AS workflow_id, w.status AS workflow_status, w.etl_job_id, e.status AS etl_status,
       w.validation_job_id, v.status AS validation_status
FROM job_log w LEFT JOIN job_log e ON e.job_id = w.etl_job_id LEFT JOIN job_log v ON v.job_id = w.validation_job_id
WHERE w.job_type = 'workflow'
"""


def event_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: load events received more than a day after they happened, against the
    three-day lateness the job-run stream accepts."""
    events = read_table(spark, folder, "etl_job_events")
    return late_arrivals(events, "event_time", "received_at", F.col("rule_name"), "rule_name")


EVENT_ARRIVAL_LAG_SQL = """
WITH d AS (SELECT rule_name, (epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0 AS h FROM etl_job_events)
SELECT rule_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE h > 24)::BIGINT AS late_rows,
       CAST(CAST(((2 * CAST(count(*) FILTER (WHERE h > 24) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)))
            AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS late_share_percent,
       round(max(h), 2) AS max_delay_hours
FROM d GROUP BY rule_name
"""
