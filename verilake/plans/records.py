"""Writing what jobs did and measured into the run-history tables."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verilake.functions.columns import ntz
from verilake.operators import history as H
from verilake.session import new_run_id, utc_now
from verilake.sources import files
from verilake.sources.files import staged

Result = TypeVar("Result")


def record_quality_scores(spark: SparkSession, tables: Mapping[str, DataFrame], scores_path: str, work_path: str,
                          scored_at: dt.datetime) -> DataFrame:
    """Measure each table, append its score to the history at ``scores_path``, and return the measures.

    New scores get the ids after the history's greatest. ``work_path`` is a new folder for the measures,
    which are computed once.
    """
    reduce(DataFrame.union, [H.quality_measures(name, df) for name, df in tables.items()]).write.parquet(work_path)
    measures = spark.read.parquet(work_path)
    last = spark.read.parquet(scores_path).agg(F.coalesce(F.max("score_id"), F.lit(0))).first()[0]
    metrics = F.to_json(F.struct("null_cells", "duplicates", F.col("row_count").alias("rows")))
    files.append_table(measures.select(
        (F.row_number().over(Window.orderBy("table_name")) + F.lit(last)).alias("score_id"), "table_name",
        ntz(scored_at).alias("scored_at"), "quality_score", metrics.alias("metrics")), scores_path)
    return measures


class RunHistory:
    """Records the loads and check suites of one run in the tables of load events and test runs.

    New rows get the ids after each table's greatest; older rows stay.
    """

    def __init__(self, spark: SparkSession, events_path: str, tests_path: str):
        self._spark, self._events, self._tests = spark, events_path, tests_path
        self._run = new_run_id()
        self._last_event = self._greatest(events_path, "event_id")
        self._last_test = self._first_test = self._greatest(tests_path, "run_id")

    def _greatest(self, path: str, column: str) -> int:
        return self._spark.read.parquet(path).agg(F.coalesce(F.max(column), F.lit(0))).first()[0]

    def _append(self, path: str, row: dict) -> None:
        files.append_table(self._spark.createDataFrame([row], self._spark.read.parquet(path).schema), path)

    def _event(self, kind: str, rule: str, source: str, target: str, **values) -> None:
        now = utc_now()
        self._last_event += 1
        self._append(self._events, {"event_id": self._last_event, "job_id": f"{self._run}-{rule}", "event_type": kind,
                                    "rule_name": rule, "source_table": source, "target_table": target,
                                    "event_time": now, "received_at": now, **values})

    def start_load(self, rule: str, source: str, target: str) -> Callable[[int, str | None], None]:
        """Record that a load starts. The function returned records its end: its number of rows and its error, if any."""
        self._event("start", rule, source, target)
        clock = time.monotonic()

        def complete(rows: int, error: str | None = None) -> None:
            self._event("complete", rule, source, target, records_processed=0 if error else rows,
                        duration_seconds=time.monotonic() - clock, success=error is None, batch_count=1, error_message=error)
        return complete

    def record_load(self, rule: str, source: str, target: str, load: Callable[[], tuple[int, Result]]) -> Result | None:
        """Run ``load``, which returns its number of rows and a result, between a start and a
        completion event. A failure is recorded with its error, and gives None."""
        complete = self.start_load(rule, source, target)
        try:
            rows, result = load()
        except Exception as exc:
            complete(0, f"{type(exc).__name__}: {exc}")
            return None
        complete(rows)
        return result

    def record_suite(self, rule: str, check: Callable[[], DataFrame], apart: Callable[[], Sequence[DataFrame]] = tuple) -> None:
        """Run ``check``, whose rows tell in ``passed`` how each check went.

        If it can't run, the checks that ``apart`` gives run one by one, so that only those at fault count
        as errors; without any, the suite counts as one error.
        """
        clock = time.monotonic()
        try:
            total, passed = check().agg(F.count(F.lit(1)), F.count_if("passed")).first()
            errors = 0
        except Exception:
            outcomes = [self._outcome(one) for one in apart()] or [None]
            total, passed, errors = len(outcomes), outcomes.count(True), outcomes.count(None)
        self._test_run(rule, clock, total, passed, errors)

    @staticmethod
    def _outcome(check: DataFrame) -> bool | None:
        """Whether one check passed; None if it can't run."""
        try:
            return check.first()["passed"]
        except Exception:
            return None

    def record_scenarios(self, rule: str, validate: Callable[[], DataFrame]) -> DataFrame | None:
        """Run a validation and record its scenarios' verdicts as one test run; return the verdicts.

        A validation that can't run is one error, and gives None.
        """
        clock = time.monotonic()
        try:
            verdicts = staged(validate(), "verdicts")
            counts = verdicts.agg(F.count(F.lit(1)), F.count_if(F.col("status") == "PASS"), F.count_if(F.col("status") == "ERROR")).first()
        except Exception:
            verdicts, counts = None, (1, 0, 1)
        self._test_run(rule, clock, *counts)
        return verdicts

    def _test_run(self, rule: str, clock: float, total: int, passed: int, errors: int) -> None:
        self._last_test += 1
        self._append(self._tests, {"run_id": self._last_test, "rule_name": rule, "run_time": utc_now(), "total_tests": total,
                                   "passed": passed, "failed": total - passed - errors, "errors": errors,
                                   "duration_seconds": time.monotonic() - clock})

    def jobs(self) -> DataFrame:
        """One row per load and per test run of this run, read back from the tables; each kind's columns are null for the other."""
        runs = H.job_runs(self._spark.read.parquet(self._events)).where(F.col("job_id").startswith(f"{self._run}-"))
        tests = H.distinct_test_runs(self._spark.read.parquet(self._tests)).where(F.col("run_id") > self._first_test)
        counts = ["total_tests", "passed", "failed", "errors"]
        return runs.select("rule_name", F.lit("load").alias("kind"), "status", "records_processed").unionByName(
            tests.select("rule_name", F.lit("test").alias("kind"), *[F.col(c).cast("long") for c in counts]), allowMissingColumns=True)

    def report(self) -> DataFrame:
        """One row per rule of this run, read back from the tables."""
        runs = H.job_runs(self._spark.read.parquet(self._events))
        tests = H.distinct_test_runs(self._spark.read.parquet(self._tests))
        counts = ["total_tests", "passed", "failed", "errors"]
        own = tests.where(F.col("run_id") > self._first_test).select("rule_name", *[F.col(c).cast("long") for c in counts])
        finished = H.finished(runs).groupBy("rule_name").agg(F.count(F.lit(1)).alias("finished_loads"))
        tested = tests.groupBy("rule_name").agg(F.count(F.lit(1)).alias("test_run_count"))
        return (runs.where(F.col("job_id").startswith(f"{self._run}-")).select("rule_name", "status", "records_processed")
                .join(own, "rule_name", "left").join(finished, "rule_name").join(tested, "rule_name", "left")
                .select("rule_name", "status", "records_processed", *counts, "finished_loads",
                        F.coalesce("test_run_count", F.lit(0)).cast("long").alias("test_run_count")))
