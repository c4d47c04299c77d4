"""Scenario runs: verdicts for stored test scenarios over source and target tables.

Scenarios are a small table of definitions (names, flags, SQL text, assertions).
The facts they are judged on are computed once per distinct (source, target) pair,
and each distinct scenario query runs once, however many scenarios share it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.functions.columns import percent, with_scalars
from verilake.operators.validation import check_assertions, compare_tables, execution_evidence, pair_facts, profile_table
from verilake.plans.etl import LoadOutcome
from verilake.plans.records import RunHistory
from verilake.sources.files import staged

PAIR = ["source_table", "target_table"]


def _pairs(scenarios: DataFrame) -> list[tuple[str, str]]:
    """The distinct table pairs the scenarios name (definitions, not data rows)."""
    return [(r.source_table, r.target_table) for r in scenarios.select(*PAIR).distinct().collect()]


def facts_for_pairs(spark: SparkSession, scenarios: DataFrame, tables: Mapping[str, DataFrame],
                    with_findings: bool = True) -> DataFrame:
    """Facts per pair whose tables both exist; missing pairs get no row."""
    parts = [pair_facts(tables[s], tables[t], with_findings).select(F.lit(s).alias("source_table"),
                                                                     F.lit(t).alias("target_table"), "*")
             for s, t in _pairs(scenarios) if s in tables and t in tables]
    if not parts:
        return spark.createDataFrame([], "source_table string, target_table string")
    return reduce(DataFrame.unionByName, parts)


def _error_text(exc: Exception) -> str:
    return f"{type(exc).__name__}: {str(exc).splitlines()[0][:500]}"


def _row_count(df: DataFrame) -> DataFrame:
    """One row: the query's rows (``n``) and a hash over all its output (``h``). The hash
    is kept in the result so every output column is really computed, and a query that
    fails while producing its columns fails here too (a bare count would prune them)."""
    df = df.toDF(*[f"c{i}" for i, _ in enumerate(df.columns)])  # names can repeat
    cells = [F.to_json(F.struct(*df.columns))] if df.columns else [F.lit(0)]
    return df.agg(F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*cells)).alias("h"))


def query_outcomes(spark: SparkSession, scenarios: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(test_query, violation_count, query_error) for each distinct non-null scenario query.

    The tables are exposed to the SQL under their own names. Queries that fail to parse
    or resolve are caught while planning; the rest are counted together in one job
    (one count row per query comes back). Only if that job fails at run time are the
    queries counted one by one, to tell which of them failed.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    texts = [r.test_query for r in scenarios.where(F.col("test_query").isNotNull())
             .select("test_query").distinct().collect()]
    rows, planned = [], []
    for text in texts:
        try:
            planned.append((text, _row_count(spark.sql(text))))
        except Exception as exc:
            rows.append((text, None, _error_text(exc)))
    if planned:
        counts = reduce(DataFrame.unionByName, [
            counted.select(F.lit(i).alias("i"), "n", "h") for i, (_, counted) in enumerate(planned)])
        try:
            got = {r.i: r.n for r in counts.collect()}
            rows += [(text, int(got[i]), None) for i, (text, _) in enumerate(planned)]
        except Exception:
            for text, counted in planned:
                try:
                    rows.append((text, int(counted.first()["n"]), None))
                except Exception as exc:
                    rows.append((text, None, _error_text(exc)))
    return spark.createDataFrame(rows, "test_query string, violation_count bigint, query_error string")


def validation_query(spark: SparkSession, scenarios: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per scenario with a query: the rows it returns are violations (PASS at 0, FAIL
    above, ERROR when it cannot run)."""
    outcomes = query_outcomes(spark, scenarios, tables)
    status = (F.when(F.col("query_error").isNotNull() | F.col("violation_count").isNull(), "ERROR")
              .when(F.col("violation_count") == 0, "PASS").otherwise("FAIL"))
    return (scenarios.where(F.col("test_query").isNotNull()).select("scenario_id", "test_query")
            .join(F.broadcast(outcomes), "test_query", "left")
            .select("scenario_id", "violation_count", status.alias("status")))


def assertion_verdicts(spark: SparkSession, scenarios: DataFrame, tables: Mapping[str, DataFrame],
                       facts: DataFrame | None = None) -> DataFrame:
    """(scenario_id, position, assertion, verdict) for every assertion."""
    facts = facts if facts is not None else facts_for_pairs(spark, scenarios, tables, with_findings=False)
    return check_assertions(scenarios.select("scenario_id", *PAIR, "assertions"), facts, PAIR)


def _skips(column: str) -> Column:
    """Whether a scenario's text says that it is about an empty table."""
    return F.coalesce(F.lower(F.col(column)).contains("empty"), F.lit(False))


def run_scenarios(spark: SparkSession, scenarios: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One verdict per scenario.

    findings: the pair's findings, without COUNT_MISMATCH when the expected output
    mentions "empty" and without EMPTY_RESULT when the name does. status: ERROR when a
    named table is missing or the scenario's query fails (then counts are zero and
    every assertion fails); FAIL on any finding or failed assertion; else PASS.
    UNCHECKED assertions never fail a scenario.
    """
    facts = facts_for_pairs(spark, scenarios, tables)
    outcomes = query_outcomes(spark, scenarios, tables)
    verdicts = assertion_verdicts(spark, scenarios, tables, facts)
    tally = verdicts.groupBy("scenario_id").agg(
        F.count_if(F.col("verdict") == "PASSED").alias("_passed"),
        F.count_if(F.col("verdict") == "FAILED").alias("_failed"),
        F.count_if(F.col("verdict") == "UNCHECKED").alias("_unchecked"))
    base = (scenarios.join(F.broadcast(facts), PAIR, "left")
            .join(F.broadcast(outcomes), "test_query", "left")
            .join(tally, "scenario_id", "left"))
    skip_count, skip_empty = _skips("expected_output"), _skips("scenario_name")
    findings = (F.col("all_findings") - F.when(skip_count, F.col("count_findings")).otherwise(0)
                - F.when(skip_empty, F.col("empty_findings")).otherwise(0))
    broken = F.col("target_rows").isNull() | F.col("query_error").isNotNull()
    n_assertions = F.size("assertions")
    zero = F.lit(0).cast("bigint")
    status = (F.when(broken, "ERROR")
              .when((findings > 0) | (F.coalesce(F.col("_failed"), F.lit(0)) > 0), "FAIL").otherwise("PASS"))
    return base.select(
        "scenario_id", "rule_name", status.alias("status"),
        F.when(broken, zero).otherwise(findings).cast("bigint").alias("findings"),
        F.when(broken, 0).otherwise(F.coalesce("_passed", F.lit(0))).cast("int").alias("assertions_passed"),
        F.when(broken, n_assertions).otherwise(F.coalesce("_failed", F.lit(0))).cast("int").alias("assertions_failed"),
        F.when(broken, 0).otherwise(F.coalesce("_unchecked", F.lit(0))).cast("int").alias("assertions_unchecked"),
        F.when(broken, zero).otherwise(F.col("source_rows")).cast("bigint").alias("source_rows"),
        F.when(broken, zero).otherwise(F.col("target_rows")).cast("bigint").alias("target_rows"),
        F.coalesce(F.col("expected_count"), F.when(broken, zero).otherwise(F.col("source_rows")))
        .cast("bigint").alias("expected_count"))


def scenario_reports(spark: SparkSession, scenarios: DataFrame, tables: Mapping[str, DataFrame],
                     verdicts: DataFrame | None = None, sample_rows: int = 10) -> DataFrame:
    """Each scenario's verdict with what it rests on, to be stored beside it.

    Adds to ``run_scenarios``: ``found``, the findings it counts; ``assertions``, each with its verdict; ``profile``, the target's
    columns with their nulls, distinct values and spread; and ``evidence``, both sides' row counts, checksums and first
    rows. Scenarios whose tables are missing have none of these but their assertions. Findings, profiles and
    evidence are computed once for each pair of tables.
    """
    verdicts = verdicts if verdicts is not None else run_scenarios(spark, scenarios, tables)
    keys, parts = [F.col(name) for name in PAIR], []
    for source, target in _pairs(scenarios):
        if source not in tables or target not in tables:
            continue
        one, other = tables[source], tables[target]
        rows = {"all_found": compare_tables(one, other), "profile": profile_table(other, approximate=True),
                "evidence": execution_evidence({"source": (source, one), "target": (target, other)}, other.columns[0], sample_rows)}
        facts = [df.agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias(name)) for name, df in rows.items()]
        parts.append(reduce(with_scalars, facts).select(F.lit(source).alias(PAIR[0]), F.lit(target).alias(PAIR[1]), *rows))
    judged = (assertion_verdicts(spark, scenarios, tables).groupBy("scenario_id")
              .agg(F.sort_array(F.collect_list(F.struct("position", "assertion", "verdict"))).alias("assertions")))
    named = scenarios.select("scenario_id", *keys, "scenario_name", "category", _skips("expected_output").alias("_no_count"),
                             _skips("scenario_name").alias("_no_empty"))
    report = verdicts.join(named, "scenario_id").join(judged, "scenario_id", "left")
    if not parts:
        return report.drop("_no_count", "_no_empty")
    counted = F.filter("all_found", lambda found: ~((found["type"] == "COUNT_MISMATCH") & F.col("_no_count"))
                       & ~((found["type"] == "EMPTY_RESULT") & F.col("_no_empty")))
    return (report.join(F.broadcast(reduce(DataFrame.unionByName, parts)), PAIR, "left")
            .withColumn("found", F.when(F.col("status") != "ERROR", counted)).drop("all_found", "_no_count", "_no_empty"))


def validation_summary(results: DataFrame) -> DataFrame:
    """Per rule and overall: scenarios, passed, failed, errors and pass rate."""
    agg = results.rollup("rule_name").agg(
        F.count(F.lit(1)).alias("total_tests"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.grouping("rule_name").alias("_overall"))
    return agg.select(
        F.when(F.col("_overall") == 0, F.col("rule_name")).alias("rule_name"),
        *[F.col(c).cast("bigint") for c in ("total_tests", "passed", "failed", "errors")],
        F.coalesce(percent(F.col("passed"), F.col("total_tests")).cast("double"), F.lit(0.0)).alias("pass_rate"))


WORKFLOW_SCHEMA = ("stage string, status string, records_written bigint, tests_total bigint, tests_passed bigint, "
                   "tests_failed bigint, tests_errors bigint, error_message string")


def load_and_validate(spark: SparkSession, load: Callable[[], LoadOutcome] | None = None,
                      validate: Callable[[], DataFrame] | None = None, history: RunHistory | None = None,
                      rule_name: str = "validation") -> DataFrame:
    """Run a load, then a validation, and report both stages.

    ``load`` returns a load outcome (status, rows); ``validate`` returns scenario
    verdicts. Either may be None, and its stage is SKIPPED. A failed load skips the
    validation. Failed tests still leave the validation stage COMPLETED: the verdicts
    say what failed. A validation that can't run is FAILED. With a ``history`` the verdicts are recorded there
    under ``rule_name``; loads record themselves (see ``run_etl``).
    """
    stages = []
    load_ok = True
    if load is None:
        stages.append(("LOAD", "SKIPPED", None, None, None, None, None, None))
    else:
        outcome = load()
        load_ok = outcome.status == "SUCCESS"
        written = outcome.rows.count() if outcome.rows is not None else 0
        stages.append(("LOAD", "COMPLETED" if load_ok else "FAILED", written, None, None, None, None, outcome.error))
    if validate is None or not load_ok:
        stages.append(("VALIDATION", "SKIPPED", None, None, None, None, None, None))
    else:
        error = None

        def judged() -> DataFrame:
            nonlocal error
            try:
                return staged(validate(), "verdicts")
            except Exception as exc:
                error = _error_text(exc)
                raise
        try:
            verdicts = history.record_scenarios(rule_name, judged) if history else judged()
        except Exception:
            verdicts = None
        if verdicts is None:
            stages.append(("VALIDATION", "FAILED", None, None, None, None, None, error))
        else:
            overall = validation_summary(verdicts).where(F.col("rule_name").isNull()).first()
            stages.append(("VALIDATION", "COMPLETED", None, overall["total_tests"], overall["passed"],
                           overall["failed"], overall["errors"], None))
    return spark.createDataFrame(stages, WORKFLOW_SCHEMA)
