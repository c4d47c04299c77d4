"""Helpers shared by the jobs: reading the shop tables and placing written tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from verilake.session import new_run_id, work_root
from verilake.sources.tables import read_tables


def load(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return read_tables(spark, folder, names)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared work folder: ``{root}/verilake/{parts}``."""
    return "/".join([work_root(spark), "verilake", *parts])


def run_folder(spark: SparkSession, job: str) -> tuple[str, str]:
    """(run id, a fresh folder for this run of ``job``)."""
    run_id = new_run_id()
    return run_id, output_path(spark, "runs", job, run_id)


def half_up_sql(numerator: str, denominator: str) -> str:
    """DuckDB SQL for round-half-up (away from zero) of an integer quotient, used by the
    reference SQL so that rounding is exact instead of binary."""
    n, d = f"({numerator})", f"({denominator})"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def cents_sql(numerator: str, denominator: str) -> str:
    """DuckDB SQL for ``numerator / denominator`` rounded half-up to two places, where
    ``numerator`` is already scaled to cents (an exact integer)."""
    return f"(CAST({half_up_sql(numerator, denominator)} AS DECIMAL(38,0)) * 0.01)"


def spark_type_sql(column: str) -> str:
    """DuckDB SQL mapping a DuckDB type name to Spark's simple form (for reference SQL)."""
    return (f"CASE {column} WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' "
            f"WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' "
            f"WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR[]' THEN 'array<string>' "
            f"ELSE lower(replace({column}, ' ', '')) END")
