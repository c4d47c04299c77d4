"""Parallel reads of database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """(min, max) of a numeric key, computed by the database in one pushed-down query."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds",
                             properties=dict(properties or {})).first()
    return bounds[0], bounds[1]


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, partitions: int = 8,
              properties: Mapping[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table in ``partitions`` parallel slices of ``key``'s range.

    Spark's JDBC source turns the bounds into range predicates per slice; the first
    and last slices are open-ended, so rows outside the bounds (or with a null key)
    are still read, each exactly once. Filters and projections applied to the result
    are pushed into the database query.
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None or hi is None or lo == hi:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi),
                           numPartitions=partitions, properties=props)
