"""Table reads, filtered scans, ad-hoc SQL, previews, counts and the table census."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verilake.functions.columns import simple_type
from verilake.functions.digest import checksum_agg

# The shop's source and warehouse tables, in the order the census lists them.
SHOP_TABLES = ("customers", "products", "shop_orders", "order_items", "payment_txns",
               "inventory_movements", "orders_loaded", "etl_job_events", "job_log",
               "test_runs", "quality_scores", "test_scenarios")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``. Filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def equality_filter(filters: Mapping[str, object] | None) -> Column:
    """AND of exact equalities. A null value matches nothing, as does a null cell."""
    conditions = []
    for column, value in (filters or {}).items():
        conditions.append(F.lit(False) if value is None else (F.col(column) == F.lit(value)))
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def scan_table(df: DataFrame, columns: list[str] | None = None,
               filters: Mapping[str, object] | None = None,
               order_by: list[str] | str | None = None) -> DataFrame:
    """Projection, AND of equality filters and an optional order.

    The filter comes first so that it is pushed into the parquet scan.
    """
    out = df.where(equality_filter(filters)) if filters else df
    if columns:
        out = out.select(*columns)
    if order_by:
        out = out.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    return out


def sql_query(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None,
              views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL with named parameters bound as values (``:name``), never pasted as text.

    ``views`` are registered as temporary views under their names first.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))


def preview_table(df: DataFrame, limit: int = 100, order_by: list[str] | str | None = None) -> DataFrame:
    """The first ``limit`` rows in a stable order (a top-k, not a full sort)."""
    keys = order_by or [df.columns[0]]
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*keys).limit(limit)


def count_rows(df: DataFrame, filters: Mapping[str, object] | None = None) -> DataFrame:
    """One row, ``row_count``, under an AND of equality filters."""
    return df.where(equality_filter(filters)).agg(F.count(F.lit(1)).alias("row_count"))


def count_rows_by_filter(df: DataFrame, named_filters: Mapping[str, Mapping[str, object] | None]) -> DataFrame:
    """(filter_name, row_count) for several filter sets, all counted in one scan."""
    names = list(named_filters)
    counts = df.agg(*[F.count_if(equality_filter(named_filters[n])).alias(f"c{i}")
                      for i, n in enumerate(names)])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("filter_name"),
                                           F.col(f"c{i}").cast("bigint").alias("row_count"))
                                  for i, n in enumerate(names)]))
    return counts.select(stacked.alias("r")).select("r.*")


def schema_rows(name: str, schema: T.StructType) -> list[tuple]:
    return [(name, i + 1, field.name, simple_type(field.dataType)) for i, field in enumerate(schema.fields)]


def table_census(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: table_name, row_count, column_name, position, data_type.

    Column lists come from the schemas (metadata); row counts are Spark aggregates,
    which parquet answers from file footers.
    """
    columns = spark.createDataFrame(
        [row for name, df in tables.items() for row in schema_rows(name, df.schema)],
        "table_name string, position int, column_name string, data_type string")
    counts = reduce(DataFrame.unionByName,
                    [df.agg(F.count(F.lit(1)).alias("row_count")).select(
                        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])
    return (columns.join(F.broadcast(counts), "table_name")
            .select("table_name", "row_count", "column_name", "position", "data_type"))


def table_checksums(tables: Mapping[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """(table_name, row_count, checksum) per table over the same columns."""
    parts = [checksum_agg(df, columns).select(F.lit(name).alias("table_name"), "row_count", "checksum")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
