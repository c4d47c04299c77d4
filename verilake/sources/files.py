"""Path-based parquet tables: append, snapshot, restore and staged overwrite.

Parquet has no transactions, so every rewrite goes through a staged copy: the new
contents are written to a fresh folder first, and the table is overwritten from that
copy. A table is never overwritten while it is being read, and a failed write leaves
the staged copy, not a half-written table. One writer per table is assumed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from verilake.session import new_run_id, work_root


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def in_stored_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` in the columns and types of a stored table, matched by name. A value that doesn't fit its type fails the job."""
    def stored(field: T.StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if df.schema[field.name].dataType == field.dataType:
            return column
        cast = column.try_cast(field.dataType)
        misfit = F.raise_error(F.concat(F.lit(f"{field.name} can't hold "), column.cast("string"))).cast(field.dataType)
        return F.when(column.isNull() | cast.isNotNull(), cast).otherwise(misfit).alias(field.name)
    return df.select(*[stored(field) for field in schema])


def append_table(df: DataFrame, path: str) -> None:
    """Append rows, creating the table when it does not exist. Columns are matched by name
    against an existing table, whose column order and types are kept."""
    spark = df.sparkSession
    if table_exists(spark, path):
        df = in_stored_types(df, spark.read.parquet(path).schema)
    df.write.mode("append").parquet(path)


def snapshot_name(table: str, at: datetime) -> str:
    """``{table}_snapshot_yyyyMMdd_HHmmss``."""
    return f"{table}_snapshot_{at.strftime('%Y%m%d_%H%M%S')}"


def snapshot_table(spark: SparkSession, path: str, snapshot_path: str) -> DataFrame:
    """Copy every row of the table at ``path`` to a new table at ``snapshot_path``.
    Fails if the snapshot already exists, so an earlier snapshot is never overwritten."""
    spark.read.parquet(path).write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)


def overwrite_from(spark: SparkSession, source_path: str, path: str) -> None:
    """Replace the rows of ``path`` with those stored at ``source_path``."""
    spark.read.parquet(source_path).write.mode("overwrite").parquet(path)


def restore_snapshot(spark: SparkSession, path: str, snapshot_path: str) -> DataFrame:
    """Replace the table's rows with the snapshot's. The snapshot is left unchanged.
    Readers may see the table empty or partial while this runs."""
    overwrite_from(spark, snapshot_path, path)
    return spark.read.parquet(path)


def empty_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Leave an existing table with no rows (used when a load into a new table fails)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, into a new folder of ``job`` under the shared work folder, and read from there."""
    path = f"{work_root(df.sparkSession)}/verilake/staged/{job}/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_overwrite(df: DataFrame, path: str, staging_path: str) -> DataFrame:
    """Write ``df`` (which may read ``path``) to ``staging_path``, then overwrite ``path``
    from the staged copy. The staged copy also cuts the lineage back to the old table."""
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(staging_path)
    overwrite_from(spark, staging_path, path)
    return spark.read.parquet(path)
