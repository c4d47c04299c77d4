"""Written tables between the steps of a long job.

A step whose result is read more than once, or that should survive a lost executor, is
written as Parquet under the session's shared work folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verilake.session import new_run_id, work_root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_root(spark)}/verilake/llm/{job}/{new_run_id()}"


def written(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to ``path`` and read again, its lineage cut."""
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``frame``, a few narrow columns, marked for broadcast if it has at most ``most_rows`` rows; beyond that joins shuffle."""
    return F.broadcast(frame) if frame.count() <= most_rows else frame
