"""Running a stream over the files of a folder until all of them are read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class StreamError(RuntimeError):
    """A stream failed, or was stopped with input left. The next run goes on from its checkpoint."""


def consume_files(spark: SparkSession, source_path: str, schema: T.StructType, write: Callable[[DataFrame, int], None],
                  checkpoint_path: str, max_files_per_trigger: int = 1, timeout_seconds: float | None = None) -> None:
    """Give every file now present under ``source_path`` to ``write``, in micro-batches (trigger ``availableNow``).

    A micro-batch that was not finished when a run stopped is given again, with the same number.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path)
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_seconds)
    except Exception as exc:
        raise StreamError(f"{type(exc).__name__}: {str(exc).splitlines()[0]}") from exc
    if query.isActive:
        query.stop()
        raise StreamError(f"stopped after {timeout_seconds} seconds with input left")
    failure = query.exception()
    if failure is not None:
        raise StreamError(str(failure).splitlines()[0])
