"""Job runs kept up to date from the stream of load events.

Each micro-batch is reduced to what its events tell of each job, and these facts are stored in a folder of
the batch. Readers merge a job's facts and pair its start with its completion. Merging takes the
greatest value of each column, so neither the order of events, nor how late one comes, nor a repeated
event or batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verilake.operators.history import job_facts, merge_facts, paired_runs
from verilake.streaming.file_stream import consume_files


def maintain_job_runs(spark: SparkSession, events_path: str, schema: T.StructType, facts_path: str, checkpoint_path: str,
                      max_files_per_trigger: int = 1, timeout_seconds: float | None = None) -> None:
    """Store the facts of every event file now present. A batch that a restart repeats replaces its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        job_facts(batch).write.mode("overwrite").parquet(f"{facts_path}/batch_id={batch_id}")

    consume_files(spark, events_path, schema, write, checkpoint_path, max_files_per_trigger, timeout_seconds)


def current_runs(spark: SparkSession, facts_path: str) -> DataFrame:
    """All job runs by the events read so far, in the shape of ``job_runs``."""
    return paired_runs(merge_facts(spark.read.parquet(facts_path).drop("batch_id")))
