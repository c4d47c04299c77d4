"""Aggregates kept up to date from a stream: one row per key, whatever micro-batches its rows come in.

Each micro-batch is aggregated on its own. The result is merged with the stored rows of the same keys and
written as a layer of the target (see ``verilake.sources.layers``), so a batch writes only the
keys it holds. The layer carries the batch's number: a batch that a restart repeats is not added twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verilake.operators.loads import merge_rollups, order_rollup
from verilake.sources.layers import LayeredTable
from verilake.streaming.file_stream import consume_files


def totals_writer(path: str, keys: list[str], summarise: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                  stream: str) -> Callable[[DataFrame, int], None]:
    """The function that adds a micro-batch to the target. ``stream`` names the stream among all that write to it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table = LayeredTable(batch.sparkSession, path, keys)
        totals = summarise(batch)
        if table.commits():
            known = table.read().join(totals.select(*keys), keys, "left_semi")
            totals = merge(known.unionByName(totals))
        table.add(totals, label=f"{stream} {batch_id}")
        table.compact()
    return write


def maintain_totals(spark: SparkSession, source_path: str, schema: T.StructType, path: str, keys: list[str],
                    summarise: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame], checkpoint_path: str,
                    max_files_per_trigger: int = 1, timeout_seconds: float | None = None) -> None:
    """Add every file now present under ``source_path`` to the totals at ``path``.

    ``summarise`` turns source rows into one row per key, and ``merge`` turns such rows, several for a key, into one
    again. Neither may depend on the order of rows. Keys are never null.
    """
    consume_files(spark, source_path, schema, totals_writer(path, keys, summarise, merge, checkpoint_path), checkpoint_path,
                  max_files_per_trigger, timeout_seconds)


def maintain_order_rollup(spark: SparkSession, source_path: str, schema: T.StructType, path: str, checkpoint_path: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """The roll-up per customer of all orders read so far, brought up to date and returned."""
    maintain_totals(spark, source_path, schema, path, ["customer_id"], order_rollup, merge_rollups, checkpoint_path, max_files_per_trigger)
    return LayeredTable(spark, path, ["customer_id"]).read()
