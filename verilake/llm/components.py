"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verilake.llm.staging import run_folder, written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Each round ties every node to the least neighbour it knows, first its larger neighbours, then
    its smaller ones, until only stars are left. That takes about as many rounds as the number
    of digits of the longest chain. Loops and repeated edges do no harm; null nodes are left out.
    """
    folder, number = run_folder(edges.sparkSession, "components"), 0

    def measured(frame: DataFrame) -> tuple[DataFrame, tuple]:
        nonlocal number
        number += 1
        frame = written(frame.distinct(), f"{folder}/{number}")
        row = frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return frame, tuple(row)

    def tied(pairs: DataFrame) -> DataFrame:
        """Neighbours of each ``a`` with the least of them and ``a`` itself as ``least``."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a")

    links, state = measured(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = tied(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = tied(larger)
        smaller = near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links, after = measured(smaller.union(near.select("a", F.col("least").alias("b"))))
        if after == state:
            break
        state = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
