"""Global ranks and positions without a single-partition window.

A window with no partition key sorts the whole table in one task. Here the rows are cut
into ranges of the sort key instead; each range is numbered on its own, and a prefix sum
of the per-range counts gives every range its offset. The ranges' bounds are read once
from a small sample, and a row's range is an expression of its key and those bounds, so
every use of the rows agrees on it. Equal keys always fall in the same range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most ranges that the rows are cut into, and sampled keys for each.
MOST_RANGES = 200
SAMPLED_KEYS = 20


def _ordered(key: str) -> tuple[str, bool]:
    """A key's column name, and whether it is descending (written with a leading minus)."""
    return key.removeprefix("-"), key.startswith("-")


def _range_of(df: DataFrame, order: Sequence[str]) -> Column:
    """The number of bounds that a row's key lies beyond. Nulls come first, in descending order last."""
    keys = [_ordered(key) for key in order]
    names = [name for name, _ in keys]
    ranges = min(MOST_RANGES, max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    sorting = [F.desc(name) if down else F.asc(name) for name, down in keys]
    sample = (df.select(*names).orderBy(F.xxhash64(*names), *names).limit(ranges * SAMPLED_KEYS)
              .orderBy(*sorting).collect())
    beyond = F.lit(0)
    for bound in dict.fromkeys(tuple(row) for row in sample[SAMPLED_KEYS::SAMPLED_KEYS]):
        later, same = F.lit(False), F.lit(True)
        for (name, down), value in zip(keys, bound):
            column, literal = F.col(name), F.lit(value).cast(df.schema[name].dataType)
            if down:
                after = F.lit(False) if value is None else column.isNull() | (column < literal)
            else:
                after = column.isNotNull() if value is None else column > literal
            later = later | (same & F.coalesce(after, F.lit(False)))
            same = same & column.eqNullSafe(literal)
        beyond = beyond + later.cast("int")
    return beyond


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based position following the columns of ``order`` (ties in arbitrary order).

    A column name with a leading minus sorts in descending order."""
    sorting = [F.desc(key) if down else F.asc(key) for key, down in map(_ordered, order)]
    ranged = df.withColumn("_range", _range_of(df, order))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*sorting)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_range", "_local", "_offset"))


def with_dense_rank(df: DataFrame, measure: str, name: str, descending: bool = True,
                    group: str | None = None) -> DataFrame:
    """``df`` plus the dense rank of ``measure`` (1 = highest when ``descending``),
    overall or within ``group`` (nulls of the group form one group).

    Only the distinct (group, measure) values are ranked, then joined back, so many
    rows sharing a value cost one row in the ranking.
    """
    keys = [F.col(measure).alias("_m")] + ([F.col(group).alias("_g")] if group else [])
    distinct = df.select(*keys).distinct()
    ranked = with_positions(distinct, (["_g"] if group else []) + ["-_m" if descending else "_m"], "_pos")
    if group:
        starts = ranked.groupBy(F.col("_g").alias("_sg")).agg(F.min("_pos").alias("_start"))
        ranked = ranked.join(starts, F.col("_g").eqNullSafe(F.col("_sg"))).select(
            "_g", "_m", (F.col("_pos") - F.col("_start") + 1).alias("_rank"))
        match = F.col(measure).eqNullSafe(F.col("_m")) & F.col(group).eqNullSafe(F.col("_g"))
    else:
        ranked = ranked.select("_m", F.col("_pos").alias("_rank"))
        match = F.col(measure).eqNullSafe(F.col("_m"))
    return (df.join(ranked, match).withColumn(name, F.col("_rank").cast("int"))
            .drop("_m", "_g", "_rank"))
