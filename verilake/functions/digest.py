"""Order-free content fingerprints of tables.

Each row is encoded canonically: every field becomes ``N`` when null, otherwise ``V``,
its character length, ``:`` and its text. The length prefix means a value's text cannot
slide into the next column unnoticed, and the marker tells null from empty text. The
row's MD5 is cut into two 60-bit integers that are summed over all rows as
``decimal(38,0)``. Sums do not depend on row order or partitioning, and, unlike XOR,
a repeated row changes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field_code(col: Column) -> Column:
    text = col.cast("string")
    return F.when(col.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text))


def row_md5(columns: list[str]) -> Column:
    """Hex MD5 of the canonical encoding of the given columns of a row."""
    return F.md5(F.concat_ws("|", *[field_code(F.col(c)) for c in columns]))


def _lane(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(38,0)")


def checksum_agg(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: ``row_count`` and ``checksum`` text over the chosen columns (all by default)."""
    columns = list(columns or df.columns)
    digest = row_md5(columns)
    hashed = df.select(digest.alias("_d"))
    return hashed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(_lane(F.col("_d"), 1)), F.lit(0).cast("decimal(38,0)")).alias("_a"),
        F.coalesce(F.sum(_lane(F.col("_d"), 16)), F.lit(0).cast("decimal(38,0)")).alias("_b"),
    ).select(
        "row_count",
        F.concat(F.col("row_count").cast("string"), F.lit("-"), F.col("_a").cast("string"),
                 F.lit("-"), F.col("_b").cast("string")).alias("checksum"),
    )
