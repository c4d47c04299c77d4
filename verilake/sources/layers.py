"""Keyed tables whose new versions are kept apart and merged on read.

A table starts as a base. Every later write adds a layer that holds only the new and changed rows,
so a small load writes a small layer and leaves all stored files as they are. Readers take a
key's row from the newest layer that has it. Once the layers hold a good part of the table, ``compact``
folds them into a new base.

Each write goes to a folder of its own and counts from the moment a row of the commit log names it. A
write that dies leaves a folder that no reader sees, and a write repeated under the same label is
skipped. Nothing is deleted: folders of earlier bases stay readable to jobs that started on them. One
writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from verilake.functions.columns import array_of_names
from verilake.session import new_run_id
from verilake.sources.files import in_stored_types, table_exists

COMMIT_SCHEMA = "version long, folder string, is_base boolean, label string, row_count long"
# Most rows in layers whose keys are sent to all tasks; beyond that the base is joined by shuffling.
BROADCAST_KEYS = 1_000_000


def same_key(one: DataFrame, other: DataFrame, keys: Sequence[str]) -> Column:
    """Whether two tables' rows agree in ``keys``, null being a value like any other."""
    return reduce(Column.__and__, [one[key].eqNullSafe(other[key]) for key in keys])


def changed_rows(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that are new or differ, with ``change`` and ``changed_columns``. Null equals only null."""
    known = stored.select(*[F.col(name).alias(f"_{name}") for name in stored.columns], F.lit(True).alias("_known"))
    pairs = known.select(*[F.col(f"_{key}").alias(key) for key in keys], *[name for name in known.columns if name[1:] not in keys])
    joined = rows.join(pairs, same_key(rows, pairs, keys), "left").drop(*[pairs[key] for key in keys])
    added = F.col("_known").isNull()
    differing = array_of_names([(name, ~added & ~F.col(name).eqNullSafe(F.col(f"_{name}"))) for name in rows.columns if name not in keys])
    return (joined.select(*rows.columns, F.when(added, "added").otherwise("changed").alias("change"), differing.alias("changed_columns"))
            .where((F.col("change") == "added") | (F.size("changed_columns") > 0)))


class LayeredTable:
    """A table at ``path`` with at most one row for each value of ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark, self._path, self.keys = spark, path, list(keys)

    def commits(self) -> list[Row]:
        """The write of the current base and of each layer on it, oldest first."""
        log = f"{self._path}/commits"
        if not table_exists(self._spark, log):
            return []
        rows = sorted(self._spark.read.schema(COMMIT_SCHEMA).parquet(log).collect(), key=lambda row: row.version)
        return rows[max(i for i, row in enumerate(rows) if row.is_base):]

    def _write(self, rows: DataFrame, is_base: bool, label: str | None) -> int:
        commits = self.commits()
        folder = f"rows/{new_run_id()}"
        if commits and not is_base:
            rows = in_stored_types(rows, self._stored(commits[0]).schema)
        rows.write.parquet(f"{self._path}/{folder}")
        count = self._spark.read.parquet(f"{self._path}/{folder}").count()
        if count or is_base:
            version = commits[-1].version + 1 if commits else 1
            self._spark.createDataFrame([(version, folder, is_base, label, count)], COMMIT_SCHEMA).coalesce(1).write.mode(
                "append").parquet(f"{self._path}/commits")
        return count

    def _stored(self, commit: Row) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{commit.folder}")

    def create(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, one for each key, the table's contents, and return them."""
        self._write(rows, True, None)
        return self.read()

    def add(self, rows: DataFrame, label: str | None = None) -> int:
        """Add new and changed rows, one for each key, as a layer; return their number. No rows, no layer.

        A ``label`` names the write: if it is already in the table, nothing happens.
        """
        commits = self.commits()
        if label is not None and any(commit.label == label for commit in commits):
            return 0
        return self._write(rows, not commits, label)

    def read(self) -> DataFrame:
        """The table's rows: each key's newest."""
        base, *layers = self.commits()
        if not layers:
            return self._stored(base)
        newest = reduce(DataFrame.unionByName, [self._stored(layer).withColumn("_version", F.lit(layer.version)) for layer in layers])
        if len(layers) > 1:
            order = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            newest = newest.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
        newest = newest.drop("_version")
        replaced = newest.select(*self.keys)
        if sum(layer.row_count for layer in layers) <= BROADCAST_KEYS:
            replaced = F.broadcast(replaced)
        stored = self._stored(base)
        return stored.join(replaced, same_key(stored, replaced, self.keys), "left_anti").unionByName(newest)

    def greatest(self, column: str):
        """The greatest value of a column over all stored rows, replaced ones included; None without one."""
        parts = [self._stored(commit).select(column) for commit in self.commits()]
        return reduce(DataFrame.union, parts).agg(F.max(column)).first()[0] if parts else None

    def compact(self, most_layers: int = 20, most_share: float = 0.1) -> bool:
        """Fold the layers into a new base if there are more than ``most_layers``, or if they hold more than
        ``most_share`` of the base's rows. Returns whether it did."""
        base, *layers = self.commits()
        due = len(layers) > most_layers or sum(layer.row_count for layer in layers) > most_share * base.row_count
        if layers and due:
            self._write(self.read(), True, layers[-1].label)
        return bool(layers) and due
