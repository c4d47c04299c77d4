"""Load steps: the order roll-up, the transform guard, schema conforming, the
incremental merge and user functions applied batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verilake.functions.columns import array_of_names, ntz, null_or_nan, with_scalars


def order_rollup(orders: DataFrame) -> DataFrame:
    """Per non-null customer: orders with an id, summed amount (0.00 when all are null)
    and the latest order date. Map-side partial aggregation keeps a customer with a
    large share of the orders from landing whole on one task."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.count("order_id").cast("bigint").alias("order_count"),
                F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
                F.max("order_date").alias("last_order_date"))
            .select(F.col("customer_id").cast("bigint"), "order_count", "total_spent", "last_order_date"))


def merge_rollups(rollups: DataFrame) -> DataFrame:
    """Roll-ups of different orders, several rows for a customer, as one roll-up of all."""
    return rollups.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"), F.sum("total_spent").cast("decimal(22,2)").alias("total_spent"),
        F.max("last_order_date").alias("last_order_date"))


def guard_report(source: DataFrame, result: DataFrame) -> DataFrame:
    """One row: rows_in, rows_out, null_columns (result columns null in every row, NaN as
    null, in schema order) and status ERROR (no rows), WARNING (null columns) or OK."""
    fields = result.schema.fields
    out = result.agg(F.count(F.lit(1)).alias("rows_out"),
                     *[F.count_if(~null_or_nan(F.col(f"`{f.name}`"), f.dataType)).alias(f"_v{i}")
                       for i, f in enumerate(fields)])
    rows_in = source.agg(F.count(F.lit(1)).alias("rows_in"))
    nulls = array_of_names([(f.name, (F.col(f"_v{i}") == 0) & (F.col("rows_out") > 0))
                            for i, f in enumerate(fields)])
    return with_scalars(rows_in, out).select(
        F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"), nulls.alias("null_columns"),
        F.when(F.col("rows_out") == 0, "ERROR").when(F.size(nulls) > 0, "WARNING").otherwise("OK").alias("status"))


def text_limit_flags(df: DataFrame, limits: Mapping[str, int]) -> Column:
    """Names of the columns whose text is longer than its limit in characters, in the
    order of ``limits``. Null is never too long."""
    return array_of_names([(name, F.coalesce(F.char_length(F.col(name)) > F.lit(limit), F.lit(False)))
                           for name, limit in limits.items()])


def flag_text_limits(df: DataFrame, limits: Mapping[str, int], flag: str = "too_long") -> DataFrame:
    """All rows unchanged plus an array column naming the columns over their limits."""
    return df.withColumn(flag, text_limit_flags(df, limits))


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None,
                      reason: str = "rejected_columns") -> DataFrame:
    """Cast to the target schema as a database would on insert: each column is cast with
    ``try_cast``; a non-null value that does not fit names its column in ``reason``.
    Columns missing from ``df`` take their default (or null)."""
    defaults = dict(defaults or {})
    present = set(df.columns)
    casts, flags = [], []
    for field in schema.fields:
        if field.name in present:
            cast = F.col(f"`{field.name}`").try_cast(field.dataType)
            flags.append((field.name, F.col(f"`{field.name}`").isNotNull() & cast.isNull()))
        else:
            cast = F.lit(defaults.get(field.name)).cast(field.dataType)
        casts.append(cast.alias(field.name))
    return df.select(*casts, array_of_names(flags).alias(reason))


def standard_code(column: str) -> Column:
    """A code as the warehouse spells it: no outer spaces, lower case, underscores for inner spaces."""
    return F.replace(F.lower(F.trim(column)), F.lit(" "), F.lit("_"))


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Names of the rules that a row breaks, in their order. A rule that null leaves undecided isn't broken."""
    return array_of_names([(name, F.coalesce(~holds, F.lit(False))) for name, holds in rules.items()])


def split_rejects(conformed: DataFrame, reason: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the reason column, rejected rows with it)."""
    ok = F.size(F.col(reason)) == 0
    return conformed.where(ok).drop(reason), conformed.where(~ok)


def as_loaded_orders(orders: DataFrame, loaded_at, load_batch_id: int) -> DataFrame:
    """Shop orders in the warehouse copy's columns: shipping cost as two-decimal text,
    and this run's load time and batch id."""
    return orders.select(
        F.col("order_id").cast("bigint"), F.col("customer_id").cast("bigint"), "order_date",
        "order_status", F.col("total_amount").cast("decimal(12,2)"),
        F.col("discount_amount").cast("decimal(10,2)"), F.col("tax_amount").cast("decimal(10,2)"),
        F.col("shipping_cost").cast("decimal(38,2)").cast("string").alias("shipping_cost"),
        "payment_method", "updated_at",
        ntz(loaded_at).alias("loaded_at"),
        F.lit(load_batch_id).cast("bigint").alias("load_batch_id"))


def rows_after(source: DataFrame, tracking_column: str, high_water_mark) -> DataFrame:
    """Source rows strictly after the high-water mark (all rows when there is none).
    The mark is a literal, so the filter reaches the parquet scan."""
    if high_water_mark is None:
        return source
    return source.where(F.col(tracking_column) > ntz(high_water_mark))


def rows_missed(source: DataFrame, target: DataFrame, keys: Sequence[str], tracking_column: str, since=None) -> DataFrame:
    """Source rows after ``since`` (all rows when there is none) that ``target`` doesn't hold
    in this or a later version. Only the target's rows after ``since`` matter for that."""
    held = rows_after(target, tracking_column, since).groupBy(*keys).agg(F.max(tracking_column).alias("_held"))
    return (rows_after(source, tracking_column, since).join(held, list(keys), "left")
            .where(F.col("_held").isNull() | (F.col("_held") < F.col(tracking_column))).select(*source.columns))


# What decides which of two versions of a loaded order with one updated_at is the later, in turn.
LOADED_ORDER_TIES = ("loaded_at", "load_batch_id", "customer_id", "order_date", "order_status", "total_amount",
                     "discount_amount", "tax_amount", "shipping_cost", "payment_method")


def greatest_first(columns: Sequence[str]) -> list[Column]:
    """A sort order by the columns in turn, greatest value first and null last."""
    return [F.col(column).desc_nulls_last() for column in columns]


def merge_latest(target: DataFrame, new_rows: DataFrame, keys: Sequence[str], tracking_column: str,
                 ties: Sequence[str] = ()) -> DataFrame:
    """One row per key: its version with the greatest tracking value; on a tie a new
    row beats a target row, then the greater values in ``ties`` win. Exact repeats collapse to one row first, by a grouping that
    folds copies map-side, so a key with many copies never reaches the window whole."""
    tagged = (target.dropDuplicates().withColumn("_new", F.lit(0))
              .unionByName(new_rows.select(*target.columns).withColumn("_new", F.lit(1))))
    w = Window.partitionBy(*keys).orderBy(F.desc(tracking_column), F.desc("_new"), *greatest_first(ties))
    return tagged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_new")


def latest_versions(rows: DataFrame, keys: Sequence[str], tracking_column: str, ties: Sequence[str] = ()) -> DataFrame:
    """One row per key: its version with the greatest tracking value, then with the greater values in ``ties``."""
    return merge_latest(rows, rows.limit(0), keys, tracking_column, ties)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType | str) -> DataFrame:
    """Apply a user's row-local function to every Arrow batch of every partition."""
    return df.mapInArrow(lambda batches: map(fn, batches), schema)


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pa.Table], pa.Table], schema: T.StructType | str) -> DataFrame:
    """Apply a user's function to all rows of each key together, however they are stored.

    Rows with a null in their key belong to no group and are dropped. A group is held in one task's memory,
    so select only the columns that the function needs.
    """
    keyed = df.where(reduce(Column.__and__, [F.col(key).isNotNull() for key in keys]))
    return keyed.groupBy(*keys).applyInArrow(fn, schema)


def order_net_and_payment_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Row-local: net = total - discount (null if either is null); payment_key = the
    payment method trimmed, lower-cased, with inner spaces as underscores."""
    net = pc.subtract(batch["total_amount"], batch["discount_amount"])
    key = pc.replace_substring(pc.utf8_lower(pc.utf8_trim_whitespace(batch["payment_method"])), " ", "_")
    return pa.record_batch({"order_id": batch["order_id"], "net_amount": net.cast(pa.decimal128(13, 2)), "payment_key": key})


ORDER_NET_SCHEMA = "order_id bigint, net_amount decimal(13,2), payment_key string"


def order_sequence(orders: pa.Table) -> pa.Table:
    """One customer's orders in the order of their dates, undated ones last: each one's number, the calendar days
    since the one before (null for the first, or without both dates), and the amount spent so far."""
    orders = orders.sort_by([("order_date", "ascending"), ("order_id", "ascending")])
    day = pc.cast(pc.floor_temporal(orders["order_date"], unit="day"), pa.date32()).cast(pa.int32()).combine_chunks()
    before = pa.concat_arrays([pa.nulls(1, pa.int32()), day[:-1]])
    cents = pc.multiply(pc.fill_null(orders["total_amount"], Decimal("0.00")), pa.scalar(Decimal(100))).cast(pa.int64())
    total = pc.multiply(pa.array(np.cumsum(cents.to_numpy())).cast(pa.decimal128(19, 0)), pa.scalar(Decimal("0.01")))
    return pa.table({"customer_id": orders["customer_id"], "order_id": orders["order_id"],
                     "order_number": pa.array(np.arange(1, len(orders) + 1, dtype=np.int32)),
                     "days_since_previous": pc.subtract(day, before), "running_total": total.cast(pa.decimal128(22, 2))})


ORDER_SEQUENCE_SCHEMA = ("customer_id bigint, order_id bigint, order_number int, days_since_previous int, "
                         "running_total decimal(22,2)")


def version_history(versions: DataFrame, keys: Sequence[str], tracking_column: str) -> DataFrame:
    """Every version of each key with the time it was valid: from its own ``tracking_column`` to the next version's.

    ``versions`` holds one row for each key and tracking value. The last version has no end and is current.
    """
    following = F.lead(tracking_column).over(Window.partitionBy(*keys).orderBy(tracking_column))
    others = [column for column in versions.columns if column not in (*keys, tracking_column)]
    return versions.select(*keys, F.col(tracking_column).alias("valid_from"), following.alias("valid_to"),
                           following.isNull().alias("is_current"), *others)


@dataclass(frozen=True)
class ForeignKey:
    """``table.column`` names a row of ``parent`` by its first column."""
    table: str
    column: str
    parent: str


def with_broken_keys(tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey],
                     keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Each table with ``broken_keys``: its foreign key columns that point to no row without broken keys.

    A row that depends on a broken one is thus broken too. Parents come before their children in ``tables``. Null keys
    point to nothing and hold. ``keep`` stores a judged table under its name, as its children read it again.
    """
    judged: dict[str, DataFrame] = {}
    for name, rows in tables.items():
        broken = []
        for key in (key for key in foreign_keys if key.table == name):
            parent = judged[key.parent]
            found = parent.where(F.size("broken_keys") == 0).select(F.col(parent.columns[0]).alias(key.column)).distinct()
            rows = rows.join(found.withColumn(f"_has_{key.column}", F.lit(True)), key.column, "left")
            broken.append((key.column, F.col(key.column).isNotNull() & F.col(f"_has_{key.column}").isNull()))
        broken.sort(key=lambda flag: tables[name].columns.index(flag[0]))
        judged[name] = keep(name, rows.select(*tables[name].columns, array_of_names(broken).alias("broken_keys")))
    return judged
