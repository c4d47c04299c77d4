"""Reconciliation checks. Each returns rows of (check_id, checked_rows, violations, passed).

Row-level checks are aggregates over one scan; key checks are joins or groupings.
Nulls pass domain and key-existence checks, as a SQL CHECK or foreign key would.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verilake.functions.columns import array_of_names, micros_between, percent, with_scalars

CHECK_COLUMNS = ["check_id", "checked_rows", "violations", "passed"]


def _result(df: DataFrame, check_id: str | Column, checked: Column, violations: Column) -> DataFrame:
    check = check_id if isinstance(check_id, Column) else F.lit(check_id)
    return df.select(check.alias("check_id"), checked.cast("bigint").alias("checked_rows"),
                     violations.cast("bigint").alias("violations")).withColumn(
        "passed", F.col("violations") == 0)


def union_checks(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def row_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Several row predicates over one scan: a row violates a check where its predicate
    is false. Null predicates pass (SQL CHECK semantics)."""
    names = list(checks)
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(~F.coalesce(checks[n], F.lit(True))).alias(f"_v{i}")
                   for i, n in enumerate(names)])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check_id"), F.col(f"_v{i}").alias("v"))
                               for i, n in enumerate(names)]))
    exploded = agg.select("_n", rows.alias("r"))
    return _result(exploded, F.col("r.check_id"), F.col("_n"), F.col("r.v"))


def check_not_null(df: DataFrame, columns: Sequence[str], prefix: str = "not_null:") -> DataFrame:
    """Required columns are filled; empty text is not null."""
    return row_checks(df, {f"{prefix}{c}": F.col(c).isNotNull() for c in columns})


def check_domain(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Allowed sets, ranges or orderings; a null value passes."""
    return row_checks(df, checks)


def check_formula(df: DataFrame, check_id: str, column: str | Column, expected: Column,
                  tolerance: float = 0) -> DataFrame:
    """A stored value equals its formula. With tolerance 0 the comparison is null-safe:
    a null on one side only is a violation, nulls on both sides agree."""
    return row_checks(df, {check_id: formula_holds(column, expected, tolerance)})


def formula_holds(column: str | Column, expected: Column, tolerance: float = 0) -> Column:
    """Row predicate: the stored value equals its formula (null-safe; within the
    tolerance when one is given, and then a null on one side only fails)."""
    actual = F.col(column) if isinstance(column, str) else column
    if tolerance:
        ok = (F.abs(actual - expected) <= F.lit(tolerance)) | (actual.isNull() & expected.isNull())
        return F.coalesce(ok, F.lit(False))
    return actual.eqNullSafe(expected)


def check_foreign_key(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                      check_id: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key.

    Child keys are first counted per key (map-side partial aggregation), so a key that
    holds a large share of the child rows reaches the anti join as one row with its
    count; the parent side is reduced to its distinct keys."""
    parent_keys = parent.select(F.col(parent_key).alias("_k")).distinct()
    child_keys = (child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull())
                  .groupBy("_k").agg(F.count(F.lit(1)).alias("_rows")))
    orphans = child_keys.join(parent_keys, "_k", "left_anti")
    counts = with_scalars(child.agg(F.count(F.lit(1)).alias("_n")),
                          orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_v")))
    return _result(counts, check_id, F.col("_n"), F.col("_v"))


def check_unique_key(df: DataFrame, keys: Sequence[str], check_id: str) -> DataFrame:
    """Distinct key values that occur in more than one row; a null key part is a value."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    counts = with_scalars(df.agg(F.count(F.lit(1)).alias("_n")), repeated.agg(F.count(F.lit(1)).alias("_v")))
    return _result(counts, check_id, F.col("_n"), F.col("_v"))


def check_no_gaps(df: DataFrame, column: str, check_id: str) -> DataFrame:
    """Distinct calendar days of a column form an unbroken run. checked_rows is the
    number of days; violations the missing days between the first and the last."""
    days = F.to_date(F.col(column))
    agg = df.where(F.col(column).isNotNull()).agg(
        F.count_distinct(days).alias("_n"), F.min(days).alias("_lo"), F.max(days).alias("_hi"))
    missing = F.coalesce(F.datediff("_hi", "_lo") + F.lit(1) - F.col("_n"), F.lit(0))
    return _result(agg, check_id, F.col("_n"), missing)


def check_sum_by(source: DataFrame, target: DataFrame, group: Column, column: str,
                 group_name: str = "month") -> DataFrame:
    """Control totals per group. One row per group on either side: source_total,
    target_total (0.00 for a side without rows), difference and passed (exact)."""
    def totals(df: DataFrame, name: str) -> DataFrame:
        return (df.select(group.alias(group_name), F.col(column))
                .groupBy(group_name)
                .agg(F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)").alias(name)))
    s = totals(source, "source_total").withColumnRenamed(group_name, "_gs")
    t = totals(target, "target_total").withColumnRenamed(group_name, "_gt")
    zero = F.lit(0).cast("decimal(22,2)")
    joined = s.join(t, F.col("_gs").eqNullSafe(F.col("_gt")), "full_outer")
    source_total = F.coalesce("source_total", zero)
    target_total = F.coalesce("target_total", zero)
    difference = (target_total - source_total).cast("decimal(23,2)")
    return joined.select(
        F.coalesce("_gs", "_gt").alias(group_name),
        source_total.alias("source_total"), target_total.alias("target_total"),
        difference.alias("difference"), (difference == 0).alias("passed"))


def check_total(source: DataFrame, s_col: str, target: DataFrame, t_col: str, check_id: str,
                tolerance: float = 0) -> DataFrame:
    """Overall control total: one violation when the two sums differ by more than the tolerance."""
    s = source.agg(F.coalesce(F.sum(s_col), F.lit(0)).alias("_s"))
    t = target.agg(F.coalesce(F.sum(t_col), F.lit(0)).alias("_t"), F.count(F.lit(1)).alias("_n"))
    both = with_scalars(s, t)
    bad = F.when(F.abs(F.col("_t") - F.col("_s")) > F.lit(tolerance), 1).otherwise(0)
    return _result(both, check_id, F.col("_n"), bad)


def check_recomputed(actual: DataFrame, expected: DataFrame, keys: Sequence[str],
                     columns: Sequence[str], check_id: str) -> DataFrame:
    """Keyed diff against a recomputation: violations = missing + extra + changed rows."""
    a = actual.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in columns]).withColumn("_in_a", F.lit(True))
    e = expected.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in columns]).withColumn("_in_e", F.lit(True))
    joined = a.join(e, list(keys), "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"_a_{c}").eqNullSafe(F.col(f"_e_{c}")) for c in columns],
                  F.lit(True))
    bad = F.col("_in_a").isNull() | F.col("_in_e").isNull() | ~same
    agg = joined.agg(F.count_if(F.col("_in_a").isNotNull()).alias("_n"), F.count_if(bad).alias("_v"))
    return _result(agg, check_id, F.col("_n"), F.col("_v"))


def stock_ledger(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Per product in either table: the signed sum of all movements against recorded stock."""
    balance = (movements.where(F.col("product_id").isNotNull())
               .groupBy("product_id").agg(F.sum("quantity").alias("_b")))
    stock = products.select("product_id", F.col("stock_quantity").alias("stock"))
    joined = stock.join(balance, "product_id", "full_outer")
    movement_balance = F.coalesce(F.col("_b"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("product_id").cast("bigint"), movement_balance.alias("movement_balance"),
        F.col("stock").cast("int"),
        F.coalesce(F.col("stock") == movement_balance, F.lit(False)).alias("balanced"))


def check_ledger_balance(products: DataFrame, movements: DataFrame, check_id: str) -> DataFrame:
    ledger = stock_ledger(products, movements)
    agg = ledger.agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("balanced")).alias("_v"))
    return _result(agg, check_id, F.col("_n"), F.col("_v"))


def one_to_one(source_keys: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """One row: checked_rows, missing, multiple, extra and passed, for source keys
    against target rows. A key is multiple when it has more than one target row."""
    src = source_keys.select(F.col(key).alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("_s"))
    tgt = target.select(F.col(key).alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("_t"))
    joined = src.join(tgt, "_k", "full_outer")
    agg = joined.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.count_if(F.col("_s").isNotNull() & F.col("_t").isNull()).alias("missing"),
        F.count_if(F.col("_s").isNotNull() & (F.col("_t") > 1)).alias("multiple"),
        F.count_if(F.col("_s").isNull()).alias("extra"),
    )
    return agg.select("checked_rows", *[F.col(c).cast("bigint") for c in ("missing", "multiple", "extra")]) \
        .withColumn("passed", (F.col("missing") == 0) & (F.col("multiple") == 0) & (F.col("extra") == 0))


def check_one_to_one(source_keys: DataFrame, target: DataFrame, key: str, check_id: str) -> DataFrame:
    r = one_to_one(source_keys, target, key)
    return _result(r, check_id, F.col("checked_rows"),
                   F.col("missing") + F.col("multiple") + F.col("extra"))


def share_total(df: DataFrame, column: str, total: float = 100, slack_per_row: float = 0.005) -> DataFrame:
    """One row: number of rows, summed shares, and whether they add up to ``total``
    within ``slack_per_row`` per row (the rounding slack of two-place shares)."""
    agg = df.agg(F.count(F.lit(1)).alias("categories"),
                 F.coalesce(F.sum(column), F.lit(0)).cast("decimal(15,2)").alias("share_total"))
    slack = F.col("categories").cast("decimal(20,3)") * F.lit(slack_per_row).cast("decimal(6,3)")
    return agg.select(F.col("categories").cast("bigint"), "share_total",
                      (F.abs(F.col("share_total") - F.lit(total)) <= slack).alias("passed"))


def check_share_total(df: DataFrame, column: str, check_id: str, total: float = 100,
                      slack_per_row: float = 0.005) -> DataFrame:
    r = share_total(df, column, total, slack_per_row)
    return _result(r, check_id, F.col("categories"), F.when(F.col("passed"), 0).otherwise(1))


def payment_reconciliation(orders: DataFrame, txns: DataFrame) -> DataFrame:
    """Per order: what its successful ledger rows collected against what it should have.

    Collected = successful payments - successful refunds + successful adjustments
    (refunds are stored positive, adjustments signed). An order is expected to collect
    its total amount, or nothing once cancelled. The ledger is reduced to order grain
    (map-side partial sums) before it meets the orders, so an order with many retries
    costs one row in the join.
    """
    ok = F.col("status") == "success"
    kind = F.col("transaction_type")
    ledger = txns.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.coalesce(F.sum(F.when(ok & (kind == "payment"), F.col("amount"))), F.lit(0)).alias("paid"),
        F.coalesce(F.sum(F.when(ok & (kind == "refund"), F.col("amount"))), F.lit(0)).alias("refunded"),
        F.coalesce(F.sum(F.when(ok & (kind == "adjustment"), F.col("amount"))), F.lit(0)).alias("adjusted"))
    zero = F.lit(0).cast("decimal(22,2)")
    joined = orders.select("order_id", "order_status", "total_amount").join(ledger, "order_id", "left")
    collected = (F.coalesce("paid", zero) - F.coalesce("refunded", zero) + F.coalesce("adjusted", zero))
    expected = F.when(F.col("order_status") == "cancelled", zero).otherwise(F.coalesce("total_amount", zero))
    return joined.select(
        F.col("order_id").cast("bigint"), "order_status", "total_amount",
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce("paid", zero).cast("decimal(22,2)").alias("paid_amount"),
        F.coalesce("refunded", zero).cast("decimal(22,2)").alias("refunded_amount"),
        F.coalesce("adjusted", zero).cast("decimal(22,2)").alias("adjusted_amount"),
        collected.cast("decimal(23,2)").alias("net_collected"),
        expected.cast("decimal(22,2)").alias("expected_collection"),
        (collected - expected).cast("decimal(24,2)").alias("difference"),
        (collected == expected).alias("reconciled"))


def late_arrivals(df: DataFrame, happened: str, recorded: str, group: Column, group_name: str,
                  threshold_hours: float = 24) -> DataFrame:
    """Per group: rows, rows recorded more than ``threshold_hours`` after they happened,
    their share in percent, and the longest delay in hours. Rows missing either time
    are counted as rows but never as late."""
    delay_hours = micros_between(F.col(happened), F.col(recorded)) / F.lit(3_600_000_000)
    late = delay_hours > F.lit(threshold_hours)
    agg = df.groupBy(group.alias(group_name)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.max(delay_hours).alias("max_delay_hours"))
    return agg.select(group_name, F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"),
                      percent(F.col("late_rows"), F.col("rows")).cast("decimal(5,2)").alias("late_share_percent"),
                      F.round("max_delay_hours", 2).alias("max_delay_hours"))


def latest_versions(df: DataFrame, key: str, tracking_column: str, tie_breakers: list | None = None) -> DataFrame:
    """One row per key: its version with the greatest tracking value. Versions that tie
    are ordered by ``tie_breakers`` so the choice does not depend on row order."""
    w = Window.partitionBy(key).orderBy(F.col(tracking_column).desc_nulls_last(), *(tie_breakers or []))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keyed_diff(source: DataFrame, target: DataFrame, key: str, columns: tuple[str, ...],
               target_casts: dict[str, str] | None = None) -> DataFrame:
    """(key, diff_type, changed_columns): orders only in the source ('missing'), only in
    the target ('extra'), or in both with differing columns ('changed'). Values compare
    exactly and null-safely; ``target_casts`` reads target text as numbers first."""
    casts = target_casts or {}
    s = source.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_in_s"))
    t = target.select(F.col(key).alias("_k"),
                      *[(F.col(c).try_cast(casts[c]) if c in casts else F.col(c)).alias(f"_t_{c}") for c in columns],
                      F.lit(True).alias("_in_t"))
    joined = s.join(t, "_k", "full_outer")
    changed = array_of_names([(c, ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}"))) for c in columns])
    kind = (F.when(F.col("_in_t").isNull(), "missing").when(F.col("_in_s").isNull(), "extra").otherwise("changed"))
    both = F.col("_in_s").isNotNull() & F.col("_in_t").isNotNull()
    out = joined.select(F.col("_k").alias(key), kind.alias("diff_type"),
                        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.where((F.col("diff_type") != "changed") | (F.size("changed_columns") > 0))
