"""Source-to-target validation over whole tables.

The finding operators return rows of ``FINDING_COLUMNS`` and no rows when clean:
COUNT_MISMATCH, HIGH_NULL_PERCENTAGE, DATATYPE_MISMATCH, DUPLICATES_FOUND,
OUTLIERS_DETECTED and EMPTY_RESULT. NaN counts as null throughout.

Measures that several findings share (row count, null counts, means and deviations)
come from one aggregate over the target, so a full comparison scans the target three
times whatever its width: measures, outlier counts and the duplicate grouping.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verilake.functions.columns import is_numeric, nan_as_null, null_or_nan, simple_type, with_scalars
from verilake.functions.digest import checksum_agg
from verilake.sources.files import staged

FINDING_COLUMNS = ["type", "severity", "column_name", "expected", "actual", "affected_rows",
                   "percentage", "mean", "std"]
FINDING_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("expected", T.StringType()),
    T.StructField("actual", T.StringType()), T.StructField("affected_rows", T.LongType()),
    T.StructField("percentage", T.DoubleType()), T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])


def _finding(type_: str, severity: str, column_name: Column | None = None,
             expected: Column | None = None, actual: Column | None = None,
             affected: Column | None = None, percentage: Column | None = None,
             mean: Column | None = None, std: Column | None = None) -> list[Column]:
    def val(c, t):
        return (c if c is not None else F.lit(None)).cast(t)
    return [F.lit(type_).alias("type"), F.lit(severity).alias("severity"),
            val(column_name, "string").alias("column_name"), val(expected, "string").alias("expected"),
            val(actual, "string").alias("actual"), val(affected, "bigint").alias("affected_rows"),
            val(percentage, "double").alias("percentage"), val(mean, "double").alias("mean"),
            val(std, "double").alias("std")]


def no_findings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FINDING_SCHEMA)


def table_measures(df: DataFrame) -> DataFrame:
    """One row: ``_rows``, and per column i ``_null_i``; per numeric column ``_mean_i``,
    ``_std_i`` (sample deviation) over non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(null_or_nan(c, field.dataType)).alias(f"_null_{i}"))
        if is_numeric(field.dataType):
            x = nan_as_null(c, field.dataType).cast("double")
            aggs += [F.avg(x).alias(f"_mean_{i}"), F.stddev_samp(x).alias(f"_std_{i}")]
    return df.agg(*aggs)


def count_mismatch(source: DataFrame, target: DataFrame, tolerance: float = 0.05,
                   target_measures: DataFrame | None = None, grain: Sequence[str] | None = None) -> DataFrame:
    """COUNT_MISMATCH, HIGH, when ``|s - t| > tolerance * s``; percentage over max(s, 1), unrounded.

    For a target that aggregates the source, ``grain`` names the columns it groups by; the source then
    counts its distinct combinations of them without nulls."""
    if grain:
        source = source.select(*grain).dropna().distinct()
    s = source.agg(F.count(F.lit(1)).alias("_s"))
    t = (target_measures if target_measures is not None else table_measures(target)).select(
        F.col("_rows").alias("_t"))
    diff = F.abs(F.col("_s") - F.col("_t"))
    return (with_scalars(s, t).where(diff > F.lit(tolerance) * F.col("_s"))
            .select(*_finding("COUNT_MISMATCH", "HIGH", expected=F.col("_s"), actual=F.col("_t"),
                              affected=diff,
                              percentage=diff.cast("double") / F.greatest(F.col("_s"), F.lit(1)) * 100)))


def high_null_columns(target: DataFrame, threshold: float = 50,
                      target_measures: DataFrame | None = None) -> DataFrame:
    """HIGH_NULL_PERCENTAGE, MEDIUM, per column whose null share * 100 is strictly above the threshold."""
    m = target_measures if target_measures is not None else table_measures(target)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("name"), F.col(f"_null_{i}").alias("nulls"))
        for i, f in enumerate(target.schema.fields)]))
    rows = m.select("_rows", per_column.alias("c"))
    share = F.col("c.nulls").cast("double") / F.col("_rows") * 100
    return (rows.where((F.col("_rows") > 0) & (share > F.lit(threshold)))
            .orderBy("c.pos")
            .select(*_finding("HIGH_NULL_PERCENTAGE", "MEDIUM", column_name=F.col("c.name"),
                              affected=F.col("c.nulls"), percentage=F.round(share, 2))))


def type_differences(source_schema: T.StructType, target_schema: T.StructType) -> list[tuple[str, str, str]]:
    """(column, source type, target type) for shared names whose declared types differ."""
    target_types = {f.name: f.dataType for f in target_schema.fields}
    return [(f.name, simple_type(f.dataType), simple_type(target_types[f.name]))
            for f in source_schema.fields
            if f.name in target_types and f.dataType != target_types[f.name]]


def type_mismatch(source: DataFrame, target: DataFrame) -> DataFrame:
    """DATATYPE_MISMATCH, MEDIUM, per shared column whose declared types differ, only when
    both tables have rows. Types come from the schemas, never from values."""
    spark = source.sparkSession
    diffs = spark.createDataFrame(type_differences(source.schema, target.schema),
                                  "column_name string, expected string, actual string")
    has_rows = with_scalars(source.limit(1).agg(F.count(F.lit(1)).alias("_s")),
                            target.limit(1).agg(F.count(F.lit(1)).alias("_t")))
    return (with_scalars(diffs, has_rows).where((F.col("_s") > 0) & (F.col("_t") > 0))
            .select(*_finding("DATATYPE_MISMATCH", "MEDIUM", column_name=F.col("column_name"),
                              expected=F.col("expected"), actual=F.col("actual"))))


def duplicate_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and ``_dups`` (rows beyond the first of each group of whole-row
    copies, nulls equal). Map-side partial counts collapse copies before the shuffle."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
    return groups.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_rows"),
                      F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("_dups"))


def duplicate_rows(target: DataFrame) -> DataFrame:
    """DUPLICATES_FOUND, LOW: whole-row copies beyond the first."""
    d = duplicate_counts(target)
    return (d.where((F.col("_rows") > 0) & (F.col("_dups") > 0))
            .select(*_finding("DUPLICATES_FOUND", "LOW", affected=F.col("_dups"),
                              percentage=F.round(F.col("_dups").cast("double") / F.col("_rows") * 100, 2))))


def sigma_outliers(target: DataFrame, k: float = 3, target_measures: DataFrame | None = None) -> DataFrame:
    """OUTLIERS_DETECTED, LOW, per numeric column with values beyond ``k`` sample
    deviations of the mean (only where the deviation is positive)."""
    numeric = [(i, f) for i, f in enumerate(target.schema.fields) if is_numeric(f.dataType)]
    if not numeric:
        return no_findings(target.sparkSession)
    m = target_measures if target_measures is not None else table_measures(target)
    stats = m.select("_rows", *[c for i, _ in numeric for c in (f"_mean_{i}", f"_std_{i}")])
    outliers = with_scalars(target, stats).agg(
        *[F.count_if(F.abs(nan_as_null(F.col(f"`{f.name}`"), f.dataType).cast("double") - F.col(f"_mean_{i}"))
                     > F.lit(k) * F.col(f"_std_{i}")).alias(f"_out_{i}") for i, f in numeric])
    counts = with_scalars(outliers, stats)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("name"), F.col(f"_out_{i}").alias("out"),
                 F.col(f"_mean_{i}").alias("mean"), F.col(f"_std_{i}").alias("std"))
        for i, f in numeric]))
    rows = counts.select("_rows", per_column.alias("c"))
    return (rows.where((F.col("c.std") > 0) & (F.col("c.out") > 0))
            .orderBy("c.pos")
            .select(*_finding("OUTLIERS_DETECTED", "LOW", column_name=F.col("c.name"),
                              affected=F.col("c.out"),
                              percentage=F.round(F.col("c.out").cast("double") / F.col("_rows") * 100, 2),
                              mean=F.round(F.col("c.mean"), 2), std=F.round(F.col("c.std"), 2))))


def empty_result(target: DataFrame) -> DataFrame:
    """EMPTY_RESULT, HIGH, when the target has no rows (only one row is ever read)."""
    n = target.limit(1).agg(F.count(F.lit(1)).alias("_n"))
    return n.where(F.col("_n") == 0).select(*_finding("EMPTY_RESULT", "HIGH", affected=F.lit(0)))


def compare_tables(source: DataFrame, target: DataFrame, tolerance: float = 0.05,
                   null_threshold: float = 50, k: float = 3, check_count: bool = True,
                   check_empty: bool = True, grain: Sequence[str] | None = None) -> DataFrame:
    """All findings for a source and target pair as one report; ``grain`` as in ``count_mismatch``."""
    measures = table_measures(target)
    parts = []
    if check_count:
        parts.append(count_mismatch(source, target, tolerance, measures, grain))
    parts += [high_null_columns(target, null_threshold, measures), type_mismatch(source, target),
              duplicate_rows(target), sigma_outliers(target, k, measures)]
    if check_empty:
        parts.append(empty_result(target))
    return reduce(DataFrame.unionByName, parts)


# Assertion phrases, checked in this order; the first one found in an assertion
# (case-insensitively) decides how it is judged.
ASSERTION_RULES = (
    (("no null", "not null"), "no_nulls"),
    (("all records",), "has_rows"),
    (("data types match", "schema match"), "types_match"),
    (("no duplicates",), "no_duplicates"),
    (("no errors",), "always"),
)


def assertion_verdict(assertion: Column, facts: Mapping[str, Column]) -> Column:
    """PASSED or FAILED by the first matching rule; UNCHECKED when no rule matches."""
    text = F.lower(assertion)
    verdict = None
    for phrases, fact in ASSERTION_RULES:
        hit = reduce(lambda a, b: a | b, [text.contains(p) for p in phrases])
        outcome = F.when(facts[fact], "PASSED").otherwise("FAILED")
        verdict = F.when(hit, outcome) if verdict is None else verdict.when(hit, outcome)
    return verdict.otherwise("UNCHECKED")


def pair_facts(source: DataFrame, target: DataFrame, with_findings: bool = True) -> DataFrame:
    """One row of booleans the assertions are judged on (no null cell in the target, the
    target has rows, declared types match, no whole-row copies) and the row counts.
    With ``with_findings`` it also carries the finding counts a scenario needs: all
    findings, count mismatches and empty results."""
    measures = table_measures(target)
    null_cells = reduce(lambda a, b: a + b, [F.col(f"_null_{i}") for i in range(len(target.columns))],
                        F.lit(0))
    base = measures.select(F.col("_rows").alias("target_rows"), (null_cells == 0).alias("no_nulls"),
                           (F.col("_rows") > 0).alias("has_rows"))
    dups = duplicate_counts(target).select((F.col("_dups") == 0).alias("no_duplicates"))
    types = type_mismatch(source, target).agg((F.count(F.lit(1)) == 0).alias("types_match"))
    source_rows = source.agg(F.count(F.lit(1)).alias("source_rows"))
    parts = [dups, types, source_rows]
    if with_findings:
        parts.append(compare_tables(source, target).agg(
            F.count(F.lit(1)).alias("all_findings"),
            F.count_if(F.col("type") == "COUNT_MISMATCH").alias("count_findings"),
            F.count_if(F.col("type") == "EMPTY_RESULT").alias("empty_findings")))
    return reduce(with_scalars, parts, base).withColumn("always", F.lit(True))


def check_assertions(assertions: DataFrame, facts: DataFrame, pair_keys: Sequence[str]) -> DataFrame:
    """One verdict per assertion. ``assertions`` has scenario_id, ``pair_keys`` and an
    ``assertions`` array; ``facts`` has ``pair_keys`` and the fact columns."""
    exploded = assertions.select("scenario_id", *pair_keys,
                                 F.posexplode("assertions").alias("pos", "assertion"))
    joined = exploded.join(F.broadcast(facts), list(pair_keys), "left")
    fact_cols = {fact: F.coalesce(F.col(fact), F.lit(False)) for _, fact in ASSERTION_RULES}
    return joined.select("scenario_id", (F.col("pos") + 1).cast("int").alias("position"),
                         "assertion", assertion_verdict(F.col("assertion"), fact_cols).alias("verdict"))


PROFILE_SCHEMA = ("column_name string, data_type string, row_count bigint, column_count int, "
                  "null_count bigint, null_percentage double, distinct_count bigint, min double, "
                  "max double, mean double, median double, std double")


def long_cells(df: DataFrame) -> DataFrame:
    """(pos, v): every non-null cell (NaN excluded) as the column's position and its
    text. A column's text form is one-to-one with its values."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), nan_as_null(F.col(f"`{f.name}`"), f.dataType).cast("string").alias("v"))
        for i, f in enumerate(df.schema.fields)]))
    return df.select(cells.alias("c")).select("c.pos", "c.v").where(F.col("v").isNotNull())


def approximate_distinct_counts(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """(pos, distinct) per column: about how many distinct non-null values it has.

    One HyperLogLog sketch per column (a compact binary buffer, merged across partitions), sized so
    its standard error is ``relative_error``.
    """
    lg_k = min(21, max(4, math.ceil(math.log2((1.04 / relative_error) ** 2))))
    sketches = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(
        nan_as_null(F.col(f"`{f.name}`"), f.dataType).cast("string"), lg_k)).alias(f"_d{i}")
        for i, f in enumerate(df.schema.fields)])
    return sketches.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.col(f"_d{i}").alias("distinct"))
        for i in range(len(df.columns))])).alias("d")).select("d.*")


def value_counts(df: DataFrame) -> DataFrame:
    """(pos, v, k): each column's distinct non-null values as text, and how often each occurs; stored.

    All columns share one shuffle. Repeats are folded before it, and a column's values are dealt over all tasks.
    """
    return staged(long_cells(df).groupBy("pos", "v").agg(F.count(F.lit(1)).alias("k")), "value_counts")


# Parts that a median's window is cut into in each round.
MEDIAN_BINS = 256


def exact_medians(counts: DataFrame, columns: Sequence[int]) -> DataFrame:
    """(pos, median) of the numeric ``columns`` from their value counts: the exact median (midpoint of the two
    middle values for an even count).

    Selection by repeated histograms, without a sort: the window of values that holds a middle rank is cut into
    equal parts, the part with that rank becomes the next window, and the search ends when a window
    holds one value. A round reads the stored counts and returns at most ``MEDIAN_BINS`` + 2 rows for each search to the
    driver, whatever the table's size.
    """
    spark, infinity = counts.sparkSession, float("inf")
    values = counts.where(F.col("pos").isin(list(columns))).select("pos", F.col("v").cast("double").alias("x"), "k")
    finite = F.when(F.abs("x") < infinity, F.col("x"))
    totals = values.groupBy("pos").agg(F.sum("k").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()
    # Each search: its column, the rank it wants within its window, and the window's bounds.
    searches = {(row.pos, side): (rank, row.low, row.high) for row in totals for side, rank in enumerate(((row.n - 1) // 2, row.n // 2))}
    while any(low < high for _, low, high in searches.values()):
        windows = spark.createDataFrame([(pos, side, low, high) for (pos, side), (_, low, high) in searches.items() if low < high],
                                        "pos int, side int, low double, high double")
        found, ranks = {}, {search: rank for search, (rank, _, _) in searches.items()}
        inside = values.join(F.broadcast(windows), "pos").where("x between low and high")
        bounds = inside.groupBy("pos", "side").agg(F.min(finite).alias("first"), F.max(finite).alias("last"))
        # Halves keep the width of the widest window finite.
        share = F.try_divide(F.col("x") / 2 - F.col("first") / 2, F.col("last") / 2 - F.col("first") / 2)
        part = (F.when(F.col("x") == -infinity, -1).when(F.col("x") == infinity, MEDIAN_BINS)
                .otherwise(F.least(F.lit(MEDIAN_BINS - 1), F.floor(F.coalesce(share, F.lit(0.0)) * MEDIAN_BINS).cast("int"))))
        parts = (inside.join(F.broadcast(bounds), ["pos", "side"]).groupBy("pos", "side", part.alias("part"))
                 .agg(F.sum("k").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("part").collect())
        for row in parts:
            search = row.pos, row.side
            if search not in found and ranks[search] < row.n:
                found[search] = ranks[search], row.low, row.high
            ranks[search] -= row.n
        searches |= found
    return spark.createDataFrame([(pos, (searches[pos, 0][1] + searches[pos, 1][1]) / 2) for pos, side in searches if side == 0],
                                 "pos int, median double")


def profile_table(df: DataFrame, approximate: bool = False, relative_error: float = 0.01) -> DataFrame:
    """One row per column: type, nulls, distinct values and, for numbers, min, max, mean,
    median and sample deviation (0 for one value). An empty table gives one
    EMPTY_DATASET row.

    Exact mode counts distinct values and takes the interpolated median exactly; the
    approximate mode uses HyperLogLog++ (relative error ``relative_error``) and a
    quantile sketch whose rank error is a tenth of that, so memory stays bounded on
    very large tables.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = nan_as_null(F.col(f"`{f.name}`"), f.dataType)
        aggs.append(F.count_if(null_or_nan(F.col(f"`{f.name}`"), f.dataType)).alias(f"_null_{i}"))
        if is_numeric(f.dataType):
            x = c.cast("double")
            median = (F.percentile_approx(x, 0.5, int(10 / relative_error)) if approximate
                      else F.lit(None).cast("double"))
            aggs += [F.min(x).alias(f"_min_{i}"), F.max(x).alias(f"_max_{i}"), F.avg(x).alias(f"_mean_{i}"),
                     median.alias(f"_med_{i}"),
                     F.when(F.count(x) == 1, F.lit(0.0)).otherwise(F.stddev_samp(x)).alias(f"_std_{i}")]
    agg = df.agg(*aggs)
    none = F.lit(None).cast("double")

    def stat(name: str, i: int, f: T.StructField) -> Column:
        return F.col(f"_{name}_{i}") if is_numeric(f.dataType) else none

    per_column = F.explode(F.array(*[F.struct(
        F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.lit(simple_type(f.dataType)).alias("data_type"),
        F.col(f"_null_{i}").alias("null_count"),
        stat("min", i, f).alias("min"), stat("max", i, f).alias("max"), stat("mean", i, f).alias("mean"),
        stat("med", i, f).alias("median"), stat("std", i, f).alias("std")) for i, f in enumerate(fields)]))
    rows = agg.select("_rows", per_column.alias("c")).select("_rows", "c.*")
    if approximate:
        distinct = approximate_distinct_counts(df, relative_error)
    else:
        counts = value_counts(df)
        distinct = counts.groupBy("pos").agg(F.count(F.lit(1)).alias("distinct"))
        medians = exact_medians(counts, [i for i, f in enumerate(fields) if is_numeric(f.dataType)])
        rows = rows.drop("median").join(F.broadcast(medians), "pos", "left")
    rows = (rows.join(F.broadcast(distinct), "pos", "left")
            .withColumn("distinct_count", F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint")))
    columns = rows.where(F.col("_rows") > 0).orderBy("pos").select(
        "column_name", "data_type", F.col("_rows").cast("bigint").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.round(F.col("null_count").cast("double") / F.col("_rows") * 100, 2).alias("null_percentage"),
        "distinct_count", "min", "max", "mean", "median", "std")
    empty = agg.where(F.col("_rows") == 0).select(
        F.lit("EMPTY_DATASET").alias("column_name"),
        *[F.lit(None).cast(t).alias(n) for n, t in
          (p.strip().split(" ") for p in PROFILE_SCHEMA.split(",")[1:])])
    return columns.unionByName(empty)


def profile_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per column present in both tables (source order): the two exact profiles side by
    side, with the change in null share (percentage points), in distinct values, and
    in mean (percent of the source mean; null when that mean is 0 or missing)."""
    s, t = profile_table(source), profile_table(target)
    shared = [f.name for f in source.schema.fields if f.name in set(target.columns)]
    order = {name: i for i, name in enumerate(shared)}
    pos = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    pick = ["column_name", "data_type", "null_percentage", "distinct_count", "mean", "median"]
    left = s.where(F.col("column_name").isin(shared)).select(
        *[F.col(c).alias(c if c == "column_name" else f"source_{c}") for c in pick])
    right = t.where(F.col("column_name").isin(shared)).select(
        *[F.col(c).alias(c if c == "column_name" else f"target_{c}") for c in pick])
    joined = left.join(right, "column_name")
    return joined.orderBy(pos[F.col("column_name")]).select(
        "column_name", "source_data_type", "target_data_type",
        "source_null_percentage", "target_null_percentage",
        F.round(F.col("target_null_percentage") - F.col("source_null_percentage"), 2).alias("null_percentage_change"),
        "source_distinct_count", "target_distinct_count",
        (F.col("target_distinct_count") - F.col("source_distinct_count")).alias("distinct_count_change"),
        "source_mean", "target_mean",
        F.round(F.when(F.col("source_mean") != 0, (F.col("target_mean") - F.col("source_mean"))
                       / F.abs(F.col("source_mean")) * 100), 2).alias("mean_change_percent"),
        "source_median", "target_median")


def execution_evidence(sides: Mapping[str, tuple[str, DataFrame]], order_key: str, n: int = 10) -> DataFrame:
    """Per side: table name, row count, checksum ('N/A' when empty) and the first ``n``
    rows by ``order_key`` (ties by the row's JSON text), each as a JSON object with nulls."""
    parts = []
    for side, (table_name, df) in sides.items():
        as_json = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
        sample = (df.select(F.col(order_key).alias("_k"), as_json.alias("_j"))
                  .orderBy("_k", "_j").limit(n)
                  .agg(F.array_sort(F.collect_list(F.struct("_k", "_j"))).alias("_s"))
                  .select(F.transform("_s", lambda x: x["_j"]).alias("sample_rows")))
        summary = checksum_agg(df)
        parts.append(with_scalars(summary, sample).select(
            F.lit(side).alias("side"), F.lit(table_name).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.when(F.col("row_count") == 0, F.lit("N/A")).otherwise(F.col("checksum")).alias("checksum"),
            "sample_rows"))
    return reduce(DataFrame.unionByName, parts)
