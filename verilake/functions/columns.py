"""Column helpers shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def is_numeric(data_type: T.DataType) -> bool:
    """Integer, decimal and floating types; booleans are not numbers here."""
    return isinstance(data_type, NUMERIC_TYPES)


def simple_type(data_type: T.DataType) -> str:
    """Spark's simple type name, e.g. ``bigint``, ``decimal(12,2)``, ``array<string>``."""
    return data_type.simpleString()


def null_or_nan(col: Column, data_type: T.DataType) -> Column:
    """True where a cell is null, or NaN for floating columns (pandas' notion of missing)."""
    if isinstance(data_type, FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_as_null(col: Column, data_type: T.DataType) -> Column:
    """The column with NaN turned into null, so that aggregates skip it."""
    if isinstance(data_type, FLOAT_TYPES):
        return F.when(~F.isnan(col), col)
    return col


def ntz(value) -> Column:
    """A timestamp_ntz literal for a naive datetime (or date), built from its text so
    that neither Python's local zone nor the session zone can shift it."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamp_ntz), by interval arithmetic, so
    no time zone takes part (zone-aware differences shift across daylight-saving gaps)."""
    span = end - start
    seconds = (((F.extract(F.lit("DAY"), span) * 24 + F.extract(F.lit("HOUR"), span)) * 60
                + F.extract(F.lit("MINUTE"), span)) * 60).cast("decimal(20,0)") + F.extract(F.lit("SECOND"), span)
    return (seconds * F.lit(1_000_000)).cast("long")


def ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half-up; null when the denominator is 0 or null.

    Both sides are cast to decimal(24,6) first, which leaves the quotient 14 decimal
    places before rounding, so money ratios round exactly rather than in binary.
    """
    quotient = F.try_divide(numerator.cast("decimal(24,6)"), denominator.cast("decimal(24,6)"))
    return F.round(quotient, scale)


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """part / whole * 100 rounded half-up, computed in decimal."""
    return ratio(part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"), whole, scale)


def array_of_names(flags: list[tuple[str, Column]]) -> Column:
    """An array of the names whose flag is true, in the order given. Rows without a true flag, mostly nearly all, build no array."""
    none = F.array().cast("array<string>")
    if not flags:
        return none
    names = F.filter(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]), lambda x: x.isNotNull())
    return F.when(reduce(Column.__or__, [flag for _, flag in flags]), names).otherwise(none)


def one_row(df: DataFrame) -> DataFrame:
    """Mark a DataFrame that holds exactly one row (a global aggregate) for broadcasting."""
    return F.broadcast(df)


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so this is a per-row
    lookup of constants, never a pairing of two tables: the single row is broadcast
    and the output has exactly ``df``'s rows.
    """
    return df.crossJoin(F.broadcast(scalars))
