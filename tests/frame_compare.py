"""Comparing Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal


def norm(v):
    """A comparable form of a cell: numbers as canonical text, NaN and null kept apart."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return str(int(v)) if v == int(v) and abs(v) < 1e15 else "%.9g" % v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        if v == v.to_integral_value():
            return str(int(v))
        return "%.9g" % float(v) if len(v.as_tuple().digits) > 9 else format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def table_rows(table) -> tuple[list[str], list[tuple]]:
    cols = table.column_names
    return cols, sorted((tuple(norm(r[c]) for c in cols) for r in table.to_pylist()), key=repr)


def assert_same(spark_df, duck_table):
    sc, sr = table_rows(spark_df.toArrow())
    dc, dr = table_rows(duck_table)
    assert sc == dc
    assert len(sr) == len(dr)
    assert sr == dr


def duck_views(folder: str):
    import glob

    import duckdb
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
