"""Wall-clock arithmetic on timestamp_ntz does not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from verilake.functions.columns import micros_between, ntz

# Wall-clock times around the 2024 daylight-saving changes in Los Angeles.
TIMES = [dt.datetime(2024, 3, 10, 1, 59), dt.datetime(2024, 3, 10, 2, 30, 0, 123456),
         dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 2, 30)]


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_differences_ignore_the_zone(pacific):
    df = pacific.createDataFrame([(t.isoformat(sep=" "),) for t in TIMES], "s string").select(
        F.col("s").cast("timestamp_ntz").alias("t"))
    rows = df.select("t", micros_between(ntz(TIMES[0]), F.col("t")).alias("us")).collect()
    for row, t in zip(rows, TIMES):
        assert row.t == t
        assert row.us == (t - TIMES[0]) // dt.timedelta(microseconds=1)
