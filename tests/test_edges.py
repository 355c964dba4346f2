"""Edge cases: conversions of awkward doubles, month boundaries, and when inputs are spread."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from faregate.operators.schema import cast_columns
from faregate.operators.trips import month_side


def _to_int(value):
    if value is None or math.isnan(value) or math.isinf(value):
        return None
    truncated = math.trunc(value)
    return truncated if -(2**31) <= truncated <= 2**31 - 1 else None


def test_double_to_int_matches_python(spark):
    rng = random.Random(5)
    values = [None, float("nan"), float("inf"), -float("inf"), -0.0, 0.5, -0.5, 2**31 - 0.5, 2**31, -(2**31) - 0.5,
              -(2**31) - 1.0, 1e300, -1e-300]
    values = [v if v is None else float(v) for v in values] + [rng.uniform(-3e9, 3e9) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in cast_columns(df, {"d": "int"}).collect()]
    assert got == [_to_int(v) for v in values]


def test_month_boundaries(spark):
    rows = [
        (dt.datetime(2021, 3, 1, 0, 0, 0), "yellow_tripdata/2021/03.parquet"),
        (dt.datetime(2021, 2, 28, 23, 59, 59, 999999), "yellow_tripdata/2021/03.parquet"),
        (dt.datetime(2021, 3, 31, 23, 59, 59, 999999), "yellow_tripdata/2021/03.parquet"),
        (dt.datetime(2021, 4, 1, 0, 0, 0), "yellow_tripdata/2021/03.parquet"),
        (dt.datetime(2020, 12, 31, 23, 0, 0), "yellow_tripdata/2020/12.parquet"),
        (dt.datetime(2021, 1, 1, 0, 0, 0), "yellow_tripdata/2020/12.parquet"),
        (None, "yellow_tripdata/2021/03.parquet"),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, source_path string")
    got = [r[0] for r in df.select(month_side(F.col("ts"), F.col("source_path"))).collect()]
    assert got == [None, "before", None, "after", None, "after", None]
