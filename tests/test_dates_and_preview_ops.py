import datetime as dt

import pytest
from pyspark.errors import PySparkException

from faregate.operators.dates import parse_dates
from faregate.operators.inspect import preview


def test_parse_dates_modes(spark):
    df = spark.createDataFrame([("21-11-2023",), ("2023-11-21",), (None,)], "raw string")
    got = [r["d"] for r in parse_dates(df, "raw", "d", on_error="null").collect()]
    assert got == [dt.date(2023, 11, 21), None, None]
    with pytest.raises(PySparkException, match="2023-11-21"):
        parse_dates(df, "raw").collect()
    ok = spark.createDataFrame([("1-2-2023",), (None,)], "raw string")
    assert [r["raw"] for r in parse_dates(ok, "raw").collect()] == [dt.date(2023, 2, 1), None]
    with pytest.raises(ValueError):
        parse_dates(df, "raw", on_error="ignore")


def test_preview_is_repeatable_and_short(spark):
    df = spark.createDataFrame([(3, "c"), (None, "n"), (1, "a"), (1, "a"), (2, "b")], "k int, v string")
    assert [tuple(r) for r in preview(df, 3, ["k", "v"]).collect()] == [(None, "n"), (1, "a"), (1, "a")]
    assert preview(df.limit(2), 5).count() == 2
    plan = preview(df, 3, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
