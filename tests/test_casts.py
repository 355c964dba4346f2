"""Conversions give the same result whether ANSI mode is on or off."""

import math

import pytest

from faregate.operators.schema import cast_columns


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_ignore_ansi(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        text = spark.createDataFrame([("abc",), ("",), ("1e2",), ("1.9",), ("1.0",), (" 7 ",), (None,)], "s string")
        got = [r[0] for r in cast_columns(text, {"s": "int"}).collect()]
        assert got == [None, None, None, 1, 1, 7, None]
        doubles = spark.createDataFrame([(1.9,), (-1.9,), (float("nan"),), (3e9,), (None,)], "d double")
        assert [r[0] for r in cast_columns(doubles, {"d": "int"}).collect()] == [1, -1, None, None, None]
        floats = [r[0] for r in cast_columns(doubles, {"d": "float"}).collect()]
        assert floats[0] == pytest.approx(1.9) and math.isnan(floats[2]) and floats[4] is None
        longs = spark.createDataFrame([(3000000000,), (5,)], "b bigint")
        assert [r[0] for r in cast_columns(longs, {"b": "int"}).collect()] == [None, 5]
        assert dict(cast_columns(longs, {"b": "string"}).dtypes)["b"] == "string"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_cast_named_column_only(spark):
    df = spark.createDataFrame([("north", 40), ("south", 7)], "zone string, trips bigint")
    out = cast_columns(df, {"trips": "string"})
    assert out.dtypes == [("zone", "string"), ("trips", "string")]
    assert [r["trips"] for r in out.orderBy("zone").collect()] == ["40", "7"]
    with pytest.raises(ValueError):
        cast_columns(df, {"missing": "int"})
