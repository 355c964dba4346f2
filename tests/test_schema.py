import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from faregate import presets
from faregate.operators.schema import conform_schema, conformance_report, lowercase_columns
from faregate.sources.tables import read_by_footer_schema


def test_lowercase_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "Ab int, aB int")
    with pytest.raises(ValueError):
        lowercase_columns(df)
    ok = spark.createDataFrame([(1, 2)], "`A.b` int, Cd int")
    assert lowercase_columns(ok).columns == ["a.b", "cd"]


def test_conform_keeps_extra_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2.9, "x", 7)], "VendorID bigint, Passenger_count double, Other string, RateCodeID int")
    once = conform_schema(df, presets.YELLOW_SCHEMA)
    assert once.dtypes == [("vendorid", "int"), ("passenger_count", "int"), ("other", "string"), ("ratecodeid", "int")]
    assert once.first()["passenger_count"] == 2
    twice = conform_schema(once, presets.YELLOW_SCHEMA)
    assert twice.dtypes == once.dtypes and twice.collect() == once.collect()
    report = {r["column_name"]: r["status"] for r in conformance_report(df, presets.YELLOW_SCHEMA, "t").collect()}
    assert report["vendorid"] == "converted" and report["ratecodeid"] == "same"
    assert report["other"] == "extra" and report["fare_amount"] == "missing"


def test_drifting_files_are_read_by_schema_group(spark, scratch):
    first = os.path.join(scratch, "2020-01.parquet")
    second = os.path.join(scratch, "2020-02.parquet")
    pq.write_table(pa.table({"VendorID": pa.array([1, 2], pa.int64()),
                             "passenger_count": pa.array([1.0, None], pa.float64()),
                             "airport_fee": pa.array([None, None], pa.null())}), first)
    pq.write_table(pa.table({"VendorID": pa.array([3], pa.int32()),
                             "passenger_count": pa.array([4], pa.int64()),
                             "Airport_fee": pa.array([1.25], pa.float64())}), second)
    schema = T.StructType([T.StructField("VendorID", T.IntegerType()), T.StructField("Passenger_count", T.IntegerType()),
                           T.StructField("Airport_fee", T.FloatType())])
    table = read_by_footer_schema(spark, [first, second], lambda df: conform_schema(df, schema))
    assert table.dtypes == [("vendorid", "int"), ("passenger_count", "int"), ("airport_fee", "float")]
    assert sorted(tuple(r) for r in table.collect()) == [(1, 1, None), (2, None, None), (3, 4, 1.25)]


def test_files_of_one_folder_may_drift(spark, scratch):
    folder = os.path.join(scratch, "table of parts.parquet")
    os.makedirs(folder)
    pq.write_table(pa.table({"Id": pa.array([1], pa.int64()), "fee": pa.array([None], pa.int32())}), f"{folder}/a.parquet")
    pq.write_table(pa.table({"id": pa.array([2], pa.int32()), "Fee": pa.array([1.5], pa.float64())}), f"{folder}/b.parquet")
    schema = T.StructType([T.StructField("ID", T.IntegerType()), T.StructField("Fee", T.FloatType())])
    table = read_by_footer_schema(spark, [folder], lambda df: conform_schema(df, schema))
    assert sorted(map(tuple, table.collect())) == [(1, None), (2, 1.5)]
