"""Streams resume without losing or doubling rows; monthly tables replace months, never double them."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from faregate.plans.storage import clean_and_write_months, deliver, read_delivered


def _write(folder, name, ids):
    pq.write_table(pa.table({"id": pa.array(ids, pa.int64()), "v": pa.array([i % 3 for i in ids], pa.int64())}),
                   os.path.join(folder, name))


def test_delivered_months_replace_stored_ones(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = [(f"m/{m}", i) for m in range(3) for i in range(m + 2)]
    df = spark.createDataFrame(rows, "source_path string, x long")
    revised = df.filter("source_path = 'm/1'").withColumn("x", F.col("x") + 100)

    def stored():
        return sorted(tuple(r) for r in read_delivered(spark, path, ["source_path"], ["source_path", "x"]).collect())

    deliver(df, path, ["source_path"])
    deliver(df, path, ["source_path"])
    assert stored() == rows
    # A job that dies before its delivery is published leaves a written folder behind.
    revised.write.partitionBy("source_path").parquet(f"{path}/_written-unfinished")
    assert stored() == rows
    deliver(revised, path, ["source_path"])
    assert stored() == sorted([r for r in rows if r[0] != "m/1"] + [("m/1", i + 100) for i in range(3)])


def test_cleaning_again_leaves_the_stored_months_unchanged(spark, small_dir, scratch):
    path = os.path.join(scratch, "trips")
    first = clean_and_write_months(spark, small_dir, path)
    before = sorted(map(repr, first.collect()))
    assert before == sorted(map(repr, clean_and_write_months(spark, small_dir, path).collect()))
    assert len(before) == spark.read.parquet(os.path.join(small_dir, "yellow_trips.parquet")).count()


def test_null_counts_include_files_without_the_column(spark, scratch):
    from faregate.operators.quality import metadata_null_counts

    paths = [os.path.join(scratch, "a.parquet"), os.path.join(scratch, "b.parquet")]
    pq.write_table(pa.table({"id": [1, 2], "fee": [1.0, None]}), paths[0])
    pq.write_table(pa.table({"id": [3, 4, 5]}), paths[1])
    assert dict((c, (n, rows)) for c, n, rows in metadata_null_counts(spark, paths)) == {"id": (0, 5), "fee": (4, 5)}
