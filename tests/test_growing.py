"""A cleaned table that grows file by file, its stored counts and its drop decisions."""

import os

from pyspark.sql import functions as F

from faregate.plans import growing
from faregate.plans.cleaning import clean_trips, conform_yellow_all_months

from .oracle_compare import compare

SCHEMA = "fare_amount float, extra float, total_amount float, source_path string"


def month(spark, name, nulls, rows=4):
    """Made-up trips; ``nulls`` of them have no extra charge."""
    return spark.createDataFrame([(float(i), None if i < nulls else 1.0, 9.0, name) for i in range(rows)], SCHEMA)


def seen(decisions):
    return {(r.source_path, r.column_name): (r.null_count, r.row_count, r.dropped, r.changed) for r in decisions.collect()}


def test_a_column_goes_and_comes_back_with_its_values(spark, scratch):
    path = os.path.join(scratch, "trips")
    first = seen(growing.add_files(month(spark, "m/1", 1), path))
    assert first["m/1", "extra"] == (1, 4, False, False) and first["m/1", "source_path"] == (0, 4, False, False)
    assert seen(growing.add_files(month(spark, "m/2", 4), path))["m/2", "extra"] == (5, 8, True, True)
    assert growing.read_cleaned(spark, path).columns == ["fare_amount", "source_path", "total_amount"]
    more = seen(growing.add_files(month(spark, "m/4", 0, 12).union(month(spark, "m/3", 0)), path))
    assert more["m/3", "extra"] == (5, 12, True, False) and more["m/4", "extra"] == (5, 24, False, True)
    table = growing.read_cleaned(spark, path)
    assert {r.extra for r in table.where("source_path = 'm/1'").collect()} == {None, 1.0}

    before = sorted(table.collect(), key=str)
    assert seen(growing.add_files(month(spark, "m/2", 4), path))["m/2", "extra"] == (5, 8, True, True)
    assert sorted(growing.read_cleaned(spark, path).collect(), key=str) == before
    revised = seen(growing.add_files(month(spark, "m/2", 0), path))
    assert revised["m/2", "extra"] == (1, 8, False, False)


def test_growing_equals_cleaning_everything_at_once(spark, small_dir, scratch):
    path = os.path.join(scratch, "trips")
    ok, message = compare(growing.grow_clean_yellow_table(spark, small_dir, path), small_dir, growing.GROW_CLEAN_YELLOW_TABLE_SQL)
    assert ok, message
    grown, whole = growing.read_cleaned(spark, path), clean_trips(conform_yellow_all_months(spark, small_dir)).table
    assert sorted(grown.columns) == sorted(whole.columns) and grown.columns[-1] == "total_amount"
    digest = [t.select(*sorted(t.columns)).groupBy().agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() for t in (grown, whole)]
    assert digest[0] == digest[1]


def test_a_total_is_recomputed_where_the_stored_one_is_too_sparse(spark):
    trips = spark.createDataFrame([(1.0, 2.0, None, "m")] * 3 + [(1.0, 2.0, 9.0, "m")], SCHEMA)
    cleaned = clean_trips(trips)
    assert cleaned.dropped == ["total_amount"] and cleaned.table.columns[-1] == "total_amount"
    assert {r.total_amount for r in cleaned.table.collect()} == {3.0}
