import pytest

from faregate.operators.quality import drop_sparse_columns, null_profile, sparse_columns


@pytest.fixture()
def thresholds(spark):
    rows = [
        (1, None, None, None, float("nan"), ""),
        (2, 1, None, None, float("nan"), ""),
        (3, 1, 1, None, float("nan"), ""),
        (4, 1, 1, None, float("nan"), ""),
    ]
    return spark.createDataFrame(rows, "id int, quarter int, half int, empty int, nan double, blank string")


def test_counts_only_sql_null(thresholds):
    got = {r["column_name"]: (r["null_count"], r["row_count"], r["null_pct"]) for r in null_profile(thresholds).collect()}
    assert got == {
        "id": (0, 4, 0.0), "quarter": (1, 4, 25.0), "half": (2, 4, 50.0),
        "empty": (4, 4, 100.0), "nan": (0, 4, 0.0), "blank": (0, 4, 0.0),
    }


def test_drop_thresholds_are_strict(thresholds):
    assert drop_sparse_columns(thresholds, 25).columns == ["id", "quarter", "nan", "blank"]
    assert drop_sparse_columns(thresholds, 0).columns == ["id", "nan", "blank"]
    assert drop_sparse_columns(thresholds, 100).columns == thresholds.columns


def test_empty_table_drops_nothing(spark, thresholds):
    empty = thresholds.limit(0)
    assert drop_sparse_columns(empty, 0).columns == thresholds.columns
    assert {r["null_pct"] for r in null_profile(empty).collect()} == {0.0}


def test_exact_comparison_at_seven_percent(spark):
    df = spark.createDataFrame([(None if i < 7 else i,) for i in range(100)], "x int")
    assert drop_sparse_columns(df, 7).columns == ["x"]
    assert sparse_columns(df, 7).count() == 0
    assert drop_sparse_columns(df, 6.99).columns == []


def test_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(None if i == 0 else i,) for i in range(64)], "x int")
    assert null_profile(df).first()["null_pct"] == pytest.approx(1.562, abs=1e-12)
    df = spark.createDataFrame([(None if i < 3 else i,) for i in range(7)], "x int")
    assert null_profile(df).first()["null_pct"] == pytest.approx(round(3 / 7, 5) * 100)


def test_profile_is_one_scan(thresholds):
    plan = null_profile(thresholds)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1


def test_metadata_profile_equals_scanned_profile(spark, data_root):
    import os

    from faregate.operators.quality import metadata_null_profile
    from faregate.operators.schema import conform_schema
    from faregate.plans.cleaning import yellow_schema

    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        if not os.path.isdir(tables):
            continue
        path = os.path.join(tables, "yellow_trips.parquet")
        schema = yellow_schema(spark, tables)
        want = {r["column_name"]: (r["null_count"], r["row_count"])
                for r in null_profile(conform_schema(spark.read.parquet(path), schema)).collect()}
        got = {r["column_name"]: (r["null_count"], r["row_count"]) for r in metadata_null_profile(spark, [path], schema).collect()}
        assert got == want
        raw = {r["column_name"].lower(): (r["null_count"], r["row_count"]) for r in null_profile(spark.read.parquet(path)).collect()}
        assert {r["column_name"]: (r["null_count"], r["row_count"]) for r in metadata_null_profile(spark, [path]).collect()} == raw


def test_metadata_profile_over_a_folder_with_and_without_statistics(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from faregate.operators.quality import metadata_null_counts

    folder = os.path.join(scratch, "months")
    os.makedirs(folder)
    first = pa.table({"Id": pa.array([1, None, 3], pa.int64()), "X": pa.array([1.5, float("nan"), None])})
    second = pa.table({"Id": pa.array([None, None], pa.int64()), "X": pa.array([None, 2.0])})
    pq.write_table(first, os.path.join(folder, "a.parquet"), row_group_size=2)
    pq.write_table(second, os.path.join(folder, "b.parquet"), write_statistics=False)
    assert sorted(metadata_null_counts(spark, [folder])) == [("id", 3, 5), ("x", 2, 5)]
    assert sorted(metadata_null_counts(spark, [folder], lower=False)) == [("Id", 3, 5), ("X", 2, 5)]
