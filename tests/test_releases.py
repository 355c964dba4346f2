"""Released trips are the distinct, unbroken rows of both yellow tables, cleaned as one table."""

import os

import pytest

from faregate import presets
from faregate.plans.cleaning import CONFORMED_YELLOW_EARLY_SQL, CONFORMED_YELLOW_SQL, yellow_schema
from faregate.plans.releases import UNBROKEN_TRIPS_SQL, release_trips
from tests.oracle_compare import compare, duckdb_result

RELEASED_ROWS_SQL = (
    f"({CONFORMED_YELLOW_SQL.replace('FROM yellow_trips', f'FROM ({UNBROKEN_TRIPS_SQL})')}) UNION ALL BY NAME "
    f"({CONFORMED_YELLOW_EARLY_SQL}".replace("FROM yellow_trips_early", f"FROM ({UNBROKEN_TRIPS_SQL.replace('yellow_trips', 'yellow_trips_early')})") + ")"
)


def cleaned_sql(tables_dir, rows_sql):
    """Statement that drops the sparse columns of ``rows_sql`` and puts the recomputed total last."""
    columns, _ = duckdb_result(tables_dir, f"SELECT * FROM ({rows_sql}) LIMIT 0")
    counts = duckdb_result(tables_dir, f"SELECT count(*), {', '.join(f'count({c})' for c in columns)} FROM ({rows_sql})")[1][0]
    kept = [c for c, n in zip(columns, counts[1:]) if (counts[0] - n) * 100 <= presets.CLEANING_MAX_NULL_PCT * counts[0]]
    total = " + ".join(t for t in presets.TOTAL_TERMS if t in kept)
    return f"SELECT {', '.join(c for c in kept if c != 'total_amount')}, {total} AS total_amount FROM ({rows_sql})"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release(spark, data_root, scratch, folder):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    tables = {n: spark.read.parquet(f"{tables_dir}/{n}.parquet") for n in ("yellow_trips", "yellow_trips_early")}
    once = release_trips(tables, yellow_schema(spark, tables_dir), f"{scratch}/once")
    ok, message = compare(once, tables_dir, cleaned_sql(tables_dir, RELEASED_ROWS_SQL))
    assert ok, message
    report = spark.read.parquet(f"{scratch}/once/report").toPandas()
    assert report["n_read"].sum() == sum(t.count() for t in tables.values())
    assert (report["n_read"] == report["n_copies_removed"] + report["n_set_aside"] + report["n_released"]).all()
    assert report["n_released"].sum() == once.count()
    twice = release_trips({n: t.unionAll(t) for n, t in tables.items()}, yellow_schema(spark, tables_dir), f"{scratch}/twice")
    assert twice.exceptAll(once).isEmpty() and once.exceptAll(twice).isEmpty()
