"""Compare a Spark job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "yellow_trips", "yellow_trips_early", "green_trips", "fhv_trips", "index_pages", "landed_files",
    "ingest_requests", "target_fields", "pages", "source_answers",
]


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.6g}")
    if isinstance(value, pd.Timestamp):
        value = value.tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(value, "isoformat"):
        try:
            return value.replace(tzinfo=None).isoformat()
        except TypeError:
            return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in rec) for rec in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


def compare(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Same columns (by name, in order) and the same multiset of rows."""
    columns, expected = duckdb_result(tables_dir, sql)
    if columns != df.columns:
        return False, f"columns differ: {df.columns} vs {columns}"
    got = spark_rows(df)
    want = rows_of(expected)
    if got == want:
        return True, f"{len(got)} rows equal"
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:3]
    missing = list((w - g).elements())[:3]
    return False, f"{len(got)} vs {len(want)} rows; only in spark {extra}; only in sql {missing}"
