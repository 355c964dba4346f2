"""Storing cleaned trips as tables that can be rewritten one month at a time.

A table is a folder of numbered deliveries, each partitioned by month.  A delivery is
written aside and becomes visible by one rename, and readers take every month from the
newest delivery that holds it.  So a month delivered again replaces the old one, other
months stay as they were, and a job that dies leaves each month either old or new.
Rows are shuffled by month with a rebalance, so one very large month is written by
several tasks and small months are not split into many small files.

Each public function taking ``(spark, tables_dir)`` is one job over the Parquet tables
in ``tables_dir``.  It merges into the table at ``path``, or into a new one below the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faregate import presets
from faregate.functions.dates import file_month_number, file_year_number
from faregate.operators.schema import col
from faregate.operators.totals import replace_column, row_sum
from faregate.plans.cleaning import (
    clean_trips,
    conform_yellow_all_months,
    conformed_yellow,
    yellow_counts,
    yellow_schema,
)
from faregate.sources.publish import publish_folder, subfolders
from faregate.workspace import run_dir


def deliver(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Merge ``df`` into the table at ``path``: each partition it holds replaces the stored one.

    The ``rebalance`` hint shuffles rows by the partition columns and lets adaptive
    execution split a very large partition (one month holding a third of the rows) into
    several files and merge small ones, so file sizes follow the data.  Returns the
    folder of the delivery; replaced ones stay until their owner removes them.
    """
    spark = df.sparkSession
    written = f"{path}/_written-{uuid.uuid4().hex}"
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(written)
    number = 1 + max((int(name.partition("=")[2]) for name in _deliveries(spark, path)), default=0)
    while not publish_folder(spark, written, f"{path}/delivery={number:08d}"):
        number += 1  # another job took this number
    return f"{path}/delivery={number:08d}"


def _deliveries(spark: SparkSession, path: str) -> list[str]:
    return [name for name in subfolders(spark, path) if name.startswith("delivery=")]


def read_delivered(spark: SparkSession, path: str, partition_by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The table at ``path`` with ``columns`` (by default all): every partition from its newest delivery.

    Only folder names are compared, one per delivered month, and only current folders are scanned.
    """
    newest: dict[str, str] = {}
    for delivery in _deliveries(spark, path):
        folders = [""]
        for _ in partition_by:
            folders = [f"{f}/{name}" for f in folders for name in subfolders(spark, f"{path}/{delivery}{f}")]
        newest |= {f: f"{path}/{delivery}{f}" for f in folders}
    table = spark.read.option("basePath", path).parquet(*newest.values()).drop("delivery")
    return table.select(*[col(c) for c in columns or table.columns])


def with_file_month(df: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Append ``file_year`` and ``file_month`` as integers taken from the file path, not pickup time."""
    return df.withColumns(
        {"file_year": file_year_number(col(path_col)), "file_month": file_month_number(col(path_col))}
    )


def clean_and_write_months(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Clean yellow trips and store them partitioned by file year and month; returns the stored table.

    Dropped columns are decided once over the whole input, so every month has the same
    columns.  Running the job again on the same ``path`` replaces each month by equal rows.
    """
    schema = yellow_schema(spark, tables_dir)
    cleaned = clean_trips(
        conformed_yellow(spark, tables_dir, schema=schema),
        presets.CLEANING_MAX_NULL_PCT,
        counts=yellow_counts(spark, tables_dir, schema=schema),
    ).table
    table = with_file_month(cleaned)
    path = path or run_dir(spark, "clean_and_write_months", "trips", scope=tables_dir)
    deliver(table, path, ["file_year", "file_month"])
    return read_delivered(spark, path, ["file_year", "file_month"], table.columns)


def monthly_clean_upsert(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Keep one cleaned yellow table current by merging monthly deliveries.

    Every month of both yellow generations in ``tables_dir`` replaces that month of the
    table at ``path``; months that were not delivered stay.
    """
    conformed = conform_yellow_all_months(spark, tables_dir)
    cleaned = replace_column(
        row_sum(conformed, presets.TOTAL_TERMS, presets.COMPUTED_TOTAL), presets.STORED_TOTAL, presets.COMPUTED_TOTAL
    )
    path = path or run_dir(spark, "monthly_clean_upsert", "trips", scope=tables_dir)
    deliver(cleaned, path, ["source_path"])
    return read_delivered(spark, path, ["source_path"], cleaned.columns)


# --------------------------------------------------------------------------- reference SQL


def _monthly_clean_upsert_sql() -> str:
    from faregate.plans.cleaning import CONFORMED_YELLOW_ALL_MONTHS_SQL

    return f"""
SELECT * EXCLUDE (total_amount), (((((fare_amount + extra) + mta_tax) + tip_amount) + tolls_amount)
       + improvement_surcharge) + congestion_surcharge AS total_amount
FROM ({CONFORMED_YELLOW_ALL_MONTHS_SQL})
"""


MONTHLY_CLEAN_UPSERT_SQL = _monthly_clean_upsert_sql()
