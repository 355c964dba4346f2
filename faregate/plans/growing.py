"""A cleaned table that grows by monthly files, without its columns changing unnoticed.

Whether a column is too sparse to keep is judged over all rows delivered so far. Each file is counted once, when it
comes; the stored counts are then added up, so a new month costs one file's scan however long the table is.
Below the table's folder are ``rows`` (the conformed files, whole), ``counts`` (NULLs of each file and column) and
``decisions`` (what was dropped after each file). As rows keep all their columns, a column that comes back brings its old values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faregate import presets
from faregate.functions.numbers import exceeds_share
from faregate.operators.quality import null_counts
from faregate.plans.cleaning import CONFORMED_YELLOW_ALL_MONTHS_SQL, clean_trips, conform_yellow_all_months
from faregate.plans.storage import deliver, read_delivered
from faregate.sources.publish import exists
from faregate.workspace import run_dir

log = logging.getLogger(__name__)

FILE = ["source_path"]
COUNTS = ["source_path", "number", "column_name", "null_count", "row_count"]
DECISIONS = ["source_path", "column_name", "null_count", "row_count", "dropped", "changed"]
#: Files that one delivery of the yellow job brings.
FILES_AT_ONCE = 24


def _counts(spark: SparkSession, path: str) -> DataFrame:
    """Stored NULL counts; ``number`` is the place of a file in the order of first delivery."""
    if not exists(spark, f"{path}/counts"):
        return spark.createDataFrame([], "source_path string, number long, column_name string, null_count long, row_count long")
    return read_delivered(spark, f"{path}/counts", FILE, COUNTS)


def judged(counts: DataFrame, max_null_pct: float) -> DataFrame:
    """After each file, the NULLs of every column so far, whether it is ``dropped`` and whether that has ``changed``."""
    order = Window.partitionBy("column_name").orderBy("number")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.select("source_path", "number", "column_name", *[F.sum(c).over(so_far).alias(c) for c in ("null_count", "row_count")])
    decided = summed.withColumn("dropped", exceeds_share(F.col("null_count"), F.col("row_count"), max_null_pct))
    before = F.lag("dropped").over(order)
    return decided.withColumn("changed", F.coalesce(before != F.col("dropped"), F.lit(False)))


def add_files(files: DataFrame, path: str, max_null_pct: float = presets.CLEANING_MAX_NULL_PCT) -> DataFrame:
    """Add conformed monthly files to the table at ``path``; returns the decisions after each of them.

    ``source_path`` tells the rows of each file. Several files count as delivered one by one in the order of their paths. A file that
    comes again replaces its rows and counts and keeps its place, so the same file again changes nothing.
    """
    spark = files.sparkSession
    known = _counts(spark, path)
    numbers = {r["source_path"]: r["number"] for r in known.select("source_path", "number").distinct().collect()}
    written = spark.read.option("basePath", f"{path}/rows").parquet(deliver(files, f"{path}/rows", FILE)).select(*files.columns)
    counted = null_counts(written.withColumn("__file", F.col("source_path")), ["__file"]).withColumnRenamed("__file", "source_path").persist()
    new = sorted({r["source_path"] for r in counted.select("source_path").distinct().collect()}.difference(numbers))
    numbers |= {name: n for n, name in enumerate(new, 1 + max(numbers.values(), default=0))}
    places = spark.createDataFrame(list(numbers.items()), "source_path string, number long")
    deliver(counted.join(places, "source_path").select(*COUNTS), f"{path}/counts", FILE)
    decisions = judged(_counts(spark, path), max_null_pct).join(counted.select("source_path").distinct(), "source_path").select(*DECISIONS)
    decisions = spark.read.option("basePath", f"{path}/decisions").parquet(deliver(decisions, f"{path}/decisions", FILE)).select(*DECISIONS)
    counted.unpersist()
    for r in decisions.where("changed").orderBy("source_path", "column_name").collect():
        log.warning("after %s column %r %s", r["source_path"], r["column_name"], "is dropped" if r["dropped"] else "comes back")
    return decisions


def read_cleaned(spark: SparkSession, path: str, max_null_pct: float = presets.CLEANING_MAX_NULL_PCT) -> DataFrame:
    """The table as it stands: all rows delivered, without sparse columns and with recomputed totals."""
    sums = _counts(spark, path).groupBy("column_name").agg(F.sum("null_count"), F.sum("row_count")).collect()
    rows = read_delivered(spark, f"{path}/rows", FILE)
    return clean_trips(rows, max_null_pct, counts=[tuple(r) for r in sums]).table


def grow_clean_yellow_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Deliver all yellow files in the order of their paths to one cleaned table; returns every decision on the way."""
    path = path or run_dir(spark, "grow_clean_yellow_table", "trips", scope=tables_dir)
    trips = conform_yellow_all_months(spark, tables_dir)
    names = sorted(r["source_path"] for r in trips.select("source_path").distinct().collect())
    for i in range(0, len(names), FILES_AT_ONCE):
        add_files(trips.where(F.col("source_path").isin(names[i:i + FILES_AT_ONCE])), path)
    return read_delivered(spark, f"{path}/decisions", FILE, DECISIONS)


_COLUMNS = [name.lower() for name, _ in presets.YELLOW_FIELDS] + ["source_path"]

#: The same decisions from running sums over all files at once.
GROW_CLEAN_YELLOW_TABLE_SQL = f"""
WITH files AS (
  SELECT source_path, count(*) AS n, [{", ".join(f"count(*) - count({c})" for c in _COLUMNS)}] AS nulls
  FROM ({CONFORMED_YELLOW_ALL_MONTHS_SQL}) GROUP BY source_path),
counted AS (SELECT source_path, n, unnest([{", ".join(f"'{c}'" for c in _COLUMNS)}]) AS column_name, unnest(nulls) AS nulls FROM files),
summed AS (
  SELECT source_path, column_name, (sum(nulls) OVER so_far)::BIGINT AS null_count, (sum(n) OVER so_far)::BIGINT AS row_count
  FROM counted WINDOW so_far AS (PARTITION BY column_name ORDER BY source_path)),
decided AS (SELECT *, null_count * 100 > 30 * row_count AS dropped FROM summed)
SELECT *, coalesce(dropped <> lag(dropped) OVER (PARTITION BY column_name ORDER BY source_path), false) AS changed FROM decided
"""
