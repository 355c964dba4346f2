"""Cleaning monthly files straight from the landing area, whose columns drift over the years."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate import presets
from faregate.functions.dates import file_month
from faregate.operators.schema import conform_schema
from faregate.plans.cleaning import clean_trips, store_cleaned
from faregate.sources.landing import list_landing
from faregate.sources.tables import read_by_footer_schema


def landed_months(spark: SparkSession, root: str, dataset: str, start: _dt.date, end: _dt.date) -> list[str]:
    """Paths below ``root`` of the dataset's non-empty files of ``start`` to ``end``, both included.

    Unfinished and misspelt files are left out.  One path per month reaches the driver.
    """
    path = F.col("rel_path")
    wanted = path.rlike(presets.LANDING_PATH_RE) & path.startswith(f"{dataset}/") & file_month(path).between(F.lit(start), F.lit(end))
    rows = list_landing(spark, root).filter(wanted & (F.col("size_bytes") > 0)).select("rel_path").collect()
    return sorted(r["rel_path"] for r in rows)


def read_landed(spark: SparkSession, root: str, rel_paths: list[str], schema: T.StructType) -> DataFrame:
    """The landed files as one table conformed to ``schema``; ``source_path`` tells each row's file."""
    if not rel_paths:
        fields = [T.StructField(f.name.lower(), f.dataType) for f in schema] + [T.StructField("source_path", T.StringType())]
        return spark.createDataFrame([], T.StructType(fields))
    # The pattern runs for every row, and takes far longer over a whole address than over its end.
    path = F.regexp_extract(F.substring_index("_metadata.file_path", "/", -3), r"[^/]+/[0-9]{4}/[0-9]{2}\.parquet$", 0)
    return read_by_footer_schema(
        spark, [f"{root.rstrip('/')}/{p}" for p in rel_paths],
        lambda files: conform_schema(files.withColumn("source_path", path), schema))


def clean_landed_files(spark: SparkSession, root: str, schema: T.StructType, start: _dt.date, end: _dt.date,
                       out_dir: str, dataset: str = presets.FAMILY_DATASETS["yellow"]) -> DataFrame:
    """Clean the landed months of a dataset as one table, stored with its NULL profile below the new ``out_dir``.

    Months are chosen by path, never by pickup time, and dropped columns are decided once over all of them.
    """
    trips = read_landed(spark, root, landed_months(spark, root, dataset, start, end), schema)
    return store_cleaned(clean_trips(trips, presets.CLEANING_MAX_NULL_PCT), out_dir)
