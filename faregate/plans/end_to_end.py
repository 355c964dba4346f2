"""End to end for yellow trips: land the range's missing monthly files, then clean the range.

The acquisition plan names the range's files (already landed or just fetched).  Only
the trip rows of exactly those files are read: the list of paths, bounded by the number
of months in the range, becomes an ``IN`` filter that Parquet scans use to skip data.
Both yellow generations are conformed, stacked and cleaned as one table, so the drop
decision and the total formula are the same for every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate import presets
from faregate.operators.schema import conform_schema
from faregate.plans.acquisition import ingest_family_months
from faregate.plans.cleaning import YELLOW, YELLOW_EARLY, clean_trips, write_table, yellow_schema
from faregate.sources.tables import load, stack_by_name
from faregate.workspace import run_dir


def clean_range(frames: list[DataFrame], paths: list[str], schema, max_null_pct: float) -> DataFrame:
    """Rows of ``frames`` whose ``source_path`` is one of ``paths``, conformed, stacked and cleaned."""
    selected = [conform_schema(f.filter(F.col("source_path").isin(paths)), schema) for f in frames]
    return clean_trips(stack_by_name(selected), max_null_pct).table


def ingest_then_clean(spark: SparkSession, tables_dir: str, root: str | None = None, **transfer_options) -> DataFrame:
    """Land the range's missing yellow files, then read exactly the range's months and clean them.

    Files land below ``root``, by default the shared landing area; transfers that fail are
    recorded and logged, and cleaning goes on over the range's rows.
    """
    plan = ingest_family_months(spark, tables_dir, root, **{"timeout": 10.0} | transfer_options)
    paths = [r["rel_path"] for r in plan.filter(F.col("status").isin("present", "missing")).select("rel_path").collect()]
    frames = [load(spark, tables_dir, YELLOW_EARLY), load(spark, tables_dir, YELLOW)]
    cleaned = clean_range(frames, paths, yellow_schema(spark, tables_dir), presets.CLEANING_MAX_NULL_PCT)
    return write_table(cleaned, run_dir(spark, "ingest_then_clean", "cleaned", scope=tables_dir))
