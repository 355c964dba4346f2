"""Publishing yellow trips ready for use: no exact copies, no broken records, one clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate import presets
from faregate.operators.schema import conform_schema
from faregate.operators.trips import count_copies, first_broken_rule, trip_rules
from faregate.plans.cleaning import YELLOW, YELLOW_EARLY, clean_trips, store_cleaned, yellow_schema
from faregate.plans.trip_audits import TRIP_QUARANTINE_SQL
from faregate.sources.tables import load, stack_by_name
from faregate.workspace import run_dir


def release_trips(tables: dict[str, DataFrame], schema: T.StructType, out_dir: str) -> DataFrame:
    """Release the rows of several raw trip tables as one clean table; returns it as stored.

    Each table keeps one copy of equal rows, and rows that break a record rule are set aside.  Below
    the new ``out_dir`` are ``cleaned`` with its ``null_profile`` (which tells the dropped columns), for each table
    ``rows/<name>`` with ``outcome=released`` and ``outcome=set_aside`` (raw, with ``reason``, the first rule
    broken), and ``report``: per table and ``source_path`` the rows read, copies removed, rows set aside and released.
    """
    spark = next(iter(tables.values())).sparkSession
    released, reports = [], []
    for name, trips in tables.items():
        reason = first_broken_rule(trip_rules("tpep_pickup_datetime", "tpep_dropoff_datetime"))
        outcome = F.when(F.col("reason").isNull(), "released").otherwise("set_aside")
        judged = count_copies(trips).withColumn("reason", reason).withColumn("outcome", outcome)
        judged.write.partitionBy("outcome").parquet(f"{out_dir}/rows/{name}")
        judged = spark.read.schema(judged.schema).parquet(f"{out_dir}/rows/{name}")
        released.append(conform_schema(judged.filter("outcome = 'released'").drop("n_copies", "reason", "outcome"), schema))
        reports.append(judged.groupBy(F.lit(name).alias("table_name"), "source_path").agg(
            F.sum("n_copies").alias("n_read"), F.sum(F.col("n_copies") - 1).alias("n_copies_removed"),
            F.count("reason").alias("n_set_aside"), F.count_if(F.col("reason").isNull()).alias("n_released")))
    stack_by_name(reports).coalesce(1).write.parquet(f"{out_dir}/report")
    return store_cleaned(clean_trips(stack_by_name(released), presets.CLEANING_MAX_NULL_PCT), out_dir)


def release_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both generations of yellow trips, released as one table."""
    tables = {name: load(spark, tables_dir, name) for name in (YELLOW, YELLOW_EARLY)}
    return release_trips(tables, yellow_schema(spark, tables_dir), run_dir(spark, "release_yellow_trips", scope=tables_dir))


#: Distinct rows of ``yellow_trips`` that break no rule, to check a release against.
UNBROKEN_TRIPS_SQL = (
    TRIP_QUARANTINE_SQL.replace("SELECT * FROM (", "SELECT DISTINCT * EXCLUDE (reason) FROM (").replace("reason IS NOT NULL", "reason IS NULL"))
