"""Trips of all families in one table, and the codes in them that nobody has explained."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate import presets
from faregate.operators.schema import col, conform_schema, lowercase_columns
from faregate.plans.cleaning import CONFORMED_YELLOW_ALL_MONTHS_SQL, FHV, GREEN, TRIP_TABLES, YELLOW, conform_yellow_all_months, yellow_schema
from faregate.sources.tables import load, stack_by_name

#: What other families call the pickup and drop-off times of the target schema.
TIME_NAMES = {
    "lpep_pickup_datetime": "tpep_pickup_datetime", "lpep_dropoff_datetime": "tpep_dropoff_datetime",
    "pickup_datetime": "tpep_pickup_datetime", "dropoff_datetime": "tpep_dropoff_datetime",
}


def fit_schema(trips: DataFrame, schema: T.StructType, renamed: Mapping[str, str], *keep: str) -> DataFrame:
    """Exactly the fields of ``schema``, lower-cased, and the columns ``keep``; fields that the table lacks are NULL.

    ``renamed`` gives columns, by lower-cased name, the name of the field that they fill unless the table has that field itself.
    """
    trips = lowercase_columns(trips)
    own = set(trips.columns)
    trips = conform_schema(trips.withColumnsRenamed({old: new for old, new in renamed.items() if old in own and new not in own}), schema, report=False)
    fields = [(f.name.lower(), f.dataType) for f in schema]
    return trips.select(*[col(n) if n in trips.columns else F.lit(None).cast(t).alias(n) for n, t in fields], *[col(k) for k in keep])


def unify_family_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip of every family with the fields of the yellow schema, its ``source_path`` and ``dataset``.

    Fields come in the order in which yellow files have them.
    """
    schema, order = yellow_schema(spark, tables_dir), lowercase_columns(load(spark, tables_dir, YELLOW)).columns
    every = stack_by_name([fit_schema(load(spark, tables_dir, name), schema, TIME_NAMES, "source_path") for name in TRIP_TABLES])
    return every.select(*sorted(every.columns, key=lambda c: order.index(c) if c in order else len(order))).withColumn("dataset", F.substring_index("source_path", "/", 1))


def unknown_codes(trips: DataFrame, documented: Mapping[str, Sequence[str]]) -> DataFrame:
    """Codes that occur in a column of ``documented`` without being listed for it, as text, with the files they occur in.

    Columns: ``column_name, code, n_trips, n_files, first_file, last_file``. NULL is no code. Rows are counted by file first, so a
    code that most trips carry is one small row a file after partial aggregation.
    """
    pairs = [F.struct(F.lit(name).alias("column_name"), F.when(~code.isin(*known), code).alias("code"))
             for name, known in documented.items() for code in [col(name).cast("string")]]
    by_file = trips.select("source_path", F.inline(F.array(*pairs))).where("code IS NOT NULL").groupBy("column_name", "code", "source_path").agg(
        F.count("*").alias("n"))
    return by_file.groupBy("column_name", "code").agg(
        F.sum("n").alias("n_trips"), F.count("*").alias("n_files"), F.min("source_path").alias("first_file"), F.max("source_path").alias("last_file"))


def undocumented_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of yellow trips of all months that the data dictionary does not explain."""
    return unknown_codes(conform_yellow_all_months(spark, tables_dir), presets.DOCUMENTED_CODES)


UNIFY_FAMILY_TRIPS_SQL = f"""
SELECT *, split_part(source_path, '/', 1) AS dataset FROM (
  {CONFORMED_YELLOW_ALL_MONTHS_SQL}
  UNION ALL BY NAME
  SELECT TRY_CAST(VendorID AS INTEGER) AS vendorid, lpep_pickup_datetime AS tpep_pickup_datetime, lpep_dropoff_datetime AS tpep_dropoff_datetime,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance::FLOAT AS trip_distance, TRY_CAST(trunc(RatecodeID) AS INTEGER) AS ratecodeid,
         store_and_fwd_flag, PULocationID::INTEGER AS pulocationid, DOLocationID::INTEGER AS dolocationid, TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type,
         fare_amount::FLOAT AS fare_amount, extra::FLOAT AS extra, mta_tax::FLOAT AS mta_tax, tip_amount::FLOAT AS tip_amount, tolls_amount::FLOAT AS tolls_amount,
         improvement_surcharge::FLOAT AS improvement_surcharge, total_amount::FLOAT AS total_amount, congestion_surcharge::FLOAT AS congestion_surcharge, source_path
  FROM {GREEN}
  UNION ALL BY NAME
  SELECT pickup_datetime AS tpep_pickup_datetime, dropOff_datetime AS tpep_dropoff_datetime, TRY_CAST(trunc(PUlocationID) AS INTEGER) AS pulocationid,
         TRY_CAST(trunc(DOlocationID) AS INTEGER) AS dolocationid, source_path
  FROM {FHV})
"""

UNDOCUMENTED_CODES_SQL = f"""
SELECT column_name, code, count(*)::BIGINT AS n_trips, count(DISTINCT source_path)::BIGINT AS n_files, min(source_path) AS first_file, max(source_path) AS last_file
FROM ({" UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS code, source_path FROM ({CONFORMED_YELLOW_ALL_MONTHS_SQL}) WHERE {name}::VARCHAR NOT IN {(*known,)}"
    for name, known in presets.DOCUMENTED_CODES.items())})
GROUP BY column_name, code
"""
