"""Presets for the New York City taxi trip-record families.

Operators in this package work on any table; the values here are what the taxi
datasets need: file-name patterns, the yellow target schema, the parts of the fare
total and the default thresholds.
"""

from __future__ import annotations

from pyspark.sql import types as T

# File-name patterns of the four trip-record families.  Groups: dataset name, year, month.
YELLOW_PATTERN = r"(yellow_tripdata)_(\d{4})-(\d{2})\.parquet"
GREEN_PATTERN = r"(green_tripdata)_(\d{4})-(\d{2})\.parquet"
FHVHV_PATTERN = r"(fhvhv_tripdata)_(\d{4})-(\d{2})\.parquet"
FHV_PATTERN = r"(fhv_tripdata)_(\d{4})-(\d{2})\.parquet"

# Family short name (as used in ingest requests) -> file-name pattern.
FAMILY_PATTERNS: dict[str, str] = {
    "yellow": YELLOW_PATTERN,
    "green": GREEN_PATTERN,
    "fhv": FHV_PATTERN,
    "fhvhv": FHVHV_PATTERN,
}

# Family short name -> dataset name used in landing paths.
FAMILY_DATASETS: dict[str, str] = {name: f"{name}_tripdata" for name in FAMILY_PATTERNS}

# Landing layout of one monthly file below the landing root.
LANDING_PATH_RE = r"^(yellow|green|fhv|fhvhv)_tripdata/[0-9]{4}/(0[1-9]|1[0-2])\.parquet$"
MONTHLY_NAME_RE = r"^(yellow|green|fhv|fhvhv)_tripdata/[0-9]{4}/[0-9]{2}\.parquet$"

# The standard month range of the acquisition and cleaning jobs (day-month-year text).
RANGE_START = "01-12-1959"
RANGE_END = "01-10-2020"

# Yellow-taxi target schema: name, type.  All fields are nullable.
YELLOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("Passenger_count", T.IntegerType()),
    ("Trip_distance", T.FloatType()),
    ("RateCodeID", T.IntegerType()),
    ("Store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("Payment_type", T.IntegerType()),
    ("Fare_amount", T.FloatType()),
    ("Extra", T.FloatType()),
    ("MTA_tax", T.FloatType()),
    ("Improvement_surcharge", T.FloatType()),
    ("Tip_amount", T.FloatType()),
    ("Tolls_amount", T.FloatType()),
    ("Total_amount", T.FloatType()),
    ("Congestion_Surcharge", T.FloatType()),
    ("Airport_fee", T.FloatType()),
]
YELLOW_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in YELLOW_FIELDS])
YELLOW_SCHEMA_NAME = "yellow_tripdata"

# Parts of the fare total, in the order they are added.
TOTAL_TERMS: list[str] = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]
# Candidate parts when searching which columns a stored total is made of.
TOTAL_CANDIDATES: list[str] = TOTAL_TERMS + ["airport_fee"]

STORED_TOTAL = "total_amount"
COMPUTED_TOTAL = "total_amount_computed"

# A stored and a recomputed total agree when they differ by at most half a cent.
TOTAL_TOLERANCE = 0.005

# Default NULL-share threshold for dropping a column, and the one the cleaning job uses.
DEFAULT_MAX_NULL_PCT = 25
CLEANING_MAX_NULL_PCT = 30

# Codes that the data dictionary explains, by conformed column.
DOCUMENTED_CODES: dict[str, list[str]] = {
    "vendorid": ["1", "2"],
    "ratecodeid": ["1", "2", "3", "4", "5", "6"],
    "store_and_fwd_flag": ["Y", "N"],
    "payment_type": ["1", "2", "3", "4", "5", "6"],
}
