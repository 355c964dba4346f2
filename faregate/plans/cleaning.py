"""The cleaning job for trip tables, and the questions asked along the way.

Cleaning a yellow-taxi table means: conform it to the target schema, profile its
NULLs, drop columns that are mostly NULL, recompute the fare total from its parts and
put the recomputed total in place of the stored one.  The profile and the drop
decision come from one aggregate over the whole input, so every month ends up with the
same columns and the same total formula.

Each public function taking ``(spark, tables_dir)`` is one job over the Parquet tables
stored as ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate import presets
from faregate.functions.numbers import cents, exceeds_share, ratio_percent, share_percent
from faregate.operators.manifest import in_file_months
from faregate.operators.quality import (
    collect_null_counts,
    counts_frame,
    drop_decisions,
    drop_sparse_columns,
    metadata_null_counts,
    null_profile,
    sparse_columns,
)
from faregate.operators.schema import (
    cast_losses,
    conform_schema,
    conformance_report,
    lowercase_columns,
)
from faregate.operators.totals import mismatch_summary, reconcile_totals, replace_column, row_sum
from faregate.sources.tables import load, read_by_footer_schema, stack_by_name, table_path, target_schema
from faregate.workspace import run_dir

log = logging.getLogger(__name__)

YELLOW = "yellow_trips"
YELLOW_EARLY = "yellow_trips_early"
GREEN = "green_trips"
FHV = "fhv_trips"
TRIP_TABLES = [YELLOW, YELLOW_EARLY, GREEN, FHV]


# --------------------------------------------------------------------------- pipeline


@dataclass
class Cleaned:
    """A cleaned table with what the cleaning reported on the way."""

    table: DataFrame
    null_counts: list[tuple[str, int, int]] = field(default_factory=list)
    dropped: list[str] = field(default_factory=list)


def clean_trips(
    conformed: DataFrame,
    max_null_pct: float = presets.CLEANING_MAX_NULL_PCT,
    terms: list[str] | None = None,
    replace_total: bool = True,
    counts: list[tuple[str, int, int]] | None = None,
) -> Cleaned:
    """Drop sparse columns, recompute the total and replace the stored one.

    One aggregate action over the whole input gives both the NULL profile (logged) and
    the drop decision; pass ``counts`` (e.g. from file metadata) to skip that scan.
    Terms already dropped are skipped in the sum. The recomputed total is the last column, also
    where the stored one was too sparse to stay.
    """
    if counts is None:
        counts = collect_null_counts(conformed)
    rows = counts[0][2] if counts else 0
    for name, n, total in counts:
        log.info("NULL profile: %s: %d of %d", name, n, total)
    dropped = drop_decisions(counts, max_null_pct)
    if dropped:
        log.warning("dropping columns over %s%% NULL: %s", max_null_pct, dropped)
    table = conformed.drop(*dropped) if dropped else conformed
    if replace_total:
        wanted = [t for t in (terms or presets.TOTAL_TERMS) if t in table.columns]
        if wanted:
            table = row_sum(table.drop(presets.STORED_TOTAL), wanted, presets.STORED_TOTAL)
    log.info("cleaned %d rows; dropped %s", rows, dropped)
    return Cleaned(table, list(counts), dropped)


def recompute_total(conformed: DataFrame) -> DataFrame:
    """Append ``total_amount_computed``: the seven fare parts added left to right as FLOAT."""
    return row_sum(conformed, presets.TOTAL_TERMS, presets.COMPUTED_TOTAL)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist yet) and return the table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_cleaned(cleaned: Cleaned, out_dir: str) -> DataFrame:
    """Write a cleaned table and, beside it, the NULL profile it was decided on; returns the table read back.

    ``out_dir/null_profile`` has one row per column of the conformed table, with ``dropped``
    telling which columns went; ``out_dir/cleaned`` is the table.  Neither may exist yet.
    """
    profile = counts_frame(cleaned.table.sparkSession, cleaned.null_counts)
    profile.select(
        "*", ratio_percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        F.col("column_name").isin(cleaned.dropped).alias("dropped"),
    ).coalesce(1).write.parquet(f"{out_dir}/null_profile")
    return write_table(cleaned.table, f"{out_dir}/cleaned")


# --------------------------------------------------------------------------- inputs


def yellow_schema(spark: SparkSession, tables_dir: str) -> T.StructType:
    """The yellow target schema, from the ``target_fields`` table."""
    return target_schema(load(spark, tables_dir, "target_fields"), presets.YELLOW_SCHEMA_NAME)


def conformed_yellow(
    spark: SparkSession, tables_dir: str, table: str = YELLOW, schema: T.StructType | None = None
) -> DataFrame:
    """A yellow trip table conformed to the yellow target schema."""
    return conform_schema(load(spark, tables_dir, table), schema or yellow_schema(spark, tables_dir))


def yellow_counts(
    spark: SparkSession, tables_dir: str, table: str = YELLOW, schema: T.StructType | None = None
) -> list[tuple[str, int, int]]:
    """NULL counts of the conformed yellow table, from footers plus the lossy columns only."""
    schema = schema or yellow_schema(spark, tables_dir)
    return metadata_null_counts(spark, [table_path(tables_dir, table)], schema)


def _profile(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    counts = metadata_null_counts(spark, [table_path(tables_dir, table)], lower=False)
    return counts_frame(spark, counts).withColumn("null_pct", ratio_percent(F.col("null_count"), F.col("row_count")))


def reconciled_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed yellow trips with the recomputed total, the difference and the status."""
    return reconcile_totals(recompute_total(conformed_yellow(spark, tables_dir)))


# --------------------------------------------------------------------------- schema jobs


def lowercase_columns_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow trips with every column name lower-cased."""
    return lowercase_columns(load(spark, tables_dir, YELLOW))


def conform_yellow_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow trips conformed to the yellow target schema."""
    return conformed_yellow(spark, tables_dir)


def conform_yellow_early(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older-schema yellow trips conformed to the yellow target schema."""
    return conformed_yellow(spark, tables_dir, YELLOW_EARLY)


def conform_yellow_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both generations of yellow files conformed and stacked by column name.

    Files are grouped by footer schema and each group is read and conformed on its own,
    since one scan over drifting physical types fails.
    """
    schema = yellow_schema(spark, tables_dir)
    paths = [table_path(tables_dir, YELLOW), table_path(tables_dir, YELLOW_EARLY)]
    return read_by_footer_schema(spark, paths, lambda df: conform_schema(df, schema))


def schema_conformance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each column of both yellow tables stands against the target schema."""
    schema = yellow_schema(spark, tables_dir)
    return stack_by_name(
        [conformance_report(load(spark, tables_dir, t), schema, t) for t in (YELLOW, YELLOW_EARLY)]
    )


def cast_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per converted column of both yellow tables, the values conforming turned into NULL."""
    schema = yellow_schema(spark, tables_dir)
    return stack_by_name([cast_losses(load(spark, tables_dir, t), schema, t) for t in (YELLOW, YELLOW_EARLY)])


def read_yellow_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips of the files of the standard month range, selected by file, not pickup time."""
    return in_file_months(load(spark, tables_dir, YELLOW), presets.FAMILY_DATASETS["yellow"], presets.RANGE_START, presets.RANGE_END)


# --------------------------------------------------------------------------- NULL jobs


def null_profile_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and share per column of the raw yellow trips, from Parquet footers."""
    return _profile(spark, tables_dir, YELLOW)


def null_profile_yellow_early(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and share per column of the older-schema yellow trips, from Parquet footers."""
    return _profile(spark, tables_dir, YELLOW_EARLY)


def null_profile_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and share per column of the green trips, from Parquet footers."""
    return _profile(spark, tables_dir, GREEN)


def null_profile_fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and share per column of the for-hire trips, from Parquet footers."""
    return _profile(spark, tables_dir, FHV)


def null_profile_conformed_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL profile after conforming, as the cleaning job reports it before dropping.

    Footers give the counts of columns conforming cannot empty; the others (floating to
    integer) are counted in one scan of just those columns.
    """
    counts = counts_frame(spark, yellow_counts(spark, tables_dir))
    return counts.withColumn("null_pct", ratio_percent(F.col("null_count"), F.col("row_count")))


def null_profile_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL profile per monthly file: one aggregate grouped by ``source_path``."""
    return null_profile(load(spark, tables_dir, YELLOW), group_by=["source_path"])


def sparse_columns_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed yellow columns the default 25% threshold would drop."""
    counts = counts_frame(spark, yellow_counts(spark, tables_dir))
    n, rows = F.col("null_count"), F.col("row_count")
    return counts.filter(exceeds_share(n, rows, presets.DEFAULT_MAX_NULL_PCT)).withColumn(
        "null_pct", share_percent(n, rows)
    )


def sparse_columns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, the columns over 30% NULL (names lower-cased)."""
    trips = lowercase_columns(load(spark, tables_dir, YELLOW))
    return sparse_columns(trips, presets.CLEANING_MAX_NULL_PCT, group_by=["source_path"]).select(
        "source_path", "column_name", "null_count", "null_pct"
    )


def drop_decisions_all_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip table's columns with their NULL share and both drop decisions."""
    frames = []
    for name in TRIP_TABLES:
        counts = counts_frame(spark, metadata_null_counts(spark, [table_path(tables_dir, name)]))
        n, rows = F.col("null_count"), F.col("row_count")
        frames.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "column_name",
                share_percent(n, rows).alias("null_pct"),
                exceeds_share(n, rows, presets.DEFAULT_MAX_NULL_PCT).alias("dropped_25"),
                exceeds_share(n, rows, presets.CLEANING_MAX_NULL_PCT).alias("dropped_30"),
            )
        )
    return stack_by_name(frames)


def drop_sparse_columns_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed yellow trips without the columns over the default 25% NULL."""
    schema = yellow_schema(spark, tables_dir)
    return drop_sparse_columns(
        conformed_yellow(spark, tables_dir, schema=schema),
        presets.DEFAULT_MAX_NULL_PCT,
        counts=yellow_counts(spark, tables_dir, schema=schema),
    )


# --------------------------------------------------------------------------- totals jobs


def row_sum_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed yellow trips with the recomputed total beside the stored one."""
    return recompute_total(conformed_yellow(spark, tables_dir))


def reconcile_totals_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow trip labelled match, mismatch or unknown."""
    return reconciled_yellow(spark, tables_dir)


def replace_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed yellow trips whose total is the recomputed one, as the last column."""
    return replace_column(row_sum_total(spark, tables_dir), presets.STORED_TOTAL, presets.COMPUTED_TOTAL)


def preview_trips(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` conformed yellow trips in a repeatable order (a top-k, not a full sort)."""
    from faregate.operators.inspect import preview

    trips = conformed_yellow(spark, tables_dir)
    order = ["tpep_pickup_datetime"] + [c for c in trips.columns if c != "tpep_pickup_datetime"]
    return preview(trips, n, order)


def total_mismatch_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment type and status: trips and the disagreement in whole cents."""
    return mismatch_summary(reconciled_yellow(spark, tables_dir), ["payment_type"])


def total_mismatch_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file and status: trips and the disagreement in whole cents."""
    return mismatch_summary(reconciled_yellow(spark, tables_dir), ["source_path"])


def total_mismatch_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and status: trips and the disagreement in whole cents."""
    return mismatch_summary(reconciled_yellow(spark, tables_dir), ["vendorid"])


def mismatch_explained_by_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, mismatches explained by a stored total that left out the congestion surcharge."""
    mismatches = reconciled_yellow(spark, tables_dir).filter(F.col("status") == "mismatch")
    congestion = F.col("congestion_surcharge").cast("double")
    explained = (congestion != 0) & (
        F.abs(F.col("total_amount").cast("double") + congestion - F.col("total_amount_computed").cast("double"))
        <= F.lit(presets.TOTAL_TOLERANCE)
    )
    return mismatches.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("n_mismatch"),
        F.count_if(explained).alias("n_missing_congestion"),
    )


def revenue_by_month_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, stored and recomputed revenue in whole cents."""
    return reconciled_yellow(spark, tables_dir).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("total_amount_computed").isNull()).alias("n_unknown"),
        F.sum(cents(F.col("total_amount"))).cast("bigint").alias("stored_cents"),
        F.sum(cents(F.col("total_amount_computed"))).cast("bigint").alias("computed_cents"),
    )


# --------------------------------------------------------------------------- cleaning jobs


def clean_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaning job for yellow trips; the cleaned table and its NULL profile are stored."""
    schema = yellow_schema(spark, tables_dir)
    cleaned = clean_trips(
        conformed_yellow(spark, tables_dir, schema=schema),
        presets.CLEANING_MAX_NULL_PCT,
        counts=yellow_counts(spark, tables_dir, schema=schema),
    )
    return store_cleaned(cleaned, run_dir(spark, "clean_yellow_trips", scope=tables_dir))


def _clean_without_schema(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    trips = lowercase_columns(load(spark, tables_dir, table))
    counts = metadata_null_counts(spark, [table_path(tables_dir, table)])
    return clean_trips(trips, presets.DEFAULT_MAX_NULL_PCT, replace_total=False, counts=counts).table


def clean_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips: names lower-cased and columns over 25% NULL dropped (no target schema)."""
    return _clean_without_schema(spark, tables_dir, GREEN)


def clean_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips: names lower-cased and columns over 25% NULL dropped (no target schema)."""
    return _clean_without_schema(spark, tables_dir, FHV)


# --------------------------------------------------------------------------- reference SQL
#
# DuckDB statements stating what several of the jobs above return, over the same tables
# registered as views under their names.  Tests compare each job with its statement.

YELLOW_RAW_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee", "source_path",
)


def _null_profile_sql(table: str, columns: tuple[str, ...]) -> str:
    """DuckDB: NULL count per column and the share rounded to 5 places, halves to even, times 100."""
    counts = ",\n    ".join(f"(SELECT count(*) - count(\"{c}\") FROM {table})::BIGINT AS \"{c}\"" for c in columns)
    return f"""
WITH wide AS (SELECT
    {counts}),
long AS (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE null_count),
n AS (SELECT count(*)::BIGINT AS row_count FROM {table}),
k AS (SELECT column_name, null_count::BIGINT AS null_count, row_count,
             (null_count * 100000) // nullif(row_count, 0) AS q,
             (null_count * 100000) % nullif(row_count, 0) AS r
      FROM long, n)
SELECT column_name, null_count, row_count,
       CASE WHEN row_count = 0 THEN 0.0
            ELSE ((q + CASE WHEN 2 * r > row_count OR (2 * r = row_count AND q % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE
                  / 100000.0) * 100.0 END AS null_pct
FROM k
"""


CONFORMED_YELLOW_SQL = """
SELECT TRY_CAST(VendorID AS INTEGER) AS vendorid,
       tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS FLOAT) AS trip_distance,
       TRY_CAST(trunc(RatecodeID) AS INTEGER) AS ratecodeid,
       store_and_fwd_flag,
       TRY_CAST(PULocationID AS INTEGER) AS pulocationid,
       TRY_CAST(DOLocationID AS INTEGER) AS dolocationid,
       TRY_CAST(payment_type AS INTEGER) AS payment_type,
       CAST(fare_amount AS FLOAT) AS fare_amount,
       CAST(extra AS FLOAT) AS extra,
       CAST(mta_tax AS FLOAT) AS mta_tax,
       CAST(tip_amount AS FLOAT) AS tip_amount,
       CAST(tolls_amount AS FLOAT) AS tolls_amount,
       CAST(improvement_surcharge AS FLOAT) AS improvement_surcharge,
       CAST(total_amount AS FLOAT) AS total_amount,
       CAST(congestion_surcharge AS FLOAT) AS congestion_surcharge,
       CAST(Airport_fee AS FLOAT) AS airport_fee,
       source_path
FROM yellow_trips
"""

ROW_SUM_YELLOW_SQL = f"""
SELECT *, (((((fare_amount + extra) + mta_tax) + tip_amount) + tolls_amount) + improvement_surcharge)
          + congestion_surcharge AS total_amount_computed
FROM ({CONFORMED_YELLOW_SQL})
"""

RECONCILED_YELLOW_SQL = f"""
SELECT *, CASE WHEN d IS NULL THEN 'unknown' WHEN abs(d) <= 0.005 THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT *, total_amount::DOUBLE - total_amount_computed::DOUBLE AS d FROM ({ROW_SUM_YELLOW_SQL}))
"""

NULL_PROFILE_YELLOW_SQL = _null_profile_sql("yellow_trips", YELLOW_RAW_COLUMNS)



def _mismatch_summary_sql(by: str) -> str:
    return f"""
SELECT {by}, status, count(*)::BIGINT AS n_trips,
       sum(CASE WHEN d IS NULL THEN NULL ELSE round(abs(d) * 100.0)::BIGINT END)::BIGINT AS abs_diff_cents
FROM ({RECONCILED_YELLOW_SQL})
GROUP BY {by}, status
"""


TOTAL_MISMATCH_BY_PAYMENT_TYPE_SQL = _mismatch_summary_sql("payment_type")
TOTAL_MISMATCH_BY_MONTH_SQL = _mismatch_summary_sql("source_path")
TOTAL_MISMATCH_BY_VENDOR_SQL = _mismatch_summary_sql("vendorid")

MISMATCH_EXPLAINED_BY_CONGESTION_SQL = f"""
SELECT source_path, count(*)::BIGINT AS n_mismatch,
       count(*) FILTER (WHERE congestion_surcharge <> 0
           AND abs(total_amount::DOUBLE + congestion_surcharge::DOUBLE - total_amount_computed::DOUBLE) <= 0.005
       )::BIGINT AS n_missing_congestion
FROM ({RECONCILED_YELLOW_SQL})
WHERE status = 'mismatch'
GROUP BY source_path
"""

REVENUE_BY_MONTH_CENTS_SQL = f"""
SELECT source_path, count(*)::BIGINT AS n_trips,
       count(*) FILTER (WHERE total_amount_computed IS NULL)::BIGINT AS n_unknown,
       sum(round(total_amount::DOUBLE * 100.0)::BIGINT)::BIGINT AS stored_cents,
       sum(round(total_amount_computed::DOUBLE * 100.0)::BIGINT)::BIGINT AS computed_cents
FROM ({RECONCILED_YELLOW_SQL})
GROUP BY source_path
"""

READ_YELLOW_MONTHS_SQL = """
SELECT * FROM yellow_trips
WHERE regexp_matches(source_path, '([0-9]{4})/([0-9]{2})\\.parquet$')
  AND TRY_CAST(regexp_extract(source_path, '([0-9]{4})/([0-9]{2})\\.parquet$', 1) || '-'
      || regexp_extract(source_path, '([0-9]{4})/([0-9]{2})\\.parquet$', 2) || '-01' AS DATE)
      BETWEEN DATE '1959-12-01' AND DATE '2020-10-01'
"""

LOWERCASE_COLUMNS_YELLOW_SQL = "SELECT " + ", ".join(f'"{c}" AS "{c.lower()}"' for c in YELLOW_RAW_COLUMNS) + \
    " FROM yellow_trips"

SPARSE_COLUMNS_YELLOW_SQL = f"""
SELECT column_name, null_count, row_count, 100.0 * null_count / row_count AS null_pct
FROM ({_null_profile_sql('(' + CONFORMED_YELLOW_SQL + ')', tuple(c.lower() for c in YELLOW_RAW_COLUMNS))})
WHERE null_count * 100 > 25 * row_count
"""

YELLOW_EARLY_RAW_COLUMNS = YELLOW_RAW_COLUMNS[:-2] + ("airport_fee", "source_path")
GREEN_RAW_COLUMNS = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "trip_type", "congestion_surcharge", "source_path",
)
FHV_RAW_COLUMNS = (
    "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID", "SR_Flag",
    "Affiliated_base_number", "source_path",
)

NULL_PROFILE_YELLOW_EARLY_SQL = _null_profile_sql("yellow_trips_early", YELLOW_EARLY_RAW_COLUMNS)
NULL_PROFILE_GREEN_SQL = _null_profile_sql("green_trips", GREEN_RAW_COLUMNS)
NULL_PROFILE_FHV_SQL = _null_profile_sql("fhv_trips", FHV_RAW_COLUMNS)
NULL_PROFILE_CONFORMED_YELLOW_SQL = _null_profile_sql(
    "(" + CONFORMED_YELLOW_SQL + ")", tuple(c.lower() for c in YELLOW_RAW_COLUMNS)
)

CONFORMED_YELLOW_EARLY_SQL = """
SELECT VendorID AS vendorid,
       tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS FLOAT) AS trip_distance,
       TRY_CAST(RatecodeID AS INTEGER) AS ratecodeid,
       store_and_fwd_flag,
       TRY_CAST(PULocationID AS INTEGER) AS pulocationid,
       TRY_CAST(DOLocationID AS INTEGER) AS dolocationid,
       TRY_CAST(payment_type AS INTEGER) AS payment_type,
       CAST(fare_amount AS FLOAT) AS fare_amount,
       CAST(extra AS FLOAT) AS extra,
       CAST(mta_tax AS FLOAT) AS mta_tax,
       CAST(tip_amount AS FLOAT) AS tip_amount,
       CAST(tolls_amount AS FLOAT) AS tolls_amount,
       CAST(improvement_surcharge AS FLOAT) AS improvement_surcharge,
       CAST(total_amount AS FLOAT) AS total_amount,
       CAST(congestion_surcharge AS FLOAT) AS congestion_surcharge,
       CAST(airport_fee AS FLOAT) AS airport_fee,
       source_path
FROM yellow_trips_early
"""

CONFORMED_YELLOW_ALL_MONTHS_SQL = f"({CONFORMED_YELLOW_SQL}) UNION ALL BY NAME ({CONFORMED_YELLOW_EARLY_SQL})"

RECONCILE_TOTALS_SQL = f"""
SELECT * EXCLUDE (d, status), d AS difference, status FROM ({RECONCILED_YELLOW_SQL})
"""

REPLACE_TOTAL_SQL = f"""
SELECT * EXCLUDE (total_amount, total_amount_computed), total_amount_computed AS total_amount
FROM ({ROW_SUM_YELLOW_SQL})
"""

PREVIEW_TRIPS_SQL = f"""
SELECT * FROM ({CONFORMED_YELLOW_SQL})
ORDER BY {', '.join(c.lower() + ' ASC NULLS FIRST' for c in ('tpep_pickup_datetime',) + tuple(
    x for x in YELLOW_RAW_COLUMNS if x != 'tpep_pickup_datetime'))}
LIMIT 5
"""

NULL_PROFILE_BY_MONTH_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_path, '{c}' AS column_name, (count(*) - count("{c}"))::BIGINT AS null_count,
       count(*)::BIGINT AS row_count,
       ((((count(*) - count("{c}")) * 100000) // count(*)
         + CASE WHEN 2 * (((count(*) - count("{c}")) * 100000) % count(*)) > count(*)
                  OR (2 * (((count(*) - count("{c}")) * 100000) % count(*)) = count(*)
                      AND (((count(*) - count("{c}")) * 100000) // count(*)) % 2 = 1) THEN 1 ELSE 0 END
        )::DOUBLE / 100000.0) * 100.0 AS null_pct
FROM yellow_trips GROUP BY source_path"""
    for c in YELLOW_RAW_COLUMNS if c != "source_path"
)

SPARSE_COLUMNS_BY_MONTH_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"""SELECT source_path, '{c.lower()}' AS column_name, (count(*) - count("{c}"))::BIGINT AS null_count,
       100.0 * (count(*) - count("{c}")) / count(*) AS null_pct
FROM yellow_trips GROUP BY source_path HAVING (count(*) - count("{c}")) * 100 > 30 * count(*)"""
    for c in YELLOW_RAW_COLUMNS
) + ")"

DROP_DECISIONS_ALL_FAMILIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c.lower()}' AS column_name,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count("{c}")) / count(*) END AS null_pct,
       (count(*) - count("{c}")) * 100 > 25 * count(*) AS dropped_25,
       (count(*) - count("{c}")) * 100 > 30 * count(*) AS dropped_30
FROM {t}"""
    for t, cols in (("yellow_trips", YELLOW_RAW_COLUMNS), ("yellow_trips_early", YELLOW_EARLY_RAW_COLUMNS),
                    ("green_trips", GREEN_RAW_COLUMNS), ("fhv_trips", FHV_RAW_COLUMNS))
    for c in cols
)

SCHEMA_CONFORMANCE_REPORT_SQL = """
WITH tabs AS (SELECT * FROM (VALUES ('yellow_trips'), ('yellow_trips_early')) AS v(table_name)),
cols AS (
  SELECT table_name, lower(column_name) AS column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'FLOAT' THEN 'float' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS source_type
  FROM information_schema.columns WHERE table_name IN ('yellow_trips', 'yellow_trips_early')),
target AS (SELECT DISTINCT lower(field_name) AS column_name, field_type AS target_type
           FROM target_fields WHERE schema_name = 'yellow_tripdata')
SELECT tabs.table_name, target.column_name, cols.source_type, target.target_type,
       CASE WHEN cols.source_type IS NULL THEN 'missing'
            WHEN cols.source_type = target.target_type THEN 'same' ELSE 'converted' END AS status
FROM tabs CROSS JOIN target
LEFT JOIN cols ON cols.table_name = tabs.table_name AND cols.column_name = target.column_name
UNION ALL
SELECT table_name, column_name, source_type, NULL AS target_type, 'extra' AS status
FROM cols WHERE column_name NOT IN (SELECT column_name FROM target)
"""


def _cast_loss_sql() -> str:
    """DuckDB: per converted column, values the conversion empties (NaN or out-of-range to int)."""
    parts = []
    for table, columns in (("yellow_trips", YELLOW_RAW_COLUMNS), ("yellow_trips_early", YELLOW_EARLY_RAW_COLUMNS)):
        for column in columns:
            lost = (
                f"count(*) FILTER (WHERE \"{column}\" IS NOT NULL AND "
                f"(SELECT target_type FROM target WHERE column_name = '{column.lower()}') = 'int' AND "
                f"TRY_CAST(trunc(TRY_CAST(\"{column}\" AS DOUBLE)) AS INTEGER) IS NULL)"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{column.lower()}' AS column_name, ({lost})::BIGINT AS n_lost, "
                f"count(*)::BIGINT AS n_rows FROM {table}"
            )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH target AS (SELECT DISTINCT lower(field_name) AS column_name, field_type AS target_type
                FROM target_fields WHERE schema_name = 'yellow_tripdata'),
losses AS ({body}),
report AS ({SCHEMA_CONFORMANCE_REPORT_SQL})
SELECT l.table_name, l.column_name, l.n_lost, l.n_rows
FROM losses l JOIN report r ON r.table_name = l.table_name AND r.column_name = l.column_name
WHERE r.status = 'converted'
"""


CAST_LOSS_REPORT_SQL = _cast_loss_sql()
