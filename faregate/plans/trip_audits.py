"""Audits of yellow trip rows: copies, late rows, broken records, and how totals are made.

Each public function taking ``(spark, tables_dir)`` is one job over the Parquet tables
``yellow_trips`` and ``target_fields`` in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate import presets
from faregate.operators.formula import best_subset_per_group, least_squares_weights
from faregate.operators.trips import copy_report, count_copies, month_side, trip_rules
from faregate.plans.cleaning import YELLOW, YELLOW_RAW_COLUMNS, conformed_yellow, reconciled_yellow
from faregate.sources.tables import load
from faregate.workspace import run_dir


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw yellow row, with the number of copies."""
    return count_copies(load(spark, tables_dir, YELLOW))


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: rows, distinct rows and surplus exact copies."""
    return copy_report(load(spark, tables_dir, YELLOW), "source_path")


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup lies outside the month of the file delivering them, with the side."""
    trips = load(spark, tables_dir, YELLOW)
    side = month_side(F.col("tpep_pickup_datetime"), F.col("source_path"))
    return trips.withColumn("side", side).filter(F.col("side").isNotNull())


def quarantine_trips(trips: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split yellow trips by the basic record rules and write both parts as tables in one pass.

    Every row is tagged with the first rule it breaks and written once, partitioned by
    outcome, so ``out_dir/outcome=kept`` and ``out_dir/outcome=quarantined`` are the two
    tables (``out_dir`` must be new).  Returns ``(kept, quarantined)`` read back;
    together they hold every input row exactly once.
    """
    from faregate.operators.trips import first_broken_rule

    spark = trips.sparkSession
    reason = first_broken_rule(trip_rules("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    tagged = trips.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("quarantined"))
    )
    tagged.write.partitionBy("outcome").parquet(out_dir)
    stored = spark.read.schema(tagged.schema).parquet(out_dir)
    kept = stored.filter(F.col("outcome") == "kept").drop("outcome", "reason")
    quarantined = stored.filter(F.col("outcome") == "quarantined").drop("outcome")
    return kept, quarantined


def trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips breaking a record rule, tagged with the first rule broken (written as a table)."""
    _, quarantined = quarantine_trips(load(spark, tables_dir, YELLOW), run_dir(spark, "trip_quarantine", scope=tables_dir))
    return quarantined


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file and broken rule: the quarantined rows and the file's row count.

    Shows which months a quarantine decision is driven by; one aggregate over the raw
    trips (partial per partition), grouped by file and first broken rule.
    """
    from faregate.operators.trips import first_broken_rule

    trips = load(spark, tables_dir, YELLOW)
    reason = first_broken_rule(trip_rules("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    per_file = trips.select("source_path", reason.alias("reason")).groupBy("source_path", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    totals = per_file.groupBy("source_path").agg(F.sum("n_rows").cast("bigint").alias("file_rows"))
    return per_file.filter(F.col("reason").isNotNull()).join(totals, "source_path").select(
        "source_path", "reason", "n_rows", "file_rows"
    )


def approx_difference_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment type, the exact mismatch count and approximate quantiles of ``|difference|``.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant payment type
    is summarised partially on every partition; accuracy 10000 bounds the rank error
    by 0.01% of the group.
    """
    mismatches = reconciled_yellow(spark, tables_dir).filter(F.col("status") == "mismatch")
    q = F.percentile_approx(F.abs(F.col("difference")), [0.5, 0.9, 0.99], 10000)
    return mismatches.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_mismatch"), q.alias("__q")
    ).select(
        "payment_type",
        "n_mismatch",
        F.col("__q")[0].alias("q50"),
        F.col("__q")[1].alias("q90"),
        F.col("__q")[2].alias("q99"),
    )


def approx_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL share of every conformed yellow column, mostly from Parquet metadata.

    Footers give each column's NULL count without reading data; only the columns whose
    conversion can create NULLs (floating to integer) are scanned, in one aggregate.
    The result is exact, which meets any error bound, including exact 0% and 100%.
    """
    from faregate.functions.numbers import share_percent
    from faregate.operators.quality import counts_frame
    from faregate.plans.cleaning import yellow_counts

    counts = counts_frame(spark, yellow_counts(spark, tables_dir))
    return counts.select("column_name", share_percent(F.col("null_count"), F.col("row_count")).alias("null_pct_est"))


def fit_total_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares weight of each amount column in the stored total (no constant term)."""
    trips = conformed_yellow(spark, tables_dir)
    weights, n = least_squares_weights(trips, presets.STORED_TOTAL, presets.TOTAL_CANDIDATES)
    rows = [(name, w, n) for name, w in zip(presets.TOTAL_CANDIDATES, weights)]
    return spark.createDataFrame(rows, "column_name string, weight double, n_rows bigint")


def total_formula_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, the set of amount columns the stored total is the sum of, for most trips."""
    trips = conformed_yellow(spark, tables_dir)
    return best_subset_per_group(
        trips, "source_path", presets.STORED_TOTAL, presets.TOTAL_CANDIDATES, presets.TOTAL_TOLERANCE
    )


# --------------------------------------------------------------------------- reference SQL



_ALL_RAW = ", ".join(f'"{c}"' for c in YELLOW_RAW_COLUMNS)

DEDUP_TRIPS_SQL = f"SELECT {_ALL_RAW}, count(*)::BIGINT AS n_copies FROM yellow_trips GROUP BY ALL"

DUPLICATE_TRIP_REPORT_SQL = f"""
SELECT source_path, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct, (sum(n) - count(*))::BIGINT AS n_surplus
FROM (SELECT {_ALL_RAW}, count(*) AS n FROM yellow_trips GROUP BY ALL) GROUP BY source_path
"""

_FILE_START = (
    "TRY_CAST(regexp_extract(source_path, '([0-9]{4})/([0-9]{2})\\.parquet$', 1) || '-' || "
    "regexp_extract(source_path, '([0-9]{4})/([0-9]{2})\\.parquet$', 2) || '-01' AS DATE)"
)
_SIDE = (
    f"CASE WHEN tpep_pickup_datetime < {_FILE_START}::TIMESTAMP THEN 'before' "
    f"WHEN tpep_pickup_datetime >= ({_FILE_START} + INTERVAL 1 MONTH)::TIMESTAMP THEN 'after' END"
)

LATE_TRIP_ROWS_SQL = f"SELECT * FROM (SELECT *, {_SIDE} AS side FROM yellow_trips) WHERE side IS NOT NULL"

TRIP_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
                 WHEN ({_SIDE}) IS NOT NULL THEN 'outside_file_month'
                 WHEN lower(trip_distance::VARCHAR) LIKE '%nan' OR trip_distance < 0 THEN 'bad_distance' END AS reason
  FROM yellow_trips)
WHERE reason IS NOT NULL
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH tagged AS (
  SELECT source_path,
         CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
              WHEN ({_SIDE}) IS NOT NULL THEN 'outside_file_month'
              WHEN lower(trip_distance::VARCHAR) LIKE '%nan' OR trip_distance < 0 THEN 'bad_distance' END AS reason
  FROM yellow_trips),
totals AS (SELECT source_path, count(*)::BIGINT AS file_rows FROM tagged GROUP BY source_path)
SELECT t.source_path, t.reason, count(*)::BIGINT AS n_rows, any_value(totals.file_rows) AS file_rows
FROM tagged t JOIN totals USING (source_path)
WHERE t.reason IS NOT NULL
GROUP BY t.source_path, t.reason
"""
