"""Record-level checks on trip rows: exact copies, late rows, broken rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.dates import file_month
from faregate.operators.schema import col


def count_copies(df: DataFrame, output: str = "n_copies") -> DataFrame:
    """One row per distinct row with the number of input rows equal to it.

    Rows are equal when every column is (NULL equal to NULL, NaN equal to NaN, text
    exact).  The grouping is partially aggregated on the map side, so heavily repeated
    rows collapse before the shuffle.
    """
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(output))


def copy_report(df: DataFrame, by: str = "source_path") -> DataFrame:
    """Per value of ``by``: rows, distinct rows and surplus exact copies."""
    distinct = count_copies(df, "__copies")
    return distinct.groupBy(col(by)).agg(
        F.sum("__copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("n_surplus", F.col("n_rows") - F.col("n_distinct"))


def month_side(timestamp: Column, path: Column) -> Column:
    """``before`` / ``after`` when ``timestamp`` lies outside the month its file path names, else NULL.

    The month runs from its first instant up to (not including) the first instant of
    the next month, read as wall-clock time.
    """
    start = file_month(path)
    lower = start.cast("timestamp_ntz")
    upper = F.add_months(start, 1).cast("timestamp_ntz")
    ts = timestamp.cast("timestamp_ntz")
    return F.when(ts < lower, F.lit("before")).when(ts >= upper, F.lit("after"))


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true; NULL conditions break nothing."""
    out = None
    for name, cond in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def trip_rules(pickup: str, dropoff: str, distance: str = "trip_distance", path: str = "source_path"):
    """The basic record rules for trip rows, in the order they are tested."""
    return [
        ("dropoff_before_pickup", col(dropoff) < col(pickup)),
        ("outside_file_month", month_side(col(pickup), col(path)).isNotNull()),
        ("bad_distance", F.isnan(col(distance)) | (col(distance) < 0)),
    ]


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(kept, quarantined)``; quarantined rows carry ``reason``, the first rule broken.

    Both results are lazy views of the same input, so using both reads it twice; to
    store both in one pass, write the tagged rows partitioned by outcome (as the trip
    quarantine job does).
    """
    tagged = df.withColumn("reason", first_broken_rule(rules))
    kept = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return kept, quarantined
