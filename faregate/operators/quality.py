"""NULL profiles and dropping sparse columns.

One aggregate computes the NULL count of every column in a single scan, whatever the
number of columns; only one row per column ever reaches the driver.  Only SQL NULL
counts: NaN and empty or blank text are values.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions.numbers import exceeds_share, ratio_percent, share_percent
from faregate.operators.schema import col

log = logging.getLogger(__name__)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_counts(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Long table of NULL counts: ``(*group_by, column_name, null_count, row_count)``.

    One aggregate over ``df`` (partial per partition, then merged), then one row per
    column.  With ``group_by`` the counts are per group, e.g. per monthly file.
    """
    columns = [c for c in df.columns if c not in group_by]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [(F.count(F.lit(1)) - F.count(col(c))).alias(f"__n{i}") for i, c in enumerate(columns)]
    counts = df.groupBy(*[col(g) for g in group_by]).agg(*aggs) if group_by else df.agg(*aggs)
    if not columns:
        raise ValueError("the table has no columns to profile")
    entries = ", ".join(f"{_sql_string(c)}, __n{i}" for i, c in enumerate(columns))
    return counts.select(
        *[col(g) for g in group_by],
        F.expr(f"stack({len(columns)}, {entries}) as (column_name, null_count)"),
        F.col("__rows").alias("row_count"),
    ).select(
        *[col(g) for g in group_by],
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def null_profile(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """NULL count and share per column: ``(*group_by, column_name, null_count, row_count, null_pct)``.

    ``null_pct`` is the fraction rounded to five places, exact halves to even, times
    100 (1 in 64 gives 1.562); an empty table gives 0.
    """
    counts = null_counts(df, group_by)
    return counts.withColumn("null_pct", ratio_percent(F.col("null_count"), F.col("row_count")))


def sparse_columns(df: DataFrame, max_null_pct: float = 25, group_by: Sequence[str] = ()) -> DataFrame:
    """Columns whose NULL count ``n`` satisfies ``n * 100 > max_null_pct * rows`` (exact, strict).

    Columns: ``(*group_by, column_name, null_count, row_count, null_pct)`` with the
    unrounded percentage.  An empty table lists nothing.
    """
    counts = null_counts(df, group_by)
    return counts.filter(exceeds_share(F.col("null_count"), F.col("row_count"), max_null_pct)).withColumn(
        "null_pct", share_percent(F.col("null_count"), F.col("row_count"))
    )


def drop_decisions(counts: Sequence[tuple[str, int, int]], max_null_pct: float) -> list[str]:
    """Names to drop from ``(column_name, null_count, row_count)`` triples; exact and strict."""
    limit = Fraction(str(max_null_pct))
    return [name for name, n, rows in counts if rows and Fraction(n * 100) > limit * rows]


def collect_null_counts(df: DataFrame) -> list[tuple[str, int, int]]:
    """Run the one-scan NULL count and bring back one small row per column."""
    return [(r["column_name"], r["null_count"], r["row_count"]) for r in null_counts(df).collect()]


def drop_sparse_columns(
    df: DataFrame,
    max_null_pct: float = 25,
    counts: Sequence[tuple[str, int, int]] | None = None,
) -> DataFrame:
    """Drop every column whose NULL share exceeds ``max_null_pct`` percent over the whole table.

    The decision needs one aggregate action over ``df`` (pass ``counts`` from
    :func:`collect_null_counts` to reuse one already run).  Every column may be dropped;
    an empty table loses nothing.  Dropped columns are logged.
    """
    if counts is None:
        counts = collect_null_counts(df)
    dropped = drop_decisions(counts, max_null_pct)
    by_name = {name: (n, rows) for name, n, rows in counts}
    for name in dropped:
        n, rows = by_name[name]
        log.warning("dropping column %r: %s%% NULL exceeds %s%%", name, 100.0 * n / rows, max_null_pct)
    return df.drop(*dropped) if dropped else df


def _may_become_null(source: T.DataType, target: T.DataType) -> bool:
    """Whether converting ``source`` to ``target`` can turn a value into NULL."""
    if source == target or isinstance(target, T.StringType):
        return False
    if isinstance(target, (T.FloatType, T.DoubleType)) and isinstance(source, (T.NumericType,)):
        return isinstance(source, T.DecimalType)
    if isinstance(target, T.LongType) and isinstance(source, (T.IntegerType, T.ShortType, T.ByteType)):
        return False
    if isinstance(target, T.IntegerType) and isinstance(source, (T.ShortType, T.ByteType)):
        return False
    if isinstance(target, T.TimestampType) and isinstance(source, (T.TimestampNTZType, T.DateType)):
        return False
    return True


def metadata_null_counts(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None, lower: bool = True
) -> list[tuple[str, int, int]]:
    """``(column_name, null_count, row_count)`` for Parquet files, reading data only where metadata cannot tell.

    ``paths`` may name files or folders.  Row counts and NULL counts come from the
    footers of every file the scan would read, read in executor tasks.
    With a target ``schema`` the counts are those of the conformed table: columns whose
    conversion can create NULLs (e.g. floating to integer, where NaN becomes NULL), and
    columns whose footers carry no NULL counts, are counted in one aggregate over just
    those columns.  Names are lower-cased (as conforming does) unless ``lower`` is false
    and no schema is given.
    """
    from faregate.functions.casts import convert
    from faregate.operators.schema import conform_plan, lowercase_columns
    from faregate.sources.tables import footer_null_counts

    table = spark.read.parquet(*paths)
    lower = lower or schema is not None
    raw = lowercase_columns(table) if lower else table
    footers = footer_null_counts(spark, table.inputFiles())
    if lower:
        footers = footers.withColumn("column_name", F.lower("column_name"))
    meta = footers.groupBy("column_name").agg(
        F.sum("null_count").alias("null_count"),
        F.sum("row_count").alias("row_count"),  # of the files that have the column; elsewhere it is NULL
        F.min(F.col("exact").cast("int")).alias("exact"),
    )
    meta_rows = {r["column_name"]: r for r in meta.collect()}
    targets = {}
    if schema is not None:
        for item in conform_plan(raw.schema, schema):
            if item["status"] == "converted" and _may_become_null(item["source_type"], item["target_type"]):
                targets[item["column_name"]] = item
    unread = None in meta_rows  # some footers lie where tasks cannot read them
    scan = [c for c in raw.columns if unread or c in targets or c not in meta_rows or not meta_rows[c]["exact"]]
    scanned = {}
    if scan:
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(scan):
            value = col(c)
            if c in targets:
                value = convert(value, targets[c]["source_type"], targets[c]["target_type"])
            aggs.append((F.count(F.lit(1)) - F.count(value)).alias(f"__n{i}"))
        first = raw.select(*[col(c) for c in scan]).agg(*aggs).first()
        scanned = {c: first[f"__n{i}"] for i, c in enumerate(scan)}
        total = first["__rows"]
    else:
        total = footers.groupBy("path").agg(F.max("row_count").alias("n")).agg(F.sum("n")).first()[0] or 0
    absent = {c: total - r["row_count"] for c, r in meta_rows.items() if c not in scanned and c is not None}
    return [
        (c, int(scanned[c] if c in scanned else meta_rows[c]["null_count"] + absent[c]), int(total)) for c in raw.columns
    ]


def counts_frame(spark: SparkSession, counts: Sequence[tuple[str, int, int]]) -> DataFrame:
    """A small ``(column_name, null_count, row_count)`` table from collected counts."""
    return spark.createDataFrame(list(counts), "column_name string, null_count bigint, row_count bigint")


def metadata_null_profile(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None, lower: bool = True
) -> DataFrame:
    """NULL count and unrounded share per column from :func:`metadata_null_counts`.

    Columns: ``column_name, null_count, row_count, null_pct`` (0 for no rows).
    """
    return counts_frame(spark, metadata_null_counts(spark, paths, schema, lower)).withColumn(
        "null_pct", share_percent(F.col("null_count"), F.col("row_count"))
    )
