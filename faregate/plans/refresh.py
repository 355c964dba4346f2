"""Keep landed months and the cleaned table in step with a publisher that revises its files.

Each transfer records the version mark that the publisher gave the file. The next refresh sends the mark back, so
only files with another version travel again, and only their months are cleaned and replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate import presets
from faregate.operators.totals import replace_column, row_sum
from faregate.operators.transfer import OUTCOME_SCHEMA, land_and_record
from faregate.plans.landed import read_landed
from faregate.plans.storage import deliver
from faregate.sources.landing import list_landing
from faregate.sources.publish import subfolders


def known_versions(spark: SparkSession, log_dir: str) -> DataFrame:
    """``rel_path`` and the ``version`` of its landed copy, from the transfers recorded in ``log_dir``."""
    if not subfolders(spark, log_dir):
        return spark.createDataFrame([], "rel_path string, version string")
    log = spark.read.schema(f"{OUTCOME_SCHEMA}, run int").parquet(log_dir)
    return log.where("status IN ('landed', 'revised')").groupBy("rel_path").agg(F.max_by("version", "run").alias("version"))


def count_rows(spark: SparkSession, root: str, rel_paths: list[str]) -> DataFrame:
    """``rel_path`` and number of rows ``n`` of landed files. No column is read, so their schemas may differ.

    Rows are counted by their file's full path, which is shortened once for each file, not for each row.
    """
    if not rel_paths:
        return spark.createDataFrame([], "rel_path string, n long")
    rows = spark.read.schema(T.StructType([])).parquet(*[f"{root}/{p}" for p in rel_paths])
    by_file = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    return by_file.groupBy(F.regexp_extract("file", r"[^/]+/[^/]+/[^/]+$", 0).alias("rel_path")).agg(F.sum("n").alias("n"))


def refresh_months(files: DataFrame, root: str, log_dir: str, table: str, schema: T.StructType, **transfer_options) -> DataFrame:
    """Bring the landed copies of ``files(rel_path, source_url)`` and the cleaned table at ``table`` up to date.

    Returns ``rel_path, status, n_landed, n_current`` for each file: ``missing`` and ``revised`` files were transferred, ``unchanged`` ones
    were not, ``failed`` and ``claimed`` ones keep their old copy; the numbers are the rows landed before and after. Every transferred month
    replaces that month of the table as a whole, with its total recomputed. A landed file without a recorded version is sent again.
    If a run stops before the table is written, its months are named by the recorded outcomes and can be delivered again.
    """
    spark = files.sparkSession
    there = list_landing(spark, root).where("size_bytes > 0").join(files, "rel_path", "left_semi").select("rel_path")
    before = count_rows(spark, root, [r["rel_path"] for r in there.collect()]).persist()
    before.count()
    runs = [int(name.partition("=")[2]) for name in subfolders(spark, log_dir)]
    asked = files.join(known_versions(spark, log_dir), "rel_path", "left")
    outcomes = land_and_record(asked, root, f"{log_dir}/run={max(runs, default=0) + 1}", refresh=True, **transfer_options)

    sent = [r["rel_path"] for r in outcomes.where("status IN ('landed', 'revised')").select("rel_path").collect()]
    if sent:
        months = row_sum(read_landed(spark, root, sent, schema), presets.TOTAL_TERMS, presets.COMPUTED_TOTAL)
        deliver(replace_column(months, presets.STORED_TOTAL, presets.COMPUTED_TOTAL), table, ["source_path"])
    after = count_rows(spark, root, sent).withColumnRenamed("n", "n_sent")
    n_landed = F.coalesce("n", F.lit(0))
    return outcomes.join(before, "rel_path", "left").join(after, "rel_path", "left").select(
        "rel_path", F.when(F.col("status") == "landed", "missing").otherwise(F.col("status")).alias("status"),
        n_landed.alias("n_landed"), F.coalesce("n_sent", n_landed).alias("n_current"))
