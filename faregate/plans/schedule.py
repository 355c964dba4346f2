"""Acquisition that runs month after month into one lasting landing area.

A scheduler calls :func:`monthly_run` at the end of each month.  What is landed is found by
looking at the landing area, so a run requests only what is still missing, and repeating a run
requests only what failed.  Every run records its outcomes in one log, which
:func:`request_history` sums up by file.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators.manifest import missing_files
from faregate.operators.transfer import OUTCOME_SCHEMA, land_and_record
from faregate.plans.index_history import current_manifest
from faregate.sources.landing import list_landing
from faregate.sources.publish import exists


def monthly_run(
    pages: DataFrame,
    month: _dt.date,
    root: str,
    log_dir: str,
    refs: DataFrame | None = None,
    address: Callable[[DataFrame], DataFrame] | None = None,
    **transfer_options,
) -> DataFrame:
    """Land every missing file that the pages known by the end of ``month`` link to; returns the outcomes.

    ``month`` is the first day of the month.  Links come from each URL's latest successful fetch
    before the next month, links to months that do not exist are left out.  ``refs`` are the pages' stored file references, if a caller has them.  ``address`` may replace the
    missing files' ``source_url``, e.g. to use a mirror.  A file in the landing area counts as
    landed whatever its size.
    """
    spark = pages.sparkSession
    known = pages.filter(F.col("fetched_at") < F.add_months(F.lit(month), 1))
    missing = missing_files(current_manifest(known, refs), list_landing(spark, root)).select("rel_path", "source_url", "page_url")
    outcomes = f"{log_dir}/run={month:%Y-%m-%d}/attempt={uuid.uuid4().hex}"
    return land_and_record(address(missing) if address else missing, root, outcomes, replace_empty=False, **transfer_options)


def request_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every request of all runs: its outcome, ``run`` (first day of the month) and ``attempt``."""
    schema = f"{OUTCOME_SCHEMA}, run date, attempt string"
    return spark.read.schema(schema).parquet(log_dir) if exists(spark, log_dir) else spark.createDataFrame([], schema)


def request_history(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per file ever requested: first request, landing, number of requests and landed size.

    Columns: ``rel_path, first_run, landed_run, n_requests, n_bytes``; ``landed_run`` and ``n_bytes``
    are NULL for a file that never landed.
    """
    landed = F.col("status") == "landed"
    return request_log(spark, log_dir).groupBy("rel_path").agg(
        F.min("run").alias("first_run"),
        F.max(F.when(landed, F.col("run"))).alias("landed_run"),
        F.count(F.lit(1)).alias("n_requests"),
        F.max(F.when(landed, F.col("n_bytes"))).alias("n_bytes"),
    )
