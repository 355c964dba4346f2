"""Helpers that several corpus operators use: word patterns, table paths and stored intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregate.workspace import run_dir

#: A word is a run of characters other than ASCII white space; ``bytes.split()`` cuts the same way.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Cuts the lineage like a checkpoint, but computes the input a single time. The files lie
    in the folder named by ``spark.checkpoint.dir``, so lost executors lose none of them.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
