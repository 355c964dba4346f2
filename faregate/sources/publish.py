"""Make a finished folder visible in one step, on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    at, files = _file_system(spark, path)
    return files.exists(at)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it does not exist."""
    at, files = _file_system(spark, path)
    if not files.exists(at):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(at) if s.isDirectory())


def publish_folder(spark: SparkSession, written: str, final: str) -> bool:
    """Rename the folder ``written`` to ``final`` unless that exists; tells whether it did.

    Readers see either nothing or the whole folder, and of two writers only one succeeds.
    """
    jvm = spark._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(final)
    _, files = _file_system(spark, final)
    files.mkdirs(target.getParent())
    if files.exists(target):
        return False
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(source, target, options)
    except Exception:
        if files.exists(target):
            return False
        raise
    return True
