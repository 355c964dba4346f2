"""Where jobs write the tables they produce.

Jobs that must persist results (cleaned tables, manifests, stream progress) write
below the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor sees the same files and a lost executor loses nothing.  The setting is read
from the session; the library never sets it.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *parts: str, scope: str | None = None) -> str:
    """Stable folder for one job's tables in this application, below the shared root.

    ``scope`` (e.g. the input folder) separates runs of one job over different inputs,
    so their tables and stream checkpoints never mix.
    """
    app = re.sub(r"[^A-Za-z0-9_.-]", "_", spark.sparkContext.applicationId)
    names = [shared_root(spark), "faregate", app, job]
    if scope is not None:
        names.append(hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12])
    return "/".join([*names, *parts])


def run_dir(spark: SparkSession, job: str, *parts: str, scope: str | None = None) -> str:
    """A new folder for one call of a job, below :func:`job_dir`.

    Each call writes its tables into a folder no earlier call used, so no call ever
    replaces or deletes what another call wrote.
    """
    return job_dir(spark, job, f"run-{uuid.uuid4().hex[:16]}", *parts, scope=scope)


def landing_root(spark: SparkSession) -> str:
    """The landing area of jobs whose caller names none: one folder that all runs and applications share."""
    return f"{shared_root(spark)}/faregate/landing"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def checkpointed(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    An eager checkpoint counts the rows and then writes them; persisting first lets the
    write read what the count computed instead of computing it again.
    """
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
