"""The previous row of a group in a given order, without putting a whole group in one task.

A plain ``lag`` over ``Window.partitionBy(group)`` sorts every group inside a single
task, so one dominant key (an index page fetched far more often than any other) would
make one task as large as a third of the data.  Here rows are range-partitioned on
``(group, order...)`` instead, which splits a large group over several partitions:

1. each row gets its partition number; the frame is checkpointed so the numbering is
   fixed even if a task is retried;
2. ``lag`` runs within ``(partition, group)``, which is bounded by the partition size;
3. the first row of a group in a partition takes, as its predecessor, the last row of
   that group in the nearest earlier partition holding it.  That lookup works on one
   row per (partition, group), at most the number of partitions per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.workspace import checkpointed


def previous_in_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Append ``prev_<c>`` for each ``c`` in ``carry``: the values of the previous row of the group.

    Rows are ordered by ``order`` within ``group`` (the order must be unique within a
    group).  The first row of each group gets NULLs.  Needs a checkpoint directory.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    keyed = df.repartitionByRange(n, group, *order).withColumn("__part", F.spark_partition_id())
    keyed = checkpointed(keyed)
    ordering = [F.col(c) for c in order]
    within = Window.partitionBy("__part", group).orderBy(*ordering)
    staged = keyed.select(
        "*",
        F.row_number().over(within).alias("__rank"),
        *[F.lag(c).over(within).alias(f"__lag_{c}") for c in carry],
    )
    last_key = F.struct(*ordering, *[F.col(c).alias(f"__v_{c}") for c in carry])
    tails = staged.groupBy("__part", group).agg(F.max(last_key).alias("__tail"))
    across = Window.partitionBy(group).orderBy("__part")
    tails = tails.select("__part", group, F.lag("__tail").over(across).alias("__before"))
    heads = staged.filter(F.col("__rank") == 1).join(tails, ["__part", group], "left")
    heads = heads.select(
        *df.columns,
        *[F.col(f"__before.__v_{c}").alias(f"prev_{c}") for c in carry],
    )
    rest = staged.filter(F.col("__rank") > 1).select(
        *df.columns, *[F.col(f"__lag_{c}").alias(f"prev_{c}") for c in carry]
    )
    return heads.unionByName(rest)
