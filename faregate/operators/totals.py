"""Row totals: recompute a total from its parts, compare it with the stored one, replace it."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.functions.numbers import cents
from faregate.operators.schema import col
from faregate.presets import COMPUTED_TOTAL, STORED_TOTAL, TOTAL_TOLERANCE

log = logging.getLogger(__name__)


def _add(left: tuple[Column, T.DataType], right: tuple[Column, T.DataType]) -> tuple[Column, T.DataType]:
    (lc, lt), (rc, rt) = left, right
    if isinstance(lt, T.IntegralType) and isinstance(rt, T.IntegralType):
        return F.try_add(lc, rc), T.LongType()
    return operator.add(lc, rc), rt if isinstance(lt, T.IntegralType) else lt


def row_sum(df: DataFrame, columns: Sequence[str], output: str = COMPUTED_TOTAL) -> DataFrame:
    """Append (or overwrite) ``output`` = the listed columns added left to right.

    One NULL term makes the sum NULL.  The sum keeps the terms' type (FLOAT terms give
    a FLOAT sum; integer sums give NULL on overflow).  Names absent from the table are
    skipped with a warning (case-sensitive); a repeated name is added twice.  No present
    column raises ``ValueError``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    absent = [c for c in columns if c not in types]
    if not present:
        raise ValueError(f"none of the columns to sum exist: {list(columns)}")
    if absent:
        log.warning("skipping absent columns in the sum: %s", absent)
    total, _ = reduce(_add, [(col(c), types[c]) for c in present])
    if output in df.columns:
        return df.select(*[total.alias(c) if c == output else col(c) for c in df.columns])
    return df.select(*[col(c) for c in df.columns], total.alias(output))


def reconcile_totals(
    df: DataFrame,
    stored: str = STORED_TOTAL,
    computed: str = COMPUTED_TOTAL,
    tolerance: float = TOTAL_TOLERANCE,
) -> DataFrame:
    """Label every row ``match``, ``mismatch`` or ``unknown`` by comparing two totals.

    ``difference = stored - computed`` in double; ``unknown`` when either is NULL,
    ``match`` when ``|difference| <= tolerance``.  Totals are never compared for exact
    equality, since the parts are floating values.
    """
    difference = col(stored).cast("double") - col(computed).cast("double")
    status = (
        F.when(difference.isNull(), F.lit("unknown"))
        .when(F.abs(difference) <= F.lit(tolerance), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return df.select("*", difference.alias("difference"), status.alias("status"))


def replace_column(df: DataFrame, target: str, source: str) -> DataFrame:
    """Drop ``target`` and give its name to ``source``, which keeps its own position and type.

    Names are case-sensitive; an absent name raises ``ValueError``.  Replacing a column
    with itself changes nothing.
    """
    if not isinstance(df, DataFrame):
        raise ValueError("input must be a Spark DataFrame")
    for name in (target, source):
        if name not in df.columns:
            raise ValueError(f"column {name!r} does not exist")
    if target == source:
        return df
    return df.select(*[col(c).alias(target) if c == source else col(c) for c in df.columns if c != target])


def mismatch_summary(reconciled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and status: trip count and the disagreement in whole cents.

    ``abs_diff_cents`` sums ``round(|difference| * 100)`` (halves away from zero) as
    exact integers, so it does not depend on row order; it is NULL for ``unknown``.
    Partial aggregation keeps even a dominant group cheap to shuffle.
    """
    return reconciled.groupBy(*[col(b) for b in by], "status").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(cents(F.abs(F.col("difference")))).cast("bigint").alias("abs_diff_cents"),
    )
