"""Looking at a few rows of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faregate.operators.schema import col


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` they are repeatable (ascending, NULLs first).

    With an order this is a top-k (each partition keeps its best ``n`` rows before one
    small merge), not a full sort.
    """
    if order_by:
        df = df.orderBy(*[col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
