"""Finding out how a stored total is made up from its parts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.operators.schema import col


def least_squares_weights(
    df: DataFrame, target: str, features: Sequence[str], tolerance: float = 1e-10
) -> tuple[list[float], int]:
    """Weights ``w`` minimising ``sum((target - features . w)^2)``, with no constant term.

    One aggregate computes the normal equations (``X'X`` and ``X'y``, a few dozen sums in
    double) over all rows, so the data is scanned once and only a k x k matrix reaches
    the driver.  Rows with a NULL or NaN in any column are left out.  Raises
    ``ValueError`` when the weights are not unique (``X'X`` is singular).
    """
    import numpy as np

    cols = list(features) + [target]
    usable = None
    for c in cols:
        ok = col(c).isNotNull() & ~F.isnan(col(c))
        usable = ok if usable is None else usable & ok
    x = [col(c).cast("double") for c in features]
    y = col(target).cast("double")
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(x[i] * y).alias(f"xy_{i}"))
    row = df.filter(usable).agg(*aggs).first()
    n = int(row["n"])
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    if n == 0 or np.linalg.matrix_rank(xtx, tol=tolerance * max(1.0, np.abs(xtx).max())) < k:
        raise ValueError("the weights are not unique: the columns are linearly dependent on the training rows")
    return [float(w) for w in np.linalg.solve(xtx, xty)], n


def subsets_in_order(names: Sequence[str]) -> list[tuple[int, ...]]:
    """All non-empty subsets as ascending position tuples: fewer columns first, then lexicographic."""
    out: list[tuple[int, ...]] = []
    for size in range(1, len(names) + 1):
        out.extend(combinations(range(len(names)), size))
    return out


def _subset_match_counts(group: str, subsets: list[tuple[int, ...]], k: int, tolerance: float):
    """Per Arrow batch: per group, the row count and, per subset, the rows whose target equals its sum."""

    def count(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            if batch.empty:
                continue
            codes, keys = pd.factorize(batch[group], use_na_sentinel=False)
            n_groups = len(keys)
            y = batch["__y"].to_numpy(dtype="float64", na_value=np.nan)
            terms = [batch[f"__t{i}"].to_numpy(dtype="float64", na_value=np.nan) for i in range(k)]
            out = {group: keys, "n_rows": np.bincount(codes, minlength=n_groups).astype(np.int64)}
            sums: dict[tuple[int, ...], np.ndarray] = {}
            for j, subset in enumerate(subsets):
                total = terms[subset[0]] if len(subset) == 1 else sums[subset[:-1]] + terms[subset[-1]]
                sums[subset] = total
                with np.errstate(invalid="ignore"):
                    hit = np.abs(y - total) <= tolerance
                out[f"m{j}"] = np.bincount(codes, weights=hit, minlength=n_groups).astype(np.int64)
            yield pd.DataFrame(out)

    return count


def best_subset_per_group(
    df: DataFrame,
    group: str,
    target: str,
    candidates: Sequence[str],
    tolerance: float,
) -> DataFrame:
    """Per group, the subset of ``candidates`` whose sum equals ``target`` for the most rows.

    A row matches a subset when all its terms are non-NULL and ``|target - sum| <= tolerance``
    (sum in double, added in candidate order).  Counting every subset of eight columns
    means 255 sums per row, which vectorises well: each Arrow batch is reduced in
    NumPy to one partial count row per group (each sum built from the previous subset's
    sum, so additions keep the candidate order), and Spark adds the partial rows per
    group.  Only the partial rows are shuffled.  Ties go to fewer columns, then to the
    lexicographically first position list.  Columns: ``group, components, n_match, n_rows``.
    """
    subsets = subsets_in_order(candidates)
    k = len(candidates)
    group_type = df.schema[group].dataType.simpleString()
    inputs = df.select(
        col(group).alias(group),
        col(target).cast("double").alias("__y"),
        *[col(c).cast("double").alias(f"__t{i}") for i, c in enumerate(candidates)],
    )
    schema = f"`{group}` {group_type}, n_rows bigint, " + ", ".join(f"m{j} bigint" for j in range(len(subsets)))
    partial = inputs.mapInPandas(_subset_match_counts(group, subsets, k, tolerance), schema)
    counts = partial.groupBy(col(group)).agg(
        F.sum("n_rows").alias("n_rows"), *[F.sum(f"m{j}").alias(f"m{j}") for j in range(len(subsets))]
    )
    entries = ", ".join(
        f"{idx}, array({', '.join(repr(candidates[p]) for p in subset)}), m{idx}" for idx, subset in enumerate(subsets)
    )
    long = counts.select(
        col(group), "n_rows", F.expr(f"stack({len(subsets)}, {entries}) as (rank, components, n_match)")
    )
    best = long.groupBy(col(group)).agg(
        F.min(F.struct((-F.col("n_match")).alias("neg"), F.col("rank"), F.col("components"), F.col("n_match"),
                       F.col("n_rows"))).alias("b")
    )
    return best.select(
        col(group),
        F.col("b.components").alias("components"),
        F.col("b.n_match").cast("bigint").alias("n_match"),
        F.col("b.n_rows").cast("bigint").alias("n_rows"),
    )
