"""Near-duplicate vectors, found through the reference points that they lie next to.

A vector is described by its nearest pivots in order. Two vectors that share enough pivots are candidates,
and their exact cosine decides. The inverted lists are kept by sets of that many pivots: each holds only
vectors that share them all, so lists stay far shorter than those of single pivots.
"""

from __future__ import annotations

from itertools import combinations
from math import acos, ceil, comb, cos, isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.components import connected_components, smallest_reachable
from faregate.llm.shared import stored, table

MIN_COSINE = 0.95
#: Pivots that describe a vector, and how many of them two candidates share.
NEAREST_PIVOTS = 5
SHARED_PIVOTS = 2
#: The most pivots, the rows that they are picked from, and the cosine that two pivots stay under.
MOST_PIVOTS = 2_048
SAMPLE_ROWS = 8_192
PIVOT_COSINE = 0.7
#: Longer lists are compared in blocks of about so many vectors, each pair of blocks in its own task.
BLOCK_ROWS = 4_096


def unit_vectors(vectors: pd.Series, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors scaled to length 1, in double precision, and where they stand in the input.

    Vectors that are null, zero, of another size or hold null or non-finite components are not usable.
    """
    arrays = [None if v is None else np.asarray(v, np.float64) for v in vectors]
    size = size or next((len(a) for a in arrays if a is not None and len(a)), 1)
    good = np.array([a is not None and len(a) == size and bool(np.isfinite(a).all()) and bool(a.any()) for a in arrays], bool)
    usable = np.stack([a for a, g in zip(arrays, good, strict=True) if g]) if good.any() else np.empty((0, size))
    usable = usable / np.abs(usable).max(1, initial=1e-300)[:, None]
    return usable / np.linalg.norm(usable, axis=1)[:, None], np.flatnonzero(good)


def pick_pivots(sample: pd.Series, most: int) -> np.ndarray:
    """Up to ``most`` vectors of the sample that lie apart, so that a dense cluster gets one and not many."""
    units, _ = unit_vectors(sample)
    pivots: list[np.ndarray] = []
    for v in units:
        if len(pivots) == most:
            break
        if not pivots or (np.stack(pivots) @ v).max() < PIVOT_COSINE:
            pivots.append(v)
    return np.stack(pivots) if pivots else np.empty((0, units.shape[1]))


def _bits(pivots: pd.Series, n: int) -> np.ndarray:
    named = np.zeros((len(pivots), ceil(n / 64) * 64), bool)
    named[np.arange(len(pivots))[:, None], np.stack(pivots)] = True
    return np.packbits(named, axis=1, bitorder="little").view(np.uint64)


def _compare(rows: pd.DataFrame, n_pivots: int, min_cosine: float, shared: int) -> pd.DataFrame:
    """Links within many short lists, or between two blocks of a long one (or within one block).

    Returns each linked row of a list with its number of links here and the smallest row that it reaches.
    """
    rows = rows.sort_values(["list", "block", "row"], ignore_index=True)
    units, _ = unit_vectors(rows["vector"])
    bits, core = _bits(rows["pivots"], n_pivots), rows["core"].to_numpy()
    lists, block, ids = (rows[c].to_numpy() for c in ("list", "block", "row"))
    between = rows["first"].iloc[0] != rows["second"].iloc[0]
    starts = np.flatnonzero(np.diff(lists, prepend=-1))
    found = []
    for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
        if end - start > 1:
            middle = start + int(np.searchsorted(block[start:end], block[start], "right")) if between else start
            named = [int(lists[start]) // n_pivots**i % n_pivots for i in range(shared)]
            counts, low = _links(units[start:end], bits[start:end], core[start:end], named, middle - start, min_cosine)
            linked = np.flatnonzero(counts)
            found.append((ids[start + linked], counts[linked], ids[start + low[linked]]))
    parts = zip(*found, strict=True) if found else ([ids[:0]],) * 3
    return pd.DataFrame(dict(zip(("row", "links", "reaches"), map(np.concatenate, parts), strict=True)))


def _links(units: np.ndarray, bits: np.ndarray, core: np.ndarray, named: list[int], middle: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each vector, and the lowest place it reaches: before with after ``middle``, or all if that is 0.

    A link belongs to the list ``named`` by the lowest pivots that its vectors share, so only one list counts it.
    Members of one core are linked already.
    """
    a, b = np.arange(middle or len(units)), np.arange(middle, len(units))
    counts, low = np.zeros(len(units), np.int64), np.arange(len(units))
    for part in np.array_split(a, ceil(len(a) / 256)):
        x, y = np.nonzero(units[part] @ units[b].T >= min_cosine)
        x, y = part[x], b[y]
        new = ((core[x] != core[y]) | (core[x] < 0)) & (x < y)
        x, y = x[new], y[new]
        for word in range(max(named) // 64 + 1 if len(x) else 0):
            lower = sum(1 << p for p in range(64) if word * 64 + p < max(named) and word * 64 + p not in named)
            new = bits[x, word] & bits[y, word] & np.uint64(lower) == 0
            x, y = x[new], y[new]
        if len(x):
            counts += np.bincount(x, minlength=len(units)) + np.bincount(y, minlength=len(units))
            moved = np.flatnonzero(low != np.arange(len(low)))
            low = smallest_reachable(len(units), np.concatenate([x, moved]), np.concatenate([y, low[moved]]))
    return counts, low


def group_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE,
                  nearest: int = NEAREST_PIVOTS, shared: int = SHARED_PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine`` that the index finds;
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the one vector that has it. Unusable
    vectors (see ``unit_vectors``) have no links and are their own component. Each row is a vector, also when it repeats an id.

    Two vectors are compared if ``shared`` of their ``nearest`` pivots are the same. Pivots come from a bounded sample, about as
    many as the root of the number of vectors, up to ``MOST_PIVOTS``. Vectors within half the allowed angle of one
    pivot are all linked to each other: they are counted, not compared, so a dense cluster costs no more than its size.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{vector}`").alias("vector"),
                                 F.monotonically_increasing_id().alias("row")), "vectors")
    sample = rows.where("vector is not null").orderBy(F.xxhash64("id"), "row").limit(SAMPLE_ROWS).select("vector").collect()
    n_rows = rows.count()
    pivots = pick_pivots(pd.Series([r["vector"] for r in sample], dtype=object), min(MOST_PIVOTS, max(16, isqrt(n_rows))))
    n_pivots = max(1, len(pivots))
    nearest, shared = min(nearest, n_pivots), min(shared, n_pivots)
    half_angle = cos(acos(min_cosine) / 2) + 1e-9
    points = spark.sparkContext.broadcast(pivots)

    @F.pandas_udf("pivots array<int>, core int")
    def describe(column: pd.Series) -> pd.DataFrame:
        units, at = unit_vectors(column, points.value.shape[1])
        out = pd.DataFrame({"pivots": [None] * len(column), "core": -1})
        if len(at) and len(points.value):
            cosines = units @ points.value.T
            order = np.argsort(-cosines, axis=1, kind="stable")[:, :nearest]
            out["pivots"] = pd.Series(list(order.astype(np.int32)), index=at).reindex(range(len(column))).replace({np.nan: None})
            out.loc[at, "core"] = np.where(cosines.max(1) >= half_angle, order[:, 0], -1)
        return out

    described = stored(rows.select("id", "row", "vector", describe("vector").alias("d")).select("id", "row", "vector", "d.*"), "vectors-described")
    # A list is named by a number made of its pivots, lowest first.
    lists = F.array(*(sum((F.col("sorted")[p].cast("long") * n_pivots**i for i, p in enumerate(chosen)), F.lit(0))
                      for chosen in combinations(range(nearest), shared)))
    listed = described.where("pivots is not null").withColumn("sorted", F.array_sort("pivots")).select(
        "row", "vector", "pivots", "core", F.explode(lists).alias("list"))

    # Most lists are short, and a task takes many of them. Long ones are cut into blocks; the largest cluster in such a list is
    # its core: its members are linked already and meet only the others.
    sizes = listed.groupBy("list", "core").agg(F.count("*").alias("n")).groupBy("list").agg(
        F.sum("n").alias("n"), F.max(F.when(F.col("core") >= 0, F.struct("n", "core"))).alias("largest"))
    n_core = F.coalesce("largest.n", F.lit(0))
    long_lists = sizes.where(F.col("n") > block_rows).select(
        "list", F.col("largest.core").alias("own"), F.ceil((F.col("n") - n_core) / block_rows).alias("others"), F.ceil(n_core / block_rows).alias("cores"))
    bundles = ceil(comb(nearest, shared) * n_rows / block_rows) or 1

    # Blocks 0, 1, ... hold the other vectors of a list, the blocks after them its core. Core blocks meet only other blocks.
    others, cores, in_core = F.coalesce("others", F.lit(1)), F.coalesce("cores", F.lit(0)), F.coalesce(F.col("core") == F.col("own"), F.lit(False))
    block = F.when(in_core, others + F.pmod(F.xxhash64("row"), F.greatest(cores, F.lit(1)))).otherwise(F.pmod(F.xxhash64("row"), F.greatest(others, F.lit(1))))
    partners = F.when(others == 0, F.array().cast("array<bigint>")).when(
        in_core, F.sequence(F.lit(0).cast("bigint"), others - 1)).otherwise(F.sequence(F.lit(0).cast("bigint"), others + cores - 1))
    tasks = (
        listed.join(F.broadcast(long_lists), "list", "left").withColumn("block", block).withColumn("partner", F.explode(partners))
        .select(F.when(F.col("others").isNull(), -1 - F.pmod(F.xxhash64("list"), F.lit(bundles))).otherwise(F.col("list")).alias("task"), "list",
                F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"), "block", "row", "vector", "pivots", "core")
    )
    found = stored(tasks.groupBy("task", "first", "second").applyInPandas(
        lambda t: _compare(t, n_pivots, min_cosine, shared), "row long, links long, reaches long"), "vectors-links")

    clusters = described.where("core >= 0").groupBy("core").agg(F.count("*").alias("size"), F.min("row").alias("lowest"))
    in_cluster = described.where("core >= 0").select("row", "core").join(F.broadcast(clusters), "core").select(
        "row", (F.col("size") - 1).alias("links"), F.col("lowest").alias("reaches"))
    links = found.unionByName(in_cluster)
    counted = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("reaches").alias("b")))
    whole = (
        described.select("id", "row").join(counted, "row", "left").join(groups, F.col("row") == F.col("node"), "left")
        .select("id", "row", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component"))
    )
    named = whole.groupBy("component").agg(F.min("id").alias("component_id"))
    return whole.join(named, "component").select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def grouped_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector of the table ``embeddings``."""
    return group_vectors(table(spark, tables_dir, "embeddings"))
