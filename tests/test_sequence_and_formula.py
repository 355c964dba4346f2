"""Skew-safe previous row and total-formula search, each against a brute-force version."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faregate.operators.formula import best_subset_per_group, least_squares_weights, subsets_in_order
from faregate.operators.sequence import previous_in_group


def test_previous_in_group_matches_window(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else f"u{rng.randint(0, 9)}", rng.randint(0, 50), i) for i in range(600)]
    df = spark.createDataFrame(rows, "url string, ts int, id int")
    got = {(r["id"], r["prev_id"]) for r in previous_in_group(df, "url", ["ts", "id"], ["id"], partitions=7).collect()}
    w = Window.partitionBy("url").orderBy("ts", "id")
    want = {(r["id"], r["p"]) for r in df.select("id", F.lag("id").over(w).alias("p")).collect()}
    assert got == want


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([1.0, 2.0, -0.5]) + rng.normal(scale=0.01, size=200)
    rows = [tuple(float(v) for v in r) + (float(t),) for r, t in zip(x, y)] + [(None, 1.0, 1.0, 1.0), (float("nan"), 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    weights, n = least_squares_weights(df, "y", ["a", "b", "c"])
    assert n == 200
    assert np.allclose(weights, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-9)
    twin = df.withColumn("d", F.col("a") * 2)
    with pytest.raises(ValueError):
        least_squares_weights(twin, "y", ["a", "b", "c", "d"])


def test_best_subset_matches_brute_force(spark):
    rng = random.Random(11)
    names = ["p", "q", "r"]
    rows = []
    for g in ("f1", "f2"):
        for _ in range(40):
            parts = [round(rng.uniform(0, 5), 2) for _ in names]
            if rng.random() < 0.1:
                parts[1] = None
            chosen = (0, 2) if g == "f1" else (0, 1, 2)
            total = sum(parts[i] for i in chosen if parts[i] is not None) + (1.0 if rng.random() < 0.2 else 0.0)
            rows.append((g, *parts, total))
    df = spark.createDataFrame(rows, "g string, p double, q double, r double, t double")
    got = {r["g"]: (r["components"], r["n_match"], r["n_rows"]) for r in
           best_subset_per_group(df, "g", "t", names, 0.005).collect()}
    for g in ("f1", "f2"):
        group = [r for r in rows if r[0] == g]
        best = None
        for rank, subset in enumerate(subsets_in_order(names)):
            n = sum(1 for r in group if all(r[1 + i] is not None for i in subset)
                    and abs(r[4] - sum(r[1 + i] for i in subset)) <= 0.005)
            key = (-n, rank)
            if best is None or key < best[0]:
                best = (key, [names[i] for i in subset], n)
        assert got[g] == (best[1], best[2], len(group))
    assert len(subsets_in_order(names)) == 7 and list(itertools.islice(subsets_in_order(names), 4)) == [(0,), (1,), (2,), (0, 1)]
