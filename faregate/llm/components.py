"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node it reaches: ``(node, component)``.

    Alternates two steps until nothing moves: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The graph ends as stars around the smallest nodes.
    Neighbours are only aggregated and joined, never gathered, so a node may have any number of
    them. Links with a null end or from a node to itself say nothing and are left out.
    """
    edges = links.select("a", "b").where("a != b").distinct()
    before = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the smallest of them and it."""
    if larger:
        around = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = around.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` items linked by the pairs ``a``, ``b``."""
    low = np.arange(n)
    while True:
        new = low.copy()
        reach = np.minimum(low[a], low[b])
        for end in (a, b, low[a], low[b]):
            np.minimum.at(new, end, reach)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, low):
            return low
        low = new
