"""Near-duplicate texts by SimHash: fingerprints that differ in few bits are linked.

Links are searched by a generalised pigeonhole: the 64 bits are split into parts, and part ``i``
gets its own allowance ``t_i`` of differing bits, where the allowances add up to the maximum
distance minus the number of parts plus one. Two fingerprints within the maximum distance must then
agree up to ``t_i`` bits in at least one part. Fewer, wider parts make shorter candidate lists but more
look-ups, so the number of parts and the allowances follow from the counts of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import ceil, comb, inf

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.components import connected_components, smallest_reachable
from faregate.llm.shared import stored, table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

#: Relative cost of one signature row (shuffled and sorted) and of one compared pair.
ROW_COST, PAIR_COST = 1000.0, 2.0
#: Values of one part that a fingerprint is looked up under, at most.
MOST_LOOKUPS = 3_000
#: Signatures compared in one task, and the largest list compared pair by pair.
CELL_ROWS = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a shingle
    is one shingle. A bit is set if more than half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED) for i in range(start, min(n, start + (1 << 16)))),
            np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, *keep: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``keep`` of every document with its ``fingerprint`` as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(*(F.col(f"`{c}`") for c in keep), of(F.col(f"`{text}`")).alias("fingerprint"))


# --- the plan: which bits form a part, and how many of them may differ --------------------------

def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and the 64 x 64 matrix of how often two bits are set together."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(4096), "n": total.ravel()})

    cells = prints.mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(4096)
    for row in cells:
        together[row["cell"]] = row["n"]
    return prints.count(), together.reshape(64, 64)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts of bits that tend to be set together."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = set(range(64)), []
    for k in range(parts, 0, -1):
        width = ceil(len(left) / k)
        group = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < width:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allot(n: int, share: np.ndarray, groups: list[list[int]], max_distance: int) -> tuple[float, list[int]]:
    """Cheapest allowance for each part, and what the search then costs, by dynamic programming.

    The estimated candidates of a part are all pairs times the chance that two fingerprints with
    these bit frequencies differ in no more bits of it than allowed. An allowance of -1 skips a part.
    """
    options = []
    for group in groups:
        apart = np.array([1.0])
        for b in group:
            p = 2 * share[b] * (1 - share[b])
            apart = np.convolve(apart, [1 - p, p])
        chance = np.cumsum(apart)
        costs = {-1: 0.0}
        for t in range(min(max_distance, len(group)) + 1):
            looked_up = sum(comb(len(group), k) for k in range(t + 1))
            if looked_up > MOST_LOOKUPS:
                break
            costs[t] = ROW_COST * n * looked_up + PAIR_COST * n * n / 2 * chance[t]
        options.append(costs)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in options:
        reached: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in costs.items():
                if total + t not in reached or cost + more < reached[total + t][0]:
                    reached[total + t] = (cost + more, [*chosen, t])
        best = reached
    return best.get(max_distance - len(groups) + 1, (inf, [-1] * len(groups)))


def plan_parts(n: int, together: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """The cheapest split of the bits: ``(bits, allowance)`` of every part that is searched."""
    n = max(n, 1)
    share = np.diag(together) / n
    plans = []
    for parts in range(1, max_distance + 2):
        groups = group_bits(n, together, parts)
        cost, allowances = allot(n, share, groups, max_distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, allowances, strict=True) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


# --- probing and verification -------------------------------------------------------------------

def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _flips(bits: Iterable[int], least: int, most: int) -> list[int]:
    """All masks of at least ``least`` and at most ``most`` of the bits."""
    return [_signed(sum(1 << b for b in c)) for k in range(least, most + 1) for c in combinations(bits, k)]


def _signatures(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """Every fingerprint under its own value of each part, and as a visitor under the allowed others."""
    def listed(part: int, value: Column, flips: list[int], visits: bool) -> Column:
        return F.transform(F.array(*map(F.lit, flips)), lambda f: F.struct(
            F.lit(part).alias("part"), value.bitwiseXOR(f.cast("long")).alias("value"), F.lit(visits).alias("visits")))

    rows = []
    for i, (bits, allowance) in enumerate(parts):
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        rows.append(listed(i, value, [0], visits=False))
        if flips := _flips(bits, 1, allowance):
            rows.append(listed(i, value, flips, visits=True))
    return prints.select("fingerprint", F.explode(F.concat(*rows)).alias("s")).select("fingerprint", "s.*")


def _links_in_cell(cell: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Compare the fingerprints of each list and link every one to the smallest it reaches there."""
    cell = cell.sort_values(["part", "value", "visits", "fingerprint"], ignore_index=True)
    prints = cell["fingerprint"].to_numpy(np.int64).view(np.uint64)
    same = (cell["part"].diff().ne(0) | cell["value"].diff().ne(0)).to_numpy()
    starts = np.flatnonzero(same)
    sizes = np.diff(np.append(starts, len(cell)))
    owners = np.add.reduceat((~cell["visits"]).to_numpy(np.int64), starts)
    end = np.repeat(starts + owners, sizes)  # a row is compared with the owners after it, a visitor with all
    begin = np.where(cell["visits"], np.repeat(starts, sizes), np.arange(len(cell)) + 1)
    low = np.arange(len(cell))
    todo = np.flatnonzero(end > begin)
    while len(todo):  # some millions of pairs at a time
        reach = np.cumsum(end[todo] - begin[todo])
        now = todo[:max(1, np.searchsorted(reach, 4_000_000))]
        lengths = end[now] - begin[now]
        a = np.repeat(now, lengths)
        b = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(begin[now], lengths)
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
        a, b = a[near], b[near]
        linked = np.flatnonzero(low != np.arange(len(cell)))
        low = smallest_reachable(len(cell), np.concatenate([a, linked]), np.concatenate([b, low[linked]]))
        todo = todo[len(now):]
    moved = prints != prints[low]
    out = pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[low[moved]].view(np.int64)})
    return out.drop_duplicates()


def _links_by_midpoint(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints of very long lists, in work that grows only with their number.

    Two fingerprints within the distance have a point halfway. Each is listed under all points
    around it, and linked to the smallest one listed there from half the distance.
    """
    def points(flips: list[int], near: bool) -> Column:
        return F.transform(F.array(*map(F.lit, flips)), lambda f: F.struct(
            F.col("fingerprint").bitwiseXOR(f.cast("long")).alias("point"), F.lit(near).alias("near")))

    half, rest = max_distance // 2, max_distance - max_distance // 2
    every = [points(_flips(range(64), 0, half), near=True)]
    if rest > half:
        every.append(points(_flips(range(64), rest, rest), near=False))
    around = prints.select("fingerprint", F.explode(F.concat(*every)).alias("s")).select("fingerprint", "s.*")
    centres = around.where("near").groupBy("point").agg(F.min("fingerprint").alias("low"))
    return around.join(centres, "point").where("fingerprint != low").select(
        F.col("fingerprint").alias("a"), F.col("low").alias("b")).distinct()


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, longest_list: int = CELL_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``prints.fingerprint`` within ``max_distance`` bits.

    Not every close pair is a row: those of one list come as a chain to its smallest member, so
    the rows grow with the fingerprints and the components are the same.
    """
    n, together = bit_statistics(prints)
    signatures = _signatures(prints, plan_parts(n, together, max_distance))
    lists = signatures.groupBy("part", "value").agg(F.count("*").alias("n"))
    long_lists = stored(lists.where(F.col("n") > longest_list), "simhash-long-lists")
    links = []
    if not long_lists.isEmpty():
        crowded = signatures.join(long_lists, ["part", "value"], "left_semi").select("fingerprint").distinct()
        links.append(_links_by_midpoint(crowded, max_distance))
        signatures = signatures.join(long_lists, ["part", "value"], "left_anti")
    cells = max(1, ceil(signatures.count() / CELL_ROWS))
    links.append(
        signatures.groupBy(F.pmod(F.xxhash64("part", "value"), F.lit(cells)).alias("cell"))
        .applyInPandas(lambda cell: _links_in_cell(cell, max_distance), "a long, b long"))
    return links[0] if len(links) == 1 else links[0].unionByName(links[1])


def near_duplicates(docs: DataFrame, *keep: str, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``keep``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` that links reach. Texts that are null, empty or blank
    share the fingerprint 0. A document without an id takes part, but never names a group: the component
    is null if no member has an id. Repeated rows stay repeated; an empty table gives no rows.
    """
    columns = list(dict.fromkeys([doc_id, *keep]))
    return _grouped(docs, columns, doc_id, text, shingle_words, max_distance).drop("__group")


def _grouped(docs: DataFrame, columns: list[str], doc_id: str, text: str, shingle_words: int, max_distance: int) -> DataFrame:
    """``near_duplicates`` with the group itself as ``__group``: groups may share their smallest id, or have none."""
    by_doc = stored(fingerprints(docs, *columns, text=text, shingle_words=shingle_words), "simhash")
    prints = stored(by_doc.groupBy("fingerprint").agg(F.min(f"`{doc_id}`").alias("smallest")), "simhash-distinct")
    groups = connected_components(link_fingerprints(prints.select("fingerprint"), max_distance))
    of_print = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    lowest = of_print.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = of_print.join(lowest, "component").select("fingerprint", "component_id", F.col("component").alias("__group"))
    return by_doc.join(named, "fingerprint").select(*(F.col(f"`{c}`") for c in columns), "fingerprint", "component_id", "__group")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest ``doc_id`` of each group stays.

    Of different texts with that id the one with the smallest hash stays. Rows that repeat both id and text count as
    one. A row without an id stays only in a group where no document has one.
    """
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{doc_id}`").alias("id"),
                        F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{text}`")).alias("key"))
    groups = _grouped(keyed, ["id", "key"], "id", "text", SHINGLE_WORDS, MAX_DISTANCE)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key"))
    chosen = groups.groupBy("__group").agg(first.alias("first")).select(F.col("first.id").alias("first_id"), F.col("first.key").alias("first_key")).distinct()
    rows = keyed.drop("text").join(chosen, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key")), "left_semi")
    return rows.dropDuplicates(["id", "key"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
