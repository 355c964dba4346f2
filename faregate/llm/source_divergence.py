"""How far the sources of each language differ in the words that they use.

Comparing every two groups over every term is a cube of work: group by group by term. It is cut into
cells of a block of groups, another block of groups and a block of terms. A cell gets the slices of its
groups for its terms, computes what these terms add to the divergence of each pair, and the parts of a
pair are added up along the term axis. All arithmetic is on whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faregate.llm.shared import stored, table

#: Shares of terms are counted in billionths.
SCALE = 1_000_000_000
#: Documents of a language that must have a term for it to count.
MIN_DOCUMENTS = 10
#: Terms reported for each group.
TOP_TERMS = 10
#: Groups on each side of a cell, and about how many terms it covers.
GROUPS_IN_BLOCK = 64
TERMS_IN_BLOCK = 8_192
#: Different terms that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000

#: A term is a run of letters: ASCII ones, in lower case, and all characters beyond ASCII.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences ``n`` of each term and documents ``docs`` with it, by ``lang`` and ``source``.

    The null term counts the documents themselves, so groups without any term appear too. Null
    texts, languages and sources count as empty ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (of_lang, of_source), (n, documents) in found.items():
                terms = [None if t is None else t.decode("utf-8", "replace") for t in documents]
                yield pa.RecordBatch.from_arrays([
                    pa.array([of_lang] * len(terms), pa.string()), pa.array([of_source] * len(terms), pa.string()), pa.array(terms, pa.string()),
                    pa.array([n[t] for t in documents], pa.int64()), pa.array(documents.values(), pa.int64())], ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for words, *group in zip(*(batch.column(i) for i in range(3)), strict=True):
                terms = Counter((words.as_py() or "").encode("utf-8", "replace").translate(_LETTERS).split())
                n, documents = found[group[0].as_py(), group[1].as_py()]
                size -= len(documents)
                n.update(terms)
                documents.update(dict.fromkeys([None, *terms], 1))
                size += len(documents)
                if size > COUNTED_AT_ONCE:
                    yield from counted()
                    size = 0
        yield from counted()

    given = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (text, lang, source)])
    return given.mapInArrow(count, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, never 0; decimals keep the products exact."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10,0)) * CAST({count} + 2 AS DECIMAL(20,0)) div nullif({total} + 2 * n_terms, 0)")


def _squares(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """What the terms of a cell add to the divergence of each pair of groups, one from each of its blocks."""
    cell = cell.sort_values("source", ignore_index=True)  # every cell then names a pair in the same order
    shares = np.repeat(cell["p_absent"].to_numpy(np.int64)[:, None], int(cell["block_terms"].iloc[0]), axis=1)
    for row, at, p in zip(shares, cell["at"], cell["p"], strict=True):
        if at is not None:
            row[at] = p
    first, second = (np.flatnonzero(cell["own"] == cell[side].iloc[0]) for side in ("first", "second"))
    sources, same = cell["source"].to_numpy(), cell["first"].iloc[0] == cell["second"].iloc[0]
    found = []
    for k, a in enumerate(first):
        others = second[k + 1:] if same else second
        found.append(pd.DataFrame({"source": sources[a], "item": sources[others], "value": _squares(shares[a], shares[others]).sum(1)}))
    return pd.concat(found, ignore_index=True).assign(lang=cell["lang"].iloc[0])


def source_divergence(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source", min_documents: int = MIN_DOCUMENTS,
                      top_terms: int = TOP_TERMS, groups_in_block: int = GROUPS_IN_BLOCK, terms_in_block: int = TERMS_IN_BLOCK) -> DataFrame:
    """Ranked divergences ``lang, source, part, item, value, rank`` of the sources of each language.

    Only terms in at least ``min_documents`` documents of the language count. With ``p`` and ``q`` as smoothed shares
    of a term in billionths, the term adds ``(p - q)^2 / (p + q)``, rounded down. Part ``pair`` sums this over all
    terms for each other source (``item``) of the language. Part ``term`` lists the ``top_terms`` terms that a source uses more
    than its language does. Null languages and sources are the same as empty ones. A language without counted terms has
    only pairs of value 0; a lone source has no pairs, and an empty table no rows.
    """
    counts = stored(count_terms(docs, text, lang, source), "term-counts")
    common = stored(counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang")).where(
        F.col("docs") >= min_documents), "common-terms")
    term_block = F.pmod(F.xxhash64("term"), F.lit(common.count() // terms_in_block + 1))
    place = F.row_number().over(Window.partitionBy("lang", "term_block").orderBy("term")) - 1
    kept = common.withColumn("term_block", term_block).select("lang", "term", "n_lang", "term_block", place.alias("at"))
    of_lang = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("total_lang"))

    used = counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    n_groups = counts.where("term IS NULL").groupBy("lang").agg(F.count("*").alias("n_groups"))
    groups = stored(
        counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left").join(n_groups, "lang")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"), "total_lang",
                F.pmod(F.xxhash64("source"), F.ceil(F.col("n_groups") / groups_in_block)).alias("own"),
                F.ceil(F.col("n_groups") / groups_in_block).alias("n_blocks")), "divergence-groups")
    shares = used.join(groups, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("n_lang", "total_lang")})

    # A slice is a group's shares of the terms of one block. Terms that it lacks share one value, and are not listed.
    listed = shares.groupBy("lang", "source", "term_block").agg(F.collect_list(F.struct("at", "p")).alias("listed"))
    blocks = kept.groupBy("lang", "term_block").agg(F.count("*").alias("block_terms"))
    slices = (
        groups.join(blocks, "lang", "left").join(listed, ["lang", "source", "term_block"], "left")
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        .select("lang", "source", "own", F.least("own", "partner").alias("first"), F.greatest("own", "partner").alias("second"), "term_block",
                F.coalesce("block_terms", F.lit(0)).alias("block_terms"), F.coalesce(_share("0", "total"), F.lit(1)).alias("p_absent"),
                F.col("listed.at").alias("at"), F.col("listed.p").alias("p"))
    )
    partial = slices.groupBy("lang", "first", "second", "term_block").applyInPandas(_compare, "lang string, source string, item string, value long")
    once = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = once.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("as_is")).select(
        "lang", F.when(F.col("as_is"), F.col("source")).otherwise(F.col("item")).alias("source"),
        F.when(F.col("as_is"), F.col("item")).otherwise(F.col("source")).alias("item"), "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    marked = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    top = marked.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return both.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns).unionByName(
        top.withColumn("part", F.lit("term")).select(columns))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of the table ``documents``, language by language."""
    return source_divergence(table(spark, tables_dir, "documents"))
