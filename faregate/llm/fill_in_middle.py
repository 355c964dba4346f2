"""Rearrange texts for fill-in-the-middle training: a model learns to write what is between two parts.

A text is cut at two line ends chosen by a hash of its id. The lines form an indexable skip list: every
link carries how many lines and how many code points it passes, so a descent through the express lanes
reaches the place of a line without adding up the lines before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.shared import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the lane above passes.
FAN = 16


class LineIndex:
    """Skip list over the lines of a text; a line ends with its ``\\n``, the last one may lack it.

    ``lanes[0]`` has a link for each line, ``lanes[k]`` one for every ``FAN ** k`` lines. A link is
    stored as two widths: lines passed and code points passed.
    """

    def __init__(self, text: str) -> None:
        lines = text.split("\n")
        points = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
        points[-1] -= 1
        if not lines[-1]:
            points = points[:-1]
        self.n_lines = len(points)
        self.lanes = [(np.ones_like(points), points)]
        while len(self.lanes[-1][0]) > FAN:
            starts = np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """Code points before line number ``rank``, counted from 0; all of them for ``n_lines``."""
        link = passed = place = 0
        for lines, points in reversed(self.lanes):
            link *= FAN
            while link < len(lines) and passed + lines[link] <= rank:
                passed += int(lines[link])
                place += int(points[link])
                link += 1
        return place


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of lines, and code points before the first and the second cut."""
    def cuts() -> Iterator[tuple[int, int, int]]:
        for text, a, b in zip(texts, one, other, strict=True):
            index = LineIndex(text)
            n = index.n_lines
            yield n, *map(index.place, sorted((a % (n + 1), b % (n + 1))))

    return pd.DataFrame(list(cuts()), columns=["n", "first", "second"], dtype="int64")


def fill_in_middle(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", rate: int = 100, suffix_first: int = 50,
                   seed: int = 7) -> DataFrame:
    """``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every document.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of them to form ``spm`` (suffix,
    prefix, middle) and the others to ``psm``. The rest stay ``plain``, as do empty texts and texts that
    hold a mark already; their character counts are null. A null text counts as empty, a null id as an
    empty one. Choices follow from ``seed`` and the id alone, so equal rows give equal results in any order.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    cut = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), whole.alias("text"), *[c.alias(f"h{i}") for i, c in enumerate(chance, 1)]
                      ).withColumn("cut", F.pandas_udf(_cuts, "n long, first long, second long")("text", "h1", "h2"))
    body, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    marked = F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(body, F.lit(MIDDLE))
    form = F.when((body == "") | marked | (F.col("h3") % 100 >= rate), "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), body.substr(F.lit(1), first.cast("int")))
    middle = F.concat(F.lit(MIDDLE), body.substr((first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), body.substr((second + 1).cast("int"), F.length(body)))
    formed = cut.withColumn("form", form)
    cut_up = F.col("form") != "plain"
    return formed.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(cut_up, first).alias("prefix_chars"), F.when(cut_up, second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(body).alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus rearranged, with digests of the result and of the text rebuilt from it."""
    done = fill_in_middle(table(spark, tables_dir, "documents"))
    return done.withColumns({
        "output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(original_text(F.col("output"), F.col("form")), 256),
    }).drop("output")
