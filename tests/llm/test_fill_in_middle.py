"""Rearranged texts against plain slicing of their lines, and back."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregate.llm.fill_in_middle import LineIndex, fill_in_middle, original_text


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 256, 257, 5000])
def test_index_finds_every_line(n):
    rng = np.random.default_rng(n)
    lines = ["é" * int(k) + "\n" for k in rng.integers(0, 5, n)]
    for text in ("".join(lines), "".join(lines) + "no end"):
        index, units = LineIndex(text), re.findall(r"[^\n]*\n|[^\n]+", text)
        assert index.n_lines == len(units)
        for rank in {0, len(units), *map(int, rng.integers(0, len(units) + 1, 20))}:
            assert index.place(rank) == len("".join(units[:rank]))


def plain_form(doc_id, text, suffix_first):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if order % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_at_lines_and_rebuilt(spark):
    texts = [None, "", "\n", "one", "a\nb\nc", "é\n\n東京 x\r\ny\n", "has <S> in it\nx", "< P>\n<P", "line\n" * 40_000, "x" * 300_000 + "\n\n", "same\n", "same\n"]
    rows = [(i, t, "kept out", i) for i, t in enumerate(texts)] + [(None, "no id\nat all\n", "", 1), (3, "a\nb", None, None), (3, "a\nb", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    for suffix_first in (50, 0):
        done = fill_in_middle(docs, suffix_first=suffix_first).withColumn("back", original_text(F.col("output"), F.col("form")))
        got = done.collect()
        assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=str) == sorted(
            ((i, *plain_form(i, t or "", suffix_first)) for i, t, *_ in rows), key=str)
        assert sorted(r.back for r in got) == sorted(t or "" for _, t, *_ in rows)
    assert {r.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0
