"""Divergence of sources against a plain version with Python's unbounded whole numbers."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from faregate.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, value double"


def far(p, q):
    return (p - q) ** 2 // (p + q)


def plain_divergence(rows, min_documents):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= min_documents)
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        shares = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept)
            shares[s] = [1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept]
        for s in groups.keys() - {None}:
            pairs = [(-sum(map(far, shares[s], shares[o])), o.encode()) for o in groups.keys() - {None, s}]
            terms = [(-far(p, q), t.encode()) for t, p, q in zip(kept, shares[s], shares[None]) if groups[s][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("blocks", [{}, {"groups_in_block": 2, "terms_in_block": 5}])
def test_divergence_equals_the_plain_version(spark, blocks):
    rng = np.random.default_rng(5)
    words = ["Haus", "haus", "été", "Ärger", "x1y", "don't", "東京", "the", "THE", "of", "rare-word", "a_b", "\x7f", "zoo"]
    rows = [(i, " ".join(rng.choice(words, int(rng.integers(0, 30)))), str(rng.choice(["en", "de"])), f"s{int(rng.integers(0, 7)) ** 2 // 7}", 1.0) for i in range(300)]
    rows += [(None, None, None, None, None), (1, "", "en", "only empty", 0.0), (1, "the the", "fr", "lone", 0.0), (2, "ab " * 9, "es", "a", 0.0),
             (2, "ab " * 9, "es", "b", 0.0), (3, "of " * 50_000 + "x" * 200_000, "en", None, 0.0), (3, "of", "en", "", 0.0)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), **blocks).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_divergence(rows, 10)


def test_divergence_of_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
