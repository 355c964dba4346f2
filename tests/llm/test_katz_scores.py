"""Katz scores against a plain dictionary model, and the sum of all probabilities after a word."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregate.llm import katz_scores


def plain_scores(texts, held_out):
    """Scores by the same definition, with the whole model in dictionaries; also the model itself."""
    tokens = [[*t.encode().lower().split(), b""] for t in texts]
    words, pairs = Counter(), Counter()
    for t, out in zip(tokens, held_out):
        if not out:
            words.update(t)
            pairs.update(zip([b"", *t], t))

    def discounted(counts):
        n = Counter(counts.values())
        better = {r: (r + 1) * n[r + 1] / n[r] if n[r] else 0 for r in range(1, 6)}
        lost = {r: r - b if 0 < b < r else 0.5 for r, b in better.items()}
        return {k: c - lost[min(c, 5)] for k, c in counts.items()}

    total, word_of, pair_of = sum(words.values()), discounted(words), discounted(pairs)
    unseen = 1 - sum(word_of.values()) / total
    alone = {w: c / total for w, c in word_of.items()}
    weight = {}
    for h in words:
        after = [w for g, w in pairs if g == h]
        weight[h] = (1 - sum(pair_of[h, w] for w in after) / words[h]) / (1 - sum(alone[w] for w in after))

    def chance(h, w):
        return pair_of[h, w] / words[h] if (h, w) in pairs else weight.get(h, 1) * alone.get(w, unseen)

    base = [sum(log10((words[w] + 1) / (total + len(words) + 1)) for w in t) for t in tokens]
    return [sum(log10(chance(*p)) for p in zip([b"", *t], t)) for t in tokens], base, [sum(w in words for w in t) for t in tokens], total, words, chance


@pytest.mark.parametrize("sizes", [{}, {"block_tokens": 300, "keys_at_once": 500}])
def test_scores_equal_the_plain_model(spark, sizes):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"W{int(k)}" for k in rng.zipf(1.4, int(rng.integers(0, 60))) % 500) for _ in range(250)]
    texts += ["", " \n\t", "w1 É é  w2", "never met before", "w1 " * 20_000, texts[0], texts[0]]
    held_out = [i % 7 == 2 for i in range(len(texts))]
    rows = [(i // 2 * 2 or None, t or None, out, 1.0) for i, (t, out) in enumerate(zip(texts, held_out))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean, score double").repartition(3)
    got = sorted(katz_scores.score_texts(docs, F.col("out"), **sizes).collect(), key=lambda r: (r.doc_id or 0, r.n_tokens, r.score))
    score, base, known, total, words, chance = plain_scores(texts, held_out)
    wanted = sorted((i // 2 * 2, len(t.split()) + 1, s, b, k, o) for i, (t, s, b, k, o) in enumerate(zip(texts, score, base, known, held_out)))
    assert len(got) == len(wanted)
    for r, (i, n, s, b, k, out) in zip(got, wanted):
        assert ((r.doc_id or 0), r.n_tokens, r.n_known, r.held_out, r.train_tokens) == (i, n, k, out, total)
        assert r.score == pytest.approx(s, rel=1e-9) and r.base_score == pytest.approx(b, rel=1e-9)
    for h in (b"", b"w1", b"w2", b"never"):
        assert sum(chance(h, w) for w in [*words, b"some other word"]) == pytest.approx(1)


def test_no_documents_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert katz_scores.score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert [(r.score, r.base_score, r.n_known) for r in katz_scores.score_texts(docs, F.lit(True)).collect()] == [(0, 0, 0)] * 2


def test_packed_numbers_come_back():
    for values in ([], [0], [2**64 - 1, 5, 0], range(1000)):
        assert katz_scores.unpack(katz_scores.pack(np.array(values, np.uint64))).tolist() == list(values)
