"""Learned text quality: averaged vectors of hashed words, word pairs and character n-grams.

The vectors and a softmax layer over their average are fitted by stochastic gradient descent in
NumPy on a bounded sample of labelled documents. As the layer is linear, each feature then stands for one
number, and scoring a text means averaging these numbers over the whole of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.shared import table

FEATURES = 1 << 17
VECTOR_SIZE = 12
#: Labelled documents that the model is fitted on, at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4_000
ACCEPTED_SCORE = 0.7
#: Feature 0 is in every text, so that empty ones get a learned score too; 1 is a word said twice in a row.
EVERY_TEXT, SAID_TWICE = 0, 1
#: Longer words, like a line of Chinese or encoded data, are rarely met again and not remembered.
REMEMBERED_BYTES = 100
#: Bytes of such a word whose features are listed at a time.
LISTED_BYTES = 100_000


def word_features(word: bytes) -> list[int]:
    """Features of one word: itself first, then its character n-grams of length 3 and 4."""
    marked = b"<" + word + b">"
    grams = [marked[i:i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return [h % (FEATURES - 2) + 2 for h in map(crc32, [word, *grams])]


def long_word_features(word: bytes) -> Iterator[list[int]]:
    """The same features in lists of limited length, so that a word of any size fits into memory."""
    marked, own = b"<" + word + b">", [word]
    for start in range(0, len(marked), LISTED_BYTES):
        grams = [marked[i:i + n] for n in (3, 4) for i in range(start, min(start + LISTED_BYTES, len(marked) - n + 1))]
        yield [h % (FEATURES - 2) + 2 for h in map(crc32, own + grams)]
        own = []


def pair_features(words: np.ndarray) -> np.ndarray:
    """Features of neighbouring words, from the words' own features."""
    first, second = words[:-1], words[1:]
    return np.where(first == second, SAID_TWICE, (first * 1_000_003 + second * 31) % (FEATURES - 2) + 2)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Different features of a text and how often each occurs."""
    counts, own = np.zeros(FEATURES, np.int64), []
    counts[EVERY_TEXT] = 1
    for word in (text or "").encode("utf-8", "replace").split():
        for i, features in enumerate([word_features(word)] if len(word) <= REMEMBERED_BYTES else long_word_features(word)):
            np.add.at(counts, features, 1)
            if i == 0:
                own.append(features[0])
    np.add.at(counts, pair_features(np.array(own, np.int64)), 1)
    found = np.flatnonzero(counts)
    return found, counts[found]


def fit(texts: list[str | None], labels: list[int], epochs: int = 5, rate: float = 20.0, seed: int = 1) -> np.ndarray:
    """What each feature adds to the log-odds of label 1, averaged over a text."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (FEATURES, VECTOR_SIZE)).astype(np.float32) / VECTOR_SIZE
    layer = np.zeros((VECTOR_SIZE, 2), np.float32)
    examples = [(ids, (n / n.sum()).astype(np.float32)) for ids, n in map(text_features, texts)]
    steps = epochs * len(examples)
    for step, i in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)]) if examples else ()):
        ids, share = examples[i]
        mean = share @ vectors[ids]
        odds = mean @ layer
        p = np.exp(odds - odds.max())
        error = p / p.sum()
        error[labels[i]] -= 1
        now = rate * (1 - step / steps)
        back = layer @ error
        layer -= now / 40 * np.outer(mean, error)
        vectors[ids] -= now * np.outer(share, back)
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)


class Scorer:
    """Scores texts with fitted feature weights; remembers frequent words."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.weight_of = weights, weights.tolist().__getitem__
        self.word = lru_cache(maxsize=200_000)(self._word)

    def _word(self, word: bytes) -> tuple[float, int, int]:
        if len(word) <= REMEMBERED_BYTES:
            features = word_features(word)
            return sum(map(self.weight_of, features)), len(features), features[0]
        total, n, own = 0.0, 0, None
        for features in long_word_features(word):
            total, n = total + sum(map(self.weight_of, features)), n + len(features)
            own = features[0] if own is None else own
        return total, n, own

    def __call__(self, text: str | None) -> float:
        total, n = float(self.weights[EVERY_TEXT]), 1
        if words := (text or "").encode("utf-8", "replace").split():
            if max(map(len, words)) <= REMEMBERED_BYTES:
                scored = map(self.word, words)
            else:
                scored = (self.word(w) if len(w) <= REMEMBERED_BYTES else self._word(w) for w in words)
            sums, counts, own = zip(*scored, strict=True)
            pairs = pair_features(np.array(own, np.int64))
            total, n = total + sum(sums) + float(self.weights[pairs].sum(dtype=np.float64)), n + sum(counts) + len(pairs)
        return float(1 / (1 + np.exp(-np.clip(total / n, -50, 50))))


def training_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int) -> tuple[list, list]:
    """Texts and labels of at most ``most`` documents outside the held-out quarter."""
    chosen = (
        labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~_held_out(F.col("id")))
        .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)
    )
    rows = (docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).join(F.broadcast(chosen), "id")
            .groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label")).collect())
    rows.sort(key=lambda r: r["id"])
    return [r["text"] for r in rows], [r["label"] for r in rows]


def _held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    ``score`` is the probability of label 1 from the whole text alone. Null and empty texts share one
    learned score. Without any labelled document all scores are near one half. Labels other than 0 and 1 are
    ignored; of contradicting labels the higher one counts. Documents without an id are scored, never learned from.
    """
    weights = fit(*training_sample(docs, labels, doc_id, text, label, training_documents))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype=float)

    return docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), _held_out(F.col(f"`{doc_id}`")).alias("held_out"), score(F.col(f"`{text}`")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document of the corpus."""
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
