"""Tables whose columns are named like helper columns, and texts that are one endless word."""

import resource

import numpy as np
from pyspark.sql import functions as F

from faregate.llm import mixing, quality_classifier, simhash
from faregate.llm.quality_classifier import Scorer, long_word_features, word_features


def test_columns_of_any_name_pass_through_unchanged(spark):
    names = ["__key", "__text", "__position", "__group", "key", "row", "fingerprint", "position", "size"]
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 10**6, 80)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    once = simhash.keep_one_of_each_group(docs)
    assert once.columns == docs.columns and once.exceptAll(docs).count() == 0 and once.count() == 40
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= 40 and mixed.distinct().exceptAll(docs).count() == 0


def test_a_word_of_any_length_is_scored_in_little_memory(monkeypatch):
    word = bytes(np.random.default_rng(2).integers(97, 123, 7_000, dtype=np.uint8))
    with monkeypatch.context() as patch:
        patch.setattr(quality_classifier, "LISTED_BYTES", 1000)
        assert sorted(f for part in long_word_features(word) for f in part) == sorted(word_features(word))
    scorer = Scorer(np.random.default_rng(3).normal(size=quality_classifier.FEATURES).astype(np.float32))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert 0 <= scorer("x" * 10_000_000) <= 1
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 200_000  # KB
