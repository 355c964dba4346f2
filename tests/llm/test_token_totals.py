"""Token totals of changing documents, and token numbers of texts that are mostly blank."""

import base64
import os
import time
import uuid

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from faregate.llm import token_totals


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_totals.RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=token_totals.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_long_blank_runs_count_as_the_pattern_cuts_them(tokenizer):
    rng = np.random.default_rng(2)
    for blanks in (" ", "\n", "\t \n", " 　\xa0"):
        run = "".join(rng.choice(list(blanks), 10_001))
        for text in (run, "word" + run, run + "word", f"a{run}b{run}.", f"{run}\x1c{run}1", "x " + run[:50] + " y"):
            assert token_totals.count_tokens(tokenizer, text) == len(tokenizer.encode_ordinary(text))


def test_five_million_blanks_are_counted(tokenizer):
    start = time.time()
    for blank in (" ", "\n"):
        assert 0 < token_totals.count_tokens(tokenizer, "a" + blank * 5_000_000 + "b") < 5_000_002
    assert time.time() - start < 60


def test_totals_after_all_changes_equal_a_direct_count(spark, scratch, tokenizer, monkeypatch):
    monkeypatch.setattr(token_totals, "BATCHES_APART", 2)
    rng, rollup, now = np.random.default_rng(3), f"file://{scratch}/{uuid.uuid4().hex}", {}
    for batch in range(6):
        changes = []
        for doc in map(int, rng.choice(30, 12, replace=False)):
            if doc in now:
                changes.append((*now.pop(doc), -1))
            if rng.random() < 0.7:  # a new document, or the new text of a revised one
                now[doc] = " ".join(rng.choice(["one", "more", "Wörter", "12", "!"], int(rng.integers(0, 9)))), str(rng.choice(["en", "de"])), f"s{doc % 3}"
                changes.append((*now[doc], 1))
        frame = spark.createDataFrame(changes, "text string, lang string, source string, sign int")
        assert token_totals.commit_batch(spark, rollup, f"b{batch}", frame)
        assert not token_totals.commit_batch(spark, rollup, f"b{batch}", frame)
    wanted = {}
    for text, lang, source in now.values():
        documents, tokens = wanted.get((source, lang), (0, 0))
        wanted[source, lang] = documents + 1, tokens + len(tokenizer.encode_ordinary(text))
    got = token_totals.totals(spark, rollup)
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in got.collect()} == wanted
    assert os.path.isdir(f"{rollup[7:]}/snapshots") and got.select(F.countDistinct("tokenizer")).first()[0] == 1
