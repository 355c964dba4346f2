"""Remove passages that repeat across documents, by runs of consecutive sentences.

Every run of a few sentences is hashed. Where a hash occurs more than once in the corpus, its first
occurrence stays and the sentences of all others go.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.shared import stored, table

#: Fewest sentences and words in a run; further sentences join a run until it has both.
RUN_SENTENCES = 3
RUN_WORDS = 10
#: A longer sentence counts as several, cut after each word whose hash is the lowest among so many words on either side.
SENTENCE_WORDS = 12
CUT_REACH = 3
#: Longer words, like encoded data, are read by the character.
WORD_CHARS = 200

# Characters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
_UNSPACED_CHARACTER = re.compile(f"[{_UNSPACED}]")
_SPACES = " \t\n\v\f\r"
_WORD = re.compile(r"[^ \t-\r]+[ \t-\r]*")
_WORD_OR_CHARACTER = re.compile(rf"[{_UNSPACED}][ \t-\r]*|[^ \t-\r{_UNSPACED}]+[ \t-\r]*")
_SENTENCE_END = re.compile(r"(?<=[.!?])[ \t-\r]+|\n[ \t-\r]*|[\u3002\uff01\uff1f\uff61][\u300d\u300f\uff09]*[ \t-\r]*")


def _words(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a text, white space after them included, and what each counts for.

    Where there are no spaces every character is listed, and two of them count as a word.
    """
    unspaced = not text.isascii() and _UNSPACED_CHARACTER.search(text) is not None
    words = (_WORD_OR_CHARACTER if unspaced else _WORD).findall(text)
    counts = np.ones(len(words))
    if unspaced:
        counts[[_UNSPACED_CHARACTER.match(w) is not None for w in words]] = 0.5
    if max(map(len, words), default=0) > WORD_CHARS:
        parts = [re.findall(r"[^ \t-\r][ \t-\r]*", w) if len(w.rstrip(_SPACES)) > WORD_CHARS else [w] for w in words]
        counts = np.concatenate([np.full(len(p), 0.5 if len(p) > 1 else n) for p, n in zip(parts, counts, strict=True)])
        words = [w for p in parts for w in p]
    return words, counts


def _cuts(words: list[str]) -> np.ndarray:
    """Which words a long sentence is cut after; only the words around decide, so equal passages are cut alike."""
    hashes = np.array([crc32(w.rstrip(_SPACES).lower().encode("utf-8", "replace")) for w in words], np.int64)
    around = np.lib.stride_tricks.sliding_window_view(np.pad(hashes, CUT_REACH, constant_values=1 << 32), 2 * CUT_REACH + 1)
    return hashes == around.min(1)


def sentences(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Start and end of every sentence, white space after it included, and its number of words.

    Sentences end at a full stop, question or exclamation mark before white space, at a line end, or at the
    marks of Chinese and Japanese. White space at the start of the text belongs to the first one.
    """
    words, counts = _words(text)
    if not words:
        return [(0, len(text))] if text else [], np.zeros(min(1, len(text)))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    ends += len(text) - ends[-1]
    total = np.cumsum(counts)
    last = np.isin(ends, [m.end() for m in _SENTENCE_END.finditer(text)])
    last[-1] = True
    stops = np.flatnonzero(last)
    long = np.diff(total[stops], prepend=0) > SENTENCE_WORDS
    if long.any():
        last |= np.repeat(long, np.diff(stops, prepend=-1)) & _cuts(words)
        stops = np.flatnonzero(last)
    bounds = [0, *ends[stops].tolist()]
    return list(zip(bounds, bounds[1:], strict=False)), np.diff(total[stops], prepend=0)


def run_ends(lengths: np.ndarray) -> list[int]:
    """For each sentence that starts a run, the number of the sentence after the run.

    Sentences too near the end of the text to start one are left out.
    """
    total = np.cumsum(lengths)
    enough = np.searchsorted(total, total - lengths + RUN_WORDS) + 1
    ends = np.maximum(enough, np.arange(len(lengths)) + RUN_SENTENCES)
    return ends[ends <= len(lengths)].tolist()


def run_hashes(text: str) -> tuple[int, list[int]]:
    """Number of sentences, and the hash of the run that starts at each of them.

    Letter case of A-Z and the amount of white space don't matter.
    """
    spans, lengths = sentences(text)
    joined = [b" ".join(text[start:end].encode("utf-8", "replace").lower().split()) for start, end in spans]
    hashes = [xxhash.xxh64_intdigest(b" ".join(joined[i:end])) for i, end in enumerate(run_ends(lengths))]
    return len(spans), np.array(hashes, np.uint64).view(np.int64).tolist()


def _without(text: str, run_starts: np.ndarray) -> tuple[str, list[int]]:
    """The text without the given runs, and which sentences went."""
    spans, lengths = sentences(text)
    ends = run_ends(lengths)
    gone = {k for i in run_starts for k in range(int(i), ends[i])}
    return "".join(text[start:end] for i, (start, end) in enumerate(spans) if i not in gone), sorted(gone)


def remove_repeated_passages(docs: DataFrame, *keep: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``keep``, the cleaned text and what was removed, for every document.

    Adds ``clean_text``, ``n_sentences``, ``n_removed`` and ``removed``, the numbers of the removed
    sentences from 0. Of equal runs the one with the smallest ``doc_id`` stays, then the earliest in the text; a
    missing id comes first. Rows that repeat both id and text are one document and are cleaned alike. A null text stays null and
    has no sentences; a document may end up empty. Documents with fewer sentences than a run are unchanged.
    """
    @F.pandas_udf("n int, hashes array<long>")
    def hashes(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([run_hashes(t or "") for t in texts], columns=["n", "hashes"])

    @F.pandas_udf("clean_text string, removed array<int>")
    def cleaned(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [_without(t, s) if t and len(s) else (t, []) for t, s in zip(texts, starts, strict=True)]
        return pd.DataFrame(rows, columns=["clean_text", "removed"])

    body = F.col(f"`{text}`")
    rows = docs.select(*(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)), F.col(f"`{doc_id}`").alias("id"), body.alias("text"),
                       F.xxhash64(body).alias("key"))
    hashed = stored(rows.select("id", "key", hashes("text").alias("h")).select("id", "key", "h.*"), "passages")
    runs = hashed.select("id", "key", F.posexplode("hashes").alias("at", "hash"))
    place = F.struct("id", "key", "at")
    # Most runs are unique. Only those whose hash came up again, a small table, are looked up among all runs.
    repeated = stored(runs.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first"), "passages-repeated")
    later = runs.join(repeated.hint("merge"), "hash").where(~place.eqNullSafe(F.col("first"))).select("id", "key", "at", F.lit(0).alias("n"))
    found = hashed.select("id", "key", F.lit(None).cast("int").alias("at"), "n").unionByName(later).groupBy(
        F.col("id").alias("of_id"), F.col("key").alias("of_key")).agg(F.max("n").alias("n_sentences"), F.collect_set("at").alias("starts"))
    joined = rows.join(found, (F.col("key") == F.col("of_key")) & F.col("id").eqNullSafe(F.col("of_id")))
    return joined.select(*(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)), "n_sentences", cleaned("text", "starts").alias("c")).select(
        *keep, "c.clean_text", "n_sentences", F.size("c.removed").alias("n_removed"), "c.removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus without the passages that an earlier one has."""
    return remove_repeated_passages(table(spark, tables_dir, "documents"), "doc_id")
