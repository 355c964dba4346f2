"""Log-probabilities of texts under a Katz model of word pairs, learned from the corpus itself.

A pair seen in training has its Good-Turing discounted share of what follows the first word. What the
discounts leave over goes to the words that never followed it, in proportion to their own probabilities,
so the probabilities after every word add up to one.

Nobody holds the whole model. Documents are put together in blocks, and each block asks for the counts of its
words and pairs. Keys are dealt to tasks by range; a task adds up what all blocks counted and answers
each block in the order of its question. Numbers travel in packed arrays, since their sheer amount
decides what the job costs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from faregate.llm.shared import stored, table

#: Tokens in a block, unless its last document has more, and keys that a task adds up. As every document
#: has a token, a block's number plus a document's place in it can number the documents.
BLOCK_TOKENS = 1 << 21
KEYS_AT_ONCE = 1_000_000
#: Counts up to this one are discounted by Turing's estimate, larger ones by as much as this one.
TURING_COUNTS = 5
#: Local number of the end of a text, which also stands before its first word.
END = 0


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, with bytes of equal weight side by side so that small numbers compress."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


class Pairs:
    """The words and neighbouring words of a block, and the keys by which all blocks know them."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray) -> None:
        self.before = np.concatenate([[END], tokens[:-1]]).astype(np.int64)
        code = self.before * len(words) + tokens
        order = np.argsort(code, kind="stable")
        new = np.diff(code[order], prepend=-1) != 0
        #: Number of each token's pair, and the two words of each pair.
        self.at = np.empty(len(tokens), np.int64)
        self.at[order] = np.cumsum(new) - 1
        self.first, self.second = np.divmod(code[order][new], len(words))
        mixed = (words[self.first] * np.uint64(0x9E3779B97F4A7C15) ^ words[self.second]) * np.uint64(0xD6E8FEB86659FD93)
        keys = np.concatenate([words & ~np.uint64(1), (mixed ^ mixed >> np.uint64(32)) | np.uint64(1)])  # odd keys are pairs
        self.order = np.argsort(keys)
        self.keys = keys[self.order]


class Block:
    """Documents whose words are numbered together, from ``END`` on in the order in which they come up."""

    def __init__(self) -> None:
        self.ids, self.held_out, self.tokens, self.n_tokens = [], [], [], 0
        self.index: defaultdict[bytes, int] = defaultdict(count(END).__next__)
        self.index[b""]  # no word is empty, so this one can end every text

    def add(self, doc_id: object, held_out: bool, text: str | None) -> None:
        words = (text or "").encode("utf-8", "replace").lower().split()
        words.append(b"")
        self.ids.append(doc_id)
        self.held_out.append(held_out)
        self.tokens.append(np.fromiter(map(self.index.__getitem__, words), np.int32, len(words)))
        self.n_tokens += len(words)

    def row(self, number: int, of_id: pa.DataType) -> pa.RecordBatch:
        packed = np.array([len(t) for t in self.tokens]), np.fromiter(map(xxh64_intdigest, self.index), np.uint64), np.concatenate(self.tokens)
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([self.n_tokens]), pa.array([self.ids], pa.list_(of_id)), pa.array([self.held_out], pa.list_(pa.bool_())),
            *[pa.array([pack(values)], pa.binary()) for values in packed]], ["block", "n_tokens", "ids", "held_out", "sizes", "words", "tokens"])


def _blocks(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers, block, of_id = count(TaskContext.get().partitionId() << 40, size), Block(), None
    for batch in batches:
        of_id = batch.column(0).type
        for row in zip(*batch.columns, strict=True):
            block.add(*(value.as_py() for value in row))
            if block.n_tokens >= size:
                yield block.row(next(numbers), of_id)
                block = Block()
    if block.n_tokens:
        yield block.row(next(numbers), of_id)


def _ask(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each block, cut into ``parts`` equal ranges, with their counts in its training documents."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    for batch in batches:
        for number, held_out, *packed in zip(*batch.columns, strict=True):
            sizes, words, tokens = (unpack(p.as_py()) for p in packed)
            tokens = tokens.astype(np.int64)
            pairs, learned = Pairs(words, tokens), np.repeat(~np.array(held_out.as_py(), bool), sizes.astype(np.int64))
            counts = np.concatenate([np.bincount(of[learned], minlength=n) for of, n in ((tokens, len(words)), (pairs.at, len(pairs.first)))])[pairs.order]
            bounds = [0, *np.searchsorted(pairs.keys, edges).tolist(), len(counts)]
            asked = [i for i in range(parts) if bounds[i] < bounds[i + 1]]
            for i in asked:
                own = slice(bounds[i], bounds[i + 1])
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([number.as_py()]), *[pa.array([pack(x)], pa.binary()) for x in (
                    np.diff(pairs.keys[own], prepend=np.uint64(0)), counts[own])]], ["part", "block", "keys", "counts"])


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of a range of keys over all blocks.

    An answer is twice the total, plus 1 for the one block that speaks for the key in later sums. ``statistics``
    describe the range: tokens, different ones, and how many occur once, twice and so on, for words and for pairs.
    """
    asked = asked.sort_values("block")
    keys, counts = [np.cumsum(unpack(k), dtype=np.uint64) for k in asked["keys"]], np.concatenate([unpack(c) for c in asked["counts"]])
    ends, every = np.cumsum([len(k) for k in keys])[:-1], np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    every, counts = every[order], counts[order]
    new = np.diff(every, prepend=~every[:1]) != 0
    totals, number = np.add.reduceat(counts, np.flatnonzero(new)), np.cumsum(new) - 1
    learned = np.flatnonzero(counts)
    speaker = np.zeros(len(every), np.uint64)
    speaker[learned[np.diff(number[learned], prepend=-1) != 0]] = 1
    answers = np.empty(len(every), np.uint64)
    answers[order] = totals[number] << np.uint64(1) | speaker
    statistics = []
    for odd in (0, 1):
        found = totals[(every[new] & np.uint64(1) == odd) & (totals > 0)]
        statistics += [int(found.sum()), len(found), *np.bincount(np.minimum(found, TURING_COUNTS + 2).astype(np.int64), minlength=TURING_COUNTS + 3)[1:-1].tolist()]
    return pd.DataFrame({"block": asked["block"], "part": asked["part"], "answers": [pack(a) for a in np.split(answers, ends)],
                         "statistics": [statistics] + [None] * (len(asked) - 1)})


class Discounts:
    """What Good-Turing estimates take from the counts of words or of pairs.

    ``r`` becomes ``(r + 1) n[r + 1] / n[r]`` where that lies between 0 and ``r``, else it loses one half.
    """

    def __init__(self, total: int, different: int, *n: int) -> None:
        self.total, self.different = total, different
        better = [(r + 1) * n[r] / n[r - 1] if n[r - 1] else 0 for r in range(1, TURING_COUNTS + 1)]
        self.by_count = np.array([0.0, *(r - b if 0 < b < r else 0.5 for r, b in enumerate(better, 1))])
        small = n[:TURING_COUNTS - 1]
        lost = float(np.dot(small, self.by_count[1:-1])) + (different - sum(small)) * self.by_count[-1]
        #: Probability of anything not seen in training.
        self.unseen = lost / total if total else 1.0

    def lost(self, counts: np.ndarray) -> np.ndarray:
        return self.by_count[np.minimum(counts, TURING_COUNTS)]


def _score(of_words: Discounts, of_pairs: Discounts, schema: pa.Schema, blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of a block's documents, still without the backoff weights, which need sums over all blocks.

    Rows with a ``doc`` alone are documents, rows with ``doc`` and ``history`` say how often (``n_tokens``) a text goes on after a
    word as training never did, rows with a ``history`` alone are parts of that word's weight.
    """
    block = blocks.to_pylist()[0]
    sizes, words, tokens = unpack(block["sizes"]).astype(np.int64), unpack(block["words"]), unpack(block["tokens"]).astype(np.int64)
    pairs = Pairs(words, tokens)
    told = np.empty(len(pairs.keys), np.int64)
    told[pairs.order] = np.concatenate([unpack(a) for a in answers.sort_by("part")["answers"].to_pylist()]).astype(np.int64)
    of_word, of_pair, speaks = told[:len(words)] >> 1, told[len(words):] >> 1, told[len(words):] & 1 == 1

    chance = np.where(of_word > 0, (of_word - of_words.lost(of_word)) / max(of_words.total, 1), of_words.unseen)
    before = np.maximum(of_word[pairs.first], 1)
    of_each = np.log10(np.where(of_pair > 0, (of_pair - of_pairs.lost(of_pair)) / before, chance[pairs.second]))
    doc, n_docs = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
    base = np.log10((of_word + 1) / (of_words.total + of_words.different + 1))
    documents = {
        "doc": block["block"] + np.arange(n_docs), "doc_id": block["ids"], "held_out": block["held_out"], "n_tokens": sizes,
        "n_known": np.bincount(doc, of_word[tokens] > 0, n_docs).astype(np.int64), "base_score": np.bincount(doc, base[tokens], n_docs),
        "score": np.bincount(doc, of_each[pairs.at], n_docs)}

    new = (of_pair[pairs.at] == 0) & (of_word[pairs.before] > 0)
    opened, times = np.unique(doc[new] * len(words) + pairs.before[new], return_counts=True)
    openings = {"doc": block["block"] + opened // len(words), "history": words[opened % len(words)].view(np.int64), "n_tokens": times}

    first, second, n = pairs.first[speaks], pairs.second[speaks], of_pair[speaks]
    followed = np.flatnonzero(np.bincount(first, minlength=len(words)))
    weights = {
        "history": words[followed].view(np.int64), "left": np.bincount(first, of_pairs.lost(n) / of_word[first], len(words))[followed],
        "covered": np.bincount(first, chance[second], len(words))[followed]}
    rows = [pa.table({f.name: pa.array(part[f.name], f.type) if f.name in part else pa.nulls(len(next(iter(part.values()))), f.type) for f in schema})
            for part in (documents, openings, weights)]
    return pa.concat_tables(rows)


def score_texts(docs: DataFrame, held_out: Column, *, doc_id: str = "doc_id", text: str = "text", block_tokens: int = BLOCK_TOKENS,
                keys_at_once: int = KEYS_AT_ONCE) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every document.

    The model learns from documents where ``held_out`` is not true. Tokens are the words of a text, with ASCII letters in lower case,
    and one end; a null text has only the end. ``n_known`` tokens occur in training, which has ``train_tokens``. ``score`` is the log10 probability of
    the text, ``base_score`` that by single words with one added to every count. Without training documents both are 0. Each row is a
    document, also when its id is null or repeated. Words and pairs are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(f"`{text}`").alias("text"))
    of_id = given.schema["id"].dataType
    in_blocks = T.StructType.fromDDL("block long, n_tokens long").add("ids", T.ArrayType(of_id)).add("held_out", T.ArrayType(T.BooleanType()))
    for name in ("sizes", "words", "tokens"):
        in_blocks = in_blocks.add(name, T.BinaryType())
    blocks = stored(given.mapInArrow(lambda batches: _blocks(block_tokens, batches), in_blocks), "katz-blocks")

    parts = (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // keys_at_once + 1
    asked = blocks.select("block", "held_out", "sizes", "words", "tokens").mapInArrow(
        lambda batches: _ask(parts, batches), "part int, block long, keys binary, counts binary")
    answers = stored(asked.groupBy("part").applyInPandas(_answer, "block long, part int, answers binary, statistics array<long>"), "katz-counts")
    sums = answers.select(F.posexplode("statistics").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    statistics = [0] * 2 * (TURING_COUNTS + 3)
    for row in sums:
        statistics[row["at"]] = row["n"]
    half = len(statistics) // 2
    of_words, of_pairs = Discounts(*statistics[:half]), Discounts(*statistics[half:])

    result = T.StructType.fromDDL("doc long").add("doc_id", of_id)
    for field in T.StructType.fromDDL("held_out boolean, n_tokens long, n_known long, base_score double, score double, history long, left double, covered double"):
        result = result.add(field)
    as_arrow = spark.createDataFrame([], result).toArrow().schema
    scored = stored(blocks.groupBy("block").cogroup(answers.drop("statistics").groupBy("block")).applyInArrow(
        lambda b, a: _score(of_words, of_pairs, as_arrow, b, a), result), "katz-scores")

    uncovered = F.greatest(1 - F.sum("covered"), F.lit(of_words.unseen))
    weights = scored.where("doc IS NULL").groupBy("history").agg(F.log10(F.sum("left") / uncovered).alias("weight"))
    openings = scored.where("doc IS NOT NULL AND history IS NOT NULL").select("doc", "history", "n_tokens")
    backed_off = openings.join(weights, "history").groupBy("doc").agg(F.sum(F.col("n_tokens") * F.col("weight")).alias("more"))
    return scored.where("history IS NULL").join(backed_off, "doc", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(of_words.total).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the corpus; a seventh of them, chosen by a hash of their ids, teach the model nothing."""
    return score_texts(table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
