"""Texts as the pieces of a SentencePiece model, with the most probable other segmentations, and back.

A text gets the ids that the model's own encoder gives, so they suit models trained with it. Other
segmentations, as used to vary the input during training, come from a search. All segmentations of a text form a lattice. A forward Viterbi pass gives the cheapest way to every
position; used as the estimate of a backward A* search, it is exact, so the search yields the
segmentations from best to worst and looks at little else. No piece reaches from one word into the
next, so the lattice of a text falls apart into those of its words: the forward pass runs once for each
different word, for many words side by side, the search only for the few words where another choice costs least.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import chain, islice, pairwise
from math import inf, log
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.shared import table

MODEL_FILE = "piece_bpe_32k.model"
#: Costs are whole millionths of a natural-log unit, so sums are exact and ties repeatable.
UNIT = 1_000_000
#: Ways to cut a text into words, finest first. A vocabulary takes the first one that cuts none of its
#: pieces: runs of letters and of other characters with the spaces before them, or cuts at spaces only.
_CUTS = (re.compile(r" *[^\W\d_¹²³¼½¾]+| *(?:[^\w ]|[\d_¹²³¼½¾])+| +"), re.compile(" *[^ ]+| +"))
_BYTE = re.compile("<0x([0-9A-F]{2})>")
#: Texts whose words are looked up together, and words that a worker remembers.
TEXTS_AT_ONCE = 500
REMEMBERED_WORDS = 300_000
#: Most characters of a word that takes its forward pass side by side with others.
SHORT_WORD = 64

_IDS = pa.list_(pa.int32())
_CHANGES = pa.list_(pa.struct({"at": pa.int32(), "removed": pa.int32(), "ids": _IDS}))
_SEGMENTATIONS = pa.list_(pa.struct({"log_prob": pa.float64(), "changes": _CHANGES}))

#: What is known of a word: its least cost, what its second-best segmentation costs more, and where its cheapest ids
#: and those of the model's own encoder lie among all ids (in one place where they agree).
_WORD = np.dtype([("cost", "f8"), ("gap", "f8"), ("at", "i8"), ("n", "i8"), ("own_at", "i8"), ("own_n", "i8")])

#: Costs of some words, those of their second-best segmentations, how many ids each word has, all their ids.
Passed = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Lattice:
    """The pieces of a serialized model with their costs, and the searches over them.

    A merge vocabulary lists its pieces by frequency but has no probabilities; by Zipf's law the
    piece of rank r gets probability 1 / (r * H). Characters outside the vocabulary become bytes.
    """

    def __init__(self, model: bytes, n_best: int) -> None:
        self.n_best = n_best
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = _vocabulary(self.model)
        self.as_bytes: list[bytes] = []
        self.pieces: dict[str, tuple[int, int]] = {}
        byte_ids: dict[int, int] = {}
        total = log(len(vocabulary)) + 0.5772
        for i, piece in enumerate(vocabulary):
            if hexed := _BYTE.fullmatch(piece):
                byte_ids[int(hexed[1], 16)] = i
                self.as_bytes.append(bytes([int(hexed[1], 16)]))
            elif piece:
                text = piece.replace("▁", " ")
                self.pieces[text] = (round(UNIT * (log(len(self.pieces) + 1) + log(total))), i)
                self.as_bytes.append(text.encode())
            else:
                self.as_bytes.append(b"")  # control pieces stand for no text
        if len(byte_ids) < 256:
            raise ValueError("the vocabulary has no byte pieces, so some texts could not be written with it")
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.byte_cost = round(UNIT * (log(len(vocabulary)) + log(total) + 1))
        fitting = [cut for cut in _CUTS if all(len(cut.findall(p)) == 1 for p in self.pieces)]
        if not fitting:
            raise ValueError("pieces that reach from one word into the next are not supported")
        self.words_of = fitting[0].findall
        #: A character that no piece holds: what follows it is encoded as in the middle of a text.
        self.apart = next(c for c in map(chr, range(10, 0x110000)) if not any(c in p for p in self.pieces))
        self.apart_ids = len(self.model.encode(self.apart))
        #: Pieces by text, and an empty entry for every text that only ends a piece.
        self.endings = {p[i:]: () for p in self.pieces for i in range(len(p))} | self.pieces
        self.spelled = pa.array(self.as_bytes, pa.large_binary())
        self.letters = {p for p in self.pieces if len(p) == 1}
        #: The beginnings of pieces as a tree: the steps (a node and the next character) in order, and where they lead.
        nodes = {"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = np.array([nodes[p[:-1]] << 21 | ord(p[-1]) for p in nodes if p] + [1 << 62])
        self.leads_to = np.argsort(steps) + 1
        self.steps = steps[self.leads_to - 1]
        self.node_costs = np.array([self.pieces.get(p, (inf, 0))[0] for p in nodes])
        self.node_ids = np.array([self.pieces.get(p, (inf, 0))[1] for p in nodes], np.int32)
        self._forget()
        self.passed, self.least, self.second, self.came = "", [0], [inf], [(0, 0)]
        self.others = lru_cache(maxsize=REMEMBERED_WORDS // 10)(self._others)

    def _spelled(self, char: str) -> tuple[int, tuple[int, ...]]:
        raw = char.encode("utf-8", "replace")
        return self.byte_cost * len(raw), tuple(self.byte_ids[b] for b in raw)

    def steps_to(self, text: str, end: int) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        """The last pieces of ``text[:end]`` as (where it starts, cost, ids)."""
        for start in range(end - 1, -1, -1):
            if (found := self.endings.get(text[start:end])) is None:
                break
            if found:
                yield start, found[0], (found[1],)
        if text[end - 1] not in self.pieces:
            yield end - 1, *self._spelled(text[end - 1])

    def forward(self, text: str) -> tuple[int, float]:
        """Viterbi pass: the least and the second-least cost of all of ``text``.

        Leaves the least cost of every prefix in ``self.least`` and its last step in ``self.came``. What the
        text before had in common with this one is not computed again, so sorted texts go fast.
        """
        get, pieces, before = self.endings.get, self.pieces, self.passed
        least, second, came = self.least, self.second, self.came
        same = 0
        for x, y in zip(before, text):
            if x != y:
                break
            same += 1
        del least[same + 1:], second[same + 1:], came[same + 1:]
        self.passed = text
        for end in range(same + 1, len(text) + 1):
            low = next_low = float("inf")
            by = (0, 0)
            for start in range(end - 1, -1, -1):
                if (found := get(text[start:end])) is None:
                    break
                if found:
                    more, piece = found
                    cost = least[start] + more
                    if cost < low:
                        next_low, low, by = min(low, second[start] + more), cost, (start, piece)
                    elif cost < next_low:
                        next_low = cost
            if text[end - 1] not in pieces:
                more, spelled = self._spelled(text[end - 1])
                cost = least[end - 1] + more
                if cost < low:
                    next_low, low, by = min(low, second[end - 1] + more), cost, (end - 1, spelled)
                elif cost < next_low:
                    next_low = cost
            least.append(low)
            second.append(next_low)
            came.append(by)
        return least[-1], second[-1]

    def best_first(self, text: str) -> Iterator[tuple[int, tuple[int, ...]]]:
        """A* from the end of ``text``: its segmentations ``(cost, ids)``, cheapest first."""
        self.forward(text)
        ahead = list(self.least)
        heap, order, visits = [(ahead[-1], len(text), 0, 0, None)], 0, {}
        while heap:
            _, end, _, cost, tail = heappop(heap)
            if end == 0:
                ids: list[int] = []
                while tail:
                    ids += tail[0]
                    tail = tail[1]
                yield cost, tuple(ids)
                continue
            visits[end] = visits.get(end, 0) + 1
            if visits[end] > self.n_best:  # no worse way on from here can be among the n best
                continue
            for start, more, ids_here in self.steps_to(text, end):
                order += 1
                heappush(heap, (cost + more + ahead[start], start, order, cost + more, (ids_here, tail)))

    def forward_each(self, words: list[str]) -> Passed:
        """``forward`` for one word after the other, whatever their length and characters."""
        costs, counts, all_ids = [], [], array("i")
        for text in words:
            costs.append(self.forward(text))
            ids: list[int] = []
            end = len(text)
            while end:
                end, piece = self.came[end]
                ids += (piece,) if isinstance(piece, int) else piece[::-1]
            all_ids.extend(reversed(ids))
            counts.append(len(ids))
        least, second = np.array(costs, float).reshape(-1, 2).T
        return least, second, np.array(counts, np.int64), np.array(all_ids, np.int32)

    def forward_together(self, words: list[str]) -> Passed:
        """``forward`` for many short words side by side; each of their characters must be a piece."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(sizes) - sizes
        text = np.frombuffer("".join([w + self.apart for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        place = np.arange(len(text)) - np.repeat(starts, sizes)
        # All pieces in the words, found by going down the tree from every character at once.
        at, node, found = np.arange(len(text)), np.zeros(len(text), np.int64), []
        while len(at):
            step = node << 21 | text[at]
            i = np.searchsorted(self.steps, step)
            there = np.flatnonzero(self.steps[i] == step)
            at, node = at[there] + 1, self.leads_to[i[there]]
            whole = np.flatnonzero(self.node_costs[node] < inf)
            found.append((at[whole], node[whole]))
        ends, nodes = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (at, node)
        lengths = np.repeat(np.arange(len(found)) + 1, [len(x) for x, _ in found])
        # By place in the word, then by length: pieces of one group end in different words.
        order = np.argsort(place[ends].astype(np.uint16), kind="stable")
        ends, nodes, lengths = ends[order], nodes[order], lengths[order]
        costs, groups = self.node_costs[nodes], np.flatnonzero(np.diff(place[ends] << 32 | lengths, prepend=-1, append=-1))
        least, second, came = np.full(len(text), inf), np.full(len(text), inf), np.zeros(len(text), np.int64)
        least[starts] = 0
        for a, b in pairwise(groups.tolist()):
            end, more = ends[a:b], costs[a:b]
            start = end - lengths[a]
            cost, low = least[start] + more, least[end]
            better = cost < low
            second[end] = np.where(better, np.minimum(low, second[start] + more), np.minimum(second[end], cost))
            least[end] = np.minimum(low, cost)
            came[end[better]] = np.flatnonzero(better) + a
        last = at = starts + sizes - 1
        chosen = np.zeros(len(text), bool)
        while len(at):
            chosen[at] = True
            at = at - lengths[came[at]]
            at = at[place[at] > 0]
        before = np.cumsum(chosen)
        return least[last], second[last], before[last] - before[starts], self.node_ids[nodes[came[chosen]]]

    def _forget(self) -> None:
        #: Words by number and their numbers; a word gets the next one when it is first looked up.
        self.words: list[str] = []
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.facts, self.ids = np.empty(0, _WORD), np.empty(0, np.int32)

    def _learn(self) -> None:
        """Find the segmentations of all words that got a number since the last call."""
        new = list(islice(self.known, len(self.words), None))
        short = np.fromiter((len(w) <= SHORT_WORD and self.letters.issuperset(w) for w in new), bool, len(new))
        rest = sorted(np.flatnonzero(~short).tolist(), key=new.__getitem__)
        facts = np.empty(len(new), _WORD)
        for forward, chosen in ((self.forward_together, np.flatnonzero(short).tolist()), (self.forward_each, rest)):
            if chosen:
                words = [new[i] for i in chosen]
                facts[chosen] = self._facts(words, *forward(words))
        self.facts = np.concatenate([self.facts, facts])
        self.words += new

    def _facts(self, words: list[str], least: np.ndarray, second: np.ndarray, n: np.ndarray, cheapest: np.ndarray) -> np.ndarray:
        """What to know of ``words`` after their forward pass; their ids are added to all ids."""
        encoded = self.model.encode([self.apart + w for w in words], num_threads=1)
        sizes = np.fromiter(map(len, encoded), np.int64, len(words))
        facts = np.empty(len(words), _WORD)
        facts["cost"], facts["gap"], facts["n"], facts["own_n"] = least, second - least, n, sizes - self.apart_ids
        facts["at"] = len(self.ids) + np.cumsum(n) - n
        facts["own_at"] = len(self.ids) + len(cheapest) + np.cumsum(sizes) - facts["own_n"]
        self.ids = np.concatenate([self.ids, cheapest, np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())])
        same = n == facts["own_n"]
        alike = np.flatnonzero(same)
        differ = _runs(self.ids, facts["at"][alike], n[alike]) != _runs(self.ids, facts["own_at"][alike], n[alike])
        same[np.repeat(alike, n[alike])[differ]] = False
        # The encoder reads some characters as others (a "▁" as a space); such words keep their exact spelling.
        unlike = np.flatnonzero(~same)
        other = facts[unlike]
        exact = pa.array([words[i].encode("utf-8", "replace") for i in unlike.tolist()], pa.large_binary())
        same[unlike] = pc.not_equal(self._spell(_lists(other["own_n"], _runs(self.ids, other["own_at"], other["own_n"]))), exact).to_numpy(False)
        facts["own_at"][same], facts["own_n"][same] = facts["at"][same], n[same]
        return facts

    def _others(self, text: str) -> list[tuple[int, tuple[int, ...]]]:
        """The next-best segmentations of a word as (extra cost, ids)."""
        least, _, at, n, _, _ = self.facts[self.known[text]].tolist()
        best = tuple(self.ids[at:at + n].tolist())
        found = [(cost - int(least), ids) for cost, ids in islice(self.best_first(text), self.n_best)]
        return [x for x in found if x[1] != best][:self.n_best - 1]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, list[dict], list[dict]]]:
        """For each text the model's own ids, the changes that make them the most probable segmentation, and the
        ``n_best`` most probable ones as changes to that."""
        ids, likeliest, ranked = self.encode_column(texts)
        return list(zip((i.values.to_numpy() for i in ids), likeliest.to_pylist(), ranked.to_pylist(), strict=True))

    def encode_column(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array, pa.Array]:
        """What ``encode`` finds, as columns; a null text has null results."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        cut = [np.fromiter(map(self.known.__getitem__, self.words_of(" " + t) if t else ()), np.int64) for t in texts]
        self._learn()
        words = np.concatenate([np.empty(0, np.int64), *cut])
        facts, sizes = self.facts[words], np.array([len(c) for c in cut], np.int64)
        bounds = _bounds(sizes)
        missing = np.array([t is None for t in texts], bool)
        own_before, before = _bounds(facts["own_n"]), _bounds(facts["n"])
        ids = _lists(np.diff(own_before[bounds]), _runs(self.ids, facts["own_at"], facts["own_n"]), missing)
        unlike = np.flatnonzero(facts["at"] != facts["own_at"])
        changed = facts[unlike]
        at = own_before[unlike] - np.repeat(own_before[bounds[:-1]], sizes)[unlike]
        new_ids = _lists(changed["n"], _runs(self.ids, changed["at"], changed["n"]))
        changes = pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(changed["own_n"], pa.int32()), new_ids], fields=list(_CHANGES.value_type))
        ranked = [None if none else self._ranked(words[a:b], facts[a:b], before[a:b] - before[a])
                  for none, (a, b) in zip(missing.tolist(), pairwise(bounds.tolist()), strict=True)]
        return ids, _lists(np.diff(np.searchsorted(unlike, bounds)), changes, missing), pa.array(ranked, _SEGMENTATIONS)

    def _ranked(self, words: np.ndarray, facts: np.ndarray, before: np.ndarray) -> list[dict]:
        """The most probable segmentations of a text; ``before`` counts the cheapest ids before each word."""
        # Only the n - 1 words with the cheapest exchange can differ from the best in the n best texts.
        ranked: list[tuple[int, tuple[tuple[int, tuple[int, ...]], ...]]] = [(0, ())]
        for i in np.argsort(facts["gap"], kind="stable")[:self.n_best - 1].tolist():
            others = self.others(self.words[words[i]])
            ranked = nsmallest(self.n_best, [*ranked, *((extra + more, (*chosen, (i, ids))) for extra, chosen in ranked for more, ids in others)])
        cost = int(facts["cost"].sum())
        return [{"log_prob": -(cost + extra) / UNIT, "changes": [
            {"at": int(before[i]), "removed": int(facts["n"][i]), "ids": ids} for i, ids in sorted(chosen)]} for extra, chosen in ranked]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before the first word."""
        return b"".join(map(self.as_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")

    def decode_column(self, ids: pa.ListArray) -> pa.Array:
        """What ``decode`` gives for every list of ``ids``, in UTF-8; null ids have a null text."""
        return pc.replace_substring_regex(self._spell(ids), r"\A ", "")

    def _spell(self, ids: pa.ListArray) -> pa.Array:
        pieces = pa.ListArray.from_arrays(ids.offsets, self.spelled.take(ids.values), mask=ids.is_null())
        return pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after the other."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _bounds(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)])


def _lists(sizes: np.ndarray, values: np.ndarray | pa.Array, missing: np.ndarray | None = None) -> pa.ListArray:
    """``values`` as lists of these sizes, one after the other; ``missing`` ones are null."""
    return pa.ListArray.from_arrays(pa.array(_bounds(sizes), pa.int32()), pa.array(values), mask=None if missing is None else pa.array(missing))


def change(ids: Sequence[int], changes: Sequence) -> list[int]:
    """``ids`` after ``changes``, as dictionaries or rows: at piece ``at``, ``removed`` pieces give way to others."""
    out, done = [], 0
    for c in changes:
        out += [*ids[done:c["at"]], *c["ids"]]
        done = c["at"] + c["removed"]
    return [*out, *ids[done:]]


def _vocabulary(model: sentencepiece.SentencePieceProcessor) -> tuple[str, ...]:
    """The pieces by id; control pieces as empty texts."""
    return tuple("" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else model.id_to_piece(i)
                 for i in range(model.get_piece_size()))


def read_model(model_file: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in ``TOKENIZER_DIR``."""
    return Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``TEXTS_AT_ONCE`` at a time: the results of a text take far more memory than the text."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


@lru_cache(maxsize=2)
def _lattice(model: bytes, n_best: int) -> Lattice:
    return Lattice(model, n_best)


def encode(docs: DataFrame, *keep: str, text: str = "text", model_file: str | None = None, n_best: int = 3) -> DataFrame:
    """Columns ``keep`` of every document with its pieces.

    ``ids`` are those of the model's own encoder, to train or prompt a model with. Only a character that the encoder would
    change is spelled out in bytes instead, so that ``ids`` decode to the exact text; ``decoded_equal`` tells whether they do.
    ``likeliest`` holds the changes that turn ``ids`` into the most probable segmentation, with probabilities from the ranks of
    the pieces. ``segmentations`` lists the ``n_best`` most probable ones, best first: each has its log-probability and its
    ``changes`` to the most probable one. The function ``change`` applies either.

    An empty text has no ids; a null text has null results. Whole texts are encoded, whatever their length. The model file, by
    default one in ``TOKENIZER_DIR``, is read on the driver.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_model(model_file))
    source = docs.select(*(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)), F.col(f"`{text}`").cast("string").alias("text"))
    changes = "array<struct<at: int, removed: int, ids: array<int>>>"
    added = f"ids array<int>, likeliest {changes}, segmentations array<struct<log_prob: double, changes: {changes}>>, decoded_equal boolean"
    schema = source.drop("text").schema
    for field in spark.createDataFrame([], added).schema:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(shared.value, n_best)
        for batch in _few_texts(batches):
            texts = batch.column("text")
            results = lattice.encode_column(texts.to_pylist())
            equal = pc.equal(lattice.decode_column(results[0]), texts.cast(pa.large_binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *results, equal], names=schema.names)

    return source.mapInArrow(run, schema).withColumnsRenamed({f"k{i}": c for i, c in enumerate(keep)})


def decode(encoded: DataFrame, ids: str = "ids", into: str = "text", model_file: str | None = None) -> DataFrame:
    """``encoded`` with the column ``into`` made from the piece ids; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.pandas_udf("string")
    def text_of(column):
        lattice = _lattice(shared.value, 1)
        return column.map(lambda i: None if i is None else lattice.decode(i))

    return encoded.withColumn(into, text_of(F.col(f"`{ids}`")))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document of the corpus, with its three most probable segmentations."""
    return encode(table(spark, tables_dir, "documents"), "doc_id")
