"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are sums, so a batch of changes needs no look at the corpus: an inserted document counts
once, a deleted one minus once, a revised one minus its old and plus its new text. Each batch is
committed as a small table under its own name; committing it again changes nothing. From time to time the
committed batches are added up in a snapshot, so reading the totals never takes more than a few small tables.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.sources.publish import exists, publish_folder, subfolders

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What that pattern takes for white space. It fails on very long runs, so those are cut out before.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Batches that are read one by one before they go into a snapshot.
BATCHES_APART = 50
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(tokenizer, text: str) -> int:
    """Tokens of a text, equal to what the tokenizer's own pattern and merges give.

    The pattern makes one piece of a run of white space, but leaves the last blank before a word to that word.
    """
    n = start = 0
    for run in _BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        n += len(tokenizer.encode_ordinary(text[start:run.start()])) + len(tokenizer._encode_single_piece(text[run.start():end]))
        start = end
    return n + len(tokenizer.encode_ordinary(text[start:]))


def count_changes(changes: DataFrame, *, sign: str = "sign", text: str = "text", lang: str = "lang", source: str = "source",
                  ranks_file: str | None = None) -> DataFrame:
    """What a batch of signed documents adds to the totals, one row per source, language and tokenizer.

    ``sign`` is 1 for a text that comes and -1 for one that goes; rows with another or no sign count as many
    times as it says, or not at all. A null text is a document without tokens. Null sources and languages are
    groups of their own. The tokenizer is a file of merge ranks, by default one in ``TOKENIZER_DIR``; its name in the totals ends
    in a digest of the content, so a changed file is another tokenizer.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        content = file.read()
    version = f"{os.path.basename(path).rpartition('.')[0]}-{hashlib.sha256(content).hexdigest()[:12]}"
    ranks = changes.sparkSession.sparkContext.broadcast({base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())})

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        tokenizer = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for texts in batches:
            yield pd.Series([count_tokens(tokenizer, t) if t else 0 for t in texts], dtype="int64")

    weight = F.coalesce(F.col(f"`{sign}`").cast("long"), F.lit(0))
    counted = changes.select(F.col(f"`{source}`").alias("source"), F.col(f"`{lang}`").alias("lang"), weight.alias("weight"), tokens(F.col(f"`{text}`")).alias("n"))
    return counted.groupBy("source", "lang").agg(
        F.sum("weight").alias("documents"), F.sum(F.col("weight") * F.col("n")).alias("tokens"),
    ).select("source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens")


def commit_batch(spark: SparkSession, rollup: str, batch: str, changes: DataFrame, **options) -> bool:
    """Add a batch to the totals stored below ``rollup``; False if that batch is already in.

    The batch is written aside and published by one rename, so a job that dies before leaves no trace
    in the totals and can simply run again.
    """
    final = f"{rollup}/batches/{batch}"
    if exists(spark, final):
        return False
    written = f"{rollup}/attempts/{uuid.uuid4().hex}"
    count_changes(changes, **options).coalesce(1).write.parquet(written)
    published = publish_folder(spark, written, final)
    if len(_batches(spark, rollup)[1]) > BATCHES_APART:
        add_up(spark, rollup)
    return published


def _batches(spark: SparkSession, rollup: str) -> tuple[str | None, list[str]]:
    """Folder of the newest snapshot, if there is one, and the names of the batches that it lacks."""
    names, snapshots = subfolders(spark, f"{rollup}/batches"), subfolders(spark, f"{rollup}/snapshots")
    if not snapshots:
        return None, names
    newest = f"{rollup}/snapshots/{snapshots[-1]}"
    inside = {r["batch"] for r in spark.read.parquet(f"{newest}/batches").collect()}
    return newest, [name for name in names if name not in inside]


def add_up(spark: SparkSession, rollup: str) -> None:
    """Put all batches committed so far into a new snapshot; of two jobs that do so at once, one succeeds."""
    newest, apart = _batches(spark, rollup)
    number = int(newest.rpartition("/")[2]) + 1 if newest else 1
    written = f"{rollup}/attempts/{uuid.uuid4().hex}"
    inside = spark.createDataFrame([(name,) for name in apart], "batch string")
    if newest:
        inside = inside.unionByName(spark.read.parquet(f"{newest}/batches"))
    inside.coalesce(1).write.parquet(f"{written}/batches")
    _sums(spark, rollup, newest, apart).coalesce(1).write.parquet(f"{written}/totals")
    publish_folder(spark, written, f"{rollup}/snapshots/{number:08d}")


def _sums(spark: SparkSession, rollup: str, snapshot: str | None, apart: list[str]) -> DataFrame:
    parts = [f"{rollup}/batches/{name}" for name in apart] + ([f"{snapshot}/totals"] if snapshot else [])
    every = spark.read.schema(TOTALS).parquet(*parts) if parts else spark.createDataFrame([], TOTALS)
    return every.groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all committed batches."""
    return _sums(spark, rollup, *_batches(spark, rollup)).where("documents != 0 OR tokens != 0")
