"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in Spark expression over the whole text, so the filter is a map
over the documents with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.shared import SPACES, WORD, table

#: Very common words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "was", "for", "with", "this", "are",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "nicht", "ein", "zu", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "pour", "dans",
    "el", "los", "las", "del", "en", "y", "por", "con", "para", "su", "una", "se",
)


@dataclass(frozen=True)
class Threshold:
    """A document breaks the rule when ``measure`` lies outside ``least`` to ``most``."""

    rule: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Rejected whatever the threshold table says: under 50 words, or over half of them in repeats.
BASE_MIN_WORDS = 50
BASE_MAX_REPEATED_PERCENT = 50

THRESHOLDS = (
    Threshold("word length", "mean_word_chars", 2.0, 12.0),
    Threshold("symbols", "symbols_per_word", most=0.1),
    Threshold("exclamations", "exclamations_per_word", most=0.3),
    Threshold("stop words", "stop_words_per_word", least=0.02),
    Threshold("repeated lines", "repeated_line_share", most=0.5),
    Threshold("cut-off lines", "ellipsis_line_share", most=0.3),
)


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def _count(items: Column, test) -> Column:
    return F.size(F.filter(items, test)).cast("long")


def _words_in_repeats(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in ``words``.

    Windows are compared by 64-bit hash. Most texts repeat none, which their distinct hashes show.
    In the others, sorting brings equal windows together, and the sorted positions of the
    repeated ones tell how many words they cover.
    """
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def repeated(ordered: Column) -> Column:
        def same(k: Column, x: Column) -> Column:
            return F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))

        return F.filter(ordered, lambda x, k: same(k - 1, x) | same(k + 1, x))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            _with(ordered, lambda o: _with(F.sort_array(F.transform(repeated(o), lambda x: x["i"])), covered)))

    return _with(hashes, count)


def _measures(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _count(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")).alias("n_ellipsis_lines"),
        )

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count(words, lambda w: F.lower(w).isin(*STOP_WORDS)).alias("n_stop_words"),
            _words_in_repeats(words).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return F.struct(
        _with(F.array_remove(F.split(text, SPACES), ""), of_words).alias("words"),
        _with(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )


def _base_failed(m: Column) -> Column:
    n_words = m["words"]["n_words"]
    return (n_words < BASE_MIN_WORDS) | (100 * m["words"]["n_repeat_words"] > BASE_MAX_REPEATED_PERCENT * n_words)


def _broken(m: Column, thresholds: tuple[Threshold, ...]) -> Column:
    """Names of the rules that a document breaks, in the order of the table."""
    words, lines = F.greatest(m["words"]["n_words"], F.lit(1)), F.greatest(m["lines"]["n_lines"], F.lit(1))
    measures = {
        "mean_word_chars": m["words"]["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "exclamations_per_word": m["n_exclamations"] / words,
        "stop_words_per_word": m["words"]["n_stop_words"] / words,
        "repeated_line_share": m["lines"]["n_dup_lines"] / lines,
        "ellipsis_line_share": m["lines"]["n_ellipsis_lines"] / lines,
    }
    tests = [F.lit(None).cast("string")]
    for t in thresholds:
        outside = F.lit(False)
        if t.least is not None:
            outside = outside | (measures[t.measure] < t.least)
        if t.most is not None:
            outside = outside | (measures[t.measure] > t.most)
        tests.append(F.when(outside, F.lit(t.rule)))
    return F.array_compact(F.array(*tests))


def measure_quality(docs: DataFrame, *keep: str, text: str = "text",
                    thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Columns ``keep`` of every document with its counts, the rules it breaks and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept`` and ``broken_rules``. A null text counts as empty and fails for
    having too few words. Repeated rows are judged one by one; an empty table gives no rows.
    Other columns of ``docs`` are never read, whatever their names.
    """
    m = F.col("m")
    return (
        docs.select(*(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)), _measures(F.col(f"`{text}`")).alias("m"))
        .select(
            *(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)),
            m["words"]["n_words"].alias("n_words"), m["words"]["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"), m["lines"]["n_dup_lines"].alias("n_dup_lines"),
            m["words"]["n_repeat_words"].alias("n_repeat_words"), _base_failed(m).alias("base_failed"),
            (~_base_failed(m) & (F.size(_broken(m, thresholds)) == 0)).alias("kept"),
            _broken(m, thresholds).alias("broken_rules"),
        )
    )


def keep_good_documents(docs: DataFrame, text: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns unchanged."""
    return docs.where(_with(
        _measures(F.col(f"`{text}`")), lambda m: ~_base_failed(m) & (F.size(_broken(m, thresholds)) == 0)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of the corpus."""
    return measure_quality(table(spark, tables_dir, "documents"), "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")
