"""Mix the sources of a corpus to target weights that change during training.

Each source has a weight schedule over training time, from 0 to 1. Its area sets the source's share
of all words; its shape sets when they are used. A document's place in its source, counted in
words, is one value of the source's cumulative demand, and the time at which the demand reaches this
value is the document's training position. Sorting by position gives the training order.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregate.llm.shared import SPACES, stored, table

#: Knots ``(time, weight)`` of each schedule, linear in between. In order of their names, sources take
#: the first, second and third schedule, and so on again. The areas are 3, 1 and 2.
Schedule = tuple[tuple[float, float], ...]
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 4.5), (1.0, 1.5)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 1.0), (0.5, 2.0), (1.0, 3.0)),
)
#: Words of the mix as a share of all words, and how often a source may be repeated at most.
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
#: Each source's documents are summed up in 2 ** 10 ranges of their sort key, so no task gets a whole source.
RANGE_BITS = 10


def area(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pairwise(schedule))


def _time_of(demand: Column, schedule: Schedule) -> Column:
    """When the schedule's cumulative demand, as a share of all of it, reaches ``demand``."""
    whole, before, out = area(schedule), 0.0, F.lit(None).cast("double")
    pieces = []
    for (t0, w0), (t1, w1) in pairwise(schedule):
        wanted = (demand - before) * whole
        # The demand since t0 is w0 * u + slope * u * u; this form of the root also holds for slope 0.
        slope = (w1 - w0) / (2 * (t1 - t0))
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 4 * slope * wanted, F.lit(0.0)))
        after = F.when(wanted <= 0, F.lit(t0)).otherwise(F.least(t0 + 2 * wanted / (w0 + root), F.lit(t1)))
        before += (t1 - t0) * (w0 + w1) / 2 / whole
        pieces.append((before, after))
    for end, after in reversed(pieces):
        out = F.when(demand < end, after).otherwise(F.coalesce(out, after))
    return out


def source_targets(sizes: DataFrame, schedules: tuple[Schedule, ...], share: float, most: float) -> DataFrame:
    """Target words of each source from ``sizes(source, source_size)``, one row per source.

    Targets follow the weights and stop at ``most`` times the source's size. What is cut off goes to
    the others by weight: target = least(limit, level * weight), and the one level that uses up
    the whole mix is the highest of those found by filling the sources that saturate first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.lit(None).cast("double")
    for i, schedule in enumerate(schedules):
        weight = F.when(F.col("schedule") == i, F.lit(float(area(schedule)))).otherwise(weight)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    level = (
        (share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    )
    return (
        sizes.withColumn("schedule", F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedules))))
        .withColumn("weight", weight)
        .withColumn("most", most * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "schedule", "target")
    )


def plan_mix(docs: DataFrame, *keep: str, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             schedules: tuple[Schedule, ...] = SCHEDULES, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """One row per document: how much of it the mix takes, and when.

    Returns ``keep``, ``size`` (words; 0 for a null text), ``source_size``, ``target``, ``taken`` and
    ``positions``, the training times at which the document starts, one for each time it is used. The
    document on which a source's target runs out counts only with the words that still fit. Documents
    without words are never taken. A null source is a source of its own, the last one. Within a source
    the order comes from a hash of id and text, so reruns agree; repeated rows count each.
    """
    sized = stored(docs.select(
        *(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)), F.col(f"`{source}`").alias("source"),
        F.size(F.array_remove(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), SPACES), "")).cast("long").alias("size"),
        F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("key"),
    ).withColumn("range", F.shiftright("key", 64 - RANGE_BITS)), "mixing")

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.withColumn("range_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .withColumnsRenamed({"source": "s", "range": "r"}).drop("words")
        .join(sources, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    )
    in_range = Window.partitionBy("source", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("in_range", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .withColumn("start", F.col("range_start") + F.col("in_range"))
    )

    wanted = F.round("target").cast("long")
    taken, positions = F.lit(0).cast("long"), []
    for repeat in range(ceil(most)):
        begins = F.col("start") + repeat * F.col("source_size")
        words = F.greatest(F.least(wanted - begins, F.col("size")), F.lit(0))
        taken = taken + words
        time = F.lit(None).cast("double")
        for i, schedule in enumerate(schedules):
            time = F.when(F.col("schedule") == i, _time_of(begins / F.col("target"), schedule)).otherwise(time)
        positions.append(F.when(words > 0, time))
    return placed.select(
        *(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)), "size", "source_size", "target",
        taken.alias("taken"), F.filter(F.array(*positions), lambda t: t.isNotNull()).alias("positions"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``.

    A document that the mix uses twice comes twice; one that it does not use is left out. Texts stay
    whole, also where a source's target ends within one.
    """
    given = {"id": doc_id, "text": text, "source": source}
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(F.col(f"`{c}`").alias(name) for name, c in given.items()),
                        F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("key"))
    # Rows that repeat id and text share a key: one of them stands for all, and their uses are joined to it.
    uses = plan_mix(keyed, "key", doc_id="id", **options).select(F.col("key").alias("of_key"), F.explode("positions").alias("position"))
    rows = keyed.select("row", "key").dropDuplicates(["key"]).join(uses, F.col("key") == F.col("of_key"))
    return rows.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix takes, in training order; documents it leaves out come last."""
    plan = plan_mix(table(spark, tables_dir, "documents"), "doc_id")
    # All documents left out share the position null; the id deals them to many tasks.
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
