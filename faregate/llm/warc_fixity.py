"""Audit copies of WARC files with hash trees: compare roots, then look only where they differ.

Records are laid out one after another in numbered files. Each file is cut into ranges of offsets; the records of a
range are hashed in their order, then neighbouring ranges together, up to one root per file. A copy is cut before the same records as
the original, not at the same offsets, so a lost or shortened record leaves the ranges after it as they were. Copies with equal
roots hold equal records in equal order; otherwise only unequal branches are followed down to the records.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.shared import stored

#: Bytes of a WARC file, of the range of offsets in one leaf of its tree, and branches of each node above.
FILE_BYTES = 64 << 20
RANGE_BYTES = 256 << 10
BRANCHES = 8


def record_bytes(url: Column, content: Column) -> Column:
    """A page as a WARC resource record; a null address or content is written as empty."""
    body = F.encode(F.coalesce(content, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def lay_out(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", content: str = "html",
            files: int | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """File, offset, length and SHA-256 of the WARC record of every page: ``(file, offset, length, id, sha256)``.

    A page's file follows from its id and address, and its place there too, so copies of the same pages are
    laid out alike; repeated pages follow one another. Pass the first copy's number of ``files`` for the others.
    """
    record = record_bytes(F.col(f"`{url}`"), F.col(f"`{content}`"))
    hashed = stored(pages.select(
        F.col(f"`{page_id}`").alias("id"), F.xxhash64(F.col(f"`{page_id}`"), F.col(f"`{url}`")).alias("place"), record.alias("record"),
    ).select("id", "place", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("sha256")), "warc-records")
    if files is None:
        files = max(1, ceil((hashed.agg(F.sum("length")).first()[0] or 0) / file_bytes))
    before = Window.partitionBy("file").orderBy("place", "id", "sha256").rowsBetween(Window.unboundedPreceding, -1)
    placed = hashed.withColumn("file", F.pmod("place", F.lit(files)).cast("int"))
    return stored(placed.select(
        "file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "id", "sha256"), "warc-layout")


def _numbered(records: DataFrame, *keys: str) -> DataFrame:
    return records.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy("offset")))


def cut_alike(original: DataFrame, copy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both copies with ``node``, the range that each record lies in.

    A range starts with the same record in both. If the copy lacks that record, its range goes on from the one before.
    """
    order = Window.partitionBy("file").orderBy("offset")
    ours = _numbered(original, "file", "id").withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
    starts = ours.withColumn("last", F.lag("node").over(order)).where("last IS NULL OR last != node").select(
        F.col("file").alias("of_file"), F.col("id").alias("of_id"), F.col("nth").alias("of_nth"), "node")
    begins = (F.col("file") == F.col("of_file")) & F.col("id").eqNullSafe(F.col("of_id")) & (F.col("nth") == F.col("of_nth"))
    latest = F.last("node", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    theirs = _numbered(copy, "file", "id").join(starts, begins, "left").withColumn("node", F.coalesce(latest, F.lit(0)))
    return tuple(stored(r.select(*original.columns, "node"), "warc-ranges") for r in (ours, theirs))


def hash_tree(records: DataFrame, leaves: int) -> list[DataFrame]:
    """Node hashes ``(file, node, hash)`` of each level, from the ranges of a file up to its root."""
    def joined(place: str, *parts: str) -> Column:
        in_order = F.array_sort(F.collect_list(F.struct(place, F.concat_ws(":", *parts).alias("part"))))
        return F.sha2(F.array_join(in_order["part"], ","), 256).alias("hash")

    levels = [stored(records.groupBy("file", "node").agg(joined("offset", "sha256", "id")), "warc-tree")]
    while leaves > 1:
        leaves = ceil(leaves / BRANCHES)
        above = levels[-1].groupBy("file", F.floor(F.col("node") / BRANCHES).alias("parent")).agg(joined("node", "node", "hash"))
        levels.append(above.withColumnRenamed("parent", "node"))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    other = right.withColumnRenamed(value, "theirs")
    return left.join(other, keys, "full_outer").where(~F.col(value).eqNullSafe(F.col("theirs")))


def damaged_records(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Records of ``copy`` that differ from ``original``: ``(file, offset, length, id, fault)``.

    Both come from ``lay_out`` with the same number of files. ``fault`` is ``changed``, ``missing``, ``unexpected`` or ``moved``.
    Records are matched by file and id wherever they start; place and length are those of the original, for unexpected
    records those of the copy. Sound records are ``moved`` if they stand in another order than the original's. Equal copies, also two
    empty ones, give no rows.
    """
    leaves = int(original.agg(F.max("offset")).first()[0] or 0) // RANGE_BYTES + 1
    original, copy = cut_alike(original, copy)
    trees = hash_tree(original, leaves), hash_tree(copy, leaves)
    open_nodes = None
    for ours, theirs in zip(*(reversed(t) for t in trees), strict=True):
        if open_nodes is not None:
            parents = open_nodes.select("file", F.col("node").alias("parent"))
            ours, theirs = (
                t.withColumn("parent", F.floor(F.col("node") / BRANCHES)).join(parents, ["file", "parent"], "left_semi").drop("parent")
                for t in (ours, theirs))
        open_nodes = stored(_differing(ours, theirs, ["file", "node"], "hash").select("file", "node"), "warc-differences")
    # A missing id can't be joined on, so each id is compared with a mark of whether there is one.
    inside = [
        _numbered(r.join(open_nodes, ["file", "node"], "left_semi"), "file", "id", "sha256")
        .select("file", F.col("id").isNull().alias("no_id"), F.coalesce("id", F.lit(0).cast(r.schema["id"].dataType)).alias("key"),
                "sha256", "nth", "offset", F.struct("offset", "length", "id").alias("record"))
        for r in (original, copy)
    ]
    same = ["file", "no_id", "key", "sha256", "nth"]
    ours, theirs = (
        _numbered(a.join(b.select(same), same, "left_anti").drop("nth"), "file", "no_id", "key").select("file", "no_id", "key", "nth", "record")
        for a, b in (inside, inside[::-1]))
    sound = inside[0].join(inside[1].select(*same, F.col("offset").alias("their_offset")), same)
    places = [F.row_number().over(Window.partitionBy("file").orderBy(c)) for c in ("offset", "their_offset")]
    moved = sound.select("file", "record", places[0].alias("place"), places[1].alias("their_place")).where("place != their_place").select(
        "file", "record.*", F.lit("moved").alias("fault"))
    found = F.coalesce("record", "theirs")
    return moved.unionByName(ours.join(theirs.withColumnRenamed("record", "theirs"), ["file", "no_id", "key", "nth"], "full_outer").select(
        "file", found["offset"].alias("offset"), found["length"].alias("length"), found["id"].alias("id"),
        F.when(F.col("theirs").isNull(), "missing").when(F.col("record").isNull(), "unexpected").otherwise("changed").alias("fault")))
