"""From fetched pages to monthly-file references.

``extract_links`` lists the ``href`` of every anchor of every page, ``filter_links``
keeps those naming a monthly file of a dataset family, and ``parse_file_refs`` splits
them into dataset, year and month, dates them to the first of the month and gives
their landing path.  All of it is built-in Spark expressions; no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.dates import first_of_month
from faregate.functions.html import anchor_hrefs
from faregate.operators.schema import col


def _patterns(patterns: str | Sequence[str]) -> list[str]:
    return [patterns] if isinstance(patterns, str) else list(patterns)


def extract_links(
    pages: DataFrame,
    html: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
    partitions: int | None = None,
) -> DataFrame:
    """One row per anchor with an ``href``: ``(*keep, pos, href)``, ``pos`` counting from 0 per page.

    Pages with NULL html give no rows; repeated links stay; values are neither trimmed
    nor resolved against the page URL.  Scanning HTML is CPU-bound while a table of
    pages is small on disk; ``partitions`` first spreads it by a hash of the kept columns.
    """
    if partitions:
        pages = pages.repartition(partitions, *[col(k) for k in keep])
    return pages.select(*[col(k) for k in keep], F.posexplode(anchor_hrefs(col(html))).alias("pos", "href"))


def _group(href: Column, patterns: list[str], group: int) -> Column:
    return F.coalesce(*[F.when(href.rlike(p), F.regexp_extract(href, p, group)) for p in patterns])


def matches_any(href: Column, patterns: str | Sequence[str]) -> Column:
    """True when any pattern occurs in ``href`` (case-sensitive, unanchored search)."""
    found = [href.rlike(p) for p in _patterns(patterns)]
    out = found[0]
    for f in found[1:]:
        out = out | f
    return out


def filter_links(links: DataFrame, patterns: str | Sequence[str], href: str = "href") -> DataFrame:
    """Keep links in which one of ``patterns`` occurs; ``dataset`` is group 1 of the first that does."""
    pats = _patterns(patterns)
    h = col(href)
    return links.filter(matches_any(h, pats)).withColumn("dataset", _group(h, pats, 1))


def parse_file_refs(links: DataFrame, patterns: str | Sequence[str], href: str = "href") -> DataFrame:
    """Keep family links and split them into ``dataset, year, month, file_month, rel_path``.

    Groups 1-3 of the matching pattern give dataset, year and month as text (the month
    keeps its leading zero); ``rel_path`` is ``dataset/year/month.parquet``;
    ``file_month`` is the first of that month, NULL for a month outside 01-12, which
    marks the reference invalid instead of failing the job.
    """
    pats = _patterns(patterns)
    h = col(href)
    dataset, year, month = (_group(h, pats, g) for g in (1, 2, 3))
    return links.filter(matches_any(h, pats)).select(
        "*",
        dataset.alias("dataset"),
        year.alias("year"),
        month.alias("month"),
        first_of_month(year, month).alias("file_month"),
        F.concat(dataset, F.lit("/"), year, F.lit("/"), month, F.lit(".parquet")).alias("rel_path"),
    )
