"""The history of index-page fetches: failures, latest versions, and how links change.

The same index URL is fetched many times; one portal URL can account for a large share
of all fetches, so per-URL work is done with partial aggregates or with the skew-safe
previous-row operator, never by sorting all fetches of a URL in one task.

Each public function taking ``(spark, tables_dir)`` is one job over the Parquet table
``index_pages`` in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators.links import filter_links
from faregate.operators.sequence import previous_in_group
from faregate.sources.tables import load


def successful(pages: DataFrame) -> DataFrame:
    """Fetches that returned HTML: status 200 and non-NULL html."""
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


def failed_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page fetches with no usable HTML, to be fetched again."""
    pages = load(spark, tables_dir, "index_pages")
    bad = (F.col("http_status") != 200) | F.col("html").isNull()
    return pages.filter(bad).select("page_id", "url", "fetched_at", "http_status")


def latest_index_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL, the latest successful fetch (ties to the larger page id) and the URL's fetch count."""
    return latest_fetches(load(spark, tables_dir, "index_pages"))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of each URL in ``pages``: ``(url, page_id, fetched_at, n_fetches)``."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    return (
        pages.groupBy("url")
        .agg(
            F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("__latest"),
            F.count(F.lit(1)).alias("n_fetches"),
        )
        .filter(F.col("__latest").isNotNull())
        .select(
            "url",
            F.col("__latest.page_id").alias("page_id"),
            F.col("__latest.fetched_at").alias("fetched_at"),
            "n_fetches",
        )
    )


def link_changes(pages: DataFrame, patterns) -> DataFrame:
    """Between successive successful fetches of each URL, the family links added or removed.

    Columns: url, page_id (the later fetch), prev_page_id, href, change.
    """
    from faregate.operators.links import extract_links

    ok = successful(pages)
    fetches = previous_in_group(
        ok.select("url", "fetched_at", "page_id"), "url", ["fetched_at", "page_id"], ["page_id"]
    ).filter(F.col("prev_page_id").isNotNull())
    hrefs = filter_links(extract_links(ok, keep=("page_id",)), patterns).select("page_id", "href").distinct()
    later = fetches.join(hrefs, "page_id").select("url", "page_id", "prev_page_id", "href", F.lit(1).alias("side"))
    earlier = fetches.join(hrefs.withColumnRenamed("page_id", "prev_page_id"), "prev_page_id").select(
        "url", "page_id", "prev_page_id", "href", F.lit(2).alias("side")
    )
    sides = later.unionByName(earlier).groupBy("url", "page_id", "prev_page_id", "href").agg(
        F.bit_or("side").alias("sides")
    )
    change = F.when(F.col("sides") == 1, F.lit("added")).when(F.col("sides") == 2, F.lit("removed"))
    return sides.select("url", "page_id", "prev_page_id", "href", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def index_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File links that appeared or disappeared between successive successful fetches of a page."""
    from faregate.plans.acquisition import ALL_PATTERNS

    return link_changes(load(spark, tables_dir, "index_pages"), ALL_PATTERNS)


def current_index_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of validly dated monthly files linked from the latest successful fetch of each index URL.

    Older fetches of a page may link files the page no longer lists; planning from the
    current version only keeps withdrawn links from driving transfers.
    """
    return current_manifest(load(spark, tables_dir, "index_pages")).select(
        "rel_path", "dataset", "file_month", "source_url", "page_url", "n_links")


def dated_refs(pages: DataFrame) -> DataFrame:
    """Links of ``pages`` to monthly files of all families, without months that do not exist."""
    from faregate.operators.links import extract_links, parse_file_refs
    from faregate.plans.acquisition import ALL_PATTERNS

    return parse_file_refs(extract_links(pages), ALL_PATTERNS).filter(F.col("file_month").isNotNull())


def current_manifest(pages: DataFrame, refs: DataFrame | None = None) -> DataFrame:
    """Manifest of the validly dated files linked from the latest successful fetch of each URL in ``pages``.

    The latest fetch per URL is a partial aggregate and the join back to the pages is on the
    unique page id.  Pass ``refs``, the stored :func:`dated_refs`, to read no page twice.
    """
    from faregate.operators.manifest import build_manifest

    latest = latest_fetches(pages).select("page_id")
    if refs is None:
        refs = dated_refs(pages.join(latest, "page_id", "left_semi"))
    else:
        refs = refs.join(latest, "page_id", "left_semi")
    return build_manifest(refs)


# --------------------------------------------------------------------------- reference SQL

FAILED_PAGE_FETCHES_SQL = """
SELECT page_id, url, fetched_at, http_status FROM index_pages WHERE http_status <> 200 OR html IS NULL
"""

LATEST_INDEX_SNAPSHOT_SQL = """
WITH ok AS (SELECT * FROM index_pages WHERE http_status = 200 AND html IS NOT NULL),
ranked AS (SELECT url, page_id, fetched_at,
                  row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok)
SELECT r.url, r.page_id, r.fetched_at, (SELECT count(*) FROM index_pages p WHERE p.url = r.url)::BIGINT AS n_fetches
FROM ranked r WHERE rn = 1
"""


def _link_changes_sql() -> str:
    from faregate.plans.acquisition import FAMILY_REFS_SQL

    return f"""
WITH ok AS (SELECT page_id, url, fetched_at FROM index_pages WHERE http_status = 200 AND html IS NOT NULL),
seq AS (SELECT url, page_id, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev_page_id
        FROM ok),
pairs AS (SELECT * FROM seq WHERE prev_page_id IS NOT NULL),
h AS (SELECT DISTINCT r.page_id, r.href FROM ({FAMILY_REFS_SQL}) r JOIN ok USING (page_id))
SELECT p.url, p.page_id, p.prev_page_id, h.href, 'added' AS change
FROM pairs p JOIN h ON h.page_id = p.page_id
WHERE NOT EXISTS (SELECT 1 FROM h e WHERE e.page_id = p.prev_page_id AND e.href = h.href)
UNION ALL
SELECT p.url, p.page_id, p.prev_page_id, h.href, 'removed' AS change
FROM pairs p JOIN h ON h.page_id = p.prev_page_id
WHERE NOT EXISTS (SELECT 1 FROM h l WHERE l.page_id = p.page_id AND l.href = h.href)
"""


INDEX_LINK_CHANGES_SQL = _link_changes_sql()


def _current_manifest_sql() -> str:
    from faregate.plans.acquisition import FAMILY_REFS_SQL, _manifest_sql

    latest = f"SELECT page_id FROM ({LATEST_INDEX_SNAPSHOT_SQL})"
    refs = f"SELECT * FROM ({FAMILY_REFS_SQL}) WHERE file_month IS NOT NULL AND page_id IN ({latest})"
    return f"SELECT rel_path, dataset, file_month, source_url, page_url, n_links FROM ({_manifest_sql(refs)})"


CURRENT_INDEX_MANIFEST_SQL = _current_manifest_sql()
