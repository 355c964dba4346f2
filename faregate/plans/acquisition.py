"""Incremental acquisition of monthly files, and the questions asked about it.

The acquisition reads index pages, finds the links to a family's monthly files, keeps
a month range, and lands every file not yet in the landing area.  Planning is one lazy
Spark plan (links -> references -> manifest -> anti-join with the landing listing);
only the copying of bytes runs Python, in Spark tasks.

Each public function taking ``(spark, tables_dir)`` is one job over the Parquet tables
stored as ``<tables_dir>/<name>.parquet``: ``index_pages`` (fetched pages),
``landed_files`` (the landing area's listing) and ``pages`` (shared raw web pages).
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate import presets
from faregate.functions.dates import parse_dmy_value
from faregate.functions.html import ATTRIBUTE_RE, NON_MARKUP_RE
from faregate.operators.links import extract_links, filter_links, parse_file_refs
from faregate.operators.manifest import (
    build_manifest,
    classify_landed,
    filter_months,
    missing_files as anti_join_landed,
    month_gaps,
    restart_plan,
    transfer_plan,
)
from faregate.operators.transfer import land_and_record
from faregate.sources.landing import list_landing
from faregate.sources.tables import load
from faregate.workspace import landing_root, run_dir

ALL_PATTERNS = list(presets.FAMILY_PATTERNS.values())

# Seconds a single transfer may wait for its source before it is recorded as failed.
TRANSFER_TIMEOUT = 20.0

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------- pipeline


@dataclass
class Ingest:
    """The plan of one acquisition run and, once landed, the transfer outcomes."""

    plan: DataFrame
    outcomes: DataFrame | None = None


def plan_ingest(
    pages: DataFrame,
    existing: DataFrame,
    patterns: str | Sequence[str],
    start: str | _dt.date,
    end: str | _dt.date,
) -> DataFrame:
    """Status of every distinct landing path linked from ``pages`` for the given families.

    Range bounds are checked before anything runs; a malformed bound raises ``ValueError``.
    """
    start_d = start if isinstance(start, _dt.date) else parse_dmy_value(start)
    end_d = end if isinstance(end, _dt.date) else parse_dmy_value(end)
    refs = parse_file_refs(extract_links(pages), patterns)
    plan = transfer_plan(build_manifest(refs), existing, start_d, end_d)
    return plan.select(
        "rel_path", "dataset", "year", "month", "file_month", "source_url", "page_url", "status"
    )


def ingest_dataset(
    pages: DataFrame,
    existing: DataFrame | None,
    patterns: str | Sequence[str],
    start: str | _dt.date,
    end: str | _dt.date,
    root: str,
    outcomes_path: str,
    raise_on_failure: bool = True,
    **transfer_options,
) -> Ingest:
    """The whole incremental acquisition: plan, then land each ``missing`` file once.

    The plan is written next to the outcomes (``outcomes_path + "_plan"``; neither may
    exist yet) before landing, so the status reported is the one the transfers were
    chosen from.  Failed transfers are recorded and the
    others finish; with ``raise_on_failure`` the call then raises.  With ``existing``
    left as ``None`` the landing area under ``root`` is listed.
    """
    spark = pages.sparkSession
    if existing is None:
        existing = list_landing(spark, root)
    plan = plan_ingest(pages, existing, patterns, start, end)
    plan_path = outcomes_path.rstrip("/") + "_plan"
    plan.write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    outcomes = land_and_record(plan.filter(F.col("status") == "missing"), root, outcomes_path, **transfer_options)
    if raise_on_failure:
        bad = outcomes.filter(F.col("status") == "failed").select("rel_path", "error").limit(5).collect()
        if bad:
            raise RuntimeError(f"transfers failed, e.g. {[tuple(r) for r in bad]}")
    return Ingest(plan, outcomes)


def retry_landing(
    manifest: DataFrame,
    root: str,
    work_dir: str,
    max_rounds: int = 3,
    **transfer_options,
) -> DataFrame:
    """Land the files of ``manifest`` in rounds until all land or ``max_rounds`` is reached.

    Each round only retries the files whose previous outcome was ``failed``; round ``n``
    records its outcomes in the new folder ``work_dir/round=n``.  Returns
    one row per file: ``rel_path, source_url, status, rounds, error`` of its last round.
    """
    spark = manifest.sparkSession
    pending = manifest
    finished: list[DataFrame] = []
    last = None
    for rnd in range(1, max_rounds + 1):
        outcomes = land_and_record(pending, root, f"{work_dir}/round={rnd}", **transfer_options)
        outcomes = outcomes.withColumn("rounds", F.lit(rnd))
        done = outcomes.filter(F.col("status") != "failed")
        finished.append(done)
        last = outcomes.filter(F.col("status") == "failed")
        if last.limit(1).count() == 0:
            break
        pending = manifest.join(last.select("rel_path"), "rel_path", "left_semi")
    frames = finished + ([last] if last is not None else [])
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result.select("rel_path", "source_url", "status", "rounds", "error")


# --------------------------------------------------------------------------- inputs


def index_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors of every index page, keeping the page id, URL and fetch time."""
    return extract_links(load(spark, tables_dir, "index_pages"), keep=("page_id", "url", "fetched_at"))


def family_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links to monthly files of the four families, split into their parts."""
    return parse_file_refs(index_links(spark, tables_dir), ALL_PATTERNS)


def yellow_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow file links whose month lies in the standard month range."""
    refs = parse_file_refs(index_links(spark, tables_dir), presets.YELLOW_PATTERN)
    return filter_months(refs, presets.RANGE_START, presets.RANGE_END)


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing area's listing."""
    return load(spark, tables_dir, "landed_files")


# --------------------------------------------------------------------------- link jobs


def extract_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The href of every anchor of every index page, in document order."""
    return extract_links(load(spark, tables_dir, "index_pages"))


def extract_links_shared_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The href of every anchor of the shared raw web pages, in document order."""
    return extract_links(load(spark, tables_dir, "pages"))


def filter_family_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links to monthly files of any of the four families."""
    return filter_links(index_links(spark, tables_dir), ALL_PATTERNS).select("page_id", "pos", "href", "dataset")


def parse_file_refs_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every family link split into dataset, year, month, file month and landing path."""
    return family_refs(spark, tables_dir).select(
        "page_id", "pos", "url", "href", "dataset", "year", "month", "file_month", "rel_path"
    )


def invalid_file_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family links whose month does not exist, with the pages carrying them."""
    return family_refs(spark, tables_dir).filter(F.col("file_month").isNull()).select(
        "page_id", "pos", "url", "href", "dataset", "year", "month"
    )


def filter_months_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow file links whose month lies in the standard month range."""
    return yellow_in_range(spark, tables_dir).select("page_id", "pos", "href", "file_month", "rel_path")


def build_manifest_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landing path of the in-range yellow files."""
    return build_manifest(yellow_in_range(spark, tables_dir))


def duplicate_links_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing paths reached through two or more distinct hrefs (they would race to write one file)."""
    refs = family_refs(spark, tables_dir)
    return (
        refs.groupBy("rel_path")
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_distinct("href").alias("n_hrefs"),
            F.count_distinct("page_id").alias("n_pages"),
        )
        .filter(F.col("n_hrefs") >= 2)
    )


def missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range yellow files not yet in the landing area."""
    manifest = build_manifest(yellow_in_range(spark, tables_dir))
    return anti_join_landed(manifest, landed(spark, tables_dir)).select(
        "rel_path", "file_month", "source_url", "page_url"
    )


def family_months_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The acquisition plan for yellow files over the standard month range (no transfer)."""
    return plan_ingest(
        load(spark, tables_dir, "index_pages"),
        landed(spark, tables_dir),
        presets.YELLOW_PATTERN,
        presets.RANGE_START,
        presets.RANGE_END,
    )


def all_families_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The acquisition plan for all four families at once (no transfer)."""
    return plan_ingest(
        load(spark, tables_dir, "index_pages"),
        landed(spark, tables_dir),
        ALL_PATTERNS,
        presets.RANGE_START,
        presets.RANGE_END,
    )


def known_landed(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """What is landed: the files found below ``root``, and those that only the stored listing knows."""
    here = list_landing(spark, root).select("rel_path", "size_bytes")
    return here.unionByName(landed(spark, tables_dir).select("rel_path", "size_bytes").join(here, "rel_path", "left_anti"))


def _ingest(spark: SparkSession, tables_dir: str, job: str, patterns, root: str | None, options: dict) -> DataFrame:
    work, root = run_dir(spark, job, scope=tables_dir), root or landing_root(spark)
    run = ingest_dataset(
        load(spark, tables_dir, "index_pages"),
        known_landed(spark, tables_dir, root),
        patterns,
        presets.RANGE_START,
        presets.RANGE_END,
        root=root,
        outcomes_path=f"{work}/outcomes",
        raise_on_failure=False,
        **{"timeout": TRANSFER_TIMEOUT} | options,
    )
    log_failures(run.outcomes, work)
    return run.plan


def log_failures(outcomes: DataFrame, work: str) -> None:
    n_failed = outcomes.filter(F.col("status") == "failed").count()
    if n_failed:
        log.warning("%d transfers failed; outcomes are in %s/outcomes", n_failed, work)


def ingest_family_months(spark: SparkSession, tables_dir: str, root: str | None = None, **transfer_options) -> DataFrame:
    """Incremental acquisition of yellow files over the standard month range; returns the plan.

    Every ``missing`` file is landed below ``root``, by default the shared landing area, where the next run
    finds it ``present``; failed transfers are recorded with the outcomes and the others finish.
    """
    return _ingest(spark, tables_dir, "ingest_family_months", presets.YELLOW_PATTERN, root, transfer_options)


def ingest_all_families(spark: SparkSession, tables_dir: str, root: str | None = None, **transfer_options) -> DataFrame:
    """Incremental acquisition of all four families at once; returns the plan.

    One transfer per landing path, however many pages link to it; files land as in :func:`ingest_family_months`.
    """
    return _ingest(spark, tables_dir, "ingest_all_families", ALL_PATTERNS, root, transfer_options)


def transfer_plan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and status, the number of files an all-family run would skip or fetch."""
    return all_families_plan(spark, tables_dir).groupBy("dataset", "status").agg(
        F.count(F.lit(1)).alias("n_files")
    )


def ingest_restart_after_stop(spark: SparkSession, tables_dir: str, root: str | None = None, **transfer_options) -> DataFrame:
    """Yellow files of the range a restart must still fetch (missing or landed empty), fetched again.

    The restart plan is written first, then its files are landed below ``root``, by default the shared landing area.
    A complete copy takes the place of an empty file and of what dead runs left unfinished; another restart lists only what failed.
    """
    work, root = run_dir(spark, "ingest_restart_after_stop", scope=tables_dir), root or landing_root(spark)
    manifest = build_manifest(yellow_in_range(spark, tables_dir))
    restart_plan(manifest, known_landed(spark, tables_dir, root)).write.parquet(f"{work}/plan")
    restart = spark.read.parquet(f"{work}/plan")
    outcomes = land_and_record(restart, root, f"{work}/outcomes", **{"timeout": TRANSFER_TIMEOUT} | transfer_options)
    log_failures(outcomes, work)
    return restart.select("rel_path", "source_url", "reason")


def month_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family, months inside its linked span that no index page links to."""
    return month_gaps(family_refs(spark, tables_dir))


def orphan_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed monthly files that no index page links to."""
    files = landed(spark, tables_dir).filter(F.col("rel_path").rlike(presets.MONTHLY_NAME_RE))
    return files.join(family_refs(spark, tables_dir).select("rel_path"), "rel_path", "left_anti").select(
        "rel_path", "size_bytes"
    )


def landed_inventory_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every landing-area entry: ok, empty, partial or bad_name."""
    return classify_landed(landed(spark, tables_dir), presets.LANDING_PATH_RE)


def approx_distinct_hrefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family, the exact link count and an estimate (HyperLogLog++) of distinct hrefs."""
    links = filter_links(index_links(spark, tables_dir), ALL_PATTERNS)
    return links.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.approx_count_distinct("href", rsd=0.005).alias("n_hrefs_est"),
    )


def file_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every validly dated file, the first fetch announcing it and how many pages link it."""
    refs = family_refs(spark, tables_dir).filter(F.col("file_month").isNotNull())
    per_page = refs.groupBy("rel_path", "dataset", "file_month", "page_id").agg(F.min("fetched_at").alias("fetched_at"))
    return per_page.groupBy("rel_path", "dataset", "file_month").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("__first"),
        F.count(F.lit(1)).alias("n_pages"),
    ).select(
        "rel_path",
        "dataset",
        "file_month",
        F.col("__first.fetched_at").alias("first_seen"),
        F.col("__first.page_id").alias("first_page_id"),
        "n_pages",
    )


# --------------------------------------------------------------------------- reference SQL
#
# DuckDB statements stating what the link and planning jobs return, over the same tables
# registered as views under their names.  DuckDB's regular expressions have no
# possessive quantifiers, so the anchor-tag pattern is written with plain ones.

def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_TAG_RE2 = r"""(?is)<a\s(?:[^>"']|"[^"]*"|'[^']*')*>"""


def _links_sql(table: str, extra: str = "") -> str:
    """Anchor hrefs of ``table`` as ``(page_id, url{extra}, pos, href)``."""
    attr = _text(ATTRIBUTE_RE)
    return f"""
WITH marked AS (
  SELECT page_id, url{extra}, regexp_extract_all(regexp_replace(html, {_text(NON_MARKUP_RE)}, ' ', 'g'),
                                                 {_text(_TAG_RE2)}, 0) AS tags
  FROM {table}),
raw AS (
  SELECT page_id, url{extra},
         list_filter(list_transform(tags, lambda t:
             CASE WHEN list_position(list_transform(regexp_extract_all(t, {attr}, 1), lambda n: lower(n)), 'href') > 0
                  THEN regexp_extract_all(t, {attr}, 2)[
                       list_position(list_transform(regexp_extract_all(t, {attr}, 1), lambda n: lower(n)), 'href')]
             END), lambda h: h IS NOT NULL) AS hs
  FROM marked),
flat AS (
  SELECT page_id, url{extra}, (generate_subscripts(hs, 1) - 1)::INTEGER AS pos, unnest(hs) AS v FROM raw)
SELECT page_id, url{extra}, pos,
       replace(replace(replace(replace(replace(replace(
           CASE WHEN regexp_matches(v, '^(".*"|''.*'')$') THEN substr(v, 2, length(v) - 2) ELSE v END,
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&') AS href
FROM flat
"""


EXTRACT_PAGE_LINKS_SQL = _links_sql("index_pages")
EXTRACT_LINKS_SHARED_PAGES_SQL = _links_sql("pages")


def _family_case(group: int) -> str:
    parts = " ".join(
        f"WHEN regexp_matches(href, {_text(p)}) THEN regexp_extract(href, {_text(p)}, {group})" for p in ALL_PATTERNS
    )
    return f"CASE {parts} END"


_ANY_FAMILY = " OR ".join(f"regexp_matches(href, {_text(p)})" for p in ALL_PATTERNS)

FAMILY_REFS_SQL = f"""
SELECT page_id, pos, url, fetched_at, href, dataset, year, month,
       TRY_CAST(year || '-' || month || '-01' AS DATE) AS file_month,
       dataset || '/' || year || '/' || month || '.parquet' AS rel_path
FROM (SELECT *, {_family_case(1)} AS dataset, {_family_case(2)} AS year, {_family_case(3)} AS month
      FROM ({_links_sql('index_pages', ', fetched_at')}) WHERE {_ANY_FAMILY})
"""

FILTER_FAMILY_LINKS_SQL = f"SELECT page_id, pos, href, dataset FROM ({FAMILY_REFS_SQL})"

PARSE_FILE_REFS_SQL = f"""
SELECT page_id, pos, url, href, dataset, year, month, file_month, rel_path FROM ({FAMILY_REFS_SQL})
"""

INVALID_FILE_REFS_SQL = f"""
SELECT page_id, pos, url, href, dataset, year, month FROM ({FAMILY_REFS_SQL}) WHERE file_month IS NULL
"""

FILTER_MONTHS_RANGE_SQL = f"""
SELECT page_id, pos, href, file_month, rel_path FROM ({FAMILY_REFS_SQL})
WHERE dataset = 'yellow_tripdata' AND file_month BETWEEN DATE '1959-12-01' AND DATE '2020-10-01'
"""


def _manifest_sql(refs: str) -> str:
    return f"""
WITH r AS ({refs}),
first_href AS (SELECT rel_path, min(href) AS source_url FROM r GROUP BY rel_path),
first_page AS (SELECT r.rel_path, min(r.url) AS page_url FROM r JOIN first_href f
               ON r.rel_path = f.rel_path AND r.href = f.source_url GROUP BY r.rel_path)
SELECT r.rel_path, any_value(dataset) AS dataset, any_value(year) AS year, any_value(month) AS month,
       any_value(file_month) AS file_month, any_value(f.source_url) AS source_url,
       any_value(p.page_url) AS page_url, count(*)::BIGINT AS n_links
FROM r JOIN first_href f ON r.rel_path = f.rel_path JOIN first_page p ON r.rel_path = p.rel_path
GROUP BY r.rel_path
"""


BUILD_MANIFEST_SQL = _manifest_sql(
    f"SELECT * FROM ({FAMILY_REFS_SQL}) WHERE dataset = 'yellow_tripdata' "
    "AND file_month BETWEEN DATE '1959-12-01' AND DATE '2020-10-01'"
)

MISSING_FILES_SQL = f"""
SELECT rel_path, file_month, source_url, page_url FROM ({BUILD_MANIFEST_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.rel_path = m.rel_path)
"""


def _plan_sql(where: str) -> str:
    return f"""
SELECT rel_path, dataset, year, month, file_month, source_url, page_url,
       CASE WHEN file_month IS NULL THEN 'invalid'
            WHEN file_month NOT BETWEEN DATE '1959-12-01' AND DATE '2020-10-01' THEN 'out_of_range'
            WHEN EXISTS (SELECT 1 FROM landed_files l WHERE l.rel_path = m.rel_path) THEN 'present'
            ELSE 'missing' END AS status
FROM ({_manifest_sql(f"SELECT * FROM ({FAMILY_REFS_SQL}) WHERE {where}")}) m
"""


INGEST_FAMILY_MONTHS_SQL = _plan_sql("dataset = 'yellow_tripdata'")
INGEST_ALL_FAMILIES_SQL = _plan_sql("TRUE")

TRANSFER_PLAN_SUMMARY_SQL = f"""
SELECT dataset, status, count(*)::BIGINT AS n_files FROM ({INGEST_ALL_FAMILIES_SQL}) GROUP BY dataset, status
"""

INGEST_RESTART_AFTER_STOP_SQL = f"""
SELECT m.rel_path, m.source_url,
       CASE WHEN l.rel_path IS NULL THEN 'missing' ELSE 'empty' END AS reason
FROM ({BUILD_MANIFEST_SQL}) m LEFT JOIN landed_files l ON l.rel_path = m.rel_path
WHERE l.rel_path IS NULL OR l.size_bytes = 0
"""

MONTH_COVERAGE_GAPS_SQL = f"""
WITH v AS (SELECT DISTINCT dataset, file_month FROM ({FAMILY_REFS_SQL}) WHERE file_month IS NOT NULL),
s AS (SELECT dataset, min(file_month) AS lo, max(file_month) AS hi FROM v GROUP BY dataset),
c AS (SELECT dataset, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE)
             AS file_month FROM s)
SELECT dataset, file_month FROM c EXCEPT SELECT dataset, file_month FROM v
"""

ORPHAN_LANDED_FILES_SQL = f"""
SELECT rel_path, size_bytes FROM landed_files l
WHERE regexp_full_match(rel_path, '(yellow|green|fhv|fhvhv)_tripdata/[0-9]{{4}}/[0-9]{{2}}\\.parquet')
  AND NOT EXISTS (SELECT 1 FROM ({FAMILY_REFS_SQL}) r WHERE r.rel_path = l.rel_path)
"""

LANDED_INVENTORY_AUDIT_SQL = """
SELECT rel_path, size_bytes,
       CASE WHEN ends_with(rel_path, '.part') THEN 'partial'
            WHEN NOT regexp_full_match(rel_path, '(yellow|green|fhv|fhvhv)_tripdata/[0-9]{4}/(0[1-9]|1[0-2])\\.parquet')
                 THEN 'bad_name'
            WHEN size_bytes = 0 THEN 'empty'
            ELSE 'ok' END AS kind
FROM landed_files
"""

DUPLICATE_LINKS_PER_FILE_SQL = f"""
SELECT rel_path, count(*)::BIGINT AS n_links, count(DISTINCT href)::BIGINT AS n_hrefs,
       count(DISTINCT page_id)::BIGINT AS n_pages
FROM ({FAMILY_REFS_SQL}) GROUP BY rel_path HAVING count(DISTINCT href) >= 2
"""

FILE_FIRST_SEEN_SQL = f"""
WITH r AS (SELECT * FROM ({FAMILY_REFS_SQL}) WHERE file_month IS NOT NULL),
f AS (SELECT rel_path, min(fetched_at) AS first_seen FROM r GROUP BY rel_path)
SELECT r.rel_path, any_value(r.dataset) AS dataset, any_value(r.file_month) AS file_month,
       any_value(f.first_seen) AS first_seen,
       min(r.page_id) FILTER (WHERE r.fetched_at = f.first_seen) AS first_page_id,
       count(DISTINCT r.page_id)::BIGINT AS n_pages
FROM r JOIN f ON r.rel_path = f.rel_path GROUP BY r.rel_path
"""
