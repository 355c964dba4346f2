"""Fetching web pages into a table, in parallel Spark tasks that spare the hosts they ask."""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGES_SCHEMA = "url string, http_status int, html string, error string, fetched_at timestamp"

#: Answers by which a host asks for a later try.
_BUSY = (429, 503)

#: Characters of text after which a task hands on the pages that it has fetched.
_TEXT_AT_ONCE = 4_000_000


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["url", "http_status", "html", "error", "fetched_at"]).astype({"http_status": "Int32"})


@dataclass
class _Fetcher:
    """Fetches the URLs of a task, which come host by host."""

    timeout: float
    pause: float
    retries: int
    opener: Callable | None
    host: str | None = None
    free_at: float = field(default=0.0)

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for url, host in zip(batch["url"], batch["host"]):
                status, html, error = self.fetch(url, host)
                rows.append((url, status, html, error, dt.datetime.now(dt.timezone.utc)))
                held += len(html or "")
                if held >= _TEXT_AT_ONCE:
                    yield _frame(rows)
                    rows, held = [], 0
            if rows:
                yield _frame(rows)

    def fetch(self, url: str, host: str) -> tuple[int | None, str | None, str | None]:
        """Status, text and error of one page, after as many tries as the host asks for and ``retries`` allows."""
        if host != self.host:
            self.host, self.free_at = host, 0.0
        for attempt in count():
            time.sleep(max(0.0, self.free_at - time.monotonic()))
            wait = self.pause
            try:
                with (self.opener or urllib.request.urlopen)(url, timeout=self.timeout) as response:
                    status = getattr(response, "status", None) or 200
                    text = response.read().decode(response.headers.get_content_charset() or "utf-8", errors="replace")
                return status, text if status == 200 else None, None
            except urllib.error.HTTPError as exc:
                outcome = exc.code, None, f"HTTP {exc.code}: {exc.reason}"
                if exc.code not in _BUSY or attempt == self.retries:
                    return outcome
                asked = (exc.headers or {}).get("Retry-After") or ""
                wait = max(wait, min(float(asked), self.timeout) if asked.isdigit() else 2.0**attempt)
            except Exception as exc:  # network, DNS, missing file: recorded per URL
                return None, None, f"{type(exc).__name__}: {exc}"
            finally:
                self.free_at = time.monotonic() + wait


def fetch_pages(urls: DataFrame, url_col: str = "url", partitions: int | None = None, timeout: float = 30.0, pause: float = 0.0,
                retries: int = 2, opener: Callable | None = None) -> DataFrame:
    """Fetch each distinct URL of ``urls`` and return ``(url, http_status, html, error, fetched_at)``.

    Fetching is I/O, so it runs in Python tasks spread over ``partitions`` (default: the
    cluster's parallelism); a failed fetch gives a row with its error instead of failing
    the job.  All URLs of a host go to one task: it asks them one after another, ``pause`` seconds apart, and when the
    host is busy (status 429 or 503) waits as long as it says, up to ``timeout``, before one of ``retries`` more tries. So no
    host is asked by two tasks at once, however many there are.

    ``http``, ``https`` and ``file`` URLs are supported, or what ``opener`` opens in place of ``urllib.request.urlopen``.  The result is lazy:
    write or checkpoint it before using it more than once, or pages are fetched again.
    """
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism
    distinct = urls.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)", 1))
    by_host = distinct.withColumn("host", F.when(host == "", F.col("url")).otherwise(host))
    return by_host.repartition(n, "host").sortWithinPartitions("host").mapInPandas(_Fetcher(timeout, pause, retries, opener).__call__, PAGES_SCHEMA)
