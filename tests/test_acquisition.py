"""Planning an acquisition over small pages built here, and landing files from local sources."""

import datetime as dt
import os

import pandas as pd
import pytest

from faregate import presets

PATTERNS = list(presets.FAMILY_PATTERNS.values())


@pytest.fixture()
def pages(spark):
    html = [
        '<a href="https://h/yellow_tripdata_2020-01.parquet">a</a><a href="/yellow_tripdata_2020-01.parquet">b</a>',
        '<a href="https://h/yellow_tripdata_2020-03.parquet?x=1&amp;y=2">c</a><a href="https://h/yellow_tripdata_2020-13.parquet">d</a>',
        '<a href="https://h/fhvhv_tripdata_2020-02.parquet">e</a><a href="https://h/fhv_tripdata_2020-02.parquet">f</a>',
        '<a href="https://h/green_tripdata_2020-02.csv">g</a><a href="https://h/YELLOW_TRIPDATA_2020-02.parquet">h</a>',
        None,
    ]
    rows = [(i, f"https://index/{i % 2}", h) for i, h in enumerate(html)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.fixture()
def landed(spark):
    rows = [("yellow_tripdata/2020/03.parquet", 0), ("yellow_tripdata/2020/01.parquet.part", 10)]
    return spark.createDataFrame(rows, "rel_path string, size_bytes long")


def test_fetch_pages_records_html_and_errors(spark, scratch):
    from faregate.sources.http import fetch_pages

    good = os.path.join(scratch, "index.html")
    with open(good, "w", encoding="utf-8") as fh:
        fh.write('<a href="yellow_tripdata_2020-01.parquet">x</a>')
    urls = spark.createDataFrame([("file://" + good,), ("file://" + good,), ("file://" + os.path.join(scratch, "gone.html"),), (None,)],
                                 "url string")
    rows = {r["url"]: r for r in fetch_pages(urls, partitions=2).collect()}
    assert len(rows) == 2
    ok = rows["file://" + good]
    assert ok["http_status"] == 200 and ok["html"].startswith("<a href") and ok["error"] is None
    bad = rows["file://" + os.path.join(scratch, "gone.html")]
    assert bad["html"] is None and bad["error"]


