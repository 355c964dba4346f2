"""Fetching pages without crowding their hosts, and scanning files whose schemas drift."""

import email.message
import io
import json
import os
import time
import urllib.error
import uuid

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T
from faregate.sources.http import _Fetcher, fetch_pages
from faregate.sources.tables import common_schema, read_by_footer_schema


class Page(io.BytesIO):
    """A made-up web page."""

    status, headers = 200, email.message.Message()


def test_no_host_is_asked_by_two_tasks_at_once(spark, scratch):
    def slow_host(url, timeout):
        start = time.time()
        time.sleep(0.02)
        with open(os.path.join(scratch, uuid.uuid4().hex), "w") as file:
            json.dump([url, start, time.time()], file)
        return Page(b"page")

    urls = [(f"https://host{h}/{i}",) for h in range(3) for i in range(12)] + [("HTTPS://user@Host0/x?y",)]
    pages = fetch_pages(spark.createDataFrame(urls, "url string"), partitions=4, pause=0.01, opener=slow_host).collect()
    assert len(pages) == 37 and {p.html for p in pages} == {"page"}
    asked = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name)) as file:
            asked.append(json.load(file))
    for host in ("host0", "host1", "host2"):
        times = sorted((start, end) for url, start, end in asked if host in url.lower())
        assert all(before[1] + 0.009 <= after[0] for before, after in zip(times, times[1:]))


def test_busy_hosts_are_asked_again_later(spark, scratch):
    def busy_once(url, timeout):
        seen = os.path.join(scratch, url.rpartition("/")[2])
        if url.endswith("gone"):
            raise urllib.error.HTTPError(url, 404, "Not Found", {}, None)
        if url.endswith("busy") or not os.path.exists(seen):
            open(seen, "a").close()
            raise urllib.error.HTTPError(url, 503, "Busy", {"Retry-After": "0"}, None)
        return Page(b"at last")

    urls = spark.createDataFrame([("https://h/1",), ("https://h/2",), ("https://h/gone",), ("https://h/busy",)], "url string")
    got = {p.url[10:]: (p.http_status, p.html) for p in fetch_pages(urls, opener=busy_once, retries=1).collect()}
    assert got == {"1": (200, "at last"), "2": (200, "at last"), "gone": (404, None), "busy": (503, None)}


def test_files_with_a_common_wider_type_share_a_scan(spark, scratch):
    columns = {
        "1": {"Id": pa.array([1, None], pa.int32()), "fee": pa.array([1.5, 2.5], pa.float32())},
        "2": {"id": pa.array([2**40, 3], pa.int64()), "fee": pa.array([0.1, None], pa.float64()), "new": pa.array(["x", "y"])},
        "3": {"id": pa.array([7, 8], pa.int32())},
        "4": {"id": pa.array(["9", "10"])},
    }
    for name, column in columns.items():
        pq.write_table(pa.table(column), os.path.join(scratch, f"{name}.parquet"))
    read = read_by_footer_schema(spark, [scratch], lambda df: df.select(F.col("id").cast("string"), *df.columns[1:]))
    got = sorted((tuple(r) for r in read.select("id", "fee", "new").collect()), key=str)
    assert got == sorted([("1", 1.5, None), (None, 2.5, None), (str(2**40), 0.1, "x"), ("3", None, "y"), ("7", None, None), ("8", None, None),
                          ("9", None, None), ("10", None, None)], key=str)
    assert read._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2


def test_types_without_a_common_one_stay_apart():
    def schema(**types):
        return T.StructType([T.StructField(name, dtype) for name, dtype in types.items()])

    assert common_schema(schema(a=T.LongType()), schema(a=T.DoubleType())) is None
    assert common_schema(schema(a=T.LongType(), A=T.LongType()), schema(a=T.LongType())) is None
    assert common_schema(schema(a=T.IntegerType()), schema(A=T.DoubleType(), b=T.DateType())) == schema(a=T.DoubleType(), b=T.DateType())


def test_fetched_pages_are_handed_on_while_others_follow():
    asked = []

    def large_page(url, timeout):
        asked.append(url)
        return Page(b"x" * 3_000_000)

    urls = pd.DataFrame({"url": [f"https://h/{i}" for i in range(6)], "host": "h"})
    frames = _Fetcher(1.0, 0.0, 0, large_page)(iter([urls]))
    first = next(frames)
    assert len(first) == len(asked) == 2
    assert [*first["url"], *(url for frame in frames for url in frame["url"])] == [*urls["url"]]
