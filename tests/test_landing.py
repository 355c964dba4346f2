"""Landing files: whole or not at all, once, from stand-in hosts and on any storage."""

import io
import os
import time
import urllib.error
import uuid

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
import pytest
from faregate.plans.acquisition import ingest_family_months, ingest_restart_after_stop
from faregate.plans.refresh import count_rows

JANUARY = "yellow_tripdata/2020/01.parquet"


class Answer(io.BytesIO):
    """A made-up response of a host."""

    def __init__(self, body: bytes, announced: int | None = None, **headers: str) -> None:
        super().__init__(body)
        self.status, self.headers = 200, headers | ({} if announced is None else {"Content-Length": str(announced)})


def served(request, timeout):
    """Every address answers with its own text; addresses with 'broken' send less than they announce."""
    url = request if isinstance(request, str) else request.full_url
    return Answer(url.encode(), 10_000 if "broken" in url else len(url.encode()))


def files_below(root):
    return sorted(os.path.relpath(os.path.join(at, f), root) for at, _, files in os.walk(root) for f in files)


def content(root, rel_path):
    with open(os.path.join(root, rel_path), "rb") as file:
        return file.read()


def leave(root, rel_path, seconds_left=None, run="dead"):
    """What a writer leaves that stops in the middle, with ``seconds_left`` of its time."""
    until = "" if seconds_left is None else f".until-{int(time.time() + seconds_left)}.{run.encode().hex()}.00"
    path = os.path.join(root, f"{rel_path}{until}.part")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(b"half of a fi")
    return os.path.relpath(path, root)


@pytest.fixture()
def tables(spark, scratch):
    html = "".join(f'<a href="https://host/yellow_tripdata_2020-{m:02}.parquet">{m}</a>' for m in range(1, 7))
    spark.createDataFrame([(1, "https://host/", html, None)], "page_id long, url string, html string, fetched_at timestamp").write.parquet(f"{scratch}/index_pages.parquet")
    listing = [("yellow_tripdata/2020/01.parquet", 9), ("yellow_tripdata/2020/02.parquet", 0), ("yellow_tripdata/2020/03.parquet.part", 4)]
    spark.createDataFrame(listing, "rel_path string, size_bytes long").write.parquet(f"{scratch}/landed_files.parquet")
    return scratch


def test_a_second_acquisition_copies_nothing(spark, tables):
    root = os.path.join(tables, "landing")
    statuses = [{r.rel_path[-10:-8]: r.status for r in ingest_family_months(spark, tables, root, opener=served).collect()} for _ in range(2)]
    assert statuses[0] == {"01": "present", "02": "present", "03": "missing", "04": "missing", "05": "missing", "06": "missing"}
    assert set(statuses[1].values()) == {"present"} and len(files_below(root)) == 4


def test_a_second_restart_lists_nothing(spark, tables):
    root = os.path.join(tables, "landing")
    leave(root, "yellow_tripdata/2020/03.parquet", seconds_left=-5)
    rows = ingest_restart_after_stop(spark, tables, root, opener=served).collect()
    assert {(r.rel_path[-10:-8], r.reason) for r in rows} == {("02", "empty"), ("03", "missing"), ("04", "missing"), ("05", "missing"), ("06", "missing")}
    assert ingest_restart_after_stop(spark, tables, root, opener=served).count() == 0
    assert files_below(root) == [f"yellow_tripdata/2020/{m:02}.parquet" for m in range(2, 7)]


def test_rows_of_landed_files_are_counted_without_a_pattern_for_each_row(spark, scratch):
    paths = ["trips/2024/01.parquet", "trips/2024/02.parquet"]
    for n, path in enumerate(paths, 3):
        os.makedirs(os.path.join(scratch, os.path.dirname(path)), exist_ok=True)
        pq.write_table(pa.table({f"column{n}": list(range(n))}), os.path.join(scratch, path))
    counted = count_rows(spark, scratch, paths)
    assert {r.rel_path: r.n for r in counted.collect()} == {paths[0]: 3, paths[1]: 4}
    per_row = counted._jdf.queryExecution().optimizedPlan().toString().rpartition("Project")[2]
    assert "regexp_extract" not in per_row
