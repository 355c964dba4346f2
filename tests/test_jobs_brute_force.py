"""Jobs without a reference statement, checked against brute-force computations in pandas/NumPy."""

import math
import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from faregate import presets
from faregate.plans import acquisition, cleaning, end_to_end, storage, trip_audits


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_dir(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def conformed(spark, small_dir):
    return cleaning.conform_yellow_schema(spark, small_dir).toPandas()


def _null_share(frame):
    return {c: frame[c].isna().sum() * 100.0 / len(frame) for c in frame.columns}


def test_approx_distinct_hrefs_within_two_percent(spark, small_dir):
    links = acquisition.filter_family_links(spark, small_dir).toPandas()
    got = {r["dataset"]: (r["n_links"], r["n_hrefs_est"]) for r in acquisition.approx_distinct_hrefs(spark, small_dir).collect()}
    for dataset, group in links.groupby("dataset"):
        n_links, estimate = got[dataset]
        assert n_links == len(group)
        assert abs(estimate - group["href"].nunique()) <= 0.02 * group["href"].nunique()


def test_approx_quantiles_rank_bound(spark, small_dir):
    rows = cleaning.reconcile_totals_yellow(spark, small_dir).filter("status = 'mismatch'").toPandas()
    for r in trip_audits.approx_difference_quantiles(spark, small_dir).collect():
        group = rows[rows["payment_type"].isna()] if r["payment_type"] is None else rows[rows["payment_type"] == r["payment_type"]]
        values = np.sort(group["difference"].abs().to_numpy())
        n = len(values)
        assert r["n_mismatch"] == n
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            target = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(values, got, rtol=0, atol=1e-9))[0] + 1
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks), (q, got)


def test_approx_null_profile_within_one_point(spark, small_dir, conformed):
    exact = _null_share(conformed)
    for r in trip_audits.approx_null_profile(spark, small_dir).collect():
        assert abs(r["null_pct_est"] - exact[r["column_name"]]) <= 1.0
        if exact[r["column_name"]] in (0.0, 100.0):
            assert r["null_pct_est"] == exact[r["column_name"]]


def test_total_formula_by_month(spark, small_dir, conformed):
    names = presets.TOTAL_CANDIDATES
    subsets = [s for k in range(1, len(names) + 1) for s in combinations(range(len(names)), k)]
    got = {r["source_path"]: (r["components"], r["n_match"], r["n_rows"])
           for r in trip_audits.total_formula_by_month(spark, small_dir).collect()}
    for path, group in conformed.groupby("source_path"):
        y = group["total_amount"].astype("float64").to_numpy()
        terms = [group[c].astype("float64").to_numpy() for c in names]
        best = None
        for rank, subset in enumerate(subsets):
            total = terms[subset[0]].copy()
            for p in subset[1:]:
                total = total + terms[p]
            with np.errstate(invalid="ignore"):
                n = int(np.sum(np.abs(y - total) <= presets.TOTAL_TOLERANCE))
            if best is None or (-n, rank) < best[0]:
                best = ((-n, rank), [names[p] for p in subset], n)
        assert got[path] == (best[1], best[2], len(group))


def test_fit_total_formula(spark, small_dir, conformed):
    cols = presets.TOTAL_CANDIDATES + ["total_amount"]
    data = conformed[cols].astype("float64").dropna().to_numpy()
    weights = np.linalg.lstsq(data[:, :-1], data[:, -1], rcond=None)[0]
    got = {r["column_name"]: (r["weight"], r["n_rows"]) for r in trip_audits.fit_total_formula(spark, small_dir).collect()}
    for name, w in zip(presets.TOTAL_CANDIDATES, weights):
        assert got[name][0] == pytest.approx(w, abs=1e-6) and got[name][1] == len(data)


def test_schema_report_and_cast_losses(spark, small_dir):
    report = {(r["table_name"], r["column_name"]): r for r in cleaning.schema_conformance_report(spark, small_dir).collect()}
    assert report[("yellow_trips", "vendorid")]["status"] == "converted"
    assert report[("yellow_trips_early", "vendorid")]["status"] == "same"
    assert report[("yellow_trips", "source_path")]["status"] == "extra"
    assert report[("yellow_trips", "source_path")]["target_type"] is None
    assert report[("yellow_trips", "store_and_fwd_flag")]["status"] == "same"
    losses = {(r["table_name"], r["column_name"]): (r["n_lost"], r["n_rows"]) for r in cleaning.cast_loss_report(spark, small_dir).collect()}
    converted = {k for k, r in report.items() if r["status"] == "converted"}
    assert set(losses) == converted
    for table in ("yellow_trips", "yellow_trips_early"):
        raw = pd.read_parquet(os.path.join(small_dir, f"{table}.parquet"))
        raw.columns = [c.lower() for c in raw.columns]
        for (name, column), (n_lost, n_rows) in losses.items():
            if name != table:
                continue
            assert n_rows == len(raw)
            values = raw[column]
            target = report[(table, column)]["target_type"]
            if target == "int":
                numbers = values.dropna().astype("float64")
                lost = int((np.isnan(numbers) | (np.trunc(numbers) > 2**31 - 1) | (np.trunc(numbers) < -(2**31))).sum())
            else:
                lost = 0
            assert n_lost == lost, (table, column)


def _expected_clean(frame, threshold, replace_total=True):
    shares = {c: frame[c].isna().sum() * 100 for c in frame.columns}
    dropped = [c for c in frame.columns if len(frame) and shares[c] > threshold * len(frame)]
    kept = [c for c in frame.columns if c not in dropped]
    return kept, dropped


def test_clean_jobs_drop_exactly_the_sparse_columns(spark, small_dir, conformed):
    kept, _ = _expected_clean(conformed, 30)
    cleaned = cleaning.clean_yellow_trips(spark, small_dir)
    assert cleaned.columns == [c for c in kept if c != "total_amount"] + ["total_amount"]
    assert cleaned.count() == len(conformed)
    for table, job in (("green_trips", cleaning.clean_green_trips), ("fhv_trips", cleaning.clean_fhv_trips)):
        raw = pd.read_parquet(os.path.join(small_dir, f"{table}.parquet"))
        raw.columns = [c.lower() for c in raw.columns]
        kept, _ = _expected_clean(raw, 25)
        out = job(spark, small_dir)
        assert out.columns == kept and out.count() == len(raw)


def test_months_table_rewrites_without_doubling(spark, small_dir):
    first = storage.clean_and_write_months(spark, small_dir)
    n = first.count()
    second = storage.clean_and_write_months(spark, small_dir)
    assert second.count() == n == cleaning.clean_yellow_trips(spark, small_dir).count()
    sample = second.select("source_path", "file_year", "file_month").distinct().collect()
    assert all(r["source_path"].endswith(f"{r['file_year']}/{r['file_month']:02d}.parquet") for r in sample)


def test_ingest_then_clean_reads_only_the_range(spark, small_dir):
    plan = acquisition.family_months_plan(spark, small_dir).toPandas()
    paths = set(plan[plan["status"].isin(["present", "missing"])]["rel_path"])
    frames = [pd.read_parquet(os.path.join(small_dir, f"{t}.parquet"), columns=["source_path"])
              for t in ("yellow_trips", "yellow_trips_early")]
    expected = sum(int(f["source_path"].isin(paths).sum()) for f in frames)
    out = end_to_end.ingest_then_clean(spark, small_dir)
    assert out.count() == expected
    assert set(r[0] for r in out.select("source_path").distinct().collect()) <= paths


def test_quarantine_tables_partition_the_input(spark, small_dir, scratch):
    from faregate.plans.trip_audits import quarantine_trips

    trips = spark.read.parquet(os.path.join(small_dir, "yellow_trips.parquet"))
    kept, quarantined = quarantine_trips(trips, os.path.join(scratch, "q"))
    assert kept.columns == trips.columns and quarantined.columns == trips.columns + ["reason"]
    together = kept.unionByName(quarantined.drop("reason"))
    assert together.exceptAll(trips).count() == 0 and trips.exceptAll(together).count() == 0
    empty_kept, empty_quarantined = quarantine_trips(trips.limit(0), os.path.join(scratch, "empty"))
    assert empty_kept.count() == 0 and empty_quarantined.count() == 0
