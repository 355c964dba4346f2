import pytest

from faregate.operators.totals import mismatch_summary, reconcile_totals, replace_column, row_sum


@pytest.fixture()
def fares(spark):
    rows = [(1.0, 2.0, 3.0, 6.0), (1.0, None, 3.0, 4.0), (0.1, 0.2, 0.3, 0.6), (1.0, 1.0, 1.0, 9.0)]
    return spark.createDataFrame(rows, "a float, b float, c float, total float")


def test_sum_left_to_right_and_null(fares):
    out = row_sum(fares, ["a", "b", "c"]).collect()
    assert [r["total_amount_computed"] for r in out][:2] == [6.0, None]
    assert dict(row_sum(fares, ["a", "b"]).dtypes)["total_amount_computed"] == "float"


def test_absent_names_skipped_and_none_raises(fares):
    assert row_sum(fares, ["a", "zz", "c"]).first()["total_amount_computed"] == 4.0
    assert row_sum(fares, ["a", "a"]).first()["total_amount_computed"] == 2.0
    with pytest.raises(ValueError):
        row_sum(fares, ["zz"])
    assert row_sum(fares, ["a"], output="total").columns == fares.columns


def test_reconcile_labels(fares):
    rows = reconcile_totals(row_sum(fares, ["a", "b", "c"]), "total").collect()
    assert [r["status"] for r in rows] == ["match", "unknown", "match", "mismatch"]
    summary = {(r["status"]): (r["n_trips"], r["abs_diff_cents"]) for r in
               mismatch_summary(reconcile_totals(row_sum(fares, ["a", "b", "c"]), "total"), []).collect()}
    assert summary == {"match": (2, 0), "unknown": (1, None), "mismatch": (1, 600)}


def test_replace_keeps_source_position(fares):
    out = replace_column(row_sum(fares, ["a", "b", "c"]), "total", "total_amount_computed")
    assert out.columns == ["a", "b", "c", "total"]
    assert out.collect()[1]["total"] is None
    assert replace_column(fares, "a", "a").columns == fares.columns
    with pytest.raises(ValueError):
        replace_column(fares, "A", "b")
    with pytest.raises(ValueError):
        replace_column("not a frame", "a", "b")
