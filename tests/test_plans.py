"""Plan shapes: built-in expressions only in link, manifest and cleaning plans; one scan per profile."""

from faregate.operators.quality import null_profile
from faregate.plans import acquisition, cleaning


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_planning_and_cleaning(spark, small_dir):
    for job in (acquisition.all_families_plan, acquisition.missing_files, cleaning.reconcile_totals_yellow,
                cleaning.replace_total):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_profile_scans_once_and_prunes(spark, small_dir):
    plan = _plan(null_profile(cleaning.conformed_yellow(spark, small_dir)))
    assert plan.count("FileScan") == 1
    pruned = _plan(cleaning.total_mismatch_by_payment_type(spark, small_dir))
    scan = [line for line in pruned.splitlines() if "FileScan" in line][0]
    assert "VendorID" not in scan and "source_path" not in scan
