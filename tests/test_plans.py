"""Physical plans: no Python evaluation, no nested-loop join of rows, filters and columns pushed to the scan."""

import os

from wellmart.plans import mart_jobs, survey_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_has_no_python_or_nested_loop(spark, small_dir):
    plan = plan_text(survey_jobs.fact_wellbeing_reference_keys(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_kpi_queries_aggregate_before_joining(spark, small_dir):
    df = mart_jobs.worst_remote_industries(spark, small_dir)
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert any("PushedFilters: [IsNotNull(work_mode), EqualTo(work_mode,Remote)" in s or
               "EqualTo(work_mode,Remote)" in s for s in scans)
    fact_scan = [s for s in scans if "mart_fact" in s]
    assert fact_scan and all("employee_id" not in s.split("ReadSchema")[-1] for s in fact_scan)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    base = mart_jobs.kpi_by_work_mode(spark, small_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = mart_jobs.kpi_by_work_mode(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(base) == sorted(again)
    assert os.path.isdir(small_dir)
