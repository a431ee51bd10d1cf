"""Physical plan checks: filters reach the scan, no Python in the models, no Cartesian products."""

import os

from tariffwise import jobs


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_stay_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("supplier_sales", "monthly_rates", "monthly_load_rates", "annual_benchmark", "rate_comparison"):
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "Python" not in plan and "ArrowEval" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_segment_filters_are_pushed_to_the_scan(spark, data_root):
    plan = _plan(jobs.supplier_sales(spark, os.path.join(data_root, "sf0.001")))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    for f in ("EqualTo(state,ME)", "EqualTo(customer_type,RESIDENTIAL)", "EqualTo(service_type,Energy)"):
        assert f in pushed
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_benchmark_is_broadcast_to_supplier_rows(spark, data_root):
    plan = _plan(jobs.rate_comparison(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_no_window_holds_a_years_suppliers(spark, data_root):
    plan = _plan(jobs.supplier_kwh_share(spark, os.path.join(data_root, "sf0.001")))
    assert "windowspecdefinition(year" not in plan


def test_sales_are_read_once(spark, data_root):
    for name in ("supplier_rate_trend", "revision_impact"):
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
        assert plan.count("retail_sales.parquet") == 1, name
