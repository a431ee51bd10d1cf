"""Properties that must hold on any input: totals add up, shares sum to one, unpivots multiply
rows exactly, results do not depend on partitioning, and reruns change nothing."""

import glob
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tariffwise import jobs
from tariffwise.plans import builds, models, reports, staging
from tests.helpers import assert_same_rows


def _tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_yearly_and_supplier_totals_equal_grand_total(spark, data_root):
    c = jobs.rate_comparison(spark, _tables(data_root))
    total = reports.headline_total(c).first().total_variance
    yearly = sum(r.variance or 0.0 for r in reports.annual_premium(c).collect())
    by_supplier = sum(r.cost_variance or 0.0 for r in reports.supplier_ranking(c).collect())
    assert abs(yearly - total) <= 1e-6 * abs(total) and abs(by_supplier - total) <= 1e-6 * abs(total)


def test_kwh_shares_sum_to_one_per_year(spark, data_root):
    shares = jobs.supplier_kwh_share(spark, _tables(data_root))
    sums = shares.groupBy("year").agg(F.sum("kwh_share").alias("s"), F.count(F.when(F.col("sales_kwh").isNull(), 1)).alias("nulls"))
    for r in sums.collect():
        if r.nulls == 0:
            assert abs(r.s - 1.0) < 1e-9


def test_unpivots_multiply_rows_exactly(spark, data_root):
    rows = spark.read.parquet(os.path.join(_tables(data_root), "sales_sheet_rows.parquet"))
    kept = staging.sales_data_rows(rows).filter("keep").count()
    assert staging.stage_sales(rows).count() == 3 * kept
    mig = spark.read.parquet(os.path.join(_tables(data_root), "migration_sheet_rows.parquet"))
    load_rows = mig.filter((F.col("sheet") == "Load") & (F.col("row_no") > 4) & F.get(F.col("cells"), 1).isNotNull()).count()
    assert staging.stage_load(mig).count() == 6 * load_rows


def test_comparison_does_not_depend_on_partitioning(spark, data_root):
    t = _tables(data_root)
    sales = spark.read.parquet(f"{t}/retail_sales.parquet")
    changes = spark.read.parquet(f"{t}/rate_changes.parquet")
    load = spark.read.parquet(f"{t}/district_load.parquet")
    one = models.comparison_from_inputs(sales.coalesce(1), changes.coalesce(1), load.coalesce(1))
    many = models.comparison_from_inputs(sales.repartition(7), changes.repartition(5), load.repartition(3))
    assert_same_rows(many.toPandas(), one.toPandas())


def test_second_staging_run_changes_nothing(spark, data_root):
    t = _tables(data_root)
    target = tempfile.mkdtemp()
    args = (
        spark.read.parquet(f"{t}/sales_sheet_rows.parquet"),
        spark.read.parquet(f"{t}/migration_sheet_rows.parquet"),
        spark.read.parquet(f"{t}/rate_changes.parquet"),
        target,
    )
    first = builds.refresh_staged_tables(*args)
    assert glob.glob(os.path.join(target, "eia_df", "*", "year=*"))
    snapshot = first.sales.toPandas()
    second = builds.refresh_staged_tables(*args)
    assert first.counts == second.counts
    assert_same_rows(second.sales.select(*snapshot.columns).toPandas(), snapshot)
    assert first.sales.count() == len(snapshot)  # who began with the first run's tables can finish
    by_name = spark.newSession()
    assert_same_rows(by_name.table("eia_df").select(*snapshot.columns).toPandas(), snapshot)
    assert [(name, by_name.table(name).count()) for name, _ in second.counts] == second.counts


rate = st.one_of(st.none(), st.floats(min_value=0.01, max_value=0.5, allow_nan=False))
weight = st.one_of(st.none(), st.floats(min_value=0.0, max_value=1e6, allow_nan=False))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(rate, weight), min_size=1, max_size=12))
def test_benchmark_is_weighted_mean_of_rates(spark, pairs):
    rows = [("2020-%02d-01" % (i % 12 + 1), "ISNE", f"D{i}", r, w, None) for i, (r, w) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "m string, grid_operator string, utility string, std_offer_rate double, small_load_daily_kwh double, medium_load_daily_kwh double")
    df = df.withColumn("month", F.to_date("m")).drop("m")
    got = models.annual_benchmark(df).first().weighted_standard_offer
    num = sum(w * r for r, w in pairs if r is not None and w is not None)
    den = sum(w for _, w in pairs if w is not None)
    has_both = any(r is not None and w is not None for r, w in pairs)
    if not has_both or den == 0:
        assert got is None
    else:
        assert abs(got - num / den) <= 1e-9 * max(1.0, abs(num / den))
