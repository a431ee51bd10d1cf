"""Sketch-based queries stay within their stated error of the exact answer."""

import math
import os

import pytest

from tariffwise import jobs
from tests.helpers import duckdb_query


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_suppliers_within_ten_percent(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    got = {(r.year, r.state): r.approx_suppliers for r in jobs.approx_distinct_suppliers(spark, tables).collect()}
    exact = duckdb_query(
        tables, "SELECT year, state, count(DISTINCT utility_number) AS n FROM retail_sales GROUP BY 1, 2"
    )
    assert len(got) == len(exact)
    for year, state, n in exact.itertuples(index=False):
        state = None if state is None or (isinstance(state, float) and math.isnan(state)) else state
        estimate = got[(year, state)]
        assert abs(estimate - n) <= 0.1 * n, (year, state, estimate, n)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rate_quantiles_are_ranks_within_one_percent(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    rates = duckdb_query(
        tables,
        "SELECT year, state, revenue / sales_kwh AS rate FROM retail_sales WHERE customer_type = 'RESIDENTIAL' "
        "AND revenue > 0 AND NOT isnan(revenue) AND sales_kwh > 0 AND NOT isnan(sales_kwh)",
    )
    rates["state"] = rates["state"].astype(object).where(rates["state"].notna(), None)
    groups = {}
    for year, state, rate in rates.itertuples(index=False):
        groups.setdefault((year, state), []).append(rate)
    groups = {k: sorted(v) for k, v in groups.items()}
    got = jobs.approx_rate_quantiles(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.year, r.state)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (r, q)


def test_group_without_numbers_counts_zero(spark):
    from tariffwise.plans import analytics

    # Made-up rows: one group has only missing numbers, one has a null state.
    df = spark.createDataFrame(
        [(2020, "ME", None), (2020, "ME", None), (2020, None, 5), (2021, "NH", 7), (2021, "NH", 7)],
        "year bigint, state string, utility_number bigint",
    )
    got = sorted((r.year, r.state or "", r.approx_suppliers) for r in analytics.approx_distinct_suppliers(df).collect())
    assert got == [(2020, "", 1.0), (2020, "ME", 0.0), (2021, "NH", 1.0)]
