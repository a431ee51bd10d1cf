"""Where sales rows end up, and the survey beside the state's load; all rows are made up for the tests."""

import datetime as dt

import pytest

from tariffwise import jobs
from tariffwise.plans import diagnostics

SALES = (
    "year bigint, utility_name string, state string, ownership string, customer_type string, service_type string, "
    "ba_code string, revenue double, sales_kwh double, customers double"
)


def test_each_row_counts_under_the_first_rule_it_fails(spark):
    row = lambda **changed: tuple(
        ({"year": 2020, "name": "Alpha", "state": "ME", "own": "Retail Power Marketer", "tier": "RESIDENTIAL", "kind": "Energy",
          "ba": None, "revenue": 10.0, "kwh": 100.0, "customers": 1.0} | changed).values()
    )
    nan = float("nan")
    rows = [
        row(), row(), row(kwh=nan), row(ba="ISNE", kwh=None), row(ba="PJM"), row(year=2021, revenue=5.0),
        row(state=None, own=None, name=None), row(state="NH", revenue=nan), row(own="Municipal", tier="COMMERCIAL"),
        row(tier="COMMERCIAL"), row(kind="Energy "), row(kind=None), row(revenue=nan, kwh=None), row(revenue=0.0, kwh=7.0),
        row(name=None), row(name="The NEXTERA group"), row(name="cecg x"),
    ]
    benchmark = spark.createDataFrame([(2020, "ISNE", None)], "year bigint, grid_operator string, weighted_standard_offer double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in diagnostics.comparison_funnel(spark.createDataFrame(rows, SALES), benchmark).collect()}
    assert found == {
        (2020, "compared"): (4, 200.0, 40.0),
        (2020, "no_benchmark"): (1, 100.0, 10.0),
        (2021, "no_benchmark"): (1, 100.0, 5.0),
        (2020, "state"): (2, 200.0, 10.0),
        (2020, "ownership"): (1, 100.0, 10.0),
        (2020, "customer_type"): (1, 100.0, 10.0),
        (2020, "service_type"): (2, 200.0, 20.0),
        (2020, "revenue"): (2, 7.0, 0.0),
        (2020, "utility_name"): (3, 300.0, 30.0),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_every_staged_row_has_one_outcome(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    found = jobs.comparison_funnel(spark, tables).collect()
    assert sum(r["row_count"] for r in found) == spark.read.parquet(f"{tables}/retail_sales.parquet").count()
    assert sum(r["row_count"] for r in found if r["outcome"] == "compared") == jobs.rate_comparison(spark, tables).count()


def test_survey_beside_state_load(spark):
    suppliers = spark.createDataFrame(
        [(2020, "ISNE", 300.0), (2020, "ISNE", None), (2020, "PJM", 5.0), (2021, "NBSO", 8.0)],
        "year bigint, grid_operator string, sales_kwh double",
    )
    day = dt.date
    load = spark.createDataFrame(
        [
            (day(2020, 1, 1), "CENTRAL MAINE POWER CO.", "SMALL", 0.5),
            (day(2020, 1, 1), "BANGOR HYDRO DISTRICT", "SMALL", 0.1),
            (day(2020, 2, 1), "BANGOR HYDRO DISTRICT", "SMALL", None),
            (day(2020, 2, 1), "BANGOR HYDRO DISTRICT", "MEDIUM", 9.0),
            (day(2021, 3, 1), "MAINE PUBLIC SERVICE", "SMALL", 0.0),
            (day(2022, 3, 1), "MAINE PUBLIC SERVICE", "SMALL", None),
        ],
        "month date, utility string, customer_class string, cep_load_mwh double",
    )
    rows = {tuple(r) for r in diagnostics.survey_against_state_load(suppliers, load).collect()}
    assert rows == {
        (2020, "ISNE", 300.0, 600.0, 1, 0.5),
        (2020, "PJM", 5.0, None, 0, None),
        (2021, "NBSO", 8.0, 0.0, 1, None),
        (2022, "NBSO", None, None, 0, None),
    }
