"""Histories, audits and premiums on small rows whose results were worked out by hand. All rows are made up."""

import datetime as dt
import random

from tariffwise.plans import analytics, builds, diagnostics, entities
from tariffwise.plans.diagnostics import SALES_COLUMNS

SCHEMA = (
    "year long, utility_number long, utility_name string, part string, service_type string, data_type string, state string, "
    "ownership string, ba_code string, revenue double, sales_kwh double, customers double, customer_type string, "
    "source_file string, loaded_at timestamp"
)


def sales_rows(spark, *rows):
    """Sales of one household supplier by default; each row states what differs."""
    usual = {
        "year": 2020, "utility_number": 1, "utility_name": "Some Supplier", "part": "A", "service_type": "Energy",
        "state": "ME", "ownership": "Retail Power Marketer", "revenue": 30.0, "sales_kwh": 100.0, "customers": 1.0,
        "customer_type": "RESIDENTIAL", "source_file": "f", "loaded_at": dt.datetime(2021, 5, 1),
    }
    return spark.createDataFrame([tuple((usual | row).get(c) for c in SALES_COLUMNS) for row in rows], SCHEMA)


def test_view_follows_a_replaced_table_in_other_sessions(spark, tmp_path):
    sales = sales_rows(spark, {}, {"revenue": 40.0, "loaded_at": dt.datetime(2023, 5, 1)})
    changes = spark.createDataFrame([(dt.date(2020, 1, 1), "D", 0.1)], "start_date date, utility string, std_offer_rate double")
    load = spark.createDataFrame(
        [(dt.date(2020, 1, 31), "D", "SMALL", 5.0, 9.0)],
        "date date, utility string, customer_class string, cep_load_mwh double, total_class_load_mwh double",
    )
    [row] = builds.republish_corrected_comparison(sales, changes, load, str(tmp_path)).collect()
    assert (row[0], row[1], round(row[2], 6), row[3], round(row[4], 6)) == (2020, 2, 50.0, 1, 30.0)
    assert spark.newSession().table(builds.COMPARISON_VIEW).count() == 1


def test_names_of_a_number_over_the_years(spark):
    sales = sales_rows(
        spark,
        {"utility_name": "A Power, Inc."},
        {"utility_name": "A Power, Inc.", "year": 2022},
        {"utility_name": "A POWER INC", "utility_number": 2},
        {"utility_name": "B", "utility_number": 2},
        {"utility_name": None, "utility_number": 3},
        {"utility_name": "B", "utility_number": None},
    )
    assert {tuple(r) for r in entities.supplier_name_history(sales).collect()} == {
        (1, "A Power, Inc.", "A POWER INC", 2020, 2022, 2, 2, 1),
        (2, "A POWER INC", "A POWER INC", 2020, 2020, 1, 2, 1),
        (2, "B", "B", 2020, 2020, 1, 1, 1),
    }


def test_names_that_link_a_long_chain_of_numbers(spark):
    numbers = list(range(3000))
    random.Random(1).shuffle(numbers)
    rows = [{"utility_number": n, "utility_name": f"Power {k + side}"} for k, n in enumerate(numbers) for side in (0, 1)]
    found = entities.supplier_name_history(sales_rows(spark, *rows)).groupBy("cluster_id").count().collect()
    assert [tuple(r) for r in found] == [(0, 6000)]


def test_choice_premium_needs_all_three_prices(spark):
    parts = [{}, {"service_type": "Delivery", "revenue": 5.0}, {"service_type": "Bundled", "revenue": 20.0, "ownership": "Municipal"}]
    odd = [{"revenue": float("nan")}, {"sales_kwh": float("inf")}, {"sales_kwh": 0.0}, {"ownership": None}, {"state": None}]
    rows = sales_rows(spark, *parts, *odd, {"state": "NH"}, {"state": "NH", "service_type": "Bundled"})
    [row] = analytics.choice_premium_by_state(rows).collect()
    assert [row[0], row[1], *(round(v, 6) for v in row[2:])] == [2020, "ME", 0.3, 0.05, 0.2, 100.0, 15.0]


def test_migration_between_rate_changes(spark):
    dates = [(1, 0.1), (3, 0.1), (4, 0.2), (4, 0.15), (6, 0.1), (7, None)]
    changes = spark.createDataFrame([(dt.date(2020, m, 1), "D", r) for m, r in dates], "start_date date, utility string, std_offer_rate double")
    customers = spark.createDataFrame(
        [(dt.date(2020, m, 28), "D", "SMALL", n, 100.0) for m, n in [(3, 10.0), (5, 30.0), (9, 60.0)]],
        "date date, utility string, customer_class string, cep_customers double, total_customers double",
    )
    found = analytics.migration_during_rates(changes, customers).orderBy("start_date").collect()
    assert [(r[1].month, r[2], r[3], r[4], r[5], round(r[6], 6)) for r in found] == [(4, 0.1, 0.2, 0.1, 0.3, 0.2), (6, 0.2, 0.1, 0.3, 0.6, 0.3)]


def test_published_rates_beside_the_schedule(spark):
    schema = "start_date date, utility string, std_offer_rate double"
    day = dt.date(2020, 2, 10)
    published = [(day, "central maine power (CMP)", 0.1), (day, "Central Maine Power", 0.12), (day, "Emera BHD", 0.1), (day, "Elsewhere", 0.1)]
    changes = [(dt.date(2020, 1, 1), "CENTRAL MAINE POWER CO.", 0.15), (dt.date(2020, 3, 1), "CENTRAL MAINE POWER CO.", 0.1)]
    found = diagnostics.rate_schedule_audit(spark.createDataFrame(published, schema), spark.createDataFrame(changes, schema))
    assert {tuple(r) for r in found.collect()} == {
        ("CENTRAL MAINE POWER CO.", day, 0.1, 0.12, 0.15, 0.03),
        ("BANGOR HYDRO DISTRICT", day, 0.1, 0.1, None, None),
    }
