"""A small worked example through all five models and the reports, plus edge cases.

Suppliers, districts and figures are made up for the test."""

import datetime as dt

import pytest

from tariffwise.plans import diagnostics, models, reports

AS_OF = dt.date(2021, 2, 15)
CMP, BHD, MPS = "CENTRAL MAINE POWER CO.", "BANGOR HYDRO DISTRICT", "MAINE PUBLIC SERVICE"
SALES_SCHEMA = (
    "year bigint, utility_name string, state string, customer_type string, service_type string, "
    "ownership string, ba_code string, revenue double, sales_kwh double, customers double"
)
CHANGES_SCHEMA = "start_date date, utility string, std_offer_rate double"
LOAD_SCHEMA = "date date, utility string, customer_class string, cep_load_mwh double, total_class_load_mwh double"


def d(s):
    return dt.date.fromisoformat(s)


def sale(year, name, ba, revenue, kwh, customers, **kw):
    row = dict(
        year=year, utility_name=name, state="ME", customer_type="RESIDENTIAL", service_type="Energy",
        ownership="Retail Power Marketer", ba_code=ba, revenue=revenue, sales_kwh=kwh, customers=customers,
    )
    row.update(kw)
    return tuple(row[k] for k in ("year", "utility_name", "state", "customer_type", "service_type", "ownership", "ba_code", "revenue", "sales_kwh", "customers"))


@pytest.fixture()
def example(spark):
    changes = spark.createDataFrame(
        [(d("2020-11-01"), CMP, 0.06), (d("2021-01-01"), CMP, 0.08), (d("2020-11-01"), BHD, 0.10), (d("2020-12-01"), MPS, 0.05)],
        CHANGES_SCHEMA,
    )
    load_rows = [
        ("2020-11-30", CMP, "SMALL", 10), ("2020-11-30", CMP, "MEDIUM", 7), ("2020-12-31", CMP, "SMALL", 20),
        ("2020-12-31", BHD, "SMALL", 10), ("2020-12-31", MPS, "SMALL", 4), ("2021-01-31", CMP, "SMALL", 10),
        ("2021-01-31", BHD, "SMALL", 10), ("2021-01-31", MPS, "MEDIUM", 3), ("2021-03-31", CMP, "SMALL", 99),
    ]
    load = spark.createDataFrame([(d(a), b, c, float(v), 100.0) for a, b, c, v in load_rows], LOAD_SCHEMA)
    sales = spark.createDataFrame(
        [
            sale(2020, "Alpha", "ISNE", 90000.0, 1000000.0, 100.0),
            sale(2020, "Beta", None, 120000.0, 2000000.0, 300.0),
            sale(2020, "Alpha", "NBSO", 35000.0, 500000.0, 50.0),
            sale(2021, "Alpha", "ISNE", 120000.0, 1000000.0, 120.0),
            sale(2021, "Gamma", "NBSO", 8000.0, 100000.0, 10.0),
            sale(2022, "Alpha", "ISNE", 1000.0, 10000.0, 1.0),
        ],
        SALES_SCHEMA,
    )
    monthly = models.monthly_rates(changes, AS_OF)
    load_rates = models.monthly_load_rates(monthly, load)
    benchmark = models.annual_benchmark(load_rates)
    comparison = models.rate_comparison(models.supplier_sales(sales), benchmark)
    return dict(monthly=monthly, load_rates=load_rates, benchmark=benchmark, comparison=comparison)


def approx(v):
    return None if v is None else pytest.approx(v, rel=1e-6)


def test_model_sizes_and_benchmark(example):
    assert example["monthly"].count() == 11
    assert example["load_rates"].count() == 7
    got = {(r.year, r.grid_operator): r.weighted_standard_offer for r in example["benchmark"].collect()}
    assert got == {(2020, "ISNE"): approx(0.07), (2020, "NBSO"): approx(0.05), (2021, "ISNE"): approx(0.09), (2021, "NBSO"): None}
    assert example["comparison"].count() == 5


def test_reports(example):
    c = example["comparison"]
    head = reports.headline_total(c).first()
    assert head.total_variance == approx(40000) and head.year_range == "2020 - 2021" and head.total_label == "$0.0M"
    yearly = {r.year: (r.variance, r.customers, r.cost_per_customer) for r in reports.annual_customer_impact(c).collect()}
    assert yearly[2020] == (approx(10000), 450.0, approx(10000 / 450))
    assert yearly[2021] == (approx(30000), 130.0, approx(30000 / 130))
    ranking = [(r.name, r.cost_variance, r.status, r.position) for r in reports.supplier_ranking(c).orderBy("position").collect()]
    assert ranking == [
        ("Alpha", approx(60000), "Above standard offer", 1),
        ("Beta", approx(-20000), "Below standard offer", 2),
        ("Gamma", None, "Below standard offer", 3),
    ]
    trends = {(r.year, r.category): r.avg_price for r in reports.price_trends(c).collect()}
    assert trends == {
        (2020, "Retail supplier"): approx(0.22 / 3), (2021, "Retail supplier"): approx(0.10),
        (2020, "Standard offer"): approx(0.19 / 3), (2021, "Standard offer"): approx(0.09),
    }
    beta = {(r.year, r.category): r.avg_price for r in reports.price_trends(c, "Beta").collect()}
    assert beta == {(2020, "Retail supplier"): approx(0.06), (2020, "Standard offer"): approx(0.19 / 3), (2021, "Standard offer"): approx(0.09)}
    trend = {(r.year, r.measure): r.value for r in reports.supplier_rate_trend(c, "Beta").collect()}
    assert trend == {(2020, "Average standard offer"): approx(0.07), (2020, "Retail supplier average"): approx(0.06)}


def test_mid_month_change_counts_month_under_both_rates(spark):
    changes = spark.createDataFrame([(d("2020-01-01"), CMP, 0.1), (d("2020-02-15"), CMP, 0.2)], CHANGES_SCHEMA)
    rows = models.monthly_rates(changes, d("2020-03-31")).collect()
    feb = sorted(r.std_offer_rate for r in rows if r.month == d("2020-02-01"))
    assert feb == [0.1, 0.2]


def test_change_after_as_of_gives_no_rows(spark):
    changes = spark.createDataFrame([(d("2020-01-01"), CMP, 0.1), (d("2021-06-01"), CMP, 0.2)], CHANGES_SCHEMA)
    rows = models.monthly_rates(changes, d("2021-02-15")).collect()
    assert {r.std_offer_rate for r in rows} == {0.1}
    assert max(r.month for r in rows) == d("2021-05-01")


def test_null_rate_keeps_its_weight_and_zero_weights_give_null(spark):
    rates = spark.createDataFrame(
        [(d("2020-01-01"), "ISNE", "A", 0.10, 1.0, None), (d("2020-02-01"), "ISNE", "A", None, 1.0, None),
         (d("2020-01-01"), "NBSO", "B", 0.10, 0.0, None)],
        "month date, grid_operator string, utility string, std_offer_rate double, small_load_daily_kwh double, medium_load_daily_kwh double",
    )
    got = {r.grid_operator: r.weighted_standard_offer for r in models.annual_benchmark(rates).collect()}
    assert got == {"ISNE": approx(0.05), "NBSO": None}


def test_supplier_filters(spark):
    sales = spark.createDataFrame(
        [
            sale(2020, "nextera x", "ISNE", 1.0, 1.0, 1.0),
            sale(2020, "CECG Maine", "ISNE", 1.0, 1.0, 1.0),
            sale(2020, "The CECG Co", "ISNE", 1.0, 1.0, 1.0),
            sale(2020, " CECG x", "ISNE", 1.0, 1.0, 1.0),
            sale(2020, None, "ISNE", 1.0, 1.0, 1.0),
            sale(2020, "Lower Case Energy", "ISNE", 1.0, 1.0, 1.0, service_type="energy"),
            sale(2020, "Zero", "ISNE", 0.0, 1.0, 1.0),
            sale(2020, "Missing", "ISNE", None, 1.0, 1.0),
            sale(2020, "NotANumber", "ISNE", float("nan"), 1.0, 1.0),
            sale(2020, "No Sales", "isne", 5.0, 0.0, float("nan")),
        ],
        SALES_SCHEMA,
    )
    rows = {r.utility_name: r for r in models.supplier_sales(sales).collect()}
    assert set(rows) == {"The CECG Co", " CECG x", "No Sales"}
    assert rows["No Sales"].kwh_rate is None and rows["No Sales"].customers is None
    assert rows["No Sales"].grid_operator == "isne"


def test_zero_variance_is_below(spark):
    c = spark.createDataFrame(
        [(2020, "Even", "ISNE", 1.0, 1.0, 1.0, 0.1, 0.1, 0.0)],
        "year bigint, utility_name string, grid_operator string, revenue double, customers double, sales_kwh double, "
        "kwh_rate double, weighted_standard_offer double, res_cost_variance double",
    )
    assert reports.supplier_ranking(c).first().status == "Below standard offer"


def test_same_date_changes_do_not_depend_on_partitioning(spark):
    rows = [(d("2020-01-01"), CMP, 0.2), (d("2020-01-01"), CMP, 0.1), (d("2020-01-01"), CMP, None), (d("2020-03-01"), CMP, 0.3)]
    one = spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(1)
    many = spark.createDataFrame(rows, CHANGES_SCHEMA).repartition(4)

    def result(df):
        return sorted((r.month, r.std_offer_rate is None, r.std_offer_rate or 0) for r in models.monthly_rates(df, d("2020-04-30")).collect())

    assert result(one) == result(many)
    # Ordered by rate with nulls last, only the null-rate row spans January and February.
    jan = [r for r in models.monthly_rates(one, d("2020-04-30")).collect() if r.month == d("2020-01-01")]
    assert [r.std_offer_rate for r in jan] == [None]


def test_entries_and_exits_at_the_edges(spark):
    from tariffwise.plans import analytics

    # Made-up suppliers: A sells throughout, B enters in 2021, C leaves after 2021, D has no kWh figure.
    rows = [
        (2020, "A", 1.0), (2021, "A", 1.0), (2022, "A", 1.0),
        (2021, "B", 2.0), (2022, "B", 2.0),
        (2020, "C", 3.0), (2021, "C", 3.0),
        (2021, "D", None),
    ]
    suppliers = spark.createDataFrame(rows, "year bigint, utility_name string, sales_kwh double")
    got = sorted(tuple(r) for r in analytics.supplier_entries_and_exits(suppliers).collect())
    assert got == [
        (2021, "B", "entry", 2.0),
        (2021, "D", "entry", None),
        (2022, "C", "exit", 3.0),
        (2022, "D", "exit", None),
    ]


def test_trend_takes_the_largest_supplier_and_ties_go_to_the_smallest_name(spark):
    rows = [
        (2020, "B", 0.1, 0.2, 4.0), (2020, "B", 0.3, None, None), (2021, "B", None, 0.4, 6.0),
        (2020, "C", 0.9, 0.9, 10.0), (2020, "D", 0.9, 0.9, None), (2021, "E", 0.9, 0.9, 9.0),
    ]
    c = spark.createDataFrame(rows, "year long, utility_name string, kwh_rate double, weighted_standard_offer double, sales_kwh double")
    trend = {(r.year, r.sort_order): r.value for r in reports.supplier_rate_trend(c).collect()}
    assert trend == {(2020, 1): approx(0.2), (2020, 2): approx(0.2), (2021, 1): approx(0.4), (2021, 2): None}
    assert reports.supplier_rate_trend(c.limit(0)).count() == 0


def test_months_that_the_benchmark_drops_or_counts_twice(spark):
    # One change repeated, one in the middle of a month, and a null rate.
    changes = [(d("2020-11-01"), CMP, 0.1)] * 3 + [(d("2020-12-15"), CMP, 0.2), (d("2021-01-01"), BHD, None), (d("2021-01-01"), BHD, 0.3)]
    monthly = models.monthly_rates_weighted(spark.createDataFrame(changes, CHANGES_SCHEMA), AS_OF)
    found = {(r.utility, r.month.isoformat()): tuple(r)[2:] for r in diagnostics.rate_change_overlaps(monthly).collect()}
    plain = models.monthly_rates(spark.createDataFrame(changes, CHANGES_SCHEMA), AS_OF).collect()
    for key in {(r.utility, r.month.isoformat()) for r in plain}:
        rates = [r.std_offer_rate for r in plain if (r.utility, r.month.isoformat()) == key]
        known = [r for r in rates if r is not None]
        assert found.get(key) == ((len(rates), len(set(known)), min(known), max(known)) if len(rates) > 1 else None), key
    assert found[CMP, "2020-12-01"][1:] == (2, 0.1, 0.2)
    load = [(d("2020-10-31"), CMP, "SMALL", 5.0, 9.0), (d("2020-10-31"), CMP, "LARGE", 2.0, 9.0), (d("2020-12-31"), CMP, "SMALL", 7.0, 9.0), (None, CMP, "SMALL", 1.0, 1.0), (d("2021-01-31"), MPS, "SMALL", None, 1.0)]
    missing = diagnostics.unmatched_load_months(spark.createDataFrame(load, LOAD_SCHEMA), monthly).collect()
    assert {tuple(r) for r in missing} == {(CMP, d("2020-10-01"), 2, 7.0), (MPS, d("2021-01-01"), 1, None)}
