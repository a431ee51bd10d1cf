"""Display labels, including missing values and rounding half away from zero."""

from tariffwise.functions.labels import money_label, range_label, rate_label
from tariffwise.plans import reports


def test_labels(spark):
    df = spark.createDataFrame(
        [(-3040000.0, 0.1061, 2012, 2023), (180450000.0, 0.105, None, 2023), (None, None, 2012, None), (250000.0, 0.0, 1, 2)],
        "v double, r double, lo int, hi int",
    )
    rows = df.select(
        money_label("v").alias("web"),
        money_label("v", sign_first=True).alias("book"),
        rate_label("r").alias("rate"),
        range_label("lo", "hi").alias("span"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("$-3.0M", "-$3.0M", "$0.11/kwh", "2012 - 2023"),
        ("$180.5M", "$180.5M", "$0.11/kwh", None),
        (None, None, None, None),
        ("$0.3M", "$0.3M", "$0.00/kwh", "1 - 2"),
    ]


def test_headline_on_empty_comparison_is_one_null_row(spark):
    empty = spark.createDataFrame(
        [],
        "year bigint, utility_name string, grid_operator string, revenue double, customers double, sales_kwh double, "
        "kwh_rate double, weighted_standard_offer double, res_cost_variance double",
    )
    assert [tuple(r) for r in reports.headline_total(empty).collect()] == [(None, None, None, None, None)]


def test_json_array_file_reads_as_records(spark, tmp_path):
    from tariffwise.sinks.tables import read_json_records

    # Records made up for the test, one with a null field.
    (tmp_path / "a.json").write_text('[{"year": 2020, "name": "A", "v": 1.5}, {"year": 2021, "name": null, "v": null}]')
    rows = read_json_records(spark, str(tmp_path), "year bigint, name string, v double", array_files=True).collect()
    assert sorted(tuple(r) for r in rows) == [(2020, "A", 1.5), (2021, None, None)]
